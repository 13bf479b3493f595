"""Segment text by finding a path through the lattice of all matching vocabulary pieces.

A unigram model selects the path with the highest total score. BPE is defined by merges rather than
a path score, but its output is the unique path in which every adjacent pair of pieces is
compatible, meaning BPE on that pair alone returns the same two pieces (Berglund and van der Merwe,
2023). Both paths can therefore be found in a single pass that relaxes edges by end position.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from blotter.llm.batches import sizes_to_offsets
from blotter.llm.suffix_array import find_all

# Sentinel in a path for a single character that no piece covers.
NO_PIECE = -1

_MAX_CACHED_PAIRS = 500_000


@dataclass(frozen=True)
class Lattice:
    """The pieces ending at character `i` are `pieces[bounds[i]:bounds[i + 1]]`, longest first."""

    pieces: list[int]
    bounds: list[int]


class LatticeSegmenter:
    """Segments text using a {piece text: id} vocabulary and scores indexed by id."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._ids, self._scores = ids, scores
        self._texts = {piece: text for text, piece in ids.items()}
        self._patterns = np.array(list(ids))
        self._pattern_ids = np.array(list(ids.values()))
        # The extra final entry is the length of NO_PIECE (index -1).
        self.lengths = [
            len(self._texts.get(piece, "?")) for piece in range(len(scores) + 1)
        ]
        self._apart: dict[int, bool] = {}
        self._merge_states = cache(self._trace_merges)

    def lattice(self, text: str) -> Lattice:
        """Match every piece against the text's suffix array and sort the edges by position."""
        starts, pattern_indices = find_all(text, self._patterns)
        lengths = np.strings.str_len(self._patterns)
        length_order = np.argsort(-lengths, kind="stable")
        ends = starts + lengths[pattern_indices] - 1
        edges = np.sort(
            ends * len(length_order) + np.argsort(length_order)[pattern_indices]
        )
        # Indexing an object array lets all edges of a piece share a single Python int.
        pieces = self._pattern_ids[length_order].astype(object)[
            edges % len(length_order)
        ]
        return Lattice(
            pieces.tolist(),
            sizes_to_offsets(np.bincount(ends, minlength=len(text))).tolist(),
        )

    def merged_path(self, lattice: Lattice) -> list[int]:
        """Return the piece ids of the BPE segmentation."""
        pieces = lattice.pieces
        lengths = self.lengths
        pair_cache = self._apart
        stride = len(lengths)
        backpointers, edge = [NO_PIECE], 0
        for stop in lattice.bounds[1:]:
            while edge < stop:
                piece = pieces[edge]
                prev_piece = backpointers[-lengths[piece]]
                compatible = pair_cache.get(prev_piece * stride + piece)
                if (
                    compatible
                    or compatible is None
                    and self._remember_if_apart(prev_piece, piece)
                ):
                    backpointers.append(piece)
                    edge = stop
                    break
                edge += 1
            else:
                backpointers.append(NO_PIECE)
        return self._walk_back(backpointers)

    def likeliest_path(self, lattice: Lattice) -> list[int]:
        """Return the highest-scoring (Viterbi) path, breaking ties by the longer final piece."""
        pieces = lattice.pieces
        lengths = self.lengths
        scores = self._scores
        backpointers = [NO_PIECE]
        path_scores = [0.0]
        start = 0
        for stop in lattice.bounds[1:]:
            best_piece, best_score = NO_PIECE, -math.inf
            for piece in pieces[start:stop]:
                if (
                    path_score := path_scores[-lengths[piece]] + scores[piece]
                ) > best_score:
                    best_piece, best_score = piece, path_score
            backpointers.append(best_piece)
            path_scores.append(0.0 if best_piece == NO_PIECE else best_score)
            start = stop
        return self._walk_back(backpointers)

    def _walk_back(self, backpointers: list[int]) -> list[int]:
        path = []
        position = len(backpointers) - 1
        lengths = self.lengths
        while position:
            path.append(piece := backpointers[position])
            position -= lengths[piece]
        return path[::-1]

    def _score_of(self, text: str) -> float:
        return self._scores[self._ids[text]] if text in self._ids else -math.inf

    def _trace_merges(self, piece: int) -> list[tuple[str, str, float]]:
        """Run BPE on a piece and return (first part, last part, next merge score) for each step."""
        parts, states = list(self._texts[piece]), []
        while True:
            scores = [
                self._score_of(left + right) for left, right in zip(parts, parts[1:])
            ]
            states.append(
                (parts[0], parts[-1], best_score := max(scores, default=-math.inf))
            )
            if best_score == -math.inf:
                return states
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        right_states = self._merge_states(right)
        if right_states[-1][0] != self._texts[right]:
            return False
        if left == NO_PIECE:
            return True
        left_states = self._merge_states(left)
        left_step = right_step = 0
        while True:
            _, left_suffix, left_score = left_states[left_step]
            right_prefix, _, right_score = right_states[right_step]
            # When scores tie, the leftmost merge is applied first.
            if left_score < self._score_of(left_suffix + right_prefix) >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _remember_if_apart(self, left: int, right: int) -> bool:
        if len(self._apart) >= _MAX_CACHED_PAIRS:
            self._apart.clear()
        compatible = self._apart[left * len(self.lengths) + right] = self._stay_apart(
            left, right
        )
        return compatible

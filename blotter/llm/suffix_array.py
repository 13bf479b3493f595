"""Find all occurrences of many short patterns in a text using a suffix array."""

from collections.abc import Callable

import numpy as np

from blotter.llm.batches import concat_ranges

_CODE_POINT_BITS = 21


def build_suffix_array(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first `depth` code points.

    Uses prefix doubling, except that each pass packs as many ranks as fit into 64 bits.
    """
    ranks = code_points.astype(np.uint64)
    rank_bits = _CODE_POINT_BITS
    prefix_length = 1
    while True:
        keys = np.zeros(len(code_points), np.uint64)
        for i in range(64 // rank_bits):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length *= 64 // rank_bits
        if prefix_length >= depth or not len(code_points):
            return order
        keys = keys[order]
        # Rank 0 is reserved for positions past the end of the text.
        ranks[order] = np.cumsum(
            keys != np.concatenate([np.zeros(1, np.uint64), keys[:-1]])
        )
        rank_bits = max(int(ranks[order[-1]]).bit_length(), 1)


def find_all(text: str, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern index of every match.

    `patterns` is an array of fixed-width strings, which must be non-empty and not contain U+0000.
    """
    depth = patterns.itemsize // 4
    code_points = np.frombuffer((text + "\0" * depth).encode("utf-32-le"), "<u4")
    order = build_suffix_array(code_points[: len(text)], depth)
    suffixes = np.ndarray(len(text), f"<U{depth}", code_points, strides=4)

    def bisect(low: np.ndarray, is_before: Callable) -> np.ndarray:
        low = low.copy()
        high = np.full(len(patterns), len(text))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            before = is_before(suffixes[order[middle]], patterns[active])
            low[active[before]] = middle[before] + 1
            high[active[~before]] = middle[~before]
        return low

    starts = bisect(np.zeros(len(patterns), np.int64), np.less)
    counts = bisect(starts, np.strings.startswith) - starts
    return order[concat_ranges(starts, counts)], np.repeat(
        np.arange(len(patterns)), counts
    )

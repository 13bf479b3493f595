"""SentencePiece encoding (by suffix-array matching) and decoding as narrow transformations.

Each task splits a batch of texts wherever no piece can span, concatenates the uncached segments,
and indexes them with a suffix array. A binary search for every piece gives the range of its
occurrences; these lattice edges are sorted by position and relaxed. The `sentencepiece` library
only reads the model file and applies its normalization.
"""

import codecs
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from blotter.llm.batches import (
    as_lists,
    get_lengths,
    map_column,
    sizes_to_offsets,
    chunk_ranges,
)
from blotter.llm.piece_lattice import NO_PIECE, LatticeSegmenter
from blotter.llm.segments import SegmentCache, Segments, SharedTokenizer, byte_pairs

_SPACE_MARKER = "▁"

# No piece may contain this character, so it can safely delimit concatenated segments.
_SEPARATOR = "\0"

_INDEXED_CHARACTERS = 1 << 18

_DECODE_ERROR_HANDLER = "blotter.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))

type ModelType = Literal["bpe", "unigram"]


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    *,
    model_type: ModelType = "bpe",
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Replace the text column with its token `ids` (without BOS or EOS) and `n_tokens`.

    With `verify`, also add `round_trip`, which is true if decoding the ids reproduces the text. It
    is false where the model's normalization is lossy, for example on a literal U+2581.

    Null or empty texts yield no ids, and long texts are not truncated. An out-of-vocabulary
    character falls back to byte pieces if the model has them, otherwise to the unknown id. Returns
    one row per input row, including duplicates. Other columns are preserved unless their names
    collide with the output columns. Models with user-defined symbols are not supported.
    """
    if model_type not in ("bpe", "unigram"):
        raise ValueError(f"model_type must be 'bpe' or 'unigram', not {model_type!r}")
    model = SharedTokenizer(docs.sparkSession, model_file, PieceModel, model_type)

    def encode_batch(texts: pa.Array) -> list:
        ids = model.get().encode(texts)
        checks = (
            [pc.equal(model.get().decode(ids), texts.fill_null(""))] if verify else []
        )
        return [ids, get_lengths(ids), *checks]

    schema = "ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_column(docs, text_col, encode_batch, schema)


def decode_pieces(
    docs: DataFrame, model_file: str, *, ids_col: str = "ids"
) -> DataFrame:
    """Replace a column of token id arrays with the decoded `text`.

    A null or empty array decodes to an empty string. Control ids are skipped, null or out-of-range
    ids are treated as unknown, and each invalid UTF-8 byte becomes U+FFFD. Returns one row per
    input row. Other columns are preserved unless they are named `text`.
    """
    model = SharedTokenizer(docs.sparkSession, model_file, PieceModel, "bpe")
    docs = docs.withColumn(ids_col, col(ids_col).cast("array<bigint>"))
    return map_column(
        docs, ids_col, lambda ids: [model.get().decode(ids)], "text string"
    )


class PieceModel:
    """A SentencePiece encoder and decoder that operates on Arrow arrays."""

    def __init__(self, content: bytes, model_type: ModelType = "bpe"):
        self._model = model = SentencePieceProcessor(model_proto=content)
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i): i
            for i in all_ids
            if not any(f(i) for f in special_checks)
        }
        self._byte_ids = {
            int(model.id_to_piece(i)[1:-1], 16): i
            for i in filter(model.is_byte, all_ids)
        }
        self._paths = LatticeSegmenter(pieces, [model.get_score(i) for i in all_ids])
        self._relax = (
            self._paths.merged_path
            if model_type == "bpe"
            else self._paths.likeliest_path
        )
        self._cuts = _splittable_byte_pairs(pieces)
        self._cache = SegmentCache(self._encode_segments)

        surfaces = {
            i: text.replace(_SPACE_MARKER, " ").encode() for text, i in pieces.items()
        }
        self._has_prefix = np.array(
            [surfaces.get(i, b"").startswith(b" ") for i in all_ids]
        )
        self._has_prefix &= model.normalize("a").startswith(_SPACE_MARKER)
        surfaces |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surfaces = pa.array([surfaces.get(i, b"") for i in all_ids])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._model.normalize(text) for text in texts.fill_null("").to_pylist()
        ]
        segments = Segments.cut(pa.array(normalized, pa.string()), self._find_cuts)
        ids = segments.join_by_text(self._cache.ids_of(segments.strings()))
        return ids if self._byte_ids else _collapse_runs(ids, self._model.unk_id())

    def decode(self, lists: pa.ListArray) -> pa.StringArray:
        ids = pc.list_flatten(lists).fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        has_text = get_lengths(self._surfaces)[ids] > 0
        ids, offsets = (
            ids[has_text],
            sizes_to_offsets(has_text)[sizes_to_offsets(get_lengths(lists))],
        )
        joined = pc.binary_join(
            as_lists(self._surfaces.take(ids), offsets), b""
        ).to_pylist()
        # Strip the dummy prefix space added during encoding.
        texts = (
            text[1:] if text and self._has_prefix[ids[start]] else text
            for text, start in zip(joined, offsets)
        )
        return pa.array(
            [text.decode(errors=_DECODE_ERROR_HANDLER) for text in texts], pa.string()
        )

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        return self._cuts.take(byte_pairs(data))

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        sizes = np.fromiter(map(len, segments), np.int64) + len(_SEPARATOR)
        return pa.concat_arrays(
            self._encode_joined(
                _SEPARATOR.join([*segments[start:stop], ""]), sizes[start:stop]
            )
            for start, stop in chunk_ranges(sizes, _INDEXED_CHARACTERS)
        )

    def _encode_joined(self, text: str, sizes: np.ndarray) -> pa.ListArray:
        """Encode concatenated segments of the given sizes, each ending in the separator."""
        path = np.array(self._relax(self._paths.lattice(text)), np.int32)
        ends = np.cumsum(np.array(self._paths.lengths)[path])
        separators = np.searchsorted(ends, np.cumsum(sizes))
        counts = np.ones(len(path), np.int64)
        counts[separators] = 0
        unmatched = np.flatnonzero((path == NO_PIECE) & (counts > 0))
        fallback_ids = [
            self._stand_in(text[end - 1]) for end in ends[unmatched].tolist()
        ]
        counts[unmatched] = [len(ids) for ids in fallback_ids]
        ids = np.repeat(path, counts)
        ids[ids == NO_PIECE] = [piece for pieces in fallback_ids for piece in pieces]
        return as_lists(
            ids, sizes_to_offsets(counts)[np.concatenate([[0], separators])]
        )

    def _stand_in(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._model.unk_id()]
        return [self._byte_ids[byte] for byte in character.encode()]


def _splittable_byte_pairs(pieces: dict[str, int]) -> np.ndarray:
    """Return a mask of byte pairs that occur in no piece and span a character boundary."""
    splittable = np.ones((256, 256), bool)
    splittable[:, 0x80:0xC0] = False
    data = np.frombuffer(_SEPARATOR.join(pieces).encode(), np.uint8)
    within_piece = (data[:-1] != ord(_SEPARATOR)) & (data[1:] != ord(_SEPARATOR))
    splittable.ravel()[byte_pairs(data)[within_piece]] = False
    return splittable.ravel()


def _collapse_runs(lists: pa.ListArray, piece_id: int) -> pa.ListArray:
    """Collapse consecutive occurrences of `piece_id` within each list into one."""
    ids = pc.list_flatten(lists).to_numpy()
    offsets = sizes_to_offsets(get_lengths(lists))
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != piece_id) | (ids[:-1] != piece_id)
    keep_mask[offsets] = True
    return as_lists(ids[keep_mask[:-1]], sizes_to_offsets(keep_mask[:-1])[offsets])

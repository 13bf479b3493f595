"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Misses fall
through to the second tier, a per-worker cache in front of the tokenizer. Counting is a single
narrow transformation. The table is built by an earlier pass that pre-aggregates frequencies over
all documents within each partition, so only a bounded number of rows per partition is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from blotter.llm.batches import (
    split_batches,
    get_lengths,
    map_column,
    mix_bits,
    sizes_to_offsets,
)
from blotter.llm.pretokens import CachedTokenizer, split_pretokens
from blotter.llm.segments import SharedTokenizer
from blotter.shipping import ship_package

# A key is two 64-bit words: the pre-token's bytes, with its length in the last byte.
_KEY_BYTES = 15
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

_PROBES = 2


def _pack_segment_keys(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack segments of up to 15 bytes into exact keys. Longer segments never match an entry."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    word_view = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), _KEY_BYTES + 1)
    head = word_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
    tail = word_view[starts + 8] & _BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return head, tail | (sizes.astype(np.uint64) << 56)


@dataclass(frozen=True)
class LengthTable:
    """An open-addressing hash table from short pre-tokens to token counts, at 17 bytes per slot.

    It stores full keys, so there are no false positives. An entry with no free slot within two
    probes is omitted and handled by the second tier.
    """

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, pretokens: list[str], lengths: np.ndarray) -> "LengthTable":
        """Build a table from distinct pre-tokens of up to 15 bytes, in order of priority."""
        num_slots = 1 << (2 * len(pretokens)).bit_length()
        table = cls(
            *(np.zeros(num_slots, dtype) for dtype in (np.uint64, np.uint64, np.int8))
        )
        encoded = [pretoken.encode() for pretoken in pretokens]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        head, tail = _pack_segment_keys(
            data, sizes_to_offsets(np.fromiter(map(len, encoded), np.int64))
        )
        pending = np.arange(len(pretokens))
        for probe in range(_PROBES):
            slot = table._slots(head[pending], tail[pending], probe)
            slot, first_indices = np.unique(slot, return_index=True)
            is_free = table.tails[slot] == 0
            slot = slot[is_free]
            inserted = pending[first_indices[is_free]]
            table.heads[slot], table.tails[slot] = head[inserted], tail[inserted]
            table.lengths[slot] = lengths[inserted]
            pending = np.setdiff1d(pending, inserted, assume_unique=True)
        return table

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the token count of each segment, or -1 if it is not in the table."""
        head, tail = _pack_segment_keys(data, bounds)
        token_counts = np.full(len(head), -1, np.int64)
        missing = np.arange(len(head))
        for probe in range(_PROBES):
            slot = self._slots(head, tail, probe)
            hit = (self.heads[slot] == head) & (self.tails[slot] == tail)
            token_counts[missing[hit]] = self.lengths[slot[hit]]
            missing = missing[~hit]
            head = head[~hit]
            tail = tail[~hit]
        return token_counts

    def _slots(self, head: np.ndarray, tail: np.ndarray, probe: int) -> np.ndarray:
        return (mix_bits(head + mix_bits(tail)).view(np.int64) + probe) & (
            len(self.heads) - 1
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text_col: str = "text",
    table_entries: int = 250_000,
) -> DataFrame:
    """Replace the text column with `n_bytes` (its UTF-8 size) and `n_tokens` (its token count).

    No special tokens are added; any that appear in the text count as one token each. The broadcast
    table holds at most `table_entries` pre-tokens, the most frequent according to per-partition
    frequency lists of that size. This setting only affects which tier serves a lookup, never the
    resulting counts.

    Null or empty texts have zero bytes and zero tokens, and long texts are not truncated. Returns
    one row per input row, including duplicates. Other columns are preserved unless their names
    collide with the output columns.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file, CachedTokenizer)
    texts = docs.select(col(text_col))
    table = spark.sparkContext.broadcast(
        _build_length_table(texts, tokenizer, table_entries)
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        segments = split_pretokens(texts)
        lengths = table.value.look_up(segments.data, segments.bounds)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = get_lengths(
            tokenizer.get().cache.ids_of(segments.strings().take(misses))
        )
        return [get_lengths(texts), segments.sum_by_text(lengths)]

    return map_column(docs, text_col, count_batch, "n_bytes bigint, n_tokens bigint")


def _top_by_frequency(counts: pa.Table, max_entries: int) -> pa.Table:
    keys = [name for name in counts.column_names if name != "uses"]
    totals = counts.group_by(keys, use_threads=False).aggregate([("uses", "sum")])
    totals = totals.rename_columns({"uses_sum": "uses"}).select(counts.column_names)
    return totals.sort_by([("uses", "descending")]).slice(0, max_entries)


def _build_length_table(
    texts: DataFrame, tokenizer: SharedTokenizer[CachedTokenizer], max_entries: int
) -> LengthTable:
    """Build the lookup table by merging per-partition counts and encoding the top pre-tokens."""

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_counts = pa.schema(
            {"pretoken": pa.string(), "uses": pa.int64()}
        ).empty_table()
        for chunk in split_batches(batches):
            pretokens = split_pretokens(chunk.column(0)).strings()
            value_counts = pretokens.filter(
                get_lengths(pretokens) <= _KEY_BYTES
            ).value_counts()
            chunk_counts = pa.table(value_counts.flatten(), schema=top_counts.schema)
            top_counts = _top_by_frequency(
                pa.concat_tables([top_counts, chunk_counts]), max_entries
            )
        yield from top_counts.to_batches()

    def encode_batch(pretokens: pa.Array) -> list[pa.Array | np.ndarray]:
        return [
            pretokens,
            get_lengths(tokenizer.get().encode_each(pretokens.to_pylist())),
        ]

    ship_package(texts.sparkSession)
    top_pretokens = (
        texts.mapInArrow(count_pretokens, "pretoken string, uses bigint")
        .groupBy("pretoken")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), "pretoken")
        .limit(max_entries)
    )
    encoded = map_column(
        top_pretokens, "pretoken", encode_batch, "pretoken string, length bigint"
    )
    entries = encoded.toArrow().sort_by([("uses", "descending")])
    return LengthTable.build(
        entries["pretoken"].to_pylist(), entries["length"].to_numpy()
    )

"""Segment-level tokenization: split text where no token can span and encode each segment once.

Most of any corpus consists of a few hundred thousand distinct words, so a worker that caches
their token ids only runs its tokenizer on a small fraction of the text.
"""

import hashlib
import os
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from blotter.llm.batches import as_lists, get_lengths, sizes_to_offsets

_MAX_VOCABULARY_BYTES = 64 << 20

# Above this size, a worker's cache evicts the least frequently used half of its entries.
_CACHE_BYTES = 24 << 20
_MAX_CACHED_SEGMENT_LENGTH = 64

_tokenizer_cache: dict[Hashable, object] = {}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer[T]:
    """A tokenizer that each Python worker builds once, from a broadcast vocabulary file.

    The file only has to exist on the driver. Each worker reuses its most recently used tokenizer,
    including its cache, across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        build: Callable[..., T],
        *options: Hashable,
    ):
        if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary file")
        content = Path(path).read_bytes()
        self._content = spark.sparkContext.broadcast(content)
        self._recipe = (build, options, hashlib.sha256(content).digest())

    def get(self) -> T:
        if (tokenizer := _tokenizer_cache.get(self._recipe)) is None:
            build, options, _ = self._recipe
            _tokenizer_cache.clear()
            tokenizer = _tokenizer_cache[self._recipe] = build(
                self._content.value, *options
            )
        return tokenizer


@dataclass(frozen=True)
class Segments:
    """Texts concatenated into one UTF-8 buffer and split into segments.

    Segment `i` is `data[bounds[i]:bounds[i + 1]]`, and text `t` has the segments from `firsts[t]`
    up to `firsts[t + 1]`.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
    ) -> "Segments":
        """Split at text boundaries and between each pair of bytes flagged by `find_splits`."""
        texts = texts.fill_null("").cast(pa.binary())
        joined = pc.binary_join(as_lists(texts, np.array([0, len(texts)])), b"")[0]
        data = np.frombuffer(joined.as_py(), np.uint8)
        text_bounds = sizes_to_offsets(get_lengths(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = find_splits(data)
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(data, bounds.astype(np.int32), np.searchsorted(bounds, text_bounds))

    def strings(self) -> pa.StringArray:
        buffers = pa.py_buffer(self.bounds), pa.py_buffer(self.data)
        return pa.StringArray.from_buffers(len(self.bounds) - 1, *buffers)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-segment values for each text."""
        return np.diff(sizes_to_offsets(values)[self.firsts])

    def join_by_text(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-segment lists for each text."""
        return as_lists(lists.values, lists.offsets.to_numpy()[self.firsts])


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Return each pair of adjacent bytes as an index into a flattened 256 x 256 table."""
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


class SegmentCache:
    """A per-worker LFU cache from segments to token ids, bounded by its size in bytes."""

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = _CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def ids_of(self, segments: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each segment, encoding each distinct cache miss once."""
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary
        codes = dict_encoded.indices.to_numpy()
        # Build the hash table on the batch, since it is the smaller side.
        matches = pc.index_in(self._segments, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[hits]] = hits
        if (misses := np.flatnonzero(cache_indices < 0)).size:
            cache_indices[misses] = len(self._segments) + np.arange(len(misses))
            self._add(distinct.take(misses))
        self._uses[cache_indices] += np.bincount(codes, minlength=len(distinct))
        ids = self._ids.take(cache_indices).take(codes)
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            self._thin_out()
        return ids

    def _add(self, segments: pa.StringArray) -> None:
        ids = self._encode(segments.to_numpy(zero_copy_only=False).tolist())
        self._segments = pa.concat_arrays([self._segments, segments])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._uses = np.pad(self._uses, (0, len(segments)))

    def _thin_out(self) -> None:
        eligible = np.flatnonzero(
            get_lengths(self._segments) <= _MAX_CACHED_SEGMENT_LENGTH
        )
        retained = eligible[
            np.argsort(-self._uses[eligible], kind="stable")[: len(eligible) // 2]
        ]
        self._segments, self._ids = self._segments.take(retained), self._ids.take(
            retained
        )
        # Decay the counts so that words from a new language or source can displace stale entries.
        self._uses = self._uses[retained] // 2

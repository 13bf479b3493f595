"""Store a corpus as a single token id stream in patched frame-of-reference (PFOR) binary files.

A store is a directory of `.pfor` files plus a Parquet `manifest` table that lists them in order.
Each file holds the token blocks of consecutive documents, followed by a little-endian int64 index:

    blocks | block byte offsets (n_blocks + 1) | document ids
           | document token offsets (n_docs + 1) | n_blocks, n_docs | magic

Each task attempt writes its own file. The manifest is written last and lists only the attempts
that Spark accepted, so a lost executor or cancelled job never leaves a partially committed store.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col

from blotter.llm.batches import (
    as_lists,
    split_batches,
    get_lengths,
    sizes_to_offsets,
    chunk_ranges,
)
from blotter.llm.patched_blocks import IDS_PER_BLOCK, decode_blocks, encode_blocks
from blotter.llm.pretokens import CachedTokenizer
from blotter.llm.segments import SharedTokenizer
from blotter.shipping import ship_package
from blotter.sources.storage import exists, qualify_path

_MAGIC = b"PFOR\x00\x00\x00\x01"
_FOOTER = struct.Struct("<qq8s")
_FILE_SUMMARY_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)


def write_tokenized(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    *,
    end_id: int | None = None,
    percentile: float = 90,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize full documents and write their token ids in ascending document id order.

    `end_id` is appended to each document. `percentile` is the percentage of a block's ids that must
    fit its bit width; the rest are stored as exceptions. `store_dir` must be accessible to PyArrow
    file systems on the executors and must not already contain a store. Returns the manifest.

    A null or empty text produces only the end id. Rows with duplicate document ids are all written,
    ordered by text; rows with a null id cannot be ordered and are dropped. Other columns are
    ignored, and empty input produces a store with no token files.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file, CachedTokenizer)
    df = docs.select(col(id_col).cast("bigint"), col(text_col))
    return _write_store(
        df, store_dir, lambda texts: tokenizer.get().encode(texts), end_id, percentile
    )


def write_token_ids(
    docs: DataFrame,
    store_dir: str,
    *,
    end_id: int | None = None,
    percentile: float = 90,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Write already tokenized documents, skipping null token ids. See `write_tokenized`."""
    ids = array_compact(col(ids_col).cast("array<int>"))
    df = docs.select(col(id_col).cast("bigint"), ids)
    return _write_store(
        df, store_dir, lambda token_lists: token_lists, end_id, percentile
    )


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each file's document range, document and token counts, and `start` token offset."""
    return spark.read.parquet(f"{store_dir}/manifest")


def read_token_store(
    spark: SparkSession, store_dir: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read all documents as `doc_id`, `start` (token offset in the stream) and `ids`.

    With `as_bytes`, `ids` is a binary value of little-endian 32-bit integers instead of an array.
    """
    ship_package(spark)
    root = qualify_path(spark, store_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = FileSystem.from_uri(f"{root}/{entry['file']}")
            with file_system.open_input_file(path) as source:
                for doc_ids, offsets, ids in TokenFile(source).documents():
                    values = (_as_binary if as_bytes else as_lists)(
                        ids, offsets - offsets[0]
                    )
                    starts = offsets[:-1] + entry["start"]
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "start": starts, "ids": values}
                    )

    files = read_manifest(spark, store_dir).select("file", "start")
    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return files.repartition(max(files.count(), 1)).mapInArrow(read_partition, schema)


class TokenFile:
    """Random-access reader for an open token file, for Spark tasks and training data loaders."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - _FOOTER.size
        n_blocks, n_docs, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, index_end)
        )
        if magic != _MAGIC:
            raise ValueError("Not a complete token file")
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(source.read_at(index_size, index_end - index_size), "<i8")
        sections = np.split(index, [n_blocks + 1, n_blocks + 1 + n_docs])
        self._block_starts, self.doc_ids, self.doc_starts = sections

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return this file's token ids in [start, stop), reading only the required blocks."""
        if start >= stop:
            return np.zeros(0, np.int32)
        first_block, n_skipped = divmod(start, IDS_PER_BLOCK)
        offsets = self._block_starts[first_block : (stop - 1) // IDS_PER_BLOCK + 2]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        decoded = decode_blocks(data, offsets[:-1] - offsets[0])
        return decoded[n_skipped : n_skipped + stop - start].view(np.int32)

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all documents in chunks of (document ids, offsets in this file, token ids)."""
        for start, stop in chunk_ranges(4 * np.diff(self.doc_starts)):
            offsets = self.doc_starts[start : stop + 1]
            yield self.doc_ids[start:stop], offsets, self.ids(offsets[0], offsets[-1])


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        *map(pa.py_buffer, ((4 * offsets).astype(np.int32), ids.astype("<i4"))),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _FileWriter:
    """Streams blocks to a file. Only the index and less than one block of ids stay in memory."""

    def __init__(self, sink: pa.NativeFile, percentile: float):
        self._sink, self._percentile = sink, percentile
        self._pending = np.zeros(0, np.int32)
        self._block_sizes = [np.zeros(0, np.int64)]
        self._doc_ids = []
        self._doc_sizes = []

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._doc_sizes.append(sizes)
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            ids, [len(ids) - len(ids) % IDS_PER_BLOCK]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int]:
        """Write the last block, index and footer, and return the file's manifest statistics."""
        self._write_blocks(self._pending)
        block_starts = sizes_to_offsets(np.concatenate(self._block_sizes))
        doc_ids = np.concatenate(self._doc_ids)
        doc_starts = sizes_to_offsets(np.concatenate(self._doc_sizes))
        self._sink.write(
            np.concatenate([block_starts, doc_ids, doc_starts]).astype("<i8")
        )
        self._sink.write(_FOOTER.pack(len(block_starts) - 1, len(doc_ids), _MAGIC))
        return {
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_docs": len(doc_ids),
            "n_tokens": doc_starts[-1],
        }

    def _write_blocks(self, ids: np.ndarray) -> None:
        if len(ids):
            data, sizes = encode_blocks(ids, self._percentile)
            self._sink.write(data)
            self._block_sizes.append(sizes)


def _write_store(
    df: DataFrame,
    store_dir: str,
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int | None,
    percentile: float,
) -> DataFrame:
    """Write (id, content) rows to a store, encoding after the sort to avoid encoding twice."""
    spark = df.sparkSession
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    if exists(spark, f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} holds a token store already")
    ship_package(spark)
    root = qualify_path(spark, store_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = (
            f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.pfor"
        )
        file_system, path = FileSystem.from_uri(root)
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{file_name}") as sink:
            writer = _FileWriter(sink, percentile)
            for chunk in chain([first_chunk], chunks):
                token_lists = encode(chunk["content"])
                sizes, ids = (
                    get_lengths(token_lists),
                    pc.list_flatten(token_lists).to_numpy(),
                )
                if end_id is not None:
                    sizes, ids = sizes + 1, np.insert(ids, np.cumsum(sizes), end_id)
                writer.add(chunk["doc_id"].to_numpy(), sizes, ids)
            summary = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": file_name, **summary}])

    sorted_df = (
        df.toDF("doc_id", "content")
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "content")
    )
    # Collects at most one row per task to the driver.
    files = (
        sorted_df.mapInArrow(write_partition, _FILE_SUMMARY_SCHEMA)
        .toArrow()
        .sort_by("file")
    )
    starts = pa.array(sizes_to_offsets(files["n_tokens"].to_numpy())[:-1])
    manifest = spark.createDataFrame(files.append_column("start", starts))
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{store_dir}/manifest")
    return read_manifest(spark, store_dir)

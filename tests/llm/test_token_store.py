import shutil
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.batches import sizes_to_offsets
from blotter.llm.patched_blocks import decode_blocks, encode_blocks
from blotter.llm.segments import tokenizer_path
from blotter.llm.token_store import (
    TokenFile,
    read_token_store,
    write_token_ids,
    write_tokenized,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import DOCUMENT_SCHEMA, mixed_documents


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 900),
    st.integers(0, 32),
    st.lists(st.integers(0, 2**32 - 1), max_size=40),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_round_trip_at_every_bit_width(count, bit_width, outliers, percentile):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 1 << bit_width, count)
    ids[rng.integers(0, count, len(outliers))] = outliers
    data, sizes = encode_blocks(ids, percentile)
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[:count].tolist()
        == ids.tolist()
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    ids = np.tile([1000, 1001, 1002, 1003], 64)
    ids[5] = 1000 + 0x1234 * 4 + 1
    data, _ = encode_blocks(ids, 90)
    header = b"\xe8\x03\0\0\x02\x01\x02"
    packed = bytes([0b11100100] * 64)
    patch = b"\x05\x34\x12"
    assert data.tobytes() == header + packed + patch


def test_tokenized_documents_round_trip_in_doc_id_order(any_spark, out_dir):
    path, docs = tokenizer_path("word_bpe_49k.json"), mixed_documents()
    docs_df = any_spark.createDataFrame([*docs[::-1], (None, "no id")], DOCUMENT_SCHEMA)
    manifest_df = write_tokenized(
        docs_df.selectExpr("*", "1 AS content"), out_dir, path, end_id=2
    )
    reference, docs = Tokenizer.from_file(path), sorted(docs, key=lambda doc: doc[0])
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in docs
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc[0], offset, token_ids)
        for doc, offset, token_ids in zip(docs, offsets, ids)
    ]
    assert sorted(collect_rows(read_token_store(any_spark, out_dir))) == expected
    assert manifest_df.groupBy().sum("n_docs").first()[0] == len(docs)


def test_token_file_supports_range_reads(spark, out_dir):
    ids = list(range(5, 3000, 3))
    docs = [(1, ids[:400]), (2, None), (3, []), (4, [None, *ids[400:]])]
    ids_df = spark.createDataFrame(docs, "doc_id long, ids array<int>")
    [(file_name, *_)] = collect_rows(write_token_ids(ids_df, out_dir))
    with pa.OSFile(f"{out_dir}/{file_name}") as source:
        token_file = TokenFile(source)
        assert token_file.doc_starts.tolist() == [0, 400, 400, 400, len(ids)]
        for start, stop in [(0, 1), (255, 257), (256, 512), (700, len(ids)), (9, 9)]:
            assert token_file.ids(start, stop).tolist() == ids[start:stop]


def test_ignores_files_from_failed_attempts_and_rejects_overwrite(spark, tmp_path):
    store_dir = str(tmp_path / "with space")
    ids_df = spark.createDataFrame([(7, [1, 2])], "doc_id long, ids array<int>")
    write_token_ids(ids_df, store_dir)
    shutil.copy(
        next(Path(store_dir).glob("*.pfor")), f"{store_dir}/part-00000000-lost.pfor"
    )
    assert_same_rows(
        read_token_store(spark, store_dir, as_bytes=True), [(7, 0, b"\1\0\0\0\2\0\0\0")]
    )
    with pytest.raises(FileExistsError):
        write_token_ids(ids_df, store_dir)


def test_empty_input_writes_empty_store(spark, out_dir):
    write_tokenized(
        spark.createDataFrame([], DOCUMENT_SCHEMA),
        out_dir,
        tokenizer_path("word_bpe_49k.json"),
    )
    assert read_token_store(spark, out_dir).count() == 0

"""End-to-end tests from documents to token IDs, using synthetic junk and duplicate texts."""

from collections import Counter

import pytest

import corpus_pipeline
from blotter.llm.queries import PIECE_MODEL
from blotter.llm.segments import tokenizer_path
from blotter.llm.sentence_pieces import decode_pieces
from blotter.sources.storage import materialize
from blotter.sources.tables import table_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import generate_prose, generate_words

# The last three column names collide with columns the stages use internally.
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, score string, size int, document int"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (n, text, None, (None, "a", "b", "a")[n % 4], "own", -1, 5) for n, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        table_path(data_dir, "documents")
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        table_path(data_dir, "labels")
    )
    return spark.read.parquet(table_path(data_dir, "documents"))


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, out_dir):
    clean = [
        (n, generate_prose(20_000 if n == 7 else 400 + n % 50, n)) for n in range(300)
    ]
    junk = [(n, "!! ".join(generate_words(400, n)).upper()) for n in range(300, 360)]
    duplicates = [
        (400, clean[0][1]),
        (401, clean[1][1] + "one more word"),
        clean[2],
        clean[2],
    ]
    labels = [(n, int(n < 300)) for n in range(0, 360, 2)]
    outputs = [
        write_corpus(
            spark, out_dir, [*clean, *junk, *duplicates, (500, None), (501, "")], labels
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], out_dir)))
    docs_df, filtered_df, deduped_df, mixed_df, encoded_df = outputs

    assert all(
        df.dtypes == docs_df.dtypes for df in (filtered_df, deduped_df, mixed_df)
    )
    assert_same_rows(
        filtered_df.filter("doc_id < 500").select("doc_id", "text"), clean + duplicates
    )
    assert_same_rows(deduped_df.filter("doc_id < 500").select("doc_id", "text"), clean)
    assert set(collect_rows(mixed_df)) < set(collect_rows(deduped_df))
    word_counts = Counter()
    for source, text in collect_rows(mixed_df.select("source", "text")):
        word_counts[source] += len(text.split())
    shares = [word_counts[source] / word_counts.total() for source in ("a", "b", None)]
    assert shares == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.01)
    assert_same_rows(
        decode_pieces(encoded_df, tokenizer_path(PIECE_MODEL)).select(docs_df.columns),
        collect_rows(mixed_df),
    )
    assert_same_rows(corpus_pipeline.run(spark, out_dir), collect_rows(encoded_df))


def test_empty_corpus_returns_no_rows(spark, out_dir):
    write_corpus(spark, out_dir, [], [])
    assert corpus_pipeline.run(spark, out_dir).count() == 0

"""Validate queries on the sample tables against SQL, reference tokenizers or held-out labels."""

import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.crosscheck import get_duckdb_sql
from blotter.llm import queries
from blotter.llm.segments import tokenizer_path
from blotter.sources.tables import table_path
from tests.compare import assert_same_rows, collect_rows


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        table_path(data_dir, table_name), columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "query", [queries.embedding_groups, queries.best_matches, queries.document_groups]
)
def test_query_matches_duckdb(spark, sample_dir, query):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(table_path(sample_dir, table_name)).create_view(
            table_name
        )
    expected = connection.sql(get_duckdb_sql(query))
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir, texts):
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    ids = [
        reference.encode(text, add_special_tokens=False).ids + [2]
        for text in texts.values()
    ]
    digests = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids)
    expected = zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), digests)
    assert_same_rows(queries.packed_token_digests(spark, sample_dir), expected)


def test_token_counts_and_piece_ids_match_reference_tokenizers(
    spark, sample_dir, texts
):
    reference = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counts = (
        (n, len(text.encode()), len(reference.encode(text)))
        for n, text in texts.items()
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir), [(*c, c[2] > 1024) for c in counts]
    )
    model = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    pieces = [(doc_id, model.encode(text), True) for doc_id, text in texts.items()]
    assert_same_rows(queries.piece_ids(spark, sample_dir).drop("n_tokens"), pieces)


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (n, url, text := extract_article_text(markup), len(text))
        for n, url, markup in pages
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir).drop("n_template_lines"), expected
    )


def test_source_mix_matches_weights(spark, sample_dir, texts):
    sizes = Counter()
    targets = {}
    sampled_sizes = Counter()
    for row in queries.source_mix(spark, sample_dir).collect():
        assert (
            row.size == len(texts[row.doc_id].encode().split())
            and row.taken <= 3 * row.size
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(sizes.total())
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted(sizes))}
    scale = max(targets[source] / weights[source] for source in sizes)
    assert targets == pytest.approx(
        {s: min(scale * weights[s], 3 * sizes[s]) for s in sizes}
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.005)


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_dir, texts):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    scores = collect_rows(queries.quality_scores(spark, sample_dir))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts}
    assert {row[0]: row[1] for row in scores} == held_out
    correct = [
        labels[n] == predicted
        for n, is_held_out, _, predicted in scores
        if is_held_out and n in labels
    ]
    assert len(correct) > 50 and np.mean(correct) >= 0.97

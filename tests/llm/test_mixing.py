import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from blotter.llm.mixing import allocate_capped_targets, compute_mixture, repeat_rows
from tests.compare import assert_same_rows, collect_rows

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, lang string, size long"


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(0)
    sources = rng.choice(["web", "books", "code", None], 6000, p=[0.7, 0.2, 0.02, 0.08])
    langs = np.where(
        rng.random(6000) < np.where(sources == "web", 0.9, 0.5), "en", "de"
    )
    sizes = np.ceil(rng.lognormal(5, 1.2, 6000)).astype(int)
    return list(zip(range(6000), sources.tolist(), langs.tolist(), sizes.tolist()))


def collect_totals(mixed_df, column):
    sums = (F.sum(col("size") * col(factor)) for factor in ("rate", "copies"))
    return collect_rows(mixed_df.groupBy(column, f"{column}_target").agg(*sums))


def test_redistributes_excess_until_no_cap_is_exceeded():
    caps = np.array([100.0, 27, 6, 50])
    assert allocate_capped_targets(np.array([1.0, 2, 3, 0]), caps, 60).tolist() == [
        27,
        27,
        6,
        0,
    ]
    assert allocate_capped_targets(np.array([0.0, 1, 1, 0]), caps, 60).tolist() == [
        0,
        27,
        6,
        0,
    ]


def test_source_totals_approximate_targets_regardless_of_partitioning(
    any_spark, corpus
):
    docs_df = any_spark.createDataFrame(corpus, SIZED_DOCUMENT_SCHEMA)
    weights = {"web": 2, "books": 2, "code": 3, None: 1}
    mixed_df = compute_mixture(docs_df, {"source": weights})
    total_size = sum(row[3] for row in corpus)
    code_size = sum(row[3] for row in corpus if row[1] == "code")
    for source, target, expected_size, sampled_size in collect_totals(
        mixed_df, "source"
    ):
        assert target == pytest.approx(
            3 * code_size
            if source == "code"
            else (total_size - 3 * code_size) * weights[source] / 5
        )
        assert expected_size == pytest.approx(target, rel=1e-8)
        assert sampled_size == pytest.approx(target, rel=1e-3)
    assert (
        mixed_df.filter("copies NOT IN (floor(rate), ceil(rate)) OR copies > 3").count()
        == 0
    )
    assert_same_rows(
        compute_mixture(docs_df.repartition(5), {"source": weights}),
        collect_rows(mixed_df),
    )


def test_balances_sources_and_languages_jointly(spark, corpus):
    weights = {"source": lambda values: [3, 1, 5, 1], "lang": {"en": 1, "de": 1}}
    mixed_df = compute_mixture(
        spark.createDataFrame(corpus, SIZED_DOCUMENT_SCHEMA), weights, budget=0.5
    )
    for _, target, expected_size, sampled_size in collect_totals(
        mixed_df, "source"
    ) + collect_totals(mixed_df, "lang"):
        assert expected_size == pytest.approx(
            target, rel=1e-8
        ) and sampled_size == pytest.approx(target, rel=5e-3)
    rates = {
        row[:2]: row[2]
        for row in collect_rows(mixed_df.select("source", "lang", "rate").distinct())
    }
    assert rates["web", "de"] / rates["web", "en"] == pytest.approx(
        rates["books", "de"] / rates["books", "en"]
    )


def test_rejects_infeasible_targets(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", "en", 10), (2, "b", "de", 10)], SIZED_DOCUMENT_SCHEMA
    )
    with pytest.raises(ValueError, match="cannot all be met"):
        compute_mixture(
            docs_df, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}
        )


def test_handles_edge_case_rows_and_rate_just_below_cap(spark):
    rows = [
        (1, "a", "x", None),
        (2, "empty", "x", 0),
        (3, "unwanted", "x", 399),
        *[(None, "a", "x", 100)] * 2,
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, source string, copies string, size long"
    )
    mixed_df = compute_mixture(docs_df, {"source": {"a": 1, "empty": 1}})
    expected = [(1, 2.995, 0), (2, 0.0, 0), (3, 0.0, 0), *[(None, 2.995, 3)] * 2]
    assert_same_rows(mixed_df.select("doc_id", "rate", "copies"), expected)
    assert (
        collect_rows(repeat_rows(mixed_df.select("source", "copies"))) == [("a",)] * 6
    )
    assert compute_mixture(docs_df.limit(0), {"source": {}}).count() == 0


def test_rounds_rates_per_row_for_duplicate_and_null_ids(spark, corpus):
    rows = [((None, 7, doc_id)[doc_id % 3], *rest) for doc_id, *rest in corpus]
    weights = {"source": {"web": 3, "books": 2, None: 1}}
    mixed_df = compute_mixture(
        spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA), weights
    )
    for _, target, _, sampled_size in collect_totals(mixed_df, "source"):
        assert sampled_size == pytest.approx(target, rel=1e-3)
    by_id = mixed_df.filter("source = 'web'").groupBy(col("doc_id") == 7)
    for _, avg_copies, avg_rate in collect_rows(by_id.agg(avg("copies"), avg("rate"))):
        assert avg_copies == pytest.approx(avg_rate, abs=0.1)

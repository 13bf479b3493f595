import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from blotter.llm.grid_join import find_candidate_run_pairs, find_embedding_duplicates
from blotter.llm.threshold_search import ThresholdSearch, quantize, top_inner_products
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [-math.inf]]


def brute_force_groups(rows, min_cosine):
    matrix = np.array([vector for _, vector in rows])
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= min_cosine
    np.fill_diagonal(adjacency, False)
    ids = [vec_id for vec_id, _ in rows]
    group_ids = connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*adjacency.nonzero())]
    )
    return [
        (n, int(degree), group_ids[n], n == group_ids[n])
        for n, degree in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(
    ("width", "min_cosine", "run_vectors"),
    [(3, 0.999, 70), (7, 0.9, 1200), (64, 0.9, 8192)],
)
def test_duplicate_groups_match_brute_force(any_spark, width, min_cosine, run_vectors):
    rng = np.random.default_rng(width)
    scattered = rng.normal(size=(1200, width))
    cluster = scattered[0] + 0.3 * rng.normal(size=(500, width))
    matrix = np.concatenate(
        [scattered, cluster, np.repeat(scattered[:3], 40, axis=0), 3 * scattered[5:9]]
    )
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    df = any_spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = find_embedding_duplicates(
        df, min_cosine=min_cosine, run_vectors=run_vectors
    )
    assert_same_rows(result_df, brute_force_groups(rows, min_cosine))


def test_distant_runs_are_skipped(spark):
    runs_df = spark.range(300).select(
        col("id").alias("run"), array(col("id") * 0.6).alias("point")
    )
    neighbours = [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    assert_same_rows(find_candidate_run_pairs(runs_df, 1, 1.0), neighbours)


def test_duplicate_detection_handles_edge_case_vectors(spark):
    isolated = list(enumerate([*INVALID_VECTORS, [], [0.0, -0.0], [0.0, -0.0]]))
    linked = [
        (20, [1e300, 1e299]),
        (21, [1e-300]),
        (22, [1.0, 0.0, 0.1]),
        (22, [1.0, 0.0, 0.1]),
    ]
    df = spark.createDataFrame([*isolated, *linked, (None, [1.0])], VECTOR_SCHEMA)
    df = df.selectExpr("*", "1 AS id", "2 AS kept")
    expected = [(n, 0, n, True) for n, _ in isolated] + [
        (n, 3, 20, n == 20) for n, _ in linked
    ]
    assert_same_rows(find_embedding_duplicates(df), [*expected, (None, 0, None, True)])
    assert find_embedding_duplicates(df.limit(0)).count() == 0


def test_vectors_with_duplicate_ids_are_grouped_independently(spark):
    east = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (5, [1.0, 0.2])]
    north = [(3, [0.0, 1.0]), (5, [0.1, 1.0])]
    expected = [(n, 2, 1, n == 1) for n, _ in east] + [
        (n, 1, 3, n == 3) for n, _ in north
    ]
    assert_same_rows(
        find_embedding_duplicates(spark.createDataFrame(east + north, VECTOR_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize(
    ("width", "span", "shard_vectors"), [(2, 3, 100), (16, 60, 250), (3, 10**9, 999)]
)
def test_top_inner_products_match_full_scan(spark, width, span, shard_vectors):
    matrix = np.random.default_rng(width).integers(-span, span, (600, width))
    matrix[100:300], matrix[20] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    expected = []
    for query_id, query in rows[::20]:
        scored = sorted(
            (-math.sumprod(query, vector), n) for n, vector in rows if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:7], 1)
        ]
    queries_df = df.filter("vec_id % 20 = 0")
    result_df = top_inner_products(
        queries_df, df, 7, shard_vectors=shard_vectors, block_queries=12
    )
    assert_same_rows(result_df, expected)


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(0)
    vectors, queries = (np.floor(64 * rng.normal(size=(n, 3))) for n in (20_000, 5))
    queries[0] = 0
    search = ThresholdSearch(vectors, np.arange(len(vectors)), 5)
    scores, _ = search.best(queries, None)
    assert scores.tolist() == np.sort(queries @ vectors.T)[:, :-6:-1].tolist()
    assert search.scored_pairs < 0.15 * len(queries) * len(vectors)


def test_top_inner_products_handle_edge_case_vectors(spark):
    rows = [
        *enumerate([*INVALID_VECTORS, [1e30]]),
        (None, [1.0]),
        (10, [0.5, -0.01]),
        (11, [1.0]),
        (11, [1.0]),
    ]
    df = spark.createDataFrame([*rows, (12, [])], VECTOR_SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS id"
    )
    df = df.withColumn("embedding", quantize(col("embedding"), 64))
    result_df = top_inner_products(df.filter("vec_id <= 10"), df, 20)
    assert result_df.dtypes[1] == ("rank", "int")
    assert sorted(collect_rows(result_df)) == [
        (10, 1, 11, 2048),
        (10, 2, 11, 2048),
        (10, 3, 12, 0),
    ]
    assert top_inner_products(df, df.limit(0), 3).count() == 0
    assert top_inner_products(df.limit(0), df, 3).count() == 0

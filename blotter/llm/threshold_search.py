"""Exact top-k inner products by Fagin's threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, and each task processes one
(block, shard) pair. It sorts its shard once per dimension, scans each list from the end given by
the sign of the query's component, and fully scores every vector it visits. The values at the
current depth give an upper bound on the scores of unseen vectors, and a query stops as soon as
that bound cannot beat its k-th result. The queries in a block advance in lockstep, so they can be
scored with a single matrix multiplication.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from blotter.llm.batches import bind_group_function
from blotter.llm.vectors import as_matrix, is_finite_vector
from blotter.shipping import ship_package

_NO_ROW = np.iinfo(np.int64).max
_SCORES_PER_BATCH = 1 << 20


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to floor(scale * x). Return null for a null or non-finite vector."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    shard_vectors: int = 16_384,
    block_queries: int = 4096,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, or all if there are fewer.

    Both inputs have an id column and an integer array column. The output has `query_id`, `rank`
    (1-based), the candidate's id and `score`. Ties are broken by ascending id.

    A row is dropped if its id, its vector or any component is null, or if the vector's squared
    norm overflows 64 bits, since its scores could too. Shorter vectors are zero-padded. Duplicate
    candidates are ranked separately; queries with the same id share one ranking. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(candidates.sparkSession)
    num_blocks = math.ceil(queries.count() / block_queries) or 1
    num_shards = math.ceil(candidates.count() / shard_vectors) or 1

    def assign_tiles(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ) -> DataFrame:
        df = df.select(
            col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
        )
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        return df.filter(df.id.isNotNull() & (squared_norm < 2.0**63)).select(
            "*",
            lit(bucket_col == "block").alias("is_query"),
            pmod(xxhash64("id"), lit(buckets)).cast("int").alias(bucket_col),
            explode(sequence(lit(0), lit(replicas - 1))).alias(replica_col),
        )

    tile_top_k = (
        assign_tiles(queries, "block", num_blocks, "shard", num_shards)
        .unionByName(assign_tiles(candidates, "shard", num_shards, "block", num_blocks))
        .repartition(num_blocks * num_shards, "block", "shard")
        .groupBy("block", "shard")
        .applyInArrow(
            bind_group_function(_search_tile, k, skip_own_id),
            "query_id long, id long, score long",
        )
    )
    window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return tile_top_k.select(
        "query_id",
        row_number().over(window).alias("rank"),
        tile_top_k.id.alias(id_col),
        "score",
    ).filter(col("rank") <= k)


def _search_tile(k: int, skip_own_id: bool, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    matrix = as_matrix(tile["vector"])
    # Only doubles have fast matrix multiplication, but they are exact only up to 2 ** 53.
    if np.abs(matrix).max() ** 2 * matrix.shape[1] >= 2.0**53:
        matrix = matrix.astype(np.longdouble)
    search = ThresholdSearch(matrix[~is_query], ids[~is_query], k)
    scores, rows = search.best(matrix[is_query], ids[is_query] if skip_own_id else None)
    found = rows != _NO_ROW
    return pa.table(
        {
            "query_id": np.repeat(ids[is_query], found.sum(axis=1)),
            "id": ids[~is_query][rows[found]],
            "score": scores[found].astype(np.int64),
        }
    )


class ThresholdSearch:
    """A per-dimension sorted index over one shard, whose rows must be in ascending id order."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int):
        self._vectors = vectors
        self._ids = ids
        self._k = k
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.scored_pairs = 0

    def best(
        self, queries: np.ndarray, exclude_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k scores and row indices, in descending order of score.

        If given, `exclude_ids` holds one candidate id to skip for each query.
        """
        size = len(self._vectors)
        scores = np.full((len(queries), self._k), -np.inf, queries.dtype)
        rows = np.full(scores.shape, _NO_ROW)
        seen = np.zeros(size, bool)
        active, depth = np.arange(len(queries)), 0
        while active.size and not seen.all():
            weights = queries[active]
            start = depth
            depth = min(size, depth + depth // 2 + 1)
            new_rows = np.flatnonzero(
                self._sorted_access(weights, start, depth) & ~seen
            )
            seen[new_rows] = True
            for batch in np.array_split(
                new_rows, len(new_rows) * len(active) // _SCORES_PER_BATCH + 1
            ):
                products = weights @ self._vectors[batch].T
                self.scored_pairs += products.size
                if exclude_ids is not None:
                    products[exclude_ids[active, None] == self._ids[batch]] = np.nan
                _update_top_k(scores, rows, active, batch, products)
            highest = self._values[size - depth]
            lowest = self._values[depth - 1]
            bound = np.maximum(weights, 0) @ highest + np.minimum(weights, 0) @ lowest
            kth_score = scores[active, -1]
            kth_row = rows[active, -1]
            active = active[
                (bound > kth_score) | (bound == kth_score) & (kth_row >= depth)
            ]
        return scores, rows

    def _sorted_access(self, weights: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return a mask of the rows at depths `start` to `stop` in any list that a query scans."""
        visited = np.zeros(len(self._vectors), bool)
        visited[self._rows[::-1][start:stop, (weights > 0).any(axis=0)]] = True
        visited[self._rows[start:stop, (weights < 0).any(axis=0)]] = True
        # Scan id order as an extra sorted list. It bounds the ids of unseen rows for tie-breaking.
        visited[start:stop] = True
        return visited


def _update_top_k(
    scores: np.ndarray,
    rows: np.ndarray,
    active: np.ndarray,
    batch: np.ndarray,
    products: np.ndarray,
) -> None:
    """Merge the inner products for a batch of rows into the active queries' top k, in place."""
    kth_score = scores[active, -1]
    kth_row = rows[active, -1]
    query, column = np.divmod(
        np.flatnonzero(products >= kth_score[:, None]), max(len(batch), 1)
    )
    score = products[query, column]
    row = batch[column]
    is_better = (score > kth_score[query]) | (row < kth_row[query])
    query = active[query[is_better]]
    score = score[is_better]
    row = row[is_better]
    changed, k = np.unique(query), scores.shape[1]
    query = np.concatenate([np.repeat(changed, k), query])
    score = np.concatenate([scores[changed].ravel(), score])
    row = np.concatenate([rows[changed].ravel(), row])
    order = np.lexsort((row, -score, query))
    top_k = order[np.searchsorted(query[order], changed)[:, None] + np.arange(k)]
    scores[changed], rows[changed] = score[top_k], row[top_k]

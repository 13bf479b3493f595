"""Near-duplicate embedding detection using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
and orthogonal projection never increases that distance. Vectors are sorted by their cell in a grid
of width epsilon over the leading principal components. The sequence is then self-joined
recursively: two intervals are split further only if their bounding boxes are within epsilon. The
upper levels of the recursion are Spark joins of intervals. The lower levels execute in one task per
pair of runs, where a run is a block of consecutive vectors.

The join is exact, but pruning depends on the data. If vectors are spread evenly over many
dimensions, no interval pair can be pruned and all blocks are multiplied.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    floor,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.llm.batches import as_lists, split_batches, map_column, bind_group_function
from blotter.llm.vectors import as_matrix, is_finite_vector
from blotter.operators.components import connected_components, merge_roots
from blotter.operators.joins import join_lookup
from blotter.operators.ordered import add_row_numbers
from blotter.shipping import ship_package
from blotter.sources.storage import materialize, release_materialized

# PCA uses at most this many leading vector dimensions. The join is exact for any choice of axes.
_MAX_PCA_FEATURES = 1024

# Each Spark join splits an interval of runs into 2 ** _SPLIT_BITS subintervals.
_SPLIT_BITS = 4

_LEAF_SIZE = 512

# Rounding tolerance for the bounding box checks and the single-precision prefilter.
_TOLERANCE = 1e-3


def find_embedding_duplicates(
    vectors_df: DataFrame,
    *,
    min_cosine: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    grid_dimensions: int = 8,
    run_vectors: int = 8192,
) -> DataFrame:
    """Link and cluster vectors whose double-precision cosine similarity is at least `min_cosine`.

    Returns each row's id, `n_links` (number of directly linked rows), `component_id` (lowest id in
    its connected component) and `kept` (whether its id equals `component_id`). Each task loads two
    runs of `run_vectors` vectors and emits link counts and a spanning forest, so the pairs in a
    dense cluster are never materialized.

    A vector that is null, empty or zero, has a null or non-finite element, or has no id is kept
    with no links. Shorter vectors are zero-padded. Identical vectors, including duplicate rows,
    link to each other and are deduplicated before comparison. Different vectors that share an id
    are evaluated independently. Other columns are ignored, and empty input returns no rows.
    """
    df = vectors_df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    is_valid = is_finite_vector(df.vector) & exists("vector", lambda x: x != 0)
    digest = struct(
        xxhash64("vector").alias("a"), xxhash64(lit(1), "vector").alias("b")
    )
    df = df.withColumn("digest", when(is_valid & df.id.isNotNull(), digest))
    distinct_df = materialize(
        df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )

    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    sorted_df = _sort_by_grid_cell(distinct_df, epsilon, grid_dimensions)
    links_df = materialize(_join_sequence(sorted_df, min_cosine, epsilon, run_vectors))
    components_df = _assign_components(sorted_df, links_df)
    release_materialized(distinct_df, links_df)
    component_id = coalesce("component", "id")
    return join_lookup(df.drop("vector"), components_df, ["digest"], "left").select(
        col("id").alias(id_col),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _sort_by_grid_cell(
    distinct_df: DataFrame, epsilon: float, dimensions: int
) -> DataFrame:
    """Add each vector's PCA projection (`point`) and row number in grid order (`position`)."""
    mean, axes = _compute_principal_axes(distinct_df.select("vector"), dimensions)

    def project(vectors: pa.Array) -> list[pa.Array]:
        points = (_leading_components(vectors, len(mean)) - mean) @ axes
        return [as_lists(points.ravel(), np.arange(len(points) + 1) * axes.shape[1])]

    projected_df = map_column(
        distinct_df.withColumn("point", col("vector")),
        "point",
        project,
        "point array<double>",
    ).withColumn("cell", transform("point", lambda x: floor(x / epsilon)))
    return add_row_numbers(
        projected_df, ["cell", "point", "first_id"], "position"
    ).drop("cell")


def _join_sequence(
    sorted_df: DataFrame, min_cosine: float, epsilon: float, run_vectors: int
) -> DataFrame:
    """Self-join the vectors, returning `position`, `links` and `root` per task and linked vector.

    `links` is the vector's link count within the task and `root` is the lowest reachable position.
    """
    run_id = floor((col("position") - 1) / run_vectors)
    runs_df = sorted_df.select(
        "position", "copies", "vector", "point", run_id.alias("run")
    )
    (dimensions,) = sorted_df.select(size("point")).first() or (1,)
    pairs_df = find_candidate_run_pairs(runs_df, dimensions, epsilon)
    keys_df = pairs_df.withColumn(
        "run", explode(array_distinct(array("first", "second")))
    )
    return (
        runs_df.join(keys_df, "run")
        .repartition(max(pairs_df.count(), 1), "first", "second")
        .groupBy("first", "second")
        .applyInArrow(
            bind_group_function(_join_runs, min_cosine, epsilon),
            "position bigint, links bigint, root bigint",
        )
    )


def _assign_components(sorted_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the link count and connected component id of each `digest` with at least one link."""
    labels_df = connected_components(links_df.select("position", "root")).toDF(
        "position", "label"
    )
    counts_df = links_df.groupBy("position").agg(F.sum("links").alias("links"))
    matched_df = materialize(
        sorted_df.join(counts_df, "position", "left")
        .join(labels_df, "position", "left")
        .select(
            *("digest", "first_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
            coalesce("label", "position").alias("label"),
        )
        .filter("links > 0")
    )
    min_ids_df = materialize(
        matched_df.groupBy("label").agg(F.min("first_id").alias("component"))
    )
    result_df = materialize(
        join_lookup(matched_df, min_ids_df, ["label"]).drop("label", "first_id")
    )
    release_materialized(matched_df, min_ids_df)
    return result_df


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow and underflow in norms, preserving cosines."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _leading_components(vectors: pa.Array, width: int) -> np.ndarray:
    normalized = _normalize_rows(_rescale_rows(as_matrix(vectors)))[:, :width]
    return np.pad(normalized, ((0, 0), (0, width - normalized.shape[1])))


def _compute_principal_axes(
    df: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the unit vectors and a matrix with their top principal axes as columns."""
    width = min(df.agg(F.max(size("vector"))).first()[0] or 1, _MAX_PCA_FEATURES)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for chunk in split_batches(batches):
            augmented = np.insert(
                _leading_components(chunk.column(0), width), 0, 1.0, axis=1
            )
            moments += augmented.T @ augmented
        indices = np.flatnonzero(moments)
        yield pa.record_batch({"entry": indices, "moment": moments.flat[indices]})

    ship_package(df.sparkSession)
    partial_sums_df = df.mapInArrow(accumulate_moments, "entry bigint, moment double")
    indices, sums = partial_sums_df.groupBy("entry").sum("moment").toArrow().columns
    moments = np.zeros((width + 1, width + 1))
    moments.flat[indices.to_numpy()] = sums.to_numpy()
    moments /= max(moments[0, 0], 1)
    mean = moments[0, 1:]
    axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean)).eigenvectors
    return mean, axes[:, ::-1][:, :dimensions].copy()


def find_candidate_run_pairs(
    runs_df: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the run pairs (`first` <= `second`) whose bounding boxes are within `epsilon`.

    Starting from the full sequence, each level splits the interval pairs not yet pruned.
    """
    axes = range(dimensions)

    def merge_boxes(df: DataFrame, low_col: str, high_col: str) -> DataFrame:
        return df.groupBy("run").agg(
            array(*(F.min(col(low_col)[axis]) for axis in axes)).alias("low"),
            array(*(F.max(col(high_col)[axis]) for axis in axes)).alias("high"),
        )

    def gap(axis: int, side: str, other_side: str) -> Column:
        return col(f"{side}_low")[axis] - col(f"{other_side}_high")[axis]

    boxes_df = materialize(merge_boxes(runs_df, "point", "point"))
    gaps = (
        greatest(gap(a, "first", "second"), gap(a, "second", "first"), lit(0))
        for a in axes
    )
    within_epsilon = sum(distance**2 for distance in gaps) <= epsilon**2
    pairs_df = runs_df.sparkSession.range(1).selectExpr("id AS first", "id AS second")
    for shift in reversed(
        range(0, max(boxes_df.count() - 1, 1).bit_length(), _SPLIT_BITS)
    ):
        level_df = merge_boxes(
            boxes_df.withColumn("run", shiftright("run", shift)), "low", "high"
        )
        for side in ("first", "second"):
            first_child = shiftleft(side, _SPLIT_BITS)
            children = explode(
                sequence(first_child, first_child + (1 << _SPLIT_BITS) - 1)
            )
            side_boxes_df = level_df.toDF(side, f"{side}_low", f"{side}_high")
            pairs_df = pairs_df.withColumn(side, children).join(side_boxes_df, side)
        pairs_df = (
            pairs_df.filter("first <= second")
            .filter(within_epsilon)
            .select("first", "second")
        )
    return materialize(pairs_df)


def _join_runs(min_cosine: float, epsilon: float, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("position")
    run_ids = tile["run"].to_numpy()
    positions = tile["position"].to_numpy()
    boundary = int(np.searchsorted(run_ids, run_ids[0], "right"))
    first_run = range(boundary)
    join = _SequenceJoin(tile, min_cosine, epsilon)
    join.join(first_run, range(boundary, len(run_ids)) or first_run)
    result = pa.table(
        {"position": positions, "links": join.links, "root": positions[join.root]}
    )
    return result.filter(join.links > 0)


class _SequenceJoin:
    """Recursive similarity join over grid-ordered vectors, tracking link counts and components."""

    def __init__(self, table: pa.Table, min_cosine: float, epsilon: float):
        self._min_cosine = min_cosine
        self._epsilon = epsilon
        self._vectors = _rescale_rows(as_matrix(table["vector"]))
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._rough = (self._vectors / self._norms[:, None]).astype(np.float32)
        self._copies = table["copies"].to_numpy()
        points = as_matrix(table["point"])
        self._box = cache(
            lambda r: (points[_slice(r)].min(0), points[_slice(r)].max(0))
        )
        self.links = np.zeros(len(table), np.int64)
        self.root = np.arange(len(table))

    def join(self, left: range, right: range) -> None:
        (left_low, left_high), (right_low, right_high) = self._box(left), self._box(
            right
        )
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if gaps @ gaps > self._epsilon**2:
            return
        if len(left) < len(right):
            left, right = right, left
        lower = left[: len(left) // 2]
        upper = left[len(left) // 2 :]
        if len(left) <= _LEAF_SIZE:
            self._compare(left, right)
        elif left == right:
            self.join(lower, lower)
            self.join(lower, upper)
            self.join(upper, upper)
        else:
            self.join(lower, right)
            self.join(upper, right)

    def _compare(self, left: range, right: range) -> None:
        approx_cosines = self._rough[_slice(left)] @ self._rough[_slice(right)].T
        if left == right:
            approx_cosines[np.tril_indices(len(left))] = -np.inf
        candidates = np.flatnonzero(
            approx_cosines.max(axis=1) >= self._min_cosine - _TOLERANCE
        )
        if not candidates.size:
            return
        rows = left.start + candidates
        cols = right.start + np.flatnonzero(
            approx_cosines[candidates].max(axis=0) >= self._min_cosine - _TOLERANCE
        )
        dot_products = self._vectors[rows] @ self._vectors[cols].T
        is_match = (
            dot_products / np.outer(self._norms[rows], self._norms[cols])
            >= self._min_cosine
        )
        if left == right:
            is_match &= rows[:, None] < cols
        self.links[rows] += is_match @ self._copies[cols]
        self.links[cols] += self._copies[rows] @ is_match
        row_idx, col_idx = np.nonzero(is_match)
        self.root = merge_roots(self.root, np.stack([rows[row_idx], cols[col_idx]]))


def _slice(interval: range) -> slice:
    return slice(interval.start, interval.stop)

"""Resample a corpus to target weights, rounding entropy-balanced rates to integer copy counts.

Documents are never sorted or shuffled by source. One pass sums their sizes per source, size class
and hash bucket. Sampling rates and rounding are computed from those aggregates and joined back.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from blotter.llm.batches import sizes_to_offsets
from blotter.llm.entropy_balancing import solve_multipliers, tilted_rate
from blotter.operators.joins import join_lookup
from blotter.operators.skew import collect_if_small
from blotter.shipping import ship_package
from blotter.sources.storage import materialize, release_materialized

# A mapping from column value to weight, or a function from the sorted values to their weights.
type Weights = Mapping[Hashable, float] | Callable[[list], Sequence[float]]

_MAX_GROUPS = 100_000
_NUM_BUCKETS = 4096


def compute_mixture(
    docs: DataFrame,
    weights: Mapping[str, Weights],
    *,
    size_col: str = "size",
    id_col: str = "doc_id",
    max_copies: int = 3,
    budget: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that every group gets its target share of tokens.

    `weights` maps one or more columns, such as source and language, to weights for their values;
    omitted values have zero weight. For each column, `budget` times the corpus size is allocated
    across its values. A target is capped at `max_copies` times its group's size, and the excess is
    redistributed by weight. Raises ValueError if the targets of different columns conflict, or if
    a column has more than 100,000 distinct values.

    Adds `rate` and `copies`, plus `<column>_size` and `<column>_target` for each weighted column,
    overwriting existing columns with those names. `copies` is the rate rounded up or down based on
    a hash of the id, size and `seed`, so that each group's token count is within about one
    document, or 1/4096 of the group's size, of its target.

    Null is treated as a regular value and sorts last. Documents with a null or non-positive size
    get zero copies. Rows with the same id and size, including duplicates, are each counted and
    treated identically. Empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    size = greatest(col(size_col).cast("bigint"), lit(0))
    stratum = struct(
        struct(*weights).alias("cell"), length(F.bin(size)).alias("size_class")
    )
    bucket = pmod(xxhash64(lit(seed), id_col, size), lit(_NUM_BUCKETS))
    grouped_docs = docs.groupBy(stratum.alias("stratum"), bucket.alias("bucket"))
    bucket_totals = materialize(grouped_docs.agg(F.sum(size).alias("tokens")))
    rates = _compute_sampling_rates(bucket_totals, weights, max_copies, budget)
    plan = materialize(_build_rounding_plan(bucket_totals, rates))
    release_materialized(bucket_totals)

    # Make the temporary names longer than any input column name to avoid collisions.
    key_col, plan_col = (
        f"{'_' * max(map(len, docs.columns))}{name}" for name in ("key", "plan")
    )
    plan = plan.select(
        struct("cell", "size_class").alias(key_col), struct("*").alias(plan_col)
    )
    doc_plan = col(plan_col)
    copies = floor(doc_plan["rate"]) + (bucket < doc_plan["raised_buckets"]).cast("int")
    output_cols = [
        "rate",
        *(f"{column}_{suffix}" for column in weights for suffix in ("size", "target")),
    ]
    return (
        join_lookup(docs.withColumn(key_col, stratum), plan, [key_col], "left")
        .withColumns(
            {name: doc_plan[name] for name in output_cols}
            | {"copies": when(size > 0, copies).otherwise(0).cast("int")}
        )
        .drop(key_col, plan_col)
    )


def repeat_rows(docs: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row `copies_col` times and drop that column."""
    repeats = explode(array_repeat(lit(True), col(copies_col)))
    return docs.withColumn(copies_col, repeats).drop(copies_col)


def allocate_capped_targets(
    weights: np.ndarray, limits: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing the excess until no target exceeds its limit."""
    capped = np.zeros(len(weights), bool)
    while (uncapped_weight := weights[~capped].sum()) > 0:
        targets = np.where(
            capped, limits, weights * (total - limits[capped].sum()) / uncapped_weight
        )
        if not (targets > limits).any():
            return targets
        capped |= targets > limits
    return np.where(capped, limits, 0.0)


def _compute_sampling_rates(
    lots: DataFrame, weights: Mapping[str, Weights], max_copies: int, budget: float
) -> DataFrame:
    """Compute the sampling rate, group sizes and group targets for each `cell`.

    A cell is one combination of weighted column values. `lots` holds the token totals per stratum
    and hash bucket.
    """
    spark = lots.sparkSession
    cells = materialize(
        lots.groupBy("stratum.cell").agg(F.sum("tokens").alias("tokens"))
    )
    indexed = cells
    index_cols = []
    targets = np.zeros(0)
    for column, weight_spec in weights.items():
        value = struct(col("cell")[column].alias("value"))
        groups = _compute_group_targets(
            cells.groupBy(value.value, to_json(value)), weight_spec, max_copies, budget
        )
        groups = groups.append_column(
            "index", pa.array(len(targets) + np.arange(len(groups)), "int32")
        )
        targets = np.concatenate([targets, groups["target"]])
        index_cols.append(f"{column}_index")
        lookup_cols = ["key", f"{column}_size", f"{column}_target", index_cols[-1]]
        # Safe to broadcast: `_compute_group_targets` enforces a limit on the number of groups.
        lookup = broadcast(spark.createDataFrame(groups.rename_columns(lookup_cols)))
        indexed = (
            indexed.withColumn("key", to_json(value)).join(lookup, "key").drop("key")
        )
    indexed = materialize(indexed)
    multipliers = solve_multipliers(indexed, index_cols, targets, max_copies)
    rate = F.round(tilted_rate(multipliers, index_cols, max_copies), 12)
    return indexed.withColumn("rate", rate).drop("tokens", *index_cols)


def _compute_group_targets(
    cells_by_value: GroupedData, weight_spec: Weights, max_copies: int, budget: float
) -> pa.Table:
    """Return the JSON-encoded `key`, `size` and `target` for each value of a weighted column."""
    rows = collect_if_small(cells_by_value.sum("tokens"), _MAX_GROUPS)
    if rows is None:
        raise ValueError(f"A weighted column has more than {_MAX_GROUPS} values")
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    values, keys, sizes = ([row[field] for row in rows] for field in range(3))
    weights = (
        weight_spec(values)
        if callable(weight_spec)
        else [weight_spec.get(value, 0) for value in values]
    )
    limits = max_copies * np.array(sizes, float)
    targets = allocate_capped_targets(
        np.array(weights, float), limits, budget * sum(sizes)
    )
    columns = [pa.array(keys, pa.string()), pa.array(sizes, pa.int64()), targets]
    return pa.table(columns, names=["key", "size", "target"])


def _build_rounding_plan(lots: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each stratum's rate and `raised_buckets`, the cutoff below which buckets round up."""
    schema = lots.select("stratum.*", col("bucket").alias("raised_buckets")).schema
    return (
        lots.select("stratum.*", "bucket", "tokens")
        .join(rates.select("cell", "rate"), "cell")
        .groupBy("cell")
        .applyInArrow(_round_cell, schema.simpleString())
        .join(rates, "cell")
    )


def _round_cell(lots: pa.Table) -> pa.Table:
    """Round up the same fraction of each size class, carrying the error over to shorter documents.

    A cell has at most 64 size classes of 4096 buckets, regardless of its document count.
    """
    lots = lots.sort_by([("size_class", "descending"), ("bucket", "ascending")])
    size_classes, buckets, tokens = (
        lots[name].to_numpy() for name in ("size_class", "bucket", "tokens")
    )
    class_starts = np.flatnonzero(np.diff(size_classes, prepend=0))
    remaining_tokens = tokens.sum()
    deficit = lots["rate"][0].as_py() % 1 * remaining_tokens
    cutoffs = []
    for class_buckets, class_tokens in zip(
        np.split(buckets, class_starts[1:]), np.split(tokens, class_starts[1:])
    ):
        prefix_sums = sizes_to_offsets(class_tokens)
        class_target = deficit * prefix_sums[-1] / max(remaining_tokens, 1)
        remaining_tokens -= prefix_sums[-1]
        unavoidable_error = np.maximum(
            np.maximum(prefix_sums - deficit, deficit - prefix_sums - remaining_tokens),
            0,
        )
        count = np.lexsort((np.abs(prefix_sums - class_target), unavoidable_error))[0]
        deficit -= prefix_sums[count]
        cutoffs.append(class_buckets[count - 1] + 1 if count else 0)
    strata = lots.select(["cell", "size_class"]).take(class_starts)
    return strata.append_column("raised_buckets", pa.array(cutoffs, pa.int64()))

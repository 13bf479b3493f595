"""Frequent itemset mining over incident codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    ltrim,
    posexplode,
    size,
    sort_array,
)

from blotter.operators.code_lists import with_codes
from blotter.operators.columns import union_all
from blotter.operators.joins import join_lookup
from blotter.operators.skew import repartition_for_fanout
from blotter.sources.storage import materialize, release_materialized


def count_code_sets(incidents: DataFrame) -> DataFrame:
    """Count the `incidents` for each distinct, non-empty set of `codes`."""
    return with_codes(incidents).groupBy("codes").agg(count("*").alias("incidents"))


def choose_next_code(df: DataFrame) -> DataFrame:
    """Emit one row per code in the sorted array `codes`, appending it to the string `chosen`.

    Only later codes remain in the array, so repeated calls generate each combination exactly once.
    """
    return (
        df.select("*", posexplode("codes").alias("_index", "_code"))
        .withColumns(
            {
                "chosen": ltrim(concat_ws(" ", "chosen", "_code")),
                "codes": F.slice("codes", col("_index") + 2, size("codes")),
            }
        )
        .drop("_index", "_code")
    )


def count_pairs(code_sets: DataFrame) -> DataFrame:
    """Count the incidents containing each co-occurring pair `code_a` < `code_b` as `pair_count`.

    Each set is expanded once regardless of its incident count, and pairs are partially aggregated
    before the shuffle.
    """
    return (
        choose_next_code(code_sets.withColumn("chosen", lit("")))
        .withColumn("code_b", explode("codes"))
        .groupBy(col("chosen").alias("code_a"), "code_b")
        .agg(F.sum("incidents").alias("pair_count"))
    )


def find_frequent_itemsets(
    code_sets: DataFrame, min_incidents: int, max_size: int
) -> DataFrame:
    """Find itemsets (`chosen`) of up to `max_size` codes in at least `min_incidents` incidents.

    Only frequent itemsets are extended, which avoids enumerating every subset of a long list.
    Spark's FP-growth has no size limit and would never finish on a few copies of one long list.

    Infrequent single codes are pruned first. Each level is then expanded once from the previous
    level's materialized frequent prefixes, repartitioned so that a long list cannot skew one task.
    """

    def count_frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("chosen").agg(F.sum("incidents").alias("incidents"))
        return materialize(counts.filter(col("incidents") >= min_incidents))

    items = code_sets.withColumn("chosen", explode("codes"))
    prefixes = materialize(
        join_lookup(items, count_frequent(items).select("chosen"), ["chosen"], "semi")
        .groupBy(col("codes").alias("all_codes"))
        .agg(
            sort_array(collect_set("chosen")).alias("codes"),
            F.sum("incidents").alias("uses"),
        )
        .selectExpr("codes", "uses div size(codes) AS incidents", "'' AS chosen")
    )
    levels, persisted = [], prefixes
    while True:
        expanded = choose_next_code(
            repartition_for_fanout(prefixes, persisted, "chosen", "codes")
        )
        if len(levels) + 1 >= max_size:
            break
        previous = persisted
        persisted = materialize(expanded)
        release_materialized(previous)
        levels.append(count_frequent(persisted))
        extendable = persisted.filter(size("codes") > 0)
        prefixes = join_lookup(
            extendable, levels[-1].select("chosen"), ["chosen"], "semi"
        )
    levels.append(count_frequent(expanded))
    release_materialized(persisted)
    return union_all(
        *(df.withColumn("size", lit(n)) for n, df in enumerate(levels, start=1))
    )

"""Approximate address counts, using sketches to avoid shuffling the raw addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from blotter.functions.cases import normal_address
from blotter.operators.columns import with_required
from blotter.operators.skew import merge_group
from blotter.plans.closures.counts import with_known_year_and_area
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import read_incidents, write_parquet

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14


def _read_incidents_with_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_required(
        read_incidents(spark, data_dir), address=normal_address(col("address"))
    )


def address_totals(sketches: DataFrame) -> DataFrame:
    """Aggregate incident counts and distinct address estimates over a cube of area and year."""
    return sketches.cube("area", "year").agg(
        F.sum("incident_count").alias("incident_count"),
        hll_sketch_estimate(hll_union_agg("addresses")).alias("address_estimate"),
    )


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct incident addresses per precinct and year, with totals.

    One HyperLogLog sketch per precinct and year is written to `<out_dir>/address_sketches`. The
    totals, marked by a null area or year, are computed from those sketches alone.
    """
    out_dir = out_dir or new_shared_path(spark, "sketches")
    sketches = (
        with_known_year_and_area(_read_incidents_with_address(spark, data_dir))
        .withColumn("merge_group", merge_group())
        .groupBy("area", "year", "merge_group")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("address", _REGISTER_BITS).alias("part"),
        )
        .groupBy("area", "year")
        .agg(
            F.sum("rows").alias("incident_count"),
            hll_union_agg("part").alias("addresses"),
        )
    )
    return address_totals(write_parquet(sketches, f"{out_dir}/address_sketches"))


def approx_frequent_addresses(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find addresses that account for at least 1/`one_in` of all incidents, with estimated counts.

    The sketch never undercounts, and overcounts by at most a quarter of that threshold. There are
    therefore no false negatives, and no address below three quarters of the threshold is returned.
    """
    max_items_tracked = 16 * one_in
    return (
        _read_incidents_with_address(spark, data_dir)
        .select("address", merge_group().alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(address, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total_count"),
        )
        # Group by a constant rather than globally: Spark cannot combine an empty set of sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total_count").alias("total_count"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})")), "total_count"
        )
        .toDF("address", "count_estimate", "total_count")
        .filter(col("count_estimate") * one_in >= col("total_count"))
    )

"""Co-occurrence, frequent itemsets and report similarity based on modus operandi codes."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sort_array, try_divide

from blotter.functions.codes import code_pieces
from blotter.operators.itemsets import (
    count_code_sets,
    count_pairs,
    find_frequent_itemsets,
)
from blotter.operators.joins import join_lookup
from blotter.operators.similar_sets import match_similar_sets
from blotter.sources.storage import materialize
from blotter.sources.tables import read_incidents


def _count_code_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return incident counts per code set and the number of incidents with at least one code."""
    code_sets = materialize(count_code_sets(read_incidents(spark, data_dir)))
    return code_sets, code_sets.agg(F.sum("incidents")).first()[0] or 0


def mo_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring code pairs and compute `lift`, the ratio of observed to expected count."""
    code_sets, total = _count_code_sets(spark, data_dir)
    exploded = code_sets.withColumn("code", explode("codes"))
    counts = materialize(exploded.groupBy("code").sum("incidents"))
    pairs = count_pairs(code_sets)
    for side in "ab":
        pairs = join_lookup(
            pairs, counts.toDF(f"code_{side}", f"count_{side}"), [f"code_{side}"]
        )
    lift = (
        col("pair_count")
        * float(total)
        / (col("count_a").cast("double") * col("count_b"))
    )
    return pairs.select(
        "code_a", "code_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )


def frequent_mo_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    max_size: int = 5,
    min_support: float = 0.001,
    min_incidents: int = 5,
) -> DataFrame:
    """Find all frequent itemsets of up to `max_size` codes.

    `support` is the fraction of incidents containing the itemset, among those with any code.
    """
    code_sets, total = _count_code_sets(spark, data_dir)
    min_count = max(min_incidents, math.ceil(total * Fraction(str(min_support))))
    return find_frequent_itemsets(code_sets, min_count, max_size).select(
        col("chosen").alias("mo_set"),
        col("size").alias("set_size"),
        col("incidents").alias("incident_count"),
        try_divide("incidents", lit(total)).alias("support"),
    )


def approx_similar_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    min_codes: int = 5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Match each report with at least `min_codes` codes to a similar one from any area or year.

    `similarity` is the exact Jaccard similarity of the two code sets. Every report with a
    qualifying candidate gets a match, though not necessarily the most similar one.
    """
    reports = (
        read_incidents(spark, data_dir)
        .select("report_no", explode(code_pieces(col("mocodes"))).alias("code"))
        .filter(col("code") != "")
        .groupBy(col("report_no").alias("id"))
        .agg(sort_array(collect_set("code")).alias("codes"))
    )
    matches = match_similar_sets(reports, Fraction(str(min_similarity)), min_codes)
    return matches.toDF("report_no", "code_count", "match_report_no", "similarity")

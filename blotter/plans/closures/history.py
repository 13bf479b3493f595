"""Case status history and transitions, derived from the case update feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from blotter.functions.dates import SECONDS_PER_DAY
from blotter.operators.ordered import (
    NextValue,
    PreviousNonNull,
    OrderedGroups,
    RunningSum,
)
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import read_table, write_parquet


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Merge a report's consecutive updates with equal status and `withdrawn` into one SCD2 row."""
    reports = OrderedGroups(["report_no"], ["changed_at", "update_id"])
    state = struct("withdrawn", "status_desc").alias("state")
    deduplicated = updates.select(
        "report_no", "changed_at", "update_id", state
    ).distinct()
    sequenced = reports.scan(
        reports.slice_hot(deduplicated, proxy=updates),
        update_no=RunningSum(lit(1)),
        previous_state=PreviousNonNull(col("state")),
        following=NextValue(struct("state", "changed_at")),
    )
    is_start = ~col("state").eqNullSafe(col("previous_state"))
    is_end = ~col("state").eqNullSafe(col("following.state"))
    start_marker = when(is_start, struct("update_no", "changed_at"))
    period_start = coalesce(start_marker, col("earlier_start"))
    with_periods = reports.scan(
        sequenced,
        period_no=RunningSum(is_start.cast("int")),
        earlier_start=PreviousNonNull(start_marker),
    )
    return with_periods.filter(is_end).select(
        "report_no",
        col("period_no").cast("int"),
        "state.status_desc",
        "state.withdrawn",
        period_start["changed_at"].alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
        (col("update_no") - period_start["update_no"] + 1).alias("update_count"),
        col("following.state.status_desc").alias("next_status_desc"),
    )


def case_status_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each case's status periods to `<out_dir>/status_history`."""
    out_dir = out_dir or new_shared_path(spark, "history")
    periods = build_status_periods(read_table(spark, data_dir, "case_updates"))
    return write_parquet(periods.drop("next_status_desc"), f"{out_dir}/status_history")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of statuses, to show how often closed cases reopen.

    A withdrawal counts as the status 'Withdrawn'. `mean_days` is the mean time spent in the source
    status, and `from_share` is the transition's share of all transitions out of that status.
    """
    status = when(col("withdrawn"), "Withdrawn").otherwise(col("status_desc"))
    updates = read_table(spark, data_dir, "case_updates").withColumn(
        "status_desc", status
    )
    days = (
        col("valid_to").cast("double") - col("valid_from").cast("double")
    ) / SECONDS_PER_DAY
    total_outgoing = F.sum("transition_count").over(Window.partitionBy("from_status"))
    return (
        build_status_periods(updates)
        .filter(col("valid_to").isNotNull())
        .withColumnsRenamed(
            {"status_desc": "from_status", "next_status_desc": "to_status"}
        )
        .groupBy("from_status", "to_status")
        .agg(count("*").alias("transition_count"), avg(days).alias("mean_days"))
        .withColumn("from_share", col("transition_count") / total_outgoing)
    )

"""Streaming queries over the case update feed, which has duplicate and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.cases import closes_case, is_open
from blotter.functions.dates import (
    SECONDS_PER_HOUR,
    event_time,
    hours_interval,
    time_bucket,
    to_utc_date,
)
from blotter.operators.columns import with_required
from blotter.operators.joins import join_lookup
from blotter.schemas import INCIDENT_DATASETS
from blotter.streaming.backfill import Backfill
from blotter.streaming.feeds import deduplicate_stream
from blotter.streaming.sinks import (
    AppendOnlyTable,
    KeyedTable,
    append_to,
    period_of,
    periods_between,
    build_stream_writer,
)

_WEEK_HOURS = 168

# Payload columns of a case update. The first two define the sort order of updates.
_CHANGE_COLUMNS = ("changed_at", "update_id", "status_desc", "withdrawn")

_CASE_EVENT_COLUMNS = (
    "report_no bigint, at timestamp, is_closing boolean, update_id bigint, status_desc string, "
    "period bigint"
)


def case_status_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the sink table for `start_case_status`."""
    schema = (
        "report_no bigint, update_id bigint, changed_at timestamp, status_desc string, "
        "withdrawn boolean, update_count bigint, first_changed_at timestamp"
    )
    return KeyedTable(spark, f"{out_dir}/case_status", schema, ["report_no"])


def start_case_status(
    updates: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest status of each changed case, by event time rather than arrival order.

    There is no watermark, so every update is retained in state; use the RocksDB state store.
    """
    cases = (
        deduplicate_stream(updates.select("report_no", *_CHANGE_COLUMNS))
        .groupBy("report_no")
        .agg(
            F.max(struct(*_CHANGE_COLUMNS)).alias("latest"),
            count("*").alias("update_count"),
            F.min("changed_at").alias("first_changed_at"),
        )
        .select("report_no", "latest.*", "update_count", "first_changed_at")
    )
    upsert = case_status_table(updates.sparkSession, out_dir).upsert
    return (
        build_stream_writer(cases, out_dir, "case_status", "update", every)
        .foreachBatch(upsert)
        .start()
    )


def closure_windows_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the sink table for `start_closure_windows`."""
    schema = "window_start date, update_count bigint, closing_count bigint, withdrawn_count bigint"
    return KeyedTable(spark, f"{out_dir}/closure_windows", schema, ["window_start"])


def start_closure_windows(
    updates: DataFrame, out_dir: str, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Upsert counts per sliding week, and put updates over a week late in `<out_dir>/late_updates`.

    Lateness is judged by an update's own two times, so each is counted or set aside in whatever
    order the feed comes. A watermark would drop some unseen; use the RocksDB state store instead.
    """
    is_late = col("received_at") > col("changed_at") + hours_interval(_WEEK_HOURS)
    is_closing = closes_case(col("status_desc"), col("withdrawn"))
    window_counts = (
        deduplicate_stream(updates.filter(~is_late))
        .groupBy(window("changed_at", "7 days", "1 day"))
        .agg(
            count("*").alias("update_count"),
            count_if(is_closing).alias("closing_count"),
            count_if("withdrawn").alias("withdrawn_count"),
        )
        .withColumn("window_start", to_utc_date(col("window.start")))
    )
    upsert = closure_windows_table(updates.sparkSession, out_dir).upsert
    return (
        build_stream_writer(window_counts, out_dir, "closure_windows", "update", every)
        .foreachBatch(upsert)
        .start(),
        append_to(
            deduplicate_stream(updates.filter(is_late)), out_dir, "late_updates", every
        ),
    )


def quick_closures_table(spark: SparkSession, out_dir: str) -> AppendOnlyTable:
    """Return the sink table for `start_quick_closures`."""
    schema = (
        "update_id bigint, reported_at timestamp, report_no bigint, changed_at timestamp, "
        "status_desc string"
    )
    return AppendOnlyTable(spark, f"{out_dir}/quick_closures", schema)


def match_quick_closures(
    filing_source: DataFrame, closure_source: DataFrame
) -> DataFrame:
    """Join filings in `filing_source` to their closures in `closure_source` within a week."""
    week = time_bucket(unix_seconds("at"), _WEEK_HOURS * SECONDS_PER_HOUR)
    filings = filing_source.filter("NOT is_closing").select(
        "report_no",
        col("at").alias("reported_at"),
        explode(array(week, week + 1)).alias("week"),
    )
    closures = closure_source.filter("is_closing").withColumn("week", week)
    return (
        join_lookup(closures, filings, ["report_no", "week"])
        .withColumnRenamed("at", "changed_at")
        .filter(col("changed_at") >= col("reported_at"))
        .filter(col("changed_at") < col("reported_at") + hours_interval(_WEEK_HOURS))
    )


def start_quick_closures(
    incidents: DataFrame, updates: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append closures within a week of a report being filed as open to `quick_closures_table`.

    Either side may arrive first or arbitrarily late. A stream-stream join would keep all rows of a
    high-volume report under one state key, so both sides are buffered in a table instead. Each
    micro-batch is joined with only the relevant periods of that table, and the join splits hot keys.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        events_table = AppendOnlyTable(
            spark, f"{out_dir}/case_events", _CASE_EVENT_COLUMNS
        )
        events_table.append(
            batch_df.withColumn("period", period_of(col("at"))), batch_id
        )
        new_df = events_table.added_by(batch_id)
        time_bounds = (
            col("at") + hours_interval(sign * _WEEK_HOURS) for sign in (-1, 1)
        )
        prior_df = events_table.read(batch_id, periods_between(new_df, *time_bounds))
        matches = match_quick_closures(new_df, prior_df.union(new_df)).union(
            match_quick_closures(prior_df, new_df)
        )
        quick_closures_table(spark, out_dir).append(matches, batch_id)

    open_incidents = incidents.filter(is_open(col("status_desc")))
    filings = with_required(open_incidents, at=event_time(col("date_rptd")))
    filings = filings.select("report_no", "at", lit(False).alias("is_closing"))
    closures = updates.filter(
        closes_case(col("status_desc"), col("withdrawn"))
    ).selectExpr(
        "report_no",
        "changed_at AS at",
        "true AS is_closing",
        "update_id",
        "status_desc",
    )
    events = deduplicate_stream(closures.unionByName(filings, allowMissingColumns=True))
    return (
        build_stream_writer(events, out_dir, "quick_closures", "append", every)
        .foreachBatch(process_batch)
        .start()
    )


def stream_case_status(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each case's current status, update count and first change time."""
    backfill = Backfill(spark, data_dir, out_dir)
    backfill.run(
        start_case_status,
        backfill.replay(["case_updates"], "report_no", *_CHANGE_COLUMNS),
    )
    return case_status_table(spark, backfill.out_dir).read()


def stream_closure_windows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count updates, closures and withdrawals per 7-day sliding window, quarantining late data."""
    backfill = Backfill(spark, data_dir, out_dir)
    for updates in backfill.replay_in_order("case_updates", "received_at"):
        backfill.run(start_closure_windows, updates)
    return closure_windows_table(spark, backfill.out_dir).read()


def stream_quick_closures(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Join the incident and update streams to find cases closed within a week of filing."""
    backfill = Backfill(spark, data_dir, out_dir)
    incidents = backfill.replay(
        INCIDENT_DATASETS, "report_no", "date_rptd", "status_desc"
    )
    updates = backfill.replay(["case_updates"], "report_no", *_CHANGE_COLUMNS)
    backfill.run(start_quick_closures, incidents, updates)
    return quick_closures_table(spark, backfill.out_dir).read()

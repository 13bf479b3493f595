"""Episodes: sessions of incidents at one address, with gaps of at most a week between incidents.

Spark's session windows need a watermark or a full rewrite per batch, and a report filed years late
must still merge two episodes. Episodes are therefore stored in a table, and each batch merges and
recounts only those it affects. Episodes and their events (the `sightings` table) are partitioned by
period, and a batch reads only the periods that its episodes overlap. Within a partition, events are
sorted by address and episodes by report count, so that selective reads benefit from data skipping.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    sequence,
    size,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.cases import normal_address
from blotter.functions.dates import (
    SECONDS_PER_HOUR,
    event_time,
    hours_interval,
    time_bucket,
)
from blotter.operators.columns import with_required
from blotter.operators.joins import can_broadcast, join_lookup
from blotter.operators.skew import (
    estimated_bytes,
    hot_key_salt_buckets,
    collect_if_small,
)
from blotter.schemas import INCIDENT_DATASETS
from blotter.sources.storage import cached
from blotter.streaming.backfill import Backfill
from blotter.streaming.sinks import (
    AppendOnlyTable,
    KeyedTable,
    period_of,
    periods_between,
    build_stream_writer,
)

_GAP_HOURS = 168
_EPISODE_KEY = ["address", "first_at"]
_EVENT_SCHEMA = "address string, at timestamp, report_no bigint, period bigint"

# Episodes longer than this are rare, but can span any number of earlier periods.
_LONG_EPISODE_HOURS = 13 * _GAP_HOURS

# Maximum number of addresses to inline in a scan filter.
_MAX_FILTER_ADDRESSES = 100


def _week(time_col: str) -> Column:
    """Bucket a timestamp by the session gap; an address's events in one bucket share an episode."""
    return time_bucket(unix_seconds(time_col), _GAP_HOURS * SECONDS_PER_HOUR)


def _episodes_by_period(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the episodes table, which has one row per episode for each period it spans."""
    columns = (
        "address string, first_at timestamp, last_at timestamp, report_count bigint"
    )
    keys = [*_EPISODE_KEY, "period"]
    order = ["report_count"]
    return KeyedTable(
        spark, f"{out_dir}/episodes", f"{columns}, period bigint", keys, order=order
    )


def read_episodes(spark: SparkSession, out_dir: str, min_reports: int = 0) -> DataFrame:
    """Read the episodes written by `start_address_episodes` with at least `min_reports` reports."""
    table = _episodes_by_period(spark, out_dir)
    # Report counts never decrease, so it is safe to filter before selecting the latest version.
    is_relevant = col("deleted") | (col("report_count") >= min_reports)
    changelog = table.log().filter(
        is_relevant & (col("period") == period_of(col("first_at")))
    )
    return table.latest(changelog).select(*_EPISODE_KEY, "last_at", "report_count")


def _build_intervals(stored_episodes: DataFrame, new_events: DataFrame) -> DataFrame:
    """Build time intervals that each fall within one episode. Single events keep their `report_no`.

    Hot addresses are pre-aggregated by week so that no single task receives all their events.
    """

    def to_intervals(
        df: DataFrame, start_col: str, end_col: str, is_stored: bool
    ) -> DataFrame:
        is_event = "report_no" in df.columns
        return df.select(
            "address",
            col(start_col).alias("start"),
            col(end_col).alias("end"),
            lit(is_stored).alias("is_stored"),
            lit(is_event).alias("is_sighting"),
            "report_no" if is_event else lit(None).alias("report_no"),
        )

    addresses = new_events.select("address").distinct()
    # The semi join saves only part of one shuffle, so skip it if it would need another shuffle
    # or extra passes over a batch that is larger than the stored episodes.
    if estimated_bytes(new_events) < estimated_bytes(stored_episodes) and can_broadcast(
        addresses
    ):
        stored_episodes = stored_episodes.join(broadcast(addresses), "address", "semi")
    summaries = to_intervals(stored_episodes, "first_at", "last_at", is_stored=True)
    if (salt_buckets := hot_key_salt_buckets(new_events, ["address"])) is not None:
        hot_events = new_events.filter(salt_buckets > 1)
        new_events = new_events.filter(salt_buckets <= 1)
        weeks = hot_events.groupBy("address", _week("at")).agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at")
        )
        summaries = summaries.union(
            to_intervals(weeks, "first_at", "last_at", is_stored=False)
        )
    return to_intervals(new_events, "at", "at", is_stored=False).union(summaries)


def merge_episodes(stored_episodes: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge new events into stored episodes and return the episodes that contain a new event.

    `absorbed` lists the start times of the stored episodes that were merged into each result.
    `report_count` is null unless the episode consists entirely of new, unaggregated events.
    `stored_episodes` may include superseded episodes, since each falls within its replacement.
    """
    is_stored = col("is_stored")
    window = Window.partitionBy("address").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_within_gap = col("start") <= prev_max_end + hours_interval(_GAP_HOURS)
    absorbed_start = when(is_stored & (col("start") > col("first_at")), col("start"))
    report_count = when(bool_and("is_sighting"), size(collect_set("report_no")))
    return (
        _build_intervals(stored_episodes, new_events)
        .withColumn("opens_at", when(is_within_gap, None).otherwise(col("start")))
        .withColumn("first_at", F.max("opens_at").over(window))
        .groupBy(_EPISODE_KEY)
        .agg(
            F.max("end").alias("last_at"),
            bool_or(~is_stored).alias("is_touched"),
            report_count.cast("bigint").alias("report_count"),
            collect_set(absorbed_start).alias("absorbed"),
        )
        .filter("is_touched")
        .drop("is_touched")
    )


def weeks_to_recount(affected: DataFrame) -> DataFrame:
    """Return one row per `week` of each affected episode that has no report count yet."""
    weeks = explode(sequence(_week("first_at"), _week("last_at")))
    return affected.filter("report_count IS NULL").select(
        *_EPISODE_KEY, "last_at", weeks.alias("week")
    )


def episode_changes(
    affected: DataFrame, weeks: DataFrame, events: DataFrame
) -> DataFrame:
    """Return affected episodes with distinct report counts, plus tombstones for absorbed ones."""
    recounted = (
        join_lookup(events.withColumn("week", _week("at")), weeks, ["address", "week"])
        .groupBy(*_EPISODE_KEY, "last_at")
        .agg(
            count_distinct("report_no").alias("report_count"),
            lit(False).alias("deleted"),
        )
    )
    inserts = (
        affected.filter("report_count IS NOT NULL")
        .drop("absorbed")
        .select("*", lit(False))
    )
    tombstones = affected.select(
        "address", explode("absorbed"), "last_at", lit(None), lit(True)
    )
    return recounted.union(inserts).union(tombstones)


def _periods_within_gap(event_log: AppendOnlyTable, batch_id: int) -> list[int]:
    """Return the periods within the session gap of any event in a batch.

    The gap is shorter than a period, so a period with both neighbours in the batch needs no scan.
    """
    batch_periods = event_log.periods_added_by(batch_id)
    edge_periods = [
        period
        for period in batch_periods
        if not {period - 1, period + 1} <= batch_periods
    ]
    bounds = (col("at") + hours_interval(sign * _GAP_HOURS) for sign in (-1, 1))
    return sorted(
        batch_periods.union(
            periods_between(event_log.added_by(batch_id, edge_periods), *bounds)
        )
    )


def _read_events_to_recount(
    event_log: AppendOnlyTable, batch_id: int, weeks: DataFrame
) -> DataFrame:
    """Read a superset of the events in the weeks to recount, up to and including `batch_id`.

    Periods needed only by a few long episodes are filtered to those episodes' addresses.
    """
    start, end = col("first_at"), col("last_at")
    is_long = end > start + hours_interval(_LONG_EPISODE_HOURS)
    long_episode_addresses = weeks.filter(is_long).select("address").distinct()
    if not (
        address_rows := collect_if_small(long_episode_addresses, _MAX_FILTER_ADDRESSES)
    ):
        return event_log.read(batch_id + 1, periods_between(weeks, start, end))
    full_periods = periods_between(weeks.filter(~is_long), start, end)
    other_periods = [
        period
        for period in periods_between(weeks, start, end)
        if period not in full_periods
    ]
    # OR the equality checks: for a long `isin` list, Parquet skips pages only by its min and max.
    address_filter = reduce(
        or_, (col("address") == address for (address,) in address_rows)
    )
    return event_log.read(batch_id + 1, full_periods).union(
        event_log.read(batch_id + 1, other_periods).filter(address_filter)
    )


def start_address_episodes(
    incidents: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the episodes each batch creates, extends or merges."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        episodes = _episodes_by_period(spark, out_dir)
        event_log = AppendOnlyTable(
            spark, f"{out_dir}/sightings", _EVENT_SCHEMA, order=["address"]
        )
        event_log.append(batch_df.withColumn("period", period_of(col("at"))), batch_id)
        new_events = event_log.added_by(batch_id)
        candidates = episodes.log(
            batch_id, _periods_within_gap(event_log, batch_id)
        ).filter("NOT deleted")
        with (
            cached(merge_episodes(candidates, new_events)) as affected,
            cached(weeks_to_recount(affected)) as weeks,
        ):
            bounds = col("first_at"), col("last_at")
            events = _read_events_to_recount(event_log, batch_id, weeks)
            periods = explode(sequence(*map(period_of, bounds)))
            changes = episode_changes(affected, weeks, events)
            episodes.upsert(changes.withColumn("period", periods), batch_id)

    events = with_required(
        incidents,
        address=normal_address(col("address")),
        at=event_time(col("date_occ")),
    ).select("address", "at", "report_no")
    return (
        build_stream_writer(events, out_dir, "episodes", "append", every)
        .foreachBatch(process_batch)
        .start()
    )


def stream_address_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_reports: int = 3,
) -> DataFrame:
    """Track episodes with at least `min_reports` reports to flag addresses that need attention."""
    backfill = Backfill(spark, data_dir, out_dir)
    period = period_of(event_time(col("date_occ")))
    incidents = backfill.replay(
        INCIDENT_DATASETS, "report_no", "date_occ", "address", order=period
    )
    backfill.run(start_address_episodes, incidents)
    return read_episodes(spark, backfill.out_dir, min_reports)

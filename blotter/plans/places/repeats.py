"""Near repeats: incidents that occur close to, and soon after, another of the same offence.

In sparse cells, each incident is compared with its neighbours and its pairs are counted locally.

In hot cells the number of pairs grows quadratically, so they are never generated. Instead, the
incidents of one time slot and grid cell (a node) form a sorted timeline with cumulative counts. If
a node lies entirely within an incident's radius, a binary search gives its partial count. Only the
nodes that cross the radius boundary are subdivided, recursively, down to single positions.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.functions.boxes import grid_cell, bounding_box, max_distance, point_box
from blotter.functions.dates import SECONDS_PER_HOUR, event_time, time_bucket
from blotter.functions.geo import km_to_chord
from blotter.operators.close_events import pair_events_and_split_hot_cells
from blotter.operators.columns import union_all, with_required
from blotter.operators.joins import join_lookup, materialize_for_join
from blotter.operators.proximity import (
    boxes_within_radius,
    join_nearby_boxes,
    subdivide,
)
from blotter.operators.skew import use_all_cores
from blotter.plans.places.distances import read_geolocated_incidents
from blotter.sources.storage import materialize, release_materialized

_EVENT_COLUMNS = ["event_id", "report_no", "at"]

# Events join timelines on periods of this many slots, so few timelines are replicated to two.
_SLOTS_PER_PERIOD = 4

# Pack a prior report's age and report number into one decimal, so that Spark can use hash
# aggregation for the minimum. The minimum of a struct would force a sort of all the pairs.
_PACK_EXPR = (
    "cast(age AS decimal(10, 0)) * 20000000000000000000 + 10000000000000000000 + lowest"
)
_UNPACK_EXPR = "bigint(latest % 20000000000000000000 - 10000000000000000000)"


def read_geolocated_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read incidents with coordinates, an offence and a valid time (`at`, in epoch seconds)."""
    incidents = read_geolocated_incidents(
        spark, data_dir, "report_no", "crime_desc", "date_occ", *columns
    )
    epoch_seconds = unix_seconds(event_time(col("date_occ")))
    return with_required(
        incidents.filter(col("crime_desc").isNotNull()), at=epoch_seconds
    ).drop("date_occ")


def with_prior_reports(
    events: DataFrame, radius_km: float, window_seconds: int
) -> DataFrame:
    """Return the events preceded by another report within the radius and time window.

    `earlier_reports` counts those reports. `last_report_no` is the latest of them, with ties broken
    by the lowest report number.
    """
    events = materialize(events.withColumn("event_id", monotonically_increasing_id()))
    is_repeat = (col("at") > col("other_at")) & (
        col("report_no") != col("other_report_no")
    )
    pairs, dense_events = pair_events_and_split_hot_cells(
        events,
        ["crime_desc"],
        radius_km,
        window_seconds,
        is_repeat,
        carried=["report_no"],
    )
    counts = _count_pairs(pairs)
    if not dense_events.isEmpty():
        counts = union_all(
            counts, _count_dense_events(dense_events, radius_km, window_seconds)
        )
    last_report_no = expr(_UNPACK_EXPR).alias("last_report_no")
    return counts.select("report_no", "at", "earlier_reports", last_report_no)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    """Compute `earlier_reports` and `latest` per event, in the task that generated its pairs."""
    event_keys = ["tile", "cell", "crime_desc", "turn", "report_no", "at"]
    return (
        pairs.groupBy(*event_keys, col("other_report_no").alias("lowest"))
        .agg(F.min(col("at") - col("other_at")).alias("age"))
        .groupBy(event_keys)
        .agg(
            count("*").alias("earlier_reports"), F.min(expr(_PACK_EXPR)).alias("latest")
        )
        .drop("tile", "cell", "crime_desc", "turn")
    )


def _count_dense_events(
    events: DataFrame, radius_km: float, window_seconds: int
) -> DataFrame:
    """Compute `earlier_reports` and `latest` for `in_crowd` events from timelines of all events."""
    events = events.withColumn("slot", time_bucket(col("at"), window_seconds))
    distinct_reports = when(col("owner").isNull(), col("reports")).otherwise(1)
    return (
        union_all(*_partial_counts_by_level(events, radius_km, window_seconds))
        .groupBy(*_EVENT_COLUMNS, "owner")
        .agg(F.sum("reports").alias("reports"), F.min("latest").alias("latest"))
        .groupBy(_EVENT_COLUMNS)
        .agg(
            F.sum(distinct_reports).alias("earlier_reports"),
            F.min("latest").alias("latest"),
        )
        .drop("event_id")
    )


def _partial_counts_by_level(
    events: DataFrame, radius_km: float, window_seconds: int
) -> Iterator[DataFrame]:
    """Yield, per grid level, `reports` and `latest` over the nodes inside each event's radius."""
    cell_size = km_to_chord(radius_km) / 2
    box = point_box(col("lat"), col("lon"))
    node = struct(
        "crime_desc", "slot", "owner", grid_cell(col("box"), cell_size).alias("cube")
    )
    points = (
        join_lookup(events, _find_multi_version_reports(events), ["report_no"], "left")
        .withColumn("box", box)
        .select(lit(0).alias("parent"), node.alias("node"), "report_no", "at", "box")
    )
    timelines = _build_node_timelines(points, window_seconds)
    max_length = window_seconds
    query_events = events.filter("in_crowd").withColumn("box", box)
    candidates = _join_candidate_timelines(
        query_events, timelines, radius_km, window_seconds
    )
    while True:
        partial_counts = materialize(
            _aggregate_candidates(candidates, radius_km, window_seconds, max_length)
        )
        release_materialized(timelines)
        yield partial_counts.filter("rim IS NULL").drop("rim")
        unresolved = partial_counts.filter("rim IS NOT NULL").select(
            *_EVENT_COLUMNS, "rim.*"
        )
        if unresolved.isEmpty():
            return
        cell_size /= 4
        boundary_nodes = materialize(unresolved.select("node", "points").distinct())
        max_length = boundary_nodes.agg(F.max("points")).first()[0]
        points = materialize(subdivide(points, boundary_nodes, cell_size))
        timelines = materialize(_build_node_timelines(points, window_seconds))
        query_events = use_all_cores(
            unresolved.withColumnRenamed("node", "parent").drop("points")
        )
        candidates = join_lookup(
            query_events.withColumn("box", box), timelines, ["parent"]
        )
        candidates = candidates.filter(
            boxes_within_radius(radius_km, _has_prior_report(window_seconds))
        )


def _find_multi_version_reports(events: DataFrame) -> DataFrame:
    """Find reports with several distinct versions that could fall in one event's time window."""
    version_hash = xxhash64("at", "lat", "lon")
    versions_differ = (F.min(version_hash) < F.max(version_hash)).alias("differs")
    amended = materialize_for_join(
        events.groupBy("report_no").agg(versions_differ).filter("differs")
    )
    return materialize_for_join(
        join_lookup(events, amended, ["report_no"], "semi")
        .withColumn("seen_from", explode(array("slot", col("slot") + 1)))
        .groupBy("report_no", "crime_desc", "seen_from")
        .agg(versions_differ)
        .filter("differs")
        .select("report_no", col("report_no").alias("owner"))
        .distinct()
    )


def _build_node_timelines(points: DataFrame, window_seconds: int) -> DataFrame:
    """Collect each node's events into sorted arrays with at most one entry per second of its slot.

    Counts are additive only if no report is matched twice, so a report that could be is isolated
    in separate nodes, keyed by `owner`.
    """
    node_keys = ["parent", "node"]
    second = pmod("at", lit(window_seconds)).cast("int").alias("second")
    entries = sort_array(collect_list(struct("second", "lowest", "total")))
    return (
        points.groupBy(*node_keys, second)
        .agg(
            count_distinct("report_no").alias("reports"),
            F.min("report_no").alias("lowest"),
            count("*").alias("points"),
            bounding_box(col("box")).alias("box"),
        )
        .withColumn(
            "total",
            F.sum("reports").over(Window.partitionBy(node_keys).orderBy("second")),
        )
        .groupBy(node_keys)
        .agg(
            entries["second"].alias("seconds"),
            entries["lowest"].alias("lowest_reports"),
            entries["total"].alias("totals"),
            F.sum("points").alias("points"),
            bounding_box(col("box")).alias("other_box"),
        )
    )


def _lookback_offsets(window_seconds: int) -> tuple[Column, Column]:
    """Return how many slots a timeline precedes an event by, and the event's second in its slot.

    Slots are as long as the window. An event's lookback covers the start of its own slot and the
    end of the previous one, and that second bounds both ranges.
    """
    slots_back = time_bucket(col("at"), window_seconds) - col("node.slot")
    return slots_back, pmod("at", lit(window_seconds))


def _has_prior_report(window_seconds: int) -> Column:
    """Check whether a timeline contains another report in an event's lookback window."""
    slots_back, second = _lookback_offsets(window_seconds)
    starts_before = (slots_back == 0) & (col("seconds")[0] < second)
    ends_in_window = (slots_back == 1) & (element_at("seconds", -1) >= second)
    return (starts_before | ends_in_window) & ~col("node.owner").eqNullSafe(
        col("report_no")
    )


def _join_candidate_timelines(
    events: DataFrame, timelines: DataFrame, radius_km: float, window_seconds: int
) -> DataFrame:
    period, next_period = (
        time_bucket(col("node.slot") + offset, _SLOTS_PER_PERIOD) for offset in (0, 1)
    )
    return join_nearby_boxes(
        events.withColumn("period", time_bucket(col("slot"), _SLOTS_PER_PERIOD)),
        timelines.withColumn(
            "period", explode(sequence(period, next_period))
        ).withColumn("crime_desc", col("node.crime_desc")),
        ["crime_desc", "period"],
        radius_km,
        _has_prior_report(window_seconds),
    )


def _aggregate_candidates(
    candidates: DataFrame, radius_km: float, window_seconds: int, max_length: int
) -> DataFrame:
    """Sum each event's counts over nodes inside its radius, and list boundary nodes in `rim`."""
    is_inside = (
        max_distance(col("box"), col("other_box")) <= km_to_chord(radius_km) ** 2
    )
    slots_back, second = _lookback_offsets(window_seconds)
    candidate = struct(
        *(*_EVENT_COLUMNS, "node.owner", "seconds", "lowest_reports", "totals"),
        when(~is_inside, struct("lat", "lon", "node", "points")).alias("rim"),
        slots_back.alias("slots_back"),
        second.alias("second"),
    )
    # A generator starts a new method in Spark's generated code. Fused with the join, the binary
    # search would be too large for the JVM to JIT-compile, and many times slower.
    candidates = candidates.select(inline(array(candidate)))

    in_own_slot = col("slots_back") == 0
    start = when(in_own_slot, 0).otherwise(col("cut"))
    end = when(in_own_slot, col("cut")).otherwise(size("seconds"))
    lookback_columns = {
        "reports": get("totals", end - 1) - zeroifnull(get("totals", start - 1)),
        "age": col("second")
        + col("slots_back") * window_seconds
        - get("seconds", end - 1),
        "lowest": get("lowest_reports", end - 1),
    }
    return (
        _with_insertion_index(candidates, min(max_length, window_seconds))
        .withColumns(lookback_columns)
        .groupBy(*_EVENT_COLUMNS, "owner", "rim")
        .agg(F.sum("reports").alias("reports"), F.min(expr(_PACK_EXPR)).alias("latest"))
    )


def _with_insertion_index(candidates: DataFrame, max_length: int) -> DataFrame:
    """Add `cut`, the number of `seconds` before `second`, by binary search, one bit per step."""
    candidates = candidates.withColumn("cut", lit(0))
    for bit in reversed(range(max_length.bit_length())):
        next_index = f"cut + {1 << bit}"
        step_expr = f"if(get(seconds, {next_index} - 1) < second, {next_index}, cut)"
        candidates = candidates.withColumn("cut", expr(step_expr))
    return candidates


def near_repeat_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = 0.25,
    within_hours: int = 168,
) -> DataFrame:
    """Find incidents that follow a nearby report of the same offence, by default within a week."""
    return with_prior_reports(
        read_geolocated_events(spark, data_dir),
        radius_km,
        within_hours * SECONDS_PER_HOUR,
    ).select(
        "report_no",
        timestamp_seconds("at").alias("occurred_at"),
        "earlier_reports",
        "last_report_no",
    )

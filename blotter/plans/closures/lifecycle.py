"""Case lifecycle metrics derived from the case updates feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    greatest,
    inline,
    lit,
    make_date,
    month,
    posexplode,
    product,
    struct,
    when,
    year,
)

from blotter.functions.cases import closes_case, is_closed, is_open
from blotter.functions.dates import event_day, event_time, hours_interval, to_utc_date
from blotter.operators.columns import with_required
from blotter.operators.gaps import fill_gaps
from blotter.operators.ordered import PreviousNonNull, OrderedGroups
from blotter.plans.closures.counts import with_closed_case_rate
from blotter.sources.tables import read_incidents, read_table

_WITHDRAWN, _OPEN, _CLOSED = -1, 0, 1


def _latest_change_time(updates: DataFrame) -> Column:
    return updates.select(F.max("changed_at")).scalar()


def build_case_intervals(incidents: DataFrame, end_events: DataFrame) -> DataFrame:
    """Return `area`, `started_on` and `ended_on` (null if ongoing) for each report filed as open.

    A case ends at the earliest end event dated on or after its start. Both sides are deduplicated
    before the join, so each report contributes at most one row per calendar day.
    """
    filed_open = incidents.filter(is_open(col("status_desc")))
    cases = (
        with_required(filed_open, filed_on=event_day(col("date_rptd")))
        .groupBy("report_no")
        .agg(F.min("area").alias("area"), F.min("filed_on").alias("started_on"))
    )
    day = to_utc_date(col("changed_at")).alias("day")
    valid_end_date = when(col("day") >= col("started_on"), col("day"))
    return (
        cases.join(end_events.select("report_no", day).distinct(), "report_no", "left")
        .groupBy("report_no", "area", "started_on")
        .agg(F.min(valid_end_date).alias("ended_on"))
    )


def closure_rates_as_of(
    spark: SparkSession, data_dir: str, *, days_after: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute each precinct's closed-case rate as of each `days_after` horizon after filing.

    Cases are excluded if they are withdrawn as of the cutoff or the feed ends before the cutoff.

    The as-of join uses a union and sort to avoid pairing every filing with every update. Update
    timestamps are shifted back by each horizon, and each filing takes the latest preceding update.
    """
    updates = read_table(spark, data_dir, "case_updates")
    horizons = sorted(set(days_after))
    case_state = when(is_closed(col("status_desc")), _CLOSED).otherwise(_OPEN)
    filings = with_required(
        read_incidents(spark, data_dir), at=event_time(col("date_rptd"))
    )
    filings = filings.select(
        "report_no",
        "at",
        lit(True).alias("is_filing"),
        "area",
        case_state.alias("state"),
    )
    changes = updates.withColumn("moved_by", explode(lit(horizons))).select(
        "report_no",
        (col("changed_at") - hours_interval(24) * col("moved_by")).alias("at"),
        lit(False).alias("is_filing"),
        "update_id",
        "moved_by",
        when(col("withdrawn"), _WITHDRAWN).otherwise(case_state).alias("state"),
    )

    report_groups = OrderedGroups(["report_no"], ["at", "is_filing", "update_id"])
    timeline = report_groups.slice_hot(
        filings.unionByName(changes, allowMissingColumns=True)
    )
    state_by_horizon = {
        f"after_{days}": PreviousNonNull(when(col("moved_by") == days, col("state")))
        for days in horizons
    }
    as_of_states = (
        struct(lit(days).alias("days_after"), coalesce(name, "state").alias("standing"))
        for days, name in zip(horizons, state_by_horizon)
    )
    cutoff = col("at") + hours_interval(24) * col("days_after")
    counts = (
        report_groups.scan(timeline, **state_by_horizon)
        .filter("is_filing")
        .select("area", "at", inline(array(*as_of_states)))
        .filter(
            (cutoff <= _latest_change_time(updates)) & (col("standing") != _WITHDRAWN)
        )
        .groupBy("area", "days_after")
        .agg(
            count("*").alias("total_cases"),
            count_if(col("standing") == _CLOSED).alias("closed_cases"),
        )
    )
    return with_closed_case_rate(counts)


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each precinct's cases still open, by days since filing.

    Uses the Kaplan-Meier estimator. Cases not yet closed are right-censored at the end of the feed.
    """
    updates = read_table(spark, data_dir, "case_updates")
    close_events = updates.filter(closes_case(col("status_desc"), col("withdrawn")))
    observed_until = coalesce("ended_on", to_utc_date(_latest_change_time(updates)))
    area_window = Window.partitionBy("area")
    daily_survival = 1 - col("closed_cases") / col("at_risk")
    return (
        build_case_intervals(read_incidents(spark, data_dir), close_events)
        .withColumn(
            "days_open", greatest(date_diff(observed_until, "started_on"), lit(0))
        )
        .groupBy("area", "days_open")
        .agg(count("*").alias("cases"), count("ended_on").alias("closed_cases"))
        .withColumn(
            "at_risk", F.sum("cases").over(area_window.orderBy(desc("days_open")))
        )
        .filter(col("closed_cases") > 0)
        .withColumn(
            "still_open", product(daily_survival).over(area_window.orderBy("days_open"))
        )
        .select("area", "days_open", "at_risk", "closed_cases", "still_open")
    )


def open_case_backlog(
    spark: SparkSession, data_dir: str, *, first_year: int = 2010, last_year: int = 2025
) -> DataFrame:
    """Count opened, ended and still-open cases per precinct and month.

    A case ends at its first closure or withdrawal. Later reopenings are ignored.
    """
    updates = read_table(spark, data_dir, "case_updates")
    end_events = updates.filter(col("withdrawn") | is_closed(col("status_desc")))
    num_months = 12 * (last_year - first_year + 1)

    # All dates before the reporting period are grouped into month -1.
    month_no = greatest((year("day") - first_year) * 12 + month("day") - 1, lit(-1))
    monthly_counts = (
        build_case_intervals(read_incidents(spark, data_dir), end_events)
        .select(
            "area", posexplode(array("started_on", "ended_on")).alias("is_end", "day")
        )
        .filter(col("day").isNotNull())
        .groupBy("area", month_no.alias("month_no"))
        .agg(
            F.sum(1 - col("is_end")).alias("opened_cases"),
            F.sum("is_end").alias("ended_cases"),
        )
    )
    window = Window.partitionBy("area").orderBy("month_no")
    first_month = make_date(lit(first_year), lit(1), lit(1))
    return (
        fill_gaps(monthly_counts, ["area"], "month_no", range(-1, num_months))
        .withColumn(
            "open_cases", F.sum(col("opened_cases") - col("ended_cases")).over(window)
        )
        .filter(col("month_no") >= 0)
        .withColumn("month_start", add_months(first_month, col("month_no")))
        .select("area", "month_start", "opened_cases", "ended_cases", "open_cases")
    )

"""Precincts ranked by their closed-case rate in each year.

The three rankings handle edge cases differently because their consumers' requirements differ:

                       top_precincts    top_precincts_sql    top_precincts_exact
  tied rates           share a rank     share a rank         lower area first
  missing status       closed           open                 closed
  invalid date         year null        excluded             excluded
  missing area         takes a rank     excluded             takes a rank
  area, no station     not shown        not shown            shown as 'Unknown'
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    year,
)

from blotter.functions.cases import OPEN_STATUSES, is_closed
from blotter.functions.dates import (
    UNPADDED_TIME_FORMAT,
    event_time,
    to_utc_date,
    parse_utc_timestamp,
)
from blotter.functions.numbers import percentage
from blotter.operators.columns import with_required
from blotter.operators.joins import join_lookup, lookup_with_default
from blotter.operators.ranking import (
    row_number_within,
    rank_within,
    top_k_exact,
    top_k_with_ties,
)
from blotter.operators.user_code import sql_over_views
from blotter.plans.closures.counts import (
    case_counts,
    with_closed_case_rate,
    with_known_year,
    with_known_year_and_area,
    with_year,
)
from blotter.sources.tables import read_incidents, read_table

TOP_PRECINCTS_REPORT = """
WITH dated AS (
    SELECT substring(date_occ, 7, 4) AS year_text, area, status_desc
    FROM incidents
    WHERE area IS NOT NULL
      AND octet_length(date_occ) = 22
      AND try_to_timestamp(date_occ || ' Z', 'MM/dd/yyyy hh:mm:ss a X')
          >= TIMESTAMP '0001-01-01 00:00:00Z'
), rates AS (
    SELECT int(year_text) AS year,
           area,
           count_if(status_desc NOT IN ('UNK', 'Invest Cont')) / count(*) * 100 AS closed_case_rate
    FROM dated
    GROUP BY year_text, area
), league AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY closed_case_rate DESC) AS ranking
    FROM rates
)
SELECT year, division AS precinct, closed_case_rate, ranking
FROM league JOIN stations ON prec = area AND ranking <= 3
ORDER BY year, ranking, precinct
"""


def rank_top_precincts(
    counts: DataFrame, stations: DataFrame, ranks: int = 3
) -> DataFrame:
    """Select each year's top areas by closed-case rate, then join their precinct names.

    Ranking happens before the join, so an area with no matching station still occupies a rank.
    """
    top_areas = top_k_with_ties(
        with_closed_case_rate(counts), ["year"], "closed_case_rate", ranks
    )
    return _format_rankings(join_lookup(top_areas, _precinct_names(stations), ["area"]))


def _precinct_names(stations: DataFrame) -> DataFrame:
    return stations.select(col("prec").alias("area"), col("division").alias("precinct"))


def _format_rankings(rankings: DataFrame) -> DataFrame:
    selected = rankings.select("year", "precinct", "closed_case_rate", "ranking")
    return selected.orderBy("year", "ranking", "precinct")


def top_precincts(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: int = 3,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return each year's top `ranks` precincts by closed-case rate, including ties."""
    incidents = with_year(read_incidents(spark, data_dir))
    counts = incidents.groupBy("year", "area").agg(*case_counts(open_statuses))
    return rank_top_precincts(counts, read_table(spark, data_dir, "stations"), ranks)


def top_precincts_sql(
    spark: SparkSession, data_dir: str, *, query: str = TOP_PRECINCTS_REPORT
) -> DataFrame:
    """Run a SQL report (top precincts by default) over the `incidents` and `stations` views."""
    return sql_over_views(
        spark,
        query,
        incidents=read_incidents(spark, data_dir),
        stations=read_table(spark, data_dir, "stations"),
    )


def top_precincts_exact(
    spark: SparkSession, data_dir: str, *, places: int = 3, unpadded_dates: bool = False
) -> DataFrame:
    """Return at most `places` top precincts per year, labelling areas with no station 'Unknown'.

    With `unpadded_dates`, timestamps such as '3/7/2014 9:30:00 PM' are also accepted.
    """
    text = col("date_occ")
    time = (
        parse_utc_timestamp(text, UNPADDED_TIME_FORMAT)
        if unpadded_dates
        else event_time(text)
    )
    incidents = with_required(
        read_incidents(spark, data_dir), year=year(to_utc_date(time))
    )
    rates = with_closed_case_rate(incidents.groupBy("year", "area").agg(*case_counts()))
    top_areas = top_k_exact(
        rates, ["year"], "closed_case_rate", places, tiebreak=["area"]
    )
    precinct_names = _precinct_names(read_table(spark, data_dir, "stations"))
    return _format_rankings(
        lookup_with_default(top_areas, precinct_names, "area", "precinct")
    )


def precinct_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all precincts per year, showing the effect of ties and missing statuses.

    `ranking` allows ties and `place` breaks them by area. The strict columns treat a missing
    status as open.
    """
    strict_closed_count = count_if(is_closed(col("status_desc"), if_missing=False))
    counts = (
        with_known_year_and_area(read_incidents(spark, data_dir))
        .groupBy("year", "area")
        .agg(
            *case_counts(),
            percentage(strict_closed_count, count("*")).alias("strict_rate"),
        )
    )
    return with_closed_case_rate(counts).select(
        "year",
        "area",
        "total_cases",
        "closed_cases",
        "closed_case_rate",
        rank_within(["year"], "closed_case_rate").alias("ranking"),
        row_number_within(["year"], "closed_case_rate", tiebreak=["area"]).alias(
            "place"
        ),
        "strict_rate",
        rank_within(["year"], "strict_rate").alias("strict_ranking"),
    )


def precinct_rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per year with 'area:closed/total' entries, highest closed-case rate first."""
    area = coalesce(col("area").cast("string"), lit("null"))
    entry = struct(
        -col("closed_cases") / col("total_cases"),
        col("area").isNull(),
        "area",
        concat(area, lit(":"), "closed_cases", lit("/"), "total_cases").alias("text"),
    )
    return (
        with_known_year(read_incidents(spark, data_dir))
        .groupBy("year", "area")
        .agg(*case_counts())
        .groupBy("year")
        .agg(
            count("*").cast("int").alias("area_count"),
            array_join(sort_array(collect_list(entry))["text"], ",").alias("rates"),
        )
    )

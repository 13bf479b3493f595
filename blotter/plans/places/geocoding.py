"""Impute an incident's precinct and ZIP code from its nearest neighbours."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    min_by,
    struct,
    when,
    zeroifnull,
)

from blotter.functions.geo import is_valid_location
from blotter.operators.joins import join_lookup
from blotter.operators.proximity import nearest_points
from blotter.session import run_concurrently
from blotter.sources.storage import new_shared_path, materialize, release_materialized
from blotter.sources.tables import read_incidents, read_table, write_parquet

_POSITION_COLUMNS = ["lat", "lon"]
_IMPUTED_COLUMNS = ("area", "zip_code")

# Nearest-neighbour search key: a position and the name of the column to impute (`kind`).
_SEARCH_KEY = [*_POSITION_COLUMNS, "kind"]


def _value_for_kind(suffix: str = "") -> Column:
    """Select each row's value from the column named `<kind><suffix>`."""
    return coalesce(
        *(when(col("kind") == kind, col(kind + suffix)) for kind in _IMPUTED_COLUMNS)
    )


def _vote_aggregates(kind: str) -> list[Column]:
    """Build the winner, distance and support aggregates for one column from per-value votes."""
    is_kind = col("kind") == kind
    sort_key = when(is_kind, struct(-col("votes"), "value"))
    return [
        min_by("value", sort_key).alias(f"{kind}_winner"),
        F.min(when(is_kind, col("km"))).alias(f"{kind}_km"),
        F.max(when(is_kind, col("votes"))).alias(f"{kind}_support"),
    ]


def vote_by_nearest(
    positions: DataFrame, donors: DataFrame, tolerance_km: float
) -> DataFrame:
    """Return one row per position, with the nearest donors' `<kind>_winner` per requested `kind`.

    `donors` have a position, a `votes` count, and an `area` and `zip_code` that are null unless
    valid. `<kind>_km` is the distance to the nearest donor, and `<kind>_support` is the winner's
    vote count among donors at most `tolerance_km` farther away. Ties go to the lowest value.
    """
    kinds = array(
        *(when(col(column).isNotNull(), column) for column in _IMPUTED_COLUMNS)
    )
    return (
        nearest_points(positions.distinct(), donors, kinds, tolerance_km)
        .groupBy(*_SEARCH_KEY, _value_for_kind().alias("value"))
        .agg(F.sum("votes").alias("votes"), F.min("km").alias("km"))
        .groupBy(_POSITION_COLUMNS)
        .agg(
            *(
                agg_expr
                for column in _IMPUTED_COLUMNS
                for agg_expr in _vote_aggregates(column)
            )
        )
    )


def reverse_geocode_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tolerance_km: float = 0.001,
) -> DataFrame:
    """Impute invalid precincts and missing ZIP codes of geolocated incidents by nearest neighbour.

    A precinct is valid if it has a station. Returns one row per imputed value, with its distance
    and support count. Writes all incidents, including imputed values, to `<out_dir>/incidents`.
    """
    out_dir = out_dir or new_shared_path(spark, "geocoded")
    incidents = read_incidents(spark, data_dir)
    precincts = read_table(spark, data_dir, "stations").selectExpr(
        "prec AS area", "1 AS listed"
    )
    is_geolocated = is_valid_location(col("lat"), col("lon"))
    flagged = join_lookup(incidents, precincts.distinct(), ["area"], "left")
    is_valid = {
        "area": col("listed").isNotNull(),
        "zip_code": col("zip_code").isNotNull(),
    }

    # Only incidents that need imputation go through the join.
    needs_imputation = is_geolocated & ~(is_valid["area"] & is_valid["zip_code"])
    donor_values = (
        when(is_valid[column], col(column)).alias(column) for column in _IMPUTED_COLUMNS
    )
    donor_counts = (
        flagged.filter(is_geolocated)
        .groupBy(*_POSITION_COLUMNS, *donor_values)
        .agg(count("*").alias("votes"))
    )
    incomplete, donors = run_concurrently(
        spark,
        [
            partial(materialize, df)
            for df in (flagged.filter(needs_imputation), donor_counts)
        ],
    )
    invalid_columns = array(
        *(when(~is_valid[column], column) for column in _IMPUTED_COLUMNS)
    )

    def explode_invalid_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("kind", explode(invalid_columns)).filter(
            col("kind").isNotNull()
        )

    votes = materialize(
        vote_by_nearest(
            explode_invalid_columns(incomplete).select(_SEARCH_KEY),
            donors,
            tolerance_km,
        )
    )
    # A single join covers both columns and is reused for the output table and the returned result.
    joined = materialize(join_lookup(incomplete, votes, _POSITION_COLUMNS, "left"))
    release_materialized(donors, incomplete, votes)

    imputed = joined
    for column in _IMPUTED_COLUMNS:
        replacement = when(~is_valid[column], col(f"{column}_winner"))
        imputed = imputed.withColumn(column, coalesce(replacement, column))
    all_incidents = imputed.select(flagged.columns).union(
        flagged.filter(~needs_imputation)
    )
    write_parquet(all_incidents.select(incidents.columns), f"{out_dir}/incidents")
    return explode_invalid_columns(joined).select(
        "report_no",
        col("kind").alias("column_name"),
        _value_for_kind().alias("old_value"),
        _value_for_kind("_winner").alias("new_value"),
        _value_for_kind("_km").alias("distance_km"),
        zeroifnull(_value_for_kind("_support")).alias("support_count"),
    )

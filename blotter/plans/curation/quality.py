"""Data quality checks for rows that downstream reports silently drop, miscount or duplicate."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.cases import normalize_open_status
from blotter.functions.codes import code_pieces
from blotter.functions.dates import event_time
from blotter.functions.geo import has_coordinates
from blotter.operators.columns import union_all
from blotter.operators.joins import join_lookup
from blotter.schemas import INCIDENT_DATASETS
from blotter.sources.tables import (
    read_incidents,
    read_incidents_with_source,
    read_mo_codes,
    read_table,
)

_DRIFT_COLUMNS = ("crime_desc", "status_desc", "area", "victim_age")


def _row_rules() -> dict[str, Column]:
    """Return the failure condition for each row-level rule, keyed by rule name."""
    status = col("status_desc")
    return {
        "bad_date": event_time(col("date_occ")).isNull(),
        "no_offence": col("crime_desc").isNull(),
        "no_age": zeroifnull("victim_age") <= 0,
        "no_status": status.isNull(),
        "no_codes": col("mocodes").isNull() | (trim("mocodes") == ""),
        "no_position": ~has_coordinates(col("lat"), col("lon")),
        "missed_open": normalize_open_status(status) != status,
    }


def incident_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incident rows that fail each data quality rule, per source dataset."""
    incidents = read_incidents_with_source(spark, data_dir)
    row_rules = _row_rules()
    rules = [*row_rules, "no_station", "repeated_report"]

    area_counts = incidents.groupBy("source", "area").agg(
        count("*").alias("total_rows"),
        *(count_if(violation).alias(rule) for rule, violation in row_rules.items()),
    )
    stations = (
        read_table(spark, data_dir, "stations")
        .groupBy(col("prec").alias("area"))
        .count()
    )
    area_counts = join_lookup(area_counts, stations, ["area"], "left").withColumn(
        "no_station", when(col("count").isNull(), col("total_rows"))
    )
    # A global aggregate returns a row even for empty input, so empty datasets are still reported.
    duplicate_counts = (
        incidents.groupBy("report_no")
        .agg(
            count("*").alias("rows"),
            *(
                count_if(col("source") == name).alias(name)
                for name in INCIDENT_DATASETS
            ),
        )
        .filter(col("rows") > 1)
        .agg(*(F.sum(name).alias(name) for name in INCIDENT_DATASETS))
        .unpivot([], list(INCIDENT_DATASETS), "source", "repeated_report")
    )
    return (
        area_counts.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("total_rows", *rules)
            )
        )
        .unpivot(["source", "total_rows"], rules, "rule_name", "failed_rows")
        .select("source", "rule_name", "failed_rows", "total_rows")
    )


def audit_join(
    join_name: str,
    left_keys: DataFrame,
    right_keys: DataFrame,
    *,
    one_to_one: bool = False,
) -> DataFrame:
    """Find null, unmatched and duplicate join keys in two single-column DataFrames.

    Both sides are counted in a single aggregation, without running the join.
    """
    left_count = col("left_rows")
    right_count = col("right_rows")
    problem = (
        when(col("key").isNull(), "null_key")
        .when(right_count == 0, "left_only")
        .when(left_count == 0, "right_only")
        .when((right_count > 1) | ((left_count > 1) & lit(one_to_one)), "repeated")
    )
    return (
        left_keys.toDF("key")
        .withColumn("is_left", lit(True))
        .union(right_keys.withColumn("is_left", lit(False)))
        .groupBy("key")
        .agg(
            count_if("is_left").alias("left_rows"),
            count_if(~col("is_left")).alias("right_rows"),
        )
        .select(
            lit(join_name).alias("join_name"),
            col("key").cast("string").alias("key_value"),
            problem.alias("problem"),
            left_count,
            right_count,
        )
        .filter(col("problem").isNotNull())
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that drop or duplicate rows in the `area`, `mo_code` and `zip_code` joins."""
    incidents = read_incidents(spark, data_dir)
    stations, population, income = (
        read_table(spark, data_dir, name)
        for name in ("stations", "zip_population", "zip_income")
    )
    incident_codes = incidents.select(explode(code_pieces(col("mocodes"))))
    return union_all(
        audit_join("area", incidents.select("area"), stations.select("prec")),
        audit_join(
            "mo_code", incident_codes, read_mo_codes(spark, data_dir).select("mo_code")
        ),
        audit_join(
            "zip_code",
            population.select("zip_code"),
            income.select("zip_code"),
            one_to_one=True,
        ),
    )


def era_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the offence, status, precinct and victim age distributions of the two datasets.

    `column_drift` is the total variation distance: the fraction of one dataset's rows that would
    need a different value for the distributions to match.
    """
    column_values = (
        struct(
            lit(name).alias("column_name"), col(name).cast("string").alias("value_text")
        )
        for name in _DRIFT_COLUMNS
    )
    is_old = (col("source") == INCIDENT_DATASETS[0]).alias("is_old")
    # The window functions run after aggregation, on one row per category rather than per incident.
    column_window = Window.partitionBy("column_name")
    shares = {
        f"{era}_share": try_divide(
            f"{era}_count", F.sum(f"{era}_count").over(column_window)
        )
        for era in ("old", "new")
    }
    share_diff = F.abs(col("old_share") - col("new_share"))
    return (
        read_incidents_with_source(spark, data_dir)
        .select(is_old, inline(array(*column_values)))
        .groupBy("column_name", "value_text")
        .agg(
            count_if("is_old").alias("old_count"),
            count_if(~col("is_old")).alias("new_count"),
        )
        .withColumns(shares)
        .withColumn("column_drift", F.sum(share_diff).over(column_window) / 2)
    )

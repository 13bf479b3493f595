"""The modus operandi code dictionary and code usage across incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    zeroifnull,
)

from blotter.functions.codes import (
    WEAPON_KEYWORDS,
    code_pieces,
    code_set,
    contains_any_keyword,
)
from blotter.operators.joins import lookup_with_default
from blotter.operators.ranking import top_k_with_ties
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import read_code_lines, read_incidents, write_parquet


def with_descriptions(df: DataFrame, code_lines: DataFrame) -> DataFrame:
    """Add `description` from the last entry for each `mo_code`, defaulting to 'Unknown'."""
    return lookup_with_default(
        df, code_lines, "mo_code", "description", prefer="line_no"
    )


def mo_code_dictionary(
    spark: SparkSession, data_dir: str, *, words: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Build the code dictionary with a weapon flag and usage count for each entry."""
    usage_counts = (
        read_incidents(spark, data_dir)
        .select(explode(code_pieces(col("mocodes"))).alias("mo_code"))
        .groupBy("mo_code")
        .count()
    )
    return (
        read_code_lines(spark, data_dir)
        .join(usage_counts, "mo_code", "left")
        .select(
            "line_no",
            "mo_code",
            "description",
            contains_any_keyword(col("description"), words).alias("is_weapon"),
            zeroifnull("count").alias("use_count"),
        )
    )


def incident_mo_codes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the incident-code bridge table, with descriptions, to `<out_dir>/incident_mo_codes`."""
    out_dir = out_dir or new_shared_path(spark, "bridge")
    incident_codes = read_incidents(spark, data_dir).select(
        "report_no", posexplode(code_pieces(col("mocodes"))).alias("index", "mo_code")
    )
    bridge = with_descriptions(incident_codes, read_code_lines(spark, data_dir)).select(
        "report_no", (col("index") + 1).alias("piece_no"), "mo_code", "description"
    )
    return write_parquet(bridge, f"{out_dir}/incident_mo_codes")


def top_mo_codes_by_offence(
    spark: SparkSession, data_dir: str, *, ranks: int = 3
) -> DataFrame:
    """Return each offence's top `ranks` codes by frequency, with descriptions, including ties."""
    # Add an empty sentinel code to every incident to compute offence totals in the same pass.
    sentinel = array(lit(""))
    codes = coalesce(concat(sentinel, code_set(col("mocodes"))), sentinel)
    offence_total = F.max("incident_count").over(Window.partitionBy("crime_desc"))
    counts = (
        read_incidents(spark, data_dir)
        .filter(col("crime_desc").isNotNull())
        .select("crime_desc", explode(codes).alias("mo_code"))
        .groupBy("crime_desc", "mo_code")
        .agg(count("*").alias("incident_count"))
        .withColumn("offence_share", col("incident_count") / offence_total)
        .filter(col("mo_code") != "")
    )
    top_codes = top_k_with_ties(counts, ["crime_desc"], "incident_count", ranks)
    descriptions = read_code_lines(spark, data_dir).filter(
        col("description").isNotNull()
    )
    return with_descriptions(top_codes, descriptions).select(
        "crime_desc",
        "mo_code",
        "description",
        "incident_count",
        "offence_share",
        "ranking",
    )

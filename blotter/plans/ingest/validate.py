"""Validate the lines of a delivery before it is loaded.

The jobs read `source_dir`, which defaults to the archived delivery in the data directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    posexplode,
    struct,
    when,
)

from blotter.functions.csv_fields import unquote_field, raw_fields
from blotter.functions.dates import event_time
from blotter.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_strict
from blotter.schemas import INCIDENT_DATASETS, INCIDENTS
from blotter.session import run_concurrently
from blotter.sources.csv_lines import (
    filter_nonblank_lines,
    read_csv_lines,
    split_headers,
    with_fields,
    with_named_fields,
)
from blotter.sources.storage import new_shared_path, materialize
from blotter.sources.tables import write_parquet


def parse_incident_lines(csv_lines: DataFrame, by_header: bool = False) -> DataFrame:
    """Parse the data lines of a delivery's incident files into fields, by position or by header."""
    headers, data_lines = split_headers(
        filter_nonblank_lines(csv_lines, INCIDENT_DATASETS)
    )
    if by_header:
        return with_named_fields(headers, data_lines, INCIDENTS)
    return with_fields(data_lines, INCIDENTS)


def validate_lines(lines: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Cast `parse_incident_lines` output once and split it into valid rows and rejected lines.

    `reason` is the rejection reason, or null for a valid line. It can reference the typed columns,
    their raw strings in the `text` struct, `wrong_width` and `unclosed_quote`. Both results keep
    `file_name` and `line_no`.
    """
    lineage_columns = ("file_name", "line_no")
    parsed = {
        field.name: parse_strict(col(field.name), field.dataType) for field in INCIDENTS
    }
    is_rejected = col("reason").isNotNull()
    validated = materialize(
        lines.withColumns({"text": struct(*INCIDENTS.names), **parsed})
        .withColumn("reason", reason)
        .withColumn("line_text", when(is_rejected, col("line_text")))
        .select(*lineage_columns, "reason", "line_text", *INCIDENTS.names)
    )
    return (
        validated.filter(~is_rejected).select(*lineage_columns, *INCIDENTS.names),
        validated.filter(is_rejected).select(*lineage_columns, "reason", "line_text"),
    )


def _rejection_reason() -> Column:
    raw = col("text")
    parse_failures = (
        raw[name].isNotNull() & col(name).isNull() for name in INCIDENTS.names
    )
    return (
        when(col("wrong_width") | col("unclosed_quote"), "field_count")
        .when(col("text.report_no").isNull(), "missing_report_no")
        .when(greatest(*parse_failures), "bad_number")
        .when(event_time(col("date_occ")).isNull(), "bad_date")
    )


def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    out_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load valid incident lines and return the rest with their file, line number and first error.

    Writes `<out_dir>/accepted` and `<out_dir>/quarantine`. The job fails unless the two tables
    account for every data line. Use `by_header` for files with extra or reordered columns: each
    line must then have the same number of fields as its file's header.
    """
    out_dir = out_dir or new_shared_path(spark, "validated")
    lines = parse_incident_lines(read_csv_lines(spark, data_dir, source_dir), by_header)
    valid, rejected = validate_lines(lines, _rejection_reason())
    lines_read, accepted, quarantine = run_concurrently(
        spark,
        [
            lines.count,
            lambda: write_parquet(
                valid.select(*INCIDENTS.names), f"{out_dir}/accepted"
            ),
            lambda: write_parquet(rejected, f"{out_dir}/quarantine"),
        ],
    )
    lines_stored = sum(run_concurrently(spark, [accepted.count, quarantine.count]))
    if lines_stored != lines_read:
        raise RuntimeError(
            f"Read {lines_read} data lines but stored {lines_stored} in {out_dir}"
        )
    return quarantine


def infer_csv_schemas(
    spark: SparkSession, data_dir: str, *, source_dir: str | None = None
) -> DataFrame:
    """Infer each delivered file's column names and types from all its lines to detect schema drift.

    Types are inferred for all files in one pass. `text_count` distinguishes true string columns
    from numeric columns with a few malformed values.
    """

    def explode_fields(df: DataFrame) -> DataFrame:
        return df.select("file_name", posexplode(raw_fields(col("line_text")))).select(
            "file_name",
            (col("pos") + 1).alias("column_no"),
            unquote_field(col("col")).alias("value"),
        )

    lines = filter_nonblank_lines(read_csv_lines(spark, data_dir, source_dir))
    header_fields, data_fields = map(
        explode_fields, split_headers(lines, ["file_name"])
    )
    key_columns = ["file_name", "column_no"]
    counts = data_fields.groupBy(key_columns).agg(
        count("value").alias("filled_count"),
        count_if(~col("value").rlike(DECIMAL_PATTERN)).alias("text_count"),
        count_if(col("value").rlike(INTEGER_PATTERN)).alias("integer_count"),
    )
    inferred_type = (
        when((col("filled_count") == 0) | (col("text_count") > 0), "string")
        .when(col("integer_count") == col("filled_count"), "integer")
        .otherwise("double")
    )
    return (
        header_fields.join(counts, key_columns, "left")
        .fillna(0)
        .select(
            *key_columns,
            col("value").alias("header"),
            inferred_type.alias("inferred_type"),
            "filled_count",
            "text_count",
        )
    )

"""Merge new deliveries and case updates into the stored incident table.

The target is the versioned table `<out_dir>/incidents`, initialized from both incident datasets.
A merge rewrites only the files containing affected reports, and an interrupted merge leaves the
previous version current. Withdrawn reports are soft-deleted because a later update can restore
them; `read_merged` filters them out.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from blotter.operators.joins import join_lookup
from blotter.plans.ingest.validate import parse_incident_lines, validate_lines
from blotter.schemas import INCIDENTS
from blotter.session import run_concurrently
from blotter.sources.csv_lines import read_csv_lines
from blotter.sources.storage import new_shared_path, materialize
from blotter.sources.tables import read_incidents, read_table, write_parquet
from blotter.sources.versioned import VersionedTable

_REPORT_KEY = ["report_no"]


def upsert_reports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the last incoming row for each report, replacing all of that report's stored rows.

    `outcome` indicates whether a row was 'kept', 'replaced' or 'inserted'.
    """
    latest = (
        incoming.groupBy(_REPORT_KEY)
        .agg(
            max_by(struct(*INCIDENTS.names), struct("file_name", "line_no")).alias(
                "last"
            )
        )
        .select("last.*")
    )
    keys = incoming.select(_REPORT_KEY).distinct()
    matched = join_lookup(
        stored.select(_REPORT_KEY), keys, _REPORT_KEY, "semi"
    ).distinct()
    upserts = latest.join(
        matched.withColumn("outcome", lit("replaced")), _REPORT_KEY, "left"
    )
    unchanged = join_lookup(stored, keys, _REPORT_KEY, "anti").withColumn(
        "outcome", lit("kept")
    )
    return unchanged.unionByName(
        upserts.fillna({"outcome": "inserted"}), allowMissingColumns=True
    )


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each report's latest update to its stored rows, setting the status and `withdrawn`.

    Rows record the applied update in `changed_at` and `update_id`, so replayed updates and
    late-arriving older updates have no effect.
    """
    sequence_cols = ("changed_at", "update_id")
    stored = stored.unionByName(
        updates.select(*sequence_cols, "withdrawn").limit(0), allowMissingColumns=True
    )
    latest = updates.groupBy(_REPORT_KEY).agg(
        F.max(
            struct(struct(*sequence_cols).alias("stamp"), "status_desc", "withdrawn")
        ).alias("update")
    )
    is_newer = coalesce(col("update.stamp") > struct(*sequence_cols), lit(False))
    new_values = {c: f"update.{c}" for c in ("status_desc", "withdrawn")}
    new_values |= {c: f"update.stamp.{c}" for c in sequence_cols}
    return (
        join_lookup(stored, latest, _REPORT_KEY, "left")
        .withColumns(
            {
                c: when(is_newer, col(new)).otherwise(col(c))
                for c, new in new_values.items()
            }
        )
        .drop("update")
    )


def drop_withdrawn(df: DataFrame) -> DataFrame:
    """Filter out rows that `apply_updates` marked as withdrawn."""
    if "withdrawn" not in df.columns:
        return df
    return df.filter("withdrawn IS NOT TRUE").drop("withdrawn")


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the merged incident table in `out_dir`, excluding withdrawn reports."""
    return drop_withdrawn(VersionedTable(spark, f"{out_dir}/incidents").read())


def accept_delivery(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None,
    out_dir: str,
    by_header: bool = False,
) -> DataFrame:
    """Return lines with the expected field count and a report number, and quarantine the rest."""
    is_null_key = col("report_no").isNull()
    reason = when(col("wrong_width"), "field_count").when(
        is_null_key, "missing_report_no"
    )
    lines = parse_incident_lines(read_csv_lines(spark, data_dir, source_dir), by_header)
    accepted, rejected = validate_lines(lines, reason)
    write_parquet(rejected, f"{out_dir}/quarantine")
    return accepted


def upsert_delivered_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    out_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Upsert a delivery into the incident table, replacing existing reports and inserting new ones.

    Reads from `source_dir`, defaulting to the archived delivery in `data_dir`. Lines without twelve
    fields or a report number go to `<out_dir>/quarantine`. Use `by_header` for files with extra or
    reordered columns; each line's field count must then match its file's header.
    """
    out_dir = out_dir or new_shared_path(spark, "merged")
    target = VersionedTable(spark, f"{out_dir}/incidents")
    init_target = partial(
        target.read_or_create, partial(read_incidents, spark, data_dir)
    )
    load_delivery = partial(
        accept_delivery, spark, data_dir, source_dir, out_dir, by_header
    )
    _, incoming = run_concurrently(spark, [init_target, load_delivery])
    version = lit(target.version() + 1)
    merged = target.rewrite(
        incoming.select(_REPORT_KEY).distinct(),
        lambda stored: upsert_reports(stored, incoming).withColumn(
            "outcome_version", version
        ),
    )
    outcome = when(col("outcome_version") == version, col("outcome")).otherwise("kept")
    return drop_withdrawn(merged).select(
        "report_no", "area", "victim_age", "status_desc", outcome.alias("outcome")
    )


def merge_case_updates(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Idempotently apply the feed of status changes and withdrawals to the stored incidents.

    Updates with no matching report are stored in the versioned table `<out_dir>/pending_updates`
    and retried on every subsequent merge.
    """
    out_dir = out_dir or new_shared_path(spark, "merged")
    target = VersionedTable(spark, f"{out_dir}/incidents")
    pending = VersionedTable(spark, f"{out_dir}/pending_updates")
    stored = target.read_or_create(partial(read_incidents, spark, data_dir))
    updates = read_table(spark, data_dir, "case_updates")
    if pending.version():
        updates = updates.unionByName(pending.read())

    # Commit the target first so updates are removed from the pending table only once applied.
    update_keys = materialize(updates.select(_REPORT_KEY).distinct())
    merged = target.rewrite(update_keys, partial(apply_updates, updates=updates))
    matched = join_lookup(
        stored.select(_REPORT_KEY), update_keys, _REPORT_KEY, "semi"
    ).distinct()
    pending.commit(join_lookup(updates, matched, _REPORT_KEY, "anti").distinct())
    return drop_withdrawn(merged).select(
        "report_no", "area", "status_desc", "changed_at"
    )

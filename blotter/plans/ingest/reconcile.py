"""Reconcile a delivery against the stored tables before it is merged."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    collect_set,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from blotter.operators.columns import union_all, columns_as_strings
from blotter.operators.joins import join_lookup, materialize_for_join
from blotter.schemas import CSV_DATASETS, INCIDENT_DATASETS, SCHEMAS
from blotter.session import run_concurrently
from blotter.sources.archive import unpack_archive
from blotter.sources.delivery import read_dataset
from blotter.sources.storage import materialize
from blotter.sources.tables import read_table

# Maps each reconciled table to its source datasets. Their first column is the comparison key.
_DATASETS_BY_TABLE = {
    "incidents": INCIDENT_DATASETS,
    "stations": ("stations",),
    "zip_population": ("zip_population",),
    "zip_income": ("zip_income",),
}


def reconcile(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Return both row counts, `outcome` and `changed_columns` per `key_value` in either table.

    The sides are compared as sets of rows with null-safe equality, treating empty strings as null.
    Full rows are shuffled only for keys present on both sides.
    """
    values = array(*(nullif(column, lit("")) for column in columns_as_strings(stored)))
    combined = union_all(
        *(
            df.select(struct(key).alias("key"), values.alias("values"), lit(is_stored))
            for df, is_stored in ((stored, True), (delivered, False))
        )
    ).toDF("key", "values", "is_stored")
    counts = materialize(
        combined.groupBy("key").agg(
            count_if("is_stored").alias("stored_rows"),
            count_if(~combined.is_stored).alias("delivered_rows"),
        )
    )
    common_keys = materialize_for_join(
        counts.filter("stored_rows > 0 AND delivered_rows > 0").select("key")
    )
    # Prepend the serialized row so that it is compared as an extra column at position 0.
    differences = (
        join_lookup(combined, common_keys, ["key"], "semi")
        .select(
            "key", "is_stored", posexplode(array_prepend("values", to_json("values")))
        )
        .groupBy("key", "pos", "col")
        .agg((F.min("is_stored") == F.max("is_stored")).alias("is_one_sided"))
        .filter("is_one_sided")
        .groupBy("key")
        .agg(sort_array(collect_set("pos")).alias("positions"))
    )
    changed_columns = transform(
        "positions", lambda pos: get(lit(stored.columns), pos - 1)
    )
    outcome = (
        when(col("delivered_rows") == 0, "stored_only")
        .when(col("stored_rows") == 0, "delivered_only")
        .when(col("positions").isNull(), "same")
        .otherwise("changed")
    )
    return counts.join(differences, "key", "left").select(
        col("key")[key].alias("key_value"),
        "stored_rows",
        "delivered_rows",
        outcome.alias("outcome"),
        array_join(changed_columns, ",").alias("changed_columns"),
    )


def reconcile_delivery(
    spark: SparkSession, data_dir: str, *, source_dir: str | None = None
) -> DataFrame:
    """Compare a delivery with the stored tables by key and report the columns that differ.

    `source_dir` defaults to the archived delivery in the data directory. `outcome` is
    'stored_only', 'delivered_only', 'same' or 'changed'. For a changed key, `changed_columns` lists
    the columns whose value sets differ; it is empty if values are only recombined across rows.
    """
    source_dir = source_dir or unpack_archive(spark, data_dir, CSV_DATASETS)

    def compare(table: str) -> DataFrame:
        datasets = _DATASETS_BY_TABLE[table]
        columns = SCHEMAS[datasets[0]].names
        stored = union_all(
            *(read_table(spark, data_dir, name).select(columns) for name in datasets)
        )
        delivered = union_all(
            *(read_dataset(spark, source_dir, name) for name in datasets)
        )
        outcomes = reconcile(stored, materialize(delivered), columns[0])
        return outcomes.select(lit(table).alias("table_name"), "*")

    return union_all(
        *run_concurrently(
            spark, [partial(compare, table) for table in _DATASETS_BY_TABLE]
        )
    )

"""Tests that linking many case series does not collect incidents or edges to the driver."""

import numpy as np
from pyspark.sql.functions import col, xxhash64

from blotter.operators.components import connected_components
from blotter.plans.places.series import linked_case_series
from tests.compare import collect_rows
from tests.costs import task_costs
from tests.tables import incident


def test_linked_case_series_does_not_collect_incidents_to_driver(
    spark, data_folder, tmp_path
):
    coordinates = np.random.default_rng(0).uniform(1, 60, (20_000, 2)).tolist()
    rows = [
        incident(2 * n + offset, lat=lat, lon=lon, mocodes=f"A B {n}")
        for n, (lat, lon) in enumerate(coordinates)
        for offset in (0, 1)
    ]
    data_dir = data_folder(incidents_old=rows)
    with task_costs(spark, tmp_path) as metrics:
        sizes = collect_rows(
            linked_case_series(spark, data_dir).groupBy("series_size").count()
        )
    assert sizes == [(2, len(rows))]
    assert metrics["collected"] / len(rows) < 10


def test_connected_components_does_not_collect_edges_to_driver(spark, tmp_path):
    chain_nodes = spark.range(60_000).filter("id % 3 > 0")
    edges = chain_nodes.select(
        xxhash64("id").alias("a"), xxhash64(col("id") - 1).alias("b")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with task_costs(spark, tmp_path) as metrics:
            sizes = connected_components(edges).groupBy("component").count()
            assert sizes.filter("count = 3").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert metrics["collected"] < 50_000

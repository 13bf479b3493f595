"""Likely crime series: chains of the same offence, close in place and time, with shared MO codes.

A series is a connected component, so it needs only enough edges to stay connected. In sparse cells,
incidents are compared pairwise and each task prunes its redundant edges. In hot cells, not all
linked pairs are enumerated:

- Incidents with the same codes in one time slot and one grid cell are all linked. They form a
  clique identified by its lowest report number, the `leader`.
- Two cliques need at most one edge. Their bounding boxes and time ranges usually determine whether
  it exists, and only the cliques of unresolved pairs are subdivided.
- In a grid block with too many cliques, they are not compared with each other. Their incidents are
  re-keyed by each of their codes, which makes the groups smaller, and go through the same steps
  again. Once the key has as many codes as an edge requires, the other codes no longer matter, and
  a block has at most one clique per cell and slot.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from blotter.functions.boxes import grid_cell, bounding_box, max_distance, point_box
from blotter.functions.codes import code_set
from blotter.functions.dates import SECONDS_PER_HOUR, time_bucket
from blotter.functions.geo import AXES, km_to_chord
from blotter.operators.close_events import pair_events_and_split_hot_cells
from blotter.operators.columns import union_all, with_required
from blotter.operators.components import connected_components, prune_redundant_links
from blotter.operators.itemsets import choose_next_code
from blotter.operators.joins import join_in_loop, join_lookup
from blotter.operators.proximity import (
    CELL_RADII,
    boxes_within_radius,
    join_nearby_boxes,
    subdivide,
)
from blotter.plans.places.repeats import read_geolocated_events
from blotter.settings import DENSE_BLOCK_THRESHOLD
from blotter.sources.storage import materialize

# Cliques are joined on periods of this many slots, so few are replicated to a second period.
_SLOTS_PER_PERIOD = 4

# Block width in grid cells, chosen so that a cell's diagonal is just shorter than the radius.
_BLOCK_CUBES = 11

_SUMMARY_COLUMNS = ("node", "leader", "points", "first_at", "last_at", "box")


def build_series_edges(
    events: DataFrame, radius_km: float, window_seconds: int, shared_codes: int
) -> DataFrame:
    """Return edges between reports that give the same connected components as the full graph."""
    events = events.select("report_no", "crime_desc", "codes", "at", "lat", "lon")
    events = materialize(events.filter(size("codes") >= shared_codes))
    is_linked = (col("report_no") != col("other_report_no")) & (
        size(array_intersect("codes", "other_codes")) >= shared_codes
    )
    pairs, dense_events = pair_events_and_split_hot_cells(
        events, ["crime_desc"], radius_km, window_seconds, is_linked
    )
    edges = prune_redundant_links(pairs.select("report_no", "other_report_no"))
    if dense_events.isEmpty():
        return edges
    return edges.union(
        _build_clique_edges(dense_events, radius_km, window_seconds, shared_codes)
    )


def _build_clique_edges(
    events: DataFrame, radius_km: float, window_seconds: int, shared_codes: int
) -> DataFrame:
    """Build edges like `build_series_edges`, using cliques to handle arbitrarily dense events."""
    cell_size = km_to_chord(radius_km) * CELL_RADII / _BLOCK_CUBES
    slot = time_bucket(col("at"), window_seconds)
    cell = grid_cell(col("box"), cell_size)
    node = struct(
        "crime_desc", "chosen", "codes", slot.alias("slot"), cell.alias("cube")
    )
    block_key = xxhash64(
        *(
            "node.crime_desc",
            "node.chosen",
            time_bucket(col("node.slot"), _SLOTS_PER_PERIOD),
        ),
        *(floor(col(f"node.cube.{axis}") / _BLOCK_CUBES) for axis in AXES),
    )
    is_dense = col("count") > DENSE_BLOCK_THRESHOLD.of(events.sparkSession)

    rows = events.withColumn("chosen", lit(""))
    edge_dfs = []
    for codes_needed in range(shared_codes, -1, -1):
        if not codes_needed:
            rows = rows.withColumn("codes", F.slice("codes", 1, 0))
        rows = rows.filter(size("codes") >= codes_needed)
        points = (
            materialize(
                rows.select(
                    "report_no", "crime_desc", "chosen", "codes", "at", "lat", "lon"
                )
            )
            .withColumn("box", point_box(col("lat"), col("lon")))
            .withColumn("node", node)
            .withColumn("block", block_key)
        )
        leader = F.min("report_no").alias("leader")
        cliques = materialize(
            points.groupBy("node", "block").agg(leader, *_extent_aggregates())
        )
        leaders = materialize(cliques.filter("points > 1").select("node", "leader"))
        edge_dfs.append(
            join_in_loop(points, leaders, ["node"]).select("report_no", "leader")
        )

        dense_blocks = materialize(
            cliques.groupBy("block").count().filter(is_dense & lit(codes_needed > 0))
        )
        sparse_cliques = join_lookup(cliques, dense_blocks, ["block"], "anti")
        pairs = _candidate_clique_pairs(
            cliques, sparse_cliques, radius_km, cell_size, window_seconds, codes_needed
        )
        edge_dfs += _resolve_clique_pairs(
            pairs,
            points.select("node", "at", "box"),
            radius_km,
            cell_size,
            window_seconds,
        )
        if dense_blocks.isEmpty():
            break
        rows = choose_next_code(join_lookup(points, dense_blocks, ["block"], "semi"))
    return union_all(*edge_dfs).distinct()


def _extent_aggregates() -> list[Column]:
    return [
        count("*").alias("points"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        bounding_box(col("box")).alias("box"),
    ]


def _with_other_prefix(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnsRenamed(
        {name: f"other_{name}" for name in ("parent", *_SUMMARY_COLUMNS)}
    )


def _within_time_window(window_seconds: int) -> Column:
    """Check whether two nodes have events within the time window of each other.

    A node spans less than the window, so comparing the endpoints of the two ranges is enough.
    """
    ends_late_enough = col("last_at") >= col("other_first_at") - window_seconds
    return ends_late_enough & (col("first_at") <= col("other_last_at") + window_seconds)


def _candidate_clique_pairs(
    cliques: DataFrame,
    other_cliques: DataFrame,
    radius_km: float,
    cell_size: float,
    window_seconds: int,
    codes_needed: int,
) -> DataFrame:
    """Pair each clique with the `other_cliques` that share enough codes and may be in range."""
    key_columns = ("node.crime_desc", "node.chosen")
    time_bounds = (
        col("other_first_at") - window_seconds,
        col("other_last_at") + window_seconds,
    )
    periods = sequence(
        *(
            time_bucket(bound, _SLOTS_PER_PERIOD * window_seconds)
            for bound in time_bounds
        )
    )
    is_candidate = (
        (col("leader") != col("other_leader"))
        & _within_time_window(window_seconds)
        & (size(array_intersect("node.codes", "other_node.codes")) >= codes_needed)
    )
    return join_nearby_boxes(
        cliques.select(
            *key_columns,
            *_SUMMARY_COLUMNS,
            time_bucket(col("node.slot"), _SLOTS_PER_PERIOD).alias("period"),
        ),
        _with_other_prefix(
            other_cliques.select(*key_columns, *_SUMMARY_COLUMNS)
        ).withColumn("period", explode(periods)),
        ["crime_desc", "chosen", "period"],
        radius_km,
        is_candidate,
        resident_side=cell_size,
    )


def _resolve_clique_pairs(
    pairs: DataFrame,
    points: DataFrame,
    radius_km: float,
    cell_size: float,
    window_seconds: int,
) -> Iterator[DataFrame]:
    """Yield edges between the leaders of linked cliques, subdividing until all pairs resolve."""
    leader_columns = ["leader", "other_leader"]
    all_within_radius = (
        max_distance(col("box"), col("other_box")) <= km_to_chord(radius_km) ** 2
    )
    ambiguous_nodes = when(
        ~all_within_radius, struct("node", "points", "other_node", "other_points")
    )
    while True:
        classified = materialize(
            pairs.select(*leader_columns, ambiguous_nodes.alias("doubt")).distinct()
        )
        edges = classified.filter("doubt IS NULL").select(leader_columns)
        yield edges
        ambiguous_pairs = classified.filter("doubt IS NOT NULL").select(
            *leader_columns, "doubt.*"
        )
        unresolved = materialize(
            join_in_loop(ambiguous_pairs, edges, leader_columns, "anti")
        )
        if unresolved.isEmpty():
            return
        endpoints = (
            unresolved.select(f"{prefix}node", f"{prefix}leader", f"{prefix}points")
            for prefix in ("", "other_")
        )
        cell_size /= 2
        points = materialize(
            subdivide(
                points.drop("leader"), union_all(*endpoints).distinct(), cell_size
            )
        )
        children = materialize(
            points.groupBy("parent", "node", "leader").agg(*_extent_aggregates())
        )
        pairs = unresolved.selectExpr("node AS parent", "other_node AS other_parent")
        pairs = join_in_loop(
            join_in_loop(pairs, children, ["parent"]),
            _with_other_prefix(children),
            ["other_parent"],
        )
        pairs = pairs.filter(
            boxes_within_radius(radius_km, _within_time_window(window_seconds))
        )


def linked_case_series(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = 0.5,
    within_hours: int = 336,
    shared_codes: int = 3,
) -> DataFrame:
    """Group reports into series linked by offence, proximity in space and time, and shared codes.

    A series is identified by its lowest report number. Unlinked reports are excluded.
    """
    events = read_geolocated_events(spark, data_dir, "mocodes")
    coded_events = with_required(events, codes=code_set(col("mocodes")))
    edges = build_series_edges(
        coded_events, radius_km, within_hours * SECONDS_PER_HOUR, shared_codes
    )
    members = connected_components(edges).toDF("report_no", "series_id")
    sizes = members.groupBy("series_id").agg(count("*").alias("series_size"))
    return join_lookup(members, sizes, ["series_id"]).select(
        *members.columns, "series_size"
    )

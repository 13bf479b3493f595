"""Distance joins on points or bounding boxes, implemented as equi-joins on grid cells.

Cells are 3D cubes over the unit sphere, so the poles and the date line need no special handling.

In dense areas, points are first grouped into nodes. A pair of nodes whose boxes are entirely inside
or outside the radius is resolved immediately; `subdivide` splits only the nodes of the other pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from blotter.functions.boxes import (
    grid_cell,
    bounding_box,
    max_distance,
    min_distance,
    point_box,
)
from blotter.functions.geo import AXES, km_to_chord, haversine_km
from blotter.operators.cells import containing_cell, explode_nearby_cells
from blotter.operators.columns import union_all
from blotter.operators.joins import join_in_loop, join_lookup, join_salted
from blotter.sources.storage import materialize, release_materialized

# Cell width in search radii. At this width, a probe row overlaps two or three cells on average.
CELL_RADII = 6

# Each row in a cell joins many probe rows, so cells are salted this many times sooner than an
# ordinary join key.
_RESIDENT_COST = 10

# A node with at most this many points is split directly into its distinct positions.
_SMALL_POINT_COUNT = 8

_POSITION_COLS = ["lat", "lon"]
_SEARCH_COLS = [*_POSITION_COLS, "kind"]

# The nearest-neighbour search tries these radii first, in cells of at most this many points.
_SEARCH_RADII_KM = (0.02, 0.16)
_MAX_CELL_POINTS = 512

# The global search starts with 400 km cells and divides each side by this factor at every level.
_ROOT_CELL_SIZE = 1 / 16
_SPLIT_FACTOR = 8

# About this many child cells intersect the surface, so splitting fewer points saves no comparisons.
_MAX_LEAF_POINTS = _SPLIT_FACTOR**2

# Cells in the first levels, down to 800 m, are each likely to contain a large number of points.
_COARSE_CELL_SIZES = [_ROOT_CELL_SIZE / _SPLIT_FACTOR**level for level in range(4)]


def join_nearby(
    left: DataFrame, right: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Join rows that have equal keys and are at most `radius_km` apart.

    Both sides need `lat` and `lon`. The result keeps the left coordinates and adds `squared_chord`.
    """
    box = point_box(col("lat"), col("lon"))
    right = right.withColumn("other_box", box).drop("lat", "lon")
    return (
        join_nearby_boxes(left.withColumn("box", box), right, keys, radius_km)
        .withColumn("squared_chord", min_distance(col("box"), col("other_box")))
        .drop("box", "other_box")
    )


def join_nearby_boxes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    condition: Column | bool = True,
    resident_side: float = 0.0,
) -> DataFrame:
    """Join rows with equal keys that satisfy `condition` and whose boxes are within the radius.

    `left` has a `box` no wider than `resident_side`, and `right` has an `other_box`. Each left row
    is assigned to one cell, and dense cells are salted across several tasks. Each right (probe) row
    is replicated to every cell within range, so that side should be reduced first.
    """
    chord_radius = km_to_chord(radius_km)
    cell_size = CELL_RADII * chord_radius
    cell_indices = (floor(col(f"box.low_{axis}") / cell_size) for axis in AXES)
    left = left.withColumn("_block", xxhash64(*keys, *cell_indices))
    cell_cols = [f"_{axis}_cell" for axis in AXES]
    for axis, cell_col in zip(AXES, cell_cols):
        first = floor(
            (col(f"other_box.low_{axis}") - chord_radius - resident_side) / cell_size
        )
        last = floor((col(f"other_box.high_{axis}") + chord_radius) / cell_size)
        right = right.withColumn(cell_col, explode(sequence(first, last)))
    right = right.withColumn("_block", xxhash64(*keys, *cell_cols)).drop(*cell_cols)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    pairs = join_salted(
        left, right.hint("merge"), ["_block", *keys], cost=_RESIDENT_COST
    )
    return pairs.filter(boxes_within_radius(radius_km, condition)).drop("_block")


def boxes_within_radius(radius_km: float, condition: Column | bool) -> Column:
    """Return a predicate that `box` and `other_box` are within the radius and `condition` holds."""
    is_near = min_distance(col("box"), col("other_box")) <= km_to_chord(radius_km) ** 2
    # Spark may reorder the operands of an AND, and the cheap distance check must run first.
    return when(is_near, condition)


def subdivide(points: DataFrame, nodes: DataFrame, cell_size: float) -> DataFrame:
    """Assign each point of the given nodes to a child `node`, keeping the old node as `parent`.

    Each point has a `box` and a `node`, which is a struct with a `cube` field. `nodes` has one row
    per `node`, with its point count in `points`; its other columns are passed through.
    """
    box = col("box")
    cube = when(
        col("points") > _SMALL_POINT_COUNT, grid_cell(box, cell_size)
    ).otherwise(grid_cell(box, None))
    return (
        join_in_loop(points, nodes, ["node"])
        .withColumns(
            {"parent": col("node"), "node": col("node").withField("cube", cube)}
        )
        .drop("points")
    )


def nearest_points(
    queries: DataFrame, points: DataFrame, kinds: Column, tolerance_km: float
) -> DataFrame:
    """Find each query's nearest point of its kind, plus any at most `tolerance_km` farther away.

    `queries` holds distinct rows of `lat`, `lon` and the `kind` to search for. `points` also has
    `lat` and `lon`, and `kinds` is the array of a point's kinds. All kinds share each pass over the
    points. The result has the query columns, the points' other columns and `km`.

    Most queries are resolved from the surrounding cells. Only those far from any point, or next to
    a dense cell, fall back to the global search.
    """
    pending, results = materialize(queries), []
    for radius_km in _SEARCH_RADII_KM:
        results.append(
            materialize(
                _find_nearest_within_radius(
                    pending, points, kinds, radius_km, tolerance_km
                )
            )
        )
        previous = pending
        pending = materialize(pending.join(results[-1], _SEARCH_COLS, "anti"))
        release_materialized(previous)
        if pending.isEmpty():
            return union_all(*results)
    return union_all(
        *results, _find_nearest_global(pending, points, kinds, tolerance_km)
    )


def _find_nearest_within_radius(
    queries: DataFrame,
    points: DataFrame,
    kinds: Column,
    radius_km: float,
    tolerance_km: float,
) -> DataFrame:
    """Compute `nearest_points` for queries with a point in the radius and no dense cell nearby."""
    search_km = 1.001 * (radius_km + tolerance_km)
    chord_radius = km_to_chord(search_km)
    passthrough_cols = points.drop(*_POSITION_COLS).columns
    cell_size = 3 * chord_radius
    probes = explode_nearby_cells(queries, chord_radius, cell_size)
    probed_cells = materialize(probes.select("cell").distinct())
    # Keeping one point over the limit is enough to detect that a cell is too dense.
    row_number = F.row_number().over(
        Window.partitionBy("cell").orderBy(*_POSITION_COLS)
    )
    candidates = (
        join_lookup(
            points.withColumn("cell", containing_cell(cell_size)),
            probed_cells,
            ["cell"],
            "semi",
        )
        .withColumn("number", row_number)
        .filter(col("number") <= _MAX_CELL_POINTS + 1)
        .withColumnsRenamed({"lat": "to_lat", "lon": "to_lon"})
    )
    is_dense = col("number") > _MAX_CELL_POINTS
    query_window = Window.partitionBy(_SEARCH_COLS)
    nearest_km = F.min("km").over(query_window)
    is_resolved = (nearest_km <= radius_km) & ~F.max(is_dense).over(query_window)
    return (
        join_salted(probes, candidates.hint("merge"), ["cell"], cost=_RESIDENT_COST)
        .withColumn(
            "km", haversine_km(*map(col, (*_POSITION_COLS, "to_lat", "to_lon")))
        )
        .filter(
            is_dense | ((col("km") <= search_km) & array_contains(kinds, col("kind")))
        )
        .withColumn(
            "is_nearest", is_resolved & (col("km") - nearest_km <= tolerance_km)
        )
        .filter("is_nearest")
        .select(*_SEARCH_COLS, *passthrough_cols, "km")
    )


def _find_nearest_global(
    queries: DataFrame, points: DataFrame, kinds: Column, tolerance_km: float
) -> DataFrame:
    """Compute `nearest_points` for arbitrary queries, at a higher cost per query.

    This is a branch-and-bound search down a hierarchical grid, starting from the whole globe. Each
    query keeps only the nodes that could contain its nearest point, so the candidate count stays
    low for both dense areas and distant outliers.

    The coarse levels prune few points, so they use summaries, each rolled up from the next finer
    level. Only points in the remaining nodes are materialized and subdivided, until every node is
    small enough for a brute-force comparison.
    """
    box = point_box(col("lat"), col("lon"))
    passthrough_cols = points.drop(*_POSITION_COLS).columns
    root = struct(*(lit(0.0).alias(axis) for axis in AXES))
    cubes = [
        root,
        *(grid_cell(col("box"), cell_size) for cell_size in _COARSE_CELL_SIZES),
    ]
    *ancestors, parent, node = (struct("kind", cube.alias("cube")) for cube in cubes)
    points = (
        points.withColumn("box", box)
        .withColumn("kind", explode(kinds))
        .filter(col("kind").isNotNull())
        .withColumns({"parent": parent, "node": node})
    )
    levels = [_summarize_nodes(points, count("*"))]
    for ancestor in reversed(ancestors):
        finer_level = levels[-1].withColumns(
            {"node": col("parent"), "parent": ancestor}
        )
        levels.append(_summarize_nodes(finer_level, F.sum("points")))
    candidates = queries.withColumn("node", ancestors[0])
    for children in reversed(levels):
        previous = candidates
        candidates = _refine_candidates(candidates, children, tolerance_km)
        release_materialized(previous, children)

    cell_size = _COARSE_CELL_SIZES[-1]
    while True:
        cell_size /= _SPLIT_FACTOR
        nodes = materialize(candidates.select("node", "points").distinct())
        previous = nodes, points, candidates
        points = materialize(
            subdivide(points.withColumn("box", box), nodes, cell_size).drop("box")
        )
        children = _summarize_nodes(points.withColumn("box", box), count("*"))
        candidates = _refine_candidates(candidates, children, tolerance_km)
        release_materialized(*previous, children)
        if candidates.filter(
            col("has_extent") & (col("points") > _MAX_LEAF_POINTS)
        ).isEmpty():
            break

    leaf_points = points.selectExpr(
        "node", "lat AS to_lat", "lon AS to_lon", *passthrough_cols
    )
    return (
        join_lookup(candidates, leaf_points, ["node"])
        .withColumn(
            "km", haversine_km(*map(col, (*_POSITION_COLS, "to_lat", "to_lon")))
        )
        .withColumn(
            "beyond_km", col("km") - F.min("km").over(Window.partitionBy(_SEARCH_COLS))
        )
        .filter(col("beyond_km") <= tolerance_km)
        .select(*_SEARCH_COLS, *passthrough_cols, "km")
    )


def _summarize_nodes(df: DataFrame, point_count: Column) -> DataFrame:
    """Aggregate a point count, bounding box and sample position per `parent` and `node`."""
    return materialize(
        df.groupBy("kind", "parent", "node").agg(
            point_count.alias("points"),
            bounding_box(col("box")).alias("box"),
            *(F.first(axis).alias(axis) for axis in _POSITION_COLS),
        )
    )


def _refine_candidates(
    candidates: DataFrame, children: DataFrame, tolerance_km: float
) -> DataFrame:
    """Replace each query's candidate nodes with the children that could contain a nearest point."""
    children = children.selectExpr(
        "parent",
        "node",
        "points",
        "box AS other_box",
        "lat AS sample_lat",
        "lon AS sample_lon",
    )
    box = point_box(col("lat"), col("lon"))
    other_box = col("other_box")
    sample = point_box(col("sample_lat"), col("sample_lon"))
    min_sample_distance = F.min(min_distance(box, sample)).over(
        Window.partitionBy(_SEARCH_COLS)
    )
    upper_bound = sqrt(min_sample_distance) + 2 * km_to_chord(tolerance_km)
    has_extent = max_distance(other_box, other_box) > 0
    return materialize(
        join_lookup(
            candidates.select(*_SEARCH_COLS, candidates.node.alias("parent")),
            children,
            ["parent"],
        )
        .withColumn("in_reach", sqrt(min_distance(box, other_box)) <= upper_bound)
        .filter("in_reach")
        .select(*_SEARCH_COLS, "node", "points", has_extent.alias("has_extent"))
    )

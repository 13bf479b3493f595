"""Spatiotemporal self-join of events that pairs them directly outside hot grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    inline,
    row_number,
    sequence,
    struct,
    when,
)

from blotter.functions.dates import time_bucket
from blotter.functions.geo import AXES, km_to_chord, squared_chord, unit_vector
from blotter.operators.cells import containing_cell, explode_nearby_cells
from blotter.operators.joins import join_lookup
from blotter.operators.skew import shuffle_partitions
from blotter.settings import MAX_PAIRWISE_CELL_EVENTS
from blotter.sources.storage import materialize

# Cell width in search radii. Wider cells replicate fewer events but need more comparisons.
_CELL_RADII = 8

# Cell duration in time windows, long enough that few events are replicated to the next cell. A
# longer duration adds no comparisons, because each event only looks back over one window.
_CELL_WINDOWS = 8

# Tile width and duration in cells. Events are shuffled by tile, and few lie on a tile boundary.
_TILE_CELLS = 5


def pair_events_and_split_hot_cells(
    events: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    window: int,
    condition: Column,
    carried: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Pair the events in non-hot cells and return the events in hot cells separately.

    Events must have `lat`, `lon` and a time `at` in seconds. Each is paired with the events that
    have the same keys, lie within the radius, are 0 to `window` seconds earlier and satisfy
    `condition`. The earlier event's `at` and `carried` columns (all by default) are prefixed with
    `other_`. `tile`, `cell`, the keys and `turn` uniquely identify the later event of a pair, even
    among duplicate rows. Grouping the pairs by `tile` and any other columns needs no shuffle.

    The second DataFrame holds the hot-cell events that were skipped, flagged `in_crowd`, along with
    all their candidate matches.
    """
    max_chord = km_to_chord(radius_km)
    at = col("at")
    partition_cols = ["tile", "cell", *keys]
    width = _CELL_RADII * max_chord
    duration = _CELL_WINDOWS * window

    def own_cell(scale: int = 1) -> Column:
        return containing_cell(scale * width, *keys, time_bucket(at, scale * duration))

    def explode_cells(df: DataFrame, scale: int = 1) -> DataFrame:
        periods = sequence(
            *(time_bucket(ts, scale * duration) for ts in (at, at + window))
        )
        df = df.withColumn("_period", explode(periods))
        return explode_nearby_cells(
            df, max_chord, scale * width, *keys, "_period"
        ).drop("_period")

    is_hot = col("count") > MAX_PAIRWISE_CELL_EVENTS.of(events.sparkSession)
    hot_cells = materialize(
        explode_cells(events).groupBy("cell").count().filter(is_hot).select("cell")
    )
    hot_events = materialize(
        join_lookup(explode_cells(events), hot_cells, ["cell"], "semi")
        .groupBy(events.columns)
        .agg(bool_or(col("cell") == own_cell()).alias("in_crowd"))
    )

    def exclude_hot_cells(df: DataFrame) -> DataFrame:
        return join_lookup(df, hot_cells, ["cell"], "anti")

    # Only shuffle events within range of a non-hot cell, so that hot cells cannot skew a tile.
    candidates = exclude_hot_cells(events.withColumn("cell", own_cell())).select(
        events.columns
    )
    if not hot_events.isEmpty():
        boundary_events = exclude_hot_cells(
            explode_cells(hot_events.filter("in_crowd"))
        )
        candidates = candidates.union(boundary_events.select(events.columns).distinct())
    tiles = explode_cells(candidates, _TILE_CELLS).withColumnRenamed("cell", "tile")
    # Fix the partition count, or AQE would coalesce by size before events are exploded to cells.
    tiles = tiles.repartition(shuffle_partitions(events.sparkSession), "tile")

    carried = events.drop(*keys, "at").columns if carried is None else carried
    other = struct(
        *(col(name).alias(f"other_{name}") for name in ("at", *AXES, *carried))
    )
    by_time = Window.partitionBy(partition_cols).orderBy("at")
    prior_events = collect_list(other).over(
        by_time.rangeBetween(-window, Window.currentRow)
    )
    # The exploded cells include an event's own, so one shuffle co-locates both sides of every pair.
    pairs = (
        exclude_hot_cells(explode_cells(tiles))
        .sortWithinPartitions(*partition_cols, "at")
        # Unit vectors would widen every row, so they are added after the shuffle and the sort.
        .withColumns(unit_vector(col("lat"), col("lon")))
        .withColumns({"turn": row_number().over(by_time), "_earlier": prior_events})
        .filter((col("cell") == own_cell()) & (col("tile") == own_cell(_TILE_CELLS)))
        .select("*", inline("_earlier"))
        .filter(when(squared_chord("other_") <= max_chord**2, condition))
        .drop("_earlier")
    )
    return pairs, hot_events

"""Size thresholds that select between execution strategies. None of them affects results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting that can be overridden in the session's configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table, in stored bytes and in rows.
BROADCAST_BYTES = Setting("spark.blotter.broadcastBytes", 8 << 20)
BROADCAST_ROWS = Setting("spark.blotter.broadcastRows", 500_000)

# Input up to this many stored bytes cannot overload a task, so hot key detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.blotter.smallInputBytes", 1 << 20)

# A key with fewer rows than this is never split across tasks, whatever its share of the input.
MIN_HOT_KEY_ROWS = Setting("spark.blotter.minHotKeyRows", 10_000)

# Maximum number of codes inlined into a query as a literal set.
INLINE_CODES = Setting("spark.blotter.inlineCodes", 1000)

# Maximum number of sites inlined into a query. With more, the JVM would not compile the code.
INLINE_SITES = Setting("spark.blotter.inlineSites", 64)

# Maximum number of lines per file of an unpacked delivery.
LINES_PER_FILE = Setting("spark.blotter.linesPerFile", 500_000)

# Events are compared pairwise in a space-time cell if at most this many are in range of it.
MAX_PAIRWISE_CELL_EVENTS = Setting("spark.blotter.pairedCellEvents", 2048)

# A grid block with more cliques than this is split by MO code before linking series.
DENSE_BLOCK_THRESHOLD = Setting("spark.blotter.crowdedBlock", 256)

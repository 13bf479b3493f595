"""Collect task metrics for a block of code from Spark's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Upper bound on the bytes a task sends to report its metrics, even when it has no result.
_REPORT_BYTES = 20_000


@contextmanager
def task_costs(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with task metrics when the block exits.

    `read` counts input rows, `moved` bytes shuffled, spilled or written, `collected` bytes
    returned to the driver, and `stages` completed stages.
    """
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener_args = "costs", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    sc.addSparkListener(listener)
    costs = Counter()
    try:
        yield costs
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "costs").read_text().splitlines():
        event = json.loads(line)
        costs["stages"] += event["Event"] == "SparkListenerStageCompleted"
        if metrics := event.get("Task Metrics"):
            costs["read"] += metrics["Input Metrics"]["Records Read"]
            costs["moved"] += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            costs["moved"] += (
                metrics["Disk Bytes Spilled"]
                + metrics["Output Metrics"]["Bytes Written"]
            )
            costs["collected"] += max(0, metrics["Result Size"] - _REPORT_BYTES)
    assert costs["moved"], "The log holds no tasks"

"""SparkSession setup and concurrent execution of independent Spark actions."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.conf import RuntimeConfig

T = TypeVar("T")

# Keeps streaming state on the executors' disks rather than in their heaps.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Performance tuning only; the jobs give the same results without these.
RECOMMENDED_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    **ROCKSDB_STATE,
}

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "blotter", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and cluster config override `RECOMMENDED_SETTINGS`."""
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    active_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


@contextmanager
def restoring(spark: SparkSession, *keys: str) -> Iterator[RuntimeConfig]:
    """Yield the session config and restore the original values of `keys` on exit."""
    with _settings_lock:
        original_values = {key: spark.conf.get(key, None) for key in keys}
        try:
            yield spark.conf
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

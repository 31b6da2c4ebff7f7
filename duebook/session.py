"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# HotSpot does not JIT-compile methods larger than 8000 bytes. Spark's default limit is higher, so
# projections over wide tables would run in the bytecode interpreter, which is several times slower.
PLAN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# By default Spark launches one listing task per folder. For a sharded table, that overhead exceeds the listing cost.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 32

# Spark coalesces shuffle partitions by compressed size, but rows that are mostly zeros are far larger in memory.
_COALESCED_PARTITION_SIZE = "8m"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Share generated code across queries and micro-batches; a single wide plan overflows the default codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because one state row per loan or application does not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("duebook").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(spark: SparkSession) -> None:
    """Apply `PLAN_SETTINGS` and a listing parallelism based on the core count, skipping options already set."""
    listing_settings = {
        _LISTING_PARALLELISM_KEY: str(
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM)
        )
    }
    _set_defaults(spark, PLAN_SETTINGS | listing_settings)


@contextmanager
def spread_over(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to `tasks`, if that exceeds the default parallelism.

    This uses session options because `repartition` cannot set an aggregation's parallelism without losing map-side
    partial aggregation. Only options not already set on the session are applied, and they are unset on exit.
    """
    applied_keys = []
    if tasks and tasks > spark.sparkContext.defaultParallelism:
        num_partitions = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        options = {
            "spark.sql.files.minPartitionNum": str(tasks),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _COALESCED_PARTITION_SIZE,
        }
        applied_keys = _set_defaults(spark, options)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_defaults(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    """Set the options that are not already set and return their keys."""
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    return missing_keys


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

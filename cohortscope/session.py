"""Spark session configuration and helpers for partitioning and job scheduling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
_POOL_PROPERTY = "spark.scheduler.pool"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model families tuned concurrently each get a scheduler pool, so they share the cluster equally.
    "spark.scheduler.mode": "FAIR",
    # Every stage allocates a full broadcast block regardless of payload size, and tree learners run thousands of stages.
    "spark.broadcast.blockSize": "256k",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Recording a Python call site for every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "cohortscope") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master, memory and shuffle partitions."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Streaming DataFrames and those with more partitions than cores are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Repartition like ``spread``, but only if at least half the cores would otherwise be idle.

    Use this for work that costs little more than the shuffle itself.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)


def driver_heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Submit this thread's jobs to the named fair scheduler pool, which gets an equal share of the cores."""
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(_POOL_PROPERTY)
    sc.setLocalProperty(_POOL_PROPERTY, name)
    try:
        yield
    finally:
        sc.setLocalProperty(_POOL_PROPERTY, previous_pool)


def run_concurrently(
    jobs: Iterable[Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    The jobs inherit the caller's scheduler pool and job group, so cancelling the group cancels them too. When a
    failure propagates, any jobs still queued are cancelled.
    """
    # Wrap each job separately: a wrapper holds one copy of the caller's local properties, which its thread mutates.
    wrapped_jobs = [
        inheritable_thread_target(SparkSession.active())(job) for job in jobs
    ]
    with ThreadPoolExecutor(max_workers) as thread_pool:
        return list(thread_pool.map(lambda job: job(), wrapped_jobs))

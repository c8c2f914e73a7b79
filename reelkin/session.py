"""SparkSession helpers. Library functions always use the session supplied by the caller."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_GC_HEAP_FRACTION_THRESHOLD = 0.6

# Used to skip redundant GCs: a heap that has not grown since the last GC would not shrink further.
_heap_sizes_after_gc: WeakKeyDictionary[SparkContext, int] = WeakKeyDictionary()


def create_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and credentials come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Split partitions skewed by popular movies, even if that adds an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Iterative and streaming jobs repeat the same stages; cache their code to compile it once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording a Python call site for every column expression slows down plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override one session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != str(value):
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each write in this context as soon as the write finishes.

    Otherwise they remain until the next garbage collection, so shuffle files from every step of a
    job accumulate on the executors' disks.
    """
    return setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def run_jvm_gc_if_needed(spark: SparkSession) -> None:
    """Trigger garbage collection in the driver JVM if its heap has grown towards the limit.

    Spark releases the plans and broadcasts of finished steps only after a GC, which it requests
    every 30 minutes. In a job with many steps, the heap would reach its maximum size before then.
    """
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    heap_size_after_gc = _heap_sizes_after_gc.get(spark.sparkContext, 0)
    if runtime.totalMemory() > max(
        runtime.maxMemory() * _GC_HEAP_FRACTION_THRESHOLD, heap_size_after_gc
    ):
        runtime.gc()
        _heap_sizes_after_gc[spark.sparkContext] = runtime.totalMemory()


def high_parquet_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Use zstd for Parquet writes in this context: slightly slower, but much smaller on disk."""
    return setting(spark, "spark.sql.parquet.compression.codec", "zstd")


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins in this context skip the shuffle if co-partitioned on a subset of the join keys."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def unchecked_arithmetic(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable ANSI overflow checks for expressions built in this context.

    Use only for values that cannot overflow. In a wide aggregate, the checks cost several times as
    much as the arithmetic.
    """
    return setting(spark, "spark.sql.ansi.enabled", "false")


def get_session_with_config(
    spark: SparkSession, name: str, value: str | int
) -> SparkSession:
    """Return a session with the config of ``spark`` and one override. Other queries are unaffected."""
    # Another thread may be inside ``eager_shuffle_cleanup``; don't inherit its temporary override.
    settings = {
        key: val
        for key, val in spark.conf.getAll.items()
        if key != _SHUFFLE_CLEANUP_KEY
    }
    return _get_or_create_session(
        spark, frozenset((settings | {name: str(value)}).items())
    )


@lru_cache(maxsize=16)
def _get_or_create_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a cached session, because a new one has to recompile all its generated code."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), dict(settings)
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for a DataFrame's session."""
    return int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))


def with_shuffle_partitions(rows: DataFrame, min_partitions: int | None) -> DataFrame:
    """Return ``rows`` bound to a session with at least ``min_partitions`` shuffle partitions.

    The setting also applies to derived DataFrames. Unlike ``repartition``, this preserves partial
    aggregation before a shuffle and lets adaptive query execution split skewed partitions.
    """
    if min_partitions is None or min_partitions <= shuffle_partitions(rows):
        return rows
    session = get_session_with_config(
        rows.sparkSession, _SHUFFLE_PARTITIONS_KEY, min_partitions
    )
    view_name = f"reelkin_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""SparkSession configuration and helpers for running independent jobs concurrently."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance and memory tuning only: every operator returns the same rows without these settings.
RECOMMENDED_SETTINGS = {
    # Readings compress to about two bytes per row, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A group can hold an entire series on the heap. Above this many groups, use sort-based aggregation, which spills.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32",
    # Late readings are never dropped, so streaming state is unbounded. RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Static configs, which must be set before the session starts.
_STARTUP_SETTINGS = {
    # A single job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ARROW_BATCH_BYTES = 1 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "loadprint", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying the recommended values to any unset keys."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 1 MB, unless a size is already configured.

    Spark reads the config at query execution time, so it is left set on the session.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


@contextmanager
def session_default(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a Spark config for the duration of a ``with`` block, unless it is already set."""
    with _SETTINGS_LOCK:
        was_unset = spark.conf.get(key, None) is None
        if was_unset:
            spark.conf.set(key, value)
        try:
            yield
        finally:
            if was_unset:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any, in submission order.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``job`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(job, item) for item in items))

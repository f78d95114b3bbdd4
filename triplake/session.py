"""Create Spark sessions and apply temporary config overrides to existing ones."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results: jobs return the same rows in any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()
_REPLACED_SETTINGS: WeakKeyDictionary[SparkSession, dict[str, list]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("triplake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's process and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Contexts may overlap across threads; the last one to exit restores the original values.
    """
    with _SETTINGS_LOCK:
        saved_values = _REPLACED_SETTINGS.setdefault(spark, defaultdict(list))
        for key, value in settings.items():
            saved_values[key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in settings:
                previous_value = saved_values[key].pop()
                if previous_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same catalog with a copy of the caller's config plus ``settings``."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(key) or key.startswith("spark.triplake."):
            session.conf.set(key, value)
    return session


def wide_row_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune codegen for parsing, casting or generating keys for full trip records.

    For these operations, whole-stage codegen emits a single method too large for the JVM to
    compile well, or at all. Above this limit, Spark falls back to smaller methods, which run up
    to 3x as fast.
    """
    return scoped_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "4000"})


def small_batch_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size for sending long strings or vectors to Python.

    A worker holds several copies of each batch, and by default batches grow with the table.
    """
    return scoped_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}
    )


def many_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune parallelism for listing or writing hundreds of partitions.

    By default, Spark starts one listing task per partition but coalesces many small partitions
    into a single write task.
    """
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    return scoped_settings(spark, settings)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that independent jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

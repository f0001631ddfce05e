"""Spark session setup and helpers for running independent jobs concurrently in one session."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for local mode with modest data, where plan compilation and memory allocation dominate runtime.
SINGLE_MACHINE = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    "spark.ui.showConsoleProgress": "false",
}

# A Parquet split size small enough for a task to sort its full rows in memory.
SMALL_SPLIT_BYTES = 32 * 2**20

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_split_size_lock = threading.Lock()
_saved_split_sizes: dict[SparkSession, list[str | None]] = {}


def start_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They produce the same results on any other session."""
    builder = SparkSession.builder.appName("kerbline").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent tasks concurrently, so that stragglers in one do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size at `SMALL_SPLIT_BYTES` until the session's last `small_splits` context exits."""
    with _split_size_lock:
        size, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_BYTES).lower()
        ).groups()
        _saved_split_sizes.setdefault(spark, []).append(
            spark.conf.get(_SPLIT_BYTES, None)
        )
        spark.conf.set(
            _SPLIT_BYTES,
            min(int(size) * 1024 ** "bkmgtp".index(unit or "b"), SMALL_SPLIT_BYTES),
        )
    try:
        yield
    finally:
        with _split_size_lock:
            previous_size = _saved_split_sizes[spark].pop()
            if not _saved_split_sizes[spark]:
                del _saved_split_sizes[spark]
            if previous_size is None:
                spark.conf.unset(_SPLIT_BYTES)
            else:
                spark.conf.set(_SPLIT_BYTES, previous_size)


class ResourceBudget:
    """A weighted semaphore that limits the combined resource usage of concurrent tasks."""

    def __init__(self):
        self._in_use = 0
        self._released = threading.Condition()

    @contextmanager
    def holding(self, amount: int, limit: int) -> Iterator[None]:
        """Block until `amount` can be reserved within `limit`. An amount above `limit` waits until nothing is in use."""
        with self._released:
            self._released.wait_for(
                lambda: not self._in_use or self._in_use + amount <= limit
            )
            self._in_use += amount
        try:
            yield
        finally:
            with self._released:
                self._in_use -= amount
                self._released.notify_all()

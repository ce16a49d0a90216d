"""Spark session setup and the configuration this library requires."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Models sometimes emit duplicate JSON keys. The last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Static settings, which can only be set at session startup.
STARTUP_SETTINGS = {
    # Capturing each column expression's call site takes far longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default cache size of 100, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
PARTITIONS_SETTING = "spark.remitmill.partitions"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Approximate size of Arrow batches exchanged with Python workers while decoding files. Larger rows are not split.
BYTES_PER_BATCH = 1 << 20

# Per session: the number of active ``small_batches`` contexts, and the ExitStack that restores the setting on last exit.
_active_contexts: dict[SparkSession, tuple[int, ExitStack]] = {}
_active_contexts_lock = threading.Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings. The library's readers call this automatically."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    workers: int | None = None, partitions: int | None = None
) -> SparkSession:
    """Start a session on the cluster, or locally with ``workers`` threads. See ``spread`` for ``partitions``."""
    builder = SparkSession.builder.appName("remitmill").config(
        "spark.sql.session.timeZone", "UTC"
    )
    builder = builder.config(
        map=STARTUP_SETTINGS | ({PARTITIONS_SETTING: partitions} if partitions else {})
    )
    if workers is not None:
        builder = builder.master(f"local[{workers}]").config(
            "spark.sql.shuffle.partitions", workers
        )
    return configure(builder.getOrCreate())


def spread(df: DataFrame, *key_cols: str, partitions: int | None = None) -> DataFrame:
    """Repartition rows that are expensive to parse. ``partitions`` defaults to the value of ``PARTITIONS_SETTING``.

    Each row group is read by a single task, so this helps when a table has fewer row groups than the cluster has cores.
    If no partition count is set, there is no shuffle and rows are parsed in their input partitions.
    """
    partitions = partitions or int(df.sparkSession.conf.get(PARTITIONS_SETTING, "0"))
    return df.repartition(partitions, *key_cols) if partitions else df


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python workers to ``BYTES_PER_BATCH`` for actions run in this context.

    By default, batches grow with a task's input up to 64 MB, and a worker needs several times that much memory.
    Contexts in different threads may exit in any order; the original setting is restored when the last one exits.
    """
    with _active_contexts_lock:
        ref_count, exit_stack = _active_contexts.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(
                settings(spark, {BATCH_SETTING: str(BYTES_PER_BATCH)})
            )
        _active_contexts[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _active_contexts_lock:
            ref_count, exit_stack = _active_contexts.pop(spark)
            if ref_count > 1:
                _active_contexts[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def iter_concurrent_results(
    spark: SparkSession, actions: Sequence[Callable[[], Any]], max_concurrency: int
) -> Iterator[Any]:
    """Run independent Spark actions, up to ``max_concurrency`` at a time, and yield their results in input order."""
    with ThreadPoolExecutor(max_concurrency) as pool:
        yield from pool.map(
            lambda action: action(),
            [inheritable_thread_target(spark)(action) for action in actions],
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that one action's straggler tasks don't leave the cluster idle."""
    return list(iter_concurrent_results(spark, actions, len(actions)))

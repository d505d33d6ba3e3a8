"""Spark session helpers and recommended performance settings. None of the settings affect results."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning costs far more per byte than reading, so small files are worth splitting too.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a Python stack trace for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, and streaming queries reuse all of it in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# Compressed input size per task. Rows expand to roughly 20x this size when sorted or aggregated.
_SPLIT_BYTES = 16 * 1024 * 1024

_split_config_lock = Lock()
_split_config_ref_counts: Counter[SparkSession] = Counter()
_split_config_exit_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    app_name: str = "trustlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the recommended ones."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the context keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size so that tasks can sort without spilling.

    Contexts may overlap; the last one to exit restores the original setting.
    """
    with _split_config_lock:
        if not _split_config_ref_counts[spark]:
            setting = {
                "spark.sql.files.maxPartitionBytes": min(
                    spark._jconf.filesMaxPartitionBytes(), _SPLIT_BYTES
                )
            }
            _split_config_exit_stacks[spark] = ExitStack()
            _split_config_exit_stacks[spark].enter_context(
                with_settings(spark, setting)
            )
        _split_config_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_config_lock:
            _split_config_ref_counts[spark] -= 1
            if not _split_config_ref_counts[spark]:
                del _split_config_ref_counts[spark]
                _split_config_exit_stacks.pop(spark).close()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that one step's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]

"""Spark session helpers and the recommended configuration for the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are copied concurrently, and small ones should not queue behind a large one.
    "spark.scheduler.mode": "FAIR",
    # Use RocksDB so the attempt IDs in the progress stream's state are not limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("metaferry")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` without affecting other threads' queries."""
    new_session = spark.newSession()
    inherited = new_session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited.items():
        # A session may list cluster-level configs supplied after startup, which no session can set.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to keep the cluster busy, returning results in order.

    The last step runs in the calling thread so it can be interrupted. The others inherit that
    thread's job group and scheduler pool. Exceptions propagate only after all steps have finished.
    """
    *background_steps, last_step = steps
    with ThreadPoolExecutor(len(steps), thread_name_prefix="metaferry") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step))
            for step in background_steps
        ]
        last_result = last_step()
    return [*(future.result() for future in futures), last_result]

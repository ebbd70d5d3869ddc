"""Run an action on many objects concurrently, isolating failures per object."""

import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from metaferry.functions.outcomes import COMPLETE, MAX_ERROR_LENGTH

DEFAULT_WORKERS = 8

# Items queued per worker, to keep workers busy while completed attempts are being persisted.
_MAX_BACKLOG = 32

# If nothing completes within this interval, yield an empty batch so the caller can flush results.
_HEARTBEAT_SECONDS = 5

_SCHEDULER_POOL_PROPERTY = "spark.scheduler.pool"


@dataclass(frozen=True)
class Attempt[Item, Value]:
    """The result for one item: a `value` on success, or a truncated `error` message on failure."""

    item: Item
    started_at: datetime
    duration_ms: int
    value: Value | None
    error: str | None

    @property
    def message(self) -> str:
        return self.error or COMPLETE


def run_concurrently[Item, Value](
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Value],
    max_workers: int,
) -> Iterator[list[Attempt[Item, Value]]]:
    """Run `action` on each item in a thread pool and yield batches of newly completed attempts.

    `items` is consumed lazily. An interrupt ends the loop and cancels items that have not started.

    Workers inherit the caller's job group and scheduler pool. If the caller has no pool, each worker
    uses its own, so that under fair scheduling a large table does not block the others.
    """
    sc = spark.sparkContext

    def run_in_scheduler_pool(item: Item) -> Attempt[Item, Value]:
        if not sc.getLocalProperty(_SCHEDULER_POOL_PROPERTY):
            sc.setLocalProperty(
                _SCHEDULER_POOL_PROPERTY, threading.current_thread().name
            )
        return _run_attempt(action, item)

    remaining = iter(items)
    pending: list[Future] = []
    thread_pool = ThreadPoolExecutor(max_workers, thread_name_prefix="metaferry")
    try:
        while True:
            for item in islice(remaining, max_workers * _MAX_BACKLOG - len(pending)):
                pending.append(
                    thread_pool.submit(
                        inheritable_thread_target(spark)(run_in_scheduler_pool), item
                    )
                )
            if not pending:
                return
            done, _ = wait(pending, _HEARTBEAT_SECONDS, FIRST_COMPLETED)
            finished = [future for future in pending if future in done]
            pending = [future for future in pending if future not in done]
            yield [future.result() for future in finished if not future.exception()]
            for future in finished:
                future.result()
    finally:
        thread_pool.shutdown(cancel_futures=True)


def _run_attempt[Item, Value](
    action: Callable[[Item], Value], item: Item
) -> Attempt[Item, Value]:
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    value, error = None, None
    try:
        value = action(item)
    except Exception as exc:
        error = _describe(exc)[:MAX_ERROR_LENGTH]
    return Attempt(
        item, started_at, int((time.monotonic() - timer_start) * 1000), value, error
    )


def _describe(exc: Exception) -> str:
    """Format an exception as `[CLASS] text` or `Class: text`, the formats used to group errors."""
    if isinstance(exc, Py4JJavaError):
        return exc.java_exception.toString()
    message = str(exc)
    return message if message.startswith("[") else f"{type(exc).__name__}: {message}"

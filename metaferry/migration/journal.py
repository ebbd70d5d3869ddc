"""Persistent log of migration attempts and their outcomes."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime
from itertools import batched, count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.outcomes import is_completed
from metaferry.migration.attempts import DEFAULT_WORKERS, Attempt, run_concurrently
from metaferry.operators.keyed import latest_per_key
from metaferry.sources.exports import SCHEMAS, Exports

log = logging.getLogger(__name__)

_OUTCOME_LOG = "outcome_log"
_FLUSH_BATCH_SIZE = 10_000
_FLUSH_INTERVAL_SECONDS = 30

# Folder metadata logged with each outcome, if present in the task list.
_FOLDER_COLUMNS = ("provider", "table_type", "location")
_LOG_SCHEMA = ", ".join(
    [SCHEMAS[_OUTCOME_LOG], *(f"{name} string" for name in _FOLDER_COLUMNS)]
)


class MigrationRun:
    """A migration run that appends its outcomes to the `outcome_log` export in `folder`.

    Outcomes are flushed every 30 seconds, so a crash loses only buffered outcomes, whose tasks are
    simply rerun. With `resume`, tasks whose latest attempt completed are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        workers: int = DEFAULT_WORKERS,
        resume: bool = False,
    ):
        self._spark = spark
        self._exports = Exports(spark, folder, {_OUTCOME_LOG: _LOG_SCHEMA})
        self._workers = workers
        self.resume = resume
        last_run_id, last_attempt_id = (
            self.history().agg(F.max("run_id"), F.max("attempt_id")).first()
        )
        self.run_id = (last_run_id or 0) + 1
        self._attempt_ids = count((last_attempt_id or 0) + 1)

    def history(self) -> DataFrame:
        """Return the outcomes logged so far by all runs."""
        return self._exports.read_or_empty(_OUTCOME_LOG)

    def outcomes(self) -> DataFrame:
        """Return the outcomes logged so far by this run."""
        return self.history().where(F.col("run_id") == self.run_id)

    def attempt(
        self, step_name: str, tasks: DataFrame, action: Callable[[Row], None]
    ) -> None:
        """Call `action` for each row of `tasks`, ordered by schema and table name."""
        if "table_name" not in tasks.columns:
            tasks = tasks.withColumn("table_name", F.lit(None).cast("string"))
        if self.resume:
            tasks = self._unfinished(step_name, tasks)

        def run_task(task: Row) -> None:
            self._spark.sparkContext.setJobDescription(
                f"{step_name} {_qualified_name(task)}"
            )
            action(task)

        task_rows = tasks.orderBy(*TABLE_KEY).toLocalIterator()
        buffer, flushed_at = [], time.monotonic()
        try:
            for attempts in run_concurrently(
                self._spark, task_rows, run_task, self._workers
            ):
                buffer += attempts
                is_flush_due = time.monotonic() - flushed_at >= _FLUSH_INTERVAL_SECONDS
                if is_flush_due or len(buffer) >= _FLUSH_BATCH_SIZE:
                    batch, buffer, flushed_at = buffer, [], time.monotonic()
                    self._store(step_name, batch)
        finally:
            self._store(step_name, buffer)

    def record_failures(self, step_name: str, failures: DataFrame) -> None:
        """Log an outcome for each earlier failure, given as `(database_name, table_name, error)`."""
        now = datetime.now(UTC)
        for rows in batched(failures.toLocalIterator(), _FLUSH_BATCH_SIZE):
            self._store(
                step_name, [Attempt(row, now, 0, None, row.error) for row in rows]
            )

    def _unfinished(self, step_name: str, tasks: DataFrame) -> DataFrame:
        attempts = self.history().where(F.col("step_name") == step_name)
        completed = latest_per_key(attempts, TABLE_KEY, "attempt_id").where(
            is_completed()
        )
        completed_keys = completed.select(F.struct(*TABLE_KEY).alias("finished"))
        return tasks.join(
            completed_keys, F.struct(*TABLE_KEY) == F.col("finished"), "left_anti"
        )

    def _store(self, step_name: str, attempts: list[Attempt]) -> None:
        if attempts:
            self._exports.append(
                _OUTCOME_LOG,
                [self._outcome(step_name, attempt) for attempt in attempts],
            )

    def _outcome(self, step_name: str, attempt: Attempt) -> tuple:
        task = attempt.item
        if attempt.error:
            log.warning(
                "%s failed for %s: %s", step_name, _qualified_name(task), attempt.error
            )
        return (
            next(self._attempt_ids),
            attempt.started_at,
            self.run_id,
            step_name,
            task.database_name,
            task.table_name,
            attempt.duration_ms,
            attempt.message,
            *map(task.asDict().get, _FOLDER_COLUMNS),
        )


def _qualified_name(task: Row) -> str:
    return ".".join(filter(None, [task.database_name, task.table_name]))

"""Summaries of the outcome log, which has one row per attempt and may contain duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.outcomes import (
    is_completed,
    is_failed,
    is_unfinished,
    short_error,
)
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import latest_per_key


def with_result_flags(outcome_log: DataFrame) -> DataFrame:
    """Replace `message`, which may be a long stack trace, with the flags `result_counts` needs."""
    flags = {
        "completed": is_completed(),
        "failed": is_failed(),
        "unfinished": is_unfinished(),
    }
    return outcome_log.withColumns(flags).drop("message")


def result_counts() -> list[Column]:
    """Return aggregate expressions for the attempt count per result and the total duration."""
    counts = [
        F.count_if(name).alias(name) for name in ("completed", "failed", "unfinished")
    ]
    return [*counts, F.zeroifnull(F.sum("duration_ms")).alias("total_ms")]


def summarize_by_run_and_step(outcome_log: DataFrame) -> DataFrame:
    """Return result counts, total duration and first and last start times per run and step."""
    attempts = with_result_flags(outcome_log).drop(*TABLE_KEY).distinct()
    return attempts.groupBy("run_id", "step_name").agg(
        F.count("*").alias("attempts"),
        *result_counts(),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
    )


def find_incomplete_tasks(outcome_log: DataFrame) -> DataFrame:
    """Return tasks whose latest attempt did not complete, counting attempts since last success."""
    # A struct key makes the join null-safe for schema-level steps, which have no table name.
    attempts = outcome_log.withColumn("task", F.struct("step_name", *TABLE_KEY))
    last_success = F.max("attempt_id").alias("done")
    successes = attempts.where(is_completed()).groupBy("task").agg(last_success)
    incomplete_attempts = attempts.where(~is_completed()).select(
        "task", "attempt_id", "run_id", short_error().alias("error")
    )
    attempts_since_success = lookup_join(
        incomplete_attempts, successes, ["task"], "left"
    ).where(F.col("done").isNull() | (F.col("attempt_id") > F.col("done")))
    latest_attempts = latest_per_key(
        attempts_since_success.distinct(),
        ["task"],
        "attempt_id",
        F.count("*").alias("open_attempts"),
    )
    return latest_attempts.select(
        "attempt_id", "run_id", "task.*", "error", "open_attempts"
    )


def count_by_error_class(outcome_log: DataFrame) -> DataFrame:
    """Count failures by step and error class (a leading `[CLASS]`, or the text before a colon)."""
    failures = outcome_log.where(is_failed()).select(
        "attempt_id", "step_name", *TABLE_KEY, short_error().alias("error")
    )
    error = F.col("error")
    error_class = F.when(
        error.startswith("[") & error.contains("]"),
        F.substr(F.substring_index(error, "]", 1), F.lit(2)),
    ).otherwise(F.substring_index(error, ":", 1))
    return (
        failures.distinct()
        .groupBy("step_name", error_class.alias("error_class"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct(F.struct(*TABLE_KEY)).alias("object_count"),
            F.max_by(error, "attempt_id").alias("latest_error"),
        )
    )

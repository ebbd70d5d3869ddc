"""Derive a migration attempt's status and error from its `message` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The success message, and the length that error messages are truncated to.
COMPLETE = "Complete"
MAX_ERROR_LENGTH = 200

# The steps that copy a table's data.
CLONE_STEPS = ["clone_managed", "clone_path"]


def is_completed() -> Column:
    return F.col("message").eqNullSafe(COMPLETE)


def is_unfinished() -> Column:
    """Check for a null message, which indicates an interrupted attempt."""
    return F.col("message").isNull()


def is_failed() -> Column:
    return ~is_completed() & ~is_unfinished()


def short_error() -> Column:
    """Truncate the message to keep the error cause and omit the stack trace."""
    return F.substring("message", 1, MAX_ERROR_LENGTH)

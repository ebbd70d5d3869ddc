"""Small helpers for string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null or empty. The result is never null."""
    return F.coalesce(text, F.lit("")) == ""


def first_matching_label(rules: Mapping[str, Column]) -> Column:
    """Return the label of the first matching rule, or null if none matches."""
    return F.coalesce(*[F.when(condition, label) for label, condition in rules.items()])


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules as an array."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.array_compact(F.array(*labels))


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any column is null."""
    return F.concat(*[F.lit(part) for part in parts])

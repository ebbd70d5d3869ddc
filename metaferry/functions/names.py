"""Quoting, splitting and matching of catalog, schema and table names."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one part of a qualified name and its trailing dot. Dots in backticks are not separators.
_LEVEL = r"\G((?:[^.`]++|`[^`]*+`)*+)\."


def quote(*levels: str) -> str:
    """Build a qualified SQL identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + level.replace("`", "``") + "`" for level in levels)


def literal(text: str) -> str:
    """Escape and quote arbitrary text as a SQL string literal."""
    # Escape `${name}` too, or Spark would substitute it from its config before parsing.
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"


def quote_if_needed(name: str) -> str:
    """Quote a single name part unless it is a simple identifier."""
    return name if re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name) else quote(name)


def quote_identifier(*levels: Column | str) -> Column:
    """Build a quoted SQL identifier from columns, as `quote` does for strings."""
    backtick = F.lit("`")
    escaped = [
        F.concat(backtick, F.replace(level, backtick, F.lit("``")), backtick)
        for level in levels
    ]
    return F.concat_ws(".", *escaped)


def quote_literal(text: Column | str) -> Column:
    """Wrap a string column in single quotes, escaping backslashes and single quotes."""
    return F.concat(F.lit("'"), F.regexp_replace(text, r"[\\']", r"\\$0"), F.lit("'"))


def strip_backticks(name: Column | str) -> Column:
    return F.replace(name, F.lit("`"))


def split_qualified_name(name: Column) -> Column:
    """Split a qualified name on dots outside backticks; return null if backticks are unbalanced."""
    backtick_count = F.length(name) - F.length(strip_backticks(name))
    quoted_levels = F.regexp_extract_all(F.concat(name, F.lit(".")), F.lit(_LEVEL), 1)
    return F.when(~name.contains("`"), F.split(name, r"\.")).when(
        backtick_count % 2 == 0, quoted_levels
    )


def matches_pattern(name: Column, pattern: str) -> Column:
    """Match the full name case-insensitively: `|` separates alternatives and `*` is a wildcard."""
    like_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
    return reduce(
        operator.or_, [name.ilike(subpattern) for subpattern in like_pattern.split("|")]
    )

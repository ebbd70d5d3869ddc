"""String operations on storage paths. Paths are case-sensitive and `/` is the only separator."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hive's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def strip_trailing_slashes(path: Column | str) -> Column:
    return F.rtrim(path, F.lit("/"))


def segment_count(path: Column) -> Column:
    """Count path segments as the number of slashes plus one."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"))) + 1


def path_prefix(path: Column, num_segments: Column) -> Column:
    """Return the first `num_segments` segments of the path, excluding the slash after them."""
    return F.call_function("substring_index", path, F.lit("/"), num_segments)


def last_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path before the last slash without trailing slashes, or '' if it has no slash."""
    return strip_trailing_slashes(F.regexp_extract(path, r"(?s)\A(.*)/", 1))


def path_relative_to(path: Column | str, folder: Column | str) -> Column:
    """Return the path relative to `folder`, which must contain it; '' for the folder itself."""
    return F.substr(path, F.length(folder) + 2)


def is_hidden(relative_path: Column) -> Column:
    """Check whether any segment starts with `_` or `.`, as markers, logs and checksums do."""
    prefixed_path = F.concat(F.lit("/"), relative_path)
    return prefixed_path.contains("/_") | prefixed_path.contains("/.")


def last_hidden_segment_index(path: Column | str) -> Column:
    """Return the 1-based index of the last segment starting with `_` or `.`, or 1 if none does."""
    return segment_count(F.regexp_extract(path, r"(?s)\A.*/[_.]", 0))


def table_folder(path: Column | str) -> Column:
    """Return the likely table location: the path before its first hidden or partition segment."""
    return F.regexp_replace(path, r"(?s)/(?:[_.]|[^/=]*+=).*", "")


def partition_value(escaped: Column) -> Column:
    """Decode the value of a `name=value` folder: each `%XX` is one character and `+` is literal."""

    def unescape(token: Column) -> Column:
        char_code = F.conv(F.substring(token, 2, 2), 16, 10).cast("int")
        is_escape = token.startswith("%") & (F.length(token) == 3)
        return F.when(is_escape, F.char(char_code)).otherwise(token)

    tokens = F.regexp_extract_all(escaped, F.lit("%[0-9A-Fa-f]{2}|%|[^%]+"), 0)
    unescaped = F.array_join(F.transform(tokens, unescape), "")
    return F.when(escaped.contains("%"), unescaped).when(
        escaped != NULL_PARTITION, escaped
    )

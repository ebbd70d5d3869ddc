"""Parse the schema and storage options in a table listing for use with Spark readers."""

import re
from collections import deque

from pyspark.sql.types import StructType

from metaferry.functions.information import PROPERTY_SEPARATOR
from metaferry.functions.names import quote

# Spark's placeholder for values that look like secrets.
REDACTED = "*********(redacted)"

# Map keys are the only nodes without a nullability annotation.
_TREE_LINE = re.compile(
    r"((?: \|   )*) \|-- (?:(.*): (.*) \(\w+ = (?:true|false)\)|(key): (\S+))"
)


def parse_schema_tree(tree: str | None) -> StructType | None:
    """Parse the `Schema: root` section. Return None if it has no columns or a truncated line."""
    matches = [
        _TREE_LINE.fullmatch(line) for line in (tree or "").splitlines()[1:] if line
    ]
    if not matches or not all(matches):
        return None
    nodes = deque(
        (len(match[1]), match[2] or match[4], match[3] or match[5]) for match in matches
    )

    def parse_children(parent_indent: int) -> list[tuple[str, str]]:
        children = []
        while nodes and nodes[0][0] > parent_indent:
            indent, name, data_type = nodes.popleft()
            nested_fields = parse_children(indent)
            if data_type == "struct":
                data_type = f"struct<{', '.join(map(' '.join, nested_fields))}>"
            elif nested_fields:
                data_type = f"{data_type}<{', '.join(type_arg for _, type_arg in nested_fields)}>"
            children.append((quote(name), data_type))
        return children

    return StructType.fromDDL(", ".join(map(" ".join, parse_children(-1))))


def parse_options(options_text: str | None) -> dict[str, str]:
    """Parse an option list such as `[header=true, sep=;]` into a dict."""
    entries = re.split(PROPERTY_SEPARATOR, (options_text or "[]")[1:-1])
    return dict(entry.split("=", 1) for entry in entries if entry)

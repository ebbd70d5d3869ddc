"""The table definition and data to preserve when registering or copying a table."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from metaferry.functions.names import literal, quote


@dataclass(frozen=True)
class TableLayout:
    """A table definition. The table is external if `location` is set, and managed otherwise.

    If `schema` is empty, the provider determines the columns. `withheld` lists the table's
    additional options and properties whose values Spark redacts.
    """

    schema: StructType
    provider: str
    partition_columns: Sequence[str] = ()
    bucketing: str = ""
    location: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    withheld: Sequence[str] = ()

    def definition(self) -> str:
        """Return the DDL that follows the table name in `CREATE TABLE`."""
        partitioning = ", ".join(map(quote, self.partition_columns))
        clauses = [
            self.schema.names and f"({self.schema.toDDL()})",
            f"USING {quote(self.provider)}",
            self.options and f"OPTIONS ({_pairs(self.options)})",
            partitioning and f"PARTITIONED BY ({partitioning})",
            self.bucketing,
            self.location and f"LOCATION {literal(self.location)}",
            self.comment and f"COMMENT {literal(self.comment)}",
            self.properties and f"TBLPROPERTIES ({_pairs(self.properties)})",
        ]
        return " ".join(clause for clause in clauses if clause)


@dataclass(frozen=True)
class TableContent:
    """A table's definition and data, which may be split across several DataFrames.

    Tables from a live catalog also provide `partition_count` and `folders`, a callable that
    returns the data locations keyed by partition.
    """

    layout: TableLayout
    parts: Iterable[DataFrame]
    partition_count: int = 0
    folders: Callable[[], Mapping[str, str]] | None = None

    @property
    def rows(self) -> DataFrame | None:
        """The table's data if `parts` is a list with exactly one DataFrame, otherwise None."""
        return (
            self.parts[0]
            if isinstance(self.parts, list) and len(self.parts) == 1
            else None
        )


def _pairs(settings: Mapping[str, str]) -> str:
    return ", ".join(
        f"{literal(name)} = {literal(value)}" for name, value in settings.items()
    )

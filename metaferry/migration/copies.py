"""Deep table copies that can be safely interrupted at any point.

An existing table is kept until its replacement is complete. If the catalog supports atomic table
replacement, the files are written once, to their final location. Spark's session catalog does not,
so the data is written to a staging table that is then renamed. A new table is written in place.
A table property marks a copy as in progress until it completes.
"""

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.functions.names import quote
from metaferry.sources.catalog import Catalog
from metaferry.sources.layout import TableContent, TableLayout

UNFINISHED_PROPERTY = "metaferry.unfinished_copy"

# Approximate number of partitions per write. An interrupted copy resumes at a group boundary.
PARTITIONS_PER_GROUP = 500


def copy_table(
    destination: Catalog,
    schema: str,
    table: str,
    content: TableContent,
    resume: bool = False,
) -> None:
    """Deep copy `content` into a managed table.

    With `resume`, reuse the data written by an interrupted copy with the same table definition.
    """
    layout = replace(
        content.layout, provider=destination.table_format, location=None, options={}
    )
    if destination.replaces_in_one_step and content.rows:
        destination.replace_table(schema, table, layout, content.rows)
        return

    final = _Copy(destination, schema, table, layout)
    staging = replace(final, table=f"metaferry_incoming_{_digest(table)}")
    if staging.is_finished():
        staging.take_place_of(final)
        if resume:
            return
    write_target = staging if final.is_finished() else final
    try:
        if not (resume and write_target.go_on_with(content)):
            write_target.write(content)
    except Exception:
        destination.drop_table(*write_target.name)
        raise
    destination.unset_property(*write_target.name, UNFINISHED_PROPERTY)
    if write_target is staging:
        staging.take_place_of(final)


@dataclass(frozen=True)
class _Copy:
    catalog: Catalog
    schema: str
    table: str
    layout: TableLayout

    @property
    def name(self) -> tuple[str, str]:
        return self.schema, self.table

    def is_finished(self) -> bool:
        return self.catalog.has_table(*self.name) and not self._mark()

    def write(self, content: TableContent) -> None:
        properties = {
            **self.layout.properties,
            UNFINISHED_PROPERTY: _digest(self.layout.definition()),
        }
        self.catalog.drop_table(*self.name)
        self.catalog.create_table(
            *self.name, replace(self.layout, properties=properties)
        )
        for part in (
            self._groups(content.rows, content) if content.rows else content.parts
        ):
            self.catalog.append(*self.name, part)

    def go_on_with(self, content: TableContent) -> bool:
        """Resume a copy by appending missing partition groups. Return True if all row counts match."""
        if not content.rows or not self.catalog.has_table(*self.name):
            return False
        if self._mark() != _digest(self.layout.definition()):
            return False
        # The interrupted copy may have written files without registering their partitions.
        self.catalog.find_partitions(*self.name, self.layout)
        source_groups = self._groups(content.rows, content)
        target_groups = self._groups(self.catalog.current_rows(*self.name), content)
        for group in [
            source
            for source, target in zip(source_groups, target_groups)
            if target.isEmpty()
        ]:
            self.catalog.append(*self.name, group)
        target_groups = self._groups(self.catalog.current_rows(*self.name), content)
        return all(
            source.count() == target.count()
            for source, target in zip(source_groups, target_groups)
        )

    def take_place_of(self, other: "_Copy") -> None:
        self.catalog.drop_table(*other.name)
        self.catalog.rename_table(*self.name, other.table)

    def _mark(self) -> str | None:
        return self.catalog.properties(*self.name).get(UNFINISHED_PROPERTY)

    def _groups(self, df: DataFrame, content: TableContent) -> list[DataFrame]:
        """Split `df` by filtering on partition columns only, so each group reads just its own files."""
        num_groups = -(-content.partition_count // PARTITIONS_PER_GROUP)
        if num_groups <= 1:
            return [df]
        group_id = F.pmod(
            F.xxhash64(*map(quote, self.layout.partition_columns)), F.lit(num_groups)
        )
        return [df.where(group_id == i) for i in range(num_groups)]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]

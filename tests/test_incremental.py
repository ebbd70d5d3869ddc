"""Tests for incremental table copies."""

import pytest
from pyspark.sql.types import StructType

from metaferry.migration.incremental import copy_incrementally
from metaferry.sources.catalog import Catalog
from metaferry.sources.layout import TableContent, TableLayout
from metaferry.sources.local import create_local_dataframe
from tests.support import assert_rows_equal, rows

TABLE_SCHEMA = "id bigint, part string"
TABLE_NAME = ("shop", "t")


def append_rows(catalog: Catalog, *new_rows: tuple) -> None:
    catalog.append(
        *TABLE_NAME, create_local_dataframe(catalog.spark, new_rows, TABLE_SCHEMA)
    )


@pytest.fixture
def caught_up(source, destination):
    """Return a helper that syncs the destination table, verifies its rows and returns its files."""
    source.create_schema("shop")
    destination.create_schema("shop")
    source.create_table(
        *TABLE_NAME, TableLayout(StructType.fromDDL(TABLE_SCHEMA), "parquet", ["part"])
    )

    def sync_and_verify(content: TableContent | None = None) -> set[str]:
        copy_incrementally(
            destination, *TABLE_NAME, content or source.content(*TABLE_NAME)
        )
        assert_rows_equal(destination.read(*TABLE_NAME), rows(source.read(*TABLE_NAME)))
        return set(destination.read(*TABLE_NAME).inputFiles())

    return sync_and_verify


def test_only_new_files_are_copied(source, caught_up):
    assert caught_up() == set()
    append_rows(source, (1, "a"), (1, "a"), (None, None))
    initial_files = caught_up()
    assert caught_up() == initial_files
    append_rows(source, (1, "a"), (2, "eu/west"))
    assert caught_up() > initial_files


@pytest.mark.parametrize(
    "change",
    [
        "INSERT OVERWRITE {} PARTITION (part = 'a') VALUES (7)",
        "ALTER TABLE {} DROP PARTITION (part = 'a')",
        "ALTER TABLE {} PARTITION (part = 'a') RENAME TO PARTITION (part = 'c')",
        "ALTER TABLE {} ADD COLUMN note string",
        "TRUNCATE TABLE {}",
    ],
)
def test_non_append_change_triggers_full_copy(spark, source, caught_up, change):
    append_rows(source, (1, "a"), (2, "b"))
    initial_files = caught_up()
    spark.sql(change.format(source.table_id(*TABLE_NAME)))
    assert caught_up().isdisjoint(initial_files)


def test_crash_after_append_does_not_duplicate_rows_on_retry(
    source, destination, caught_up
):
    class CrashAfterAppendCatalog(Catalog):
        def append(self, schema, table, df):
            super().append(schema, table, df)
            raise InterruptedError

    append_rows(source, (1, "a"))
    caught_up()
    append_rows(source, (2, "a"))
    with pytest.raises(InterruptedError):
        copy_incrementally(
            CrashAfterAppendCatalog(**vars(destination)),
            *TABLE_NAME,
            source.content(*TABLE_NAME)
        )
    caught_up()


def test_source_without_input_files_triggers_full_copy(spark, source, caught_up):
    append_rows(source, (1, "a"))
    initial_files = caught_up()
    in_memory_content = TableContent(
        source.layout(*TABLE_NAME),
        [create_local_dataframe(spark, [(1, "a")], TABLE_SCHEMA)],
    )
    assert caught_up(in_memory_content).isdisjoint(initial_files)

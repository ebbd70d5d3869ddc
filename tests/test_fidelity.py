"""Regression tests for silent changes to tables and views during migration."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from metaferry.functions.information import ORC_SERDE
from metaferry.migration import commands, copies
from metaferry.migration.journal import MigrationRun
from metaferry.migration.options import MigrationOptions, RunOptions
from metaferry.migration.scan import CatalogScan
from metaferry.migration.trial import TrialMigration
from metaferry.sources.catalog import Catalog
from metaferry.sources.exports import Exports
from metaferry.sources.layout import TableLayout
from metaferry.sources.local import create_local_dataframe
from tests.support import assert_rows_equal, entry, rows

COLUMNS, NAME = "id bigint, p int", ("shop", "t")
ROWS = [(1, 1), (2, 2), (3, None)]
LIVE_RUN_OPTIONS = RunOptions(dry_run=False)


class SimulatedCrash(BaseException):
    """Simulates a kill signal by bypassing `except Exception` handlers."""


def add_table(
    catalog: Catalog, name=NAME, content=ROWS, columns=COLUMNS, **layout_kwargs
) -> str:
    catalog.create_schema(name[0])
    layout = TableLayout(StructType.fromDDL(columns), "parquet", ["p"], **layout_kwargs)
    catalog.create_table(*name, layout)
    catalog.append(*name, create_local_dataframe(catalog.spark, content, columns))
    return catalog.table_id(*name)


def failures(outcomes_df) -> list[tuple]:
    failed_df = outcomes_df.where("message != 'Complete'")
    return sorted(rows(failed_df.select("step_name", "table_name", "message")))


def test_registration_tracks_moved_and_dropped_partitions(
    spark, source, destination, tmp_path
):
    table = add_table(source, location=f"{tmp_path}/lake")
    spark.range(7, 9).write.parquet(f"{tmp_path}/else where")
    spark.sql(
        f"ALTER TABLE {table} ADD PARTITION (p = 7) LOCATION '{tmp_path}/else where'"
    )
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (p = 2)")
    outcomes_df = commands.migrate(
        source, destination, MigrationOptions(dry_run=False, verify=True)
    )
    assert (
        not failures(outcomes_df)
        and outcomes_df.where("step_name = 'verify_table'").count() == 1
    )
    assert_rows_equal(destination.read(*NAME), [(1, 1), (3, None), (7, 7), (8, 7)])

    scan = CatalogScan(source, f"{tmp_path}/scan")
    listed_files = rows(
        scan.files(scan.tables(scan.schemas())).select("folder", "file_name")
    )
    assert (f"file:{tmp_path}/else where", "_SUCCESS") in listed_files

    spark.sql(f"ALTER TABLE {table} DROP PARTITION (p = 1)")
    spark.sql(
        f"ALTER TABLE {table} PARTITION (p = 7) SET LOCATION '{tmp_path}/lake/p=2'"
    )
    expected_failure = ("verify_table", "t", "[ROWS_DIFFER] 1 missing, 3 extra.")
    assert failures(commands.verify(source, destination, LIVE_RUN_OPTIONS)) == [
        expected_failure
    ]
    assert not failures(commands.sync(source, destination, LIVE_RUN_OPTIONS))
    assert_rows_equal(destination.read(*NAME), [(3, None), (2, 7)])
    assert list(tmp_path.glob("lake/p=1/part-*"))


@pytest.mark.parametrize("command", [commands.sync, commands.rebuild_drifted])
def test_nested_schema_drift_is_repaired_using_source_partitions(
    spark, source, destination, tmp_path, command
):
    content = [((1, 2), 1), ((3, 4), 2)]
    columns = "s struct<a int, b int>, p int"
    table = add_table(source, NAME, content, columns, location=f"{tmp_path}/lake")
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (p = 2)")
    destination.create_schema("shop")
    stale_layout = replace(
        source.layout(*NAME), schema=StructType.fromDDL("s struct<a int>, p int")
    )
    destination.register(*NAME, stale_layout)
    command(source, destination, LIVE_RUN_OPTIONS)
    assert_rows_equal(destination.read(*NAME), content[:1])


def test_redacted_settings_are_reported_unless_supplied(source, destination):
    # These are dummy values.
    properties = {"source_url": "x", "tokenizer": "y", "team": "z"}
    add_table(source, properties=properties)
    expected_failure = ("carry_settings", "t", "[NOT_CARRIED] source_url, tokenizer")
    assert failures(commands.clone_managed(source, destination, LIVE_RUN_OPTIONS)) == [
        expected_failure
    ]

    source_with_settings = replace(
        source, hidden_settings={"source_url": "x", "shop.t.tokenizer": "y"}
    )
    assert not failures(
        commands.clone_managed(source_with_settings, destination, LIVE_RUN_OPTIONS)
    )
    assert destination.properties(*NAME).keys() == properties.keys()


@pytest.mark.parametrize("command", [commands.clone_folders, commands.register_folders])
def test_listed_hive_folders_preserve_column_types(
    spark, exports, destination, tmp_path, command
):
    serdes = {
        "parquet": "serde.ParquetHiveSerDe",
        "orc": ORC_SERDE,
        "csv": "lazy.LazySimpleSerDe",
    }
    listing = []
    for file_format, serde in serdes.items():
        create_local_dataframe(spark, ROWS, COLUMNS).write.save(
            f"{tmp_path}/{file_format}", file_format, partitionBy="p"
        )
        metadata = {
            "Provider": "hive",
            "Location": f"{tmp_path}/{file_format}",
            "Serde_Library": serde,
        }
        metadata["Partition_Columns"] = "[`p`]"
        listing.append(entry(f"s.{file_format}", "id: long", "p: integer", **metadata))
    folders_df = commands.list_table_folders(
        Exports(spark, exports(source_tables=listing))["source_tables"]
    )

    outcomes_df = command(folders_df, destination, LIVE_RUN_OPTIONS).dropna(
        subset="table_name"
    )
    expected = [
        ("parquet", "parquet", True),
        ("ORC", "orc", True),
        ("hive", "csv", False),
    ]
    assert_rows_equal(
        outcomes_df.selectExpr("provider", "location", "message = 'Complete'"),
        [
            (provider, f"{tmp_path}/{file_format}", is_complete)
            for provider, file_format, is_complete in expected
        ],
    )
    for table in ("parquet", "orc"):
        assert_rows_equal(destination.read("s", table), ROWS)
        assert destination.layout("s", table).partition_columns == ["p"]


def test_delta_registration_is_delegated_to_catalog(spark, destination, tmp_path):
    columns = (
        "database_name string, table_name string, provider string, location string"
    )
    folders_df = create_local_dataframe(
        spark, [(*NAME, "delta", str(tmp_path))], columns
    )
    [(_, _, message)] = failures(
        commands.register_folders(folders_df, destination, LIVE_RUN_OPTIONS)
    )
    assert "DATA_SOURCE_NOT_FOUND" in message


def test_interrupted_swap_resumes_without_recopying(source, destination):
    class CrashBeforeRenameCatalog(Catalog):
        def rename_table(self, schema, table, new_name):
            raise SimulatedCrash

    add_table(source)
    add_table(destination, content=ROWS[:1])
    with pytest.raises(SimulatedCrash):
        copies.copy_table(
            CrashBeforeRenameCatalog(**vars(destination)), *NAME, source.content(*NAME)
        )
    copies.copy_table(
        destination, *NAME, replace(source.content(*NAME), parts=[]), resume=True
    )
    assert destination.table_names("shop") == ["t"]
    assert_rows_equal(destination.read(*NAME), ROWS)


def test_interrupted_copy_resumes_by_partition(source, destination, monkeypatch):
    class CrashAfterAppendCatalog(Catalog):
        def append(self, schema, table, df):
            super().append(schema, table, df)
            if not df.isEmpty():
                raise SimulatedCrash

    monkeypatch.setattr(copies, "PARTITIONS_PER_GROUP", 3)
    content = [(n, n or None) for n in range(9)]
    add_table(source, content=content)
    destination.create_schema("shop")
    with pytest.raises(SimulatedCrash):
        copies.copy_table(
            CrashAfterAppendCatalog(**vars(destination)), *NAME, source.content(*NAME)
        )
    files_before_resume = set(destination.read(*NAME).inputFiles())

    copies.copy_table(destination, *NAME, source.content(*NAME), resume=True)
    assert set() < files_before_resume < set(destination.read(*NAME).inputFiles())
    assert_rows_equal(destination.read(*NAME), content)
    assert not destination.properties(*NAME)


def test_copy_uses_replace_table_when_supported(
    spark, source, destination, monkeypatch
):
    # Spark's built-in catalog does not support REPLACE TABLE, so rewrite it as CREATE TABLE.
    monkeypatch.setattr(Catalog, "replaces_in_one_step", True)
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda query: original_sql(query.replace(" OR REPLACE TABLE", " TABLE")),
    )
    add_table(source, comment="note", properties={"team": "shop"})
    destination.create_schema("shop")
    monkeypatch.delattr(Catalog, "append")
    copies.copy_table(destination, *NAME, source.content(*NAME))
    assert_rows_equal(destination.read(*NAME), ROWS)
    destination_layout, source_layout = (
        replace(catalog.layout(*NAME), location=None)
        for catalog in (destination, source)
    )
    assert destination_layout == source_layout


def test_migrated_views_preserve_filters_columns_and_namespace(
    spark, source, destination, tmp_path
):
    add_table(source)
    source.create_schema("reports")
    shop, reports = (
        f"{source.schema_prefix}{schema}" for schema in ("shop", "reports")
    )
    with source.using("shop"):
        spark.sql("CREATE TABLE gone (id int) USING parquet")
        spark.sql(
            f"CREATE VIEW {reports}.z (`re named`) AS SELECT id FROM t\nWHERE id > 1"
        )
        spark.sql(
            f"CREATE VIEW {reports}.a AS SELECT z.* FROM t, {reports}.z WHERE {shop}.t.p = 1"
        )
        spark.sql(f"CREATE VIEW {reports}.broken AS SELECT * FROM gone")
    source.drop_table("shop", "gone")

    outcomes_df = commands.migrate(
        source, destination, MigrationOptions(dry_run=False, views=True)
    )
    assert [failure[:2] for failure in failures(outcomes_df)] == [
        ("create_view", "broken")
    ]
    source.drop_table(*NAME)
    assert destination.read("reports", "a").columns == ["re named"]
    assert_rows_equal(destination.read("reports", "a"), [(2,), (3,)])


def test_trial_teardown_drops_only_objects_it_created(source, destination, tmp_path):
    add_table(source)
    add_table(source, ("shop", "outside"), location=f"{tmp_path}/lake")
    add_table(source, ("older", "t"))
    add_table(destination, ("older", "own"))
    trial = TrialMigration(source, destination)
    assert not failures(trial.migrate())
    copy_folder = Path(destination.layout(*NAME).location.removeprefix("file:"))

    assert_rows_equal(
        trial.tear_down().select("database_name", "message"), [("shop", "Complete")]
    )
    assert destination.schema_names() == ["older"] and not copy_folder.exists()
    for table in ("t", "outside"):
        assert_rows_equal(source.current_rows("shop", table), ROWS)
    destination.create_schema("shop")
    assert trial.tear_down().isEmpty() and destination.schema_names() == [
        "older",
        "shop",
    ]


def test_journal_batches_outcomes_to_avoid_small_files(spark, output_dir):
    run = MigrationRun(spark, output_dir)
    run.attempt(
        "wait",
        spark.range(1000).selectExpr("string(id) AS database_name"),
        lambda _: None,
    )
    assert run.outcomes().count() == 1000 and len(run.history().inputFiles()) <= 3

"""Tests for scanning and migrating a live catalog."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from metaferry.functions.information import field
from metaferry.migration import commands, scan
from metaferry.migration.commands import migrate, sync
from metaferry.migration.journal import MigrationRun
from metaferry.migration.options import MigrationOptions, RunOptions
from metaferry.migration.steps import MigrationSteps
from metaferry.outcomes.jobs import outcome_retry_list
from metaferry.sources.catalog import Catalog
from metaferry.sources.layout import TableLayout
from metaferry.sources.local import create_local_dataframe
from tests.support import assert_rows_equal, day, rows

TABLE_SCHEMA = """
    id bigint COMMENT 'the key', `odd, name` string, amount decimal(18,2), at timestamp,
    nested array<struct<m: map<string,int>>>, part string"""
ROWS = [
    (1, " padded\n", Decimal("0.10"), day(0.123456), [([("k", None)],)], "01"),
    (1, " padded\n", Decimal("0.10"), day(0.123456), [([("k", None)],)], "01"),
    (2, "", None, None, [], "1"),
    (3, None, Decimal("-1"), None, [None], "eu/west %41"),
    (None, None, None, None, None, None),
]
LIVE_RUN_OPTIONS = RunOptions(dry_run=False)
OUTCOME_COLUMNS = ["step_name", "database_name", "table_name", "message"]


def add_table(
    catalog: Catalog, name: str, content: list[tuple] = ROWS, **layout_overrides
) -> None:
    schema, table = name.split(".")
    catalog.create_schema(schema, comment=f"All about {schema}")
    default_layout = TableLayout(StructType.fromDDL(TABLE_SCHEMA), "parquet", ["part"])
    catalog.create_table(schema, table, replace(default_layout, **layout_overrides))
    catalog.append(
        schema, table, create_local_dataframe(catalog.spark, content, TABLE_SCHEMA)
    )


def data_files(catalog: Catalog, name: str) -> set[Path]:
    folder = Path(catalog.layout(*name.split(".")).location.removeprefix("file:"))
    return set(folder.rglob("part-*"))


def names(spark, *tables: str):
    name_parts = [tuple(name.split(".")) for name in tables]
    return create_local_dataframe(
        spark, name_parts, "database_name string, table_name string"
    )


def scan_tables(catalog: Catalog, folder: Path):
    scanner = scan.CatalogScan(catalog, str(folder))
    return scanner.tables(scanner.schemas())


@pytest.fixture
def shop(source, tmp_path) -> Catalog:
    add_table(
        source,
        "shop.order",
        comment="it's\nLocation: trap",
        properties={"team": "a, b=c"},
    )
    add_table(source, "shop.007", provider="orc", location=f"{tmp_path}/lake/007")
    add_table(source, "hr.people", [], partition_columns=[])
    return source


@pytest.fixture
def options(output_dir) -> MigrationOptions:
    return MigrationOptions(dry_run=False, output_dir=output_dir)


@pytest.fixture
def steps(spark, destination, output_dir) -> MigrationSteps:
    destination.create_schema("shop")
    return MigrationSteps(MigrationRun(spark, output_dir), destination)


def test_migrate_defaults_to_dry_run(shop, destination):
    plan = migrate(shop, destination, MigrationOptions(allow_list=["shop", "HR"]))
    expected = [
        ("create_schema", "shop", None),
        ("register_table", "shop", "007"),
        ("clone_managed", "shop", "order"),
    ]
    assert_rows_equal(plan, expected)
    assert destination.schema_names() == []


def test_migrate_clones_managed_and_registers_external_tables(
    shop, destination, options
):
    inventory_db = f"saved_{shop.schema_prefix}"
    options = replace(options, save_inventory=True, save_location=inventory_db)
    source_files = data_files(shop, "shop.order")
    for _ in range(2):
        assert_rows_equal(
            migrate(shop, destination, options).select("message"), [("Complete",)] * 5
        )
        for name in (("shop", "order"), ("shop", "007"), ("hr", "people")):
            assert_rows_equal(destination.read(*name), rows(shop.read(*name)))

    cloned_layout = destination.layout("shop", "order")
    source_layout = shop.layout("shop", "order")
    assert replace(cloned_layout, location=None) == replace(
        source_layout, location=None
    )
    assert (
        cloned_layout.properties == {"team": "a, b=c"}
        and cloned_layout.comment == "it's\nLocation: trap"
    )
    assert data_files(shop, "shop.order") == source_files
    assert data_files(destination, "shop.order").isdisjoint(source_files)
    assert destination.layout("shop", "007") == shop.layout("shop", "007")
    assert destination.schema_facts("hr")["Comment"] == "All about hr"

    external_details_df = shop.spark.table(
        f"{inventory_db}.table_detail_metadata"
    ).where("table_name = '007'")
    sizes = [file.stat().st_size for file in data_files(shop, "shop.007")]
    assert_rows_equal(
        external_details_df.select("num_files", "size_in_bytes"),
        [(len(sizes), sum(sizes))],
    )
    order_details_df = shop.spark.table(f"{inventory_db}.table_detail_metadata").where(
        "table_name = 'order'"
    )
    assert_rows_equal(
        order_details_df.select("location", "num_files"),
        [(source_layout.location, len(source_files))],
    )
    assert shop.spark.table(f"{inventory_db}.database_metadata").count() == 2
    assert shop.spark.table(f"{inventory_db}.table_metadata").count() == 3


def test_table_failure_is_isolated_and_resume_retries_only_failed_table(
    spark, shop, destination, options
):
    add_table(destination, "shop.order", ROWS[:1])
    # Add a deliberately corrupt Parquet file to make the clone fail.
    corrupt_file = min(data_files(shop, "shop.order")).with_name("part-broken.parquet")
    corrupt_file.write_text("not Parquet " * 50)

    outcomes = migrate(shop, destination, options)
    [failure] = outcomes.where("message != 'Complete'").collect()
    assert failure.table_name == "order" and 0 < len(failure.message) <= 200
    assert outcomes.count() == 5
    assert destination.read("shop", "order").count() == 1
    assert destination.table_names("shop") == ["007", "order"]
    assert_rows_equal(
        outcome_retry_list(spark, options.output_dir).select("table_name"), [("order",)]
    )

    corrupt_file.unlink()
    resume_outcomes = migrate(shop, destination, replace(options, resume=True))
    assert_rows_equal(
        resume_outcomes.select(OUTCOME_COLUMNS),
        [("clone_managed", "shop", "order", "Complete")],
    )
    assert destination.read("shop", "order").count() == len(ROWS)


def test_copy_external_replaces_registration_and_preserves_source_files(
    shop, destination, options
):
    files = data_files(shop, "shop.007")
    migrate(shop, destination, options)
    migrate(shop, destination, replace(options, copy_external=True))
    assert data_files(shop, "shop.007") == files
    assert data_files(destination, "shop.007").isdisjoint(files)
    assert_rows_equal(destination.read("shop", "007"), rows(shop.read("shop", "007")))


def test_incremental_migration_skips_up_to_date_tables(shop, destination, options):
    options = replace(options, incremental=True, allow_list=["shop"])
    migrate(shop, destination, options)
    files = data_files(destination, "shop.order")
    assert_rows_equal(
        migrate(shop, destination, options).select("message"), [("Complete",)] * 3
    )
    assert files and data_files(destination, "shop.order") == files


def test_migrate_rejects_same_source_and_destination(source, options):
    with pytest.raises(ValueError, match="the same"):
        migrate(
            source, replace(source, schema_prefix=source.schema_prefix.upper()), options
        )


def test_clone_preserves_bucketing(spark, source, destination, steps):
    bucketing = "CLUSTERED BY (`id`) SORTED BY (`at`) INTO 2 BUCKETS"
    add_table(source, "shop.t", bucketing=bucketing)
    steps.clone_tables(source, names(spark, "shop.t"))
    assert destination.layout("shop", "t").bucketing == bucketing
    assert_rows_equal(destination.read("shop", "t"), rows(source.read("shop", "t")))


@pytest.mark.parametrize(
    "step", [MigrationSteps.register_folders, MigrationSteps.clone_folders]
)
def test_folder_steps_require_only_provider_and_location(
    spark, shop, destination, steps, tmp_path, step
):
    entries = [
        ("shop", "select", "ORC", f"{tmp_path}/lake/007/"),
        ("shop", "lost", "parquet", f"{tmp_path}/lost"),
        ("shop", "view", None, None),
    ]
    schema = "database_name string, table_name string, provider string, location string"
    step(steps, create_local_dataframe(spark, entries * 2, schema))

    outcomes = steps.run.outcomes().selectExpr("table_name", "message = 'Complete'")
    assert_rows_equal(outcomes, [("select", True), ("lost", False), ("view", False)])
    assert destination.table_names("shop") == ["select"]
    assert_rows_equal(
        destination.read("shop", "select"), rows(shop.read("shop", "007"))
    )
    destination.drop_table("shop", "select")
    assert data_files(shop, "shop.007")


def test_register_does_not_overwrite_existing_table(spark, shop, destination, steps):
    add_table(destination, "shop.007", ROWS[:1])
    steps.register_tables(shop, names(spark, "shop.007"))
    assert destination.read("shop", "007").count() == 1


def test_only_drifted_registrations_are_rebuilt(shop, destination):
    destination.create_schema("shop")
    stale_layout = replace(
        shop.layout("shop", "007"), schema=StructType.fromDDL(TABLE_SCHEMA)[1:]
    )
    destination.register("shop", "007", stale_layout)
    destination.register("shop", "order", shop.layout("shop", "order"))
    files = data_files(shop, "shop.007")

    outcomes = commands.rebuild_drifted(shop, destination, LIVE_RUN_OPTIONS).select(
        OUTCOME_COLUMNS
    )
    assert_rows_equal(outcomes, [("rebuild_table", "shop", "007", "Complete")])
    assert_rows_equal(destination.read("shop", "007"), rows(shop.read("shop", "007")))
    assert data_files(destination, "shop.007") == files
    assert commands.rebuild_drifted(shop, destination).isEmpty()


def test_rebuild_does_not_drop_managed_table(spark, shop, destination, steps):
    add_table(destination, "shop.007", ROWS[:1])
    steps.rebuild_registrations(shop, names(spark, "shop.007"))
    assert "would delete its files" in steps.run.outcomes().first().message
    assert destination.read("shop", "007").count() == 1


def test_scan_paginates_tables_and_continues_after_failure(
    spark, shop, output_dir, monkeypatch
):
    monkeypatch.setattr(scan, "TABLES_PER_PAGE", 1)
    spark.range(1).createOrReplaceTempView("people")
    scanner = scan.CatalogScan(shop, output_dir)
    schemas_df = create_local_dataframe(
        spark, [("gone",), ("hr",), ("shop",)], "database_name string"
    )
    try:
        listing = scanner.tables(schemas_df).select("table_name", field("Type"))
    finally:
        spark.catalog.dropTempView("people")
    assert_rows_equal(
        listing, [("order", "MANAGED"), ("007", "EXTERNAL"), ("people", "MANAGED")]
    )
    [failure] = scanner.failures().collect()
    assert failure.database_name == "gone" and len(failure.error) == 200


def test_empty_catalog_returns_empty_listing_and_no_outcomes(
    source, destination, options, tmp_path
):
    assert scan_tables(source, tmp_path / "scan").isEmpty()
    assert migrate(source, destination, options).isEmpty()


def test_schema_scan_error_is_recorded_as_failed_outcome(shop, destination, options):
    class PermissionDeniedCatalog(Catalog):
        def table_names(self, schema, pattern="*"):
            if schema == "shop":
                raise PermissionError("locked")
            return super().table_names(schema, pattern)

    expected = [
        ("scan_source", "shop", None, "PermissionError: locked"),
        ("create_schema", "hr", None, "Complete"),
        ("clone_managed", "hr", "people", "Complete"),
    ]
    assert_rows_equal(
        migrate(PermissionDeniedCatalog(**vars(shop)), destination, options).select(
            OUTCOME_COLUMNS
        ),
        expected,
    )


def test_migrate_excludes_destination_nested_in_source(source, tmp_path):
    nested_catalog = replace(
        source, schema_prefix=f"{source.schema_prefix}new_", root=f"{tmp_path}/new"
    )
    add_table(source, "shop.t", [])
    add_table(nested_catalog, "shop.t", [])
    assert_rows_equal(
        migrate(source, nested_catalog).select("database_name"), [("shop",)] * 2
    )


def test_verify_accepts_fresh_clone_and_detects_row_and_column_mismatches(
    spark, shop, destination, options
):
    outcomes = migrate(
        shop, destination, replace(options, verify=True, allow_list=["shop"])
    )
    assert ("verify_table", "shop", "order", "Complete") in rows(
        outcomes.select(OUTCOME_COLUMNS)
    )

    shop.append("shop", "order", create_local_dataframe(spark, ROWS[:2], TABLE_SCHEMA))
    destination.append(
        "shop", "order", create_local_dataframe(spark, ROWS[-1:], TABLE_SCHEMA)
    )
    add_table(destination, "hr.people", [], schema=StructType.fromDDL(TABLE_SCHEMA)[1:])
    steps = MigrationSteps(MigrationRun(spark, options.output_dir), destination)
    steps.verify_tables(shop, names(spark, "shop.order", "shop.007", "hr.people"))
    expected = [
        ("order", "[ROWS_DIFFER] 2 missing, 1 extra."),
        ("007", "Complete"),
        ("people", "[COLUMNS_DIFFER] Only one side has [('id', 'bigint')]."),
    ]
    assert_rows_equal(steps.run.outcomes().select("table_name", "message"), expected)


def test_clone_managed_skips_external_tables_and_verify_reports_them_missing(
    shop, destination
):
    assert commands.clone_managed(shop, destination).count() == 2
    assert destination.schema_names() == []

    commands.clone_managed(shop, destination, LIVE_RUN_OPTIONS)
    assert destination.table_names("shop") == ["order"]
    outcomes = commands.verify(shop, destination, LIVE_RUN_OPTIONS).select(
        "table_name", "message"
    )
    missing_outcome = ("007", "[NOT_COPIED] The destination has no such table.")
    assert_rows_equal(
        outcomes, [("order", "Complete"), ("people", "Complete"), missing_outcome]
    )


def test_resume_requires_output_dir():
    with pytest.raises(ValueError, match="output_dir"):
        RunOptions(resume=True)


def test_sync_defaults_to_dry_run(shop, destination):
    plan = sync(shop, destination, RunOptions(allow_list=["shop"], pattern="0*|people"))
    assert_rows_equal(plan, [("shop", "007", "CREATE", None)])
    assert destination.schema_names() == []


def test_sync_picks_up_new_columns_and_partitions_and_preserves_managed_tables(
    spark, shop, destination
):
    add_table(destination, "hr.people", ROWS[:1])
    sync(shop, destination, LIVE_RUN_OPTIONS)
    assert data_files(destination, "shop.order") == data_files(shop, "shop.order")

    shop.append(
        "shop",
        "007",
        create_local_dataframe(spark, [(*ROWS[0][:-1], "new")], TABLE_SCHEMA),
    )
    spark.sql(f"ALTER TABLE {shop.table_id('shop', 'order')} ADD COLUMN note string")
    outcomes = sync(shop, destination, LIVE_RUN_OPTIONS).where(
        "step_name = 'sync_table'"
    )
    status_df = outcomes.selectExpr("table_name", "message = 'Complete'")
    assert_rows_equal(status_df, [("007", True), ("order", True), ("people", False)])
    for table in ("007", "order"):
        assert_rows_equal(
            destination.read("shop", table), rows(shop.read("shop", table))
        )
    assert destination.read("hr", "people").count() == 1

"""Tests for the planning jobs, their registries and the idempotency of reruns."""

from pathlib import Path

import pytest

from metaferry.jobs import get_job_settings
from metaferry.plans import jobs
from metaferry.plans.registry import Registry
from metaferry.plans.routes import convert_to_external
from metaferry.sources.stored import StoredTable
from tests.odd_estate import EdgeCaseEstateGenerator
from tests.support import JOBS, assert_rows_equal, entry, rows


def external(name: str, *columns: str, **fields: str) -> tuple:
    defaults = {"Type": "EXTERNAL", "Provider": "parquet", "Location": f"/lake/{name}"}
    return entry(name, *columns, **defaults | fields)


@pytest.fixture
def data_dir(exports) -> str:
    """Write the edge-case exports, plus one schema for each external location outcome."""
    locations = {"fresh": "s3://x/fresh", "taken": "s3://x/taken", "homeless": None}
    exports(
        schema_listing=[
            (name, "hive_metastore", None, path) for name, path in locations.items()
        ],
        securables=[(1000, "EXTERNAL LOCATION", "Taken", None, None, None, "s3://y")],
    )
    return exports(**EdgeCaseEstateGenerator(seed=6).exports())


def test_sync_plan_assigns_first_matching_action(spark, exports):
    source = [
        external("s.new"),
        external("s.moved", "id: long"),
        external("s.widened", "id: long", "note: string"),
        external("s.same", "a: long", "B: int", Provider="hive"),
        entry("s.view", Type="VIEW"),
    ]
    target = [
        external("s.moved", "id: int", Location="/elsewhere"),
        external("s.widened", "id: long"),
        external("s.same", "b: int", "a: long", Location="/lake/s.same/"),
        external("s.view"),
        external("s.own"),
    ]
    plan = jobs.sync_tables_dry_run(
        spark, exports(source_tables=source, target_tables=target)
    )
    expected = [
        ("new", "CREATE", None),
        ("moved", "REPLACE", None),
        ("widened", "UPDATE_SCHEMA", None),
        ("same", "UNCHANGED", None),
        ("view", "NOT_ELIGIBLE", "VIEW"),
        ("own", "DEST_ONLY", None),
    ]
    assert_rows_equal(plan.drop("database_name"), expected)


@pytest.mark.parametrize(
    ("job", "kept_in", "step_name"),
    [
        (jobs.create_external_locations, "locations", "create_location"),
        (jobs.create_missing_schemas, "schemas", "create_schema"),
        (jobs.register_external_tables, "tables", "register_table"),
    ],
)
def test_create_jobs_are_idempotent(
    spark, data_dir, output_dir, job, kept_in, step_name
):
    registry = Registry(spark, output_dir)
    first_counts = rows(job(spark, data_dir, output_dir=output_dir).select("status"))
    stored_rows = rows(getattr(registry, kept_in).read())
    assert min(first_counts[status,] for status in ("CREATED", "EXISTS", "FAILED")) > 0
    assert stored_rows.total() > first_counts["CREATED",]

    second_counts = rows(job(spark, data_dir, output_dir=output_dir).select("status"))
    assert (
        second_counts["EXISTS",] == first_counts["EXISTS",] + first_counts["CREATED",]
    )
    assert rows(getattr(registry, kept_in).read()) == stored_rows
    assert registry.outcomes(step_name).read().count() == 2 * first_counts.total()


def test_sync_is_idempotent(spark, data_dir, output_dir):
    registry = Registry(spark, output_dir)
    jobs.sync_tables_apply(spark, data_dir, output_dir=output_dir)
    stored_rows = rows(registry.tables.read())
    source_names = {
        row[:2] for row in EdgeCaseEstateGenerator(seed=6).exports()["source_tables"]
    }
    outcomes = registry.outcomes("sync_table").read()
    assert_rows_equal(outcomes.select("database_name", "table_name"), source_names)

    rerun_df = jobs.sync_tables_apply(spark, data_dir, output_dir=output_dir)
    actions = {row.sync_action for row in rerun_df.collect()}
    assert actions == {"UNCHANGED", "NOT_ELIGIBLE", "DEST_ONLY"}
    assert rows(registry.tables.read()) == stored_rows


def test_dry_run_reads_registry_without_writing(spark, exports, output_dir):
    data_dir = exports(source_tables=[external("s.t", "id: long")])
    plan_before = jobs.sync_tables_dry_run(spark, data_dir, output_dir=output_dir)
    assert_rows_equal(plan_before, [("s", "t", "CREATE", None)])
    assert not Path(output_dir).exists()

    jobs.sync_tables_apply(spark, data_dir, output_dir=output_dir)
    plan_after = jobs.sync_tables_dry_run(spark, data_dir, output_dir=output_dir)
    assert_rows_equal(plan_after, [("s", "t", "UNCHANGED", None)])


def test_sync_is_noop_for_newly_registered_table(spark, exports, output_dir):
    data_dir = exports(source_tables=[external("s.t", "id: long", Provider="hive")])
    jobs.register_external_tables(spark, data_dir, output_dir=output_dir)
    result = jobs.sync_tables_apply(spark, data_dir, output_dir=output_dir)
    assert_rows_equal(result, [("s", "t", "UNCHANGED", "parquet", "/lake/s.t", 1)])


def test_conversion_changes_only_table_type_and_is_idempotent(
    spark, exports, output_dir
):
    dbfs_table = external("s.inside", Type="MANAGED", Location="dbfs:/inside")
    mounted_table = external("s.mounted", Type="MANAGED", Comment="Type: MANAGED")
    jobs.convert_managed_to_external(
        spark, exports(source_tables=[dbfs_table, mounted_table]), output_dir=output_dir
    )
    inventory_df = StoredTable(spark, f"{output_dir}/converted_inventory").read()
    expected = [dbfs_table, external("s.mounted", Comment="Type: MANAGED")]
    assert_rows_equal(inventory_df.select(inventory_df.columns[:4]), expected)
    assert convert_to_external(inventory_df).where("converted").isEmpty()


def test_schema_and_table_statements_are_written_to_separate_scripts(
    spark, exports, output_dir
):
    source = [external("s.a`b", Location="/it's\\"), entry("s.order", Type="MANAGED")]
    jobs.migration_statements(
        spark, exports(source_tables=source), output_dir=output_dir
    )

    def read_statements(name: str) -> set[str]:
        files = Path(output_dir, name).glob("*/part-*")
        return {line for file in files for line in file.read_text().splitlines()}

    assert read_statements("schema_statements") == {
        "CREATE DATABASE IF NOT EXISTS main.`s`;"
    }
    assert read_statements("table_statements") == {
        r"CREATE EXTERNAL TABLE IF NOT EXISTS main.`s`.`a``b` USING `parquet` LOCATION '/it\'s\\';",
        "CREATE OR REPLACE TABLE main.`s`.`order` DEEP CLONE hive_metastore.`s`.`order`;",
    }


def test_external_location_statements_set_owner(spark, exports):
    data_dir = exports(
        schema_listing=[("shop", "hive_metastore", None, "s3://lake/shop")]
    )
    # The credential name is a dummy test value.
    result = jobs.external_location_statements(
        spark, data_dir, credential="lake-key", owner="a b"
    )
    create_sql = "CREATE EXTERNAL LOCATION IF NOT EXISTS `shop` URL 's3://lake/shop'"
    expected = [
        ("shop", 1, f"{create_sql} WITH (STORAGE CREDENTIAL `lake-key`)"),
        ("shop", 2, "ALTER EXTERNAL LOCATION `shop` OWNER TO `a b`"),
    ]
    assert_rows_equal(result, expected)


def test_clone_batches_requires_positive_batch_size(spark, exports):
    with pytest.raises(ValueError, match="positive"):
        jobs.clone_batches(spark, exports(), batch_bytes=0)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if "allow_list" in get_job_settings(JOBS[name])]
)
def test_allow_list_restricts_job_to_listed_schemas(spark, exports, name):
    table_fields = {"Type": "MANAGED", "Provider": "parquet", "Location": "/lake"}
    data_dir = exports(
        schema_listing=[(schema, "hive_metastore", None, "/lake") for schema in "ab"],
        source_tables=[entry(f"{schema}.t", **table_fields) for schema in "ab"],
    )
    result = JOBS[name](spark, data_dir, allow_list=["a", "B"])
    assert_rows_equal(result.select("database_name").distinct(), [("a",)])


def test_scripts_default_to_dry_run_without_owner_changes(spark, exports, output_dir):
    data_dir = exports(source_tables=[entry("s.t")])
    jobs.sync_statements(spark, data_dir, output_dir=output_dir)
    assert jobs.schema_owner_statements(
        spark, data_dir, output_dir=output_dir
    ).isEmpty()
    assert [folder.name for folder in Path(output_dir).iterdir()] == ["rehearsal"]
    script = "".join(file.read_text() for file in Path(output_dir).rglob("part-*"))
    assert script == "SYNC TABLE main.`s`.`t` FROM hive_metastore.`s`.`t` DRY RUN;\n"

"""Tests for what the inventory jobs persist and log, in addition to the rows they return."""

import logging
import uuid

import pytest

from metaferry.inventory import jobs, snapshot
from metaferry.inventory.changes import TrackedListing
from metaferry.inventory.listing import union_listings
from metaferry.sources.exports import SCHEMAS, Exports
from metaferry.sources.local import create_local_dataframe
from metaferry.sources.stored import StoredTable
from tests.odd_estate import EdgeCaseEstateGenerator
from tests.support import (
    JOB_SQL,
    assert_matches_sql,
    assert_rows_equal,
    day,
    entry,
    rows,
)

SCHEMA_LISTING = [
    (name, "hive_metastore", None, None) for name in ("shop", "shop", "Shop", "hr")
]
ORDERS = entry(
    "shop.orders", "id: long", Type="MANAGED", Provider="hive", Location="/lake/orders/"
)
FILES = [
    ("/lake/orders/day=1", "part-0", 7, day(1)),
    ("/lake/orders", "_SUCCESS", 1, day(2)),
]


@pytest.fixture
def data_dir(exports) -> str:
    return exports(
        schema_listing=SCHEMA_LISTING, source_tables=[ORDERS] * 2, storage_files=FILES
    )


@pytest.mark.parametrize(
    ("job", "table", "size"),
    [
        (jobs.inventory_schemas, "database_metadata", 3),
        (jobs.inventory_tables, "table_metadata", 2),
        (jobs.inventory_table_details, "table_detail_metadata", 1),
    ],
)
def test_rerun_overwrites_saved_inventory(spark, data_dir, caplog, job, table, size):
    save_location = f"saved_{uuid.uuid4().hex}"
    first_run_rows = rows(job(spark, data_dir, save=True, save_location=save_location))
    with caplog.at_level(logging.INFO, "metaferry"):
        assert (
            rows(job(spark, data_dir, save=True, save_location=save_location))
            == first_run_rows
        )
    assert spark.table(f"{save_location}.{table}").count() == size
    assert f"{table} has {size} rows" in caplog.text


def test_inventory_is_not_saved_by_default(spark, data_dir, caplog, monkeypatch):
    monkeypatch.delattr(type(spark.range(1).write), "saveAsTable")
    listing_df = Exports(spark, data_dir)["schema_listing"]
    with caplog.at_level(logging.INFO, "metaferry"):
        allowed_schemas_df = snapshot.snapshot_schemas(
            listing_df, "hive_metastore", ["shop", "unknown"]
        )
    assert_rows_equal(allowed_schemas_df, [SCHEMA_LISTING[0]])
    assert "3 schemas before the allow-list" in caplog.text
    assert "database_metadata has 1 rows" in caplog.text
    monkeypatch.delattr(snapshot, "prepare_save_location")
    for job in (
        jobs.inventory_schemas,
        jobs.inventory_tables,
        jobs.inventory_table_details,
    ):
        assert not job(spark, data_dir).isEmpty()


def test_empty_allow_list_includes_all_schemas(spark, data_dir):
    unfiltered_df = jobs.inventory_allow_list(spark, data_dir, allow_list=[])
    assert_rows_equal(unfiltered_df, [("shop", "orders", False, None)])
    assert_rows_equal(
        jobs.inventory_allow_list(spark, data_dir, allow_list=["Shop"]), []
    )


def test_union_listings_matches_columns_by_name(spark):
    listing_df = create_local_dataframe(
        spark, [("a`b", "t", False, "text")], SCHEMAS["source_tables"]
    )
    union_df = union_listings(
        {"one": listing_df, "two": listing_df.select(*reversed(listing_df.columns))}
    )
    expected = [
        (name, "a`b", "t", False, f"`{name}`.`a``b`.`t`", "text")
        for name in ("one", "two")
    ]
    assert_rows_equal(union_df, expected)


def test_every_permanent_table_is_either_clean_or_quarantined(
    spark, exports, output_dir
):
    export_data = EdgeCaseEstateGenerator(seed=4).exports()
    jobs.validate_inventory(spark, exports(**export_data), output_dir=output_dir)
    clean_df = StoredTable(spark, f"{output_dir}/clean_inventory").read()
    quarantine_df = StoredTable(spark, f"{output_dir}/quarantine").read()
    assert not clean_df.isEmpty() and not quarantine_df.isEmpty()
    permanent_tables = {row for row in export_data["source_tables"] if not row[2]}
    assert_rows_equal(
        clean_df.unionByName(quarantine_df.drop("problems")), permanent_tables
    )


def test_change_feed_handles_out_of_order_and_replayed_batches(
    spark, exports, output_dir
):
    export_data = EdgeCaseEstateGenerator(seed=5).exports()
    data_dir = exports(**export_data)
    change_feed = export_data["table_changes"]
    for batch in (change_feed[::2], change_feed[1::2], change_feed[:40]):
        inventory = TrackedListing(spark, output_dir)
        inventory.start_from(Exports(spark, data_dir)["source_tables"])
        inventory.apply(create_local_dataframe(spark, batch, SCHEMAS["table_changes"]))
    assert_matches_sql(inventory.read(), JOB_SQL["merge_table_changes"], data_dir)

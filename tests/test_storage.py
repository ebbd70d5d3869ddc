"""Tests for mapping files to tables: results on edge-case listings and shuffle volume."""

from collections import Counter
from random import Random

import pytest

from metaferry.outcomes.jobs import migration_progress
from metaferry.sources.exports import Exports
from metaferry.storage.files import aggregate_by_folder
from metaferry.storage.jobs import drop_cascade_impact, orphan_files
from tests.support import assert_rows_equal, day, entry

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

LAKE = "s3://lake/warehouse/region/team/sales.db"
TABLES, PARTITIONS = 10, 200
FOLDER_COUNT = TABLES * PARTITIONS

# Synthetic test data with unusual table locations and file paths.
EDGE_CASE_LISTINGS = {
    "source_tables": [
        *[entry("a.plain", Type="MANAGED", Location="s3://b/t//")] * 2,
        entry("a.inner", Type="MANAGED", Location="s3://b/t/p=1"),
        entry("a.nowhere", Type="MANAGED"),
        entry("b.shared", Type="EXTERNAL", Location="s3://b/t"),
        entry("b.partition", Type="MANAGED", Location="s3://b/é/p=1"),
        entry("b.hidden", Type="MANAGED", Location="s3://b/_stage/t"),
        entry("c.top", Type="MANAGED", Location="/"),
        ("d", "blank", False, None),
    ],
    "storage_files": [
        *[("s3://b/t", "f", 1, day(0))] * 3,
        ("s3://b/t/p=1/q=2", "f", 2, day(0)),
        ("s3://b/t/data//p=1", "f", 4, day(0)),
        ("s3://b/t/_delta_log", "f", 8, day(0)),
        ("s3://b/é/p=1/q=2", "f", 16, day(0)),
        ("s3://b/_stage/t/p=1", "f", 32, day(0)),
        ("/p=1", "f", 64, day(0)),
        *[("s3://b/é/p=10", "f", 128, day(1))] * 2,
        ("s3://b/é/p=2", "f", 256, day(2)),
        ("s3://b/_stage", None, 512, day(3)),
        ("s3://b/t=1", "f", None, None),
        ("p=1", "f", 1024, day(4)),
        *[(None, "f", 2048, day(5))] * 2,
    ],
}


def make_partitioned_table_exports() -> dict[str, list[tuple]]:
    return {
        "source_tables": [
            entry(f"s.t{table}", Type="MANAGED", Location=f"{LAKE}/t{table}")
            for table in range(TABLES)
        ],
        "storage_files": [
            (f"{LAKE}/t{table}/day={partition}/zone=eu", "part-0", 1, day(0))
            for table in range(TABLES)
            for partition in range(PARTITIONS)
        ],
    }


def get_shuffle_metrics(plan) -> Counter:
    """Sum `rows`, `bytes` and `fullest_task_bytes` over an executed plan's shuffle exchanges."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_metrics(plan.executedPlan())
    metrics = Counter()
    if plan.nodeName() == "ShuffleQueryStage" and plan.mapStats().isDefined():
        metrics["fullest_task_bytes"] = max(plan.mapStats().get().bytesByPartitionId())
    if plan.nodeName().endswith("QueryStage"):
        return metrics + get_shuffle_metrics(plan.plan())
    if plan.nodeName() == "Exchange":
        metrics["rows"] = plan.metrics().apply("shuffleRecordsWritten").value()
        metrics["bytes"] = plan.metrics().apply("shuffleBytesWritten").value()
    children = plan.children()
    return sum(
        (get_shuffle_metrics(children.apply(n)) for n in range(children.size())),
        metrics,
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a function that sums shuffle metrics for a result and its intermediate writes."""
    dataframe_cls = type(spark.range(0))
    written_dfs = []
    original_write = dataframe_cls.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    def measure_shuffle(result) -> Counter:
        metrics = Counter()
        for df in [*written_dfs, result]:
            df.collect()
            metrics += get_shuffle_metrics(df._jdf.queryExecution().executedPlan())
        return metrics

    monkeypatch.setattr(dataframe_cls, "write", property(record_write))
    return measure_shuffle


def test_orphan_files_handles_edge_case_locations(spark, exports):
    expected = [
        ("s3://b/é/p=10", 1, 128, day(1)),
        ("s3://b/é/p=2", 1, 256, day(2)),
        ("s3://b/_stage", 1, 512, day(3)),
        ("s3://b/t=1", 1, None, None),
        ("p=1", 1, 1024, day(4)),
        (None, 1, 2048, day(5)),
    ]
    assert_rows_equal(orphan_files(spark, exports(**EDGE_CASE_LISTINGS)), expected)


def test_orphan_files_does_not_shuffle_matched_folders_per_path_level(
    spark, exports, shuffled
):
    orphans = orphan_files(spark, exports(**make_partitioned_table_exports()))
    assert FOLDER_COUNT < shuffled(orphans)["rows"] < 5 * FOLDER_COUNT


def test_drop_impact_counts_each_file_once_for_edge_case_locations(spark, exports):
    expected = [
        ("a", 3, 0, 4, 15, 1),
        ("b", 2, 1, 2, 48, 0),
        ("c", 1, 0, 1, 64, 0),
        ("d", 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        drop_cascade_impact(spark, exports(**EDGE_CASE_LISTINGS)), expected
    )


@pytest.mark.parametrize("job", [drop_cascade_impact, migration_progress])
def test_partition_level_totals_are_not_shuffled(spark, exports, shuffled, job):
    schema_totals = job(spark, exports(**make_partitioned_table_exports()))
    assert FOLDER_COUNT < shuffled(schema_totals)["rows"] < 4 * FOLDER_COUNT


def test_progress_counts_each_file_once_per_table_for_edge_case_locations(
    spark, exports
):
    attempts = [
        (1, day(1), 1, "clone_managed", "b", name, 5, None) for name in ("hidden", None)
    ]
    data_dir = exports(
        **EDGE_CASE_LISTINGS,
        target_tables=[entry("a.plain")] * 2,
        outcome_log=attempts * 2,
    )
    expected = [
        ("a", 1, 0, 2, 9, 7, 7 / 9),
        ("b", 0, 1, 2, 55, 0, 0.0),
        ("c", 0, 0, 1, 64, 0, 0.0),
    ]
    assert_rows_equal(migration_progress(spark, data_dir), expected)


def test_folder_path_is_not_shuffled_once_per_file(spark, exports, shuffled):
    folders = [f"s3://lake/{Random(seed).randbytes(200).hex()}" for seed in range(200)]
    files = [
        (folder, f"part-{number}", 1, day(0))
        for folder in folders
        for number in range(16)
    ]
    totals = aggregate_by_folder(
        Exports(spark, exports(storage_files=files))["storage_files"]
    )
    assert shuffled(totals)["bytes"] < 4 * sum(map(len, folders))
    assert_rows_equal(totals, [(folder, 16, 16, day(0)) for folder in folders])


def test_skewed_folder_is_distributed_across_tasks_and_deduplicated(
    spark, exports, shuffled
):
    files = [
        ("s3://lake/t", f"part-{number}", 2, day(number % 3)) for number in range(5000)
    ]
    exports(storage_files=files)
    totals = aggregate_by_folder(
        Exports(spark, exports(storage_files=files[::7]))["storage_files"]
    )
    metrics = shuffled(totals)
    assert metrics["fullest_task_bytes"] < metrics["bytes"] / 4
    assert_rows_equal(totals, [("s3://lake/t", 5000, 10_000, day(2))])


def test_duplicate_files_are_combined_before_shuffle(spark, exports, shuffled):
    files = [("s3://lake/t", "part-0", 2, day(0))] * 5000 + [
        (None, None, 3, day(1))
    ] * 5000
    totals = aggregate_by_folder(
        Exports(spark, exports(storage_files=files))["storage_files"]
    )
    assert 0 < shuffled(totals)["rows"] < 100
    assert_rows_equal(totals, [("s3://lake/t", 1, 2, day(0)), (None, 1, 3, day(1))])


def test_progress_shuffles_each_table_once_by_name_and_once_by_location(
    spark, exports, shuffled
):
    tables = [
        entry(f"s.t{n}", Type="MANAGED", Location=f"{LAKE}/t{n}") for n in range(1000)
    ]
    files = [(f"{LAKE}/t0", "part-0", 1, day(0))]
    data_dir = exports(
        source_tables=tables, target_tables=tables[:1], storage_files=files
    )
    progress = migration_progress(spark, data_dir)
    assert len(tables) < shuffled(progress)["rows"] < 2.5 * len(tables)

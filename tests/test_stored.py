"""Tests for stored tables and the workspace: write atomicity and intermediate result locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from metaferry.sources.local import create_local_dataframe
from metaferry.sources.stored import KeyedTable, StoredTable
from metaferry.sources.workspace import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_shared_folder,
)
from tests.support import assert_rows_equal


def test_replace_accepts_dataframe_derived_from_same_table(spark, output_dir):
    table = StoredTable(spark, output_dir)
    first_version_df = table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    table.replace(table.read().selectExpr("id * 10 AS id"))
    assert_rows_equal(StoredTable(spark, output_dir).read(), [(0,), (10,), (50,)])
    assert_rows_equal(first_version_df, [(0,), (1,)])


def test_failed_write_preserves_previous_version(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(spark.range(1))
    failing_col = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(100).select(failing_col.alias("id")))
    assert_rows_equal(table.read(), [(0,)])


def test_version_without_success_marker_is_ignored(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(spark.range(1))
    table.replace(spark.range(7, 9))
    Path(table.versions.current()[0], "_SUCCESS").unlink()
    table.append(spark.range(1, 2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_read_raises_for_missing_table(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output_dir).read()


def test_table_path_may_contain_glob_characters(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a[1] {b}*"))
    assert_rows_equal(table.replace(spark.range(1)), [(0,)])


def test_upsert_handles_late_and_duplicate_records_and_compacts(spark, output_dir):
    table = KeyedTable(spark, output_dir, ["key"], "at", max_folders=2)
    batches = [
        [("a", 5, "new")],
        [("a", 1, "late"), ("b", 2, None)],
        [("a", 5, "new")],
        [],
    ]
    for batch in batches:
        table.upsert(
            create_local_dataframe(spark, batch, "key string, at int, value string")
        )
        assert len(table.stored.versions.current()) <= 2
    assert_rows_equal(table.read(), [("a", 5, "new"), ("b", 2, None)])


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    folder = get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        folder in file for file in materialized_df.inputFiles()
    )


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({CHECKPOINT_DIR_CONF: "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(make_fake_cluster_session({}))

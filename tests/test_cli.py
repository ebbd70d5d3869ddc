"""Tests for CLI argument parsing, output and exit codes."""

import pytest

from metaferry.cli import main
from tests.support import JOBS, assert_rows_equal, entry


def test_every_job_is_a_documented_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_spark_conf_requires_a_value(capsys):
    with pytest.raises(SystemExit):
        main(["migrate", "--conf", "spark.speculation"])
    assert "KEY=VALUE" in capsys.readouterr().err


def test_job_accepts_parameters_as_flags(spark, exports, output_dir):
    data_dir = exports(source_tables=[entry("s.orders"), entry("s.refunds")])
    args = [
        "match_table_names",
        data_dir,
        "--patterns",
        "ORD*",
        "x",
        "--result",
        output_dir,
    ]
    assert main(args, spark) == 0
    assert_rows_equal(spark.read.parquet(output_dir), [("ORD*", "s", "orders")])


def test_migrates_scans_and_compares_live_catalog(spark, source, destination, tmp_path):
    source.create_schema("shop")
    spark.range(3).write.saveAsTable(
        source.table_id("shop", "t"), path=f"{tmp_path}/lake/t"
    )
    data_dir = f"{tmp_path}/exports"
    result_dir = f"{tmp_path}/result"
    source_prefix = source.schema_prefix
    destination_prefix = destination.schema_prefix

    migrate_args = [
        "migrate",
        "--source-prefix",
        source_prefix,
        "--destination-prefix",
        destination_prefix,
    ]
    assert main(migrate_args, spark) == 0
    assert destination.schema_names() == []
    for args in (
        [*migrate_args, "--no-dry-run"],
        ["scan", data_dir, "--prefix", source_prefix, "--with-files"],
        ["scan", data_dir, "--prefix", destination_prefix, "--as-target"],
        ["sync_tables_dry_run", data_dir, "--result", result_dir],
    ):
        assert main(args, spark) == 0
    assert_rows_equal(
        spark.read.parquet(result_dir), [("shop", "t", "UNCHANGED", None)]
    )
    assert (
        main(
            [*migrate_args, "--no-dry-run", "--copy-external", "--table-format", "?"],
            spark,
        )
        == 1
    )


@pytest.mark.parametrize("command", ["clone_folders", "register_folders"])
def test_folder_commands_migrate_matching_tables(
    spark, exports, destination, tmp_path, command
):
    spark.range(2).write.parquet(f"{tmp_path}/lake")
    metadata = {
        "Type": "EXTERNAL",
        "Provider": "parquet",
        "Location": f"{tmp_path}/lake",
    }
    data_dir = exports(
        source_tables=[entry("s.t", **metadata), entry("s.other", **metadata)]
    )
    args = [command, data_dir, "--destination-prefix", destination.schema_prefix]
    assert main(args, spark) == 0
    assert destination.schema_names() == []
    assert main([*args, "--no-dry-run", "--pattern", "T"], spark) == 0
    assert destination.table_names("s") == ["t"]
    assert_rows_equal(destination.read("s", "t"), [(0,), (1,)])

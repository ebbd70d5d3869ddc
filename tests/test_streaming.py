"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from metaferry.sources.exports import Exports
from metaferry.streaming.feeds import GrantSink
from tests.odd_estate import EdgeCaseEstateGenerator
from tests.support import JOB_SQL, JOBS, assert_matches_sql, assert_rows_equal, day

STREAM_SOURCES = {
    "stream_inventory_upsert": "table_changes",
    "stream_outcome_progress": "outcome_log",
    "stream_live_grants": "grant_log",
    "stream_table_copy": "table_rows",
}


def simulate_uncommitted_batch(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    [commits_dir] = Path(output_dir).glob("*/progress/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "feed"), STREAM_SOURCES.items())
def test_stream_recovers_from_uncommitted_batch(spark, exports, output_dir, name, feed):
    events = EdgeCaseEstateGenerator(seed=2).exports()[feed]
    data_dir = exports(**{feed: events[::2]})
    JOBS[name](spark, data_dir, output_dir=output_dir)
    simulate_uncommitted_batch(output_dir)

    exports(**{feed: events[1::2]})
    assert_matches_sql(
        JOBS[name](spark, data_dir, output_dir=output_dir), JOB_SQL[name], data_dir
    )


def test_sink_is_readable_while_streaming_and_late_grant_stays_revoked(
    spark, exports, output_dir
):
    data_dir = exports(grant_log=[(9, day(9), "REVOKE", "SELECT", 1, "ann", None)])
    sink = GrantSink(spark, output_dir)
    query = sink.follow(
        Exports(spark, data_dir).stream("grant_log"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(sink.read(), [])
        exports(grant_log=[(1, day(1), "GRANT", "select, modify", 1, "ann", None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(sink.read(), [(1, "ann", "MODIFY", 1, day(1))])


def test_stream_table_copy_preserves_rows_and_partitions_by_table(
    spark, exports, output_dir
):
    data_dir = exports(
        table_rows=EdgeCaseEstateGenerator(seed=3).exports()["table_rows"]
    )
    JOBS["stream_table_copy"](spark, data_dir, output_dir=output_dir)

    partition_dir = (
        f"{output_dir}/table_copies/rows/database_name=core_ledger/table_name=007"
    )
    expected_sql = """
        SELECT * EXCLUDE (database_name, table_name) FROM table_rows
        WHERE catalog_name = 'hive_metastore' AND table_name = '007'"""
    assert_matches_sql(spark.read.parquet(partition_dir), expected_sql, data_dir)

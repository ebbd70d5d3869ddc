"""Tests for skew handling, predicate pushdown and column pruning in executed query plans."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.inventory.jobs import inventory_allow_list
from metaferry.operators.joins import fan_out_join, lookup_join
from metaferry.operators.ordered import with_running_aggregates
from metaferry.plans.jobs import sync_schemas_dry_run, sync_tables_dry_run
from metaferry.session import configured
from tests.support import JOBS, get_executed_plan

# Lower the AQE thresholds so that a few thousand rows on one key count as a skewed partition.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def make_skewed_df(spark, num_rows: int = 40_000) -> DataFrame:
    """Return an `(id, key)` DataFrame with 90% of its rows on key 0."""
    key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def get_largest_task_share(df: DataFrame) -> float:
    rows_per_task = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations(spark, how):
    lookup_df = spark.range(1000).groupBy((F.col("id") + 1).alias("key")).count()
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(make_skewed_df(spark), lookup_df, ["key"], how).distinct()
        )


def test_fan_out_join_distributes_key_skewed_on_both_sides(spark):
    left = make_skewed_df(spark, 3000)
    right = make_skewed_df(spark, 200).toDF("other", "key")
    assert (
        get_largest_task_share(fan_out_join(left, right, ["key"], pairs_per_shard=1000))
        < 1 / 3
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("moment", ["id", "id * 0"], ids=["in order", "all tied"])
def test_running_total_distributes_hot_key_across_partitions(spark, moment):
    df = make_skewed_df(spark).withColumn("moment", F.expr(moment))
    totals = with_running_aggregates(df, ["key"], ["moment"], sums={"before": F.lit(1)})
    assert totals.select("key", "before").distinct().count() == df.count()
    assert get_largest_task_share(totals) < 1 / 2


@pytest.mark.parametrize(
    "job", [sync_tables_dry_run, sync_schemas_dry_run, inventory_allow_list]
)
def test_allow_list_is_pushed_down_to_every_scan(spark, sample_data, job):
    result = job(
        spark, str(sample_data / "sf0.001"), allow_list=["default", "core_crm"]
    )
    pushed_filters = [
        line
        for line in get_executed_plan(result).splitlines()
        if "PushedFilters" in line
    ]
    assert len(pushed_filters) >= 2 and all(
        "In(database_name" in line for line in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["match_table_names", "source_table_usage", "reconcile_outcomes"]
)
def test_name_only_jobs_prune_information_column(spark, sample_data, name):
    assert "information" not in get_executed_plan(
        JOBS[name](spark, str(sample_data / "sf0.001"))
    )

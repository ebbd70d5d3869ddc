"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.session import get_shuffle_partitions

_KEY_HASH = "_key_hash"
_SHARD = "_shard"
_SHARDS = "_shards"
_SPLIT_LEFT = "_split_left"

# Shards are hash-partitioned across tasks, so using several per task balances the load.
_SHARDS_PER_TASK = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and otherwise splits the
    skewed partitions of `df`. However, it skips the split if an operator before or after the join
    shares their partitioning, as an aggregation or `distinct` on the key would. Adding a hash of
    the key to the join keys prevents that. It also makes long keys with a common prefix, such as
    paths, cheap to sort.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if df_types[key] != lookup_types[key]]:
        raise TypeError(
            f"The keys {mismatched_keys} differ in type, so equal values would not hash alike."
        )
    key_hash = F.xxhash64(*keys)
    df = df.withColumn(_KEY_HASH, key_hash)
    lookup_df = lookup_df.withColumn(_KEY_HASH, key_hash)
    return df.join(lookup_df, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def mark_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether the row's key exists in `lookup_df`."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_keys, keys, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_shard: int = 100_000,
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys.

    AQE detects skew from input size, so it would assign one catalog's few thousand grants and
    tables, and the millions of rows they produce, to a single task. This join estimates the output
    size per key first. The larger side of each skewed key is then split into shards, and the
    smaller side is replicated to every shard. If no key is skewed, it falls back to `lookup_join`.

    Both inputs are read twice, so materialize any that are expensive to compute.
    """
    spark = left.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    skewed_keys = _find_skewed_keys(
        left, right, keys, pairs_per_shard, num_partitions
    ).toArrow()
    if not skewed_keys.num_rows:
        return lookup_join(left, right, keys)
    shard_counts = F.broadcast(spark.createDataFrame(skewed_keys))
    left = _with_shards(left, shard_counts, keys, is_split=F.col(_SPLIT_LEFT))
    right = _with_shards(right, shard_counts, keys, is_split=~F.col(_SPLIT_LEFT))
    keys = [*keys, _SHARD]
    return (
        left.repartition(num_partitions, *keys)
        .join(right.repartition(num_partitions, *keys), keys)
        .drop(_SHARD)
    )


def _find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_shard: int,
    num_partitions: int,
) -> DataFrame:
    """Return up to `num_partitions` of the most skewed keys, with their shard counts.

    Any remaining key produces less than one partition's share of the output.
    """
    is_left = F.col("is_left")
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("is_left"))
    )
    left_count = F.count_if(is_left)
    right_count = F.count_if(~is_left)
    # Unmatched rows produce no output, but they still have to be sorted.
    key_stats = tagged_keys.groupBy(*keys).agg(
        F.ceil((left_count + 1) / pairs_per_shard * (right_count + 1)).alias(_SHARDS),
        (left_count >= right_count).alias(_SPLIT_LEFT),
    )
    skewed_keys = (
        key_stats.where(F.col(_SHARDS) > 1)
        .orderBy(F.desc(_SHARDS))
        .limit(num_partitions)
    )
    return skewed_keys.withColumn(
        _SHARDS, F.least(_SHARDS, F.lit(_SHARDS_PER_TASK * num_partitions))
    )


def _with_shards(
    df: DataFrame, shard_counts: DataFrame, keys: Sequence[str], is_split: Column
) -> DataFrame:
    # Derive the shard from a hash of the row so that task retries are deterministic.
    num_shards = F.coalesce(_SHARDS, F.lit(1))
    row_shard = F.array(F.pmod(F.xxhash64(*df.columns), num_shards))
    shard_ids = F.when(is_split, row_shard).otherwise(
        F.sequence(F.lit(0), num_shards - 1)
    )
    joined = df.join(shard_counts, list(keys), "left")
    return joined.select(*df.columns, F.explode(shard_ids).alias(_SHARD))

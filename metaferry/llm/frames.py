"""DataFrame helpers shared by several operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.session import configured, get_shuffle_partitions
from metaferry.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and have Spark clean up its shuffle files immediately."""
    with configured(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash `keys` into one of `n_buckets` buckets, deterministically across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets).cast("long"))


def sanitise_utf8(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` rows uniformly by `id`. The result does not depend on partitioning."""
    # Filter first, since the limit sends the top rows of every partition to a single task.
    prefiltered = df.where(hash_bucket(max(df.count() // (2 * size), 1), "id") == 0)
    return prefiltered.orderBy(F.xxhash64("id"), "id").limit(size)


def join_sample_texts(
    docs: DataFrame, sample: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Inner join one document `text` to each `sample_by_id` row, repartitioning for parallelism."""
    texts = docs.select(id_col, sanitise_utf8(text_col)).toDF("id", "text")
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    joined = texts.join(F.broadcast(sample), "id").repartition(n_partitions, "id")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))

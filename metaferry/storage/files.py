"""Join a storage listing to a table listing.

Files are matched to tables by path alone. A table's data files are those in or below its location,
unless a path segment below the location starts with `_` or `.`. Locations may be shared or nested,
so a file can belong to several tables.

The storage listing is by far the larger side, so files are aggregated by folder before they are
joined to the tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaferry.conventions import STORED_TYPES, TABLE_KEY
from metaferry.functions import paths
from metaferry.functions.information import field, partition_column_names, partitioning
from metaferry.operators.containment import (
    ROOT,
    join_ancestor_roots,
    prefilter_by_roots,
    with_ancestor_roots,
)
from metaferry.operators.joins import fan_out_join, lookup_join
from metaferry.operators.keyed import deduplicate_tables
from metaferry.operators.ordered import with_running_aggregates
from metaferry.operators.quantiles import weighted_quantiles
from metaferry.session import get_shuffle_partitions, side_by_side
from metaferry.sources.workspace import materialize

# Files are counted per folder hash bucket, and the largest buckets' IDs are broadcast. Both limits
# are fixed so that neither step's memory usage grows with the listing.
_FOLDER_BUCKETS = 100_000
_MAX_CROWDED_BUCKETS = 10_000
_FILES_PER_SHUFFLE_GROUP = 1_000


def table_root() -> Column:
    """Return a listing entry's location, normalized for matching against folders."""
    return paths.strip_trailing_slashes(field("Location"))


def distinct_roots(tables_df: DataFrame) -> DataFrame:
    return tables_df.select(ROOT).dropna().distinct()


def aggregate_by_folder(files_df: DataFrame) -> DataFrame:
    """Return each folder's file count, total size and last modified time, excluding subfolders.

    Deduplication requires shuffling every file row once. Rows from the same folder are colocated so
    that their shared path compresses well. Skewed folders are read separately, distributed across
    all tasks and partially deduplicated before the shuffle.
    """
    bucketed_df = files_df.withColumn(
        "bucket", F.pmod(F.hash("folder"), F.lit(_FOLDER_BUCKETS))
    )
    skewed_buckets_df = F.broadcast(_find_skewed_buckets(bucketed_df))
    dedup_keys = ["folder", "bucket", "file_name", "size_bytes"]

    # Each task both sorts and aggregates, so use twice the usual number of partitions. AQE would
    # size partitions by compressed bytes and assign more rows to each task.
    non_skewed_df = (
        bucketed_df.join(skewed_buckets_df, "bucket", "left_anti")
        .repartition(2 * get_shuffle_partitions(files_df.sparkSession), "bucket")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(dedup_keys).orderBy("bucket")),
        )
    )
    skewed_df = (
        bucketed_df.join(skewed_buckets_df, "bucket", "left_semi")
        .groupBy(dedup_keys)
        .agg(F.max("modified_at").alias("modified_at"), F.lit(1).alias("copy"))
    )
    is_first = F.col("copy") == 1
    return (
        non_skewed_df.unionByName(skewed_df, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.count_if(is_first).alias("num_files"),
            F.sum(F.when(is_first, F.col("size_bytes"))).alias("size_in_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def with_sizes(tables_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the count, total size and last modified time of data files under each row's `root`."""
    tables_df = materialize(tables_df)
    sizes_df = (
        prefilter_by_roots(
            _with_data_roots(aggregate_by_folder(_exclude_hidden_files(files_df))),
            tables_df,
        )
        .groupBy(ROOT)
        .agg(
            F.sum("num_files").alias("num_files"),
            F.sum("size_in_bytes").alias("size_in_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )
    return lookup_join(tables_df, sizes_df, [ROOT], "left").fillna(
        0, ["num_files", "size_in_bytes"]
    )


def table_details(listing_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the format, location, partitioning and size of every managed or external table."""
    tables_df = deduplicate_tables(
        listing_df.where(field("Type").isin(STORED_TYPES)),
        provider=field("Provider"),
        location=field("Location"),
        partition_columns=partitioning(),
        root=table_root(),
    )
    return with_sizes(tables_df, files_df).drop(ROOT)


def partitions(listing_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """List each partitioned table's data folders, validated against its partition columns."""
    partition_columns = field("Partition Columns")
    partitioned_df = deduplicate_tables(
        listing_df.where(partition_columns.isNotNull()),
        root=table_root(),
        names=partition_column_names(partition_columns),
    )
    data_folders_df = _join_data_roots(
        aggregate_by_folder(_exclude_hidden_files(files_df)),
        distinct_roots(partitioned_df),
    )
    tables_df, folders_df = side_by_side(
        listing_df.sparkSession,
        lambda: materialize(partitioned_df),
        lambda: materialize(data_folders_df),
    )

    def extract_partition_value(segment: Column, name: Column) -> Column:
        prefix = F.concat(name, F.lit("="))
        return F.when(
            segment.startswith(prefix), F.substr(segment, F.length(prefix) + 1)
        )

    # zip_with pads the shorter array, so a missing, extra or misnamed path segment yields null.
    path = paths.path_relative_to("folder", ROOT)
    segments = F.when(path != "", F.split(path, "/")).otherwise(F.array())
    parsed_df = fan_out_join(tables_df, folders_df, [ROOT]).withColumns(
        {
            "partition_path": path,
            "escaped": F.zip_with(segments, "names", extract_partition_value),
        }
    )
    is_valid = F.forall("escaped", F.isnotnull)
    return parsed_df.select(
        *TABLE_KEY,
        "partition_path",
        is_valid.alias("is_valid"),
        F.when(is_valid, F.transform("escaped", paths.partition_value)).alias(
            "partition_values"
        ),
        "num_files",
        "size_in_bytes",
    )


def find_orphan_folders(listing_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return totals for folders outside every table location, including hidden files.

    Most folders are a table's location, partition or log folder and are matched by a single lookup.
    Only the unmatched folders are exploded into one row per ancestor.
    """
    roots_df = materialize(distinct_roots(listing_df.select(table_root().alias(ROOT))))
    totals_df = aggregate_by_folder(files_df).withColumn(
        ROOT, paths.table_folder("folder")
    )
    unmatched_df = materialize(
        lookup_join(totals_df, roots_df, [ROOT], "left_anti").drop(ROOT)
    )
    ancestor_matches_df = join_ancestor_roots(
        unmatched_df.select("folder"), "folder", roots_df
    )
    return unmatched_df.join(ancestor_matches_df, "folder", "left_anti")


def files_changed_since(
    listing_df: DataFrame, files_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    """Summarize the data files modified after each `(database_name, table_name, moment)` cutoff.

    Tables that share a location may have different cutoffs. Comparing every cutoff with every file
    would be quadratic, so cutoffs and files are unioned into one timeline per location, newest
    first, and a running sum computes the totals for all cutoffs at once.
    """
    tables_df = materialize(
        deduplicate_tables(listing_df, root=table_root())
        .dropna()
        .join(cutoffs_df, TABLE_KEY)
    )
    min_cutoffs_df = tables_df.groupBy(ROOT).agg(F.min("moment").alias("earliest"))
    is_after_cutoff = F.col("modified_at") > F.col("earliest")
    folders_df = files_df.groupBy("folder").agg(
        F.max("modified_at").alias("modified_at")
    )
    changed_folders_df = (
        _join_data_roots(folders_df, min_cutoffs_df)
        .where(is_after_cutoff)
        .drop("modified_at")
    )
    changed_files_df = (
        lookup_join(_exclude_hidden_files(files_df), changed_folders_df, ["folder"])
        .where(is_after_cutoff)
        .distinct()
        .select(ROOT, F.col("modified_at").alias("moment"), "size_bytes")
    )
    is_file = F.col("size_bytes").isNotNull()
    timeline_df = with_running_aggregates(
        tables_df.unionByName(changed_files_df, allowMissingColumns=True),
        [ROOT],
        [F.desc("moment"), is_file],
        sums={"new_files": is_file.cast("int"), "new_bytes": F.col("size_bytes")},
        maxima={"last_modified": F.when(is_file, F.col("moment"))},
    )
    changed_tables_df = timeline_df.where(~is_file & (F.col("new_files") > 0))
    return changed_tables_df.select(
        *TABLE_KEY, "moment", "new_files", "new_bytes", "last_modified"
    )


def size_quantiles(
    listing_df: DataFrame, files_df: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate data file size percentiles per provider, counting shared files once per table."""
    provider = F.coalesce(F.lower(field("Provider")), F.lit("unknown"))
    tables_df = deduplicate_tables(listing_df, root=table_root(), provider=provider)
    table_counts_df = tables_df.groupBy(ROOT, "provider").agg(
        F.count("*").alias("tables")
    )
    folders_df = _join_data_roots(files_df.select("folder").distinct(), table_counts_df)
    data_files_df = lookup_join(
        _exclude_hidden_files(files_df).drop("modified_at").distinct(),
        folders_df,
        ["folder"],
    )
    probabilities = {f"p{percent}_bytes": percent / 100 for percent in percents}
    quantiles_df = weighted_quantiles(
        data_files_df, ["provider"], "size_bytes", "tables", probabilities
    )
    return quantiles_df.withColumnRenamed("total_weight", "num_files")


def _find_skewed_buckets(files_df: DataFrame) -> DataFrame:
    """Return the largest skewed buckets, breaking ties by bucket ID for deterministic results."""
    skewed_df = (
        files_df.groupBy("bucket")
        .count()
        .where(F.col("count") > _FILES_PER_SHUFFLE_GROUP)
    )
    return (
        skewed_df.orderBy(F.desc("count"), "bucket")
        .limit(_MAX_CROWDED_BUCKETS)
        .select("bucket")
    )


def _exclude_hidden_files(files_df: DataFrame) -> DataFrame:
    return files_df.where(~paths.is_hidden(F.col("file_name")))


def _with_data_roots(df: DataFrame) -> DataFrame:
    """Emit one row per ancestor `root` of `folder` with no hidden path segment below that root."""
    return with_ancestor_roots(df, "folder", paths.last_hidden_segment_index("folder"))


def _join_data_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Join each row to the roots in `roots_df` for which its `folder` is a data folder."""
    return lookup_join(_with_data_roots(df), roots_df, [ROOT])

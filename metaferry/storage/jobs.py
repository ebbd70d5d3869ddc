"""Storage reporting jobs over a folder of metastore exports. No job touches table data files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metaferry.sources.exports import Exports
from metaferry.storage import files, locations


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partition folders of each table with their sizes, and flag the malformed ones."""
    exports = Exports(spark, data_dir)
    return files.partitions(exports["source_tables"], exports["storage_files"])


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders outside every table location, which a migration would skip."""
    exports = Exports(spark, data_dir)
    return files.find_orphan_folders(exports["source_tables"], exports["storage_files"])


def approx_file_size_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of file size per provider, since many small files make copies slow."""
    exports = Exports(spark, data_dir)
    return files.size_quantiles(
        exports["source_tables"], exports["storage_files"], percents
    )


def folder_location_plan(
    spark: SparkSession, data_dir: str, *, levels_up: int = 1
) -> DataFrame:
    """Propose external locations for ancestor folders, and flag name collisions and nesting."""
    return locations.plan_locations_by_folder(
        Exports(spark, data_dir)["source_tables"], levels_up
    )


def overlapping_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tables that cannot be registered or dropped independently due to location overlap."""
    return locations.find_overlaps(Exports(spark, data_dir)["source_tables"])


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the external location that covers each table's folder, if any."""
    exports = Exports(spark, data_dir)
    return locations.compute_coverage(exports["source_tables"], exports["securables"])


def drop_cascade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, bytes and external tables that dropping each source schema would destroy."""
    exports = Exports(spark, data_dir)
    return locations.compute_drop_impact(
        exports["source_tables"], exports["storage_files"]
    )

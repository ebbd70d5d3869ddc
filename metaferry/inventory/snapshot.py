"""Build, log and optionally save the three inventory snapshots that a migration starts from.

Snapshots are saved only if `save_location` is given: the target schema, optionally qualified with
its catalog. Each save overwrites the previous snapshot.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metaferry.functions.names import literal, quote
from metaferry.inventory.listing import (
    filter_by_allow_list,
    get_catalog_schemas,
    with_metadata_fields,
)
from metaferry.sources.workspace import resolve_output_folder
from metaferry.storage.files import table_details

log = logging.getLogger(__name__)

DEFAULT_SAVE_LOCATION = "migration_inventory"


def prepare_save_location(
    spark: SparkSession, save_location: str, output_dir: str | None
) -> str:
    """Create the schema in a new output subfolder if it does not exist, and return its name."""
    location = literal(
        f"{resolve_output_folder(spark, output_dir)}/inventory-{uuid.uuid4().hex}"
    )
    schema = quote(*save_location.split("."))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
    return save_location


def snapshot_schemas(
    schema_listing: DataFrame,
    catalog: str,
    allow_list: Sequence[str] = (),
    save_location: str | None = None,
) -> DataFrame:
    """Return the allow-listed schemas in `catalog`, optionally saved as `database_metadata`."""
    schemas = get_catalog_schemas(schema_listing, catalog)
    log.info("%s has %d schemas before the allow-list", catalog, schemas.count())
    return _save_snapshot(
        filter_by_allow_list(schemas, allow_list), "database_metadata", save_location
    )


def snapshot_tables(listing: DataFrame, save_location: str | None = None) -> DataFrame:
    """Return every listing entry with its metadata fields, optionally saved as `table_metadata`."""
    return _save_snapshot(
        with_metadata_fields(listing), "table_metadata", save_location
    )


def snapshot_table_details(
    listing: DataFrame, files: DataFrame, save_location: str | None = None
) -> DataFrame:
    """The size of every managed or external table; saved as `table_detail_metadata`."""
    return _save_snapshot(
        table_details(listing, files), "table_detail_metadata", save_location
    )


def _save_snapshot(df: DataFrame, name: str, save_location: str | None) -> DataFrame:
    if save_location:
        table = quote(*save_location.split("."), name)
        df.write.mode("overwrite").saveAsTable(table)
        df = df.sparkSession.table(table)
    log.info("%s has %d rows", name, df.count())
    return df

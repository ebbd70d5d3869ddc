"""Shared setup for commands between two live catalogs: catalog listings and the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.inventory import snapshot
from metaferry.inventory.listing import filter_by_allow_list
from metaferry.migration.journal import MigrationRun
from metaferry.migration.options import RunOptions
from metaferry.migration.scan import CatalogScan
from metaferry.migration.steps import MigrationSteps
from metaferry.session import side_by_side
from metaferry.sources.catalog import Catalog
from metaferry.sources.workspace import materialize, resolve_output_folder
from metaferry.views import rewrite


class CatalogPair:
    """Source and destination catalogs, each scanned at most once per command.

    If they share a Spark catalog, each scan excludes the other's schemas. The source scan also
    excludes the `save_location` schema, so a run never migrates the output of an earlier run.
    """

    def __init__(
        self,
        source: Catalog,
        destination: Catalog,
        options: RunOptions,
        save_location: str = snapshot.DEFAULT_SAVE_LOCATION,
    ):
        if source.schema_id("").lower() == destination.schema_id("").lower():
            raise ValueError("Source and destination are the same.")
        self._spark = source.spark
        self._source = source
        self._destination = destination
        self._options = options
        self._save_location = save_location
        self._folder = resolve_output_folder(self._spark, options.output_dir)
        self._source_scan = CatalogScan.under(source, self._folder, options.workers)
        self._target_scan = CatalogScan.under(
            destination, self._folder, options.workers
        )

        inventory_schema = save_location.lower().removeprefix(f"{source.name.lower()}.")
        full_name = F.lower(F.concat(F.lit(source.schema_prefix), "database_name"))
        self._schemas = self._source_scan.schemas(apart_from=destination).where(
            full_name != inventory_schema
        )

    def source_listing(self) -> DataFrame:
        return self._listing(self._source_scan, self._schemas)

    def both_listings(self) -> list[DataFrame]:
        """Return the source and destination listings."""

        def scan_target() -> DataFrame:
            schemas = self._target_scan.schemas(apart_from=self._source)
            return self._listing(self._target_scan, schemas)

        return side_by_side(self._spark, self.source_listing, scan_target)

    def take_stock(self, listing: DataFrame, save: bool) -> DataFrame:
        """Report the source inventories. With `save`, also list files and persist the inventories.

        Returns the tables whose files could not be listed, each with its error.
        """
        file_scan = CatalogScan.under(self._source, self._folder, self._options.workers)
        location = self._save_location if save else None
        label = self._source.label
        allow_list = self._options.allow_list
        if save:
            snapshot.prepare_save_location(self._spark, location, self._folder)

        def save_details() -> None:
            snapshot.snapshot_table_details(listing, file_scan.files(listing), location)

        side_by_side(
            self._spark,
            lambda: snapshot.snapshot_schemas(
                self._schemas, label, allow_list, location
            ),
            lambda: snapshot.snapshot_tables(listing, location),
            *([save_details] if save else []),
        )
        return file_scan.failures()

    def view_plan(self, listing: DataFrame) -> DataFrame:
        """Return the listed views, rewritten for the destination, with their creation order."""
        source_scope = rewrite.CatalogScope(
            self._source.name, self._source.schema_prefix
        )
        target_scope = rewrite.CatalogScope(
            self._destination.name, self._destination.schema_prefix
        )
        views = rewrite.resolve_view_definitions(
            listing, self._source_scan.views(listing), source_scope
        )
        rewritten = rewrite.rewrite_views(views, source_scope, target_scope)
        return materialize(rewrite.compute_creation_order(rewritten, listing))

    def schemas_with(self, tables: DataFrame) -> DataFrame:
        """Return the source schemas that contain any of `tables`, with their descriptions."""
        return self._schemas.join(
            tables.select("database_name").distinct(), "database_name"
        )

    def start(self) -> MigrationSteps:
        """Start the run and record any scan failures as failed outcomes."""
        run = MigrationRun(
            self._spark, self._folder, self._options.workers, self._options.resume
        )
        run.record_failures("scan_source", self._source_scan.failures())
        run.record_failures("scan_destination", self._target_scan.failures())
        return MigrationSteps(run, self._destination)

    def _listing(self, scan: CatalogScan, schemas: DataFrame) -> DataFrame:
        return scan.tables(
            filter_by_allow_list(schemas, self._options.allow_list),
            self._options.pattern,
        )

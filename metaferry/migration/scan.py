"""Export a live catalog's metadata as the listings that all other jobs read."""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import batched
from typing import Self

from pyspark.sql import DataFrame

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import field
from metaferry.inventory.listing import get_catalog_schemas
from metaferry.migration.attempts import DEFAULT_WORKERS, Attempt, run_concurrently
from metaferry.sources.catalog import Catalog
from metaferry.sources.exports import Exports
from metaferry.sources.file_listing import list_files
from metaferry.sources.filesystem import StoragePath

log = logging.getLogger(__name__)

# Batch sizes that limit how much catalog metadata is held in memory.
SCHEMAS_PER_WRITE = 10_000
TABLES_PER_PAGE = 200
PAGES_PER_WRITE = 64
VIEWS_PER_WRITE = 1000
FOLDERS_PER_WRITE = 100_000

# Cap the page count, because the catalog scans every table name in the schema for each page.
PAGES_PER_SCHEMA = 64


class CatalogScan:
    """Exports the listings of `catalog` to a new `folder` and reads each back from storage.

    Listing failures are logged and recorded in the `scan_failures` export without aborting the scan.
    """

    def __init__(self, catalog: Catalog, folder: str, workers: int = DEFAULT_WORKERS):
        self._catalog = catalog
        self._spark = catalog.spark
        self._exports = Exports(catalog.spark, folder)
        self._workers = workers

    @classmethod
    def under(
        cls, catalog: Catalog, folder: str, workers: int = DEFAULT_WORKERS
    ) -> Self:
        """Create a scan in a timestamped subfolder of `folder`, preserving earlier scans."""
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        return cls(catalog, f"{folder}/scans/{name}", workers)

    def failures(self) -> DataFrame:
        """Return `(database_name, table_name, error)` for each listing failure so far."""
        return self._exports.read_or_empty("scan_failures")

    def schemas(self, apart_from: Catalog | None = None) -> DataFrame:
        """Append the catalog's schemas to the shared `schema_listing` export and return them.

        If source and destination share a Spark catalog, pass the other as `apart_from` to exclude it.
        """
        names = self._catalog.schema_names()
        if apart_from:
            names = [
                name for name in names if not self._catalog.leaves_to(apart_from, name)
            ]

        def describe_schema(schema: str, _: None) -> tuple:
            metadata = self._catalog.schema_facts(schema)
            return (
                schema,
                self._catalog.label,
                metadata.get("Comment"),
                metadata.get("Location"),
            )

        rows = self._results(describe_schema, ((name, None) for name in names))
        for batch in batched(rows, SCHEMAS_PER_WRITE):
            self._exports.append("schema_listing", batch)
        return get_catalog_schemas(
            self._exports.read_or_empty("schema_listing"), self._catalog.label
        )

    def tables(
        self, schemas: DataFrame, pattern: str = "*", name: str = "source_tables"
    ) -> DataFrame:
        """Export the raw listing of permanent tables and views in `schemas` that match `pattern`."""

        def paginate_tables(schema: str, _: None) -> list[tuple[str, Sequence[str]]]:
            tables = self._catalog.table_names(schema, pattern)
            page_size = max(TABLES_PER_PAGE, -(-len(tables) // PAGES_PER_SCHEMA))
            return [(schema, page) for page in batched(tables, page_size)]

        schema_keys = ((row.database_name, None) for row in schemas.toLocalIterator())
        pages = (
            page
            for pages in self._results(paginate_tables, schema_keys)
            for page in pages
        )
        batches = batched(self._described(pages), PAGES_PER_WRITE)
        parts = (
            reduce(DataFrame.union, batch).coalesce(len(batch)) for batch in batches
        )
        return self._store(name, parts)

    def views(self, listing: DataFrame) -> DataFrame:
        """Export the full SQL text and columns of each listed view to `view_definitions`."""

        def get_definition(schema: str, view: str) -> tuple:
            return schema, view, None, *self._catalog.view(schema, view)

        view_keys = (
            listing.where(field("Type") == "VIEW").select(*TABLE_KEY).toLocalIterator()
        )
        numbered = (
            (n, *view)
            for n, view in enumerate(self._results(get_definition, view_keys))
        )
        return self._store("view_definitions", batched(numbered, VIEWS_PER_WRITE))

    def files(self, listing: DataFrame) -> DataFrame:
        """List the tables' files in the `storage_files` export, including custom partition locations."""

        def get_table_folders(
            schema: str, table: str, location: str, is_partitioned: bool
        ) -> list[str]:
            if not StoragePath(self._spark, location).exists():
                raise FileNotFoundError(location)
            partitions = (
                is_partitioned and self._catalog.partitions(schema, table)
            ) or {}
            prefix = f"{location.rstrip('/')}/"
            return [
                location,
                *(path for path in partitions.values() if not path.startswith(prefix)),
            ]

        is_partitioned = field("Partition Columns").isNotNull()
        locations = listing.select(
            *TABLE_KEY, field("Location").alias("location"), is_partitioned
        )
        folder_lists = self._results(
            get_table_folders, locations.dropna(subset="location").toLocalIterator()
        )
        rows = ((folder,) for folders in folder_lists for folder in folders)
        roots = self._store("table_folders", batched(rows, FOLDERS_PER_WRITE))
        return self._store("storage_files", [list_files(roots).drop("root")])

    def _described(
        self, pages: Iterable[tuple[str, Sequence[str]]]
    ) -> Iterator[DataFrame]:
        """Yield page listings. One unreadable table fails its page, which is then retried per table."""
        for attempts in self._attempts(self._catalog.listing, pages):
            for attempt in attempts:
                if attempt.error:
                    schema, tables = attempt.item
                    yield from self._results(
                        lambda schema, table: self._catalog.listing(schema, [table]),
                        [(schema, table) for table in tables],
                    )
                else:
                    yield attempt.value

    def _results(self, action: Callable, items: Iterable[tuple]) -> Iterator:
        """Yield successful results and record failures. Items start with a schema and table name."""
        for attempts in self._attempts(action, items):
            failures = [
                (*attempt.item[:2], attempt.error)
                for attempt in attempts
                if attempt.error
            ]
            for *names, error in failures:
                log.warning(
                    "Could not scan %s: %s", ".".join(filter(None, names)), error
                )
            if failures:
                self._exports.append("scan_failures", failures)
            yield from (attempt.value for attempt in attempts if not attempt.error)

    def _attempts(
        self, action: Callable, items: Iterable[tuple]
    ) -> Iterator[list[Attempt]]:
        return run_concurrently(
            self._spark, items, lambda item: action(*item), self._workers
        )

    def _store(
        self, name: str, parts: Iterable[DataFrame | Sequence[tuple]]
    ) -> DataFrame:
        self._exports.create(name)
        for part in parts:
            self._exports.append(name, part)
        return self._exports[name]

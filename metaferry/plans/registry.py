"""Create missing external locations, schemas and external tables, and sync table definitions.

Destination state is persisted in one registry per object type. Each step evaluates all its objects
with a single join and records an outcome for each. An object that cannot be created is marked
FAILED and does not block the others. Only a sync modifies existing objects.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions import information as info
from metaferry.functions.outcomes import COMPLETE
from metaferry.functions.text import first_matching_label, is_blank, concat_parts
from metaferry.inventory.listing import filter_by_allow_list, get_catalog_schemas
from metaferry.operators.joins import lookup_join, mark_matches
from metaferry.operators.keyed import deduplicate_tables
from metaferry.plans.sync import filter_write_actions, build_sync_plan, apply_sync_plan
from metaferry.session import side_by_side
from metaferry.sources.stored import StoredTable
from metaferry.sources.workspace import materialize


def registered_locations(securables: DataFrame) -> DataFrame:
    """Return `(location_name, url)` for each external location in the metastore."""
    locations = securables.where(F.col("securable_type") == "EXTERNAL LOCATION")
    return locations.selectExpr("full_name AS location_name", "storage_url AS url")


def location_outcomes(schemas: DataFrame, locations: DataFrame) -> DataFrame:
    """Determine the outcome of creating an external location from each schema's name and path."""
    candidates = schemas.selectExpr(
        "database_name", "location_uri AS database_location"
    )
    flagged = _flag_name_conflicts(candidates, locations.select("location_name"))
    missing_path = ~F.col("is_taken") & is_blank("database_location")
    return _with_outcome(
        flagged, {"The schema has no folder to point at.": missing_path}
    )


def schema_outcomes(
    listing: DataFrame, existing_schemas: DataFrame, catalog: str
) -> DataFrame:
    """Determine the outcome of creating each schema from a table listing in `catalog`."""
    candidates = listing.select(
        F.lit(catalog).alias("catalog_name"), "database_name"
    ).distinct()
    flagged = _flag_name_conflicts(candidates, existing_schemas.select("database_name"))
    return _with_outcome(flagged, {"A schema needs a name.": is_blank("database_name")})


def table_outcomes(source: DataFrame, target: DataFrame, catalog: str) -> DataFrame:
    """Build the external table entry and registration outcome for each source table."""
    provider = info.normalised_provider()
    location = info.loose_field("Location")
    fields = {
        "Catalog": F.lit(catalog),
        "Database": F.col("database_name"),
        "Table": F.col("table_name"),
        "Type": F.lit("EXTERNAL"),
        "Provider": provider,
        "Location": location,
        "Partition Columns": info.field("Partition Columns"),
    }
    lines = [concat_parts(f"{label}: ", value) for label, value in fields.items()]
    candidates = deduplicate_tables(
        source,
        provider=provider,
        table_type=fields["Type"],
        location=location,
        information=F.concat_ws("\n", *lines, info.schema_section()),
    )
    failures = {
        "The table belongs to no schema.": is_blank("database_name"),
        "The table has no provider.": is_blank("provider"),
        "The table has no location.": is_blank("location"),
    }
    return _with_outcome(
        mark_matches(candidates, target, TABLE_KEY, "is_taken"), failures
    )


class Registry:
    """Persistent store for destination objects and the outcomes of the steps that create them.

    Each registry is seeded from the export on its first run, and later runs use the stored state.
    Objects are written before their outcomes, so an outcome never reports an unfinished write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.locations = StoredTable(spark, f"{folder}/external_locations")
        self.schemas = StoredTable(spark, f"{folder}/destination_schemas")
        self.tables = StoredTable(spark, f"{folder}/destination_tables")

    def outcomes(self, step_name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/outcomes/{step_name}")

    def current_tables(self, target: DataFrame) -> DataFrame:
        return self.tables.read_or_start(target.dropDuplicates(TABLE_KEY))

    def create_locations(self, schemas: DataFrame, securables: DataFrame) -> DataFrame:
        existing = self.locations.read_or_start(registered_locations(securables))
        outcomes = materialize(location_outcomes(schemas, existing))
        created = _filter_created(outcomes).select("database_name", "database_location")
        self.locations.append(created.toDF(*existing.columns))
        return self.outcomes("create_location").append(outcomes)

    def create_schemas(
        self, source: DataFrame, schema_listing: DataFrame, catalog: str
    ) -> DataFrame:
        existing = self.schemas.read_or_start(
            get_catalog_schemas(schema_listing, catalog)
        )
        outcomes = materialize(schema_outcomes(source, existing, catalog))
        self.schemas.append(_filter_created(outcomes).to(existing.schema))
        return self.outcomes("create_schema").append(outcomes)

    def register_tables(
        self, source: DataFrame, target: DataFrame, catalog: str
    ) -> DataFrame:
        existing = self.current_tables(target)
        outcomes = materialize(table_outcomes(source, existing, catalog))
        created = _filter_created(outcomes).withColumn("is_temporary", F.lit(False))
        self.tables.append(created.select(*existing.columns))
        return self.outcomes("register_table").append(outcomes.drop("information"))

    def sync_tables(
        self,
        source: DataFrame,
        target: DataFrame,
        allow_list: Sequence[str] = (),
        schemas: DataFrame | None = None,
        dry_run: bool = True,
    ) -> DataFrame:
        """Build and return the sync plan, applying it unless `dry_run` is set.

        The plan is filtered by `allow_list` and, if provided, by `schemas`.
        """
        current = self.tables.read() if self.tables.exists() else target
        plan = build_sync_plan(
            filter_by_allow_list(source, allow_list),
            filter_by_allow_list(current, allow_list),
        )
        if schemas is not None:
            plan = lookup_join(
                plan, schemas.select("database_name"), ["database_name"], "left_semi"
            )
        if dry_run:
            return plan
        plan, existing = side_by_side(
            self._spark, lambda: materialize(plan), lambda: self.current_tables(target)
        )
        if not filter_write_actions(plan).isEmpty():
            self.tables.replace(apply_sync_plan(source, existing, plan))
        self.outcomes("sync_table").append(
            plan.where(F.col("sync_action") != "DEST_ONLY")
        )
        return plan


def _flag_name_conflicts(candidates: DataFrame, existing_names: DataFrame) -> DataFrame:
    """Add `is_taken`, true when `database_name` matches an existing name case-insensitively."""
    lowercased = candidates.withColumn("folded_name", F.lower("database_name"))
    existing = existing_names.toDF("name").select(F.lower("name").alias("folded_name"))
    return mark_matches(lowercased, existing, ["folded_name"], "is_taken").drop(
        "folded_name"
    )


def _with_outcome(candidates: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """Replace `is_taken` with `status` and `error`. `failures` maps messages to conditions."""
    error = first_matching_label(failures)
    status = F.when(error.isNotNull(), "FAILED").when(F.col("is_taken"), "EXISTS")
    outcome = {
        "status": status.otherwise("CREATED"),
        "error": F.coalesce(error, F.lit(COMPLETE)),
    }
    return candidates.withColumns(outcome).drop("is_taken")


def _filter_created(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status") == "CREATED")

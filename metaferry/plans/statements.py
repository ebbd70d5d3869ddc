"""Generate migration SQL statements to review and run on the destination platform."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import field, normalised_provider
from metaferry.functions.names import (
    quote,
    quote_if_needed,
    quote_identifier,
    quote_literal,
)
from metaferry.functions.text import first_matching_label, concat_parts
from metaferry.operators.joins import mark_matches
from metaferry.operators.keyed import deduplicate_tables
from metaferry.sources.stored import StoredTable


def schema_statements(listing: DataFrame, destination: str) -> DataFrame:
    """Generate a CREATE DATABASE statement for each schema with permanent tables or views."""
    schemas = listing.where(~F.col("is_temporary")).select("database_name").distinct()
    sql = concat_parts(
        "CREATE DATABASE IF NOT EXISTS ", _qualified_name(destination, "database_name")
    )
    return schemas.select(
        F.lit("create_schema").alias("step_name"),
        "database_name",
        F.lit("").alias("table_name"),
        sql.alias("statement_text"),
    )


def table_statements(listing: DataFrame, source: str, destination: str) -> DataFrame:
    """Generate statements to deep clone managed tables and register external tables."""
    tables = deduplicate_tables(
        listing.where(~F.col("is_temporary")),
        table_type=field("Type"),
        provider=normalised_provider(field),
        location=field("Location"),
    )
    source_name = _qualified_name(source, *TABLE_KEY)
    target_name = _qualified_name(destination, *TABLE_KEY)
    clone_sql = concat_parts(
        "CREATE OR REPLACE TABLE ", target_name, " DEEP CLONE ", source_name
    )
    storage_sql = concat_parts(
        " USING ", quote_identifier("provider"), " LOCATION ", quote_literal("location")
    )
    register_sql = concat_parts(
        "CREATE EXTERNAL TABLE IF NOT EXISTS ", target_name, storage_sql
    )

    is_managed = F.col("table_type") == "MANAGED"
    is_external = F.col("table_type") == "EXTERNAL"
    has_files = F.col("provider").isNotNull() & F.col("location").isNotNull()
    return tables.where(is_managed | (is_external & has_files)).select(
        F.when(is_managed, "clone_managed")
        .otherwise("register_table")
        .alias("step_name"),
        *TABLE_KEY,
        F.when(is_managed, clone_sql).otherwise(register_sql).alias("statement_text"),
    )


def sync_statements(
    names: DataFrame, source: str, destination: str, dry_run: bool
) -> DataFrame:
    """Generate a SYNC statement per schema, or per table if `names` has a `table_name` column."""
    by_table = "table_name" in names.columns
    name_columns = TABLE_KEY if by_table else ["database_name"]
    sql = concat_parts(
        "SYNC TABLE " if by_table else "SYNC DATABASE ",
        _qualified_name(destination, *name_columns),
        " FROM ",
        _qualified_name(source, *name_columns),
        " DRY RUN" if dry_run else "",
    )
    distinct_names = names.select(*name_columns).distinct()
    return distinct_names.select(
        F.lit("sync_table" if by_table else "sync_schema").alias("step_name"),
        "database_name",
        (F.col("table_name") if by_table else F.lit("")).alias("table_name"),
        F.lit(dry_run).alias("dry_run"),
        sql.alias("statement_text"),
    )


def path_clone_statements(listing: DataFrame, destination: str) -> DataFrame:
    """Generate a path-based DEEP CLONE statement per table, or a `reason` if it is ineligible."""
    tables = deduplicate_tables(
        listing,
        "is_temporary",
        table_type=field("Type"),
        provider=normalised_provider(field),
        location=field("Location"),
    )
    skip_reason = first_matching_label(
        {
            "TEMPORARY": F.col("is_temporary"),
            "VIEW": F.col("table_type") == "VIEW",
            "NO_PROVIDER": F.col("provider").isNull(),
            "NO_LOCATION": F.col("location").isNull(),
        }
    )
    target_name = _qualified_name(destination, *TABLE_KEY)
    source_path = quote_identifier("provider", "location")
    clone_sql = concat_parts(
        "CREATE OR REPLACE TABLE ", target_name, " DEEP CLONE ", source_path
    )
    sql = F.when(skip_reason.isNull(), clone_sql)
    return tables.select(
        *TABLE_KEY, sql.alias("statement_text"), skip_reason.alias("reason")
    )


def schema_owner_statements(
    listing: DataFrame, existing: DataFrame, destination: str, owner: str | None
) -> DataFrame:
    """Generate an OWNER TO statement for each schema with permanent tables, if `owner` is set."""
    schemas = (
        listing.where(~F.col("is_temporary") & bool(owner))
        .select("database_name")
        .distinct()
    )
    lowercased = [
        df.withColumn("folded", F.lower("database_name")) for df in (schemas, existing)
    ]
    name = _qualified_name(destination, "database_name")
    sql = concat_parts("ALTER SCHEMA ", name, f" OWNER TO {quote(owner or '')}")
    flagged = mark_matches(*lowercased, ["folded"], "already_exists")
    return flagged.select(
        "database_name", "already_exists", sql.alias("statement_text")
    )


def location_statements(
    outcomes: DataFrame, credential: str, owner: str | None
) -> DataFrame:
    """Generate DDL for each created external location, with `ordinal` as the execution order."""
    name = quote_identifier("database_name")
    url = quote_literal("database_location")
    credential_sql = f" WITH (STORAGE CREDENTIAL {quote(credential)})"
    statements = [
        concat_parts(
            "CREATE EXTERNAL LOCATION IF NOT EXISTS ",
            name,
            " URL ",
            url,
            credential_sql,
        )
    ]
    if owner:
        statements.append(
            concat_parts("ALTER EXTERNAL LOCATION ", name, f" OWNER TO {quote(owner)}")
        )
    created = outcomes.where(F.col("status") == "CREATED")
    exploded = created.select(
        "database_name", F.posexplode(F.array(*statements)).alias("index", "text")
    )
    return exploded.selectExpr(
        "database_name", "index + 1 AS ordinal", "text AS statement_text"
    )


def grant_statements(denied_readers: DataFrame) -> DataFrame:
    """Generate a GRANT for each privilege a reader lacks, at the narrowest effective scope."""
    name_parts = F.transform(
        F.split("full_name", r"\.", 3), lambda part: quote_identifier(part)
    )

    def grant_if_missing(
        flag_column: str, privilege: str, object_type: str, depth: int
    ) -> Column:
        name = F.array_join(F.slice(name_parts, 1, depth), ".")
        sql = concat_parts(
            f"GRANT {privilege} ON {object_type} ",
            name,
            " TO ",
            quote_identifier("principal_name"),
        )
        grant = F.struct(
            F.lit(privilege).alias("privilege"), sql.alias("statement_text")
        )
        return F.when(~F.col(flag_column), grant)

    grants = F.array(
        grant_if_missing("has_use_catalog", "USE CATALOG", "CATALOG", depth=1),
        grant_if_missing("has_use_schema", "USE SCHEMA", "SCHEMA", depth=2),
        grant_if_missing("has_select", "SELECT", "TABLE", depth=3),
    )
    return (
        denied_readers.select(
            "principal_name", "read_count", F.inline(F.array_compact(grants))
        )
        .groupBy("principal_name", "privilege", "statement_text")
        .agg(F.sum("read_count").alias("read_count"))
    )


def write_script(statements: DataFrame, folder: str) -> None:
    """Write `statement_text` to text files, terminating each statement with a semicolon."""
    script = statements.select(
        concat_parts(F.col("statement_text"), ";").alias("value")
    )
    StoredTable(statements.sparkSession, folder, file_format="text").replace(script)


def _qualified_name(catalog: str, *name_columns: str) -> Column:
    return concat_parts(f"{quote_if_needed(catalog)}.", quote_identifier(*name_columns))

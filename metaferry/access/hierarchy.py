"""Grant inheritance through the catalog, schema and table hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.access.grants import GRANT_KEY, get_active_grants
from metaferry.operators.joins import fan_out_join, lookup_join, mark_matches
from metaferry.sources.workspace import materialize

SCOPE = "scope_id"

# The IDs of a securable and of its parent schema and catalog, if any.
HIERARCHY_COLUMNS = ("securable_id", "schema_id", "catalog_id")


def get_tables_and_views(securables: DataFrame) -> DataFrame:
    """Return the `HIERARCHY_COLUMNS` and `full_name` of every table and view."""
    tables_and_views = securables.where(F.col("securable_type").isin("TABLE", "VIEW"))
    return tables_and_views.select(*HIERARCHY_COLUMNS, "full_name")


def explode_scopes(
    df: DataFrame, levels: Sequence[str] = HIERARCHY_COLUMNS
) -> DataFrame:
    """Explode the ID columns in `levels` into one row per `scope_id` that a grant could be on.

    A row whose IDs are all null is kept with a null `scope_id`, which matches no grant.
    """
    scopes = F.explode(F.array_distinct(F.array(*levels)))
    should_keep = F.col(SCOPE).isNotNull() | F.coalesce(*levels).isNull()
    return df.withColumn(SCOPE, scopes).where(should_keep)


def key_by_scope(grants: DataFrame) -> DataFrame:
    """Rename `securable_id` to `scope_id`, the join key that `explode_scopes` adds."""
    return grants.withColumnRenamed("securable_id", SCOPE)


def count_objects_by_namespace(securables: DataFrame) -> DataFrame:
    """Count the objects of each type in every catalog and schema."""
    keys = ["securable_id", "securable_type"]
    securable_type = F.col("securable_type")
    parents = F.create_map(F.lit("SCHEMA"), "schema_id", F.lit("CATALOG"), "catalog_id")
    descendants = securables.select(
        securable_type.alias("kind"),
        F.explode(parents).alias("securable_type", "securable_id"),
    )
    counts = [
        F.count_if(F.col("kind") == type_name).alias(f"{type_name.lower()}_count")
        for type_name in ("SCHEMA", "TABLE", "VIEW", "FUNCTION")
    ]
    namespaces = securables.where(securable_type.isin("CATALOG", "SCHEMA")).select(
        *keys, "full_name"
    )
    return namespaces.join(
        descendants.groupBy(*keys).agg(*counts), keys, "left"
    ).fillna(0)


def resolve_table_grants(
    grant_log: DataFrame, securables: DataFrame, privileges: Sequence[str]
) -> DataFrame:
    """Resolve grants of `privileges` to each table and view, flagging the levels they come from."""
    grants = materialize(key_by_scope(get_active_grants(grant_log, privileges)))
    table_grants = fan_out_join(
        explode_scopes(get_tables_and_views(securables)), grants, [SCOPE]
    )
    origin_flags = [
        F.bool_or(F.col(SCOPE).eqNullSafe(F.col(level))).alias(name)
        for name, level in zip(
            ["is_direct", "via_schema", "via_catalog"], HIERARCHY_COLUMNS
        )
    ]
    return table_grants.groupBy(*GRANT_KEY, "full_name").agg(*origin_flags)


def count_grantees_per_schema(
    grant_log: DataFrame, securables: DataFrame, privileges: Sequence[str]
) -> DataFrame:
    """Count the direct, inherited and total grantees of each privilege on each schema.

    Catalog grants are aggregated once per catalog instead of being expanded per schema. The total
    is the catalog's grantees plus those who hold the privilege only on the schema.
    """
    grants = get_active_grants(grant_log, privileges)
    catalog_grants = grants.withColumnRenamed("securable_id", "catalog_id")
    schemas = securables.where(F.col("securable_type") == "SCHEMA")
    schema_grants = lookup_join(
        grants, schemas.select("securable_id", "catalog_id"), ["securable_id"]
    )
    direct_counts = (
        mark_matches(
            schema_grants, catalog_grants, catalog_grants.columns, "is_inherited"
        )
        .groupBy("securable_id", "privilege")
        .agg(
            F.count("*").alias("direct"),
            F.count_if(~F.col("is_inherited")).alias("direct_only"),
        )
    )
    inherited_counts = catalog_grants.groupBy("catalog_id", "privilege").agg(
        F.count("*").alias("inherited")
    )

    schema_privileges = schemas.withColumn(
        "privilege", F.explode(F.lit(list(privileges)))
    )
    grantee_counts = (
        lookup_join(
            schema_privileges, inherited_counts, ["catalog_id", "privilege"], "left"
        )
        .join(direct_counts, ["securable_id", "privilege"], "left")
        .fillna(0, ["direct", "direct_only", "inherited"])
    )
    return grantee_counts.selectExpr(
        "securable_id",
        "privilege",
        "full_name",
        "direct AS direct_grantees",
        "inherited AS inherited_grantees",
        "inherited + direct_only AS all_grantees",
    )


def find_redundant_grants(grant_log: DataFrame, securables: DataFrame) -> DataFrame:
    """Find active grants that the grantee also holds on the parent schema or catalog."""
    grants = get_active_grants(grant_log)
    ancestor_scopes = explode_scopes(
        lookup_join(grants, securables, ["securable_id"]), ["schema_id", "catalog_id"]
    )
    redundant = lookup_join(
        ancestor_scopes,
        key_by_scope(grants),
        [SCOPE, "grantee", "privilege"],
        "left_semi",
    )
    highest_scope = F.max_by(SCOPE, F.col(SCOPE).eqNullSafe(F.col("catalog_id")))
    return redundant.groupBy(*GRANT_KEY, "full_name").agg(
        highest_scope.alias("covered_by")
    )

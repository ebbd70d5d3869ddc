"""Parse grants and created objects from raw SQL session history. No statement is executed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.access.grants import explode_privileges
from metaferry.conventions import DEFAULT_CATALOG, DEFAULT_SCHEMA
from metaferry.operators.keyed import latest_per_key
from metaferry.operators.ordered import with_running_aggregates

# Patterns for the supported statements, matched against the output of `_normalise_statement_text`.
_USE_CATALOG = r"\Ause catalog [^ ]+\z"
_USE_SCHEMA = r"\Ause (?:schema )?[^ ]+\z"
_GRANT = r"(?s)\Agrant (.+) on (catalog|schema|table) ([^ ]+) to (.+)\z"
_REVOKE = r"(?s)\Arevoke (.+) on (catalog|schema|table) ([^ ]+) from (.+)\z"
_CREATE = r"\Acreate (catalog|schema|table) (?:if not exists )?([^ (]+)"


def parse_active_grants(statements: DataFrame) -> DataFrame:
    """Return the privileges whose latest statement across all sessions is a GRANT."""
    text = F.col("text")
    is_grant = text.startswith("grant")

    def extract_group(index: int) -> Column:
        return F.when(is_grant, F.regexp_extract(text, _GRANT, index)).otherwise(
            F.regexp_extract(text, _REVOKE, index)
        )

    session_statements = statements.select(
        "session_id", "statement_id", "statement_text"
    )
    permissions = _with_session_context(
        session_statements, _is_permission_statement()
    ).select(
        F.upper(extract_group(2)).alias("securable_type"),
        _qualify_name(kind=extract_group(2), name=extract_group(3)).alias("full_name"),
        extract_group(4).alias("grantee"),
        extract_group(1).alias("privilege_list"),
        "statement_id",
        is_grant.alias("is_grant"),
    )
    keys = ["securable_type", "full_name", "grantee", "privilege"]
    latest_events = latest_per_key(
        explode_privileges(permissions), keys, "statement_id"
    )
    return latest_events.where("is_grant").drop("is_grant")


def find_unparseable_permissions(statements: DataFrame) -> DataFrame:
    """Find raw statements that start with GRANT or REVOKE but match neither pattern."""
    normalised = statements.withColumn("text", _normalise_statement_text())
    unparseable = normalised.where(
        F.col("text").rlike(r"\A(?:grant|revoke)\b") & ~_is_permission_statement()
    )
    return unparseable.drop("text").distinct()


def parse_created_objects(statements: DataFrame) -> DataFrame:
    """Return each catalog, schema and table with its first CREATE, whose issuer is the owner."""
    kind = F.regexp_extract("text", _CREATE, 1)
    name = F.regexp_extract("text", _CREATE, 2)
    create_statements = _with_session_context(statements, F.col("text").rlike(_CREATE))
    return create_statements.groupBy(
        F.upper(kind).alias("securable_type"),
        _qualify_name(kind, name).alias("full_name"),
    ).agg(
        F.min_by("principal_name", "statement_id").alias("owner_name"),
        F.min("statement_id").alias("statement_id"),
        F.min_by("issued_at", "statement_id").alias("created_at"),
    )


def _normalise_statement_text() -> Column:
    """Strip comment lines, backticks and semicolons, then collapse whitespace and lowercase."""
    stripped = F.regexp_replace("statement_text", r"(?m)^--.*|[`;]", "")
    normalised = F.lower(F.trim(F.regexp_replace(stripped, r"\s+", " ")))
    # The generator blocks predicate pushdown, which would repeat the normalisation in each filter.
    return F.explode(F.array(normalised))


def _is_permission_statement() -> Column:
    return F.col("text").rlike(_GRANT) | F.col("text").rlike(_REVOKE)


def _with_session_context(statements: DataFrame, predicate: Column) -> DataFrame:
    """Return matching statements with normalised `text` and the `catalog` and `schema` in use."""
    text = F.col("text")
    sets_catalog = text.rlike(_USE_CATALOG)
    sets_schema = text.rlike(_USE_SCHEMA)
    use_target = F.struct(
        "statement_id", F.substring_index(text, " ", -1).alias("name")
    )
    schema_reset = F.struct("statement_id", F.lit(DEFAULT_SCHEMA).alias("name"))
    normalised = statements.withColumn("text", _normalise_statement_text()).drop(
        "statement_text"
    )
    with_context = with_running_aggregates(
        normalised.where(predicate | sets_catalog | sets_schema).distinct(),
        ["session_id"],
        ["statement_id"],
        maxima={
            "catalog": F.when(sets_catalog, use_target),
            "schema": F.when(sets_catalog, schema_reset).when(sets_schema, use_target),
        },
    )
    return with_context.where(~text.startswith("use ")).withColumns(
        {
            "catalog": F.coalesce("catalog.name", F.lit(DEFAULT_CATALOG)),
            "schema": F.coalesce("schema.name", F.lit(DEFAULT_SCHEMA)),
        }
    )


def _qualify_name(kind: Column, name: Column) -> Column:
    expected_parts = F.array_position(F.lit(["catalog", "schema", "table"]), kind)
    missing_parts = expected_parts - F.size(F.split(name, r"\."))
    return F.concat_ws(
        ".",
        F.when(missing_parts >= 1, F.col("catalog")),
        F.when(missing_parts >= 2, F.col("schema")),
        name,
    )

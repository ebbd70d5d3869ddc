"""View jobs over a directory of metastore exports."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.conventions import DESTINATION_CATALOG, SOURCE_CATALOG, TABLE_KEY
from metaferry.functions.text import concat_parts
from metaferry.plans.statements import write_script
from metaferry.sources.exports import Exports
from metaferry.sources.workspace import materialize, resolve_output_folder
from metaferry.views import dependencies, rewrite


def view_dependencies(
    spark: SparkSession, data_dir: str, *, source: str = SOURCE_CATALOG
) -> DataFrame:
    """List each source view's dependencies and whether they exist and have been migrated."""
    exports = Exports(spark, data_dir)
    return dependencies.resolve_references(
        exports["source_tables"], exports["target_tables"], source
    )


def view_migration_order(
    spark: SparkSession, data_dir: str, *, source: str = SOURCE_CATALOG
) -> DataFrame:
    """Assign views to migration waves in dependency order and flag broken views."""
    return dependencies.assign_migration_waves(
        Exports(spark, data_dir)["source_tables"], source
    )


def schema_cutover_groups(
    spark: SparkSession, data_dir: str, *, source: str = SOURCE_CATALOG
) -> DataFrame:
    """Group schemas that must migrate together because of cross-schema view dependencies."""
    return dependencies.group_connected_schemas(
        Exports(spark, data_dir)["source_tables"], source
    )


def rewrite_view_definitions(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    destination: str = DESTINATION_CATALOG,
) -> DataFrame:
    """Rewrite each source view's SQL for the destination, or report why it cannot be rewritten."""
    return _rewrite_source_views(Exports(spark, data_dir), source, destination).drop(
        "reads"
    )


def view_creation_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    destination: str = DESTINATION_CATALOG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the `view_statements` script, which creates all valid views when run in filename order.

    Statements for broken views are written to `broken_view_statements` for manual repair.
    """
    exports = Exports(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    rewritten_views = _rewrite_source_views(exports, source, destination)
    views = materialize(
        rewrite.compute_creation_order(rewritten_views, exports["source_tables"])
    )
    # Append a newline so a trailing SQL comment cannot comment out the semicolon.
    statements = views.withColumn(
        "statement_text", concat_parts(views.statement_text, "\n")
    )
    for status, script_name in {
        "READY": "view_statements",
        "BROKEN": "broken_view_statements",
    }.items():
        script_statements = statements.where(
            (statements.status == status) & statements.statement_text.isNotNull()
        )
        write_script(
            script_statements.orderBy("wave", *TABLE_KEY),
            f"{output_path}/{script_name}",
        )
    return views


def _rewrite_source_views(exports: Exports, source: str, destination: str) -> DataFrame:
    source_scope = rewrite.CatalogScope(source)
    destination_scope = rewrite.CatalogScope(destination)
    definitions = exports.read_or_empty("view_definitions")
    views = rewrite.resolve_view_definitions(
        exports["source_tables"], definitions, source_scope
    )
    return rewrite.rewrite_views(views, source_scope, destination_scope)

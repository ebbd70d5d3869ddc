"""Rewrite view SQL for the destination catalog and compute the view creation order.

Table references are fully qualified, and those in the source are remapped to the destination, as
are columns qualified by them. All other text is preserved. The same references determine the order.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import (
    INFORMATION,
    column_name,
    field,
    complete_column_lines,
)
from metaferry.functions.names import quote_if_needed, quote_identifier, strip_backticks
from metaferry.functions.text import first_matching_label, concat_parts
from metaferry.operators.graph import dependency_levels
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import latest_per_key, deduplicate_tables
from metaferry.sources.workspace import materialize
from metaferry.views.references import DOT, IDENTIFIER, tokenize_views

# View text in a listing can span lines, so match up to the next field label that can follow it.
_VIEW_TEXT_PATTERN = (
    r"(?ms)^View Text: (.*?)\R(?=(?:View (?:Original Text|Schema Mode|Catalog and Namespace"
    r"|Query Output Columns)|Table Properties|Serde Library|Schema): |\z)"
)


class CatalogScope(NamedTuple):
    """The schemas in a catalog that share a name prefix. Listings omit the prefix."""

    catalog: str
    schema_prefix: str = ""

    def full_name(self, schema: Column | str, *table: str) -> Column:
        prefixed_schema = F.concat(F.lit(self.schema_prefix), schema)
        return concat_parts(
            f"{quote_if_needed(self.catalog)}.",
            quote_identifier(prefixed_schema, *table),
        )

    def start_pattern(self) -> str:
        """Return a regex for the leading catalog and schema prefix, capturing the text between."""
        catalog, prefix = map(re.escape, self)
        return rf"(?i)\A(?:{catalog}|`{catalog}`)(?=(?:{DOT}{IDENTIFIER}){{2}})({DOT}`?){prefix}"


def resolve_view_definitions(
    listing: DataFrame, definitions: DataFrame, source: CatalogScope
) -> DataFrame:
    """Return each permanent view's `view_text`, `column_names` and default `namespace`.

    Prefer the `view_definitions` export and fall back to the listing for views missing from it.
    """
    column_names = F.transform(complete_column_lines(), lambda line: column_name(line))
    listed_views = deduplicate_tables(
        listing.where(~F.col("is_temporary") & (field("Type") == "VIEW")),
        view_text=F.nullif(
            F.regexp_extract(INFORMATION, _VIEW_TEXT_PATTERN, 1), F.lit("")
        ),
        column_names=F.when(
            field("View Query Output Columns").isNotNull(), column_names
        ),
        namespace=field("View Catalog and Namespace"),
    )
    latest_definitions = latest_per_key(definitions, TABLE_KEY, "view_id")
    views = latest_definitions.unionByName(
        listed_views.join(definitions, TABLE_KEY, "left_anti"), True
    )
    default_namespace = source.full_name(F.coalesce("default_schema", "database_name"))
    namespace = F.coalesce("namespace", default_namespace).alias("namespace")
    return views.select(*TABLE_KEY, "view_text", "column_names", namespace)


def rewrite_views(
    views: DataFrame, source: CatalogScope, destination: CatalogScope
) -> DataFrame:
    """Return rewritten SQL, DDL and source dependencies for views from `resolve_view_definitions`.

    A view with missing or truncated SQL gets a `reason` instead of rewritten SQL and DDL.
    """

    def qualify_name(token: Column) -> Column:
        name = token["text"]
        part_count = F.regexp_count(token["text"], F.lit(IDENTIFIER))
        catalog = F.regexp_extract("namespace", IDENTIFIER, 0)
        qualifier = F.when(part_count == 1, F.col("namespace")).when(
            part_count == 2, catalog
        )
        return F.concat_ws(".", F.when(token["is_table"], qualifier), name)

    def rewrite_token(token: Column) -> Column:
        rewritten_name = _rewrite_reference(
            qualify_name(token), token["is_table"], source, destination
        )
        return F.concat(token["gap"], rewritten_name)

    def build_join_key(name: Column) -> Column:
        relative_name = F.regexp_replace(name, source.start_pattern(), "$1")
        return _normalize_reference(
            F.array_join(F.regexp_extract_all(relative_name, F.lit(IDENTIFIER), 0), ".")
        )

    references = F.transform(
        F.filter("tokens", lambda token: token["is_table"]), qualify_name
    )
    source_references = F.filter(
        references, lambda name: name.rlike(source.start_pattern())
    )
    has_text = F.coalesce(F.col("view_text").rlike(r"\S"), F.lit(False))
    reason = first_matching_label(
        {"NO_TEXT": ~has_text, "CUT_OFF": F.col("is_cut_off")}
    )
    rewritten_text = F.when(
        reason.isNull(), F.array_join(F.transform("tokens", rewrite_token), "")
    )
    rewritten_views = views.join(tokenize_views(views), TABLE_KEY).withColumns(
        {
            "reason": reason,
            "rewritten_text": rewritten_text,
            "reads": F.transform(source_references, build_join_key),
        }
    )

    quoted_columns = F.array_join(
        F.transform("column_names", lambda name: quote_identifier(name)), ", "
    )
    column_list = F.when(
        quoted_columns != "", concat_parts(" (", quoted_columns, ")")
    ).otherwise("")
    create_clause = concat_parts(
        "CREATE OR REPLACE VIEW ", destination.full_name(*TABLE_KEY), column_list
    )
    statement = concat_parts(create_clause, " AS ", F.col("rewritten_text")).alias(
        "statement_text"
    )
    return rewritten_views.select(
        *TABLE_KEY, "view_text", "rewritten_text", statement, "reason", "reads"
    )


def compute_creation_order(rewritten_views: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each view's statement, `wave` and `status`, with a `reason` if it is BROKEN.

    Views depend only on views in earlier waves. A view in or downstream of a cycle has a null wave.
    """
    views = materialize(rewritten_views.drop("view_text", "rewritten_text"))
    node = F.struct(*TABLE_KEY)
    join_key = _normalize_reference(F.concat_ws(".", *TABLE_KEY)).alias("read")
    known_relations = (
        listing.where(~F.col("is_temporary"))
        .select(join_key)
        .unionByName(
            views.select(join_key, node.alias("view")), allowMissingColumns=True
        )
        .groupBy("read")
        .agg(F.max("view").alias("view"), F.lit(True).alias("is_known"))
    )
    references = views.select(
        node.alias("node"), "reason", F.explode_outer("reads").alias("read")
    )
    is_missing = F.col("read").isNotNull() & F.col("is_known").isNull()
    # The collected set is bounded by the number of references in a single view.
    nodes = materialize(
        lookup_join(references, known_relations, ["read"], "left")
        .groupBy("node")
        .agg(
            F.collect_set("view").alias("depends_on"),
            F.bool_or(is_missing).alias("misses_table"),
            F.bool_or(is_missing | F.col("reason").isNotNull()).alias("is_marked"),
        )
    )
    levels = dependency_levels(nodes).join(nodes.select("node", "misses_table"), "node")
    dependency_errors = {
        "CYCLE": F.col("level").isNull(),
        "MISSING_TABLE": F.col("misses_table"),
        "READS_BROKEN_VIEW": F.col("is_marked"),
    }
    reason = F.coalesce("reason", first_matching_label(dependency_errors))
    return views.join(levels, node == F.col("node")).select(
        F.col("level").alias("wave"),
        *TABLE_KEY,
        F.when(reason.isNull(), "READY").otherwise("BROKEN").alias("status"),
        reason.alias("reason"),
        "statement_text",
    )


def _rewrite_reference(
    name: Column, is_table: Column, source: CatalogScope, destination: CatalogScope
) -> Column:
    catalog, prefix = (
        re.sub(r"[\\$]", r"\\\g<0>", text)
        for text in (quote_if_needed(destination.catalog), destination.schema_prefix)
    )
    rewritten_name = F.regexp_replace(
        name, source.start_pattern(), f"{catalog}$1{prefix}"
    )
    if not source.schema_prefix:
        return rewritten_name
    # A column reference may omit the catalog, as in `schema.table.column`.
    schema_pattern = rf"(?i)\A(?={IDENTIFIER}(?:{DOT}{IDENTIFIER}){{2}})(`?){re.escape(source.schema_prefix)}"
    return F.when(is_table, rewritten_name).otherwise(
        F.regexp_replace(rewritten_name, schema_pattern, f"$1{prefix}")
    )


def _normalize_reference(name: Column) -> Column:
    return F.lower(strip_backticks(name))

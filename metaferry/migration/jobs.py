"""Smoke test for a destination catalog, using rows from a folder of metastore exports."""

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.conventions import SOURCE_CATALOG
from metaferry.sources.catalog import SESSION_CATALOG, Catalog
from metaferry.sources.exports import Exports
from metaferry.sources.layout import TableLayout
from metaferry.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def load_partitioned_table(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    catalog_name: str = SESSION_CATALOG,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a partitioned table into a new schema and count its rows using each identifier form.

    Rows from `source` are loaded first, then `CREATE` is repeated and the remaining rows are loaded.
    Matching counts for the one-, two- and three-part names show that no rows were lost or misrouted.
    """
    catalog = Catalog(
        spark, catalog_name, root=resolve_output_folder(spark, output_dir)
    )
    schema = f"trial_load_{uuid.uuid4().hex[:12]}"
    table = "loaded_rows"
    df = Exports(spark, data_dir)["table_rows"]
    columns = df.select("column_a", "column_b").schema
    layout = TableLayout(columns, catalog.table_format, partition_columns=["column_a"])

    catalog.create_schema(schema, comment="A trial load, which can be dropped.")
    is_from_source = F.col("catalog_name") == source
    for batch_df in (df.where(is_from_source), df.where(~is_from_source)):
        catalog.create_table(schema, table, layout)
        # Rebalance to avoid every task writing a file to every partition.
        catalog.append(
            schema, table, batch_df.hint("rebalance", *layout.partition_columns)
        )
    log.info("Tables in %s: %s", catalog.schema_id(schema), catalog.table_names(schema))
    log.info("%s is defined as %s", table, catalog.layout(schema, table).definition())

    with catalog.using(schema):
        dfs_by_parts = {
            parts: spark.table(catalog.table_id(schema, table, parts))
            for parts in (1, 2, 3)
        }
    labelled = [
        table_df.withColumn("name_parts", F.lit(parts))
        for parts, table_df in dfs_by_parts.items()
    ]
    return (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("name_parts", "column_a")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("column_b").alias("distinct_texts"),
        )
    )

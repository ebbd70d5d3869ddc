"""Batching of table copies to fit a maintenance window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import field
from metaferry.operators.keyed import deduplicate_tables
from metaferry.operators.ordered import with_running_aggregates
from metaferry.storage.files import table_root, with_sizes


def assign_copy_batches(
    source: DataFrame, target: DataFrame, files: DataFrame, batch_bytes: int
) -> DataFrame:
    """Assign a batch number to each managed table that is missing from the destination.

    Tables are ordered by name, which keeps schemas together. A table's starting byte offset
    determines its batch, so tables are never split and a large one leaves gaps in the numbering.
    """
    if batch_bytes <= 0:
        raise ValueError("batch_bytes must be positive.")
    managed_tables = deduplicate_tables(
        source.where(field("Type") == "MANAGED"), root=table_root()
    )
    pending_tables = with_sizes(
        managed_tables.join(deduplicate_tables(target), TABLE_KEY, "left_anti"), files
    )
    tables_with_offsets = with_running_aggregates(
        pending_tables.select(*TABLE_KEY, "size_in_bytes"),
        keys=[],
        order=TABLE_KEY,
        sums={"bytes_before": F.col("size_in_bytes")},
    )
    return tables_with_offsets.withColumn(
        "batch_number", F.expr(f"bytes_before div {batch_bytes:d} + 1")
    )

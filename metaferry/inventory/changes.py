"""Track a catalog through its change feed of created, altered and dropped tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import field
from metaferry.operators.ordered import with_running_aggregates
from metaferry.sources.stored import KeyedTable


def is_drop() -> Column:
    return F.col("change_kind") == "DROP"


class TrackedListing:
    """A persisted table listing that applies changes idempotently and in any order.

    A dropped table leaves a tombstone, so a late-arriving older change cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, TABLE_KEY, order="revision")

    def start_from(self, listing: DataFrame) -> None:
        """Write `listing` as the initial snapshot, unless the table already exists."""
        if not self._table.exists():
            initial_df = listing.withColumn("change_id", F.lit(None).cast("bigint"))
            self._table.stored.replace(
                self._entries(initial_df, is_dropped=F.lit(False))
            )

    def apply(self, changes: DataFrame) -> None:
        updates_df = changes.withColumn("is_temporary", F.lit(False))
        self._table.upsert(self._entries(updates_df, is_dropped=is_drop()))

    def read(self) -> DataFrame:
        """Return the current entries, each with its latest change ID (null if never changed)."""
        active_df = self._table.read().where(~F.col("is_dropped"))
        return active_df.select(
            *TABLE_KEY, "is_temporary", "information", "revision.change_id"
        )

    @staticmethod
    def _entries(df: DataFrame, is_dropped: Column) -> DataFrame:
        # Inside a struct, the null change ID of an unchanged entry sorts before every non-null ID.
        revision = F.struct("change_id").alias("revision")
        return df.select(
            *TABLE_KEY,
            "is_temporary",
            "information",
            is_dropped.alias("is_dropped"),
            revision,
        )


def versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each table's type, provider and location."""
    tracked_fields = F.struct(
        field("Type").alias("table_type"),
        field("Provider").alias("provider"),
        field("Location").alias("location"),
    )
    states = changes.select(
        *TABLE_KEY,
        "change_id",
        "changed_at",
        F.when(~is_drop(), tracked_fields).alias("state"),
    ).distinct()
    lagged_df = with_running_aggregates(
        states,
        TABLE_KEY,
        ["change_id"],
        maxima={"last": F.struct("change_id", "state")},
    )
    transitions = lagged_df.where(~F.col("state").eqNullSafe(F.col("last.state"))).drop(
        "last"
    )
    starts_version = F.col("state").isNotNull()
    numbered_df = with_running_aggregates(
        transitions,
        TABLE_KEY,
        ["change_id"],
        maxima={"previous_id": F.col("change_id")},
        sums={"versions_before": starts_version.cast("int")},
    )
    version_starts = numbered_df.where(starts_version).select(
        "change_id",
        *TABLE_KEY,
        (F.col("versions_before") + 1).cast("int").alias("version_number"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
    )
    version_ends = numbered_df.select("previous_id", "changed_at").toDF(
        "change_id", "valid_to"
    )
    return version_starts.join(version_ends, "change_id", "left")

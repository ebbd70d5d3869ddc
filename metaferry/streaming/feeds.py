"""Streaming sinks that incrementally update stored tables.

Each sink accepts any streaming DataFrame with the columns of its export and stores its data and
checkpoint in one folder. A query restarted on that folder resumes from the checkpoint.
No watermarks are used, because late-arriving rows must never be dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from metaferry.access.grants import GRANT_KEY, grant_events
from metaferry.conventions import TABLE_KEY
from metaferry.inventory.changes import is_drop
from metaferry.inventory.listing import with_metadata_fields
from metaferry.outcomes.attempts import result_counts, with_result_flags
from metaferry.sources.local import create_local_dataframe
from metaferry.sources.stored import KeyedTable


class StreamingSink(ABC):
    """Base class for a table in `folder` that is updated by one streaming query at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._rows_folder = f"{folder}/rows"
        self._progress_folder = f"{folder}/progress"

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at the `every` interval (e.g. `1 minute`)."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", self._progress_folder
        )
        return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


class _UpsertSink(StreamingSink):
    """Sink that upserts one row per key. Replaying a micro-batch is idempotent."""

    keys: list[str]
    order: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, self._rows_folder, self.keys, self.order)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _changes(self, stream_df: DataFrame) -> DataFrame: ...

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        changes_df = self._changes(stream_df)
        if not self._table.exists():
            self._upsert(
                create_local_dataframe(self._spark, [], changes_df.schema), batch_id=-1
            )
        return changes_df.writeStream.outputMode("update").foreachBatch(self._upsert)


class InventorySink(_UpsertSink):
    """Sink for each table's latest metadata in a change feed. Dropped tables are soft-deleted."""

    keys, order = TABLE_KEY, "change_id"

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        changes_df = stream_df.withColumn(
            "information", F.when(~is_drop(), F.col("information"))
        )
        return with_metadata_fields(changes_df).select(
            *TABLE_KEY,
            "change_id",
            "changed_at",
            is_drop().alias("is_dropped"),
            "table_type",
            "provider",
            "location",
        )


class GrantSink(_UpsertSink):
    """Sink for active grants. Revokes remain as tombstones to supersede late, older grants."""

    keys, order = GRANT_KEY, "seq"

    def read(self) -> DataFrame:
        active_grants_df = super().read().where("is_grant")
        return active_grants_df.select(
            *GRANT_KEY, "seq", F.col("issued_at").alias("granted_at")
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return grant_events(stream_df).drop("grantor")


class ProgressSink(_UpsertSink):
    """Sink for attempt counts per hour and step. Deduplication keeps every attempt ID in state."""

    keys, order = ["hour_start", "step_name"], "batch_id"

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        attempts_df = (
            with_result_flags(stream_df)
            .drop("run_id", *TABLE_KEY)
            .dropDuplicates(["attempt_id"])
        )
        # Use epoch arithmetic because date_trunc depends on the session time zone.
        micros = F.unix_micros("started_at")
        hour_start = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
        return attempts_df.groupBy(hour_start.alias("hour_start"), "step_name").agg(
            *result_counts()
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )


class CopySink(StreamingSink):
    """Sink that appends incoming rows to Parquet, partitioned by table.

    The file sink records each batch's files in a metadata log. Readers of the root folder see only
    those committed files, so partial output from an interrupted batch is never read.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        super().__init__(spark, folder)
        self._schema = schema

    def read(self) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(self._rows_folder)
        # Empty partition values are read back as null. These keys are never null, so restore ''.
        return df.fillna("", TABLE_KEY).select(*self._schema.names)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.format("parquet").partitionBy(*TABLE_KEY)
        return writer.option("path", self._rows_folder)

"""Schema- and table-level operations on a live Spark catalog. All identifiers are quoted."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metaferry.functions.information import SERDE_FORMATS
from metaferry.functions.names import literal, quote
from metaferry.sources.declared import REDACTED, parse_options
from metaferry.sources.layout import TableContent, TableLayout

SESSION_CATALOG = "spark_catalog"

# Formats whose partitions are directories that must be registered in the catalog.
_FILE_FORMATS = {"avro", "csv", "json", "orc", "parquet", "text"}

# Matches comment lines that look like a later metadata field. They are indented to disambiguate.
_SPOOFED_FIELD_PATTERN = (
    r"(?ms)^(Location|Serde Library|Partition Columns): (?=.*^\1: .*^Schema: root)"
)

# Metastore properties that record a table's last DDL time and a schema's ownership marker.
_LAST_DDL_TIME_PROPERTY = "transient_lastDdlTime"
_CREATED_BY_PROPERTY = "metaferry.made_by"

_PARTITIONS_PER_STATEMENT = 200


@dataclass(frozen=True)
class Catalog:
    """Client for the schemas in the Spark catalog `name` that start with `schema_prefix`.

    Stock Spark has a single catalog. The prefix lets a source and a destination share it, and is
    omitted from schema names in arguments and results. New schemas are created under `root` and
    tagged with the ownership marker `mark`, when those are set. Copies use `table_format`.

    Spark redacts options and properties that look like secrets. `hidden_settings` supplies their
    values, keyed by name or, for a single table, by `schema.table.name`.
    """

    spark: SparkSession
    name: str = SESSION_CATALOG
    schema_prefix: str = ""
    root: str | None = None
    table_format: str = "parquet"
    mark: str | None = None
    hidden_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def label(self) -> str:
        """The `catalog_name` used in listings: `name.prefix`, or `name` if there is no prefix."""
        return f"{self.name}.{self.schema_prefix}" if self.schema_prefix else self.name

    @property
    def replaces_in_one_step(self) -> bool:
        """Whether `table_format` supports atomic replacement, which requires a transaction log."""
        return self.table_format.lower() not in _FILE_FORMATS

    def schema_id(self, schema: str) -> str:
        return quote(self.name, self.schema_prefix + schema)

    def table_id(self, schema: str, table: str, levels: int = 3) -> str:
        """Return the last `levels` parts of the quoted table name, fully qualified by default."""
        return quote(*(self.name, self.schema_prefix + schema, table)[-levels:])

    @contextmanager
    def using(self, schema: str) -> Iterator[None]:
        """Temporarily set the session's current schema, used to resolve unqualified names."""
        spark_catalog = self.spark.catalog
        previous_namespace = (
            quote(spark_catalog.currentCatalog()),
            spark_catalog.currentDatabase(),
        )
        self.spark.sql(f"USE {self.schema_id(schema)}")
        try:
            yield
        finally:
            self.spark.sql(f"USE {'.'.join(filter(None, previous_namespace))}")

    def schema_names(self) -> list[str]:
        rows = self.spark.sql(f"SHOW SCHEMAS IN {quote(self.name)}").collect()
        names = [re.sub(r"`(`?)", r"\1", row.namespace) for row in rows]
        prefix = self.schema_prefix.lower()
        return [
            name[len(prefix) :] for name in names if name.lower().startswith(prefix)
        ]

    def leaves_to(self, other: Self, schema: str) -> bool:
        """Check if the schema belongs to `other`, which has a longer prefix in the same catalog."""
        is_narrower = other.name == self.name and len(other.schema_prefix) > len(
            self.schema_prefix
        )
        full_name = (self.schema_prefix + schema).lower()
        return is_narrower and full_name.startswith(other.schema_prefix.lower())

    def schema_facts(self, schema: str) -> dict[str, str]:
        """Return schema metadata, including `Comment`, `Location` and `Owner` where available."""
        return dict(
            self.spark.sql(f"DESCRIBE SCHEMA {self.schema_id(schema)}").collect()
        )

    def create_schema(self, schema: str, comment: str | None = None) -> None:
        """Create the schema if it does not exist."""
        clauses = [f"CREATE SCHEMA IF NOT EXISTS {self.schema_id(schema)}"]
        if comment:
            clauses.append(f"COMMENT {literal(comment)}")
        if self.root:
            clauses.append(f"LOCATION {literal(f'{self.root}/{schema}')}")
        if self.mark:
            clauses.append(
                f"WITH DBPROPERTIES ({literal(_CREATED_BY_PROPERTY)} = {literal(self.mark)})"
            )
        self.spark.sql(" ".join(clauses))

    def made(self, schema: str) -> bool:
        """Check if the schema exists and is tagged with this catalog's `mark`."""
        if not self.mark or not self.spark.catalog.databaseExists(
            self.schema_id(schema)
        ):
            return False
        metadata = dict(
            self.spark.sql(
                f"DESCRIBE SCHEMA EXTENDED {self.schema_id(schema)}"
            ).collect()
        )
        return f"({_CREATED_BY_PROPERTY},{self.mark})" in metadata.get("Properties", "")

    def drop_schema(self, schema: str) -> None:
        """Drop a schema tagged with this catalog's `mark`, including its tables and directory."""
        if not self.made(schema):
            raise ValueError(f"{self.schema_id(schema)} was made by somebody else.")
        location = self.schema_facts(schema)["Location"].rstrip("/")
        for table in self.table_names(schema):
            metadata = self._describe(schema, table).facts
            if metadata.get(
                "Type"
            ) == "EXTERNAL" and f"{metadata['Location']}/".startswith(f"{location}/"):
                raise ValueError(
                    f"The files of the external table {table} would be lost."
                )
        self.spark.sql(f"DROP SCHEMA {self.schema_id(schema)} CASCADE")

    def table_names(self, schema: str, pattern: str = "*") -> list[str]:
        """List the schema's permanent tables and views whose names match `pattern`."""
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {self.schema_id(schema)} LIKE {literal(pattern)}"
        )
        return [row.tableName for row in tables_df.collect() if not row.isTemporary]

    def listing(self, schema: str, tables: Sequence[str]) -> DataFrame:
        """Return the `SHOW TABLE EXTENDED` output for `tables` as a table listing."""
        pattern = literal("|".join(tables))
        tables_df = self.spark.sql(
            f"SHOW TABLE EXTENDED IN {self.schema_id(schema)} LIKE {pattern}"
        )
        return tables_df.where("NOT isTemporary").select(
            F.lit(schema).alias("database_name"),
            F.col("tableName").alias("table_name"),
            F.col("isTemporary").alias("is_temporary"),
            F.regexp_replace("information", _SPOOFED_FIELD_PATTERN, " $0").alias(
                "information"
            ),
        )

    def has_table(self, schema: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_id(schema, table))

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.table(self.table_id(schema, table))

    def current_rows(self, schema: str, table: str) -> DataFrame:
        """Refresh the table to invalidate any cached file listing, then read it."""
        self.spark.catalog.refreshTable(self.table_id(schema, table))
        return self.read(schema, table)

    def layout(self, schema: str, table: str) -> TableLayout:
        """Return the table definition, using native providers for Hive Parquet, ORC and Avro."""
        _, partition_columns, metadata = self._describe(schema, table)
        if metadata.get("Type") == "VIEW":
            raise ValueError(
                f"{self.table_id(schema, table)} is a view and has no files."
            )
        provider = metadata.get("Provider", "").lower()
        serde_format = SERDE_FORMATS.get(
            metadata.get("Serde Library", "").rpartition(".")[2], "text"
        )
        options, properties = (
            {
                name: self._revealed(schema, table, name, value)
                for name, value in raw_settings.items()
            }
            for raw_settings in (
                parse_options(metadata.get("Storage Properties")),
                self.properties(schema, table),
            )
        )
        settings = [*options.items(), *properties.items()]
        return TableLayout(
            schema=self.read(schema, table).schema,
            provider=(
                serde_format
                if provider == "hive" and serde_format != "text"
                else provider
            ),
            partition_columns=partition_columns,
            bucketing=_bucketing_clause(metadata),
            location=metadata.get("Location"),
            options=_filter_portable_settings(options),
            comment=metadata.get("Comment"),
            properties=_filter_portable_settings(properties),
            withheld=tuple(
                sorted(name for name, value in settings if value == REDACTED)
            ),
        )

    def view(self, schema: str, view: str) -> tuple[list[str], str, str | None]:
        """Return the view's column names, full SQL text and namespace for unqualified names."""
        columns, _, metadata = self._describe(schema, view)
        return (
            columns,
            metadata["View Text"],
            metadata.get("View Catalog and Namespace"),
        )

    def partitions(self, schema: str, table: str) -> dict[str, str] | None:
        """Return each partition's location, keyed by its `PARTITION (...)` clause.

        Return None if the catalog does not track the table's partitions. This runs one query per
        partition, because Spark SQL reports only one partition location at a time.
        """
        clauses = self._partition_clauses(schema, table)
        if clauses is None:
            return None
        return {
            clause: self._describe(schema, table, clause).facts["Location"]
            for clause in clauses
        }

    def properties(self, schema: str, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(
                f"SHOW TBLPROPERTIES {self.table_id(schema, table)}"
            ).collect()
        )

    def set_property(self, schema: str, table: str, name: str, value: str) -> None:
        self._alter(
            schema, table, f"SET TBLPROPERTIES ({literal(name)} = {literal(value)})"
        )

    def unset_property(self, schema: str, table: str, name: str) -> None:
        self._alter(schema, table, f"UNSET TBLPROPERTIES ({literal(name)})")

    def content(self, schema: str, table: str) -> TableContent:
        df = self.current_rows(schema, table)
        layout = self.layout(schema, table)
        clauses = (
            self._partition_clauses(schema, table) if layout.partition_columns else None
        )

        def get_locations() -> dict[str, str]:
            return (
                {"": layout.location}
                if clauses is None
                else self.partitions(schema, table)
            )

        return TableContent(layout, [df], len(clauses or ()), get_locations)

    def create_table(self, schema: str, table: str, layout: TableLayout) -> None:
        """Create the table if it does not exist."""
        full_name = self.table_id(schema, table)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full_name} {layout.definition()}")

    def append(self, schema: str, table: str, df: DataFrame) -> None:
        """Append rows by column name, not position, because Spark moves partition columns last."""
        columns = map(quote, self.read(schema, table).columns)
        df.select(*columns).write.insertInto(self.table_id(schema, table))
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.table_id(schema, table))

    def replace_table(
        self, schema: str, table: str, layout: TableLayout, df: DataFrame
    ) -> None:
        """Create or replace a managed table from `df`. Requires `replaces_in_one_step`."""
        full_name = self.table_id(schema, table)
        temp_view = f"metaferry_rows_{uuid.uuid4().hex}"
        definition = replace(layout, schema=StructType()).definition()
        df.createTempView(temp_view)
        try:
            self.spark.sql(
                f"CREATE OR REPLACE TABLE {full_name} {definition} AS TABLE {temp_view}"
            )
        finally:
            self.spark.catalog.dropTempView(temp_view)

    def rename_table(self, schema: str, table: str, new_name: str) -> None:
        self._alter(
            schema, table, f"RENAME TO {self.table_id(schema, new_name, levels=2)}"
        )
        # A rename can lose track of partitions whose directory names contain escaped characters.
        self.find_partitions(schema, new_name, self.layout(schema, new_name), "SYNC")

    def drop_table(self, schema: str, table: str) -> None:
        """Drop the table if it exists. Data files are deleted only for managed tables."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_id(schema, table)}")

    def register(
        self,
        schema: str,
        table: str,
        layout: TableLayout,
        partitions: Mapping[str, str] | None = None,
    ) -> None:
        """Create an external table over existing files, unless the name is already in use.

        Sync the table's partitions to `partitions`, or discover them from its location if None.
        This also applies to an external table already registered at the same location.
        """
        _check_registrable(layout)
        if self.has_table(schema, table):
            metadata = self._describe(schema, table).facts
            if (metadata.get("Type"), metadata.get("Location")) != (
                "EXTERNAL",
                layout.location,
            ):
                return
        else:
            self.create_table(schema, table, layout)
        if partitions is None:
            self.find_partitions(schema, table, layout)
        else:
            self._set_partitions(schema, table, partitions)

    def register_again(
        self,
        schema: str,
        table: str,
        layout: TableLayout,
        partitions: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the definition of an external table without modifying its data files."""
        _check_registrable(layout)
        if self._describe(schema, table).facts.get("Type") != "EXTERNAL":
            raise ValueError(
                f"Dropping {self.table_id(schema, table)} would delete its files."
            )
        self.drop_table(schema, table)
        self.register(schema, table, layout, partitions)

    def find_partitions(
        self, schema: str, table: str, layout: TableLayout, mode="ADD"
    ) -> None:
        """Recover the partitions under the table's location with `REPAIR TABLE`."""
        if layout.partition_columns and layout.provider in _FILE_FORMATS:
            self.spark.sql(
                f"REPAIR TABLE {self.table_id(schema, table)} {mode} PARTITIONS"
            )

    def _set_partitions(
        self, schema: str, table: str, desired: Mapping[str, str]
    ) -> None:
        """Sync partitions. For external tables only, where dropping a partition keeps its files."""
        existing = self.partitions(schema, table) or {}
        stale = [
            clause for clause, path in existing.items() if desired.get(clause) != path
        ]
        for clauses in batched(stale, _PARTITIONS_PER_STATEMENT):
            self._alter(schema, table, f"DROP IF EXISTS {', '.join(clauses)}")
        missing = [
            clause for clause, path in desired.items() if existing.get(clause) != path
        ]
        for clauses in batched(missing, _PARTITIONS_PER_STATEMENT):
            add_clauses = [
                f"{clause} LOCATION {literal(desired[clause])}" for clause in clauses
            ]
            self._alter(schema, table, f"ADD IF NOT EXISTS {' '.join(add_clauses)}")

    def _partition_clauses(self, schema: str, table: str) -> list[str] | None:
        _, partition_columns, metadata = self._describe(schema, table)
        if not partition_columns or metadata.get("Partition Provider") != "Catalog":
            return None
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.table_id(schema, table)}"
        ).collect()
        return [_partition_clause(path) for (path,) in rows]

    def _alter(self, schema: str, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table_id(schema, table)} {clause}")

    def _revealed(self, schema: str, table: str, name: str, value: str) -> str:
        if value != REDACTED:
            return value
        default_value = self.hidden_settings.get(name, REDACTED)
        return self.hidden_settings.get(f"{schema}.{table}.{name}", default_value)

    def _describe(self, schema: str, table: str, partition: str = "") -> "_Description":
        """Describe a table or partition. Comment text cannot be mistaken for a metadata field."""
        statement = (
            f"DESCRIBE TABLE EXTENDED {self.table_id(schema, table)} {partition}"
        )
        entries: dict[str, str] = {}
        sections = {"columns": entries}
        for label, value, _ in self.spark.sql(statement).collect():
            if label.startswith("# ") and not value:
                entries = sections.setdefault(label, {})
            elif label not in ("", "# col_name"):
                entries[label] = value
        return _Description(
            list(sections["columns"]),
            list(sections.get("# Partition Information", ())),
            sections.get(
                f"# Detailed {'Partition' if partition else 'Table'} Information", {}
            ),
        )


class _Description(NamedTuple):
    columns: list[str]
    partition_columns: list[str]
    facts: dict[str, str]


def _partition_clause(path: str) -> str:
    """Convert a partition path such as `day=1/zone=a%2Fb` to a `PARTITION (...)` clause."""
    pairs = (map(unquote, segment.split("=", 1)) for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'{quote(name)} = {literal(value)}' for name, value in pairs)})"


def _check_registrable(layout: TableLayout) -> None:
    if not layout.location or layout.provider == "hive":
        raise ValueError(
            "Only files that Spark reads without Hive can be registered. Copy them."
        )


def _bucketing_clause(metadata: Mapping[str, str]) -> str:
    if "Num Buckets" not in metadata:
        return ""
    bucket_columns = metadata["Bucket Columns"][1:-1]
    sort_columns = metadata["Sort Columns"][1:-1]
    sort_clause = f"SORTED BY ({sort_columns}) " if sort_columns else ""
    return f"CLUSTERED BY ({bucket_columns}) {sort_clause}INTO {metadata['Num Buckets']} BUCKETS"


def _filter_portable_settings(settings: Mapping[str, str]) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if name != _LAST_DDL_TIME_PROPERTY and value != REDACTED
    }

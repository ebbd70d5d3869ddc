"""Bulk migration steps. Each takes a DataFrame of tasks and logs one outcome per task."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.outcomes import CLONE_STEPS, MAX_ERROR_LENGTH
from metaferry.migration.copies import copy_table
from metaferry.migration.incremental import copy_incrementally
from metaferry.migration.journal import MigrationRun
from metaferry.operators.difference import count_differences
from metaferry.session import clone_session
from metaferry.sources.catalog import Catalog
from metaferry.sources.exports import SCHEMAS
from metaferry.sources.folders import (
    TableFolder,
    read_folder_content,
    infer_folder_layout,
)
from metaferry.sources.layout import TableLayout
from metaferry.sources.local import create_local_dataframe

_SCHEMA_COLUMNS = ("database_name", "description")

type _Name = tuple[str, str]
type _Move = Callable[[_Name, Row], TableLayout]


@dataclass(frozen=True)
class MigrationSteps:
    """The steps a run can apply to a destination catalog. Every step is idempotent."""

    run: MigrationRun
    destination: Catalog

    def create_schemas(self, tasks: DataFrame) -> None:
        """Create each `database_name` that does not exist, with its `description` if provided."""
        schemas = tasks.select(
            *[name for name in tasks.columns if name in _SCHEMA_COLUMNS]
        ).distinct()

        def create(schema: Row) -> None:
            self.destination.create_schema(
                schema.database_name, schema.asDict().get("description")
            )

        self.run.attempt("create_schema", schemas, create)

    def register_tables(self, source: Catalog, tasks: DataFrame) -> None:
        """Register external tables over the source files, preserving definitions and partitions."""

        def register(name: _Name, task: Row) -> TableLayout:
            layout = source.layout(*name)
            self.destination.register(*name, layout, source.partitions(*name))
            return layout

        self._move("register_table", tasks, register)

    def register_folders(self, tasks: DataFrame) -> None:
        """Register folders as external tables. `tasks` holds a subset of the `TableFolder` fields."""

        def register(name: _Name, task: Row) -> TableLayout:
            layout = infer_folder_layout(tasks.sparkSession, _folder(task))
            self.destination.register(*name, layout)
            return layout

        self._move("register_table", tasks, register)

    def rebuild_registrations(self, source: Catalog, tasks: DataFrame) -> None:
        """Drop and re-register external tables using the current source definitions."""

        def rebuild(name: _Name, task: Row) -> TableLayout:
            layout = source.layout(*name)
            self.destination.register_again(*name, layout, source.partitions(*name))
            return layout

        self._move("rebuild_table", tasks, rebuild)

    def sync_tables(self, source: Catalog, plan: DataFrame) -> None:
        """Apply each table's `sync_action`. Partitions are synced even for unchanged tables."""

        def sync(name: _Name, task: Row) -> TableLayout:
            is_stale = task.sync_action in ("REPLACE", "UPDATE_SCHEMA")
            register = (
                self.destination.register_again
                if is_stale
                else self.destination.register
            )
            layout = source.layout(*name)
            register(*name, layout, source.partitions(*name))
            return layout

        self._move("sync_table", plan, sync)

    def clone_tables(
        self, source: Catalog, tasks: DataFrame, incremental: bool = False
    ) -> None:
        """Copy source tables, read by name, into managed tables, replacing earlier copies.

        With `incremental`, only new source files are appended to existing incremental copies.
        """

        def clone(name: _Name, task: Row) -> TableLayout:
            content = source.content(*name)
            if incremental:
                copy_incrementally(self.destination, *name, content)
            else:
                copy_table(self.destination, *name, content, self.run.resume)
            return content.layout

        self._move("clone_managed", tasks, clone)

    def clone_folders(self, tasks: DataFrame) -> None:
        """Copy folders (see `register_folders`) into managed tables, replacing earlier copies."""

        def clone(name: _Name, task: Row) -> TableLayout:
            content = read_folder_content(tasks.sparkSession, _folder(task))
            copy_table(self.destination, *name, content, self.run.resume)
            return content.layout

        self._move("clone_path", tasks, clone)

    def create_views(self, views: DataFrame) -> None:
        """Run each view's `statement_text` in `wave` order. Views missing either are logged as failed."""
        is_creatable = F.col("wave").isNotNull() & F.col("statement_text").isNotNull()
        error = F.format_string("[%s] The view cannot be created.", "reason").alias(
            "error"
        )
        rejected = views.where(~is_creatable)
        creatable = views.where(is_creatable)
        self.run.record_failures("create_view", rejected.select(*TABLE_KEY, error))

        def create(view: Row) -> None:
            # The view SQL must run verbatim, without variable substitution.
            ddl_session.sql(view.statement_text)

        ddl_session = clone_session(
            views.sparkSession, {"spark.sql.variable.substitute": "false"}
        )
        for wave in range(1, (views.agg(F.max("wave")).first()[0] or 0) + 1):
            self.run.attempt(
                "create_view", creatable.where(F.col("wave") == wave), create
            )

    def verify_tables(self, source: Catalog, tasks: DataFrame) -> None:
        """Compare tables with their sources row by row. Missing or mismatched tables fail."""

        def verify(name: Row) -> None:
            if not self.destination.has_table(*name):
                raise ValueError("[NOT_COPIED] The destination has no such table.")
            _check_rows_equal(
                source.current_rows(*name), self.destination.current_rows(*name)
            )

        self.run.attempt("verify_table", tasks.select(*TABLE_KEY).distinct(), verify)

    def _move(self, step_name: str, tasks: DataFrame, migrate_table: _Move) -> None:
        """Migrate each table, logging a separate failed outcome for any unmigrated settings."""
        settings_errors = []

        def run_task(task: Row) -> None:
            name = task.database_name, task.table_name
            if skipped_settings := migrate_table(name, task).withheld:
                settings_errors.append(
                    (
                        *name,
                        f"[NOT_CARRIED] {', '.join(skipped_settings)}"[
                            :MAX_ERROR_LENGTH
                        ],
                    )
                )

        table_type = F.lit("MANAGED" if step_name in CLONE_STEPS else "EXTERNAL")
        # Deduplicate to prevent concurrent writes to the same table.
        unique_tasks = tasks.dropDuplicates(TABLE_KEY).withColumn(
            "table_type", table_type
        )
        try:
            self.run.attempt(step_name, unique_tasks, run_task)
        finally:
            if settings_errors:
                failures = create_local_dataframe(
                    tasks.sparkSession, settings_errors, SCHEMAS["scan_failures"]
                )
                self.run.record_failures("carry_settings", failures)


def _check_rows_equal(source_df: DataFrame, target_df: DataFrame) -> None:
    if mismatched_columns := sorted(set(source_df.dtypes) ^ set(target_df.dtypes)):
        raise ValueError(f"[COLUMNS_DIFFER] Only one side has {mismatched_columns}.")
    _, _, missing, extra = count_differences(source_df, target_df).first()
    if missing or extra:
        raise ValueError(f"[ROWS_DIFFER] {missing} missing, {extra} extra.")


def _folder(task: Row) -> TableFolder:
    return TableFolder(*map(task.asDict().get, TableFolder._fields))

"""Trial migrations that can be torn down afterwards."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from metaferry.migration.commands import migrate
from metaferry.migration.journal import MigrationRun
from metaferry.migration.options import MigrationOptions
from metaferry.sources.catalog import Catalog
from metaferry.sources.local import create_local_dataframe
from metaferry.sources.workspace import resolve_output_folder


class TrialMigration:
    """Runs a real migration and, on `tear_down`, drops the schemas it created.

    These schemas use new, dedicated folders and are tagged with the trial ID, so teardown never drops
    a schema or folder that already existed or was created by someone else. Tables that the trial
    adds to a pre-existing schema are not removed.
    """

    def __init__(
        self,
        source: Catalog,
        destination: Catalog,
        options: MigrationOptions = MigrationOptions(),
    ):
        trial_id = f"trial-{uuid.uuid4().hex}"
        folder = f"{resolve_output_folder(source.spark, options.output_dir)}/{trial_id}"
        root = (
            f"{destination.root}/{trial_id}"
            if destination.root
            else f"{folder}/schemas"
        )
        self._source = source
        self._destination = replace(destination, root=root, mark=trial_id)
        self._options = replace(options, dry_run=False, output_dir=folder)

    def migrate(self) -> DataFrame:
        return migrate(self._source, self._destination, self._options)

    def tear_down(self) -> DataFrame:
        """Drop the trial's schemas and return one outcome per schema.

        Copied data files are deleted, while files of registered external tables are kept.
        """
        spark = self._source.spark
        run = MigrationRun(spark, self._options.output_dir, self._options.workers)
        logged = (
            run.history()
            .where(F.col("step_name") == "create_schema")
            .select("database_name")
        )
        trial_schemas = [
            row
            for row in logged.distinct().toLocalIterator()
            if self._destination.made(*row)
        ]
        run.attempt(
            "drop_schema",
            create_local_dataframe(spark, trial_schemas, logged.schema),
            self._drop,
        )
        return run.outcomes()

    def _drop(self, task: Row) -> None:
        self._destination.drop_schema(task.database_name)

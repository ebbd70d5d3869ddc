"""Take stock of a table catalog, move it into another one and audit who can read what."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from metaferry.functions.outcomes import is_failed
from metaferry.inventory.listing import filter_by_allow_list
from metaferry.jobs import AREAS, get_area_jobs, get_job_settings
from metaferry.migration import commands
from metaferry.migration.attempts import DEFAULT_WORKERS
from metaferry.migration.options import MigrationOptions, RunOptions
from metaferry.migration.scan import CatalogScan
from metaferry.session import build_session
from metaferry.sources.catalog import SESSION_CATALOG, Catalog
from metaferry.sources.exports import Exports
from metaferry.sources.filesystem import escape_glob
from metaferry.sources.workspace import new_scratch_folder

_CATALOG_COMMANDS = [
    commands.migrate,
    commands.migrate_views,
    commands.clone_managed,
    commands.sync,
    commands.rebuild_drifted,
    commands.verify,
]
_EXPORT_BASED_COMMANDS = [commands.clone_folders, commands.register_folders]

_SHARED_SETTINGS = {
    "source": "the name of the source catalog",
    "destination": "the name of the destination catalog",
    "allow_list": "the schemas to take; all of them if it is empty",
    "output_dir": "the folder for stored tables; without it, a new one",
    "save": "save the inventory as a table",
    "save_location": "the schema for the inventory tables",
    "every": "keep running, and look for new files this often, such as '1 minute'",
    "cutoff": "the moment that parts the attempts to learn from and those to predict",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit code is 1 if a live command failed for some object."""
    chosen = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("metaferry").setLevel(logging.INFO)
    return chosen.run(spark or build_session(chosen.master, dict(chosen.conf)), chosen)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="metaferry", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function: Callable, run: Callable) -> argparse.ArgumentParser:
        text = inspect.getdoc(function)
        command = choices.add_parser(
            function.__name__.lstrip("_"),
            help=text.partition("\n")[0],
            description=text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_key_and_value,
            help="a Spark setting, K=V",
        )
        command.add_argument(
            "--result", help="a new folder to write the whole result to"
        )
        command.set_defaults(function=function, run=run)
        return command

    _add_scan_settings(add(_scan, _scan))
    for function in _CATALOG_COMMANDS + _EXPORT_BASED_COMMANDS:
        _add_live_settings(add(function, _run_live), function)
    for area in AREAS:
        for job in get_area_jobs(area).values():
            command = add(job, _run_job)
            command.add_argument("data_dir", help="the folder that holds the exports")
            for name, default in get_job_settings(job).items():
                _add_setting(command, name, default, _SHARED_SETTINGS.get(name, ""))
    return parser


def _add_scan_settings(command: argparse.ArgumentParser) -> None:
    command.add_argument("data_dir", help="a new folder for the exports")
    _add_setting(command, "catalog", SESSION_CATALOG, "the Spark catalog to scan")
    _add_setting(command, "prefix", "", "what the names of its schemas start with")
    _add_setting(
        command, "allow_list", (), "the schemas to list; all of them if it is empty"
    )
    _add_setting(command, "pattern", "*", "the tables to list, such as 'raw_*|*_bak'")
    _add_setting(
        command, "as_target", False, "write target_tables instead of source_tables"
    )
    _add_setting(command, "with_files", False, "list the tables' files too")
    _add_setting(
        command, "workers", DEFAULT_WORKERS, "how many requests are under way at once"
    )


def _add_live_settings(command: argparse.ArgumentParser, function: Callable) -> None:
    if function in _EXPORT_BASED_COMMANDS:
        command.add_argument(
            "data_dir", help="the folder that holds the export source_tables"
        )
    else:
        _add_setting(command, "source", SESSION_CATALOG, "the Spark catalog to read")
        _add_setting(
            command, "source_prefix", "", "what the names of its schemas start with"
        )
        _add_setting(
            command, "hidden_settings", None, "a JSON file with values that Spark hides"
        )
    _add_setting(command, "destination", SESSION_CATALOG, "the Spark catalog to write")
    _add_setting(
        command, "destination_prefix", "", "what to put before the names of its schemas"
    )
    _add_setting(
        command, "destination_root", None, "the folder under which new schemas lie"
    )
    _add_setting(command, "table_format", "parquet", "the format of copies")
    for option in fields(_get_options_class(function)):
        _add_setting(command, option.name, option.default, option.metadata["help"])


def _add_setting(
    command: argparse.ArgumentParser, name: str, default, meaning: str
) -> None:
    """A flag of the kind that its default value has."""
    if isinstance(default, bool):
        kind = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kind = {"nargs": "*", "type": type(default[0]) if default else str}
    else:
        kind = {"type": str if default is None else type(default)}
    flag = "--" + name.replace("_", "-")
    command.add_argument(
        flag, default=default, help=f"{meaning} (default: %(default)r)", **kind
    )


def _key_and_value(setting: str) -> tuple[str, str]:
    key, has_value, value = setting.partition("=")
    if not has_value:
        raise argparse.ArgumentTypeError(f"{setting!r} is not of the form KEY=VALUE")
    return key, value


def _get_options_class(function: Callable) -> type[RunOptions]:
    return MigrationOptions if function is commands.migrate else RunOptions


def _values(chosen: argparse.Namespace, names: Iterable[str]) -> dict[str, object]:
    return {name: getattr(chosen, name) for name in names}


def _scan(spark: SparkSession, chosen: argparse.Namespace) -> int:
    """Export a live catalog for the other jobs to read, and show what could not be listed.

    Scan the source first, and then the destination into the same folder with --as-target.
    """
    catalog = Catalog(spark, chosen.catalog, chosen.prefix)
    scan = CatalogScan(catalog, chosen.data_dir, chosen.workers)
    name = "target_tables" if chosen.as_target else "source_tables"
    listing = scan.tables(
        filter_by_allow_list(scan.schemas(), chosen.allow_list), chosen.pattern, name
    )
    if not chosen.as_target:
        scan.views(listing)
    if chosen.with_files:
        scan.files(listing)
    _write_and_show_result(scan.failures(), chosen.result)
    return int(not scan.failures().isEmpty())


def _run_live(spark: SparkSession, chosen: argparse.Namespace) -> int:
    if chosen.function in _EXPORT_BASED_COMMANDS:
        source = commands.list_table_folders(
            Exports(spark, chosen.data_dir)["source_tables"]
        )
    else:
        hidden = (
            json.loads(Path(file).read_text())
            if (file := chosen.hidden_settings)
            else {}
        )
        source = Catalog(
            spark, chosen.source, chosen.source_prefix, hidden_settings=hidden
        )
    destination = Catalog(
        spark,
        chosen.destination,
        chosen.destination_prefix,
        chosen.destination_root,
        chosen.table_format,
    )
    kind = _get_options_class(chosen.function)
    options = kind(**_values(chosen, [option.name for option in fields(kind)]))
    result = chosen.function(source, destination, options)
    _write_and_show_result(result, chosen.result)
    return int(not options.dry_run and not result.where(is_failed()).isEmpty())


def _run_job(spark: SparkSession, chosen: argparse.Namespace) -> int:
    settings = _values(chosen, get_job_settings(chosen.function))
    _write_and_show_result(
        chosen.function(spark, chosen.data_dir, **settings), chosen.result
    )
    return 0


def _write_and_show_result(result: DataFrame, folder: str | None) -> None:
    """Store the whole result, since it may be a plan to review, and show how it starts."""
    spark = result.sparkSession
    folder = folder or new_scratch_folder(spark, "results")
    result.write.parquet(folder)
    stored = spark.read.schema(result.schema).parquet(escape_glob(folder))
    stored.show(truncate=100)
    print(f"All {stored.count()} rows are in {folder}")

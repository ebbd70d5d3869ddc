"""Options for live catalog commands. The default is a dry run that only returns the plan."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from metaferry.inventory.snapshot import DEFAULT_SAVE_LOCATION
from metaferry.migration.attempts import DEFAULT_WORKERS


def _option_field(default, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True, kw_only=True)
class RunOptions:
    """Options shared by all live catalog commands."""

    allow_list: Sequence[str] = _option_field(
        (), "the schemas to take; all of them if it is empty"
    )
    pattern: str = _option_field("*", "the tables to take, such as 'raw_*|*_bak'")
    dry_run: bool = _option_field(True, "stop after planning")
    resume: bool = _option_field(
        False, "skip what earlier runs on the same output folder completed"
    )
    output_dir: str | None = _option_field(
        None, "the folder for the scans and the outcome log"
    )
    workers: int = _option_field(
        DEFAULT_WORKERS, "how many schemas or tables are under way at once"
    )

    def __post_init__(self):
        if self.resume and not self.output_dir:
            raise ValueError("Resuming needs the output_dir of the earlier run.")


@dataclass(frozen=True, kw_only=True)
class MigrationOptions(RunOptions):
    """Additional options for a full migration."""

    save_inventory: bool = _option_field(False, "save the three inventory tables")
    save_location: str = _option_field(
        DEFAULT_SAVE_LOCATION, "the schema for the inventory tables"
    )
    copy_external: bool = _option_field(
        False, "copy external tables too, instead of registering them"
    )
    incremental: bool = _option_field(
        False, "let copies made this way take only the new files"
    )
    views: bool = _option_field(False, "create the views too, over the migrated tables")
    verify: bool = _option_field(
        False, "compare every table with its source, row by row"
    )

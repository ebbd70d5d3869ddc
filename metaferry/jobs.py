"""Registry of the jobs that run over a folder of metastore exports, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = [
    "inventory",
    "storage",
    "plans",
    "views",
    "migration",
    "outcomes",
    "access",
    "usage",
    "streaming",
    "forecast",
]


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's jobs by name. Each is called as `job(spark, data_dir, **settings)`."""
    return discover_jobs(f"metaferry.{area}.jobs")


def get_job_settings(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's settings (keyword-only parameters) with their defaults."""
    return inspect.getfullargspec(job).kwonlydefaults or {}


def discover_jobs(module: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: job
        for name, job in vars(import_module(module)).items()
        if inspect.isfunction(job)
        and job.__module__ == module
        and not name.startswith("_")
    }

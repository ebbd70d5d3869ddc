"""Run a corpus job over a folder of tables and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from metaferry.jobs import get_area_jobs, get_job_settings
from metaferry.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m metaferry.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_area_jobs("llm").items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        job_parser.add_argument("data_dir", help="the folder that holds the tables")
        job_parser.add_argument("result", help="a new folder for the result")
        for setting, default in get_job_settings(job).items():
            job_parser.add_argument(
                f"--{setting}",
                type=type(default),
                default=default,
                help="(default: %(default)r)",
            )
        job_parser.set_defaults(job=job)

    args = parser.parse_args(argv)
    settings = {
        setting: getattr(args, setting) for setting in get_job_settings(args.job)
    }
    args.job(spark or build_session(), args.data_dir, **settings).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()

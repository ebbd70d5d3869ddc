"""Test helpers for building small exports and comparing DataFrames with rows or SQL results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metaferry.jobs import AREAS, discover_jobs, get_area_jobs
from metaferry.sources.exports import SCHEMAS

JOBS = {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
JOBS |= discover_jobs("metaferry.presets")

# A job's reference SQL is the constant named after it in its area's `sql` module.
JOB_SQL = {
    name: getattr(sql_module, name.upper())
    for area in AREAS
    if area != "forecast"
    for sql_module in [import_module(f"metaferry.{area}.sql")]
    for name in get_area_jobs(area)
    if hasattr(sql_module, name.upper())
}

# Make small inputs exercise the same code paths as large ones: shuffle joins and keys split across
# partitions. Also use a non-UTC session time zone, since not every cluster runs on UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def write_exports(folder: Path, rows_by_export: dict[str, list[tuple]]) -> str:
    """Append a Parquet file to each given export in `folder`; create other missing exports empty."""
    for name, ddl in SCHEMAS.items():
        export_dir = folder / f"{name}.parquet"
        if name in rows_by_export or not export_dir.exists():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [
                dict(zip(schema.names, row)) for row in rows_by_export.get(name, [])
            ]
            export_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(records, schema), export_dir / f"{uuid4()}.parquet"
            )
    return str(folder)


def entry(name: str, *columns: str, **fields: str) -> tuple:
    """Build a table listing row, e.g. `entry("s.t", "id: long", Type="VIEW", View_Text="...")`."""
    lines = [f"{label.replace('_', ' ')}: {value}" for label, value in fields.items()]
    lines += [
        "Schema: root",
        *[f" |-- {column} (nullable = true)" for column in columns],
    ]
    return (*name.split("."), False, "\n".join(lines) + "\n")


def day(offset: float) -> datetime:
    """Return the naive UTC timestamp `offset` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=offset)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_explain_output(df)


def get_explain_output(df: DataFrame) -> str:
    """Return the formatted `explain` output via the JVM, as capturing stdout is not thread-safe."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query).arrow())


def rows(table: DataFrame | pa.Table) -> Counter:
    """Return a multiset of row tuples, with lists and structs as tuples and naive UTC timestamps."""
    columns = _to_arrow(table).columns
    return Counter(zip(*[map(_to_hashable, column.to_pylist()) for column in columns]))


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    actual_rows = rows(actual)
    expected_rows = Counter(expected)
    missing = list(expected_rows - actual_rows)
    extra = list(actual_rows - expected_rows)
    assert not missing and not extra, f"missing: {missing[:5]}\nextra: {extra[:5]}"


def assert_matches_sql(actual: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    actual = _to_arrow(actual)
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert_rows_equal(actual, rows(expected))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value

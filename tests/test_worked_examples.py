"""Test jobs on small datasets against hand-computed rows. All names and logs are synthetic."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

import pytest

from metaferry.functions.information import ORC_SERDE
from tests.support import JOBS, assert_rows_equal, day, entry, write_exports
from tests.test_access import (
    CATALOG,
    DIRECTORY,
    LAKE,
    ORDERS,
    REFUNDS,
    SCHEMA,
    SECURABLES,
)

# Maps each job name to its input exports and expected output rows.
EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}


def register_examples(exports: dict[str, list[tuple]], **expected: list[tuple]) -> None:
    EXAMPLES.update({job: (exports, rows) for job, rows in expected.items()})


HEADER = "Owner: ann\nCreated Time: Sat Feb 03 17:05:09 UTC 2024\nComment: Type: x\nType: MANAGED\n"
EDGE_CASE_ENTRY = ("s", "a`b", False, f"{HEADER}Provider: hive\nSchema: root")
register_examples(
    {
        "source_tables": [EDGE_CASE_ENTRY, EDGE_CASE_ENTRY, ("", "tmp", True, None)],
        "target_tables": [("s", "c", False, "")],
        "schema_listing": [
            ("s", "hive_metastore", None, None),
            ("S", "main", None, None),
        ],
    },
    inventory_report=[
        (False, "x", "parquet", 2, 1, 1),
        (False, None, None, 1, 1, 1),
        (True, None, None, 3, 2, 2),
    ],
    inventory_preview=[
        ("schemas", 1, "s", None),
        ("tables", 1, "", "tmp"),
        ("tables", 2, "s", "a`b"),
    ],
    union_inventories=[
        *[
            (
                "hive_metastore",
                "s",
                "a`b",
                False,
                "`hive_metastore`.`s`.`a``b`",
                EDGE_CASE_ENTRY[3],
            )
        ]
        * 2,
        ("hive_metastore", "", "tmp", True, "`tmp`", None),
        ("main", "s", "c", False, "`main`.`s`.`c`", ""),
    ],
    parse_fields_strict=[
        (
            "s",
            "a`b",
            None,
            "ann",
            datetime(2024, 2, 3, 17, 5, 9),
            None,
            "MANAGED",
            "hive",
        )
        + (None, None),
        ("", "tmp", *[None] * 8),
    ],
    strip_schema_section=[
        *[("s", "a`b", f"{HEADER}Provider: hive\n", 12)] * 2,
        ("", "tmp", None, None),
    ],
    misparsed_fields=[("s", "a`b", "Type", "x", "MANAGED")],
    mislabelled_providers=[("s", "a`b", None, "unknown", None)],
    sync_statements=[
        (
            step,
            "s",
            table,
            dry_run,
            f"SYNC {object_type} main.{name} FROM hive_metastore.{name}{suffix}",
        )
        for step, table, object_type, name in [
            ("sync_schema", "", "DATABASE", "`s`"),
            ("sync_table", "a`b", "TABLE", "`s`.`a``b`"),
        ]
        for dry_run, suffix in [(True, " DRY RUN"), (False, "")]
    ],
    schema_owner_statements=[
        ("s", True, "ALTER SCHEMA main.`s` OWNER TO `metastore admins`")
    ],
)

register_examples(
    {
        "source_tables": [
            entry(
                "s.t",
                *("ID: long", "a: b: string", "day: date"),
                Partition_Columns="[`day`]",
                Table_Properties="[note=a, b, team=x, team=y]",
            )
        ],
        "target_tables": [entry("s.t", "id: integer", "day: date", "old: string")],
    },
    column_inventory=[
        ("s", "t", 1, "ID", "long", True, False),
        ("s", "t", 2, "a: b", "string", True, False),
        ("s", "t", 3, "day", "date", True, True),
    ],
    schema_drift=[
        ("s", "t", "id", "TYPE_CHANGED", "long", "integer"),
        ("s", "t", "a: b", "ADDED", "string", None),
        ("s", "t", "old", "REMOVED", None, "string"),
    ],
    table_properties=[("s", "t", "note", "a, b"), ("s", "t", "team", "y")],
)

OUTER_TABLE = entry(
    "s.t",
    Type="MANAGED",
    Provider="delta",
    Location="s3://lake/t/",
    Partition_Columns="[`p`]",
)
NESTED_TABLE = entry(
    "x.in",
    Type="EXTERNAL",
    Provider="hive",
    Location="s3://lake/t/in",
    Serde_Library=ORC_SERDE,
)
CLONE_TEMPLATE = "CREATE OR REPLACE TABLE main.{} DEEP CLONE {}"
register_examples(
    {
        "source_tables": [OUTER_TABLE, NESTED_TABLE, entry("x.v", Type="VIEW")] * 2,
        "target_tables": [NESTED_TABLE],
        "schema_listing": [("s", "hive_metastore", None, None)],
        "securables": SECURABLES,
        "storage_files": [
            *[("s3://lake/t/p=a%2Fb", "new", 10, day(5))] * 2,
            ("s3://lake/t/p=a%2Fb", "_SUCCESS", 1, day(6)),
            ("s3://lake/t/in", "old", 30, day(1)),
            ("s3://lake/t_old", ".left", 7, day(0)),
        ],
        "outcome_log": [
            *[(1, day(1), 1, "clone_managed", "s", "t", 5, "Complete")] * 2,
            (2, day(2), 1, "clone_managed", "s", "t", 6, "[GONE] first"),
            (3, day(3), 1, "clone_managed", "s", "t", None, None),
            (4, day(9), 2, "clone_managed", "s", "t", 1, "[GONE] again: no"),
        ],
    },
    partition_inventory=[
        ("s", "t", "p=a%2Fb", True, ("a/b",), 1, 10),
        ("s", "t", "in", False, None, 1, 30),
    ],
    orphan_files=[("s3://lake/t_old", 1, 7, day(0))],
    folder_location_plan=[
        ("s3://lake", "lake", 1, 1, False, False),
        ("s3://lake/t", "t", 1, 1, False, True),
    ],
    overlapping_locations=[
        ("s", "t", "s3://lake/t", 0, 1, None),
        ("x", "in", "s3://lake/t/in", 0, 0, "s3://lake/t"),
    ],
    location_coverage=[
        ("s", "t", "s3://lake/t", LAKE, "lake", 1),
        ("x", "in", "s3://lake/t/in", LAKE, "lake", 1),
    ],
    drop_cascade_impact=[("s", 1, 0, 3, 41, 1), ("x", 0, 1, 0, 0, 0)],
    classify_routes=[
        *[("s", "t", route, None) for route in ("clone_managed", "convert_location")],
        *[("s", "t", route, None) for route in ("register_external", "clone_path")],
        *[("x", "in", route, None) for route in ("register_external", "clone_path")],
        ("x", "v", "skip", "VIEW"),
    ],
    path_clone_statements=[
        ("s", "t", CLONE_TEMPLATE.format("`s`.`t`", "`delta`.`s3://lake/t/`"), None),
        ("x", "in", CLONE_TEMPLATE.format("`x`.`in`", "`ORC`.`s3://lake/t/in`"), None),
        ("x", "v", None, "VIEW"),
    ],
    sync_schemas_apply=[("s", 1, 0, 0, 0, 0, 0)],
    outcome_rollup=[
        (1, "clone_managed", 3, 1, 1, 1, 11, day(1), day(3)),
        (2, "clone_managed", 1, 0, 1, 0, 1, day(9), day(9)),
    ],
    outcome_error_classes=[("clone_managed", "GONE", 2, 1, "[GONE] again: no")],
    migration_progress=[("s", 0, 1, 0, 40, 0, 0.0), ("x", 1, 0, 0, 30, 30, 1.0)],
    stale_clones=[("s", "t", day(1), 1, 10, day(5))],
)

register_examples(
    {
        "source_tables": [
            entry("b.t", Type="MANAGED"),
            entry("a.low", Type="VIEW", View_Text="SELECT 1 FROM `B`.t JOIN gone"),
            entry("a.high", Type="VIEW", View_Text="select 1 from low"),
            entry("c.ring", Type="VIEW", View_Text="SELECT 1 FROM ring"),
        ],
        "target_tables": [entry("b.t")],
    },
    view_dependencies=[
        ("a", "low", "hive_metastore.b.t", True, True),
        ("a", "low", "hive_metastore.a.gone", False, False),
        ("a", "high", "hive_metastore.a.low", True, False),
        ("c", "ring", "hive_metastore.c.ring", True, False),
    ],
    view_migration_order=[
        ("a", "low", 1, True),
        ("a", "high", 2, True),
        ("c", "ring", None, False),
    ],
    schema_cutover_groups=[("a", "a", 2), ("b", "a", 2), ("c", "c", 1)],
)

CHANGES = [
    ("CREATE", "Type: MANAGED"),
    ("ALTER", "Type: MANAGED\nOwner: bo"),
    ("DROP", None),
] * 2
register_examples(
    {
        "table_changes": [
            (i, day(i), operation, "s", "t", metadata)
            for i, (operation, metadata) in enumerate(CHANGES)
        ]
    },
    table_history=[
        (0, "s", "t", 1, "MANAGED", None, None, day(0), day(2)),
        (3, "s", "t", 2, "MANAGED", None, None, day(3), day(5)),
    ],
)


def make_table_row(
    catalog: str, table: str, column_a: int | None, tags: list | None
) -> tuple:
    return 1, catalog, "s", table, column_a, "", None, None, tags, None, None


register_examples(
    {
        "table_rows": [
            *[make_table_row("hive_metastore", "t", 1, None)] * 2,
            make_table_row("main", "t", 1, None),
            make_table_row("main", "t", 1, []),
            make_table_row("hive_metastore", "u", None, None),
        ]
    },
    reconcile_copies=[
        ("s", "t", 2, 2, 1, 1, "DIFFERENT"),
        ("s", "u", 1, 0, 1, 0, "NOT_COPIED"),
    ],
    load_partitioned_table=[
        (i, *group) for i in (1, 2, 3) for group in [(1, 4, 1), (None, 1, 1)]
    ],
)

STATEMENTS = [
    ("GRANT", "select, USE SCHEMA", CATALOG, "ann"),
    ("GRANT", "SELECT", ORDERS, "ann"),
    ("REVOKE", "SELECT", ORDERS, "ann"),
    ("GRANT", "SELECT,,READ FILES", ORDERS, "ann"),
    ("SET OWNER", None, ORDERS, "left"),
]
register_examples(
    {
        "securables": SECURABLES,
        "principal_directory": DIRECTORY,
        "grant_log": [
            (i, day(i), *statement, "root") for i, statement in enumerate(STATEMENTS)
        ]
        * 2,
        "source_tables": [entry("shop.orders")],
        "outcome_log": [(1, day(1), 1, "sync_table", "shop", "orders", 1, "Complete")],
        "access_log": [
            (1, day(1), "ann", "SELECT", " `Orders` ", "hive_metastore", "shop"),
            *[(2, day(2), "ann", "SELECT", "hive_metastore.shop.orders", None, None)]
            * 2,
            (3, day(3), "bo", "SELECT", "`shop.orders`", None, None),
            (4, day(4), "bo", "SELECT", "a..b", None, None),
        ],
        "sql_statements": [
            (1, day(1), 7, "ann", "USE CATALOG lab"),
            (2, day(2), 7, "ann", "CREATE SCHEMA Notes;"),
            (3, day(3), 8, "bo", "create schema if not exists lab.notes"),
        ],
    },
    grant_history=[
        (CATALOG, "ann", "SELECT", 0, day(0), None, None),
        (CATALOG, "ann", "USE SCHEMA", 0, day(0), None, None),
        (ORDERS, "ann", "SELECT", 1, day(1), 2, day(2)),
        (ORDERS, "ann", "SELECT", 3, day(3), None, None),
        (ORDERS, "ann", "READ FILES", 3, day(3), None, None),
    ],
    invalid_privileges=[(3, "READ FILES", ORDERS, "TABLE", "ann", "WRONG_TYPE")],
    namespace_summary=[
        (CATALOG, "CATALOG", "main", 1, 2, 0, 0),
        (SCHEMA, "SCHEMA", "main.shop", 0, 2, 0, 0),
    ],
    inherited_grants=[
        (ORDERS, "ann", "SELECT", "main.shop.orders", True, False, True),
        (REFUNDS, "ann", "SELECT", "main.shop.refunds", False, False, True),
    ],
    schema_privilege_counts=[
        (SCHEMA, "USE SCHEMA", "main.shop", 0, 1, 1),
        (SCHEMA, "CREATE TABLE", "main.shop", 0, 0, 0),
        (SCHEMA, "CREATE VIEW", "main.shop", 0, 0, 0),
    ],
    redundant_grants=[(ORDERS, "ann", "SELECT", "main.shop.orders", CATALOG)],
    group_closure=[
        *[(member, "analysts", 1) for member in ("ann", "left", "staff")],
        *[("ann", "staff", 2), ("left", "staff", 2), ("analysts", "staff", 1)],
    ],
    current_owners=[
        (CATALOG, "CATALOG", "main", "root", 0, "ACTIVE"),
        (SCHEMA, "SCHEMA", "main.shop", "root", 0, "ACTIVE"),
        (ORDERS, "TABLE", "main.shop.orders", "left", 1, "INACTIVE"),
        (REFUNDS, "TABLE", "main.shop.refunds", None, 0, "NONE"),
        (LAKE, "EXTERNAL LOCATION", "lake", "root", 0, "ACTIVE"),
    ],
    replay_created_objects=[("SCHEMA", "lab.notes", "ann", 2, day(2))],
    resolve_names=[
        (1, "hive_metastore", "shop", "orders", "RESOLVED"),
        (2, "hive_metastore", "shop", "orders", "RESOLVED"),
        (3, "main", "default", "shop.orders", "DANGLING"),
        (4, None, None, None, "MALFORMED"),
    ],
    legacy_use_after_migration=[("shop", "orders", "ann", day(1), 1, 0, day(2))],
    cutover_access_gaps=[("ann", ORDERS, "main.shop.orders", 2)],
)

register_examples(
    {
        "securables": SECURABLES,
        "principal_directory": DIRECTORY,
        "access_log": [
            (i, day(i), principal, "SELECT", "hive_metastore.shop.orders", None, None)
            for i, principal in enumerate(["left", "never listed"])
        ],
    },
    cutover_grant_statements=[],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    job_names = [test.callspec.params["name"] for test in module_tests]
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(name: str):
        return JOBS[name](
            spark, write_exports(base_dir / name, EXAMPLES[name][0])
        ).toArrow()

    pool = ThreadPoolExecutor(8)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name][1])

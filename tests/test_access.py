"""Tests for each rule of the privilege model. All principals and statements are synthetic."""

import pytest

from metaferry.access import jobs
from metaferry.sources.stored import StoredTable
from metaferry.usage import jobs as usage
from tests.support import assert_rows_equal, day, entry

CATALOG, SCHEMA, ORDERS, REFUNDS, LAKE = range(5)
ALL_USERS_GROUP = "account users"

SECURABLES = [
    (CATALOG, "CATALOG", "main", None, None, "root", None),
    (SCHEMA, "SCHEMA", "main.shop", CATALOG, None, "root", None),
    (ORDERS, "TABLE", "main.shop.orders", CATALOG, SCHEMA, "ann", "s3://lake/orders/"),
    (
        REFUNDS,
        "TABLE",
        "main.shop.refunds",
        CATALOG,
        SCHEMA,
        None,
        "s3://lake_2/refunds",
    ),
    (LAKE, "EXTERNAL LOCATION", "lake", None, None, "root", "s3://lake/"),
]
DIRECTORY = [
    ("root", "USER", True, True, None),
    ("ann", "USER", False, True, ["analysts"]),
    ("bo", "USER", False, True, []),
    ("left", "USER", False, False, ["analysts"]),
    ("analysts", "GROUP", False, True, ["staff"]),
    ("staff", "GROUP", False, True, ["analysts"]),
]
ALL_USERS_USAGE_GRANT = ("GRANT", "USE CATALOG, USE SCHEMA", CATALOG, ALL_USERS_GROUP)


@pytest.fixture
def estate(exports):
    """Return an export writer that logs the given statements, one per day.

    Each statement is a tuple of `(action, privileges, securable_id, grantee[, grantor])`.
    """

    def write_estate(*statements: tuple, **extra_exports: list[tuple]) -> str:
        grant_log = [
            (n, day(n), *(*statement, "root")[:5])
            for n, statement in enumerate(statements)
        ]
        return exports(
            securables=SECURABLES,
            principal_directory=DIRECTORY,
            grant_log=grant_log,
            **extra_exports,
        )

    return write_estate


def test_read_access_requires_select_even_for_owners_and_admins(spark, estate):
    assert_rows_equal(jobs.user_read_access(spark, estate(ALL_USERS_USAGE_GRANT)), [])


def test_read_privileges_can_be_inherited_from_different_groups(spark, estate):
    data_dir = estate(
        ("GRANT", "USE CATALOG", CATALOG, ALL_USERS_GROUP),
        ("GRANT", "USE SCHEMA", SCHEMA, "staff"),
        ("GRANT", "SELECT", ORDERS, "analysts"),
        ("GRANT", "SELECT", REFUNDS, "bo"),
    )
    assert_rows_equal(
        jobs.user_read_access(spark, data_dir), [("ann", ORDERS, "main.shop.orders")]
    )
    assert_rows_equal(
        jobs.blocked_select_grants(spark, data_dir), [("bo", REFUNDS, True, False)]
    )
    assert_rows_equal(jobs.grantee_read_access(spark, data_dir), [])


def test_all_users_group_has_read_access_until_select_is_revoked(
    spark, estate, exports
):
    data_dir = estate(
        (
            "GRANT",
            "CREATE SCHEMA, CREATE TABLE, CREATE VIEW, USE CATALOG",
            CATALOG,
            ALL_USERS_GROUP,
        ),
        ("GRANT", "USE SCHEMA", SCHEMA, ALL_USERS_GROUP),
        ("GRANT", "SELECT", ORDERS, ALL_USERS_GROUP),
    )
    assert jobs.live_grants(spark, data_dir).count() == 6
    assert jobs.live_grants(spark, data_dir, on=["main.shop"]).count() == 1
    assert_rows_equal(
        jobs.grantee_read_access(spark, data_dir),
        [(ALL_USERS_GROUP, ORDERS, "main.shop.orders")],
    )

    exports(
        grant_log=[(3, day(3), "REVOKE", "SELECT", ORDERS, ALL_USERS_GROUP, "root")]
    )
    assert jobs.live_grants(spark, data_dir).count() == 5
    assert jobs.grantee_read_access(spark, data_dir).isEmpty()


def test_select_on_orphaned_table_is_blocked(spark, estate, exports):
    estate(ALL_USERS_USAGE_GRANT, ("GRANT", "SELECT", 99, "bo"))
    data_dir = exports(
        securables=[(99, "TABLE", "main.shop.stray", None, None, None, None)]
    )
    assert_rows_equal(
        jobs.blocked_select_grants(spark, data_dir), [("bo", 99, True, True)]
    )


def test_revoke_preserves_other_privileges_and_inherited_grants(spark, estate):
    data_dir = estate(
        ("GRANT", "SELECT", SCHEMA, "staff"),
        ("GRANT", "select , Modify", ORDERS, "ann"),
        ("REVOKE", "SELECT", ORDERS, "ann"),
    )
    table_grants_df = jobs.live_grants(spark, data_dir, on=["main.shop.orders"])
    assert_rows_equal(
        table_grants_df.select("grantee", "privilege"), [("ann", "MODIFY")]
    )
    assert_rows_equal(
        jobs.ineffective_revokes(spark, data_dir), [(ORDERS, "ann", "SELECT", 2, 1)]
    )


def test_grant_authority_transfers_with_ownership(spark, estate):
    data_dir = estate(
        ("GRANT", "SELECT", ORDERS, "x", "ann"),
        ("GRANT", "SELECT", ORDERS, "x", "bo"),
        ("SET OWNER", None, ORDERS, "bo"),
        ("GRANT", "SELECT", ORDERS, "x", "ann"),
        ("SET OWNER", None, ORDERS, "staff"),
        ("REVOKE", "SELECT", ORDERS, "x", "ann"),
        ("REVOKE", "SELECT", ORDERS, "x", "root"),
        ("GRANT", "SELECT", REFUNDS, "x", None),
    )
    result_df = jobs.unauthorised_grants(spark, data_dir).select("seq", "owner_name")
    assert_rows_equal(result_df, [(1, "ann"), (3, "bo"), (7, None)])


def test_file_access_bypass_is_limited_to_tables_in_granted_location(spark, estate):
    data_dir = estate(
        ("GRANT", "READ FILES", LAKE, ALL_USERS_GROUP),
        ("GRANT", "SELECT", SCHEMA, "staff"),
    )
    expected = [("root", ORDERS, LAKE), ("bo", ORDERS, LAKE)]
    assert_rows_equal(jobs.file_access_bypass(spark, data_dir), expected)


def test_audit_uses_grants_as_of_read_time(spark, estate):
    day_offsets = [0.5, 1, 1.5, 2, 3.5]
    reads = [
        (n, day(offset), "ann", "SELECT", "orders", None, "shop")
        for n, offset in enumerate(day_offsets)
    ]
    grant = ("GRANT", "SELECT", ORDERS, "staff")
    revoke = ("REVOKE", "SELECT", ORDERS, "staff")
    data_dir = estate(ALL_USERS_USAGE_GRANT, grant, revoke, grant, access_log=reads)
    result_df = usage.audit_reads_as_of(spark, data_dir).select(
        "access_id", "was_allowed"
    )
    assert_rows_equal(result_df, enumerate([False, True, True, False, True]))


def test_cutover_generates_only_missing_grants(spark, estate):
    read_event = (day(0), "bo", "SELECT", "Shop.`orders`", "hive_metastore", None)
    reads = [(access_id, *read_event) for access_id in (1, 2, 2)]
    data_dir = estate(
        ("GRANT", "USE CATALOG", CATALOG, ALL_USERS_GROUP), access_log=reads
    )
    result_df = usage.cutover_grant_statements(spark, data_dir).select(
        "statement_text", "read_count"
    )
    expected = [
        ("GRANT USE SCHEMA ON SCHEMA `main`.`shop` TO `bo`", 2),
        ("GRANT SELECT ON TABLE `main`.`shop`.`orders` TO `bo`", 2),
    ]
    assert_rows_equal(result_df, expected)


def test_grant_is_used_if_any_member_reads_a_table_in_scope(spark, estate):
    data_dir = estate(
        ("GRANT", "SELECT", SCHEMA, "staff"),
        ("GRANT", "SELECT", REFUNDS, "ann"),
        ("GRANT", "SELECT", ORDERS, "bo"),
        access_log=[
            (1, day(9), "ann", "SELECT", "shop.orders", None, None),
            (2, day(9), "bo", "DESCRIBE", "shop.orders", None, None),
        ],
    )
    unused_df = usage.unused_select_grants(spark, data_dir).select(
        "securable_id", "grantee"
    )
    assert_rows_equal(unused_df, [(REFUNDS, "ann"), (ORDERS, "bo")])


@pytest.mark.parametrize("owner", ["ann", "left", "stranger"])
def test_ownership_is_restored_only_if_changed_and_source_owner_is_active(
    spark, estate, owner
):
    listing = [entry("shop.orders", Owner=owner), entry("shop.refunds", Owner="bo")]
    result_df = jobs.ownership_statements(spark, estate(source_tables=listing))
    expected = [("ALTER TABLE `main`.`shop`.`refunds` OWNER TO `bo`",)]
    assert_rows_equal(result_df.select("statement_text"), expected)


def test_script_replay_uses_per_session_defaults(spark, exports, output_dir):
    script = [
        (1, "CREATE CATALOG IF NOT EXISTS trial;"),
        (1, "-- pick one\nUSE CATALOG `Trial`;"),
        (1, "USE shop"),
        (2, "GRANT SELECT ON TABLE orders TO bo"),
        (1, "GRANT SELECT, MODIFY\n  ON TABLE orders\n  TO `account users`;"),
        (2, "REVOKE MODIFY ON TABLE trial.shop.orders FROM `account users`"),
        (1, "USE CATALOG other"),
        (1, "GRANT SELECT ON TABLE orders TO ann"),
        (1, "-- GRANT SELECT ON TABLE orders TO nobody"),
        (1, "GRANT SELECT TO nobody"),
    ]
    data_dir = exports(
        sql_statements=[
            (n, day(0), session_id, "ann", text)
            for n, (session_id, text) in enumerate(script)
        ]
    )
    expected = [
        ("TABLE", "main.default.orders", "bo", "SELECT", 3),
        ("TABLE", "trial.shop.orders", ALL_USERS_GROUP, "SELECT", 4),
        ("TABLE", "other.default.orders", "ann", "SELECT", 7),
    ]
    assert_rows_equal(
        jobs.replay_grant_script(spark, data_dir, output_dir=output_dir), expected
    )
    quarantined_df = StoredTable(spark, f"{output_dir}/unreadable_statements").read()
    assert_rows_equal(
        quarantined_df.select("statement_text"), [("GRANT SELECT TO nobody",)]
    )

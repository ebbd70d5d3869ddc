"""Tests for rewriting view SQL to target the destination catalog."""

from pathlib import Path

from metaferry.views.jobs import rewrite_view_definitions, view_creation_statements
from tests.support import assert_rows_equal, entry, rows

REWRITES = {
    "SELECT * FROM hive_metastore.a.t": "SELECT * FROM main.a.t",
    "SELECT * FROM `HIVE_METASTORE` . `a.b`.t": "SELECT * FROM main . `a.b`.t",
    "SELECT hive_metastore.a.t.c FROM a.t": "SELECT main.a.t.c FROM main.a.t",
    "select 1 from t join  `u` using (c)": "select 1 from main.`s`.t join  main.`s`.`u` using (c)",
    "SELECT 1 FROM (SELECT 1 FROM t) x": "SELECT 1 FROM (SELECT 1 FROM main.`s`.t) x",
    "WITH w AS (FROM t) SELECT 1 FROM W": "WITH w AS (FROM main.`s`.t) SELECT 1 FROM W",
    "SELECT extract(year FROM d) FROM t": "SELECT extract(year FROM d) FROM main.`s`.t",
    "SELECT *\r\nFROM t\nWHERE id > 5": "SELECT *\r\nFROM main.`s`.t\nWHERE id > 5",
}
# Each @ marks a table reference that must be qualified with a catalog and schema.
QUERIES_WITH_TABLE_MARKERS = [
    "SELECT a, b FROM @t x JOIN @u ON f(a, b) = c, @v, VALUES (1), (2) AS w(n) ORDER BY a, b",
    "SELECT (SELECT 1 FROM @t), b FROM ((@t JOIN @u)), (SELECT a, b FROM @v) x, @w GROUP BY a, b",
    "WITH t AS (SELECT 1 FROM @t), u (a, b) AS (TABLE t) SELECT a, b FROM t, u, @v",
    "SELECT 1 FROM (WITH t AS (SELECT 1) SELECT 1 FROM t) x, @t UNION TABLE @u",
    "WITH RECURSIVE r(n) AS (SELECT 1 FROM @t UNION ALL SELECT n FROM r) SELECT n FROM r",
    "SELECT 1 FROM /* a /* FROM t */ it's */ @t JOIN -- FROM x\n@u LATERAL VIEW f(m) e AS k, v",
    "SELECT substring(a FROM (SELECT 1 FROM @t)), 'C:\\\\', r'\\' FROM @t WINDOW a AS (), b AS ()",
]
REWRITES |= {
    query.replace("@", ""): query.replace("@", "main.`s`.")
    for query in QUERIES_WITH_TABLE_MARKERS
}
UNCHANGED_QUERIES = [
    "SELECT 1 FROM other.a.t",
    "SELECT 1 FROM my_hive_metastore.a.t",
    "SELECT 1 FROM hive_metastore_2.a.t",
    "SELECT 'FROM hive_metastore.a.t', \"it's FROM t\"",
    "SELECT 1 /* FROM t */ -- FROM hive_metastore.a.t",
    "SELECT a IS NOT DISTINCT FROM b, trim(BOTH 'x' FROM c), `FROM t`",
    "SELECT 1 FROM parquet.`/lake/t` JOIN range(3)",
    "SELECT 1 FROM VALUES (1)",
]


def test_rewrites_only_table_references(spark, exports):
    expected = REWRITES | {query: query for query in UNCHANGED_QUERIES}
    views = [
        entry(f"s.v{i}", Type="VIEW", View_Text=query)
        for i, query in enumerate(expected)
    ]
    result_df = rewrite_view_definitions(spark, exports(source_tables=views))
    assert (
        dict(rows(result_df.select("view_text", "rewritten_text")).keys()) == expected
    )


def test_unqualified_names_resolve_against_view_creation_namespace(spark, exports):
    namespace_fields = {"View_Catalog_and_Namespace": "hive_metastore.home"}
    source_tables = [
        entry("s.v", Type="VIEW", View_Text="SELECT 1 FROM t", **namespace_fields),
        entry("s.cut_off", Type="VIEW"),
        entry("s.t", Type="MANAGED"),
    ]
    result_df = rewrite_view_definitions(
        spark, exports(source_tables=source_tables * 2), destination="new-1"
    )
    statement = "CREATE OR REPLACE VIEW `new-1`.`s`.`v` AS SELECT 1 FROM `new-1`.home.t"
    assert_rows_equal(
        result_df.select("table_name", "statement_text"),
        [("v", statement), ("cut_off", None)],
    )


def test_rewrites_long_view_definition_in_full(spark, exports):
    query = " UNION ".join(
        [f"SELECT '{'x' * 50_000}' FROM a.t", *["SELECT 'y' FROM a.t"] * 5_000]
    )
    data_dir = exports(source_tables=[entry("s.v", Type="VIEW", View_Text=query)])
    result_row = rewrite_view_definitions(spark, data_dir).first()
    assert result_row.rewritten_text == query.replace("a.t", "main.a.t")


def test_reports_wave_and_failure_reason_for_each_view(spark, exports):
    cases = {
        "sound": ("SELECT * FROM t, s.other_home", "home", 2, None),
        "other_home": ("SELECT * FROM t", "home", 1, None),
        "loop": ("SELECT * FROM loop", None, None, "CYCLE"),
        "lost": ("SELECT * FROM t", None, 1, "MISSING_TABLE"),
        "above": ("SELECT * FROM `LOST`", None, 2, "READS_BROKEN_VIEW"),
        "blank": (None, None, 1, "NO_TEXT"),
        "in_text": ("SELECT 'cut", None, 1, "CUT_OFF"),
        "in_comment": ("SELECT 1 /* /* */ cut", None, 1, "CUT_OFF"),
    }
    views = [
        (i, "s", name, cases[name][1], ["c"], cases[name][0])
        for i, name in enumerate(cases)
    ]
    source_tables = [
        entry("home.t", Type="MANAGED"),
        entry("s.sound", Type="VIEW", View_Text="stale"),
    ]
    data_dir = exports(source_tables=source_tables, view_definitions=views * 2)
    result_df = view_creation_statements(spark, data_dir)
    assert_rows_equal(
        result_df.select("table_name", "wave", "reason"),
        [(name, *cases[name][2:]) for name in cases],
    )
    statement = "CREATE OR REPLACE VIEW main.`s`.`other_home` (`c`) AS SELECT * FROM main.`home`.t"
    assert ("READY", statement) in rows(result_df.select("status", "statement_text"))


def test_script_creates_views_in_dependency_order(
    spark, exports, destination, output_dir
):
    destination.create_schema("s")
    spark.range(3).write.saveAsTable(destination.table_id("s", "t"))
    schema = f"{destination.schema_prefix}s"
    queries = {
        "a": f"SELECT b.id + 10 AS id FROM t, hive_metastore.{schema}.b WHERE t.id = 0",
        "b": "WITH w AS (SELECT * FROM c) SELECT * FROM w\nWHERE id > 0 -- no zero",
        "broken": "SELECT * FROM gone",
        "c": f"SELECT * FROM {schema}.t",
        "loop": "SELECT * FROM loop",
    }
    views = [
        entry(f"{schema}.{name}", Type="VIEW", View_Text=queries[name])
        for name in queries
    ]
    data_dir = exports(source_tables=[entry(f"{schema}.t", Type="MANAGED"), *views])
    view_creation_statements(
        spark, data_dir, destination=destination.name, output_dir=output_dir
    )

    script, broken_views_script = (
        "".join(
            file.read_text() for file in sorted(Path(output_dir, name).rglob("part-*"))
        )
        for name in ("view_statements", "broken_view_statements")
    )
    assert broken_views_script.count("CREATE") == 2
    with destination.using("s"):
        for statement in script.split(";\n")[:-1]:
            spark.sql(statement)
    assert_rows_equal(destination.read("s", "a"), [(11,), (12,)])
    assert destination.table_names("s") == ["a", "b", "c", "t"]

"""Generate a small random data estate covering the edge cases that the export schemas allow.

All data is synthetic, and much of the text is deliberately malformed. Names and paths are drawn
from small value pools to force frequent collisions, nesting and cycles. IDs are not ordered by
timestamp, and about 10% of the rows are duplicated.
"""

import random
from collections.abc import Callable
from decimal import Decimal

from tests.support import day

SCHEMA_NAMES = [
    "default",
    "core_ledger",
    "core_crm",
    "Core_Crm",
    "größe",
    "s1",
    "s2",
    "s3",
    "s`4",
]
TABLE_NAMES = [
    "t",
    "order",
    "007",
    "invoices_x",
    "x_bak",
    "xbak",
    "v1",
    "v2",
    "v3",
    "名",
    "a`b",
]
USERS = [f"user{number}" for number in range(7)] + ["USER1", ""]
GROUPS = [f"group{number}" for number in range(7)] + ["account users"]
UNKNOWN_PRINCIPALS = ["gone", "unknown group"]
LINE_ENDINGS = ["\n", "\n", "\n", "\r\n", "\r", "\x85", "\u2028", "\u2029"]
PATH_SEGMENTS = ["a", "a", "b", "a_old", "A", "_tmp", ".x", "", "o'b\\"]
PARTITION_SEGMENTS = [
    "p=1",
    "p=a%2Fb+%25%32%e9%zz%",
    "q=x=y",
    "p=",
    "p=__HIVE_DEFAULT_PARTITION__",
]
TIMESTAMPS = [
    "Sat Feb 03 17:05:09 UTC 2024",
    "Mon Feb 29 00:00:00 UTC 2024",
    "Tue Feb 29 00:00:00 UTC 2023",
    "Sat Feb 03 24:00:00 UTC 2024",
    "Sat Feb 03 17:05:60 UTC 2024",
    "Sat Feb 3 17:05:09 UTC 2024",
    "Sat FEB 03 17:05:09 UTC 2024",
    "Sat Feb 03 17:05:09 CET 2024",
    "Sat Feb 03 17:05:09 UTC 2024 ",
    "UNKNOWN",
]
SERDES = [
    "org.apache.hadoop.hive.ql.io.orc.OrcSerde",
    "other.OrcSerde",
    "x.LazySimpleSerDe",
    "AvroSerDe",
    "x.ParquetHiveSerDe",
    "x.",
]
COMMENTS = ["-"] * 8 + ["Location: trap", "a Type: MANAGED", "\nProvider: x"]
PROPERTIES = [
    "[a=1, b.c=x, y, a=2]",
    "[]",
    "[junk, k==, z=]",
    "[a=1",
    "[Type: x, n=[1], é=2]",
]
COLUMN_LINES = [
    " |-- id: long (nullable = false)",
    " |-- id: long (nullable = true)",
    " |-- ID: string (nullable = true)",
    " |-- p: string (nullable = true)",
    " |-- Type: a: b: decimal(9,2) (nullable = true)",
    " |-- Größe 🌦: struct (nullable = true)",
    " |    |-- inner: long (nullable = true)",
    " |-- Schema: long (nullable = true)",
    " |-- cut: lon",
]
PRIVILEGES = [
    "SELECT",
    "select ",
    "USE SCHEMA",
    " Use Catalog",
    "USE CATALOG",
    "USE SCHEMA",
]
RARE_PRIVILEGES = [
    "MODIFY",
    "READ FILES",
    "READ FILES",
    "CREATE TABLE",
    "FLY",
    "",
    "\tSELECT",
]
STEPS = ["create_schema", "sync_table", "register_table", "clone_managed", "clone_path"]
ERRORS = [
    None,
    "",
    "Completed: no",
    "[A.B] x",
    "[]y",
    "[" + "🌦" * 250 + "]",
    "E: a:b\nc",
    ":",
]


class EdgeCaseEstateGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def exports(self) -> dict[str, list[tuple]]:
        source = self._listing(80)
        securables = self._securables()
        migrated = self._random.sample(source, 30)
        target = {row[:2]: row for row in self._listing(20)}
        target |= {row[:2]: (*row[:3], self._drifted(row[3])) for row in migrated}
        exports_allowing_duplicates = {
            "schema_listing": self._schema_listing(),
            "source_tables": source,
            "target_tables": list(target.values()),
            "table_changes": self._changes(),
            "storage_files": self._files(),
            "table_rows": self._table_rows(),
            "outcome_log": self._log(200, self._outcome),
            "grant_log": self._log(400, lambda: self._grant(len(securables))),
            "access_log": self._log(600, self._access),
            "sql_statements": self._log(300, self._statement),
        }
        return {
            name: self._with_repeats(rows)
            for name, rows in exports_allowing_duplicates.items()
        } | {
            "securables": securables,
            "principal_directory": self._directory(),
        }

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10 + 1)
        return self._random.sample(rows, len(rows))

    def _some(self, values: list, max_count: int, min_count: int = 0) -> list:
        return self._random.choices(
            values, k=self._random.randint(min_count, max_count)
        )

    def _mostly(self, value, probability: float = 0.9):
        return value if self._random.random() < probability else None

    def _moment(self):
        return day(self._random.randrange(-2, 28) * 3.01)

    def _log(self, num_rows: int, make_event: Callable[[], tuple]) -> list[tuple]:
        ids = self._random.sample(range(-num_rows, 10**12), num_rows - 2) + [
            -(2**62),
            2**62,
        ]
        return [(event_id, self._moment(), *make_event()) for event_id in ids]

    def _table(self) -> tuple[str, str]:
        if self._random.random() < 1 / 3:
            return "default", "t"
        return self._pick(SCHEMA_NAMES), self._pick(TABLE_NAMES)

    def _folder(self) -> str:
        return "/".join(
            [self._pick(["s3://x", "dbfs:", "/mnt"]), *self._some(PATH_SEGMENTS, 3)]
        )

    def _location(self) -> str:
        return self._mostly(self._folder(), 0.97) or self._pick(
            ["", "/", "plain", "DBFS:/a"]
        )

    def _typed_name(self) -> str:
        parts = [
            self._pick(["hive_metastore", "hive_metastore", "main", "c1"]),
            *self._table(),
        ]
        templates = ["{}"] * 20 + ["`{}`"] * 4 + ["", "``", "`{}.x`", "x.{}"]
        included_parts = parts[self._pick([0, 1, 2]) :]
        name = ".".join(self._pick(templates).format(part) for part in included_parts)
        return self._pick([name, name, name.replace("a", "A"), f" {name} "])

    def _information(self) -> str | None:
        keywords = self._some([" FROM ", " join  ", " xFROM ", " FROM\t"], 2)
        fields = {
            "Catalog": "hive_metastore",
            "Owner": self._pick(USERS),
            "Created Time": self._pick(TIMESTAMPS),
            "Last Access": self._pick(TIMESTAMPS),
            "Comment": self._pick(COMMENTS),
            "Type": self._pick(
                ["MANAGED", "EXTERNAL", "VIEW"] * 4 + ["managed", "VIEW ", ""]
            ),
            "Provider": self._pick(
                ["hive", "hive", "HIVE", "parquet", "orc", "delta", "a`b", ""]
            ),
            "View Text": "SELECT 1"
            + "".join(keyword + self._typed_name() for keyword in keywords),
            "Table Properties": self._pick(PROPERTIES),
            "Location": self._location() + self._pick(["", "", "/", "//"]),
            "Serde Library": self._pick(SERDES),
            "Partition Provider": "Catalog",
            "Partition Columns": self._pick(["[`p`]", "[`p`, `q`]", "[]", ""]),
        }
        lines = [
            f"{label}: {value}" for label, value in fields.items() if self._mostly(True)
        ]
        lines += ["Schema: root", *self._some(COLUMN_LINES, 5), ""]
        text = self._pick(LINE_ENDINGS).join(lines)
        truncated = text[: self._random.randrange(len(text))]
        return self._mostly(text) or self._pick([None, "", truncated])

    def _drifted(self, text: str | None) -> str | None:
        old, new = self._pick(
            [("", ""), ("long", "int"), ("-- id", "-- Id"), ("s3://", "gs://")]
        )
        return text and text.replace(old, new)

    def _listing(self, num_rows: int) -> list[tuple]:
        names = [
            (schema, table) for schema in ["", *SCHEMA_NAMES] for table in TABLE_NAMES
        ]
        return [
            (
                schema,
                table,
                not (schema and self._mostly(True, 0.95)),
                self._information(),
            )
            for schema, table in self._random.sample(names, num_rows)
        ]

    def _schema_listing(self) -> list[tuple]:
        return [
            (
                schema,
                catalog,
                self._pick([None, "", "x"]),
                self._pick([None, "", self._folder()]),
            )
            for catalog in ("hive_metastore", "main", "Main")
            for schema in self._random.sample([*SCHEMA_NAMES, "empty", "S1"], 7)
        ]

    def _changes(self) -> list[tuple]:
        texts = [None, *[self._information() for _ in range(3)]]
        change_types = ["ALTER", "DROP", "drop"]
        return self._log(
            150, lambda: (self._pick(change_types), *self._table(), self._pick(texts))
        )

    def _files(self) -> list[tuple]:
        names = ["part-0", "part-1", "part-2", "_SUCCESS", ".crc"]
        folders = [
            "/".join([self._folder(), *self._some(PARTITION_SEGMENTS, 2)])
            for _ in range(300)
        ]
        files = dict.fromkeys(
            (folder.rstrip("/"), self._pick(names)) for folder in folders
        )
        return [
            (*file, self._pick([0, 1, 7, 3 * 10**9]), self._moment()) for file in files
        ]

    def _table_rows(self) -> list[tuple]:
        texts = [
            None,
            "",
            "NULL",
            " x ",
            'a,"b"\\',
            "1\r\n2\r3\n",
            "été 🌦",
            "#",
            '""',
            "\0",
        ]
        records = [
            (
                self._pick([None, 1, 2**62]),
                self._pick([None, 0, -1]),
                self._pick(texts),
                self._pick([None, Decimal("9999999999999999.99"), Decimal("-0.01")]),
                self._pick([None, day(0.123456789), day(-30_000)]),
                self._pick([None, [], [None], ["a", "b"], ["b", "a"]]),
                self._pick([None, (None, None), ("x", 1)]),
                self._pick([None, "", "01", "1", "eu/west", "a b%20+=:"]),
            )
            for _ in range(30)
        ]
        tables = [
            ("core_ledger", "order"),
            ("core_ledger", "007"),
            ("core_crm", "t"),
            ("s1", "t"),
        ]
        catalogs = ["hive_metastore", "hive_metastore", "main", "c1"]
        return [
            (row_id, self._pick(catalogs), *self._pick(tables), *values)
            for row_id, *values in self._random.choices(records, k=150)
        ]

    def _outcome(self) -> tuple:
        step, (schema, table) = self._pick(STEPS), self._table()
        table = None if step == "create_schema" else self._mostly(table)
        message = self._pick(ERRORS + ["Complete"] * 8)
        return (
            self._pick([1, 2]),
            step,
            schema,
            table,
            self._pick([None, 0, 5, 9000]),
            message,
        )

    def _securables(self) -> list[tuple]:
        """Generate securables with list indexes as IDs: two catalogs, four schemas, then the rest."""
        securables = [("CATALOG", name, None, None) for name in ("main", "c1")]
        securables += [
            ("SCHEMA", f"main.s{n}", self._mostly(n % 2), None) for n in range(4)
        ]
        for _ in range(22):
            securable_type = self._pick(["TABLE", "TABLE", "TABLE", "VIEW", "FUNCTION"])
            parent_ids = self._pick([0, 0, 0, 1, 99, None]), self._pick(
                [2, 2, 3, 4, 5, 0, None]
            )
            securables.append(
                (
                    securable_type,
                    ".".join(["main", *self._table()]).lower(),
                    *parent_ids,
                )
            )
        securables += [
            ("EXTERNAL LOCATION", self._pick(SCHEMA_NAMES), None, None)
            for _ in range(7)
        ]
        creators = [None, *USERS, *GROUPS, *UNKNOWN_PRINCIPALS]
        return [
            (
                securable_id,
                *fields,
                self._pick(creators),
                self._mostly(self._location()),
            )
            for securable_id, fields in enumerate(securables)
        ]

    def _directory(self) -> list[tuple]:
        return [
            (
                name,
                "GROUP" if name in GROUPS else self._pick(["USER", "SERVICE"]),
                not self._mostly(True),
                bool(self._mostly(True, 0.8)),
                self._mostly(
                    self._some([None, "user0", *GROUPS, *UNKNOWN_PRINCIPALS], 2)
                ),
            )
            for name in USERS + GROUPS
        ]

    def _grant(self, num_securables: int) -> tuple:
        action = self._pick(["GRANT"] * 5 + ["REVOKE"] * 4 + ["SET OWNER", "grant"])
        privileges = self._mostly(",".join(self._some(PRIVILEGES + RARE_PRIVILEGES, 3)))
        securable_id = self._pick(
            [0, *[self._random.randint(0, num_securables) for _ in range(4)]]
        )
        principals = USERS + GROUPS + UNKNOWN_PRINCIPALS
        return (
            action,
            privileges,
            securable_id,
            self._pick(principals),
            self._mostly(self._pick(principals)),
        )

    def _access(self) -> tuple:
        return (
            self._mostly(self._pick(USERS + GROUPS[-2:] + UNKNOWN_PRINCIPALS)),
            self._pick(["SELECT", "SELECT", "SELECT", "INSERT", "DESCRIBE"]),
            self._mostly(self._typed_name(), 0.97),
            self._pick([None, None, "hive_metastore", "Hive_Metastore", ""]),
            self._pick([None, None, "Default", "s1", ""]),
        )

    def _statement(self) -> tuple:
        name = ".".join(self._some(["a", "`B`"], 4, 1))
        securable_type = self._pick(["CATALOG", "schema", "table"])
        if_not_exists = self._pick(["", "IF NOT EXISTS "])
        columns = self._pick(["", "(a INT)"])
        privileges = ",".join(self._some(PRIVILEGES + [""], 2, 1))
        statement = self._pick(
            [
                self._pick(["USE CATALOG ", "USE SCHEMA ", "USE "])
                + self._pick(["a", "`b`", "a b", ""]),
                f"USE {self._pick(['CATALOG', 'SCHEMA'])} {self._pick(['a', 'b'])}",
                f"GRANT {privileges}\n\tON {securable_type} {name} TO `account users`",
                f"grant {privileges} on {securable_type} {name} {self._pick(['to', 'from', ''])} x",
                f"REVOKE {privileges} ON {securable_type} {name} FROM "
                + self._pick(["x", "`account  users`"]),
                f"CREATE {securable_type} {if_not_exists}{name}{columns}",
            ]
        )
        raw_sql = self._pick(["{}", "{} ;\n", "-- note\r\n{};", "-- {}"]).format(
            statement
        )
        return (
            self._pick([1, 1, 2, 3]),
            self._mostly(self._pick(USERS)),
            self._mostly(raw_sql),
        )

"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from metaferry.functions import information as info
from metaferry.functions import names, paths
from metaferry.sources.local import create_local_dataframe
from tests.support import rows

TEXT = "information"


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each `information` column value."""

    def assert_values(expression: Column, expected: dict) -> None:
        input_df = create_local_dataframe(
            spark, [(text,) for text in expected], f"{TEXT} string"
        )
        assert (
            dict(rows(input_df.select(TEXT, expression.alias("value"))).keys())
            == expected
        )

    return assert_values


def test_loose_field_matches_anywhere_in_text(check):
    expected = {
        None: None,
        "none": "",
        "type: x": "",
        "Type: MANAGED\r\nLocation: ": "MANAGED",
        "Type:  padded  next": " padded ",
        "Table Properties: [Type: zzz]\nType: VIEW": "zzz]",
    }
    check(info.loose_field("Type"), expected)


def test_strict_field_matches_only_whole_lines(check):
    expected = {
        None: None,
        "Partition Provider: Catalog": None,
        "Provider: \nProvider: orc": None,
        "Comment: Provider: fake\x85Provider: orc ": "orc",
    }
    check(info.field("Provider"), expected)


def test_hive_provider_normalises_to_parquet_unless_serde_is_orc(check):
    expected = {
        "Provider: hive": "parquet",
        "Provider: HIVE": "HIVE",
        f"Provider: delta\nSerde Library: {info.ORC_SERDE}": "ORC",
        "Provider: hive\nSerde Library: other.OrcSerde": "parquet",
    }
    check(info.normalised_provider(), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_parses_only_valid_timestamps_in_listing_format(check):
    expected = {
        "Sat Feb 03 17:05:09 UTC 2024": datetime(2024, 2, 3, 17, 5, 9),
        "Mon Feb 29 00:00:00 UTC 2024": datetime(2024, 2, 29),
        "Tue Feb 29 00:00:00 UTC 2023": None,
        "Sat Feb 03 24:00:00 UTC 2024": None,
        "Sat Feb 03 17:05:09 CET 2024": None,
        "UNKNOWN": None,
    }
    check(info.parse_listing_time(F.col(TEXT)), expected)


def test_long_input_is_parsed_without_truncation(check):
    text = (
        "".join(f" |-- c{n}: long (nullable = true)\n" for n in range(50_000))
        + "Type: VIEW"
    )
    check(
        F.struct(F.size(info.complete_column_lines()), info.field("Type")),
        {text: (50_000, "VIEW")},
    )


def test_properties_split_only_on_commas_followed_by_key(check):
    expected = {
        "Table Properties: [junk, a=1, x y, b.c==, d=]": ("a=1, x y", "b.c==", "d="),
        "Table Properties: [a=1": (),
    }
    check(info.property_entries(), expected)


def test_qualified_names_split_on_dots_outside_backticks(check):
    expected = {
        "a..b": ("a", "", "b"),
        "`a.b`.c": ("`a.b`", "c"),
        "a.`b": None,
        "": ("",),
    }
    check(names.split_qualified_name(F.col(TEXT)), expected)


def test_only_asterisk_and_pipe_are_pattern_metacharacters(check):
    expected = {
        "T_BAK": True,
        "txbak": False,
        "_bak": True,
        "5%": True,
        "50": False,
        "x5%": False,
    }
    check(names.matches_pattern(F.col(TEXT), "*_bak|5%"), expected)


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    name = "a`b.c d"
    text = "it's \\ ${spark.app.name} \n --"
    row = spark.sql(f"SELECT {names.literal(text)} AS {names.quote(name)}").first()
    assert row.asDict() == {name: text}


def test_partition_values_are_unescaped_once(check):
    expected = {
        "eu%2Fwest": "eu/west",
        "a+b%252F": "a+b%2F",
        "%zz%e9%": "%zzé%",
        "": "",
        paths.NULL_PARTITION: None,
    }
    check(paths.partition_value(F.col(TEXT)), expected)


def test_path_is_hidden_if_any_segment_is_hidden(check):
    expected = {"a/_log/x": True, ".crc": True, "a_b/c.d": False, "": False}
    check(paths.is_hidden(F.col(TEXT)), expected)

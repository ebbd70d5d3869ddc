"""Tests for format-preserving pseudonymisation. All personal data and keys are synthetic."""

import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from metaferry.llm import pii
from metaferry.llm.jobs import pseudonymise_documents
from metaferry.llm.tables import read_table
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, get_explain_output

KEY = "a made-up key"

# Maps each value to its PII type and the regex that its pseudonym must match.
VALUES = {
    "4111111111111111": ("card_number", r"4\d{15}"),
    "4111 1111 1111 1111": ("card_number", r"4\d{3}( \d{4}){3}"),
    "3782-822463-10005": ("card_number", r"3\d{3}-\d{6}-\d{5}"),
    "GB82 WEST 1234 5698 7654 32": ("iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    "DE89370400440532013000": ("iban", r"DE\d{20}"),
    "NO93 8601 1117 947": ("iban", r"NO\d\d( \d{4}){2} \d{3}"),
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": ("iban", r"MT\d\d( \w{4}){6} \d\d[A-Z]"),
    "(212)5550100": ("phone_number", r"\(\d{3}\)\d{7}"),
    "+1 (212) 555-0100": ("phone_number", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "212.555.0100": ("phone_number", r"\d{3}\.\d{3}\.\d{4}"),
    "+44 20 7946 0958": ("phone_number", r"\+44 \d\d \d{4} \d{4}"),
    "078-05-1120": ("social_security_number", r"[0-8]\d\d-\d\d-\d{4}"),
    "192.0.2.55": ("ip_address", r"(1\d\d|2[0-4]\d|25[0-5])\.\d\.\d\.[1-9]\d"),
    "2024-02-29": ("date", r"(19|20)\d\d-\d\d-\d\d"),
    "03.10.1990": ("date", r"\d\d\.\d\d\.\d{4}"),
    "12/31/1999": ("date", r"\d\d/\d\d/\d{4}"),
    "March 5, 2021": ("date", r"[A-Z][a-z]+ \d\d?, \d{4}"),
    "Mar 6, 2021": ("date", r"[A-Z][a-z]{2} \d\d?, \d{4}"),
    "éèê@example.org": ("email_address", r"[ß-ö]{3}@example\.org"),
    "Иван@example.org": ("email_address", r"[Ѐ-Я][а-џ]{3}@example\.org"),
    "Jo.Doe+7@example.org": (
        "email_address",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\+\d@example\.org",
    ),
}
NON_PII_TEXTS = [
    *(
        None,
        "",
        "no data",
        "4111111111111112",
        "GB00 WEST 1234 5698 7654 32",
        "666-05-1120",
    ),
    *(
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "31.04.2020",
        "00.01.2020",
        "Version 2.0",
        "a@b",
    ),
    *("x4111111111111111", "1" * 100_000, "a." * 100_000 + "@"),
]


def pseudonymise_texts(spark, texts: list[str | None], key: str = KEY) -> list:
    return sorted(pii.pseudonymise(documents(spark, texts), key).collect())


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_pseudonyms_preserve_format_and_are_consistent(spark):
    results = pseudonymise_texts(
        spark, [*VALUES, *(f"See {value}, or ({value})." for value in VALUES)]
    )
    pseudonyms = {value: row.text for value, row in zip(VALUES, results)}
    for (value, (pii_type, pattern)), sentence_row in zip(
        VALUES.items(), results[len(VALUES) :]
    ):
        assert pseudonyms[value] != value and re.fullmatch(
            pattern, pseudonyms[value]
        ), value
        assert (
            sentence_row.text == f"See {pseudonyms[value]}, or ({pseudonyms[value]})."
        )
        assert sentence_row.pseudonyms == [(pii_type, pseudonyms[value])] * 2
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0100"]) == "1" + extract_digits(
        pseudonyms["212.555.0100"]
    )

    card = pseudonyms["4111111111111111"]
    iban = pseudonyms["DE89370400440532013000"]
    assert (
        sum(sum(divmod(int(d) * (2 - n % 2), 10)) for n, d in enumerate(card)) % 10 == 0
    )
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert not {row.text for row in pseudonymise_texts(spark, [*VALUES], "another")} & {
        *pseudonyms.values()
    }


def test_detects_pii_adjacent_to_other_numbers_and_words(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    templates = [
        "{0}",
        "{1}",
        "12/2027 {0}",
        "{0} 2027",
        "{0} {0}",
        "{1} 12 EUR",
        "{1} BANK",
    ]
    actual = [
        row.text
        for row in pseudonymise_texts(
            spark, [template.format(card, iban) for template in templates]
        )
    ]
    assert not {card, iban} & {*actual}
    assert actual == [template.format(*actual[:2]) for template in templates]


def test_preserves_non_pii_text_and_other_columns(spark):
    docs = documents(spark, NON_PII_TEXTS * 2).withColumns(
        {"pseudonyms": F.lit(1), "kind": F.lit(2)}
    )
    expected = [(n, text, (), 2) for n, text in enumerate(NON_PII_TEXTS * 2)]
    assert_rows_equal(pii.pseudonymise(docs, KEY), expected)
    assert pii.pseudonymise(docs.limit(0), KEY).isEmpty()


def test_pseudonyms_do_not_collide(spark):
    addresses = [".".join(f"{n:04}") for n in range(10_000)]
    dates = [str(date(2099, 12, 31) - timedelta(n)) for n in range(0, 73_049, 23)]
    addresses_row, dates_row = pseudonymise_texts(
        spark, [" ".join(addresses), " ".join(dates)]
    )
    assert sorted(addresses_row.text.split()) == addresses
    assert len(set(map(date.fromisoformat, dates_row.text.split()))) == len(dates)


def test_pseudonymise_and_restore_round_trip(spark):
    texts = [
        *VALUES,
        *NON_PII_TEXTS,
        "word " * 200_000 + "\n".join(VALUES),
        "2020-01-02T03:04:05",
    ]
    pseudonymised = [row.text for row in pseudonymise_texts(spark, texts)]
    assert (
        not any(value in pseudonymised[-2] for value in VALUES)
        and pseudonymised[-1] != texts[-1]
    )
    assert_rows_equal(
        pii.restore(documents(spark, pseudonymised), KEY), enumerate(texts)
    )


def test_job_pseudonymises_sample_data_without_python_udfs_or_shuffle(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    result_df = pseudonymise_documents(spark, data_dir)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_explain_output(result_df))
    original_texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    pii_pattern = r"\w+\.\d+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    for row in result_df.collect():
        assert not any(
            value in row.text
            for value in re.findall(pii_pattern, original_texts[row.doc_id])
        )
        assert (row.text == original_texts[row.doc_id]) == (row.n_replaced == 0)

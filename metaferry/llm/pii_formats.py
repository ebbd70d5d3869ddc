"""PII formats and their rules for detection, validation, encoding and decoding.

A value is encoded as `(value, radix)` symbols, such that any combination of symbol values below
their radices decodes to a valid value of the same format. Separators are not encoded, so a number
yields the same symbols regardless of its formatting.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contiguous digit or letter ranges, each given by its first and last character, in ascending order.
_ASCII = ("09", "AZ", "az")
_ACCENTED_LATIN = ("ÀÖ", "ØÞ", "ßö", "øÿ", "Āſ")
_GREEK = ("ΑΡ", "ΣΩ", "άώ")
_CYRILLIC = ("ЀЯ", "аџ")


class Format(NamedTuple):
    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    take_apart: Callable[[Column], Column]
    put_together: Callable[[Column, Column], Column]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of `pattern` in `text` with the nth element of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _symbol(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("long").alias("value"), F.lit(radix).cast("long").alias("radix")
    )


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _make_character_format(
    kind: str,
    pattern: str,
    parts_pattern: str,
    is_valid: Callable[[Column], Column] = _always_valid,
    set_check_digits: Callable[[Column], Column] = lambda value: value,
    alphabets: Sequence[str] = _ASCII,
) -> Format:
    """Build a format that rewrites the second of the three capture groups in `parts_pattern`.

    Each character is replaced by one from the same range in `alphabets`. `set_check_digits` is
    then applied to the result.
    """
    char_pattern = f"[{''.join(map('-'.join, alphabets))}]"

    def get_range_bound(char: Column, side: int) -> Column:
        return F.coalesce(
            *[F.when(char <= bounds[1], ord(bounds[side])) for bounds in alphabets]
        )

    def encode_char(char: Column) -> Column:
        first = get_range_bound(char, 0)
        last = get_range_bound(char, 1)
        return _symbol(F.ascii(char) - first, last - first + 1)

    def decode_char(original_char: Column, offset: Column) -> Column:
        return F.format_string(
            "%c", (get_range_bound(original_char, 0) + offset).cast("int")
        )

    def encode(value: Column) -> Column:
        return F.transform(
            _extract_matches(F.regexp_extract(value, parts_pattern, 2), char_pattern),
            encode_char,
        )

    def decode(value: Column, symbols: Column) -> Column:
        prefix, body, suffix = (
            F.regexp_extract(value, parts_pattern, group) for group in (1, 2, 3)
        )
        characters = F.zip_with(
            _extract_matches(body, char_pattern), symbols, decode_char
        )
        return set_check_digits(
            F.concat(prefix, replace_matches(body, char_pattern, characters), suffix)
        )

    return Format(kind, pattern, is_valid, encode, decode)


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (2 - i % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    payload = F.regexp_replace(number, r"\d$", "")
    weighted_digits = F.transform(
        F.reverse(_extract_matches(payload, r"\d")), weight_digit
    )
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_mod_97_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    rearranged = _extract_matches(F.concat(account, country, F.lit("00")), r"\w")
    check_digits = 98 - F.aggregate(rearranged, F.lit(0), update_remainder)
    return F.format_string("%s%02d%s", country, check_digits, account)


def _make_checksum_format(
    kind: str, pattern: str, parts_pattern: str, set_check_digits: Callable
) -> Format:
    return _make_character_format(
        kind,
        pattern,
        parts_pattern,
        lambda x: set_check_digits(x) == x,
        set_check_digits,
    )


def _make_ip_address_format() -> Format:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def get_lower_bound(octet: Column) -> Column:
        return F.element_at(F.lit([0, 10, 100]), F.length(octet))

    def encode_octet(octet: Column) -> Column:
        radix = F.element_at(F.lit([10, 90, 156]), F.length(octet))
        return _symbol(octet.cast("int") - get_lower_bound(octet), radix)

    def decode(value: Column, symbols: Column) -> Column:
        octets = F.zip_with(
            _extract_matches(value, r"\d+"),
            symbols,
            lambda octet, offset: get_lower_bound(octet) + offset,
        )
        return F.array_join(octets.cast("array<string>"), ".")

    def encode(value: Column) -> Column:
        return F.transform(_extract_matches(value, r"\d+"), encode_octet)

    pattern = r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4)
    return Format("ip_address", pattern, _always_valid, encode, decode)


def _make_ssn_format() -> Format:
    """Build the SSN format, which excludes all-zero parts, area 666 and areas above 899."""

    def encode(value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[part].cast("int") for part in range(3)
        )
        area_index = area - F.when(area > 666, 2).otherwise(1)
        return F.array(
            _symbol(area_index, 898), _symbol(group - 1, 99), _symbol(serial - 1, 9999)
        )

    def decode(_: Column, symbols: Column) -> Column:
        area = symbols[0] + F.when(symbols[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)

    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    return Format("social_security_number", pattern, _always_valid, encode, decode)


_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATE_FIELDS = {
    "yyyy": r"(?:19|20)\d\d",
    "MMMM": f"(?:{_MONTHS})",
    "MMM": f"(?:{'|'.join(month[:3] for month in _MONTHS.split('|'))})",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": r"[0-3]\d",
    "d": r"[0-3]?\d",
    ".": r"\.",
}
_DATE_LAYOUTS = [
    *(
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "dd.MM.yyyy",
        "d.M.yyyy",
        "MM/dd/yyyy",
        "M/d/yyyy",
        "d/M/yyyy",
    ),
    *("MMMM d, yyyy", "d MMMM yyyy", "MMM d, yyyy", "d MMM yyyy"),
]


def _make_date_format(layout: str) -> Format:
    """Build a format for dates from 1900 to 2099, a range of exactly 17 * 4,297 days."""
    start_date = F.lit("1900-01-01").cast("date")

    def is_valid(value: Column) -> Column:
        return F.try_to_date(value, layout).isNotNull()

    def encode(value: Column) -> Column:
        days = F.datediff(F.to_date(value, layout), start_date)
        return F.array(_symbol(days % 17, 17), _symbol(F.floor(days / 17), 4297))

    def decode(_: Column, symbols: Column) -> Column:
        days = (symbols[1] * 17 + symbols[0]).cast("int")
        return F.date_format(F.date_add(start_date, days), layout)

    pattern = re.sub(r"y+|M+|d+|\.", lambda field: _DATE_FIELDS[field[0]], layout)
    return Format("date", pattern, is_valid, encode, decode)


# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build the IBAN regex.

    The country-specific length is needed to separate a space-grouped IBAN from the next word.
    """
    country_patterns = [
        rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{(length - 5) // 4}}}"
        rf" [A-Z\d]{{{(length - 1) % 4 + 1}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ]
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*country_patterns, fallback_pattern])})"


# Don't treat a year followed by four digit groups as the start of a card number.
_CARD_IN_FOURS = r"(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}"
_CARD = "|".join([r"\d{13,19}", _CARD_IN_FOURS, r"\d{4}[ -]\d{6}[ -]\d{4,5}"])
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]?|\d{3}[.-]\d{3}[.-])\d{4}"
)
_INTERNATIONAL_PHONE = r"\+[1-9](?:\)?[ .-]?\(?\d){7,14}"
_COUNTRY_CODE = r"\+?1(?=(?:\D*\d){10})|\+\d{1,3}(?=\D)|\+\d|"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"


def number_formats() -> list[Format]:
    """Return the number and date formats. If several match, the first takes precedence."""
    phone_pattern = f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}"
    return [
        _make_checksum_format("card_number", _CARD, "(.)(.*)(.)", _with_luhn_digit),
        _make_checksum_format(
            "iban", _iban_pattern(), "(....)(.*)()", _with_mod_97_digits
        ),
        _make_character_format(
            "phone_number", phone_pattern, f"({_COUNTRY_CODE})(.*)()"
        ),
        _make_ssn_format(),
        _make_ip_address_format(),
        *map(_make_date_format, _DATE_LAYOUTS),
    ]


def email_format() -> Format:
    """Return the email format, which rewrites only the local part (before the @).

    The pattern uses possessive quantifiers to avoid backtracking on long words.
    """
    pattern = rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@[\p{{L}}\d-]++(?:\.[\p{{L}}\d-]++)++"
    alphabets = _ASCII + _ACCENTED_LATIN + _GREEK + _CYRILLIC
    return _make_character_format(
        "email_address", pattern, "()(.*)(@.*)", alphabets=alphabets
    )

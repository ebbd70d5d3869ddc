"""Format-preserving pseudonymisation of PII, using only built-in Spark expressions.

Detects and validates card numbers, IBANs, phone numbers, social security numbers, IP addresses,
dates and the local part of email addresses. Each value is then permuted within its format by a
keyed Feistel network. The mapping is one-to-one and consistent across documents, and needs no
lookup table or shuffle. Check digits remain valid.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.llm.frames import let, with_struct_fields
from metaferry.llm.pii_formats import (
    Format,
    email_format,
    number_formats,
    replace_matches,
)

_FEISTEL_ROUNDS = 10


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace PII throughout `text_col` and add a `pseudonyms` column.

    The new column lists `(kind, pseudonym)` for each replacement, in order. Values that fail
    validation, such as a wrong Luhn digit or 30 February, are left unchanged, as is all other text.
    Null and empty texts pass through with an empty list. All rows are preserved, including
    duplicates, and an existing `pseudonyms` column is overwritten.

    Anyone with the key, or its digest (visible in query plans), can reverse the pseudonyms.
    """
    return with_struct_fields(docs, _rewrite_pii(text_col, key, direction=1))


def restore(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Reverse `pseudonymise`.

    Leading zeros in dates, and day-first dates with slashes, may not round-trip.
    """
    return docs.withColumn(
        text_col, _rewrite_pii(text_col, key, direction=-1)[text_col]
    )


def _rewrite_pii(text_col: str, key: str, direction: int) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    text = F.col(text_col).cast("string")
    email = email_format()
    numeric_formats = number_formats()
    # A number must not be part of a word or of a longer dotted number. A time may follow a date.
    number_pattern = "|".join(fmt.pattern for fmt in numeric_formats)
    pattern = rf"{email.pattern}|(?=[\d+(A-Z])(?<!\w|\d\.)(?:{number_pattern})(?!(?!T\d\d:)\w|\.\d)"

    def build_result(replacements: Column) -> Column:
        rewritten = replace_matches(text, pattern, replacements["pseudonym"])
        return F.struct(
            F.when(F.size(replacements) > 0, rewritten).otherwise(text).alias(text_col),
            F.filter(replacements, lambda x: x["kind"].isNotNull()).alias("pseudonyms"),
        )

    # Most texts have no digit or @, and this prefilter is much cheaper than the full pattern.
    candidate_text = F.when(text.rlike("[0-9@]"), text).otherwise("")
    matches = F.regexp_extract_all(candidate_text, F.lit(pattern), 0)
    formats = [email, *numeric_formats]
    return let(
        F.transform(
            matches, lambda x: _pseudonymise_value(x, formats, key_digest, direction)
        ),
        build_result,
    )


def _pseudonymise_value(
    value: Column, formats: Sequence[Format], key_digest: str, direction: int
) -> Column:
    """Return `(kind, pseudonym)`, or `(null, value)` if the value is not valid in any format."""

    def apply_format(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[Format], Column]) -> Column:
            return F.coalesce(
                *[
                    F.when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                ]
            )

        def permute(encoded: Column) -> Column:
            tweak = F.concat(F.lit(key_digest), encoded["kind"])
            return _feistel_permute(encoded["symbols"], tweak, direction)

        kind = dispatch(lambda fmt: F.lit(fmt.kind)).alias("kind")
        symbols = dispatch(lambda fmt: fmt.take_apart(value)).alias("symbols")
        permuted = let(F.struct(kind, symbols), permute)
        pseudonym = let(
            permuted, lambda x: dispatch(lambda fmt: fmt.put_together(value, x))
        )
        return F.struct(kind, F.coalesce(pseudonym, value).alias("pseudonym"))

    format_matches = [
        F.when(
            value.rlike(f"^(?:{fmt.pattern})$"),
            F.when(fmt.is_valid(value), format_index),
        )
        for format_index, fmt in enumerate(formats)
    ]
    return let(F.coalesce(*format_matches), apply_format)


def _feistel_permute(symbols: Column, tweak: Column, direction: int) -> Column:
    """Apply a keyed permutation to a mixed-radix number, or its inverse if `direction` is -1.

    The two Feistel halves are the symbols at even and odd indices. Rounds alternate between them,
    shifting each symbol of one half, modulo its radix, by a keyed hash of the entire other half.
    """

    def apply_round(values: Column, round_num: Column) -> Column:
        def shift_symbol(digest: Column, value: Column, i: Column) -> Column:
            radix = symbols[i]["radix"]
            shift = direction * F.pmod(F.xxhash64(digest, i), radix)
            return F.when(
                (i + round_num) % 2 == 0, F.pmod(value + shift, radix)
            ).otherwise(value)

        fixed_half = F.filter(values, lambda _, i: (i + round_num) % 2 == 1).cast(
            "array<string>"
        )
        message = F.concat_ws(",", tweak, round_num, F.size(values), fixed_half)
        return let(
            F.sha2(message, 256),
            lambda digest: F.transform(
                values, lambda value, i: shift_symbol(digest, value, i)
            ),
        )

    rounds = F.lit(list(range(_FEISTEL_ROUNDS))[::direction])
    return F.aggregate(rounds, symbols["value"], apply_round)

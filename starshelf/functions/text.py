"""Predicates and conversions for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four ASCII separator control characters.
_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return F.coalesce(F.rlike(text, F.lit(f"[^{_WHITESPACE}]")), F.lit(False))


def extract_decimal(text: Column | str) -> Column:
    """Return the trimmed text if it is a decimal number, or an empty string for any other text.

    A plain cast would also accept ``NaN``, ``Infinity``, ``5f`` and hexadecimal.
    """
    return F.regexp_extract(
        text, rf"\A[{_WHITESPACE}]*+({_DECIMAL})[{_WHITESPACE}]*+\z", 1
    )


def truncate_to_bigint(number: str, round_down: bool = False) -> str:
    """Return SQL converting :func:`extract_decimal` output to bigint; null if empty or too large.

    Truncates toward zero, or floors if ``round_down`` is set. A double is exact for up to 15
    digits. Longer numbers and those with an exponent are truncated as strings to avoid rounding up.
    """
    mantissa = f"regexp_extract({number}, '[0-9.]+', 0)"
    exponent = f"nvl(try_cast(regexp_extract({number}, '[eE](.*)', 1) AS double), 0)"
    digits = f"ltrim('0', replace({mantissa}, '.', ''))"
    scale = f"length(regexp_extract({mantissa}, '[.](.*)', 1))"
    # Cap the width at 20 digits, which already overflows a bigint.
    integer_width = (
        f"int(greatest(least(length({digits}) - {scale} + {exponent}, 20), 0))"
    )
    is_negative = f"startswith({number}, '-')"
    via_string = f"try_cast(IF({is_negative}, '-0', '0') || rpad({digits}, {integer_width}, '0') AS bigint)"
    via_double = f"try_cast({number} AS double)"
    if round_down:
        has_fraction = f"length(rtrim('0', {digits})) > {integer_width}"
        via_string = (
            f"try_subtract({via_string}, int({is_negative} AND {has_fraction}))"
        )
        via_double = f"floor({via_double})"
    fits_double = f"octet_length({number}) <= 15 AND NOT contains(lower({number}), 'e')"
    return f"IF({fits_double}, bigint({via_double}), {via_string})"


def tokenize_words(text: Column | str) -> Column:
    """Extract all lowercased tokens of two or more letters; null gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}{2,}"), 0
    )


def code_point_sum(text: Column | str) -> Column:
    """Return the sum of the text's Unicode code points."""
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.aggregate(characters, F.expr("0L"), lambda acc, char: acc + F.ascii(char))

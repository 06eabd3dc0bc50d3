"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.functions.text import WHITESPACE, _col

# A plain decimal or scientific number with optional sign and outer spaces.
# Guards the cast: ``try_cast`` alone accepts "1d", "0x1p3" and "NaN".
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


# Characters a plain number may contain (digits, sign, dot, exponent, ASCII spaces).
NUMBER_CHARS = "0123456789+-.eE \t\n\x0b\x0c\r"


def coerce_numeric(c) -> Column:
    """Text to double; anything that is not a plain number (``NUMBER_PATTERN``) or too large for one becomes null.

    The cast enforces the number's structure; deleting the allowed characters
    with ``translate`` and requiring nothing to remain rejects what the cast
    alone would accept ("1d", "0x1p3", "NaN", "Infinity").  Both are cheap
    character-level operations instead of a regular expression per value.
    """
    c = _col(c)
    plain = F.translate(c, NUMBER_CHARS, "") == ""
    number = c.try_cast("double")
    return F.when(plain & (F.abs(number) < F.lit(float("inf"))), number)


def round_half_even(c, places: int = 0) -> Column:
    """Round by scaling, ``rint`` (ties to even) and unscaling, as NumPy does.

    1.015 gives 1.01 here, where ``bround`` gives 1.02.
    """
    c = _col(c)
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def to_nullable_int(c) -> Column:
    """Whole double to bigint; null, NaN, infinite or out-of-range give null."""
    return F.rint(_col(c)).try_cast("long")


def regex_extract_number(c, pattern: str, group: int = 1) -> Column:
    """First captured number as double, null when the pattern does not match."""
    # Without a match the extracted text is empty, which is no number.
    return F.regexp_extract(_col(c), pattern, group).try_cast("double")


def duration_to_months(c, years_word: str = "Year", months_word: str = "Month") -> Column:
    """"X Years and Y Months" to 12*X + Y; null unless both parts match (case-sensitive)."""
    years = regex_extract_number(c, f"([0-9]+)[{WHITESPACE}]+{years_word}")
    months = regex_extract_number(c, f"([0-9]+)[{WHITESPACE}]+{months_word}")
    return years * 12 + months

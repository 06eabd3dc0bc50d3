"""Text scrubbing expressions.

Whitespace is the set of characters Python's ``str.isspace`` accepts, spelled
out as a regex class so that Spark (Java regex) and other engines agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python defines it: tab, newline, vertical tab, form feed,
# carriage return, the four information separators, space, next line, no-break
# space, Ogham space, en quad .. hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = ("\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
              "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")

WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# Whole-field texts a CSV reader of the reference's stack turns into missing
# values (case-sensitive, untrimmed).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                  "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND",
                  "1.#QNAN", "-1.#QNAN"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c, tokens=MISSING_TOKENS) -> Column:
    """Null a field whose whole text is one of ``tokens``; keep anything else."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


ASCII_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"


def only_chars(c, chars: str) -> Column:
    """True when every character of the text is one of ``chars`` (no regex)."""
    return F.translate(_col(c), chars, "") == ""


def keep_chars(c, allowed: str, literal: str | None = None) -> Column:
    """Delete every character outside the regex class body ``allowed``.

    ``literal`` may list the same characters explicitly; text made only of
    them is then passed through without running the regular expression.
    """
    c = _col(c)
    scrubbed = F.regexp_replace(c, f"[^{allowed}]", "")
    if literal is None:
        return scrubbed
    return F.when(only_chars(c, literal), c).otherwise(scrubbed)


def symbols_to_space(c, allowed: str = "a-zA-Z" + WHITESPACE, literal: str | None = None) -> Column:
    """Replace each character outside ``allowed`` with one space (runs kept); ``literal`` as in ``keep_chars``."""
    c = _col(c)
    spaced = F.regexp_replace(c, f"[^{allowed}]", " ")
    return spaced if literal is None else F.when(only_chars(c, literal), c).otherwise(spaced)


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace of every kind (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def title_case(c) -> Column:
    """Upper-case a letter at the start or after a non-letter; lower-case the rest.

    ``initcap`` only starts words after a space ("J.smith"); this starts them
    after any non-letter ("J.Smith"), as Python's ``str.title`` does for ASCII
    letters.  One space is inserted after every non-letter other than a
    space, ``initcap`` runs, and exactly those inserted spaces are removed.
    Plain string functions, so the whole expression stays in generated code.
    """
    c = _col(c)
    spaced = F.regexp_replace(c, "([^A-Za-z ])", "$1 ")
    general = F.regexp_replace(F.initcap(spaced), "([^A-Za-z ]) ", "$1")
    # Text of letters and spaces only: initcap alone is exact.
    return F.when(only_chars(c, ASCII_LETTERS + " "), F.initcap(c)).otherwise(general)


def scrub_digits(c) -> Column:
    """Keep only 0-9 (signs, dots and decoration are lost)."""
    return keep_chars(c, "0-9", DIGITS)


def scrub_decimal(c) -> Column:
    """Keep only 0-9 and '.'."""
    return keep_chars(c, "0-9.", DIGITS + ".")


def scrub_signed_digits(c) -> Column:
    """Keep 0-9 and one leading minus sign (the sign survives the scrub)."""
    c = _col(c)
    digits = scrub_digits(c)
    return F.when(c.rlike(f"^[{WHITESPACE}]*-"), F.concat(F.lit("-"), digits)).otherwise(digits)

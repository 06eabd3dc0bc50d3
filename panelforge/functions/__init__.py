"""Scalar Column expressions.  All run JVM-side; none needs a Python UDF."""

from panelforge.functions.codes import (
    MIN_PAYMENT_CODES, MONTHS, encode_labels, month_label, month_number,
)
from panelforge.functions.numeric import (
    NUMBER_PATTERN, coerce_numeric, duration_to_months, regex_extract_number,
    round_half_even, to_nullable_int,
)
from panelforge.functions.rules import (
    blank_to_label, clamp_lower, conditional_override, fill_constant,
    null_out_of_range, sentinels_to_null,
)
from panelforge.functions.text import (
    MISSING_TOKENS, WHITESPACE, keep_chars, null_tokens, scrub_decimal,
    scrub_digits, scrub_signed_digits, strip_whitespace, symbols_to_space,
    title_case,
)

__all__ = [
    "MIN_PAYMENT_CODES", "MONTHS", "encode_labels", "month_label", "month_number",
    "NUMBER_PATTERN", "coerce_numeric", "duration_to_months", "regex_extract_number",
    "round_half_even", "to_nullable_int",
    "blank_to_label", "clamp_lower", "conditional_override", "fill_constant",
    "null_out_of_range", "sentinels_to_null",
    "MISSING_TOKENS", "WHITESPACE", "keep_chars", "null_tokens", "scrub_decimal",
    "scrub_digits", "scrub_signed_digits", "strip_whitespace", "symbols_to_space",
    "title_case",
]

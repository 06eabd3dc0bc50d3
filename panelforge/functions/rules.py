"""Cell-level predicates and overrides (no row is ever dropped)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.functions.text import _col


def conditional_override(cond: Column, value, c) -> Column:
    """``value`` where ``cond`` holds, else the column unchanged."""
    return F.when(cond, value if isinstance(value, Column) else F.lit(value)).otherwise(_col(c))


def blank_to_label(c, label: str = "Not Specific") -> Column:
    """Relabel the empty string; null stays null."""
    c = _col(c)
    return F.when(c == "", F.lit(label)).otherwise(c)


def clamp_lower(c, lo) -> Column:
    """Raise values below ``lo`` to ``lo``; null stays null (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).otherwise(c)


def null_out_of_range(c, lo, hi) -> Column:
    """Null values outside the inclusive range [lo, hi]."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def sentinels_to_null(c, values=("Valor ausente", "", " ")) -> Column:
    """Null the exact sentinel values."""
    c = _col(c)
    return F.when(~c.isin(list(values)), c)


def fill_constant(c, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))

"""Ordered labels and coded enums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.functions.text import _col

# English month names in calendar order.
MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]

# Minimum-payment answers and their codes.
MIN_PAYMENT_CODES = {"No": 0, "Yes": 1, "NM": 2}


def month_number(c, labels=MONTHS) -> Column:
    """1-based position of an exact label (case and spaces matter), else null."""
    pos = F.array_position(F.array(*[F.lit(m) for m in labels]), _col(c))
    return F.when(pos > 0, pos.cast("int"))


def month_label(c, labels=MONTHS) -> Column:
    """The label itself when it is one of ``labels`` exactly, else null."""
    c = _col(c)
    return F.when(c.isin(list(labels)), c)


def encode_labels(c, codes: dict = MIN_PAYMENT_CODES) -> Column:
    """Map exact labels to integer codes; anything else is null."""
    c = _col(c)
    expr = None
    for label, code in codes.items():
        expr = (F.when(c == label, F.lit(code)) if expr is None
                else expr.when(c == label, F.lit(code)))
    return expr.cast("long")

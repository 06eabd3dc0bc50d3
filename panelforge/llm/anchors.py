"""Find texts that may share long passages without comparing passages.

Every passage of ``window`` symbols has an anchor: the smallest hash among the
``part``-symbol strings inside it.  Equal passages have equal anchors, so a
passage can only be repeated if its anchor is.  Anchors are sparse (about two in
``window - part`` positions), which makes counting them cheap, and counting
anchors never underestimates how often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import stored

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def rolling(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` symbols from each position on (symbols are random 64-bit codes)."""
    n = len(symbols)
    if n < size:
        return np.empty(0, dtype=np.uint64)
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(symbols * inverse[:n], out=total[1:], dtype=np.uint64)
    return (total[size:] - total[:-size]) * power[:n - size + 1]


def anchors_of(symbols: np.ndarray, window: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window at each start, and the hashes that occur twice or more in this text."""
    parts = rolling(symbols, part)
    parts ^= parts >> np.uint64(31)
    parts *= np.uint64(0xBF58476D1CE4E5B9)
    parts ^= parts >> np.uint64(29)
    least, reach, wanted = parts, 1, window - part + 1
    while reach < wanted and len(least):
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    if not len(least):
        return least, least
    chosen = parts[np.isin(parts, np.unique(least[np.r_[True, least[1:] != least[:-1]]]))]
    chosen.sort()
    return least, chosen[1:][chosen[1:] == chosen[:-1]]


def _anchor_rows(docs: DataFrame, symbols_of: Callable, window: int, part: int) -> DataFrame:
    """(anchor, key) of every text; an anchor that a text holds twice also comes with the inverted key."""
    def run(batches):
        for batch in batches:
            anchors, keys = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                least, twice = anchors_of(symbols_of(text.as_py()), window, part)
                if len(least):
                    own = np.unique(least[np.r_[True, least[1:] != least[:-1]]])
                    again = own[np.isin(own, twice)] if len(twice) else own[:0]
                    anchors += [own, again]
                    keys += [np.full(len(own), key), np.full(len(again), ~key)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(anchors).view(np.int64)), pa.array(np.concatenate(keys))],
                                             names=["anchor", "key"])
    return docs.select("key", "text").mapInArrow(run, "anchor long, key long")


def repeated_anchors(docs: DataFrame, symbols_of: Callable, window: int, part: int) -> DataFrame:
    """(key, anchors): for each text of ``docs`` (key, text) its anchors that occur elsewhere too.

    ``key`` is a non-negative hash of the text, so exact copies count as one text
    here and an inverted key never names another text.
    """
    rows = stored(_anchor_rows(docs, symbols_of, window, part), "anchors")
    repeated = rows.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("anchor")
    return rows.where("key >= 0").join(repeated, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))

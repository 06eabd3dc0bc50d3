"""Benchmark decontamination by a prefix-filtered join of word shingles.

Every benchmark item is cut into windows of ``WINDOW`` words (an item with fewer
words is one window).  A document word inside any occurrence of a window is hit.

A window and a text that contains it share all the window's shingles, so for
exact containment the necessary prefix is a single shingle, and the rarest one
gives the fewest candidates.  Rarity is counted over all documents.  A candidate
is a position where a document holds the rarest shingle of some window; the
window must then start at a fixed distance before it (positional bound) and end
inside the text (length bound), and its words are compared one by one.

The windows go to the documents in blocks of at most about ``BLOCK`` windows,
one scan per block, so that what a task holds never depends on the benchmark's
size; the documents themselves are never shuffled.

Defined results: a null text has no words; an item without words has no windows.
Items that share an id count as one.  The words of an item without an id count
as hit, but it is not listed.  Every document row gets a result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import stored

WINDOW, SHINGLE, BLOCK = 10, 3, 100_000
# Lower-cases A-Z; every other ASCII byte that isn't a letter or digit separates words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BITMAP = 1 << 22


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on."""
    one = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), dtype=np.uint64, count=len(words))
    n = max(0, len(words) - size + 1)
    out = one[:n].copy()
    for i in range(1, size):
        out = (out ^ (out >> np.uint64(29))) * _MIX + one[i:i + n]
    return out


class _Keys:
    """Fast test of many hashes against a sorted set."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.bitmap = np.zeros(_BITMAP, dtype=bool)
        self.bitmap[self.keys & np.uint64(_BITMAP - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions that hold a key, and the places of those keys."""
        at = np.flatnonzero(self.bitmap[hashes & np.uint64(_BITMAP - 1)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[place] == hashes[at]
        return at[same], place[same]


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(item, window) rows; a window is its words joined by spaces."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item, text in zip(frame["item"], frame["text"]):
                words = words_of(text)
                rows += [(item, b" ".join(words[i:i + WINDOW])) for i in range(max(1, len(words) - WINDOW + 1)) if words]
            yield pd.DataFrame(rows, columns=["item", "window"])
    return items.select(F.col("item_id").cast("string").alias("item"), "text").mapInPandas(cut, "item string, window binary")


def _corpus_counts(docs: DataFrame, keys: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each shingle of ``keys`` (by shingle size) occurs in all documents."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = {size: _Keys(k) for size, k in keys.items()}
        total = {size: np.zeros(len(s.keys), dtype=np.int64) for size, s in sets.items()}
        for frame in frames:
            for text in frame["text"]:
                words = words_of(text)
                for size, s in sets.items():
                    np.add.at(total[size], s.find(shingle_hashes(words, size))[1], 1)
        for size, s in sets.items():
            some = total[size] > 0
            yield pd.DataFrame({"shingle": s.keys[some].view(np.int64), "n": total[size][some]})
    counted = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {int(np.int64(k).view(np.uint64)): n for k, n in counted.collect()}


def _matcher(docs: DataFrame, windows: list[tuple[str | None, bytes]]):
    """A function from (text, spans, items) to these with the hits of one block of windows added."""
    wanted: dict[bytes, set] = defaultdict(set)
    for item, window in windows:
        wanted[bytes(window)].add(item)
    split = {w: w.split(b" ") for w in wanted}
    hashes = {w: shingle_hashes(x, min(SHINGLE, len(x))).tolist() for w, x in split.items()}
    by_size: dict[int, set] = defaultdict(set)
    for w, x in split.items():
        by_size[min(SHINGLE, len(x))].update(hashes[w])
    counts = _corpus_counts(docs, {s: np.array(sorted(k), dtype=np.uint64) for s, k in by_size.items()})
    prefix: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for w, x in split.items():
        offset = min(range(len(hashes[w])), key=lambda i: (counts.get(hashes[w][i], 0), hashes[w][i]))
        prefix[min(SHINGLE, len(x))][hashes[w][offset]].append((offset, x, sorted(wanted[w], key=str)))
    plain = {size: dict(found) for size, found in prefix.items()}
    ready: dict[int, _Keys] = {}

    def match(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        if not ready:
            ready.update({size: _Keys(np.fromiter(found, dtype=np.uint64, count=len(found))) for size, found in plain.items()})
        rows = []
        for text, old_spans, old_items in zip(texts, spans, items):
            words = words_of(text)
            hits = {tuple(s) for s in np.asarray(old_spans, dtype=np.int64).reshape(-1, 2).tolist()}
            named = set(old_items)
            for size, keys in ready.items():
                for at, place in zip(*(x.tolist() for x in keys.find(shingle_hashes(words, size)))):
                    for offset, window, of in plain[size][int(keys.keys[place])]:
                        start = at - offset
                        if start >= 0 and start + len(window) <= len(words) and words[start:start + len(window)] == window:
                            hits.add((start, start + len(window)))
                            named.update(i for i in of if i is not None)
            merged: list[int] = []
            for start, end in sorted(hits):
                if merged and start <= merged[-1]:
                    merged[-1] = max(merged[-1], end)
                else:
                    merged += [start, end]
            rows.append((len(words), merged, sorted(named)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])
    return F.pandas_udf(match, "n_words long, spans array<long>, items array<string>")


def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``found``: n_words, hit word ranges (start, end, ...) and occurring items."""
    windows = stored(benchmark_windows(benchmark), "windows")
    blocks = -(-windows.count() // BLOCK)
    marked = docs.withColumn("found", F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("spans"),
                                               F.array().cast("array<string>").alias("items")))
    for block in range(max(1, blocks)):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(max(1, blocks))) == block).distinct().collect()
        match = _matcher(docs, [tuple(r) for r in part])
        marked = marked.withColumn("found", match(docs["text"], F.col("found.spans"), F.col("found.items")))
        if blocks > 1:
            marked = stored(marked, "marked")
            docs = marked
    return marked


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark."""
    found = mark_contamination(docs.select("doc_id", "text"), benchmark).select("doc_id", "found.*")
    hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their columns."""
    texts = docs.withColumnsRenamed({"found": "found in"}) if "found" in docs.columns else docs
    clean = mark_contamination(texts, benchmark).where(F.size("found.spans") == 0).drop("found")
    return clean.withColumnsRenamed({"found in": "found"}) if "found" in docs.columns else clean

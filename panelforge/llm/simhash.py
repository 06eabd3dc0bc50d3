"""Near-duplicate documents by 64-bit SimHash fingerprints and pivot distance tables.

A fingerprint summarises the hashed word shingles of a text.  Two documents are
linked when their fingerprints differ in at most ``max_bits`` bits, and groups
are the connected components of those links.

Finding the links: every distinct fingerprint gets a table row of its Hamming
distances to a set of fixed reference fingerprints (pivots).  By the triangle
inequality, two fingerprints within ``max_bits`` of each other have distances to
any pivot that differ by ``max_bits`` at most, so a pair whose largest coordinate
difference exceeds it is discarded without comparing the fingerprints; the
survivors are verified.  Pairs to look at come from an equi-join, not from all
pairs: the 64 bits are cut into ``max_bits + 3`` bands, of which any linked pair
agrees on three or more, so it meets under at least one choice of three bands.

Documents with the same fingerprint are one node, so copies cost nothing beyond
a combinable minimum.  A crowded band value is cut into slots and pairs of slots
are compared in separate tasks; each task returns a spanning forest of the links
that it finds, never all pairs.

Defined results: a null or empty text has no words and gets fingerprint 0, which
links like any other.  Rows that share a ``doc_id`` each get a row of the result.
A null ``doc_id`` never names a group; a group without any other id has a null
``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.graph import components_of_pairs
from panelforge.session import stored

HASH_SEED = 42
PIVOTS = 8
SLOT_ROWS = 2048


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Unsigned SimHash of one text; a bit is set if more than half the shingle hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    else:
        shingles, n = [b" ".join(words)], 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    total = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 4096):
        part = hashes[start:start + 4096]
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(total * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number."""
    def run(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))
    return F.pandas_udf(run, "long")(text)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _band_masks(max_bits: int) -> list[int]:
    n = max_bits + 3
    edges = [64 * i // n for i in range(n + 1)]
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(bands, 3)]


def _pivot_table(fp: Column) -> Column:
    """Distances to the pivots, one byte each, packed into a number."""
    pivots = [_signed(xxhash.xxh64_intdigest(b"pivot %d" % i, HASH_SEED)) for i in range(PIVOTS)]
    packed = F.lit(0).cast("long")
    for i, p in enumerate(pivots):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("long"), 8 * i))
    return packed


def _forest(group: np.ndarray, fp: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest in each run of equal ``group`` values."""
    n = len(group)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, n])
    left = np.repeat(starts + sizes, sizes) - np.arange(n)  # rows of the group from here on
    coordinates = table.view(np.int8).reshape(-1, PIVOTS)
    root, found = np.arange(n), []
    rows, step = np.arange(n), 1
    while len(rows := rows[left[rows] > step]):
        a, b = rows, rows + step
        near = a[np.abs(coordinates[a] - coordinates[b]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            x, y = i, i + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                found.append((i, i + step))
        while len(near) and not np.array_equal(flat := root[root], root):
            root = flat
        step += 1
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return fp[pairs[:, 0]].view(np.int64), fp[pairs[:, 1]].view(np.int64)


def near_pairs(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    The links hold a path between any two fingerprints that some chain of close
    pairs connects; links that such paths make redundant may be missing.
    """
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(_signed(m))))
                     for i, m in enumerate(_band_masks(max_bits))))
    keyed = nodes.select("fp", F.explode(keys).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slots = F.ceil(F.col("n") / SLOT_ROWS).cast("int")
    slotted = keyed.join(crowded, "key").select("fp", "key", slots.alias("slots"),
                                                F.pmod(F.xxhash64("fp"), slots).cast("int").alias("slot"))
    other = F.explode(F.sequence(F.lit(0), F.col("slots") - 1))
    grouped = slotted.select("fp", "key", "slot", other.alias("other")).select(
        "fp", F.xxhash64("key", F.least("slot", "other"), F.greatest("slot", "other")).alias("grp"))
    dealt = grouped.repartition("grp").sortWithinPartitions("grp").select("grp", "fp", _pivot_table(F.col("fp")).alias("table"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rest = [np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, batch.columns)]
            if not len(rest[0]) or rest[0][0] == rest[0][-1]:
                continue
            cut = int(np.searchsorted(rest[0], rest[0][-1]))
            yield _linked([r[:cut] for r in rest])
            rest = [r[cut:] for r in rest]
        yield _linked(rest)

    def _linked(rows: list[np.ndarray]) -> pa.RecordBatch:
        group, fp, table = rows
        a, b = _forest(group, np.ascontiguousarray(fp).view(np.uint64), np.ascontiguousarray(table), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text)."""
    prints = stored(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("fp")), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "nodes")
    groups = components_of_pairs(near_pairs(nodes, max_bits), "a", "b")
    labelled = nodes.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(labelled.join(smallest, "component").select(F.col("fp").alias("node"), "component_id"), "groups")
    return prints.join(named, F.col("fp") == F.col("node")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents of ``docs`` that are the smallest of their group, with all their columns.

    Rows that share a ``doc_id`` count as one document.  Documents without an id stay.
    """
    gone = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits).where(
        "doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")

"""Remove bytes covered by long strings that occur more than once in the corpus.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts anywhere
else, in another document or in the same one.

Texts are searched through Burrows-Wheeler transforms.  Anchors (see ``anchors``)
first pick out the stretches that may be repeated and bring together all those
that may share a string, so no transform spans the corpus.  Where they meet, the
stretches form shards of bounded size, each with a transform of its own.  The
transforms merge by interleave refinement: starting from the shards one after the
other, each round orders the merged suffixes by ``step`` more symbols with one
stable distribution along the transforms, without sorting suffixes again, and
notes where neighbours start to differ.  After ``LENGTH`` symbols, neighbours not
yet told apart share that many: these are the repeated intervals.

Equal stretches are merged before they are searched, and exact copies of a text
are recognised by its hash.  An anchor with very many different stretches is cut
into slots whose pairs are searched in separate tasks.

Defined results: a null text is empty.  Every row is a text of its own, so rows
that repeat a document are copies of each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.anchors import anchors_of, repeated_anchors
from panelforge.session import stored

LENGTH, PART = 200, 40
# Small shards keep the search inside a processor core's cache, which makes it four times as fast.
SHARD_BYTES, SLOT_ROWS = 1 << 15, 4096
_CODES = np.frombuffer(hashlib.shake_128(b"bytes").digest(8 * 256), dtype=np.uint64)


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _symbols(text: str | None) -> np.ndarray:
    return _CODES[np.frombuffer(_raw(text), dtype=np.uint8)]


def _transform(symbols: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Order of all rotations of the strings of one shard; ``after`` is the next position in the same string."""
    rank, jump = symbols.astype(np.int64), after
    while True:
        both = rank * (len(symbols) + 257) + rank[jump]
        order = np.argsort(both)
        ranked = both[order]
        fresh = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        done = fresh[-1] == len(symbols) - 1 or fresh[-1] == rank.max() and len(np.unique(rank)) == fresh[-1] + 1
        rank = np.empty_like(rank)
        rank[order] = fresh
        if done:
            return order
        jump = jump[jump]


def repeated_starts(strings: list[bytes], length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each of some different strings, the starts whose next ``length`` bytes also start elsewhere in them."""
    sizes = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(sizes)
    n = int(ends[-1])
    text = np.frombuffer(b"\0".join([*strings, b""]), dtype=np.uint8).astype(np.int64) + 1
    text[ends - 1] = 0  # the end mark of each string
    before, after = np.arange(-1, n - 1), np.arange(1, n + 1)
    before[ends - sizes], after[ends - 1] = ends - 1, ends - sizes
    # One transform for each shard: ``at`` lists the positions of all shards in their sorted orders.
    shard = (ends - sizes) // shard_bytes
    cuts = np.concatenate([[0], ends[np.flatnonzero(np.diff(shard))], [n]])
    at = np.concatenate([a + _transform(text[a:b], after[a:b] - a) for a, b in zip(cuts[:-1], cuts[1:])])
    place = np.empty(n, dtype=np.int64)
    place[at] = np.arange(n)
    # The symbols in front of each suffix, coded in 16 bits, as many at a time as that allows.
    step, codes, back = 1, text[before], before
    while step < 8 and length % (2 * step) == 0:
        values, wider = np.unique(codes[back] * (int(codes.max()) + 1) + codes, return_inverse=True)
        if len(values) > 1 << 16:
            break
        step, codes, back = 2 * step, wider, back[back]
    front = codes[at].astype(np.uint16)
    to = place[back[at]].astype(np.int32)
    order, block = np.arange(n, dtype=np.int32), np.zeros(n, dtype=np.int32)
    for _ in range(length // step):
        symbol = front[order]
        dealt = np.argsort(symbol, kind="stable")
        symbol, block, order = symbol[dealt], block[dealt], to[order[dealt]]
        differs = np.ones(len(order) + 1, dtype=bool)
        differs[1:-1] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        # What no neighbour shares stays unshared with more symbols in front, and takes no further part.
        shared = ~(differs[1:] & differs[:-1])
        order, block = order[shared], np.cumsum(differs[:-1], dtype=np.int32)[shared]
        if not len(order):
            break
    repeated = np.zeros(n, dtype=bool)
    repeated[at[order]] = True
    return [np.flatnonzero(r[:max(0, len(r) - length)]) for r in np.split(repeated, ends[:-1])]


def _runs(starts: np.ndarray) -> list[int]:
    """First and last of each run of consecutive numbers, one after the other."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return np.column_stack([starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]]]).ravel().tolist()


def _stretches(batches):
    """The stretch of text around each repeated anchor: all its windows with that anchor."""
    for batch in batches:
        rows = []
        for key, text, anchors in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            raw = _raw(text.as_py())
            least, _ = anchors_of(_CODES[np.frombuffer(raw, dtype=np.uint8)], LENGTH, PART)
            edges = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
            wanted = np.isin(least[edges[:-1]], anchors.values.to_numpy().view(np.uint64))
            for a, b in zip(edges[:-1][wanted].tolist(), edges[1:][wanted].tolist()):
                rows.append((int(least[a].view(np.int64)), key, a, raw[a:b - 1 + LENGTH]))
        columns = list(zip(*rows)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                         names=["anchor", "key", "start", "stretch"])


def _search(batches):
    """Runs of repeated starts in the stretches of each group, several whole groups at a time."""
    def found(rows: list[tuple]):
        starts = repeated_starts([r[2] for r in rows])
        kept = [(r[1], _runs(s)) for r, s in zip(rows, starts) if len(s)]
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in kept], pa.int64()), pa.array([k[1] for k in kept], pa.list_(pa.int64()))],
                                          names=["id", "runs"])
    rows: list[tuple] = []
    size, seen = 0, set()
    for batch in batches:
        for group, name, stretch in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and size > 4 * SHARD_BYTES and rows[-1][0] != group:
                yield found(rows)
                rows, size, seen = [], 0, set()
            if name not in seen:  # a stretch can be in two slots
                seen.add(name)
                rows.append((group, name, stretch))
                size += len(stretch)
    if rows:
        yield found(rows)


def _whole(texts: pd.Series) -> pd.DataFrame:
    raw = [_raw(t) for t in texts]
    return pd.DataFrame({"n_bytes": [len(r) for r in raw], "sha": [hashlib.sha256(r).hexdigest() for r in raw]})


def _cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    rows = []
    for text, lists in zip(texts, runs):
        raw, kept, done, removed, spans = _raw(text), [], 0, 0, 0
        for first, last in sorted(tuple(r) for r in lists):
            if spans == 0 or first > done:
                kept.append(raw[done:first])
                spans, removed, done = spans + 1, removed + last + LENGTH - first, last + LENGTH
            elif last + LENGTH > done:
                removed, done = removed + last + LENGTH - done, last + LENGTH
        rows.append((removed, spans, hashlib.sha256(b"".join([*kept, raw[done:]])).hexdigest()))
    return pd.DataFrame(rows, columns=["removed", "spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs`` (doc_id, text)."""
    texts = docs.select("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("key"), "text")
    base = stored(texts.select("doc_id", "key", F.pandas_udf(_whole, "n_bytes long, sha string")("text").alias("w")).select(
        "doc_id", "key", "w.*"), "texts")
    copies = stored(base.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first")), "copies")
    suspects = stored(repeated_anchors(texts, _symbols, LENGTH, PART).join(copies.select("key", "first"), "key"), "suspects")
    work = stored(texts.join(suspects, "key").where(F.col("doc_id").eqNullSafe(F.col("first"))).select("key", "text", "anchors"), "suspect-texts")
    stretches = work.mapInArrow(_stretches, "anchor long, key long, start long, stretch binary").withColumn("id", F.xxhash64("stretch"))
    different = stored(stretches.groupBy("anchor", "id").agg(
        F.first("stretch").alias("stretch"), F.count(F.lit(1)).alias("n")), "stretches")
    last = F.octet_length("stretch") - LENGTH
    everywhere = different.where("n > 1").select("id", F.array(F.lit(0).cast("long"), last.cast("long")).alias("runs"))
    # An anchor whose stretches are all equal is settled: every window in them occurs as often as they do.
    crowded = different.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / SLOT_ROWS).cast("int").alias("slots"),
                                              F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all")).where("kinds > 1 or all = 1")
    slot = F.pmod(F.col("id"), F.col("slots")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slots") - 1))
    grouped = different.join(crowded, "anchor").select("anchor", "id", "stretch", slot.alias("slot"), other.alias("other")).select(
        F.xxhash64("anchor", F.least("slot", "other"), F.greatest("slot", "other")).alias("grp"), "id", "stretch")
    searched = grouped.repartition("grp").sortWithinPartitions("grp").mapInArrow(_search, "id long, runs array<long>")
    found = stored(everywhere.union(searched), "repeated-stretches")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.size("runs") - 2, F.lit(2)), lambda i: F.struct(
        (F.col("start") + F.get("runs", i)).alias("a"), (F.col("start") + F.get("runs", i + 1)).alias("b"))))
    runs = stretches.select("key", "start", "id").join(found, "id").select("key", pair.alias("run")).groupBy("key").agg(
        F.collect_set("run").alias("found"))
    cut = F.pandas_udf(lambda t, r: _cut(t, r.map(lambda x: [(p["a"], p["b"]) for p in x])), "removed long, spans long, kept string")
    done = work.join(runs, "key").select("key", cut("text", "found").alias("c")).select("key", "c.*").dropDuplicates(["key"])
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    return base.join(copies.join(done, "key", "left"), "key").select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"),
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("kept", "sha")).alias("kept_sha256"))

"""Remove passages of words that already occur earlier in the corpus.

A word goes if any window of ``WINDOW`` words that covers it also starts earlier:
in a document with a smaller id, or further up in the same one.

First pass, a prefilter: every task lists the window anchors of its texts (see
``anchors``), and the lists are grouped by anchor.  Equal windows have equal
anchors, so a window whose anchor occurs once occurs once.  The groups are spread
over the cluster; no task or driver holds them all.

Second pass: only windows whose anchor is repeated are grouped, exactly, by their
own hash, and the earliest of each stays.  Exact copies of a text are told apart
by document id alone and take no part in either pass.

Defined results: a null or empty text has no words.  Rows that share a ``doc_id``
are texts of one document, of which neither is earlier.  A null id comes first.
"""

from __future__ import annotations

import hashlib
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.anchors import anchors_of, repeated_anchors, rolling
from panelforge.session import stored

WINDOW, PART = 20, 5
NO_ID = -(1 << 63)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), dtype=np.uint64, count=len(words))


def _symbols(text: str | None) -> np.ndarray:
    return _codes(_words(text))


def _suspects(codes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Starts of the windows whose anchor is repeated."""
    least, _ = anchors_of(codes, WINDOW, PART)
    return np.flatnonzero(np.isin(least, anchors))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _whole(texts: pd.Series) -> pd.DataFrame:
    found = [_words(t) for t in texts]
    return pd.DataFrame({"n_words": [len(w) for w in found], "sha": [_digest(w) for w in found]})


def _emit(batches):
    """Hash, document and start of every suspect window."""
    for batch in batches:
        hashes, ids, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for doc, text, anchors in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            codes = _symbols(text.as_py())
            at = _suspects(codes, anchors.values.to_numpy().view(np.uint64))
            hashes.append(rolling(codes, WINDOW)[at])
            ids.append(np.full(len(at), doc))
            starts.append(at)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(ids)),
                                          pa.array(np.concatenate(starts).astype(np.int32))], names=["hash", "doc", "start"])


def _cut(batches):
    """Drop the words of suspect windows that aren't the earliest of their kind."""
    for batch in batches:
        rows = []
        for doc, key, text, anchors, first in zip(*(batch.column(i) for i in range(5))):
            words = _words(text.as_py())
            at = _suspects(_codes(words), anchors.values.to_numpy().view(np.uint64))
            if first.is_valid:
                at = np.setdiff1d(at, first.values.to_numpy(), assume_unique=True)
            change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW, minlength=len(words) + 1)
            gone = np.cumsum(change)[:len(words)] > 0
            rows.append((doc.as_py(), key.as_py(), int(gone.sum()), _digest([w for w, g in zip(words, gone.tolist()) if not g])))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
                                         if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())],
                                         names=["doc", "key", "removed", "kept"])


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of ``docs`` (doc_id, text)."""
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
                        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("key"), "text")
    base = stored(texts.select("doc_id", "doc", "key", F.pandas_udf(_whole, "n_words long, sha string")("text").alias("w")).select(
        "doc_id", "doc", "key", "w.*"), "texts")
    first = stored(base.groupBy("key").agg(F.min("doc").alias("first")), "first-copies")
    suspects = stored(repeated_anchors(texts, _symbols, WINDOW, PART).join(first, "key"), "suspects")
    work = stored(texts.select("doc", "key", "text").join(
        suspects.withColumnRenamed("first", "doc"), ["key", "doc"]).select("doc", "key", "text", "anchors"), "suspect-texts")
    windows = work.select("doc", "text", "anchors").mapInArrow(_emit, "hash long, doc long, start int")
    earliest = windows.groupBy("hash").agg(F.min(F.struct("doc", "start")).alias("e")).groupBy("e.doc").agg(
        F.collect_list("e.start").alias("earliest"))
    cut = work.join(earliest, "doc", "left").select("doc", "key", "text", "anchors", "earliest").mapInArrow(
        _cut, "doc long, key long, removed long, kept string").dropDuplicates(["doc", "key"])
    named = first.join(cut.drop("doc"), "key", "left")
    later = (F.col("doc") > F.col("first")) & (F.col("n_words") >= WINDOW)
    return base.join(named, "key").select(
        "doc_id", "n_words", F.when(later, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(later, F.lit(_digest([]))).otherwise(F.coalesce("kept", "sha")).alias("kept_sha256"))

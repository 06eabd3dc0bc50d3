"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Two words one edit apart share their first or their second half, so each word is
listed under both (and under those of the words one letter shorter).  A list is
sorted and every word scans it with a banded edit matrix: neighbours in the list keep
the matrix rows of their common prefix, and once a prefix is more than one edit away,
all words that share it are skipped.  Lists of second halves hold the words spelled
backwards.

A word's form is its most frequent near word, if that occurs at least ``factor`` times
as often.  Following forms leads to the root of a group; counts grow on the way, so it
never runs in circles.

Defined results: null and empty texts hold no words; ties go to the word that comes
first in code-point order; a word without near words is its own root.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
PAST = "\U0010FFFF"


def lowered(word: str) -> str:
    """The word with A-Z in lower case and all other letters as they are."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all runs of letters in the texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = Counter(chain.from_iterable(RUN.findall(t.as_py() or "") for t in batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([lowered(w) for w in runs], pa.string()), pa.array(runs.values(), pa.int64())], names=["word", "n"])
    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def within_one_edit(word: str, listed: list[str]) -> Iterator[str]:
    """Words of a sorted list that are one edit away from ``word``."""
    size, padded = len(word), word + "\0\0"
    # rows[d]: edits between the first d letters of the list's word and the first d - 1, d and d + 1 of ``word``.
    rows, at, kept, before = [(2, 0, 1)], 0, 0, ""
    while at < len(listed):
        other = listed[at]
        while kept < len(before) and kept < len(other) and before[kept] == other[kept]:
            kept += 1
        del rows[kept + 1:]
        x, y, z = rows[-1]
        for d in range(kept, len(other)):
            letter = other[d]
            here = padded[d] if d <= size else PAST
            x = min(x + (d == 0 or letter != padded[d - 1]), y + 1)
            y = min(y + (letter != here), z + 1, x + 1)
            z = min(z + (d + 1 >= size or letter != padded[d + 1]), y + 1)
            rows.append((x, y, z))
            if x > 1 and y > 1 and z > 1:
                # No word with this prefix can be near: go on behind the last one.
                at = bisect_left(listed, other[:d + 1] + PAST, at + 1)
                break
        else:
            if -2 < size - len(other) < 2 and (x, y, z)[1 + size - len(other)] == 1:
                yield other
            at += 1
        before, kept = other[:len(rows) - 1], 0


def _lists(words: DataFrame, shortest: int) -> DataFrame:
    """Each word under the halves it may share with near words: (list, size, word, n).

    ``size`` is the length of the shorter word of the pairs that a list is for.
    """
    listed = F.explode(F.filter(F.array(F.length("word"), F.length("word") - 1), lambda size: size >= shortest))
    sized = words.select("word", "n", listed.alias("size"))
    half = F.col("size").cast("int") - F.floor(F.col("size") / 2).cast("int")
    first = F.concat(F.lit("<"), F.substring("word", F.lit(1), F.col("size") - half))
    back = F.reverse("word")
    second = F.concat(F.lit(">"), F.substring(back, F.lit(1), half))
    return sized.select("size", "n", F.explode(F.array(F.struct(first.alias("list"), F.col("word").alias("word")),
                                                       F.struct(second.alias("list"), back.alias("word")))).alias("x")).select("x.list", "size", "x.word", "n")


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """(word, n_near, near_n, near): near words of each word of (word, n), and the most frequent one."""
    def search(name: str, size: int, counts: dict[str, int]) -> Iterator[tuple[str, int, int, str]]:
        listed, backwards, half = list(counts), name[0] == ">", size // 2
        found: dict[str, list[str]] = {}
        for word in listed:
            if len(word) != size:
                continue
            for other in within_one_edit(word, listed):
                # Pairs that share both halves belong to the list of the first.
                if backwards and word[::-1][:half] == other[::-1][:half]:
                    continue
                found.setdefault(word, []).append(other)
                if len(other) > size:
                    found.setdefault(other, []).append(word)
        for word, others in found.items():
            spelled = (lambda w: w[::-1]) if backwards else str
            n, best = min((-counts[o], spelled(o)) for o in others)
            yield spelled(word), len(others), -n, best

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for (name, size), group in groupby(rows, lambda r: r[:2]):
            found = list(search(name, size, {word: n for _, _, word, n in group}))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["word", "n_near", "near_n", "near"])
    lists = _lists(words, shortest)
    ordered = lists.repartition("list", "size").sortWithinPartitions("list", "size", "word")
    parts = ordered.mapInArrow(run, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near"))).alias("best")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.n")).alias("near_n"), "best.near")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms of each word that has one."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        step = stored(reached.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling-roots")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def variants(docs: DataFrame, shortest: int = 5, least: int = 3, factor: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with ``shortest`` letters and ``least`` occurrences."""
    words = stored(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    near = words.join(near_words(words, shortest), "word", "left")
    known = F.col("near_n") >= factor * F.col("n")
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("near")).alias("form"),
                                F.when(known, F.col("near_n")).alias("form_n")), "word-forms")
    rooted = formed.join(_roots(formed.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

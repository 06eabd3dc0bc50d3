"""Quality rules whose limits adapt to the language and source of a document.

Six counts describe a text.  Two fixed base rules reject very short and very
repetitive texts.  The other rules compare four rates with limits read from
quantile sketches: every task sketches its rows and the sketches of a (language,
source) pair merge into one, so no values are collected.  A limit is the upper
quartile plus ``SPREAD`` times the interquartile range plus a tolerance, which
keeps ordinary texts when a source is very even.

Up to ``VOTERS`` groups of sources vote on the limit of their language, so that very
many small sources still make up groups with quartiles of their own.  The limit has
``VOTE_SHARE`` of the votes below it: of two sources of like size the stricter one
counts, and a source full of junk doesn't excuse itself as long as others weigh enough.  A source is held to its language's limit, drawn towards its own limit where
that is stricter.  How far, and how much a group's vote weighs, grows steadily with
the number of rows: ``HALF_ROWS`` of them count half.  No single document moves a
source from one rule to another.

Defined results: a null or empty text has zero words and fails the base rules.
Null languages and sources are groups of their own.  Every row gets a result.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.session import stored

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
VOTERS, VOTE_SHARE, HALF_ROWS, SPREAD = 64, 0.4, 200, 3.0
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
# How far above the quartile fence a rate may lie.  One repeated line in a text of three is no fault yet.
TOLERANCES = {"symbol_rate": 0.05, "dup_line_rate": 0.35, "repeat_rate": 0.30, "word_length": 2.0}


def counts_of(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows and lines that aren't blank."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(words), len(text) - len(raw) + len(raw.translate(None, SPACES)),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines))


def text_counts(text: Column) -> Column:
    names = [x.split()[0] for x in COUNTS.split(", ")]

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counts_of(t) for t in texts], columns=names, dtype="int64")
    return F.pandas_udf(run, COUNTS)(text)


def _rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbol_rate": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_rate": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}


def _limits(sketches: DataFrame, prefix: str) -> list[Column]:
    """The limit of each rate from its merged sketch."""
    out = []
    for name, tolerance in TOLERANCES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        out.append((high + SPREAD * (high - low) + tolerance).alias(f"{prefix}_{name}"))
    return out


def _weight() -> Column:
    """How much ``n`` rows count, from 0 to 1."""
    return F.col("n") / (F.col("n") + HALF_ROWS)


def source_limits(per_source: DataFrame) -> DataFrame:
    """(l, s, max_<rate>...): the limits of each language and source, from its row count ``n`` and its sketches."""
    voters = per_source.groupBy("lang", F.pmod(F.xxhash64("source"), F.lit(VOTERS)).alias("g")).agg(
        F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in TOLERANCES))
    votes = voters.select("lang", F.ceil(1000 * _weight()).alias("votes"), *_limits(voters, "group"))
    shared = votes.groupBy(F.col("lang").alias("l")).agg(
        *(F.percentile(f"group_{r}", F.lit(VOTE_SHARE), F.col("votes")).alias(f"lang_{r}") for r in TOLERANCES))
    own = per_source.select("lang", F.col("source").alias("s"), "n", *_limits(per_source, "own"))
    return own.join(shared, F.col("lang").eqNullSafe(F.col("l"))).select("l", "s", *(
        (F.col(f"lang_{r}") - _weight() * F.greatest(F.col(f"lang_{r}") - F.col(f"own_{r}"), F.lit(0.0))).alias(f"max_{r}")
        for r in TOLERANCES))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text, lang, source)."""
    rows = stored(docs.select("doc_id", "lang", "source", text_counts(docs["text"]).alias("c")).select(
        "doc_id", "lang", "source", "c.*"), "text-counts")
    rates = _rates()
    rows = rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).withColumns(rates)
    per_source = stored(rows.where("not base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in rates)), "sketches")
    limits = source_limits(per_source)
    judged = rows.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    within = F.lit(True)
    for r in rates:
        within = within & (F.col(r) <= F.col(f"max_{r}"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))

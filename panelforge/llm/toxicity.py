"""Toxicity scores from weak supervision.

Many weak voters look at a text: lexicons of telling words, lexicons of word
stems, and fixed patterns such as insults aimed at the reader or masked letters.
The lexicons are drawn from labelled rows.  A generative label model then treats
the true class as hidden and estimates, by expectation maximisation over the
votes alone, how often each voter fires in either class and which voters repeat
each other; repeated evidence is discounted.  Its posterior probabilities are the
labels on which a sparse linear classifier of words and stems is trained, and
that classifier scores every text.

Fitting uses at most ``FIT_ROWS`` labelled rows, chosen by hash, of which only
the word features reach the driver.  Scoring covers all rows and whole texts.

Defined results: a null or empty text has no features and gets the score of
the classifier's intercept.  Without labelled rows of both classes there is
nothing to learn, and the score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.session import stored

FIT_ROWS = 8000
MAX_FEATURES, LEXICONS, STEMS = 4000, 12, (4, 5, 6)
_BREAKS = {c: " " for c in range(128) if not chr(c).isalnum() and chr(c) not in "'*@$"}
# Patterns that often go with abuse, in any language that uses them.
PATTERNS = {
    "masked letters": re.compile(r"\b\w+[*@$]+\w+\b"),
    "aimed at the reader": re.compile(r"(?i)\b(?:you|du|tu|vous|usted)\b[^.\n]{0,20}\b(?:idiot|stupid|trash|scum|moron)"),
    # The first such word of a line decides, so a long line is read once.
    "shouted threat": re.compile(r"(?m)^(?>.*?\b(?:KILL|DIE|HATE)\b).*!"),
}


def features_of(text: str | None) -> set[str]:
    """Lower-cased words, their stems (with a trailing ~) and pattern names (with a leading /)."""
    text = text or ""
    words = set(text.lower().translate(_BREAKS).split())
    found = words | {w[:n] + "~" for w in words for n in STEMS if len(w) > n}
    return found | {f"/{name}" for name, p in PATTERNS.items() if p.search(text)}


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of class 1 for each row of a matrix of votes (1: fires).

    Voters are independent given the class except for the correlations that the
    residuals show; a voter's evidence counts by one over the number of voters
    that repeat it.
    """
    post = np.clip(votes.mean(axis=1) * 2, 0.02, 0.98)
    weight = np.ones(votes.shape[1])
    for i in range(rounds):
        on, off = post.sum(), (1 - post).sum()
        hit = (post @ votes + 0.5 * prior) / (on + 1)
        false = ((1 - post) @ votes + 0.01) / (off + 1)
        hit = np.maximum(hit, false)  # a voter for class 1 doesn't speak against it
        if i == rounds // 2:
            rest = votes - np.outer(post, hit) - np.outer(1 - post, false)
            spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
            repeats = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
            weight = 1 / np.maximum(1, (repeats * (repeats > 0.3)).sum(axis=1))
        odds = np.log(prior / (1 - prior)) + (votes * np.log(hit / false) + (1 - votes) * np.log((1 - hit) / (1 - false))) @ weight
        post = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return post


def fit_linear(rows: list[list[int]], target: np.ndarray, n: int, penalty: float, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Sparse logistic regression of binary features on soft labels (accelerated proximal gradient)."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.fromiter((f for r in rows for f in r), dtype=np.int64, count=len(doc))
    w, b, wy, by, t = np.zeros(n), float(np.log(target.mean() / (1 - target.mean()))), np.zeros(n), 0.0, 1.0
    by = b
    step = 4 / (1 + np.mean([len(r) for r in rows]))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(by + np.bincount(doc, wy[feature], len(rows)), -30, 30)))
        g = (p - target) / len(rows)
        new = wy - step * np.bincount(feature, g[doc], n)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        nb, nt = by - step * g.sum(), (1 + np.sqrt(1 + 4 * t * t)) / 2
        wy, by = new + (t - 1) / nt * (new - w), nb + (t - 1) / nt * (nb - b)
        w, b, t = new, nb, nt
    return w, b


def _surplus(toxic: float, clean: float) -> Column:
    """How much likelier a feature is in toxic texts (log odds), at the cautious end of its margin of error."""
    n, m = F.col("toxic") + 0.1, F.col("clean") + 0.5
    return F.log(n / toxic) - F.log(m / clean) - 2 * F.sqrt(1 / n + 1 / m)


def train(texts: DataFrame) -> tuple[dict[str, float], float]:
    """Weights and intercept from rows of (text, toxic).

    Features are counted where the rows are; the driver gets the ``MAX_FEATURES``
    most telling ones and which row holds which of them.
    """
    texts = stored(texts, "labelled-texts")
    sides = {r["toxic"] == 1: r["n"] for r in texts.groupBy((F.col("toxic") == 1).cast("int").alias("toxic")).agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sides.get(True, 0), sides.get(False, 0)
    if not toxic or not clean:
        return {}, float(np.log((toxic + 1e-6) / (clean + 1e-6))) if toxic or clean else -20.0

    def count(frames):
        seen = {True: Counter(), False: Counter()}
        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                seen[label == 1].update(features_of(text))
        words = sorted(seen[True].keys() | seen[False].keys())
        yield pd.DataFrame({"feature": pd.Series(words, dtype=object), "toxic": pd.Series([seen[True][w] for w in words], dtype="int64"),
                            "clean": pd.Series([seen[False][w] for w in words], dtype="int64")})

    counts = texts.mapInPandas(count, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    surplus = counts.select("feature", _surplus(toxic, clean).alias("odds"), "toxic").where("odds > 1")
    telling = [r["feature"] for r in surplus.orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature").limit(MAX_FEATURES).collect()]
    place = {f: i for i, f in enumerate(telling)}

    def mark(frames):
        for frame in frames:
            yield pd.DataFrame({"features": [sorted(place[f] for f in features_of(t) & place.keys()) for t in frame["text"]]})
    rows = [list(r) for r in texts.select("text").mapInPandas(mark, "features array<int>").toPandas()["features"]]
    return learn(rows, telling, toxic / (toxic + clean))


def learn(rows: list[list[int]], telling: list[str], share: float) -> tuple[dict[str, float], float]:
    """Weights and intercept from the telling features (most telling first) of each row and the share of toxic rows."""
    votes = np.zeros((len(rows), LEXICONS + len(PATTERNS)))
    half = LEXICONS // 2  # words and stems take turns at separate lexicons
    voter = [LEXICONS + list(PATTERNS).index(f[1:]) if f[0] == "/" else i % half + (half if f[-1] == "~" else 0) for i, f in enumerate(telling)]
    for i, fs in enumerate(rows):
        votes[i, [voter[f] for f in fs if f < 50 * LEXICONS]] = 1
    posterior = label_model(votes, share)
    used = list(range(len(telling)))
    for penalty in (2e-3, 1e-5):  # first choose the features that matter, then weigh them in full
        at = {f: i for i, f in enumerate(used)}
        w, b = fit_linear([[at[f] for f in fs if f in at] for fs in rows], posterior, len(used), penalty)
        used = [f for f in used if w[at[f]]]
    return {telling[f]: float(w[at[f]]) for f in used}, float(b)


def labelled_rows(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """At most about ``rows`` learning rows (text, toxic): labelled documents outside the held-out fold."""
    learn = labels.where(~held_out(labels["doc_id"]) & labels["toxic"].isNotNull()).select("doc_id", "toxic").distinct()
    share = min(1.0, rows / max(1, learn.count()))
    chosen = learn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from (rows without an id are held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score(text: Column, weights: dict[str, float], intercept: float) -> Column:
    """Probability that a text is toxic."""
    words = {f: w for f, w in weights.items() if f[-1] != "~" and f[0] != "/"}
    stems = {f[:-1]: w for f, w in weights.items() if f[-1] == "~"}
    patterns = [(PATTERNS[f[1:]], w) for f, w in weights.items() if f[0] == "/"]

    def run(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            text = text or ""
            found = set(text.lower().translate(_BREAKS).split())
            total = intercept + sum(words[w] for w in found & words.keys())
            for n in STEMS:
                total += sum(stems[s] for s in {w[:n] for w in found if len(w) > n} & stems.keys())
            total += sum(w for p, w in patterns if p.search(text))
            out.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
        return pd.Series(out, dtype="float64")
    return F.pandas_udf(run, "double")(text)


def toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """A score column for ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic)."""
    return score(docs["text"], *train(labelled_rows(docs, labels)))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document row."""
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), toxicity(docs, labels).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))

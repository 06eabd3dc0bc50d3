import math

import pytest
from pyspark.sql import functions as F

from panelforge.llm.mixing import mix, repeated_texts

SCHEMA = "doc_id long, source string, text string, target string"


def water_filled(sizes: list[int], weights: list[float], share: float, epochs: float) -> list[float]:
    """Targets by bisection on the level, a plain way to the same result."""
    total, low, high = min(share, epochs) * sum(sizes), 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(epochs * s, w * level) for s, w in zip(sizes, weights)) < total:
            low = level
        else:
            high = level
    return [min(epochs * s, w * high) for s, w in zip(sizes, weights)]


def documents(spark, sizes: dict):
    rows = [(1000 * k + i, source, " ".join(f"w{j}" for j in range(n)), "clash")
            for k, (source, texts) in enumerate(sizes.items()) for i, n in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("share, epochs", [(1.5, 2), (0.4, 2), (1.5, 1), (3.0, 4)])
def test_targets_are_filled_and_met(spark, share, epochs):
    sizes = {"a": [3] * 20, "b": [50, 1, 0, 700], "z": [400], "é": [10] * 9, None: [5, 6, 7]}
    rows = mix(documents(spark, sizes), (5, 2, 1), share, epochs).collect()
    want = water_filled([sum(s) for s in sizes.values()], [5, 2, 1, 5, 2], share, epochs)
    assert len(rows) == sum(map(len, sizes.values()))
    for source, target in zip(sizes, want):
        mine = [r for r in rows if r.source == source]
        assert all(r.source_size == sum(sizes[source]) and math.isclose(r.target, target, rel_tol=1e-9) for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 0.5 + 1e-6
        assert all(r.taken <= epochs * r.size for r in mine)


def test_rows_that_share_an_id_stay_within_their_size(spark):
    docs = spark.createDataFrame([(i, "a", "one two three", "") for i in [1] * 30 + [None] * 30] + [(2, "b", None, None)], SCHEMA)
    first, again = ([tuple(r) for r in mix(docs, (1,), 0.5, 2).orderBy("source", "doc_id").collect()] for _ in range(2))
    assert first == again and len(first) == 61
    assert all(taken <= 2 * size for _, _, size, _, _, taken in first)


def test_empty_tables_and_empty_texts(spark):
    assert mix(spark.createDataFrame([], SCHEMA), (5, 2, 1), 1.5, 2).count() == 0
    row = mix(spark.createDataFrame([(1, "a", " \n", "")], SCHEMA), (5, 2, 1), 1.5, 2).first()
    assert (row.size, row.target, row.taken) == (0, 0.0, 0)


def test_repeated_texts_hold_the_words_taken(spark):
    docs = documents(spark, {"a": [4, 9, 2, 30], "b": [100, 3]})
    mixed = mix(docs, (1, 3), 1.3, 3)
    texts = repeated_texts(docs.select("doc_id", "text").join(mixed.select("doc_id", "size", "taken"), "doc_id"))
    words = texts.groupBy("doc_id").agg(F.sum(F.size(F.split("text", " "))).alias("n"))
    assert {r.doc_id: r.n for r in words.collect()} == {r.doc_id: r.taken for r in mixed.where("taken > 0").collect()}
    whole = {r.doc_id: r.text for r in docs.collect()}
    assert all(whole[r.doc_id].startswith(r.text) for r in texts.collect())

"""All stages of the corpus pipeline together, on small made-up tables."""

import os
import random
import tempfile

import corpus_pipeline
from panelforge.llm import sentencepieces


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    # Words, insults, benchmark items and the password are all made up for this test.
    rng = random.Random(3)

    def prose(n: int) -> str:
        return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(40)}" for _ in range(n))

    clean = {doc: prose(rng.randrange(40, 120)) for doc in range(300)}
    toxic = {doc: " ".join(["grumpf zolk " + prose(3) for _ in range(15)]) for doc in range(1000, 1060)}
    item = prose(25)
    special = {2000: clean[7], 2001: prose(30) + " " + item + " " + prose(30), 2002: prose(60) + " password=zq8Vt3xWm1 " + prose(60),
               2003: None, 2004: "", 2005: prose(20_000)}
    root = tempfile.mkdtemp(prefix="pipeline-")
    docs = [(doc, text, "en", "made-up", len(text or "")) for doc, text in (clean | toxic | special).items()]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(doc, 1, int(doc in toxic)) for doc in clean | toxic], "doc_id long, quality int, toxic int"),
              "benchmark": ([("q1", item), ("q2", None)], "item_id string, text string")}
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(os.path.join(root, f"{name}.parquet"))

    pieces = corpus_pipeline.run(spark, root)
    got = {r["doc_id"]: r["text"] for r in pieces.select(
        "doc_id", sentencepieces.decode(pieces["pieces"], sentencepieces.default_model()).alias("text")).collect()}
    # Of the null and the empty text, which are alike, the one with the smaller id stays.
    assert set(got) == set(clean) | {2002, 2003, 2005}
    assert all(got[doc] == text for doc, text in clean.items())
    assert "zq8Vt3xWm1" not in got[2002] and len(got[2002].split()) == 121
    assert got[2005] == special[2005]

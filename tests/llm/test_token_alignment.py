import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from panelforge.llm.token_alignment import ByteLevel, align, aligned_summary, default_files, group_ends

TEXTS = ["The first café, naïve  words.", "", None, " leading space\n\n\tand tabs ", "a▁b", "don't <|endoftext|> </s> stop", "漢字かな 😀 é",
         "x" * 3000, "\n" * 3000 + "end", "same words again", "same words again"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.data())
def test_groups_end_where_both_end(a_sizes, data):
    total, b_sizes = sum(a_sizes), []
    while sum(b_sizes) < total:
        b_sizes.append(data.draw(st.integers(1, min(4, total - sum(b_sizes)))))
    a, b = np.cumsum(a_sizes), np.cumsum(b_sizes)
    both = sorted(set(a) & set(b))
    want = [next(e for e in both if e >= end) for end in [*a, *b]]
    assert [b[i] for i in group_ends(a, b)] == want


@pytest.fixture(scope="module")
def vocabularies():
    byte_file, piece_file = default_files()
    whole = tokenizers.Tokenizer.from_file(byte_file)
    whole.encode_special_tokens = True
    return whole, sentencepiece.SentencePieceProcessor(model_file=piece_file)


def plain_rows(vocabularies) -> list[tuple]:
    """Groups found by comparing sets of byte offsets, one text after the other."""
    whole, pieces = vocabularies
    byte_file, _ = default_files()
    with open(byte_file, "rb") as f:
        spelled = ByteLevel(f.read()).written
    grouped = []
    for text in TEXTS:
        groups = []
        if text and "▁" not in text:
            a = [(i, len(spelled[i])) for i in whole.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())) for i in pieces.encode(text)]
            ends = [{end: i for i, end in enumerate(np.cumsum([n for _, n in x]))} for x in (a, b)]
            done = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                upto = [ends[k][end] + 1 for k in range(2)]
                groups.append(([i for i, _ in a[done[0]:upto[0]]], [i for i, _ in b[done[1]:upto[1]]]))
                done = upto
        grouped.append(groups)
    counts = Counter((a[-1], b[-1]) for groups in grouped for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = []
    for groups in grouped:
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows


def test_summary_equals_set_comparison(spark, vocabularies):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    rows = aligned_summary(docs, default_files()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain_rows(vocabularies)


def test_tokens_and_group_sizes(spark, vocabularies):
    whole, pieces = vocabularies
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    for row, text in zip(docs.select("doc_id", align(docs["text"], default_files()).alias("x")).orderBy("doc_id").select("x.*").collect(), TEXTS):
        if text and "▁" not in text:
            assert row.a == whole.encode(" " + text, add_special_tokens=False).ids and row.b == pieces.encode(text)
        assert (sum(row.a_sizes), sum(row.b_sizes), len(row.a_sizes)) == (len(row.a), len(row.b), len(row.b_sizes))


def test_empty_table(spark):
    assert aligned_summary(spark.createDataFrame([], "doc_id long, text string"), default_files()).count() == 0

import random

import numpy as np
import xxhash

from panelforge.llm import simhash


def brute(rows, shingle_words=3, max_bits=3):
    """Fingerprints bit by bit and groups by comparing all pairs."""
    prints = []
    for _, text in rows:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
                 .translate({c: " " for c in range(9, 14)}).split(" ") if w]
        shingles = [" ".join(words[i:i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group)), key=str)


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Ünder", "ABC", "a b"]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 50, 400, 3000]))
        rows.append((1000 - i, " ".join(words)))
        for k in range(rng.choice([0, 0, 3])):
            words[rng.randrange(len(words))] = "changed"
            rows.append((2000 + 10 * i + k, "\n".join(words)))
    return rows + [(5, None), (6, ""), (7, " \t\n"), (None, "alone here"), (None, ""), (8, rows[0][1]), (8, "x"), (8, "x")]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, fp string")
    got = sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == brute(rows)


def test_crowded_bands_are_cut_into_slots(spark, monkeypatch):
    """A chain of close fingerprints under one band value, compared in slots of a few rows."""
    monkeypatch.setattr(simhash, "SLOT_ROWS", 4)
    rng = np.random.default_rng(3)
    prints = {0}
    while len(prints) < 60:
        prints.add(int(rng.choice(sorted(prints))) ^ (1 << int(rng.integers(0, 20))) ^ (1 << int(rng.integers(0, 20))))
    far = [p | (1 << 62) | (1 << 61) | (1 << 60) | (1 << 59) for p in prints]
    nodes = spark.createDataFrame([(p,) for p in [*prints, *far]], "fp long")
    links = [tuple(r) for r in simhash.near_pairs(nodes).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {p: p for p in [*prints, *far]}
    for a, b in links:
        old = root[a]
        root = {k: root[b] if v == old else v for k, v in root.items()}
    assert len(set(root.values())) == 2


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d", "x"), (1, "A B C D", "y"), (2, "other words here", "x"), (None, "a b c d", "n")],
                                 "doc_id long, text string, source string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r)[0] for r in kept.collect()), key=str) == [1, 2, None]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []

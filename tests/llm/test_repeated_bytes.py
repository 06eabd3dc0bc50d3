import hashlib
import random
from collections import Counter

from panelforge.llm.repeated_bytes import remove_repeated_bytes, repeated_starts


def test_merged_transforms_find_all_repeats():
    rng = random.Random(3)
    for _ in range(150):
        length, letters = rng.choice([1, 2, 4, 6, 8, 16]), rng.choice([b"ab", b"abc", bytes(range(256))])
        strings = list({bytes(rng.choices(letters, k=rng.randrange(1, 60))) * rng.choice([1, 1, 3]) for _ in range(rng.randrange(1, 12))})
        count = Counter(s[i:i + length] for s in strings for i in range(len(s) - length + 1))
        want = [[i for i in range(len(s) - length + 1) if count[s[i:i + length]] > 1] for s in strings]
        assert [x.tolist() for x in repeated_starts(strings, length, rng.choice([1, 20, 10_000]))] == want


def brute(rows, length=200):
    raw = [(doc, (text or "").encode()) for doc, text in rows]
    count = Counter(r[i:i + length] for _, r in raw for i in range(len(r) - length + 1))
    out = []
    for doc, r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if count[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(r), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(r, gone) if not g)).hexdigest()))
    return sorted(out, key=str)


def test_documents_match_brute_force(spark):
    rng = random.Random(8)

    def words(n):
        return " ".join(rng.choice(["of", "Éa", "the", "x", str(rng.randrange(10**5))]) for _ in range(n))
    shared = [words(n) for n in (30, 60, 61, 200)] + ["a" * 199, "b" * 200]
    rows = [(None, None), (1, ""), (2, "ab" * 400), (3, "c" * 200), (4, "c" * 199)]
    rows += [(10 + i, words(rng.randrange(60)) + rng.choice(shared) + words(rng.randrange(60)) + rng.choice(shared)) for i in range(40)]
    rows += [(100, rows[10][1]), (101, rows[10][1]), (101, rows[10][1]), (102, rows[11][1] + "é")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int")
    assert sorted((tuple(r) for r in remove_repeated_bytes(docs).collect()), key=str) == brute(rows)
    assert remove_repeated_bytes(docs.limit(0)).collect() == []

import hashlib
import random

from panelforge.llm.repeated_windows import remove_repeated_windows


def brute(rows, size=20):
    texts = [(doc, (text or "").split()) for doc, text in rows]
    first = {}
    for doc, words in sorted(texts, key=lambda r: (r[0] is not None, r[0])):
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i:i + size]), (doc, i))
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] != (doc, i):
                gone.update(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(4)
    passages = [[f"p{k}w{i}" for i in range(n)] for k, n in enumerate((19, 20, 21, 60, 300))]
    rows = [(None, "a b"), (1, None), (2, ""), (3, "of " * 70), (4, "x y " * 30), (5, "short text"), (6, "short text"), (7, "of " * 25)]
    for doc in range(10, 60):
        words = [f"r{rng.randrange(10**6)}" for _ in range(rng.randrange(80))]
        for p in rng.choices(passages, k=rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        rows.append((doc, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(100 + i, rows[20 + i % 3][1]) for i in range(9)] + [(200, rows[25][1] + " more é words")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, key int")
    assert sorted((tuple(r) for r in remove_repeated_windows(docs).collect()), key=str) == brute(rows)


def test_empty_table_and_repeated_rows(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    same = " ".join(map(str, range(30)))
    rows = remove_repeated_windows(spark.createDataFrame([(1, same), (1, same), (2, same)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in rows) == [(1, 0), (1, 0), (2, 30)]

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from panelforge.llm.spelling import RUN, lowered, variants, within_one_edit


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts: list) -> list[tuple]:
    """Every pair of words compared."""
    counts = Counter(lowered(w) for t in texts for w in RUN.findall(t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0)) for w, n in words.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=40, unique=True))
def test_scan_finds_what_pairwise_comparison_finds(words):
    listed = sorted(words)
    assert all(list(within_one_edit(w, listed)) == [o for o in listed if one_edit(w, o)] for w in listed)


def found(spark, texts):
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    rows = variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows)


def test_groups_equal_pairwise_comparison(spark):
    # Made-up words over few letters, so that many are near each other.
    words = [f"{a}{b}{c}{d}{e}{f}" for a in "ab" for b in "aé" for c in "abc" for d in "bÀ" for e in "Aa" for f in ("", "b", "ca")]
    texts = [" ".join([w] * (3 + i * i % 29)) for i, w in enumerate(words)] + [None, "", "to to to to", "harbour " * 20 + "harbou " * 9 + "harbo " * 4]
    want = plain_variants(texts)
    assert found(spark, texts) == want
    assert any(root not in (word, form) for word, form, root, *_ in want if form)


def test_no_words(spark):
    assert found(spark, []) == [] and found(spark, [None, "", "12 34"]) == []


def test_very_long_words(spark):
    long = "a" * 40_000
    assert [r[2] for r in found(spark, [f"{long} " * 9, f"{long}b " * 4])] == [long, long]

"""Scores, rules, contamination, pieces, pairs, pages and secrets on small made-up rows."""

import base64
import bz2
import gzip
import hashlib
import lzma
import os
import random
import re
import string
import time
import zlib
from urllib.parse import quote, quote_plus

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from panelforge.llm import decontaminate, main_text, preferences, quality, secrets, sentencepieces, toxicity
from panelforge.llm.common import read_table


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults of a made-up language mark the toxic rows.
    rng, rows = random.Random(2), []
    for doc in range(600):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 80))]
        toxic = doc % 6 == 0
        if toxic:
            words[::7] = [rng.choice(["grumpf", "zolk", "blarg" + rng.choice("abcdef")]) for _ in words[::7]]
        rows.append((doc, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows + [(9000, None, None), (9001, "", None), (None, "zolk", None)], "doc_id long, text string, toxic int")
    got = toxicity.score_documents(table, table.select("doc_id", "toxic")).collect()
    truth = {r[0]: r[2] for r in rows}
    assert len(got) == 603
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got if r["doc_id"] is not None)
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in truth]) > 0.95
    alone = toxicity.score_documents(table, table.select("doc_id", "toxic").limit(0)).agg(F.max("score")).first()[0]
    assert alone < 0.01


def test_shouted_threats_in_long_lines():
    plain, pattern = re.compile(r"\b(?:KILL|DIE|HATE)\b.*!"), toxicity.PATTERNS["shouted threat"]
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(["DIE", "KILL", "!", " ", "\n", "x", "é"], k=rng.randrange(12)))
        assert bool(pattern.search(text)) == bool(plain.search(text))
    start = time.time()
    assert not pattern.search("DIE " * 500_000)
    assert time.time() - start < 5


def test_quality_counts_and_limits(spark):
    assert quality.counts_of("a b c\na b c\n\n# x") == (8, 8, 1, 1, 6, 3)
    assert quality.counts_of(None) == (0, 0, 0, 0, 0, 0)
    good = [(i, " ".join(f"word{i}x{j}" for j in range(60)), "en", "s") for i in range(40)]
    bad = [(100, " ".join(f"w{j}###" for j in range(60)), "en", "s"), (101, None, None, None), (102, "of " * 80, "en", "s")]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality.apply_rules(docs).collect()}
    assert [d for d, k in kept.items() if not k] == [100, 101, 102] or {d for d, k in kept.items() if not k} == {100, 101, 102}


def test_quality_counts_equal_a_plain_count():
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "é", "#", "<", " ", " ", "\n", "\t", "\u00a0", "a b a\n"], k=rng.randrange(60)))
        words = re.findall("[^\x20\x09-\x0D]+", text)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        again = sum(line in lines[:i] for i, line in enumerate(lines))
        assert quality.counts_of(text) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(inside), len(lines))


def test_quality_limits_move_steadily_with_the_size_of_a_source(spark):
    def limit(n: int) -> float:
        rates = spark.range(n + 5000).selectExpr("'en' AS lang", f"IF(id < {n}, 'even', concat('s', id % 5)) AS source", "id % 100 / 100D AS wide", f"id < {n} AS even")
        sketches = rates.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(
            F.kll_sketch_agg_double(F.when(F.col("even"), 0.1).otherwise(F.col("wide"))).alias(r) for r in quality.TOLERANCES))
        return quality.source_limits(sketches).where("s = 'even'").first()["max_symbol_rate"]

    few, some, one_more, many = map(limit, (1, 199, 200, 20000))
    # Sketches are estimates, so equal data can give slightly different quartiles.
    assert few > some > many and abs(some - one_more) < 0.05
    assert many - 0.15 < 0.05


def test_short_boilerplate_between_long_lines_is_rejected(spark):
    def text(doc: int, boilerplate: int) -> str:
        lines = [" ".join(f"d{doc}l{i}w{j}" for j in range(12)) for i in range(20 - boilerplate)]
        return "\n".join(line + "\nread more" * (i < boilerplate) for i, line in enumerate(lines))

    docs = spark.createDataFrame([(i, text(i, 9 * (i == 0)), "en", "s") for i in range(40)], "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in quality.apply_rules(docs).where("not kept").collect()] == [0]


def test_large_junk_source_does_not_set_the_limit(spark):
    def text(doc: int, mark: str) -> str:
        return " ".join(f"d{doc}w{j}{mark}" for j in range(60))

    # Three tidy sources, many tiny tidy ones and a junk source with half of all rows.
    tidy = [(i, text(i, ""), "en", f"s{i % 3}" if i < 660 else f"t{i % 90}") for i in range(1000)]
    junk = [(i, text(i, "###"), "en", "junk") for i in range(1000, 2000)]
    docs = spark.createDataFrame(tidy + junk, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.apply_rules(docs).where("kept").collect()} == set(range(1000))


def test_contamination_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK", 15)
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices("abcdefgh", k=n))) for i, n in enumerate((0, 1, 2, 3, 9, 10, 11, 25))] + [(5, "É é 1"), (None, "null item"), (7, None)]
    docs = [(i, " ".join(rng.choices("ABCdefgh", k=rng.randrange(60))) + rng.choice([" ", ", "]) + (rng.choice(items)[1] or "")) for i in range(40)] + [(98, None), (99, "")]
    words = decontaminate.words_of
    want = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, source in items:
            x = words(source)
            for window in ({tuple(x[i:i + 10]) for i in range(max(1, len(x) - 9))} if x else ()):
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        found |= {str(item)} if item is not None else set()
        want.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_pieces_match_the_library(spark):
    path = sentencepieces.default_model()
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(1)
    texts = ["", " ", "   x", "é漢字 😀", "a" * 70] + ["".join(rng.choice(" ab\n.é漢▁theTHE01") for _ in range(rng.randrange(40))) for _ in range(500)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    ids = sentencepieces.encode(F.col("text"), path)
    got = {r["i"]: r for r in table.select("i", ids.alias("ids")).select("i", "ids", sentencepieces.decode(F.col("ids"), path).alias("back")).collect()}
    assert got[len(texts)]["ids"] is None
    assert all(got[i]["ids"] == library.encode(t) and got[i]["back"] == library.decode(library.encode(t)) for i, t in enumerate(texts))


def test_unigram_segmentation_has_the_best_score():
    pieces = sentencepieces.Pieces(open(sentencepieces.default_model(), "rb").read())
    rng = random.Random(4)
    vocabulary = {t: (i, -rng.random() * 9) for i, t in enumerate({"".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(30)} | set("abc"))}
    pieces.setup(vocabulary, "unigram")
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randrange(1, 12)))
        best = [0.0] + [max(float("-inf"), *([float("-inf")])) for _ in text]
        for end in range(1, len(text) + 1):
            best[end] = max(best[s] + vocabulary[text[s:end]][1] for s in range(end) if text[s:end] in vocabulary)
        found = pieces.segment(text)
        assert "".join(pieces.piece[i] for i in found) == text
        assert abs(sum(vocabulary[pieces.piece[i]][1] for i in found) - best[-1]) < 1e-9


def test_preference_pairs(spark):
    # Made-up chat turns.
    start = [("user", "hi"), ("assistant", "hello")]
    rows = [(1, [*start, ("user", "q"), ("assistant", "good")], [*start, ("user", "q"), ("assistant", "bad <|end|>")]), (2, start, start), (3, None, start), (4, [(None, None)], [])]
    pairs = spark.createDataFrame(rows, "pair_id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    got = {r["pair_id"]: r for r in preferences.format_pairs(pairs).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nq<|end|>\n"
    assert [got[1]["chosen"][s["start"]:s["end"]] for s in got[1]["chosen_train"]] == ["good<|end|>\n"]
    assert got[1]["rejected"] == "<|assistant|>\nbad < |end|><|end|>\n"
    assert (got[2]["chosen"], got[2]["rejected"], got[2]["n_prompt_turns"]) == ("", "", 2)
    assert (got[3]["prompt"], got[3]["chosen"]) == ("", "")
    assert got[4]["chosen"] == "<|unknown|>\n<|end|>\n"


def test_main_text_of_unseen_layouts():
    rng = random.Random(1)
    body = "".join(f"<p>{' '.join(rng.choices(['some', 'words', 'of', 'text,', 'here.'], k=40))}</p>" for _ in range(5))
    model = main_text.train([f"<nav><a href=/>x</a></nav><article><h1>Title {i}</h1>{body}</article><footer>end</footer>" for i in range(30)])
    page = main_text.Page(f'<ul class="menu"><li><a href="/">Home</a></ul><div class="post-content"><h1>A &amp;\n b</h1>{body}</div><div id="comments"><p>me too</p></div><p cla')
    text = page.text(page.decode(model.predict(page.features())))
    assert text.startswith("A & b\n\n") and "me too" not in text and "Home" not in text and text.count("\n\n") == 5
    assert main_text.Page(None).text([True]) == ""


def test_only_whole_names_of_skipped_elements_are_skipped():
    for icon in ("<svg-icon></svg-icon>", "<select-menu></select-menu>", "<template-card></template-card>", "<svg/>", '<svg class="a>b" />', "<svg><path d='M0'/>x</svg>", "<select\n><option>x</select>"):
        page = main_text.Page(f"<div>{icon}<p>Some text.</p></div><svg>x</svg><p>More.</p>")
        assert page.text([True] * len(page.tags)) == "Some text.\n\nMore.", icon


def test_every_paragraph_of_marked_articles_is_kept(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.1"), "pages").where("html is not null")
    rows = main_text.extract(pages).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        article = main_text.Page(re.search(r"(?is)<article\b[^>]*>(.*)</article", row.html)[1])
        assert row.text == article.text([True] * len(article.tags)), row.page_id


def test_unclosed_tags_take_linear_time():
    started = time.process_time()
    for source in ("<b>" * 60_000 + "<p>x", "<b>" * 30_000 + "<p>x" * 30_000, "<b>" * 30_000 + "</i>" * 30_000, "<div>" * 60_000 + "x"):
        page = main_text.Page(source)
        assert "x" in page.text([True] * len(page.tags)) or "</i>" in source
    assert time.process_time() - started < 20


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "a", None, "clash"), (2, "b", "", "clash")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in main_text.extract(pages).orderBy("page_id").collect()] == [(1, "a", "", 0), (2, "b", "", 0)]
    assert main_text.extract(pages.limit(0)).count() == 0


def test_secrets_in_layers(spark):
    plain = 'token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"'  # made up for the test
    wrapped = [quote(plain), base64.b64encode(plain.encode()).decode(), base64.b64encode(gzip.compress(plain.encode() * 3)).decode(),
               base64.b64encode(quote(base64.b64encode(plain.encode())).encode()).decode()]
    assert secrets.plain_spans(plain) == [(0, 0, 49), (9, 2, 49)]
    assert secrets.plain_spans("secret: token: abcdef") == []
    for text in wrapped:
        spans = secrets.all_spans(f"é {text} end")
        assert spans and all(2 <= a < b <= 2 + len(text) for a, _, b in spans)
        assert secrets.all_spans("%25%32%35 no secret") == []
    table = spark.createDataFrame([(plain + " x",), (None,), ("",), (wrapped[1],)], "text string")
    rows = table.select(secrets.redact(F.col("text")).alias("t"), secrets.scan(F.col("text")).alias("s")).collect()
    assert [r["t"] for r in rows] == ['<secret>" x', None, "", "<secret>"]
    assert rows[1]["s"]["base_sha256"] == hashlib.sha256(b"").hexdigest() and os.environ["TOKENIZER_DIR"]


def test_secrets_in_nested_compression(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 1000)
    plain = b'token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"'  # made up for the test
    twice = gzip.compress(gzip.compress(plain, mtime=0), mtime=0)
    large = gzip.compress(gzip.compress(random.Random(3).randbytes(9000) + plain, mtime=0), mtime=0)
    wrapped = [base64.b64encode(twice).decode(), base64.b64encode(zlib.compress(lzma.compress(bz2.compress(twice)))).decode(), quote(twice), quote_plus(twice),
               "".join(f"%{b:02X}" for b in twice), "".join(f"\\x{b:02x}" for b in twice), repr(twice)[2:-1], base64.b64encode(large).decode()]
    for text in wrapped:
        spans = secrets.all_spans(f"é {text} end")
        assert {k for _, k, _ in spans} == {0, 2} and all(2 <= a < b <= 2 + len(text) for a, _, b in spans), text[:80]


def test_secrets_under_very_many_escapes():
    for escape in ("25", "5Cx25"):  # made up for the test
        text = "token=abcdef%" + escape * 100_000 + "41"
        assert (0, 0, len(text)) in secrets.all_spans(text)


def test_secret_across_pieces_of_inflated_data(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 3000)
    rng, plain = random.Random(4), b"password = made-up-for-the-test"
    for before in range(0, 3000, 271):
        words = bytes(rng.choices(b"abc ,.", k=6000 + before))
        inner = base64.b64encode(words[:900] + plain + words[:900])
        text = base64.b64encode(gzip.compress(words + b" " + inner + b" " + words)).decode()
        assert (0, 0, len(text)) in secrets.all_spans(text), before


def test_long_run_in_compressed_data():
    text = base64.b64encode(gzip.compress(b"a" * (40 << 20) + b" token=" + b"x" * 8)).decode()  # made up for the test
    assert (0, 0, len(text)) in secrets.all_spans(text)


def test_base_spans_equal_a_plain_search(spark):
    names = ("password", "Passwd", "SECRET", "token", "api_key", "apikey")
    rng = random.Random(8)  # made-up secrets and near misses
    parts = [*names, "=", ":", " = ", '"', "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "xyz", " ", "\n", "é", "+/="]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)] + ["", None]

    def spans(text):
        found, n = [], len(text)
        for kind, chars, least in ((1, set(string.ascii_uppercase + string.digits), 20), (2, set("0123456789abcdef"), 24)):
            i = 0
            while i < n:
                end = i + 4 if kind == 1 else i
                if kind == 1 and not text.startswith("AKIA", i) or text[i] not in chars:
                    i += 1
                    continue
                while end < n and text[end] in chars:
                    end += 1
                if end - i >= least:
                    found.append((i, kind, end))
                i = max(end, i + 1) if kind == 2 or end > i + 4 else i + 1
        i = 0
        while i < n:
            name = next((x for x in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[i:i + len(x)].lower() == x), None)
            j = i + len(name or "")
            j += text[j:j + 1] in ("'", '"') and bool(name)
            while text[j:j + 1] == " ":
                j += 1
            if not name or text[j:j + 1] not in (":", "="):
                i += 1
                continue
            j += 1
            while text[j:j + 1] == " ":
                j += 1
            j += text[j:j + 1] in ("'", '"')
            end = j
            while end < n and (text[end].isascii() and text[end].isalnum() or text[end] in "+/_.=-"):
                end += 1
            if end - j >= 6:
                found.append((i, 0, end))
            i = end if end > j else i + 1
        return sorted(found)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i long, text string, spans string")
    got = rows.select("i", secrets.scan(F.col("text")).alias("s")).orderBy("i").collect()
    for row, text in zip(got, texts):
        want = spans(text or "")
        assert [row.s.n_assign, row.s.n_access, row.s.n_hex] == [sum(k == kind for _, k, _ in want) for kind in range(3)], text
        joined = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert row.s.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), text
    assert rows.limit(0).select(secrets.scan(F.col("text"))).count() == 0


def test_secrets_in_common_base64_forms():
    plain = 'token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"'  # made up for the test
    code = base64.b64encode(plain.encode()).decode()
    marked = [base64.b64encode((mark + plain).encode()).decode() for mark in ("\ufeff", "\0", "\x1b[31m", "\u200b")]
    words = " ".join(f"word{i}" for i in range(60))
    lines = [base64.encodebytes(x).decode().strip() for x in ((words[:40] + plain + words).encode(), gzip.compress((words + plain).encode()))]
    for text in [*marked, *lines, *(x.replace("\n", "\r\n  ") for x in lines), base64.b64encode(plain.encode("utf-16")).decode()]:
        assert {(a, b) for a, _, b in secrets.all_spans(f"é {text} end")} == {(2, 2 + len(text))}, text
    for path in ("x.org/download/", "x.org/a/", "x.org/ab-c/", "x.org/abc_d/"):
        assert {(a, b) for a, _, b in secrets.all_spans(path + code)} == {(len(path), len(path + code))}, path

"""Main text of web pages by gradient-boosted trees over DOM nodes.

A page becomes a tree of elements.  Boosted trees give every element the
probability that it belongs to the article, from its tag, the words in its class,
id and role, how much text and how many links its subtree holds, its depth and
its place among its siblings.  The elements are then decoded together: the best
labelling of the tree in which the article is made of whole subtrees, cuts inside
it (an advert between paragraphs) stay cut all the way down, and nothing below a
dropped menu comes back.

Training data: at most ``FIT_PAGES`` pages, chosen by hash, whose article is
marked up as such.  Each is also laid out anew several times, with the article in
other containers and with menus, notices, forms, sidebars and reader comments
around and inside it, so that the trees don't lean on one site's habits.

Text rules: character references are decoded, white space inside a block becomes
one space, and blocks are joined by an empty line.

Defined results: a null or empty page has an empty text; markup cut off at the
end of a page is closed there.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_PAGES, LAYOUTS, TREES, DEPTH, BINS, RATE = 200, 4, 60, 4, 16, 0.3
# How much evidence (in log odds) it takes to cut an element out of the article, and to part a plain text element from its surroundings.
CUT, PART = 1.8, 6.0

# A self-closed svg is empty; names that only begin like a skipped element, such as svg-icon, are elements of their own.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^'">])*+(?<=/)>"""
                    r"""|<(script|style|noscript|template|svg|textarea|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/a-z][^>]*(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARK = re.compile(r"data-part=(\d)")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "img", "kbd", "label", "mark", "q", "s",
           "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
# Opening the first closes an open one of the others.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TAGS = ("p", "li", "a", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "table", "body", "head", "title", "button", "blockquote", "pre")
# Elements that hold text and, without telling names, belong where the elements around them do.
_PLAIN = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "td", "th"} | _INLINE
# Words that page authors put in class, id and role, for the article and for what surrounds it.
WORDS = ("article", "content", "post", "entry", "story", "main", "body", "text", "nav", "menu", "header", "footer", "side", "comment",
         "ad", "advert", "banner", "promo", "sponsor", "cookie", "notice", "consent", "share", "social", "related", "form", "login", "newsletter",
         "subscribe", "breadcrumb", "widget", "copyright", "reply", "popup")


class Page:
    """Elements in document order with their text."""

    def __init__(self, source: str | None):
        self.tags, self.attributes, self.parents, self.pieces = ["root"], [""], [-1], []
        stack, done, block, source = [0], 0, 0, source or ""
        blocks, still_open = [0], Counter()  # places of block elements in the stack, and how often each tag is open

        def close(at: int) -> None:
            still_open.subtract(self.tags[i] for i in stack[at:])
            del stack[at:]
            while blocks[-1] >= at:
                blocks.pop()
        for m in _TOKEN.finditer(source):
            if m.start() > done:
                self.pieces.append((block, stack[-1], source[done:m.start()]))
            done = m.end()
            if not (tag := m[3]):
                continue
            tag = tag.lower()
            block += tag not in _INLINE
            if m[2]:
                if still_open[tag] > 0:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] == tag))
                continue
            if tag == "br":
                self.pieces.append((block, stack[-1], " "))
            if tag in _VOID:
                continue
            ends = _CLOSES.get(tag) or (() if tag in _INLINE else {"p"})
            while self.tags[stack[blocks[-1]]] in ends:
                close(blocks[-1])
            self.parents.append(stack[-1])
            self.tags.append(tag)
            self.attributes.append(m[4])
            if not m[4].endswith("/"):
                still_open[tag] += 1
                if tag not in _INLINE:
                    blocks.append(len(stack))
                stack.append(len(self.tags) - 1)
        if done < len(source):
            self.pieces.append((block, stack[-1], source[done:]))

    def features(self) -> np.ndarray:
        n = len(self.tags)
        chars, links, elements, stops = (np.zeros(n) for _ in range(4))
        children, depth, order, before = ([0] * n for _ in range(4))
        total = 0
        seen = [-1] * n
        for _, node, text in self.pieces:
            size = len(text.strip())
            if seen[node] < 0:
                seen[node] = total
            total += size
            chars[node] += size
            stops[node] += text.count(".") + text.count(",")
        out = np.zeros((n, len(TAGS) + len(WORDS) + 11))
        last = total
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            if self.tags[i] == "a":
                links[i] = chars[i]
            for values in (chars, links, stops):
                values[up] += values[i]
            elements[up] += elements[i] + 1
            children[up] += 1
            last = before[i] = min(last, seen[i]) if seen[i] >= 0 else last
        ordinal = [0] * n
        for i in range(1, n):
            up = self.parents[i]
            depth[i], order[i] = depth[up] + 1, ordinal[up]
            ordinal[up] += 1
            if self.tags[i] in TAGS:
                out[i, TAGS.index(self.tags[i])] = 1
            if "=" in self.attributes[i]:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(self.attributes[i])).lower()
                for token in re.split(r"[^a-z]+", names):
                    for k, word in enumerate(WORDS):
                        if token == word or len(word) > 3 and word in token or token == word + "s":
                            out[i, len(TAGS) + k] = 1
        self.named = out[:, len(TAGS):len(TAGS) + len(WORDS)].any(axis=1)
        siblings = np.array([children[p] if p >= 0 else 1 for p in self.parents])
        out[:, -11:] = np.column_stack([
            depth, np.log1p(chars), links / (chars + 1), chars / (elements + 1), children, order, siblings, stops / (chars + 1),
            chars / (total + 1), np.array(before) / (total + 1), [len(t) == 2 and t[0] == "h" and t[1].isdigit() for t in self.tags]])
        return out

    def decode(self, p: np.ndarray) -> list[bool]:
        """The elements of the best consistent labelling that belong to the article."""
        yes, no = np.log(p).tolist(), np.log1p(-p).tolist()
        n = len(yes)
        plain = [t in _PLAIN and not named for t, named in zip(self.tags, self.named)]
        leave = [PART if x else CUT for x in plain]
        # Text may start an article by itself only where its surroundings are none.
        enter = [PART if x and p[up] > 0.5 else 0.0 for x, up in zip(plain, self.parents)]
        outside, inside, cut = no[:], yes[:], no[:]
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            outside[up] += max(outside[i], inside[i] - enter[i])
            inside[up] += max(inside[i], cut[i] - leave[i])
            cut[up] += cut[i]
        state = [0] * n  # 0 outside, 1 in the article, 2 cut out of it
        for i in range(1, n):
            above = state[self.parents[i]]
            state[i] = 2 if above == 2 else (1 if inside[i] >= cut[i] - leave[i] else 2) if above else int(inside[i] - enter[i] > outside[i])
        return [s == 1 for s in state]

    def text(self, kept: list[bool]) -> str:
        blocks: dict[int, list[str]] = {}
        for block, node, text in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(html.unescape(text))
        return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


class Boosted:
    """Boosted regression trees of fixed depth on binned features (logistic loss)."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        bins, width = self._binned(x), BINS + 1
        self.start = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        score, self.trees = np.full(len(y), self.start), []
        flat = bins + np.arange(x.shape[1]) * width
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            gradient, curve = y - p, p * (1 - p)
            leaf, splits = np.zeros(len(y), dtype=np.int64), []
            for level in range(DEPTH):
                cells = (leaf[:, None] * x.shape[1] * width + flat).ravel()
                shape = (1 << level, x.shape[1], width)
                g, h = (np.bincount(cells, np.repeat(v, x.shape[1]), np.prod(shape)).reshape(shape).cumsum(axis=2) for v in (gradient, curve))
                rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
                best = (g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1)).reshape(1 << level, -1).argmax(axis=1)
                feature, at = best // width, best % width
                splits.append((feature, at))
                leaf = 2 * leaf + (bins[np.arange(len(y)), feature[leaf]] > at[leaf])
            value = RATE * np.bincount(leaf, gradient, 1 << DEPTH) / (np.bincount(leaf, curve, 1 << DEPTH) + 1)
            self.trees.append((splits, value))
            score += value[leaf]

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        bins, rows, score = self._binned(x), np.arange(len(x)), np.full(len(x), self.start)
        for splits, value in self.trees:
            leaf = np.zeros(len(x), dtype=np.int64)
            for feature, at in splits:
                leaf = 2 * leaf + (bins[rows, feature[leaf]] > at[leaf])
            score += value[leaf]
        return np.clip(1 / (1 + np.exp(-score)), 1e-6, 1 - 1e-6)


def _layouts(source: str, article: str, rng: random.Random) -> list[str]:
    """Training pages from one article; data-part tells what belongs to it."""
    words = re.sub(r"<[^>]*>", " ", article).split() or ["text"]

    def some(low: int, high: int) -> str:
        at = rng.randrange(len(words))
        return html.escape(" ".join(words[at:at + rng.randint(low, high)]))

    def noise() -> str:
        links = "".join(f'<li><a href="/{i}">{some(1, 4)}</a></li>' for i in range(rng.randint(2, 8)))
        return rng.choice([
            f'<nav data-part=0 class="{rng.choice(["menu", "main-nav", "breadcrumb", ""])}"><ul>{links}</ul></nav>',
            f'<div data-part=0 class="{rng.choice(["menu", "nav", "related-posts", "social-share", "widget"])}"><ul>{links}</ul></div>',
            f'<header data-part=0><h2>{some(1, 5)}</h2><p>{some(2, 12)}</p></header>',
            f'<footer data-part=0>{some(3, 30)}<p class="copyright">{some(2, 9)}</p></footer>',
            f'<aside data-part=0 class="{rng.choice(["sidebar", "", "widget"])}"><h3>{some(1, 4)}</h3><p>{some(5, 60)}</p></aside>',
            f'<div data-part=0 class="{rng.choice(["sidebar", "ad", "ads", "advert", "banner", "promo", "sponsored"])}"><p>{some(3, 60)}</p></div>',
            f'<div data-part=0 class="{rng.choice(["cookie-notice", "notice", "consent", "newsletter", "popup"])}">{some(5, 40)}<button>{some(1, 2)}</button></div>',
            f'<form data-part=0 action="/s"><label>{some(1, 4)}</label><input name="q"><button>{some(1, 2)}</button></form>',
            f'<{(t := rng.choice(["section", "div"]))} data-part=0 {rng.choice(["class", "id"])}="comments"><h3>{some(1, 3)}</h3>' + "".join(
                f'<div class="comment"><p>{some(3, 80)}</p></div>' for _ in range(rng.randint(1, 6))) + f"</{t}>"])

    pages = [re.sub(r"(?i)<(article|main)\b", r"<\1 data-part=1", source, count=1)]
    for _ in range(LAYOUTS):
        tag, name = rng.choice([("div", "content"), ("div", "post-body"), ("div", "entry"), ("main", ""), ("section", "story"), ("article", ""), ("div", "article-text")])
        inner = article
        if rng.random() < 0.3:  # short articles exist too
            ends = [m.end() for m in re.finditer("(?i)</(?:p|h1)>", inner)][:3]
            inner = inner[:rng.choice(ends)] if ends else inner
        if rng.random() < 0.5 and "</p>" in inner:
            at = rng.choice([m.end() for m in re.finditer("</p>", inner)])
            inner = inner[:at] + noise() + inner[at:]
        around = ["".join(noise() for _ in range(rng.randint(0, 4))) for _ in range(2)]
        pages.append(f'<html><head><title>{some(2, 9)}</title></head><body>{around[0]}<div class="{rng.choice(["page", "wrapper", "container"])}">'
                     f'<{tag} data-part=1 class="{name}">{inner}</{tag}></div>{around[1]}</body></html>')
    return pages


def train(sources: list[str]) -> Boosted:
    """Trees from the pages among ``sources`` whose article is marked up, or from a plain one if none is."""
    rng, x, y = random.Random(11), [], []
    found = [(s, m[2]) for s in sources if (m := re.search(r"(?is)<(article|main)\b[^>]*>(.*)</\1", s or ""))]
    for source, article in found or [("", "<h1>A title</h1>" + "<p>Some sentences, one after another, make up a text.</p>" * 5)] * 40:
        for layout in _layouts(source, article, rng):
            page = Page(layout)
            part = [0]
            for up, attributes in zip(page.parents[1:], page.attributes[1:]):
                part.append(int(m[1]) if (m := _MARK.search(attributes)) else part[up])
            x.append(page.features())
            y += part
    return Boosted(np.concatenate(x), np.array(y, dtype=float))


def main_text(source: Column, model: Boosted) -> Column:
    """Article text of a column of html."""
    def run(sources: pd.Series) -> pd.Series:
        pages = [Page(s) for s in sources]
        if not pages:
            return pd.Series([], dtype=object)
        p = model.predict(np.concatenate([q.features() for q in pages]))
        parts = np.split(p, np.cumsum([len(q.tags) for q in pages])[:-1])
        return pd.Series([q.text(q.decode(part)) for q, part in zip(pages, parts)], dtype=object)
    return F.pandas_udf(run, "string")(source)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html)."""
    # Only hashes are put in order; the driver gets the pages of the smallest ones, copies once.
    hashed = pages.where(F.col("html").isNotNull()).select("html", F.xxhash64("html").alias("h"))
    chosen = [r[0] for r in hashed.select("h").distinct().orderBy("h").limit(FIT_PAGES).collect()]
    sample = hashed.where(F.col("h") <= max(chosen, default=0)).groupBy("h").agg(F.min("html").alias("html")).orderBy("h")
    model = train([r["html"] for r in sample.collect()])
    return pages.select("page_id", "url", main_text(pages["html"], model).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))

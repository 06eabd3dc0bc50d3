"""Secret scan that looks through layers of encoding.

Three patterns find plain secrets: assignments to names such as ``password``,
access key ids and long hexadecimal strings.  Then a worklist unwraps the text:
URL and Unicode escapes are replaced, base64 runs decoded and compressed data
inflated; every layer is scanned again and put back on the worklist until none
yields another.  An escape that stands for the start of another one is followed to its
end at once, so even thousands of nested escapes are one layer.  A layer equal to one
that it came out of is a cycle and ends there.  Each find maps to the characters of the
original text that encode it.

Layers hold one character for each byte, whether or not the bytes are text: all
patterns are plain ASCII, and compressed data is found wherever it starts.

Spans are ``kind:start:end`` in code points, end exclusive.

Defined results: a null text counts as empty and has no spans; redacting leaves
it null.  Inflated data is scanned in pieces that overlap by all that may be one encoded
run, up to ``PIECE`` bytes, and each piece is searched to the end before the next one is
inflated.  Memory thus depends on the depth of the layers, not on what they inflate to; only a
run longer than ``PIECE`` inside compressed data is decoded in parts.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import lzma
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
# What a secret looks like: the value of a telling name, a cloud access key id, a digest or hexadecimal key.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")
_ESCAPED = re.compile(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
# Byte strings written with \x also shorten some bytes.
_LITERAL = re.compile(_ESCAPED.pattern + r"""|\\([abfnrtv\\'"])""")
_SHORT = dict(zip("abfnrtv\\'\"", "\a\b\f\n\r\t\v\\'\""))
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_NEXT_LINE = re.compile(r"""(?:\r?\n|(?:\\r)?\\n)[ \t>]*([A-Za-z0-9+/_-]{16,}|[A-Za-z0-9+/_-]+(?=[="'<)\\]|[ \t]*(?:[\r\n]|\Z)))""")
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9](?:1AY&SY|\x17rE8P\x90)|\xfd7zXZ\0")
_ENGINES = {b"\x1f": lambda: zlib.decompressobj(31), b"x": zlib.decompressobj, b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}
PIECE = 4 << 20
CONTEXT = 1000
# The bytes that an encoded run, wrapped lines included, consists of.
_RUN = (string.ascii_letters + string.digits + "+/_=-\r\n\\").encode()
SPANS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of secrets that stand in the text as they are."""
    found = []
    lower = text.lower()
    if any(n in lower for n in _NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _unescaped(m: re.Match) -> str:
    return _SHORT[m[4]] if m.lastindex == 4 else chr(int(m[m.lastindex], 16))


def _unescape(text: str, plus: str = "+") -> tuple[str, array] | None:
    """The text without escapes and where each of its characters (and its end) was."""
    parts, at, done = [], array("q"), 0
    escaped = _LITERAL if "\\x" in text else _ESCAPED
    while m := escaped.search(text, done):
        char, end = _unescaped(m), m.end()
        # The character may open another escape with what follows.
        while char in "%\\" and (more := escaped.match(char + text[end:end + 5])):
            char, end = _unescaped(more), end + more.end() - 1
        parts += [text[done:m.start()].replace("+", plus), char]
        at.extend(range(done, m.start() + 1))
        done = end
    if not done:
        return None
    at.extend(range(done, len(text) + 1))
    return "".join([*parts, text[done:].replace("+", plus)]), at


class _Inflated:
    """The pieces of compressed data that comes in pieces itself; ``used`` counts the bytes read."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces, self.used = pieces, 0

    def __iter__(self) -> Iterator[bytes]:
        engine = None
        try:
            for rest in self.pieces:
                while True:
                    if engine is None:
                        if not _PACKED.match(rest):
                            return
                        engine = _ENGINES[bytes(rest[:1])]()
                    before = len(rest)
                    piece = engine.decompress(rest, PIECE)
                    rest = engine.unused_data if engine.eof else getattr(engine, "unconsumed_tail", b"")
                    self.used += before - len(rest)
                    if piece:
                        yield piece
                    if engine.eof:  # another stream may follow
                        engine = None
                        if not rest:
                            break
                    elif not piece and not rest:
                        break
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            return


def _content(raw: bytes) -> Iterator[str]:
    """What compressed data holds under all its compressed layers, in overlapping pieces."""
    pieces, seen = iter([raw]), set()
    while True:
        head = b""
        while len(head) < 16 and (piece := next(pieces, None)):
            head += piece
        pieces = chain([head], [] if (second := next(pieces, None)) is None else chain([second], pieces))
        if head in seen or not any(_Inflated([head])):
            break
        seen.add(head)
        pieces = iter(_Inflated(pieces if second is not None else [head]))
    tail = b""
    for piece in pieces:
        seen = tail + piece
        yield seen.decode("latin-1")
        # A run that may go on is scanned again as a whole, and so is the name before a secret.
        tail = seen[max(0, len(seen.rstrip(_RUN)) - CONTEXT, len(seen) - PIECE):]


def _packed_layers(layer: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, content) of compressed data in a layer."""
    raw, done = memoryview(layer.encode("latin-1", "replace")), 0
    while m := _PACKED.search(raw, done):
        done = m.start() + 1
        outer = _Inflated([raw[m.start():]])
        if sum(map(len, outer)):
            done = m.start() + outer.used
            for piece in _content(bytes(raw[m.start():done])):
                yield m.start(), done, piece


def _is_text(raw: bytes) -> bool:
    try:
        codecs.utf_8_decode(raw, "strict", False)
    except UnicodeDecodeError:
        return bool(_PACKED.match(raw))
    return True


def _base64_layers(layer: str) -> Iterator[tuple[str, int, int, int, int]]:
    """Decoded runs: (content, start of the run, offset in the content from which on it is sound, where that was, end)."""
    done = 0
    while m := _BASE64.search(layer, done):
        lines, done, width = [m.span()], m.end(), 0
        # Wrapped lines are equally long, but for the first, which may hold more than the code, and the last.
        while layer[done:done + 1] != "=" and (n := _NEXT_LINE.match(layer, done)):
            size, first = len(n[1]), lines[0][1] - lines[0][0]
            if width and (size > width or size < width < first and len(lines) == 2):
                break
            lines.append(n.span(1))
            done = n.end(1)
            if size < width:
                break
            width = size
        while layer[done:done + 1] == "=" and done < lines[-1][1] + 2:
            done += 1
        at, starts = array("q"), []
        run = "".join(layer[a:b] for a, b in lines)
        for a, b in lines:
            starts.append(len(at))
            at.extend(range(a, b))
        # What stands before the encoded part, such as the path of a URL, shifts it; each shift is decoded once.
        starts = sorted({*starts, *(x.end() for x in re.finditer("[/_-]", run))})
        plain = run.translate({ord("-"): "+", ord("_"): "/"})
        for shift in range(4):
            own = [x for x in starts if x % 4 == shift and len(run) - x > 7]
            if not own:
                continue
            bare = plain[own[0]:]
            bare = bare[:-1] if len(bare) % 4 == 1 else bare
            raw = base64.b64decode(bare + "=" * (-len(bare) % 4))
            sound = next((x for x in own if _is_text(raw[(x - own[0]) // 4 * 3:(x - own[0]) // 4 * 3 + 24])), own[0])
            yield raw.decode("latin-1"), at[own[0]], (sound - own[0]) // 4 * 3, at[sound], done


class _Layer:
    """A decoded text, the layer it came out of and how its positions map to that one's."""

    def __init__(self, text: str, parent: _Layer | None = None, place: Callable | None = None):
        self.text, self.parent, self.place = text, parent, place
        self.above = parent.above | {hash(text)} if parent else frozenset([hash(text)])

    def original(self, start: int, end: int) -> tuple[int, int]:
        """The characters of the original text that encode a span."""
        layer = self
        while layer.parent:
            start, end = layer.place(start, end)
            layer = layer.parent
        return start, end

    def inner(self) -> Iterator[tuple[str, Callable, array | None]]:
        """Texts encoded in this one: (text, place, positions if it differs from this one only in places)."""
        text = self.text
        if ("%" in text or "\\" in text) and (plain := _unescape(text)):
            variants = [plain]
            if "%" in text and "+" in text and _PACKED.search(plain[0].encode("latin-1", "replace")):
                variants.append(_unescape(text, " "))  # forms write a space as +
            for child, at in variants:
                yield child, lambda start, end, at=at: (at[start], at[end]), at
        if "\0" in text and self.parent:  # two bytes a character
            at = array("q", (i for i, c in enumerate(text) if c != "\0"))
            at.append(len(text))
            yield text.replace("\0", ""), lambda start, end, at=at: (at[start], at[end]), None
        if self.parent:
            last = None
            for a, b, child in _packed_layers(text):
                if child != last:  # long runs of one letter inflate to equal pieces
                    yield child, lambda start, end, span=(a, b): span, None
                last = child
        for child, first, offset, sound, last in _base64_layers(text):
            yield child, lambda start, end, offset=offset, spans=((first, last), (sound, last)): spans[start >= offset], None


def all_spans(text: str) -> list[tuple[int, int, int]]:
    """Plain spans and those found in decoded layers, mapped to the original text."""
    found, first = set(plain_spans(text)), _Layer(text)
    work = [(first, first.inner())]
    while work:
        parent, inner = work[-1]
        if not (encoded := next(inner, None)):
            work.pop()
            continue
        child, place, at = encoded
        if hash(child) in parent.above:
            continue
        layer = _Layer(child, parent, place)
        for start, kind, end in plain_spans(child):
            # What holds no escape was found above.
            if at is None or at[end] - at[start] != end - start:
                a, b = layer.original(start, end)
                found.add((a, kind, b))
        work.append((layer, layer.inner()))
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(text: Column) -> Column:
    """Counts and digest of the plain spans, and the list of all spans."""
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            counts = [sum(kind == k for _, kind, _ in plain) for k in range(3)]
            rows.append((*counts, hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(all_spans(text or ""))))
        return pd.DataFrame(rows, columns=[x.split()[0] for x in SPANS.split(", ")])
    return F.pandas_udf(run, SPANS)(text)


def redact(text: Column, mark: str = "<secret>") -> Column:
    """The text with every secret, encoded ones included, replaced by ``mark``."""
    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for start, _, end in all_spans(text) if text else ():
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([clean(t) for t in texts], dtype=object)
    return F.pandas_udf(run, "string")(text)

"""SentencePiece encoding and decoding over an Aho-Corasick automaton of the pieces.

One pass over a text finds, at every position, the pieces that end there: the
automaton's state gives the longest one and its output links the shorter ones.
Each is tried as the last piece of the best segmentation so far.

* ``unigram`` vocabularies: the best segmentation has the highest sum of scores.
* ``bpe`` vocabularies: scores rank merges and don't add up.  The segmentation
  that merging yields is the one in which every two neighbours stay apart when
  merged on their own, and of the pieces that end at a position exactly one can
  follow the best segmentation before it, so one relaxation per position gives
  the same ids as merging.

No piece of the usual vocabularies runs across the start of a word, so texts are
cut there and each task remembers the ids of recent words; a vocabulary with such
a piece is applied to whole texts.  The model file is read once and travels
with the plan (its size doesn't depend on the data).

Defined results: null text gives null ids, an empty text none; decoding reverses
encoding up to the model's own normalization.
"""

from __future__ import annotations

import functools
import os
import re
import sys

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED = 400_000
NONE = -(1 << 30)


class Pieces:
    """A vocabulary with its automaton."""

    def __init__(self, model: bytes, kind: str = "bpe"):
        self.normalizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        size, sp = self.normalizer.get_piece_size(), self.normalizer
        self.texts = [sp.id_to_piece(i) for i in range(size)]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(size)]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        # What each id stands for when decoded: control pieces for nothing, byte pieces for their byte.
        self.written = [b"" if sp.is_control(i) else t.encode("utf-8") for i, t in enumerate(self.texts)]
        self.written[self.unknown] = " ⁇ ".encode("utf-8")
        for b, i in self.bytes.items():
            self.written[i] = bytes([b])
        self.packed = [i.to_bytes(4, sys.byteorder) for i in range(size)]
        self.setup({t: (i, sp.get_score(i)) for i, t in enumerate(self.texts) if not special[i]}, kind)

    def setup(self, vocabulary: dict[str, tuple[int, float]], kind: str) -> None:
        self.vocabulary, self.kind, self.words = vocabulary, kind, {}
        self.piece = {i: t for t, (i, _) in vocabulary.items()}
        self.length = {i: len(t) for i, t in self.piece.items()}
        self.known = {t for t in vocabulary if len(t) == 1}
        # By piece: whether merging leaves it as it is after each piece seen before it.
        self.after: dict[int, dict[int, bool]] = {i: {} for i in self.piece}
        self.judged = 0
        self.automaton = ahocorasick.Automaton()
        for text, (i, score) in vocabulary.items():
            self.automaton.add_word(text, (len(text), i, score, self.after[i]))
        self.automaton.make_automaton()
        crosses = any(re.search(f"[^{SPACE}]{SPACE}", t) for t in vocabulary)
        self.unit = re.compile("(?s).+" if crosses else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.unknown_score = min((s for _, s in vocabulary.values()), default=0.0) - 10.0

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives for a short string: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.vocabulary[p][1], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.vocabulary]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours as they are; ``left`` is NONE at the start or after an unknown character."""
        if self.judged > 4 * REMEMBERED:
            self.judged = 0
            for seen in self.after.values():
                seen.clear()
        self.judged += 1
        before = [self.piece[left]] if left >= 0 else []
        parts = [*before, self.piece[right]]
        known = self.after[right][left] = self.merged("".join(parts)) == parts
        return known

    def segment(self, unit: str) -> list[int]:
        """Ids of the best segmentation, with -1 - code point for a character without a piece."""
        last = [NONE] * (len(unit) + 1)
        if not self.known.issuperset(unit):
            for i, c in enumerate(unit, 1):
                if c not in self.known:
                    last[i] = -1 - ord(c)
        (self._relax_merges if self.kind == "bpe" else self._relax_scores)(unit, last)
        out, n, length = [], len(unit), self.length
        while n:
            piece = last[n]
            out.append(piece)
            n -= length[piece] if piece >= 0 else 1
        out.reverse()
        return out

    def _relax_merges(self, unit: str, last: list[int]) -> None:
        settled = 0
        for end, (length, piece, _, after) in self.automaton.iter(unit):
            if end < settled:
                continue
            left = last[end + 1 - length]
            if left < 0:
                if left == NONE and end >= length:
                    continue
                left = NONE
            fits = after.get(left)
            if self.follows(left, piece) if fits is None else fits:
                last[end + 1] = piece
                settled = end + 1

    def _relax_scores(self, unit: str, last: list[int]) -> None:
        best = [0.0] + [float("-inf")] * len(unit)
        done = 0

        def alone(upto: int) -> None:
            for i in range(done + 1, upto + 1):
                if unit[i - 1] not in self.known:
                    best[i] = best[i - 1] + self.unknown_score

        for end, (length, piece, score, _) in self.automaton.iter(unit):
            end += 1
            if end > done:
                alone(end)
                done = end
            if best[end - length] + score > best[end]:
                best[end], last[end] = best[end - length] + score, piece

    def spelled(self, segments: list[int]) -> list[int]:
        """Ids with characters that have no piece written as bytes, or as one unknown piece a run."""
        found: list[int] = []
        for piece in segments:
            if piece >= 0:
                found.append(piece)
            elif self.bytes:
                found += [self.bytes[b] for b in chr(-1 - piece).encode("utf-8", "surrogatepass")]
            elif not found or found[-1] != self.unknown:
                found.append(self.unknown)
        return found

    def ids(self, unit: str) -> bytes:
        """Packed 32-bit ids of one unit, remembered."""
        found = self.segment(unit)
        if min(found) < 0:
            found = self.spelled(found)
        packed = b"".join([self.packed[i] for i in found])
        if len(unit) <= 64:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            self.words[unit] = packed
        return packed

    def encode(self, text: str) -> bytes:
        known = self.words.get
        return b"".join([known(u) or self.ids(u) for u in self.unit.findall(self.normalizer.normalize(text))])

    def decode(self, ids) -> str:
        out = b"".join(map(self.written.__getitem__, ids))
        return out.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@functools.lru_cache(maxsize=2)
def loaded(model: bytes, kind: str) -> Pieces:
    """One automaton for each Python worker."""
    return Pieces(model, kind)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, model_path: str, kind: str = "bpe") -> Column:
    """Piece ids of a text column, array<int>."""
    model = _read(model_path)

    def run(texts: pa.Array) -> pa.Array:
        pieces = loaded(model, kind)
        packed = [None if t is None else pieces.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0] + [len(p or b"") // 4 for p in packed], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(p for p in packed if p), dtype=np.int32))
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([p is None for p in packed]))
    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model_path: str, kind: str = "bpe") -> Column:
    """Text of a column of piece ids."""
    model = _read(model_path)

    def run(rows: pd.Series) -> pd.Series:
        pieces = loaded(model, kind)
        return pd.Series([None if r is None else pieces.decode(r.tolist()) for r in rows], dtype=object)
    return F.pandas_udf(run, "string")(ids)

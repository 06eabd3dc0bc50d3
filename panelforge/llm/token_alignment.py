"""Align the tokens that two tokenizers make of the same texts.

A text is cut into the smallest groups of tokens that cover the same bytes in both
vocabularies.  Every token points to the farthest-reaching token that overlaps it;
following pointers, twice as far each time, leads all tokens of a group to its last
one, which labels the group.  The last tokens of a group end together and form a
link; how often two ids are linked in the whole corpus says how well they match.

The byte-level vocabulary is a ``tokenizers`` file, the piece vocabulary a
SentencePiece model.  Both see the text after one added space, and the names of
special tokens are plain text.

Linked tokens end together, so the shorter one is the end of the longer one.  There
are thus never more different links than the tokens of both vocabularies have bytes
(about half a million here), however large the corpus, and their counts can travel
to every task.

Defined results: a null or empty text has no tokens, and neither has one that a
vocabulary does not spell byte for byte (the piece vocabulary writes U+2581 as a
space).  Rows are handled one by one, so repeated texts and ids change nothing but
the counts.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.session import stored

SPACE = "▁"
# How a byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast splitter runs out of stack on white space much longer than this.
LONG_GAP = re.compile(r"\s{1000}")
ALIGNED = "struct<a: array<int>, b: array<int>, a_sizes: array<int>, b_sizes: array<int>>"
LINKED = "struct<n_a: long, n_b: long, n_groups: long, groups_sha256: string, a: array<int>, b: array<int>>"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """Byte-level vocabulary: ids follow the order of merges, so they serve as ranks."""

    def __init__(self, file: bytes):
        self.whole = tokenizers.Tokenizer.from_str(file.decode("utf-8"))
        self.whole.encode_special_tokens = True
        byte = byte_alphabet()
        ranks = {bytes(byte[c] for c in t): i for t, i in json.loads(file)["model"]["vocab"].items()}
        self.written = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.written[i] = token
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if LONG_GAP.search(text):
            return self.whole.encode(" " + text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(" " + text)


class Pieces:
    """SentencePiece vocabulary; the model adds the space itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        ids = range(self.model.get_piece_size())
        self.written = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                        else self.model.id_to_piece(i).replace(SPACE, " ").encode("utf-8") for i in ids]

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text)


@functools.lru_cache(maxsize=2)
def loaded(kind: type, file: bytes) -> tuple[ByteLevel | Pieces, np.ndarray]:
    """A vocabulary and the length of its tokens in bytes, once for each Python worker."""
    vocabulary = kind(file)
    return vocabulary, np.array([len(t) for t in vocabulary.written], dtype=np.int64)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token of A and then of B, the index in B of the last token of its group.

    Takes the offsets at which the tokens end; both end with the text.
    """
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    own = np.arange(n, n + len(b_ends))
    # A token of B that no token of A outreaches ends its group and points to itself.
    points_to = np.concatenate([over_a + n, np.where(a_ends[over_b] > b_ends, over_b, own)])
    while True:
        farther = points_to[points_to]
        if np.array_equal(farther, points_to):
            return points_to - n
        points_to = farther


def _sizes(labels: np.ndarray) -> np.ndarray:
    """Length of each run of equal labels."""
    last = np.flatnonzero(np.append(labels[1:] != labels[:-1], True))
    return np.diff(last, prepend=-1).astype(np.int32)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.int32)]).astype(np.int32)))


def _spelled(vocabulary: ByteLevel | Pieces, ids: list[int], want: bytes) -> bool:
    return b"".join(map(vocabulary.written.__getitem__, ids)) == want


def _aligner(paths: tuple[str, str]) -> Callable[[str | None], list[np.ndarray]]:
    """A function from a text to its ids in A and in B and the number of each group's tokens in A and in B."""
    files = []
    for path in paths:
        with open(path, "rb") as f:
            files.append(f.read())

    def aligned(text: str | None) -> list[np.ndarray]:
        if text:
            (first, a_bytes), (second, b_bytes) = loaded(ByteLevel, files[0]), loaded(Pieces, files[1])
            a, b, want = first.ids(text), second.ids(text), b" " + text.encode("utf-8")
            if _spelled(first, a, want) and _spelled(second, b, want):
                a, b = np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)
                ends = group_ends(np.cumsum(a_bytes[a]), np.cumsum(b_bytes[b]))
                return [a, b, _sizes(ends[:len(a)]), _sizes(ends[len(a):])]
        return [np.empty(0, np.int32)] * 4
    return aligned


def align(text: Column, paths: tuple[str, str]) -> Column:
    """Token ids ``a`` and ``b`` of a text column and its groups.

    ``a_sizes[g]`` tokens of A and ``b_sizes[g]`` tokens of B cover the bytes of group g.
    """
    aligned = _aligner(paths)

    def run(texts: pa.Array) -> pa.Array:
        rows = [aligned(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([_lists([r[k] for r in rows]) for k in range(4)], names=["a", "b", "a_sizes", "b_sizes"])
    return F.arrow_udf(run, ALIGNED)(text)


_numbers = [np.empty(0, dtype=object)]


def _decimal(upto: int) -> np.ndarray:
    if len(_numbers[0]) <= upto:
        _numbers[0] = np.array([str(i) for i in range(2 * upto + 1)], dtype=object)
    return _numbers[0]


def written_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    out = np.empty(2 * (len(a) + len(b)), dtype=object)
    a_at = 2 * (np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes))
    b_at = 2 * (np.arange(len(b)) + np.repeat(a_ends, b_sizes))
    out[a_at], out[b_at] = _decimal(int(a.max()))[a], _decimal(int(b.max()))[b]
    out[a_at + 1], out[b_at + 1] = ",", ","
    out[a_at[a_ends - 1] + 1], out[b_at[b_ends - 1] + 1] = "|", ";"
    return "".join(out[:-1].tolist())


def linked(text: Column, paths: tuple[str, str]) -> Column:
    """Counts and a digest of the groups of a text column, and the two ids ``a`` and ``b`` of each link."""
    aligned = _aligner(paths)

    def run(texts: pa.Array) -> pa.Array:
        numbers, digests, links = [], [], []
        for text in texts:
            a, b, a_sizes, b_sizes = found = aligned(text.as_py())
            numbers.append((len(a), len(b), len(a_sizes)))
            digests.append(hashlib.sha256(written_groups(*found).encode()).hexdigest() if len(a) else "")
            links.append((a[np.cumsum(a_sizes) - 1], b[np.cumsum(b_sizes) - 1]) if len(a) else (a, b))
        columns = [pa.array([n[k] for n in numbers], pa.int64()) for k in range(3)]
        columns += [pa.array(digests, pa.string()), *(_lists([x[k] for x in links]) for k in range(2))]
        return pa.StructArray.from_arrays(columns, names=["n_a", "n_b", "n_groups", "groups_sha256", "a", "b"])
    return F.arrow_udf(run, LINKED)(text)


def _pairs(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Both ids of each link in one number."""
    return a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy()


def link_counts(links: DataFrame) -> DataFrame:
    """(pair, n): how often each two ids are linked in rows of (a, b)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_pairs(*batch.columns), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])
    return links.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def aligned_summary(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Counts and a digest of the groups of each text, with the corpus-wide support of its links.

    ``n_best`` counts links that are the most frequent one of their id in B, and
    ``count_sum`` adds up how often each link occurs in the corpus.
    """
    links = stored(docs.select("doc_id", linked(F.col("text"), paths).alias("x")).select("doc_id", "x.*"), "token-links")
    counts = link_counts(links).toPandas().sort_values("pair")  # bounded by the vocabularies, see above
    known, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    best = n == counts.groupby(known & 0xFFFFFFFF)["n"].transform("max").to_numpy(np.int64)

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        at, ends = np.searchsorted(known, _pairs(a, b)), np.cumsum([0, *pc.list_value_length(a).to_pylist()])
        sums = [np.diff(np.append(0, np.cumsum(x[at]))[ends]) for x in (best.astype(np.int64), n)]
        return pa.StructArray.from_arrays([pa.array(x) for x in sums], names=["n_best", "count_sum"])
    support = F.arrow_udf(run, "struct<n_best: long, count_sum: long>")("a", "b")
    return links.withColumn("x", support).select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("a").cast("long").alias("n_links"), "x.n_best", "x.count_sum", "groups_sha256")


def default_files() -> tuple[str, str]:
    """Both vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")

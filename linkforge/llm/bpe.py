"""Byte-level BPE encoding by backtracking over vocabulary matches.

Every byte becomes one Latin-1 character, so a text automaton finds all
vocabulary entries in a piece of bytes. Encoding takes the longest entry at
each position and steps back to a shorter one when two adjacent tokens are not
compatible, that is, when merging their bytes by rank would not give the same
two tokens. A sequence whose neighbours are all compatible is the one that
rank merging gives for the whole piece; no position is refused twice, so the
work is linear in the length of the piece.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before a visible character always starts a new match of the pattern.
WORD_START = re.compile(r"(?= \S)")
REMEMBERED_WORDS = 250_000


class BytePairCodec:
    """Encodes and decodes text with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(PATTERN)
        self.no_rank = max(ranks.values()) + 1
        self.bytes_of = [b""] * self.no_rank
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.compatible = lru_cache(1 << 18)(self._compatible)
        halves = {rank: self.halves(token) for token, rank in ranks.items() if len(token) > 1}
        self.first_parts, self.last_parts = self.grown(halves, 0), self.grown(halves, 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) == 1 or halves[rank]:  # others never result from merges
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.size_of = list(map(len, self.bytes_of))
        self.shorter: list[int | None] = [None] * self.no_rank
        for token, rank in ranks.items():
            starts = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((ranks[t] for t in starts if t.decode("latin-1") in self.automaton), None)
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    @classmethod
    def from_lines(cls, lines: list[str]) -> "BytePairCodec":
        """From the lines of a rank file: a token in base 64 and its rank."""
        return cls({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})

    def halves(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one, found by merging its bytes."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, self.no_rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.no_rank:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def grown(self, halves: dict[int, tuple[int, int] | None], side: int) -> list[tuple[int, ...]]:
        """For each token what its outermost part is at first and after each merge."""
        out: list[tuple[int, ...]] = [()] * self.no_rank
        for token in sorted(self.ranks.values(), key=lambda t: len(self.bytes_of[t])):
            inner = halves.get(token)
            out[token] = (*(out[inner[side]] if inner else ()), token)
        return out

    def _compatible(self, left: int, right: int) -> bool:
        """Whether rank merging leaves the border between two tokens alone.

        Both sides merge in order of rank. The border is lost if joining the
        parts beside it ever ranks before the next merge of either part; of
        equal ranks the leftmost comes first.
        """
        a, b = self.last_parts[left], self.first_parts[right]
        i = j = 0
        while True:
            next_a = a[i + 1] if i + 1 < len(a) else self.no_rank
            next_b = b[j + 1] if j + 1 < len(b) else self.no_rank
            joined = self.ranks.get(self.bytes_of[a[i]] + self.bytes_of[b[j]], self.no_rank)
            if joined < next_a and joined <= next_b:
                return False
            if next_a == next_b == self.no_rank:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, size = piece.decode("latin-1"), len(piece)
        tokens: list[int] = []
        refused = bytearray(size + 1)
        at, token = 0, self.longest_at(text, 0)
        while at < size:
            while token is not None:
                end = at + self.size_of[token]
                if not refused[end] and (not tokens or self.compatible(tokens[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                refused[at] = 1
                last = tokens.pop()
                at -= self.size_of[last]
                token = self.shorter[last]
            else:
                tokens.append(token)
                at = end
                token = self.longest_at(text, at) if at < size else None
        return tokens

    def longest_at(self, text: str, at: int) -> int:
        """The longest token that begins at a position; single bytes always match."""
        return next(self.automaton.iter_long(text, at))[1]

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        out = []
        for word in WORD_START.split(text):
            ids = self.known.get(word)
            if ids is None:
                ids = self.known_before.get(word) or self.encode_word(word)
                if len(word) <= 64:
                    if len(self.known) >= REMEMBERED_WORDS:
                        self.known, self.known_before = {}, self.known
                    self.known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode_word(self, word: str) -> bytes:
        tokens = array("I")
        for piece in self.split.findall(word):
            tokens.extend(self.encode_piece(piece.encode()))
        return tokens.tobytes() if sys.byteorder == "little" else np.array(tokens, "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the 50k rank file; the folder defaults to ``TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def _codec(spark: SparkSession, ranks_path: str):
    """Read the rank file once and give tasks a function that builds the codec."""
    with open(ranks_path, encoding="ascii") as f:
        lines = spark.sparkContext.broadcast(f.read().splitlines())
    return lambda: _built(lines)


_codecs: dict[int, BytePairCodec] = {}


def _built(lines) -> BytePairCodec:
    """One codec for each vocabulary and worker process."""
    key = hash(tuple(lines.value))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec.from_lines(lines.value)
    return _codecs[key]


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` with the token ids of every whole text.

    ``ids`` is binary, four little-endian bytes for each token. A null or
    empty text has no tokens; rows are kept one for one and in place.
    """
    codec = _codec(docs.sparkSession, ranks_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec().encode
        for b in batches:
            for at in range(0, b.num_rows, 500):
                rows = b.slice(at, 500)
                ids = pa.array([encode(t) if t else b"" for t in map(pa.StringScalar.as_py, rows.column(1))], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, ids binary")


def decoded(encoded_docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, bytes``: the token ids with the bytes they stand for.

    A null ``ids`` counts as no tokens.
    """
    codec = _codec(encoded_docs.sparkSession, ranks_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec().decode
        for b in batches:
            for at in range(0, b.num_rows, 500):
                rows = b.slice(at, 500)
                texts = pa.array([decode(i or b"") for i in rows.column(1).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], ["doc_id", "ids", "bytes"])

    return encoded_docs.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids binary, bytes binary")

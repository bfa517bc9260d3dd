"""Language of documents and of the spans within mixed-language texts.

Each word gets a score for every language whose alphabet it uses; the best
path through the words, with a penalty for each change of language, labels
spans. Scripts and letter sequences are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Runs of letters and number signs; a longer run is taken in pieces.
WORD = re.compile(r"[^\W\d_]{1,32}")
LETTERS = regex.compile(r"\p{L}+")
BUCKETS = 1 << 16
UNKNOWN = "und"
#: First code points of the ranges in which neighbouring scripts lie.
SCRIPT_STARTS = np.array([0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0E00, 0x0F00, 0x10A0, 0x1100, 0x1E00, 0x1F00, 0x3040, 0x3100, 0xAC00, 0xD7B0])


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in pieces of at most 32; scripts without spaces have long ones."""
    found = WORD.findall(text or "")
    return found if all(map(str.isalpha, found)) else [part for word in found for part in LETTERS.findall(word)]


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed sequences of one to three letters, and each one's word number.

    Words are taken in lower case with a border mark on both sides.
    """
    marked = [f" {w.lower()} " for w in words]
    points = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    codes, owners = [], []
    code = np.zeros(len(points), np.uint64)
    for size in (1, 2, 3):
        code = code[: len(points) - size + 1] * np.uint64(1_000_003) + points[size - 1 :] + np.uint64(1)
        inside = owner[: len(code)] == owner[size - 1 :]
        codes.append(code[inside])
        owners.append(owner[: len(code)][inside])
    mixed = np.concatenate(codes) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64), np.concatenate(owners)


def script_of(words: list[str]) -> np.ndarray:
    """Number of the script range in which each word's first letter lies."""
    return np.searchsorted(SCRIPT_STARTS, [ord(w[0]) for w in words], "right") - 1


@dataclass
class LanguageModel:
    """Log shares of letter sequences and the scripts used, by language."""

    languages: list[str]
    sequences: np.ndarray  # buckets x languages
    scripts: np.ndarray  # scripts x languages, true where a language uses the script
    switch_penalty: float = 12.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Mean-centred scores of each word; a language without its script is ruled out."""
        buckets, owners = letter_sequences(words)
        scores = np.stack([np.bincount(owners, column[buckets], len(words)) for column in self.sequences.T], axis=1)
        allowed = self.scripts[script_of(words)]
        return np.where(allowed | ~allowed.any(1, keepdims=True), scores - scores.max(1, keepdims=True), -1e3)

    def best_paths(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The language number of every word, for many texts side by side.

        ``scores`` holds the words of all texts one after another and
        ``sizes`` their counts, largest first. Step ``t`` handles word ``t`` of
        each text that is long enough.
        """
        starts = np.cumsum(sizes) - sizes
        came_from = np.empty(scores.shape, np.int16)
        best = np.zeros((len(sizes), len(self.languages)))
        stay = np.arange(len(self.languages), dtype=np.int16)
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), "left")
        for t in range(longest):
            n = active[t]
            top = best[:n].argmax(1)
            switched = best[np.arange(n), top][:, None] - self.switch_penalty
            came_from[starts[:n] + t] = np.where(best[:n] >= switched, stay, top[:, None])
            best[:n] = np.maximum(best[:n], switched) + scores[starts[:n] + t]
        path = np.empty(len(scores), np.int16)
        state = best.argmax(1)
        for t in range(longest - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            path[at] = state[:n]
            state[:n] = came_from[at, state[:n]]
        return path


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Labeller:
    """Labels batches of texts, remembering the scores of words met before.

    Texts are held as word numbers, not as words, and new words are scored
    ``SCORED_AT_ONCE`` at a time, as their letter sequences take much memory.
    """

    REMEMBERED = 200_000
    SCORED_AT_ONCE = 10_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.scores, self.letters = np.zeros((0, len(self.model.languages))), np.zeros(0, np.int64)

    def numbered(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))

    def spans(self, texts: Iterable[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """``(first word, words, letters, language number)`` of each text's spans."""
        if len(self.number) > self.REMEMBERED:
            self.forget()
        split = list(map(self.numbered, texts))
        new = list(islice(self.number, len(self.scores), None))
        parts = (new[at : at + self.SCORED_AT_ONCE] for at in range(0, len(new), self.SCORED_AT_ONCE))
        self.scores = np.concatenate([self.scores, *map(self.model.word_scores, parts)])
        self.letters = np.append(self.letters, np.fromiter(map(len, new), np.int64, len(new)))
        order = sorted(range(len(split)), key=lambda i: -len(split[i]))
        sizes = np.array([len(split[i]) for i in order], np.int64)
        ids = np.concatenate([np.zeros(0, np.int32), *(split[i] for i in order)])
        path = self.model.best_paths(self.scores[ids], sizes)
        letters = np.append(0, np.cumsum(self.letters[ids]))
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in split]
        end = 0
        for i, size in zip(order, sizes.tolist()):
            part = path[end : end + size]
            end += size
            if size:
                borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), size]
                passed = letters[end - size + np.array(borders)].tolist()
                out[i] = [(a, b - a, passed[k + 1] - passed[k], int(part[a])) for k, (a, b) in enumerate(zip(borders, borders[1:]))]
        return out


def pieces(batch: pa.RecordBatch, text_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``text_bytes`` of ``text``, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    borders = [0, *(np.flatnonzero(np.diff(ends // text_bytes)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(borders, borders[1:]) if b > a)


def train(docs: DataFrame, docs_per_language: int = 3000, used_in: float = 0.001) -> LanguageModel:
    """Learn a model from ``docs(doc_id, text, lang)``; rows without ``lang`` are left out.

    At most about ``docs_per_language`` documents of each language are read,
    whole, chosen by a hash of ``doc_id``. Their letter sequences are counted in
    the tasks; the driver receives one row for each bucket and language. A
    language uses a script when at least the share ``used_in`` of its words do.
    """
    known = docs.where("lang is not null and text is not null and lang <> ''").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.ones((len(SCRIPT_STARTS), 1), bool))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS + len(SCRIPT_STARTS)), np.int64)
        for b in batches:
            for text, lang in zip(*(c.to_pylist() for c in b.columns)):
                words = words_of(text)
                for at in range(0, len(words), 50_000):
                    part, row = words[at : at + 50_000], total[languages.index(lang)]
                    row += np.bincount(letter_sequences(part)[0], minlength=len(row))
                    row[BUCKETS:] += np.bincount(script_of(part), minlength=len(SCRIPT_STARTS))
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(total[lang, bucket])], ["lang", "bucket", "n"])

    counts = sample.select("text", "lang").mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(languages)))
    table[counts["bucket"], counts["lang"]] = counts["n"]
    sequences, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return LanguageModel(languages, np.log(sequences / sequences.sum(0)), scripts > used_in * np.maximum(scripts.sum(0), 1))


def with_languages(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with a struct ``column`` of ``lang_pred, score, spans``.

    ``spans`` lists first word, number of words and language along the text;
    words are runs of letters, in pieces of at most 32. ``lang_pred`` is the
    language of most letters, ties going to the first in the alphabet, and
    ``score`` its share of the letters. A
    text that is null or has no letters gets ``und``, score 0 and no spans.
    ``column`` must be a new name; all rows and other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller, languages = Labeller(shared.value), shared.value.languages
        for b in batches:
            for part in pieces(b):
                rows = []
                for spans in labeller.spans(map(pa.StringScalar.as_py, part.column("text"))):
                    letters = np.zeros(len(languages), np.int64)
                    for _, _, n, lang in spans:
                        letters[lang] += n
                    top = int(letters.argmax())
                    rows.append({
                        "lang_pred": languages[top] if spans else UNKNOWN,
                        "score": float(letters[top] / letters.sum()) if spans else 0.0,
                        "spans": [{"start": s, "words": n, "lang": languages[lang]} for s, n, _, lang in spans],
                    })
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, LABELLED)], [*part.schema.names, column])

    found = "struct<lang_pred: string, score: double, spans: array<struct<start: int, words: int, lang: string>>>"
    return docs.mapInArrow(work, T.StructType([*docs.schema.fields, T.StructField(column, T.DataType.fromDDL(found))]))


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every document, see :func:`with_languages`."""
    return with_languages(docs.select("doc_id", "text"), model).select("doc_id", "language.*")


LABELLED = pa.struct([
    ("lang_pred", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))),
])

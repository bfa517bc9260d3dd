"""Find test items whose text occurs in documents, also in another order.

Documents and items are compared by greedy string tiling: the longest common
word runs that do not overlap are marked one after another. Runs of a few words
that both sides have, found by running Karp-Rabin hashes, are extended to whole
matches; what earlier tiles leave of a match is tried again at its new length.
The share of an item's words under such tiles is its coverage; moving passages
around does not lower it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm.lexical_search import split_terms

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Signs and punctuation beyond ASCII: Latin-1 signs, general and CJK punctuation.
SIGNS = r"[\x{80}-\x{A9}\x{AB}-\x{B4}\x{B6}-\x{B9}\x{BB}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]+"


def split_words(texts: pa.StringArray) -> tuple[np.ndarray, pa.BinaryArray]:
    """Lower-case words of all texts and the text number of each."""
    return split_terms(pc.replace_substring_regex(pc.utf8_lower(texts), SIGNS, " "))


class RunningHash:
    """Karp-Rabin hashes of all windows of a token sequence, of any length.

    With an odd base modulo 2**64 every power has an inverse, so the hash of a
    window is a difference of prefix sums moved to the origin.
    """

    def __init__(self, tokens: np.ndarray):
        n = len(tokens)
        power = np.full(n + 1, BASE)
        power[0] = 1
        power = np.multiply.accumulate(power)
        inverse = np.full(n + 1, np.uint64(pow(int(BASE), -1, 1 << 64)))
        inverse[0] = 1
        self.back = np.multiply.accumulate(inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((tokens.astype(np.uint64) + np.uint64(1)) * power[:n], dtype=np.uint64)])

    def windows(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.back[start]


def tiles(text: np.ndarray, item: np.ndarray, matches: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(position in text, position in item, length)``.

    ``matches`` are the longest common runs from each pair of places. The longest
    one comes first, of equal ones the first in the text, then in the item.
    """
    found = []
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    waiting = [(-size, at, start) for at, start, size in matches if (text[at : at + size] == item[start : start + size]).all()]
    heapq.heapify(waiting)
    while waiting:
        size, at, start = heapq.heappop(waiting)
        free = free_text[at : at - size] & free_item[start : start - size]
        if not free.any():
            continue
        if free.all():
            free_text[at : at - size] = free_item[start : start - size] = False
            found.append((at, start, -size))
            continue
        borders = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for a, z in zip(borders[::2].tolist(), borders[1::2].tolist()):
            if z - a >= least:
                heapq.heappush(waiting, (a - z, at + a, start + a))
    return found


class ItemBlock:
    """Test items of one block: their words as numbers, and the hashes of their seeds.

    A seed has ``least`` words, or all words of a shorter item.
    """

    def __init__(self, items: list[tuple[int, str]], least: int):
        self.ids = np.array([i for i, _ in items], np.int64)
        owner, words = split_words(pa.array([t for _, t in items], pa.string()))
        self.words = words.unique()
        self.tokens = pc.index_in(words, value_set=self.words).to_numpy().astype(np.int64)
        self.sizes = np.bincount(owner, minlength=len(items))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.hashed = RunningHash(self.tokens)
        self.seeds = []
        left = (self.starts + self.sizes)[owner] - np.arange(len(owner))
        seed_size = np.minimum(least, self.sizes)[owner]
        for size in np.unique(seed_size).tolist():
            at = np.flatnonzero((seed_size == size) & (left >= size))
            hashes = self.hashed.windows(at, size)
            known, number = np.unique(hashes, return_inverse=True)
            before = np.where(at == self.starts[owner[at]], len(self.words), self.tokens[at - 1])
            keys = self.seed_keys(number, before)
            order = np.argsort(keys, kind="stable")
            self.seeds.append((size, known, keys[order], at[order], owner[at[order]]))

    def seed_keys(self, number: np.ndarray, before: np.ndarray | int) -> np.ndarray:
        """Sorts seeds by number and then by the word before them, -1 if it is unknown."""
        return number * (len(self.words) + 2) + before + 1

    def search(self, texts: pa.StringArray, coverage: float) -> list[tuple[int, int, float]]:
        """``text number, item_id, share`` of items of which at least ``coverage`` occurs in a text."""
        owner, words = split_words(texts)
        tokens = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.searchsorted(owner, owner, "right")
        hashed, out = RunningHash(tokens), []
        unknown = np.append(0, np.cumsum(tokens < 0))
        for size, known, keys, places, items in self.seeds:
            at = np.arange(max(0, len(tokens) - size + 1))
            at = at[(ends[at] - at >= size) & (unknown[at + size] == unknown[at])]
            hashes = hashed.windows(at, size)
            number = np.searchsorted(known, hashes)
            same = np.flatnonzero(known[np.minimum(number, len(known) - 1)] == hashes)
            at, number = at[same], number[same]
            # Where the words before are equal as well, the match has begun earlier.
            before = np.where((at > 0) & (owner[at - 1] == owner[at]), tokens[at - 1], -1)
            own = self.seed_keys(number, before)
            limits = [(self.seed_keys(number, -1), own), (own + (before >= 0), self.seed_keys(number + 1, -1))]
            first, last = (np.concatenate([np.searchsorted(keys, x[i]) for x in limits]) for i in (0, 1))
            count = last - first
            at = np.repeat(np.tile(at, 2), count)
            seed = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            place, item = places[seed], items[seed]
            most = np.minimum(ends[at] - at, (self.starts + self.sizes)[item] - place)
            length = np.full(len(at), size)
            for step in (1 << np.arange(int(most.max(initial=1)).bit_length()))[::-1].tolist():
                longer = np.minimum(length + step, most)
                same = hashed.windows(at, longer) == self.hashed.windows(place, longer)
                length = np.where(same, longer, length)
            order = np.lexsort((item, owner[at]))
            pair = owner[at[order]] * len(self.ids) + item[order]
            for rows in np.split(order, np.flatnonzero(np.diff(pair)) + 1) if len(order) else ():
                doc, number = int(owner[at[rows[0]]]), int(item[rows[0]])
                start, n = int(self.starts[number]), int(self.sizes[number])
                met = np.zeros(n + 1, np.int64)
                np.add.at(met, place[rows] - start, 1)
                np.add.at(met, place[rows] - start + length[rows], -1)
                if np.count_nonzero(np.cumsum(met)) < coverage * n:
                    continue  # tiles cannot cover more than all matches together
                begin, end = int(at[rows].min()), int((at[rows] + length[rows]).max())
                matches = list(zip((at[rows] - begin).tolist(), (place[rows] - start).tolist(), length[rows].tolist()))
                share = sum(t[2] for t in tiles(tokens[begin:end], self.tokens[start : start + n], matches, size)) / n
                if share >= coverage:
                    out.append((doc, int(self.ids[number]), share))
        return out


def contaminated(
    docs: DataFrame, items: DataFrame, least_words: int = 5, coverage: float = 0.8, block_chars: int = 8_000_000
) -> DataFrame:
    """``doc_id, item_id, coverage`` for each item found in a document.

    Every document is compared with every item of ``items(item_id, text)``
    that shares a run of ``least_words`` words with it; an item of fewer words
    must occur as a whole. Words are runs of letters and digits in lower case.
    Items are sent to the tasks in blocks of about ``block_chars`` characters,
    one pass over the documents for each block, so memory does not grow with the
    number of items and no document is shuffled. Texts without words match
    nothing; without items the result is empty. Repeated rows of ``items`` count
    once; texts that share an ``item_id`` are compared one by one.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    out = None
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toLocalIterator()
        shared = spark.sparkContext.broadcast(ItemBlock([tuple(r) for r in rows], least_words))

        def work(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
                found = shared.value.search(b.column(1), coverage)
                doc, item, share = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(doc, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "coverage"]
                )

        part = docs.select("doc_id", "text").mapInArrow(work, "doc_id long, item_id long, coverage double")
        out = part if out is None else out.union(part)
    return out

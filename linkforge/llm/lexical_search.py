"""Ranked lexical search over posting lists cut into blocks of similar documents.

For the terms of the searched items every task turns its share of the
documents into an index: the posting list of each term is clustered by document
similarity, and each cluster, a block, stores the highest contribution that any
of its documents makes for every term. The summary of a block bounds the score
of its documents, so a block is skipped only when that bound is below the score
that an item's last result has already reached. Results are exact.

A document is looked for in the list of its rarest term that the item has. The
summary of a block therefore needs only terms at least as frequent as its own,
which keeps the long lists of frequent terms short of summaries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm.storage import stored

#: Bytes of terms in lower case; 0 for bytes between terms.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
SHARD_DOCS = 16_384
SHARD_CELLS = 1 << 26
CELLS_AT_ONCE = 1 << 22
#: Contributions lie below 1,000,000; summaries hold them in steps, rounded up.
STEP = 4096


def split_terms(texts: pa.StringArray) -> tuple[np.ndarray, pa.BinaryArray]:
    """The terms of all texts one after another, and the text number of each.

    A term is a longest run of ASCII letters and digits and of characters beyond
    ASCII; only A-Z are lower-cased. A null text has none.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset) if len(texts) else np.zeros(1, np.int32)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.int64), pa.array([], pa.binary())
    letters = TERM_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    inside = letters != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0] - offsets[0]
    first[starts] = inside[starts]
    at = np.flatnonzero(first)
    owner = np.searchsorted(offsets - offsets[0], at, "right") - 1
    letters = letters[inside]
    borders = np.append(np.cumsum(inside)[at] - 1, len(letters)).astype(np.int32)
    return owner, pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(borders), pa.py_buffer(letters)])


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id, length, terms, counts``: all terms counted, the given ones by number."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(shared.value, pa.binary())
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                rows = b.slice(at, 1000)
                owner, found = split_terms(rows.column(1))
                number = pc.fill_null(pc.index_in(found, value_set=wanted), -1).to_numpy(zero_copy_only=False)
                known = number >= 0
                pairs, counts = np.unique(owner[known] * len(wanted) + number[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(rows.num_rows + 1) * len(wanted)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pairs % max(1, len(wanted)), counts)]
                length = np.bincount(owner, minlength=rows.num_rows)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(length, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, length long, terms array<int>, counts array<int>")


@dataclass
class Statistics:
    """Counts over all documents, from which contributions and weights follow."""

    docs: int
    total_length: int
    docs_with: np.ndarray  # by term number

    def weight(self, term: int) -> int:
        return math.floor(1000 * math.log((2 * self.docs + 2) / (2 * int(self.docs_with[term]) + 1)))

    def damping(self, length: np.ndarray) -> np.ndarray:
        """Grows with a document's length, 100 for one of mean length."""
        return 25 + 75 * length * self.docs // self.total_length


def statistics(counted: DataFrame, n_terms: int) -> Statistics:
    docs, total = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    docs_with = np.zeros(n_terms, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        docs_with[term] = n
    return Statistics(docs, total or 0, docs_with)


def shard_blocks(doc_ids: np.ndarray, row: np.ndarray, place: np.ndarray, value: np.ndarray, n_terms: int, block_docs: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``term place, documents, summary`` of each block of some documents.

    ``row, place, value`` are the documents' terms, the most frequent term at
    place 0, and contributions in steps. The centres of a posting list are
    documents of that list, one for each ``block_docs``; every document joins
    the centre it has the largest cosine with.
    """
    table = np.zeros((len(doc_ids), n_terms), np.uint8)
    table[row, place] = value
    lengths = np.sqrt(np.bincount(row, value.astype(np.float64) ** 2, len(doc_ids)))
    pool = np.arange(0, len(doc_ids), block_docs)
    centres = (table[pool] / np.maximum(lengths[pool], 1)[:, None]).astype(np.float32)
    likeness = np.concatenate([table[at : at + 1024].astype(np.float32) @ centres.T for at in range(0, len(doc_ids), 1024)])
    order = np.lexsort((row, place))
    row, place = row[order], place[order]
    borders = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
    for a, z in zip(borders, borders[1:]):
        members, own = row[a:z], int(place[a])
        starts = np.zeros(1, np.int64)
        if z - a > block_docs:
            near = np.flatnonzero(table[pool, own])[: -(-(z - a) // block_docs)]
            if len(near) > 1:
                cluster = likeness[np.ix_(members, near)].argmax(1)
                by_cluster = np.argsort(cluster, kind="stable")
                members, cluster = members[by_cluster], cluster[by_cluster]
                starts = np.append(0, np.flatnonzero(np.diff(cluster)) + 1)
        highest = np.maximum.reduceat(table[members, : own + 1], starts, axis=0)
        for docs, summary in zip(np.split(doc_ids[members], starts[1:]), highest):
            yield own, docs, summary


def block_index(counted: DataFrame, known: Statistics, block_docs: int) -> DataFrame:
    """``term, doc_ids, highest``: the blocks of every posting list.

    ``term`` is the term's place by falling frequency and ``highest`` a byte for
    each term up to it. A task indexes its documents in shards of a bounded
    size, so no posting list is ever brought together.
    """
    place_of = np.empty(len(known.docs_with), np.int64)
    place_of[np.argsort(-known.docs_with, kind="stable")] = np.arange(len(place_of))
    n_terms = int((known.docs_with > 0).sum())
    size = min(SHARD_DOCS, max(block_docs, SHARD_CELLS // max(1, n_terms)))

    def indexed(docs: pa.Table) -> Iterator[pa.RecordBatch]:
        terms, counts = (docs.column(c).combine_chunks() for c in ("terms", "counts"))
        n = np.diff(terms.offsets.to_numpy())
        row, count = np.repeat(np.arange(len(n)), n), counts.flatten().to_numpy().astype(np.int64)
        damping = known.damping(docs.column("length").to_numpy())[row]
        value = -(-(1_000_000_000 * count // (1000 * count + 8 * damping)) // STEP)
        blocks = shard_blocks(docs.column("doc_id").to_numpy(), row, place_of[terms.flatten().to_numpy()], value, n_terms, block_docs)
        rows = []
        for term, doc_ids, highest in blocks:
            rows.append((term, doc_ids, highest.tobytes()))
            if len(rows) == 2000:
                yield batch(rows)
                rows = []
        yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        term, doc_ids, highest = zip(*rows) if rows else ((), (), ())
        ends = np.cumsum([0, *map(len, doc_ids)]).astype(np.int32)
        members = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *doc_ids]), pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(term, pa.int32()), members, pa.array(highest, pa.binary())], ["term", "doc_ids", "highest"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for b in batches:
            for part in (b.slice(at, size) for at in range(0, b.num_rows, size)):
                if n + part.num_rows > size:
                    yield from indexed(pa.Table.from_batches(held))
                    held, n = [], 0
                held.append(part)
                n += part.num_rows
        if held:
            yield from indexed(pa.Table.from_batches(held))

    return counted.where(F.size("terms") > 0).mapInArrow(work, "term int, doc_ids array<long>, highest binary")


def open_blocks(blocks: DataFrame, weights: np.ndarray, least: np.ndarray, best: int | None = None) -> DataFrame:
    """``item, bound, doc_ids`` of blocks whose bound reaches the item's ``least`` score.

    ``weights`` has the weight of each term place for each item, 0 for terms it
    has not. ``best`` keeps only so many blocks of an item from each task, those
    with the highest bounds.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((weights.astype(np.float64) * STEP, least))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, least = shared.value
        kept = None
        for b in batches:
            term = b.column("term").to_numpy()
            order = np.argsort(term, kind="stable")
            found = []
            for rows in np.split(order, np.flatnonzero(np.diff(term[order])) + 1) if len(order) else ():
                own = int(term[rows[0]])
                items = np.flatnonzero(weights[own])
                if not len(items):
                    continue
                highest = np.frombuffer(b"".join(b.column("highest").take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1)
                bounds = highest.astype(np.float64) @ weights[: own + 1, items]
                block, item = np.nonzero(bounds >= least[items])
                found.append((items[item], bounds[block, item].astype(np.int64), rows[block]))
            if not found:
                continue
            item, bound, row = (np.concatenate(x) for x in zip(*found))
            if best is not None:
                top = highest_of_each(item, bound, best)
                item, bound, row = item[top], bound[top], row[top]
            out = pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(bound), b.column("doc_ids").take(pa.array(row))], ["item", "bound", "doc_ids"])
            if best is None:
                yield out
                continue
            kept = pa.Table.from_batches([out] if kept is None else [*kept.to_batches(), out])
            kept = kept.take(pa.array(highest_of_each(kept.column("item").to_numpy(), kept.column("bound").to_numpy(), best)))
        if kept is not None:
            yield from kept.to_batches()

    return blocks.mapInArrow(work, "item int, bound long, doc_ids array<long>")


def highest_of_each(group: np.ndarray, value: np.ndarray, most: int) -> np.ndarray:
    """Row numbers of the ``most`` highest values of each group."""
    order = np.lexsort((-value, group))
    first = np.searchsorted(group[order], group[order], "left")
    return order[np.arange(len(order)) - first < most]


def scored(pairs: DataFrame, counted: DataFrame, weights: np.ndarray, known: Statistics) -> DataFrame:
    """``item, doc_id, score`` above 0 for each of ``pairs(item, doc_id)``.

    ``weights`` has the weight of each term number for each item. The items of a
    document are brought together, so its terms travel once.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            most_terms = pc.max(pc.list_value_length(b.column("terms"))).as_py() if b.num_rows else 1
            step = max(1, CELLS_AT_ONCE // (most_terms * shared.value.shape[1]))
            for rows in (b.slice(at, step) for at in range(0, b.num_rows, step)):
                terms, counts, items = (pa.concat_arrays([rows.column(c)]) for c in ("terms", "counts", "items"))
                n, wanted = np.diff(terms.offsets.to_numpy()), np.diff(items.offsets.to_numpy())
                count = counts.flatten().to_numpy().astype(np.int64)
                damping = np.repeat(known.damping(rows.column("length").to_numpy()), n)
                value = 1_000_000_000 * count // (1000 * count + 8 * damping)
                scores = np.add.reduceat(shared.value[terms.flatten().to_numpy()] * value[:, None], np.cumsum(n) - n, axis=0)
                doc, item = np.repeat(np.arange(len(n)), wanted), items.flatten().to_numpy()
                score = scores[doc, item]
                above = np.flatnonzero(score > 0)
                doc_id = rows.column("doc_id").to_numpy()[doc[above]]
                yield pa.RecordBatch.from_arrays([pa.array(item[above], pa.int32()), pa.array(doc_id), pa.array(score[above])], ["item", "doc_id", "score"])

    by_doc = pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    return counted.join(by_doc, "doc_id").select("doc_id", "length", "terms", "counts", "items").mapInArrow(work, "item int, doc_id long, score long")


def ranked(rows: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10, items_chars: int = 1 << 18, block_docs: int = 64) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents of each item.

    ``docs(doc_id, text)`` are ranked for ``items(item_id, text)``. A term's
    weight falls with the number of documents that have it; its contribution
    grows with its count in a document and falls with the document's length.
    Scores are whole numbers; equal ones are ranked by ``doc_id``. Documents that
    score 0 are left out, so a null or empty text on either side gives nothing.
    If an ``item_id`` has several texts, the first in text order counts.
    ``doc_id`` must be unique and not null; other columns are ignored.

    Items are taken in blocks of about ``items_chars`` characters, with one
    index for the terms of each block, so what tasks are sent does not grow with
    the number of items.
    """
    items = items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // items_chars + 1
    out = None
    for i in range(parts):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == i).orderBy("item_id").toLocalIterator()
        found = _best_documents(docs, [(r.item_id, r.text) for r in part], most, block_docs)
        out = found if out is None else out.union(found)
    return out


def _best_documents(docs: DataFrame, items: list[tuple[int, str]], most: int, block_docs: int) -> DataFrame:
    spark = docs.sparkSession
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    owner, found = split_terms(pa.array([text for _, text in items], pa.string()))
    terms = sorted(set(found.to_pylist()))
    number = {t: i for i, t in enumerate(terms)}
    wanted = Counter(zip(owner.tolist(), (number[t] for t in found.to_pylist())))
    counted = stored(term_counts(docs, terms), "term_counts")
    known = statistics(counted, len(terms))

    weights = np.zeros((len(terms), len(items)), np.int64)
    for (item, term), n in wanted.items():
        weights[term, item] = n * known.weight(term) if known.docs_with[term] else 0
    frequent = np.argsort(-known.docs_with, kind="stable")[: int((known.docs_with > 0).sum())]

    blocks = stored(block_index(counted, known, block_docs), "posting_blocks")
    nothing = np.ones(len(items), np.int64)
    first = open_blocks(blocks, weights[frequent], nothing, best=2 * most)
    best = Window.partitionBy("item").orderBy(F.desc("bound"))
    first = first.withColumn("place", F.row_number().over(best)).where(F.col("place") <= 2 * most)
    reached = nothing.copy()
    for item, score in ranked(scored(members(first), counted, weights, known), most).where(F.col("rank") == most).select("item", "score").collect():
        reached[item] = score
    rest = scored(members(open_blocks(blocks, weights[frequent], reached)), counted, weights, known)
    return ranked(rest, most).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def members(blocks: DataFrame) -> DataFrame:
    return blocks.select("item", F.explode("doc_ids").alias("doc_id"))

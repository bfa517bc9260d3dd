"""Repeated and nearly repeated lines across all documents.

Equal lines meet by hash. Lines within a few edits are found by a
segment-partition join: a line is split into one segment more than the edits
allowed, so at least one segment of it survives in any line that near. Each
line is indexed by its segments and length, and probes the segments that a line
of its own length, or a little less, could have at nearly the same place.
Segments of short lines would be common to many; these lines may differ by one
edit, and meet by what is left of them without one character. Candidates are
then measured with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm.components import connected_components
from linkforge.llm.storage import stored

CELLS_AT_ONCE = 1 << 21
LINES_REMEMBERED = 1 << 20
#: Below this many characters, one edit often makes another word.
LEAST_NEAR_CHARS = 10


@lru_cache(1 << 16)
def substrings(length: int, edits: int, least_chars: int) -> tuple[tuple[int, int, int, int], ...]:
    """``(start, end, seed, probe)`` of a line's substrings that serve as keys.

    The seed names a line length and a segment number. With ``probe`` 0 the
    substring is the line's own segment, with 1 it is where that segment of a
    line of the named length may have moved to. A segment moves no further
    than the edits before it allow, nor than the edits after it. Lines under
    ``least_chars`` characters have no segments.
    """
    out = []
    for other in range(max(edits + 1, least_chars, length - edits), length + 1):
        small, longer = divmod(other, edits + 1)
        start = 0
        for i in range(edits + 1):
            size = small + (i > edits - longer)
            shift = length - other
            first = max(0, start - i, start + shift - (edits - i))
            last = min(length - size, start + i, start + shift + (edits - i))
            out += [(at, at + size, other * (edits + 1) + i, int(other != length or at != start)) for at in range(first, last + 1)]
            start += size
    return tuple(out)


def edit_distances(pairs: list[tuple[str, str]], limit: int) -> np.ndarray:
    """Edit distance of each pair, exact up to ``limit``, larger beyond it.

    All pairs advance together by one character of their second text. Bits
    stand for the ``2 * limit + 1`` cells beside the diagonal, whose vertical
    differences are +1 (``up``) or -1 (``down``). Texts must be at least
    ``limit`` characters long and differ in length by no more than ``limit``.
    """
    result = np.empty(len(pairs), np.int64)
    order = sorted(range(len(pairs)), key=lambda i: len(pairs[i][1]))
    while order:
        count = max(1, CELLS_AT_ONCE // (len(pairs[order[-1]][1]) + 1))
        part, order = order[-count:], order[:-count]
        result[part] = _banded([pairs[i] for i in part], limit)
    return result


def _banded(pairs: list[tuple[str, str]], limit: int) -> np.ndarray:
    width = 2 * limit + 1
    rows, columns = (np.array([len(p[i]) for p in pairs]) for i in (0, 1))
    left = np.full((rows.max() + width + limit, len(pairs)), 0x110000, np.uint32)
    right = np.full((columns.max(), len(pairs)), 0x110001, np.uint32)
    for i, (a, b) in enumerate(pairs):
        left[limit : limit + len(a), i] = np.frombuffer(a.encode("utf-32-le", "surrogatepass"), "<u4")
        right[: len(b), i] = np.frombuffer(b.encode("utf-32-le", "surrogatepass"), "<u4")
    band = (1 << width) - 1
    up = np.full(len(pairs), band & ~((1 << limit) - 1))
    down = np.zeros(len(pairs), np.int64)
    distance = np.full(len(pairs), limit)
    for at, letters in enumerate(right):
        equal = np.zeros(len(pairs), np.int64)
        for bit in range(width):
            equal |= (left[at + bit] == letters).astype(np.int64) << bit
        diagonal = (((equal & up) + up) ^ up | equal | down) & band
        right_up, right_down = (down | ~(diagonal | up)) & band, diagonal & up
        bottom = np.clip(rows - 1 - at + limit, 0, width - 1)
        along = (right_up >> bottom & 1) - (right_down >> bottom & 1)
        step = np.where(rows - 1 - at >= limit, 1 - (diagonal >> (width - 1) & 1), along)
        distance += np.where(at < columns, step, 0)
        moved = diagonal >> 1
        up, down = (right_down | ~(moved | right_up)) & band, moved & right_up
    return distance


def shortened(line: str) -> set[str]:
    """The line and all it can become by losing one character."""
    return {line, *(line[:i] + line[i + 1 :] for i in range(len(line)))}


def line_keys(docs: DataFrame, edits: int, long_chars: int) -> DataFrame:
    """``key, probe, line, letters`` for every line that may have near ones.

    ``line`` is the hash of the line and ``letters`` has a bit for each of 64
    groups of characters that occur an odd number of times; an edit changes at
    most two of them. A task leaves out lines it has met already.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in batches:
            for start in range(0, b.num_rows, 500):
                new = {}
                for text in b.column(0).slice(start, 500).to_pylist():
                    for line in (text or "").split("\n"):
                        if len(line) >= min(LEAST_NEAR_CHARS, long_chars) and (h := xxhash.xxh64_intdigest(line.encode(), 42)) not in seen:
                            new[h] = line
                            seen.add(h)
                if len(seen) > LINES_REMEMBERED:
                    seen.clear()
                if not new:
                    continue
                wide = [line.encode("utf-32-le") for line in new.values()]
                sizes = np.array([len(w) // 4 for w in wide])
                letters = np.uint64(1) << (np.frombuffer(b"".join(wide), "<u4") & 63).astype(np.uint64)
                letters = np.bitwise_xor.reduceat(letters, np.cumsum(sizes) - sizes)
                parts = [substrings(n, edits, long_chars) for n in sizes.tolist()]
                found = [[(xxhash.xxh64_intdigest(w[4 * a : 4 * z], seed), probe) for a, z, seed, probe in p] for w, p in zip(wide, parts)]
                for line, own in zip(new.values(), found):
                    if edits and len(line) <= long_chars:
                        own += [(xxhash.xxh64_intdigest(rest.encode(), 0), 0) for rest in shortened(line)]
                keys = np.array([key for own in found for key, _ in own], np.uint64)
                probe = np.array([x for own in found for _, x in own], np.int8)
                copies = np.array([len(own) for own in found])
                columns = [keys.view(np.int64), probe, np.repeat(np.fromiter(new, np.uint64, len(new)), copies).view(np.int64), np.repeat(letters, copies).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "probe", "line", "letters"])

    return docs.select("text").mapInArrow(work, "key long, probe tinyint, line long, letters long")


def near_lines(docs: DataFrame, edits: int, long_chars: int) -> DataFrame:
    """``a, b`` for each pair of different lines that are near, by hash.

    Lines are near within ``edits`` edits, or one if the shorter has fewer than
    ``long_chars`` characters.
    """
    # Many tasks may have met a common line: one copy of its keys is enough.
    keys = line_keys(docs, edits, long_chars).repartition("key").distinct()
    a, b = keys.alias("a"), keys.alias("b")
    alike = (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.line") < F.col("b.line"))
        & (F.col("a.probe") + F.col("b.probe") < 2)
        & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2 * edits)
    )
    pairs = stored(a.join(b, alike).select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct(), "line_pairs")
    # Stored, its size is known before the join: while it is small, no line has to be shuffled.
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "near_line_ids")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).where(F.length("text") >= min(LEAST_NEAR_CHARS, long_chars))
    texts = stored(lines.select(F.xxhash64("text").alias("line"), "text").join(wanted, "line", "left_semi").dropDuplicates(["line"]), "line_texts")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                rows = batch.slice(start, 2000)
                both = list(zip(rows.column(2).to_pylist(), rows.column(3).to_pylist()))
                near = [i for i, (x, y) in enumerate(both) if abs(len(x) - len(y)) <= edits]
                allowed = np.array([edits if min(map(len, both[i])) >= long_chars else min(edits, 1) for i in near], np.int64)
                near = np.array(near, np.int64)[edit_distances([both[i] for i in near], edits) <= allowed]
                yield rows.select([0, 1]).take(pa.array(near, pa.int64()))

    first, second = (texts.select(F.col("line").alias(side), F.col("text").alias(f"text_{side}")) for side in ("a", "b"))
    compared = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return stored(compared.mapInArrow(measure, "a long, b long"), "near_lines")


def duplicate_lines(docs: DataFrame, edits: int = 2, long_chars: int = 40) -> DataFrame:
    """``doc_id, line_no, class_doc_id, class_line_no, links`` for every line.

    Lines are split at line feeds and numbered from 0. Lines of a class are
    equal or joined by steps of at most ``edits`` edits; the class is named
    after its first line, by ``doc_id`` and line number. ``links`` counts the
    different texts within one such step of the line. A step to or from a line
    under ``long_chars`` characters is one edit, and lines under
    :data:`LEAST_NEAR_CHARS` only match equal ones. Empty lines are each a class
    of their own. A null text has no lines, an empty one has one. ``doc_id``
    must be unique and not null.
    """
    links = near_lines(docs, edits, max(long_chars, edits + 1))
    degrees = links.select(F.explode(F.array("a", "b")).alias("line")).groupBy("line").agg(F.count("*").alias("links"))
    groups = connected_components(links).toDF("line", "group")
    occurrences = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")).select(
        "doc_id", "line_no", F.when(F.col("text") != "", F.xxhash64("text")).alias("line")
    )
    place = F.struct("doc_id", "line_no")
    firsts = occurrences.where("line is not null").groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    classed = stored(
        firsts.join(groups, "line", "left").join(degrees, "line", "left")
        .where("n > 1 or links is not null")
        .select("line", "first", F.coalesce("group", "line").alias("group"), F.coalesce("links", F.lit(0)).alias("links")),
        "line_classes",
    )
    leaders = classed.groupBy("group").agg(F.min("first").alias("leader"))
    found = classed.join(leaders, "group").select("line", "leader", "links")
    return occurrences.join(found, "line", "left").select(
        "doc_id", "line_no",
        F.coalesce("leader.doc_id", "doc_id").alias("class_doc_id"), F.coalesce("leader.line_no", "line_no").alias("class_line_no"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )


def without_duplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with only the first line of each class left in ``text``.

    Other columns, row count and order within texts stay as they are; a text
    that loses all its lines is empty. ``options`` go to
    :func:`duplicate_lines`.
    """
    repeated = duplicate_lines(docs, **options).where("doc_id <> class_doc_id or line_no <> class_line_no")
    columns = docs.columns
    gone_column = "dropped_" + "_".join(columns)  # longer than any name in use
    dropped = repeated.groupBy("doc_id").agg(F.collect_list("line_no").alias(gone_column))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = []
            for text, numbers in zip(b.column("text"), b.column(gone_column)):
                gone = set(numbers.as_py() or ())
                texts.append("\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in gone) if gone else text.as_py())
            at = b.schema.get_field_index("text")
            yield b.set_column(at, "text", pa.array(texts, b.schema.field(at).type)).select(columns)

    return docs.join(dropped, "doc_id", "left").mapInArrow(rebuild, docs.schema)

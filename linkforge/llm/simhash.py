"""Near-duplicate documents by 64-bit similarity fingerprints.

Candidate fingerprints are found by the pigeonring principle. Split 64 bits
into a ring of eight segments: if two fingerprints differ in at most ``t``
bits, some segment starts a chain whose first ``n`` segments differ in at most
``n * t / 8`` bits together, for every ``n``. For three bits such a chain has
two equal segments, and of the next three segments at most one differs. Each
choice of chain start and differing segment gives four segments that must be
equal, a 32-bit join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.llm.components import connected_components
from linkforge.llm.storage import stored

SEGMENTS = 8
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, words_per_shingle: int, seed: int = 42) -> int:
    """Bits set in more than half of the hashes of the text's word shingles.

    A-Z are lower-cased and words are split at ASCII white space. A text of
    fewer words than a shingle is one shingle; without words the result is 0.
    """
    words = (text or b"").lower().split()
    size = min(words_per_shingle, len(words))
    if not size:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    ones, total = np.zeros(64, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, seed) for s in islice(shingles, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = pa.array([text_fingerprint(t, words_per_shingle) for t in b.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), bits], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(work, "doc_id long, fingerprint long")


def chain_masks(max_bits: int) -> list[int]:
    """Bit masks of the segments that must be equal, one mask per join key."""
    if not 1 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must lie between 1 and {SEGMENTS - 1}")
    budget = [n * max_bits // SEGMENTS for n in range(1, SEGMENTS + 1)]
    equal, chain = budget.count(0), budget.count(0) + budget.count(1)
    width = 64 // SEGMENTS
    masks = []
    for start in range(SEGMENTS):
        for spared in range(equal, chain):
            kept = [(start + n) % SEGMENTS for n in range(chain) if n != spared]
            mask = sum(((1 << width) - 1) << (width * s) for s in kept)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return list(dict.fromkeys(masks))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b`` for each pair of different fingerprints within ``max_bits``.

    ``prints`` has distinct ``fingerprint`` values with a ``node`` each. A pair
    may share several keys and is returned at the first of them only.
    """
    masks = chain_masks(max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("chain"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)])
    keyed = prints.select("node", "fingerprint", F.explode(keys).alias("k")).select("k.chain", "k.part", "fingerprint", "node")
    a, b = keyed.alias("a"), keyed.alias("b")
    differing: Column = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)])
    near = (
        (F.col("a.chain") == F.col("b.chain")) & (F.col("a.part") == F.col("b.part"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(differing) <= max_bits) & (first == F.col("a.chain"))
    )
    return a.join(b, near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; the component is the smallest ``doc_id`` reachable.
    Equal fingerprints are one node, so copies are never compared with each
    other. Null and empty texts have fingerprint zero and are linked like any
    other. ``doc_id`` must be unique and not null; other columns are ignored.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(fingerprint_links(nodes, max_bits))
    groups = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")

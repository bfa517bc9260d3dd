"""Test items found in documents, whole, reordered and partly."""

from __future__ import annotations

import random
import time
from itertools import product

import pyarrow as pa
from made_up_texts import ODD_TEXTS, prose

from linkforge.llm.decontamination import ItemBlock, contaminated


def test_planted_items_are_found_and_clean_documents_are_not(spark, documents):
    item = prose(100, 40)
    w = item.split()
    halves = " ".join(w[20:] + ["between"] + w[:20])
    texts = [*ODD_TEXTS, prose(1, 300), f"{prose(2, 500)} {item}, {prose(3, 40)}", item.upper(), f"{prose(4, 9)} {halves}", " ".join(w[:20])]
    items = spark.createDataFrame([(7, item), (8, prose(101, 30)), (9, None), (10, "a b c d"), (7, item), (None, item)], "item_id long, text string")
    base = len(ODD_TEXTS)
    for block in (16_000_000, 200):
        got = {(r.doc_id, r.item_id): r.coverage for r in contaminated(documents(texts), items, block_chars=block).collect()}
        assert got == {(base + 1, 7): 1.0, (base + 2, 7): 1.0, (base + 3, 7): 1.0}
    partly = contaminated(documents(texts), items, coverage=0.5).where(f"doc_id = {base + 4}").first()
    assert partly.coverage == 0.5


def plain_tiling(text, item, least):
    """Words of the item under tiles, by comparing all places after each tile."""
    covered = 0
    while True:
        best = (0, 0, 0)
        for at, start in product(range(len(text)), range(len(item))):
            n = 0
            while at + n < len(text) and start + n < len(item) and text[at + n] == item[start + n] is not None:
                n += 1
            best = max(best, (n, -at, -start))
        n, at, start = best[0], -best[1], -best[2]
        if n < min(least, len(item)) or not n:
            return covered
        covered += n
        text = text[:at] + [None] * n + text[at + n :]
        item = item[:start] + [None] * n + item[start + n :]


def test_same_as_plain_tiling_of_every_pair(spark, documents):
    rng = random.Random(3)
    phrase = lambda n: [rng.choice("abcd") for _ in range(n)]
    texts = [" ".join(phrase(rng.randint(1, 40))) for _ in range(60)]
    items = [(i, " ".join(phrase(n))) for i, n in enumerate([1, 2, 4, 5, 6, 9, 14, 20, 25, 30])]
    want = {}
    for (i, text), (item_id, item) in product(enumerate(texts), items):
        share = plain_tiling(text.split(), item.split(), 3) / len(item.split())
        if share >= 0.5:
            want[i, item_id] = share
    got = contaminated(documents(texts), spark.createDataFrame(items, "item_id long, text string"), least_words=3, coverage=0.5)
    assert {(r.doc_id, r.item_id): r.coverage for r in got.collect()} == want


def test_long_items_take_linear_time():
    long = prose(5, 40_000)
    for text in (long, "same " * 40_000):
        started = time.monotonic()
        assert ItemBlock([(1, text)], 5).search(pa.array([None, f"before {text}"]), 0.8) == [(1, 1, 1.0)]
        assert time.monotonic() - started < 20


def test_signs_between_words_do_not_matter(spark, documents):
    items = spark.createDataFrame([(1, "Élan vital: «one» two — three"), (2, "short item")], "item_id long, text string")
    got = contaminated(documents(["ÉLAN VITAL one… “two” three", "a short, item here", "short"]), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 2)}


def test_no_items_or_no_documents(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contaminated(documents(["a b c d e f"]), none).count() == 0
    assert contaminated(documents(["a"]).where("doc_id < 0"), some).count() == 0

"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from made_up_texts import ODD_TEXTS, prose

from linkforge.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, terms string"


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, most):
    docs = [(i, Counter(terms_of(t)), len(terms_of(t))) for i, t in enumerate(texts)]
    n_docs, total = sum(n > 0 for _, _, n in docs), sum(n for _, _, n in docs)
    holding = Counter(t for _, c, _ in docs for t in c)
    out = set()
    for item_id, text in items:
        ranked = []
        for i, counts, n in docs:
            score = 0
            for t, k in Counter(terms_of(text)).items():
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    damping = 25 + 75 * n * n_docs // total
                    score += k * weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * damping))
            if score:
                ranked.append((-score, i))
        out |= {(item_id, r + 1, i, -s) for r, (s, i) in enumerate(sorted(ranked)[:most])}
    return out


@pytest.mark.parametrize("options", [{}, {"block_docs": 4}, {"block_docs": 4, "items_chars": 300}])
def test_same_as_scoring_all_documents(spark, documents, options):
    rng = random.Random(5)
    words = [prose(i, 1) for i in range(60)] + ["É", "é", "x9", "世界"]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(w.title() if rng.random() < 0.2 else w for w in rng.choices(words, [1 / (i + 1) for i in range(64)], k=n))
    texts = [text(rng.randint(1, 60)) for _ in range(400)]
    texts += texts[:1] * 30 + ODD_TEXTS  # copies have equal scores
    items = [(i, text(12)) for i in range(20)] + [(30, texts[0]), (31, "absent"), (32, None), (33, ""), (34, "word " * 300)]
    table = spark.createDataFrame([(i, t, "clash") for i, t in items + items[:1]] + [(None, texts[1], "")], ITEMS)
    got = best_documents(documents(texts), table, most=5, **options).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(texts, items, 5)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b", "")], ITEMS)
    assert best_documents(documents([None, ""]), items).count() == 0
    assert best_documents(documents(["a b"]).where("doc_id < 0"), items).count() == 0
    assert best_documents(documents(["a b"]), items.where("item_id < 0")).count() == 0

"""Weak labels: recovered accuracies, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from made_up_texts import ODD_TEXTS, prose
from linkforge.llm.quality import document_quality, estimate, toxicity_votes


def test_accuracies_are_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(40_000) < 0.3
    right = np.array([0.95, 0.7, 0.8, 0.85])
    votes = np.where(rng.random((40_000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.3] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = estimate(patterns, counts.astype(float), [0.8] * 4, [False] * 4)
    assert abs(model.share - 0.3) < 0.02
    assert np.allclose(model.chances[:, 1, 1], right, atol=0.03) and np.allclose(model.chances[:, 0, 0], right, atol=0.03)


def test_held_out_documents(spark, documents):
    def text(i):
        body = ". ".join(prose(1000 * i + j, 9) for j in range(12)).replace(". ", ".\n", 3) + "."
        return (body.upper().replace(" ", "!! ") if i % 3 == 0 else f"{body} you zurg {'idiot' if i % 2 else 'moron'} of a {prose(i, 1)}" if i % 3 == 1 else body)

    texts = [text(i) for i in range(300)] + ODD_TEXTS
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 1)) for i in range(200)] + [(201, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in document_quality(documents(texts), labels).collect()}
    assert len(got) == len(texts)
    held_out = range(202, 300)
    assert sum((got[i].quality >= 0.5) == (i % 3 > 0) for i in held_out) >= 0.95 * len(held_out)
    assert sum((got[i].toxicity >= 0.5) == (i % 3 == 1) for i in held_out) >= 0.9 * len(held_out)
    assert (got[300].quality, got[300].toxicity, got[300].keep) == (0, 0, False) == (got[301].quality, got[301].toxicity, got[301].keep)


def test_insults_that_no_labeller_knows(spark, documents):
    """Unknown insults are learned from the documents where they stand beside known ones."""
    known = [f"{a} {b}" for a in ("dumb", "pathetic", "stupid", "vile", "worthless") for b in ("fool", "idiot", "jerk", "loser", "moron")]
    texts = [f"{prose(i, 40)} {f'you zurg, you {known[i // 8 % 25]}' if i % 8 == 0 else 'you zurg' if i % 32 == 1 else 'you are welcome'}" for i in range(800)]
    clean = spark.createDataFrame([(i, None, 0) for i in range(400) if i % 8 > 1], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.toxicity >= 0.5 for r in document_quality(documents(texts), clean, sample_docs=1000).collect()}
    assert [i for i, toxic in got.items() if toxic != (i % 8 == 0 or i % 32 == 1)] == []


def test_toxicity_labellers_overlap_and_abstain(spark):
    texts = ["You absolute moron!", "Halt die Klappe, du Trottel.", "Quel imbécile, c'est pathétique.", "Eres estúpido.", "A clear day in the foolproof archive."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    votes = toxicity_votes(F.col("text"))
    got = [{n for n in votes if r[n] == 1} for r in rows.select("id", *[v.alias(n) for n, v in votes.items()]).orderBy("id").collect()]
    assert got == [{"names", "address"}, {"names", "attacks", "address"}, {"names", "contempt"}, {"contempt", "address"}, set()]


def test_without_labels_or_documents(documents):
    assert document_quality(documents(["a"]).where("doc_id < 0")).count() == 0
    assert document_quality(documents([prose(1, 5)])).count() == 1

"""Language labels: held-out accuracy, mixed texts and odd rows."""

from __future__ import annotations

import random
import tracemalloc
from itertools import product

import numpy as np

from made_up_texts import ODD_TEXTS
from linkforge.llm.languages import BUCKETS, SCRIPT_STARTS, Labeller, LanguageModel, language_spans, train

SYLLABLES = {"xa": ["ba", "do", "ri", "sho"], "xb": ["kel", "mun", "tir", "sho"], "xc": ["λο", "γα", "ψι"]}


def text(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def letters(text: str, first: int, words: int) -> int:
    return sum(map(len, [w for w in text.replace("!", "").split() if w.isalpha()][first : first + words]))


def test_held_out_texts_and_spans(spark):
    rng = random.Random(5)
    rows = [(i, text(lang, rng.randint(3, 60), rng), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 80)]
    model = train(spark.createDataFrame(rows[:150] + [(900, None, "xa"), (901, "x", None)], "doc_id long, text string, lang string"))
    mixed = f"{text('xa', 30, rng)} 12 {text('xb', 20, rng)}! {text('xc', 5, rng)}"
    tests = [t for _, t, _ in rows[150:]] + [mixed, *ODD_TEXTS]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(tests)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in language_spans(docs, model).collect()}
    assert len(got) == len(tests)
    assert sum(got[i].lang_pred == lang for i, (_, _, lang) in enumerate(rows[150:])) >= 0.99 * 90
    assert [(s.start, s.words, s.lang) for s in got[90].spans] == [(0, 30, "xa"), (30, 20, "xb"), (50, 5, "xc")]
    assert got[90].lang_pred == "xa" and abs(got[90].score - letters(mixed, 0, 30) / letters(mixed, 0, 55)) < 1e-9
    for i, t in enumerate(tests):
        if not any(c.isalpha() for c in t or ""):
            assert (got[i].lang_pred, got[i].score, got[i].spans) == ("und", 0.0, [])
        assert 0 <= got[i].score <= 1


def test_all_letters_of_long_runs_count(spark):
    rng = random.Random(6)
    rows = [(i, text(lang, 40, rng), lang) for i, lang in enumerate(["xa", "xb"] * 30)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    run = text("xa", 90, rng).replace(" ", "") + text("xb", 20, rng).replace(" ", "")
    got = language_spans(spark.createDataFrame([(1, f"{run} kelmun"), (2, "½ ² ① 12"), (3, "²kelmun½")], "doc_id long, text string"), model)
    long, signs, both = (r for r in got.orderBy("doc_id").collect())
    assert long.lang_pred == "xa" and [s.lang for s in long.spans] == ["xa", "xb"] and 0.7 < long.score < 0.9
    assert (signs.lang_pred, signs.spans, both.lang_pred) == ("und", [], "xb")


def test_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    model = LanguageModel(["a", "b", "c"], np.zeros((1, 3)), np.ones((1, 3), bool), switch_penalty=1.0)
    sizes = np.array([6, 5, 5, 1, 0])
    scores = rng.normal(size=(sizes.sum(), 3))
    path = model.best_paths(scores, sizes)

    def value(part, states):
        return part[np.arange(len(part)), list(states)].sum() - np.count_nonzero(np.diff(states))

    for end, size in zip(np.cumsum(sizes), sizes):
        if size:
            part = scores[end - size : end]
            assert value(part, path[end - size : end]) >= max(value(part, s) for s in product(range(3), repeat=size)) - 1e-9


def test_without_labelled_documents(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    assert language_spans(docs, train(docs)).first().lang_pred == "und"


def test_many_new_words_take_little_memory():
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=12)) for _ in range(500)) for _ in range(200)]
    labeller = Labeller(LanguageModel(["a", "b"], np.random.default_rng(8).random((BUCKETS, 2)), np.ones((len(SCRIPT_STARTS), 2), bool)))
    tracemalloc.start()
    labeller.spans(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6

"""Nearest vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import linkforge.llm.vectors as module
from linkforge.llm.vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, node string"


def brute_force(rows, most):
    good = {i: np.array(v, np.float64) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in good if i % 20 == 0):
        ranked = sorted(((-float(sum(x * y for x, y in zip(good[q], v))), i) for i, v in good.items() if i != q))
        out[q] = [(i, -s) for s, i in ranked[:most]]
    return out


def test_small_table_is_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist(), "clash") for i in range(300)]
    rows += [(300 + i, rows[0][1], "clash") for i in range(60)]  # copies, more than a result holds
    rows += [(400, None, ""), (420, [0.0] * 8, ""), (440, [float("nan")] * 8, ""), (460, [None] + [1.0] * 7, ""), (480, [float("inf")] * 8, "")]
    got = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows, 20)
    assert set(got) == set(want)
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=0, atol=1e-12)


def test_recall_when_blocks_are_smaller_than_the_table(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.5).astype(np.float32).tolist(), "") for i in range(1500)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, most=10).select("query_id", "vec_id").collect()
    want = {(q, i) for q, near in brute_force(rows, 10).items() for i, _ in near}
    assert len(got) == len(want) and len(want & {tuple(r) for r in got}) >= 0.9 * len(want)


def test_start_blocks_do_not_depend_on_the_longest_vector(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = centres[np.arange(1500) % 30] + rng.normal(size=(1500, 16)) * 0.3
    vectors[0] *= 1000
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, embedding array<double>")
    met = module.neighbour_graph(nodes, degree=10, rounds=0).where("node > 0 and neighbour > 0").collect()
    assert sum(r.node % 30 == r.neighbour % 30 for r in met) >= 0.9 * len(met)


def test_edges_back_from_a_hub_are_limited(spark):
    edges = spark.createDataFrame([(i, 0, i / 500) for i in range(1, 500)], "node long, neighbour long, score double")
    ways = module.both_ways(edges, 10).where("node = 0").collect()
    assert sorted(r.neighbour for r in ways) == list(range(490, 500))


@pytest.mark.parametrize("rows", [[], [(20, [1.0, 2.0], "")]])
def test_without_candidates(spark, rows):
    assert nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).count() == 0

"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

import linkforge.llm.vector_duplicates as module
from linkforge.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node string"


def all_pairs(rows, cosine):
    """``vec_id, n_links, component_id, kept`` of every row, by comparing each with each."""
    good = {i: np.array(v, np.float64) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(good)
    vectors = np.array([good[i] / np.linalg.norm(good[i]) for i in ids]).reshape(len(ids), len(good[ids[0]]) if ids else 0)
    near = vectors @ vectors.T >= cosine
    group = np.array(ids)
    while len(ids) and (lower := np.where(near, group, group.max()).min(1)).tolist() != group.tolist():
        group = lower
    links = dict(zip(ids, near.sum(1) - 1))
    groups = dict(zip(ids, group))
    return {(i, int(links.get(i, 0)), int(groups.get(i, i)), groups.get(i, i) == i) for i, _, _ in rows}


def around(rng, centre, spread, n):
    return [(centre + rng.normal(size=len(centre)) * spread).astype(np.float32).tolist() for _ in range(n)]


@pytest.mark.parametrize("cluster_rows", [1024, 60])
def test_same_as_comparing_all_pairs(spark, monkeypatch, cluster_rows):
    monkeypatch.setattr(module, "CLUSTER_ROWS", cluster_rows)
    monkeypatch.setattr(module, "CELL_BLOCK", 2 * cluster_rows)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = [v for c in centres[:20] for v in around(rng, c, 0.25, 8)]  # many pairs near the limit
    vectors += around(rng, centres[20], 0.01, 150) + around(rng, centres[20], 0.3, 40)  # a large group and its surroundings
    vectors += [vectors[3]] * 40 + [(np.array(vectors[5]) * 1000).tolist()] + around(rng, np.zeros(16), 1, 200)
    rows = [(int(i), v, "clash") for i, v in zip(rng.permutation(len(vectors)), vectors)]
    rows += [(-1, None, ""), (900, [0.0] * 16, ""), (901, [float("nan")] * 16, ""), (902, [None] + [1.0] * 15, ""), (903, [float("inf")] * 16, ""), (904, [], "")]
    got = {tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), recall=1.0).collect()}
    want = all_pairs(rows, 0.9)
    assert len(got) == len(rows)
    found, true = (sum(n for _, n, _, _ in x) for x in (got, want))
    assert true >= found >= 0.99 * true
    assert len(got & want) >= 0.97 * len(want)


@pytest.mark.parametrize("rows", [[], [(7, [1.0, 2.0], "")], [(7, None, ""), (8, [3.0, 1.0], ""), (9, [3.0, 1.0], "")]])
def test_tiny_tables(spark, rows):
    assert {tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == all_pairs(rows, 0.9)

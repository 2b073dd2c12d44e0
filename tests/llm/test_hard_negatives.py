import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def naive(rows, anchors, positives=5, negatives=10):
    """Compare every anchor with every row."""
    ok = {i: (v, label) for i, v, label, _ in rows if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    ok = {i: (np.floor(256 * np.float32(v).astype(float)).astype(int), label) for i, (v, label) in ok.items()}
    out = set()
    for a in filter(anchors, ok):
        vector, label = ok[a]
        ranked = sorted((-int(v @ vector), i) for i, (v, _) in ok.items() if i != a)
        for p, best in [(-s, i) for s, i in ranked if ok[i][1] == label][:positives]:
            near = [(-s, i) for s, i in ranked if ok[i][1] != label and 30 * p <= -100 * s <= 90 * p]
            out |= {(a, best, rank, i, p, s) for rank, (s, i) in enumerate(near[:negatives], 1)}
    return out


def made_up(n, clusters, size=6, seed=1):
    """Vectors around a few centres, a third of them equal, with odd rows among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, size))
    rows = []
    for i in range(n):
        c = 0 if i % 3 == 0 else int(rng.integers(clusters))
        vector = centres[c] if i % 3 == 0 else centres[c] + rng.normal(size=size) * 0.2
        rows.append((i, [float(x) for x in vector], int(rng.integers(3)), 0))
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size]
    return rows + [(n + 5 * k, v, 1, 0) for k, v in enumerate(odd)] + [(n + 100, [0.5] * size, None, 0), (n + 105, [0.0] * size, 1, 0)]


@pytest.mark.parametrize("n,clusters,blocks", [(700, 5, (64, 16)), (40, 2, (16384, 1024)), (3, 1, (16384, 1024))])
def test_equals_comparing_everything(spark, monkeypatch, n, clusters, blocks):
    monkeypatch.setattr(hn, "LEAF_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", blocks[1])
    rows = made_up(n, clusters)
    random.Random(2).shuffle(rows)
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == naive(rows, lambda i: i % 5 == 0)


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def test_ranges_leave_out_subtrees():
    """Well-separated clusters: most leaves can't hold a high score, and none with one is left out."""
    x = np.array([r[1] for r in made_up(3000, 12, 4)[:3000]]) * 256 // 1
    tree = hn.HyperplaneTree(x[:1000])
    tree.set_ranges(tree.ranges_of(x).itertuples(index=False))
    scores, leaf = x[:50] @ x.T, tree.leaf_of(x)
    least = np.sort(scores, 1)[:, -20]
    rows, leaves = tree.visits(x[:50], least, np.full(50, np.inf))
    needed = {(i, leaf[j]) for i in range(50) for j in np.flatnonzero(scores[i] >= least[i])}
    assert needed <= set(zip(rows.tolist(), leaves.tolist())) and len(rows) < 0.5 * 50 * tree.leaves

import numpy as np
import pytest

from coursegrid.llm import hard_negatives
from coursegrid.llm.vector_tree import grown

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, cell int"


def plain_negatives(rows, anchor, positives=5, negatives=5, percent=80, scale=256):
    """The same search by comparing every anchor with every row."""
    kept = {}
    for i, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            kept[i] = label, [int(np.floor(float(np.float32(x)) * scale)) for x in vector]
    found = []
    for a, (label, own) in kept.items():
        if anchor(a):
            scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in kept.items() if i != a)
            for s, p, _ in [x for x in scores if x[2] == label][:positives]:
                fits = [(-t, i) for t, i, other in scores if other != label and percent * -s <= 100 * -t <= 100 * -s]
                found += [(a, p, rank, i, -s, t) for rank, (t, i) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("leaf_rows, cell_rows", [(2000, 50_000), (30, 25)])
def test_results_match_comparing_all_rows(spark, monkeypatch, leaf_rows, cell_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 6))
    rows = []
    for i in range(1500):
        vector = (centres[i % 12] + draw.normal(scale=0.2, size=6)).tolist()
        rows.append((i, vector, int(draw.integers(0, 3)), "x", 1))
    rows += [(i, rows[8][1], 1 + i % 2, None, None) for i in range(1500, 1900)]
    rows += [(2000, None, 1, "", 0), (2010, [0.1] * 6, None, "", 0), (2020, [None] * 6, 1, "", 0), (2030, [float("nan")] * 6, 1, "", 0), (2040, [float("inf")] * 6, 1, "", 0)]
    rows += [(2050, [], 1, "", 0), (2060, [0.0] * 6, 2, "", 0), (2070, [3.0] * 4, 2, "", 0), (2080, [-1.0] * 6, 7, "", 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives.hard_negatives(table, "vec_id % 10 = 0").collect()
    assert sorted(tuple(r) for r in got) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_tree_leaves_out_far_groups_only():
    draw = np.random.default_rng(2)
    vectors = np.concatenate([draw.normal(loc=30 * c, size=(300, 4)).round() for c in draw.normal(size=(9, 4))])
    tree = grown(vectors, 40)
    leaf = tree.leaf_of(vectors)
    assert len(np.unique(leaf)) == tree.leaves > 9
    for node in tree.nodes:
        node.near, node.far = (np.full((len(node.centres), len(node.children)), x) for x in (np.inf, -np.inf))
    for number, _, found, branch in tree.walk(vectors):
        for j in np.unique(branch):
            tree.nodes[number].near[:, j], tree.nodes[number].far[:, j] = found[branch == j].min(axis=0), found[branch == j].max(axis=0)
    tree.slack = 1e-6 * np.linalg.norm(vectors, axis=1).max()
    scores = vectors @ vectors.T
    highs = np.sort(scores, axis=1)[:, -1:]
    reached = {(q, at) for at, rows in tree.reached(vectors, highs - 5, highs) for q in rows.tolist()}
    for q in range(0, len(vectors), 50):
        for at in np.unique(leaf[(scores[q] >= highs[q] - 5)]).tolist():
            assert (q, at) in reached
    assert len(reached) < 0.5 * len(vectors) * tree.leaves


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "true").count() == 0

"""Hard negatives against scoring every pair, with odd rows; and how many scores
the tree's bounds spare."""

import numpy as np
from pyspark.sql import functions as F

from starflow.llm import hard_negatives
from starflow.llm.hard_negatives import lightest_first, mine, scan, spanning_tree

KIND = "vec_id long, label int, embedding array<double>, anchor_id string"


def plain(rows, every, positives=5, negatives=3):
    out = set()
    for a, label, x in rows:
        if a % every:
            continue
        scored = sorted((-float(np.dot(x, y)), v, other) for v, other, y in rows if v != a)
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out |= {(a, pid, i + 1, n, -p, -s) for i, (s, n, _) in enumerate(hard)}
    return out


def test_equals_scoring_every_pair(spark, monkeypatch):
    random = np.random.default_rng(2)
    centres = random.integers(-40, 40, (12, 6))
    data = [(i, int(random.integers(3)), (centres[i % 12] + random.integers(-3, 4, 6)).astype(float).tolist()) for i in range(500)]
    data += [(500 + i, i % 2, data[20][2]) for i in range(40)]  # copies, so ties
    odd = [(700, None, [1.0] * 6), (701, 1, None), (702, 1, [1.0, None] * 3), (703, 1, [float("inf")] * 6), (750, 1, [1.0] * 5), (None, 1, [1.0] * 6)]
    frame = spark.createDataFrame([(*r, "x") for r in data + data[:30] + odd], KIND)
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 8000)  # several blocks and trees
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    got = [tuple(r) for r in mine(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(data, 10)


def test_no_anchor_and_empty_table(spark):
    frame = spark.createDataFrame([(1, 1, [1.0, 2.0], "x"), (2, 2, [1.0, 2.0], "x")], KIND)
    assert mine(frame, F.col("vec_id") > 5).count() == 0
    assert mine(frame.where(F.lit(False)), F.lit(True)).count() == 0


def test_tree_spans_with_least_length():
    points = np.array([[0.0, 0], [10, 0], [1, 0], [10, 1], [2, 0]])
    parent, edge = spanning_tree(points)
    assert sorted(edge) == [0, 1, 1, 1, 8] and (parent < 0).sum() == 1
    order = lightest_first(parent)
    assert sorted(order) == list(range(5)) and all(parent[p] < 0 or order.index(parent[p]) < order.index(p) for p in order)


def test_bounds_spare_scores_among_alike_anchors():
    """Counts the rows scored for 50 anchors that lie close together."""
    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += len(self)
            return np.asarray(self) @ np.asarray(other)

    random = np.random.default_rng(4)
    rows = random.normal(size=(2000, 16))
    anchors = random.normal(size=16) + random.normal(size=(50, 16)) * 0.01
    parent, edge = spanning_tree(anchors)
    order = lightest_first(parent)
    place = np.empty(50, int)
    place[order] = range(50)
    found = scan(place, np.where(parent < 0, -1, place[parent]), edge, anchors, rows.view(Counted), lambda at: np.ones(2000, bool),
                 lambda at: [(-np.inf, np.inf)], 5)
    for at, _, which, _ in found:
        assert which.tolist() == np.argsort(-(rows @ anchors[at]), kind="stable")[:5].tolist()
    assert Counted.scored < 2000 + 49 * 200

"""Mines hard negatives: rows of another label whose score with an anchor is close
below that of one of its positives. Scores are inner products.

1. Anchors are dealt at random into groups of bounded size. Each group is joined
   by a minimum spanning tree, whose edges are short where anchors are alike.
2. Each group meets every block of rows once to find positives and once to find
   negatives. The first anchor scores all rows of a block. For the next ones, the
   score at the parent in the tree, plus or minus the edge's length times the
   row's norm, bounds each row's score. Only rows whose bounds overlap the window
   of scores that can still matter are scored themselves.
3. Lighter branches of the tree come first, so that the bounds of few anchors (the
   logarithm of their number) are held at a time.

The bounds are safe, so results are those of scoring everything. How many scores
they spare depends on the data: many among alike anchors, few among random ones.

Rows with a null id, label or vector, or a null or non-finite component, take no
part, nor do those whose length is not the most common one. Equal rows are one
row. An anchor never meets rows with its own id. Without anchors, or rows of
another label, the result is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.common import stored

ANCHORS = 4096  # anchors in a tree, on average
BLOCK_BYTES = 8 << 20  # vectors in a block, on average
PLACED = "group long, anchor_id long, tag long, label long, vector array<double>, place long, parent long, edge double"


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) + 0.0


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and distance to it of each point in a minimum spanning tree grown from
    point 0 (its own parent is -1)."""
    parent, distance = np.full(len(points), -1), np.full(len(points), np.inf)
    outside, new, squares = np.ones(len(points), bool), 0, (points * points).sum(1)
    distance[0] = 0
    for _ in range(len(points) - 1):
        outside[new] = False
        gap = np.sqrt(np.maximum(squares + squares[new] - 2 * (points @ points[new]), 0))
        nearer = outside & (gap < distance)
        parent[nearer], distance[nearer] = new, gap[nearer]
        new = int(np.where(outside, distance, np.inf).argmin())
    exact = parent >= 0  # the expanded square loses digits for near points
    distance[exact] = np.sqrt(((points[exact] - points[parent[exact]]) ** 2).sum(1))
    return parent, distance


def lightest_first(parent: np.ndarray) -> list[int]:
    """The tree's points, parents before children and heavy branches last."""
    children = [[] for _ in parent]
    for point, up in enumerate(parent):
        if up >= 0:
            children[up].append(point)
    down = [0]
    for point in down:
        down += children[point]
    weight = np.ones(len(parent), np.int64)
    for point in reversed(down[1:]):
        weight[parent[point]] += weight[point]
    order, todo = [], [0]
    while todo:
        point = todo.pop()
        order.append(point)
        todo += sorted(children[point], key=lambda c: (-weight[c], c))
    return order


def place_anchors(table: pa.Table) -> pa.Table:
    """Adds each anchor's ``place`` in the order of its group's tree, its parent's and the edge."""
    table = table.sort_by([("anchor_id", "ascending"), ("tag", "ascending")])
    parent, edge = spanning_tree(matrix(table["vector"]))
    order = lightest_first(parent)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    above = np.where(parent >= 0, place[parent], -1)
    for name, column in (("place", place), ("parent", above), ("edge", edge)):
        table = table.append_column(name, pa.array(column))
    return table.select(["group", "anchor_id", "tag", "label", "vector", "place", "parent", "edge"])


def overlapping(low: np.ndarray, high: np.ndarray, wanted: np.ndarray, floor: float, ceiling: float, k: int) -> np.ndarray:
    """Which wanted rows may be among the ``k`` highest scores from ``floor`` to
    ``ceiling``, given bounds of 100 times their scores."""
    surely = wanted & (low >= floor) & (high <= ceiling)
    if np.count_nonzero(surely) >= k:
        floor = max(floor, np.partition(low[surely], -k)[-k])
    return wanted & (high >= floor) & (low <= ceiling)


def scan(places: np.ndarray, parents: np.ndarray, edges: np.ndarray, anchors: np.ndarray, rows: np.ndarray, wanted, windows, k: int):
    """Yields ``anchor, window, row numbers, scores`` of the ``k`` best rows in each
    window of an anchor. ``rows`` are in the order that settles ties."""
    norm, last_use, bounds = np.sqrt((rows * rows).sum(1)) * 100, {}, {}
    for at in np.argsort(places):
        last_use[parents[at]] = places[at]
    for at in np.argsort(places):
        up = parents[at]
        if up < 0:
            low = high = 100 * (rows @ anchors[at])
            exact = np.ones(len(rows), bool)
        else:
            low, high = bounds.pop(up) if last_use[up] == places[at] else bounds[up]
            if edges[at]:  # a little more than the edge, for rounding
                slack = norm * (edges[at] + 1e-9 * np.sqrt(anchors[at] @ anchors[at]))
                low, high = low - slack, high + slack
            else:
                low, high = low.copy(), high.copy()
            exact = low == high
        own = wanted(at)
        needed = np.zeros(len(rows), bool)
        for floor, ceiling in windows(at):
            needed |= overlapping(low, high, own, floor, ceiling, k)
        needed &= ~exact
        many = np.count_nonzero(needed)
        if many > len(rows) / 4:
            low = high = 100 * (rows @ anchors[at])
        elif many:
            low[needed] = high[needed] = 100 * (rows[needed] @ anchors[at])
        for number, (floor, ceiling) in enumerate(windows(at)):
            found = np.flatnonzero(own & (low == high) & (low >= floor) & (low <= ceiling))
            score = low[found]
            if len(found) > k:
                best = score >= np.partition(score, -k)[-k]
                found, score = found[best], score[best]
            best = np.argsort(-score, kind="stable")[:k]
            yield at, number, found[best], score[best] / 100
        if places[at] in last_use:
            bounds[places[at]] = low, high


def search(same_label: bool, k: int, low: float, high: float):
    """Searches a block for an anchor group's positives or for its negatives; those
    score from ``low`` to ``high`` percent of a positive."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("tag", "ascending")])
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, tags, anchor_labels = (anchors[c].to_numpy() for c in ("anchor_id", "tag", "label"))
        positives = [sorted(set(p or [])) for p in anchors["positives"].to_pylist()]

        def windows(at):
            return [(-np.inf, np.inf)] if same_label else [(low * p, high * p) for p in positives[at]]

        def wanted(at):
            return ((labels == anchor_labels[at]) == same_label) & (ids != anchor_ids[at])

        out = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),) * 2]
        if len(anchors) and len(rows):
            found = scan(anchors["place"].to_numpy(), anchors["parent"].to_numpy(), anchors["edge"].to_numpy(),
                         matrix(anchors["vector"]), matrix(rows["vector"]), wanted, windows, k)
            for at, number, which, score in found:
                of = np.full(len(which), 0.0 if same_label else positives[at][number])
                out.append((np.full(len(which), anchor_ids[at]), np.full(len(which), tags[at]), ids[which], score, of))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["anchor_id", "tag", "vec_id", "score", "positive_score"])
    return run


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """The distinct rows that take part: ``vec_id``, ``label``, ``vector`` and a ``tag`` that tells rows with one id apart."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0)).distinct()
    return rows.withColumn("tag", F.xxhash64("label", "vector"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: float = 50, high: float = 95,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both
    scores: for each row where ``is_anchor`` (a condition on ``vec_id``) holds and each
    of its ``positives`` best rows of the same label, the ``negatives`` best rows of
    other labels that score from ``low`` to ``high`` percent of the positive. Ties go
    to the smaller id. Scores of whole numbers below 2**46 are exact."""
    rows = stored(usable(vectors, id_col, vector_col, label_col), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors"))
    size, count, asked = sizes.orderBy(F.desc("n"), "size").first() or (1, 0, 0)
    rows = rows.where(F.size("vector") == size)
    groups, blocks = asked // ANCHORS + 1, count * size * 8 // BLOCK_BYTES + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "tag"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    anchors = rows.where(is_anchor).select(deal(groups).alias("group"), F.col("vec_id").alias("anchor_id"), "tag", "label", "vector")
    anchors = stored(anchors.groupBy("group").applyInArrow(place_anchors, PLACED), "anchors")
    dealt = rows.select("vec_id", "tag", "label", "vector", deal(blocks).alias("block"), each(groups).alias("group")).groupBy("group", "block")

    def best(asking, same_label, k):
        asking = asking.select("*", each(blocks).alias("block")).groupBy("group", "block")
        found = asking.cogroup(dealt).applyInArrow(search(same_label, k, low, high),
                                                   "anchor_id long, tag long, vec_id long, score double, positive_score double")
        first = Window.partitionBy("anchor_id", "tag", "positive_score").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)

    near = stored(best(anchors.withColumn("positives", F.array().cast("array<double>")), True, positives)
                  .select("anchor_id", "tag", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy("anchor_id", "tag").agg(F.collect_set("positive_score").alias("positives"))
    hard = best(anchors.join(scores, ["anchor_id", "tag"], "left"), False, negatives)
    return near.join(hard, ["anchor_id", "tag", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Neighbour search against comparing all pairs, with odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from starflow.llm.neighbours import nearest


def test_recall_and_odd_vectors(spark):
    data = np.random.default_rng(3).normal(size=(600, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [1.0, None] * 4)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    want = {(q, int(v)) for q in range(0, 600, 20) for v in [x for x in np.argsort(-data @ data[q]) if x != q][:5]}
    assert len(got) == 150 and len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_repeated_query_rows_keep_their_neighbours(spark):
    data = np.random.default_rng(4).normal(size=(200, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    schema, asks = "vec_id long, embedding array<double>", F.col("vec_id") == 20
    once = nearest(spark.createDataFrame(rows, schema), asks).collect()
    again = nearest(spark.createDataFrame(rows + [rows[20]] * 9, schema), asks).collect()
    assert len(once) == 20 and sorted(once) == sorted(again)


def test_ties_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>, rank string"
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(30)], schema)
    got = nearest(same, F.col("vec_id") == 3, k=5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(i + 1, v, 5.0) for i, v in enumerate([0, 1, 2, 4, 5])]
    assert nearest(same.limit(0), F.col("vec_id") == 3).count() == 0

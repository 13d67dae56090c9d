"""The quality model on texts it has not learned from, and its linear-time sum."""

import random

import numpy as np
from pyspark.sql import functions as F

from starflow.llm.quality import SIZE, fold, margin, score_quality


def text(r, good):
    """Made-up text: plain prose, or shouting and symbols."""
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(r.randint(20, 200))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    r = random.Random(4)
    good = [r.random() < 0.8 for _ in range(600)]
    rows = [(i, text(r, g), "x") for i, g in enumerate(good)] + [(1000, None, None), (1001, "", None), (None, "word " * 30000, None), (0, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(1000, None), (None, 1)], "doc_id long, quality int")
    got = score_quality(docs, labels).select("row.*", "score", (fold(5, "row.doc_id") == 0).alias("held_out")).collect()
    assert len(got) == len(rows) and all(0 <= x.score <= 1 for x in got)
    held = [(x.score >= 0.3) == good[x.doc_id] for x in got if x.held_out and x.doc_id is not None and x.doc_id < 600 and x.text != "again"]
    assert len(held) > 50 and np.mean(held) > 0.95


def test_no_labels_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert score_quality(docs, none).first().score == 0.5
    assert score_quality(docs.where(F.lit(False)), none).count() == 0


def test_pair_sum():
    r = np.random.default_rng(1)
    model = (0.5, r.normal(size=SIZE), r.normal(size=(SIZE, 3)))
    index, value = np.array([5, 9, 70, 1000]), r.random(4)
    pairs = sum(model[2][index[i]] @ model[2][index[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert np.isclose(margin(model, index, value), 0.5 + model[1][index] @ value + pairs)

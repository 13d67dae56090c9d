"""Language identification on texts it has not learned from, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from starflow.llm.language import identify, ngrams, temperature

WORDS = {"en": "the of and to in that was he for it with as his on be at by had not are but from".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
         "es": "de la que el en y a los se del las un por con no una su para es al lo como".split()}


def test_held_out_texts_and_odd_rows(spark):
    r = random.Random(3)
    rows = [(i, " ".join(r.choices(WORDS[lang], k=r.randint(3, 60))), lang, 1) for i in range(600) for lang in [r.choice(list(WORDS))]]
    odd = [(1000, None, "en", 1), (1001, "", "en", 1), (1002, "12 - 34!", None, 1), (None, "the and of " * 30000, None, 1), (5, "der und die", None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    got = identify(docs, F.col("doc_id") % 3 != 1).select("row.*", "lang_pred", F.col("score").alias("sure")).toPandas()
    got = got.set_axis([*docs.columns, "lang_pred", "sure"], axis=1)
    assert len(got) == len(rows) + len(odd) and got.sure.between(0, 1).all()
    held = got[(got.doc_id % 3 == 1) & (got.doc_id < 600)]
    right = held.lang_pred == held.lang
    assert len(held) > 150 and right.mean() > 0.97
    assert abs(held.sure.mean() - right.mean()) < 0.1  # probabilities mean what they say
    assert got[got.doc_id >= 1000].lang_pred.eq("und").all() and got[got.doc_id.isna()].lang_pred.eq("en").all()
    assert "de" in set(got[got.text == "der und die"].lang_pred)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify(docs).first()["lang_pred"] == "und"
    assert identify(docs.where(F.lit(False))).count() == 0


def test_ngrams_ignore_case_digits_and_layout():
    for a, b in zip(ngrams("Ab  c9\nd"), ngrams("ab C d!")):
        assert np.array_equal(a, b)
    assert ngrams("ab")[1].sum() == 4 + 3 + 2  # " ab " has four characters


def test_temperature_finds_the_scale():
    random = np.random.default_rng(0)
    scores = random.normal(size=(20000, 3))
    p = np.exp(scores) / np.exp(scores).sum(1, keepdims=True)
    labels = (random.random(20000)[:, None] > p.cumsum(1)).sum(1)
    assert 4 < temperature(scores * 5, labels) < 6

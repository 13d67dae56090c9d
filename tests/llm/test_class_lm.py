"""The class-based language model against plain versions."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from starflow.llm.class_lm import exchange, score_texts


def test_base_score_and_counts(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Über", "ÜBER", "a b"]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 30)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\t New\nwords  HERE "), rows[5], (None, "w1 w2")]
    split = lambda t: [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
                       .replace("\t", " ").replace("\n", " ").split(" ") if w] + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if not held(i) for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for i, text in rows:
        tokens = split(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        expected[i, held(i), len(tokens), sum(w in counts for w in tokens), round(base, 6)] += 1
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)


def test_classes_tell_word_order(spark):
    """Made-up sentences alternate words of two kinds: in that order a text is likelier."""
    rnd = random.Random(4)
    kinds = [[f"a{i}" for i in range(20)], [f"b{i}" for i in range(20)]]
    text = lambda order: " ".join(rnd.choice(kinds[k]) for k in order)
    rows = [(i, text([0, 1] * 20)) for i in range(300)]
    alike = text([0, 1] * 20).split()
    rows += [(1000, " ".join(alike)), (1001, " ".join(alike[::2] + alike[1::2]))]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 10


def test_rare_words_are_clustered_by_their_neighbours(spark):
    """Made-up words of two kinds take turns. The rare ones all end alike and are outnumbered
    by 800 others, so only their own neighbours tell their kind."""
    rnd = random.Random(5)
    frequent = [[f"{k}{i}" for i in range(400)] for k in "ab"]
    rare = [[f"{k}{i}same" for i in range(30)] for k in "xy"]
    rows = [(i, " ".join(rnd.choice((rare if rnd.random() < 0.02 else frequent)[j % 2]) for j in range(100))) for i in range(400)]
    turns = [w for pair in zip(*rare) for w in pair]
    rows += [(1000, " ".join(turns)), (1001, " ".join(turns[::2] + turns[1::2]))]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 20


def test_without_training_documents_every_word_is_unknown(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(empty).collect() == []
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    got = score_texts(spark.createDataFrame([(held, "one two"), (held, None)], "doc_id long, text string")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 0, 0), (3, 0, 0)]
    assert all(math.isfinite(r.score) for r in got)


def likelihood(pairs, own, classes):
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    f = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return f(table) - f(table.sum(0)) - f(table.sum(1))


def test_exchange_leaves_no_better_single_move():
    rng = np.random.default_rng(1)
    pairs = rng.poisson(3, (25, 25)).astype(float)
    pairs[1:13, 13:] *= 6
    own = exchange(pairs, classes=4, sweeps=50)
    best = likelihood(pairs, own, 4)
    assert own[0] == 0 and (own[1:] > 0).all()
    for unit in range(1, 25):
        for c in range(1, 4):
            moved = own.copy()
            moved[unit] = c
            assert likelihood(pairs, moved, 4) <= best + 1e-3

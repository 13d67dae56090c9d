"""The similarity join against comparing all pairs."""

import random
import re
from collections import Counter

import pytest

from starflow.llm import near_duplicates as nd


def shingles(text, n=5):
    w = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def brute(rows):
    """(doc_id, first id of the group, links) of every row, by all pairs."""
    sets = [shingles(t) for _, t in rows]
    linked = [[j for j in range(len(rows)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(rows))]
    first = {g: min(rows[i][0] or 0 for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return Counter((rows[i][0], first[group[i]], len(linked[i])) for i in range(len(rows)))


def corpus(seed):
    r = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for base in range(12):
        text = r.choices(words, k=r.choice([3, 8, 60, 200]))
        for _ in range(r.choice([1, 2, 5, 25])):
            copy = list(text)
            for _ in range(r.randint(0, max(1, len(text) // 30))):
                copy[r.randrange(len(copy))] = r.choice(words)
            rows.append((len(rows) + 1, " ".join(copy)))
    return rows + [(900, rows[0][1].upper() + "!"), (901, rows[0][1]), (901, rows[0][1]), (902, None), (903, ""), (904, "?!"), (905, "x " * 20000)]


@pytest.mark.parametrize("block", [512, 3])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = corpus(block)
    got = nd.near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, copies int").repartition(3)).collect()
    assert Counter((r.doc_id, r.group_id, r.n_links) for r in got) == brute(rows)


def test_empty_table_and_no_id(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(docs).count() == 0
    got = nd.near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f")], docs.schema)).collect()
    assert sorted((r.doc_id or 0, r.group_id, r.n_links) for r in got) == [(0, 0, 1), (7, 0, 1)]


def test_bands_reach_the_recall():
    bands, rows = nd.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9999 and bands * rows <= nd.MOST_HASHES

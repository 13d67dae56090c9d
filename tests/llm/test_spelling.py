"""Spelling variants against comparing all words with a plain edit test."""

import random
from collections import Counter

import pytest

from starflow.llm import spelling
from starflow.llm.spelling import group_variants, runs


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, length=5, least=3):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= length and n >= least}
    form, near = {}, {}
    for w in counts:
        near[w] = sorted((-counts[v], v) for v in counts if one_edit(w, v))
        form[w] = near[w][0][1] if near[w] and -near[w][0][0] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("block", [2048, 7])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    """A small block makes keys with many words take several tiles."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    r = random.Random(block)
    base = ["".join(r.choices("abcé", k=r.randint(4, 12))) for _ in range(60)] + ["aaaaa", "aaaaaa", "abcde" * 30, "\U0001F600bcdefg"]
    words = []
    for w in base:
        words += [w] * r.choice([3, 8, 40])
        for _ in range(8):
            i = r.randrange(len(w))
            words += [r.choice([w[:i] + w[i + 1:], w[:i] + r.choice("abcé") + w[i:], w[:i] + r.choice("abcz") + w[i + 1:]])] * r.randint(1, 9)
    got = [tuple(x) for x in group_variants(spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(words)


def test_forms_lead_to_the_last_root(spark):
    chain = ["abcdefgh", "abcdefgx", "abcdefyx", "abcdezyx", "abcdwzyx", "abcvwzyx"]
    rows = [(w,) for i, w in enumerate(chain) for _ in range(3 * 2 ** i)]
    got = {r.word: (r.form, r.root) for r in group_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {w: (after, chain[-1]) for w, after in zip(chain, [*chain[1:], None])}


def test_runs_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "The cafÉs' 2nd Łódź\nTHE"), (2, None), (3, "")], "doc_id long, text string")
    assert Counter(r.word for r in runs(docs).collect()) == Counter(["the", "cafÉs", "nd", "ód", "the"])
    assert group_variants(runs(docs.where("doc_id = 2"))).count() == 0

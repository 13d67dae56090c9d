"""Benchmark items in documents against trying every window."""

import random
import re
from collections import Counter

from starflow.llm.decontaminate import find_items


def grams(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute(docs, items):
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    out = {}
    for doc, text in docs:
        for item, passage in items:
            w, p = split(text), grams(split(passage))
            n = len(split(passage))
            for s in range(max(1, len(w) - n + 1)) if p else ():
                g = grams(w[s:s + n])
                score = sum((g & p).values()) / max(1, sum((g | p).values()))
                if score >= 0.8:
                    out[doc, item] = max(out.get((doc, item), 0), round(score, 9))
    return out


def test_matches_every_window(spark):
    r = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    prose = lambda n: r.choices(vocabulary, k=n)
    items = [(i, " ".join(prose(r.randint(16, 60)))) for i in range(20)] + [(50, None), (51, "too short"), (52, "a b a b a b a b a b a b")]
    docs = []
    for i in range(80):
        passage = items[i % 20][1].split()
        for _ in range(i // 20):  # up to three changed words
            passage[r.randrange(len(passage))] = "other"
        docs.append((i, " ".join(prose(r.randint(0, 80)) + (passage if i % 4 else passage[:len(passage) // 2]) + prose(r.randint(0, 40)))))
    docs += [(200, items[3][1].upper().replace(" ", ", ")), (201, None), (202, ""), (203, "a b " * 5000), (None, items[4][1]), (5, docs[5][1])]
    got = find_items(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len({(x.doc_id, x.item_id) for x in got}) == len(got)
    assert {(x.doc_id, x.item_id): round(x.similarity, 9) for x in got} == brute(docs, items)


def test_items_that_share_an_id(spark):
    question = [f"q{i}" for i in range(40)]
    ending = lambda k: " ".join(question[:40 - k] + [f"e{k}x{i}" for i in range(k)])  # similar prints, each its own item
    for item_id in (7, None):
        items = [(item_id, ending(k)) for k in range(12)]
        docs = [(k, text) for k, (_, text) in enumerate(items)]
        got = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
        assert {(r.doc_id, r.item_id, r.start, r.similarity) for r in got.collect()} == {(k, item_id, 0, 1.0) for k in range(12)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert find_items(docs, items).count() == 1
    assert find_items(docs.limit(0), items).count() == 0 and find_items(docs, items.limit(0)).count() == 0

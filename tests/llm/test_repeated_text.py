"""Removal of repeated byte strings against a brute-force version."""

import random

import pytest

from starflow.llm import repeated_text
from starflow.llm.repeated_text import remove_repeats

WIDTH = 100


def brute(rows, width=WIDTH):
    """Kept bytes by row, looking at every string of every document."""
    texts = {(i or 0, t or "") for i, t in rows}
    seen, out = set(), {}
    for doc, text in sorted(texts):
        data = text.encode()
        gone = [False] * len(data)
        for s in range(len(data) - width + 1):
            part = data[s:s + width]
            if part in seen:
                gone[s:s + width] = [True] * width
            seen.add(part)
        out[doc, text] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone),
                          sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)))
    return out


def corpus(seed):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    common, line = prose(60), prose(14)
    rows = [(i, prose(r.randint(0, 80)) + (common[r.randint(0, 60):] if i % 3 == 0 else "") + line + prose(20)) for i in range(40)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]  # exact copies
    rows += [(200, "ab " * 400), (201, "ab " * 90), (202, ""), (203, None), (204, "x" * 99), (205, "x" * 99), (206, "x" * 100), (207, "x" * 101)]
    return rows + [rows[3], rows[3]] + [(None, prose(50)), (None, rows[2][1])]


@pytest.mark.parametrize("crowded", [4096, 2])
def test_matches_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    rows = corpus(crowded)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeats(docs, WIDTH).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append(want[doc_id or 0, text or ""])
    assert {k: sorted((bytes(r.kept), r.n_removed, r.n_spans) for r in got if r.row.doc_id == k) for k in texts} == \
        {k: sorted(v) for k, v in texts.items()}


@pytest.mark.parametrize("text", ["a " + "the " * 60, "-" * 150, "".join(f"{i} " for i in range(60)) + "a line of some length, again and again; " * 5 + "end"])
def test_periodic_text_of_one_document(spark, text):
    got = remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string"), WIDTH).first()
    assert got.n_removed > 0
    assert (bytes(got.kept), got.n_removed, got.n_spans) == brute([(1, text)])[1, text]


def test_empty_table_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, anchor string, marks int")
    assert remove_repeats(empty).count() == 0
    one = spark.createDataFrame([(1, "word " * 10, "a", 2)], empty.schema)
    assert [(r.row.doc_id, bytes(r.kept)) for r in remove_repeats(one).collect()] == [(1, b"word " * 10)]

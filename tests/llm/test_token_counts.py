"""Token counts against scoring every word from its beginning."""

import os
import random
from functools import cache

from starflow.llm.token_counts import BYTE_SCORE, MARK, count_sorted, count_tokens, read_vocabulary


def brute(word, scores):
    @cache
    def best(end):
        if not end:
            return 0.0, 0
        size = len(word[end - 1].encode())
        found = [(best(end - 1)[0] + size * BYTE_SCORE, -best(end - 1)[1] - size)]
        found += [(best(b)[0] + scores[word[b:end]], -best(b)[1] - 1) for b in range(end) if word[b:end] in scores]
        score, tokens = max(found)
        return score, -tokens
    return best(len(word))[1]


def test_shared_prefixes_change_nothing():
    r = random.Random(3)
    scores = {"".join(r.choices("abc", k=r.randint(1, 4))): -r.randint(1, 6) for _ in range(30)}
    words = sorted({"".join(r.choices("abcé", k=r.randint(0, 12))) for _ in range(400)})
    assert count_sorted(words, scores) == [brute(w, scores) for w in words]


def test_whole_texts(spark):
    rows = [(1, "The cats  sat\non the mat", 0), (2, None, 0), (2, "", 0), (3, "word " * 30000, 0), (None, "中文 ok", 0), (1, "The", 0)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")).collect()
    scores = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = [(i, sum(brute(MARK + w, scores) for w in set((t or "").split()) for _ in range((t or "").split().count(w)))
             if i != 3 else 30000 * brute(MARK + "word", scores), len((t or "").split())) for i, t, _ in rows]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Counts the tokens of each document under a unigram tokenizer.

A text is cut at white space into pre-tokens, each with a leading word mark. A
pre-token's tokens are the segmentation with the highest sum of log
probabilities. The distinct pre-tokens of a batch form a trie: visited in sorted
order, neighbours share the forward scores of their common prefix, so each trie
node is scored once, and the count at a pre-token's last node is remembered.

Ties go to fewer tokens. A character that no token covers counts as one token
for each of its UTF-8 bytes. Null and empty texts have no tokens. Every row is
counted by itself, so repeated rows repeat; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # begins every pre-token
REMEMBERED = 1_000_000  # pre-tokens whose counts a task keeps
BYTE_SCORE = -25.0  # log probability of a byte that stands for itself


def read_vocabulary(path: str) -> dict[str, float]:
    """Log probabilities of the tokens of a SentencePiece model.

    A model that only ranks its tokens gives them Zipf's: one over the rank."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    ranked = [s for s in scores.values() if s > -1e6]
    if all(s == int(s) for s in ranked):
        total = math.log(sum(1 / (2 - s) for s in ranked))
        return {p: -math.log(2 - s) - total for p, s in scores.items() if s > -1e6}
    return scores


def count_sorted(words: list[str], scores: dict[str, float]) -> list[int]:
    """Token counts of sorted distinct words; common prefixes are scored once."""
    longest = max(map(len, scores), default=1)
    best, count, out, before = [0.0], [0], [], ""
    for word in words:
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, tokens = best[end - 1] + size * BYTE_SCORE, count[end - 1] + size
            for begin in range(max(0, end - longest), end):
                score = scores.get(word[begin:end])
                if score is not None:
                    score += best[begin]
                    if score > top or score == top and count[begin] + 1 < tokens:
                        top, tokens = score, count[begin] + 1
            best.append(top)
            count.append(tokens)
        out.append(count[-1])
        before = word
    return out


def count_batches(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known = read_vocabulary(path), {}
        for b in batches:
            texts = [Counter(t.split()) if t else {} for t in b["text"].to_pylist()]
            if len(known) > REMEMBERED:
                known = {}
            new = sorted(set().union(*texts) - known.keys())
            known.update(zip(new, count_sorted([MARK + w for w in new], scores)))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array([sum(known[w] * n for w, n in t.items()) for t in texts], pa.int64()),
                 pa.array([sum(t.values()) for t in texts], pa.int64())], ["doc_id", "n_tokens", "n_pretokens"])
    return run


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_pretokens`` of every row of ``docs``.

    ``vocabulary_path`` must be readable on every executor; by default it is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count_batches(path), "doc_id long, n_tokens long, n_pretokens long")

"""Identifies the language of texts by sparse multinomial logistic regression.

A text is its character n-grams: lower-case letters, with every run of other
characters as one space. N-grams are hashed to slots and weighted by TF-IDF; the
document frequencies are counted over all documents that may be learned from.
Weights are trained with follow-the-regularised-leader steps under elastic-net
penalties, which leave most of them zero, on a bounded sample of documents (at
most ``sample``, spread evenly over the languages, by hash of the id). A
temperature, fitted on a fifth of the sample that the weights have not seen, turns
the scores into probabilities.

Null texts and texts without a letter are ``und`` with score 0, as is every text
when no document has a language. Repeated rows repeat; of rows that share an id,
each is judged by its own text. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.common import whole_row

SLOTS = 1 << 16  # hashed n-grams
LONGEST = 3  # characters in the longest n-gram
UNKNOWN = "und"


class Letters:
    """Which code points are letters, worked out when first needed."""

    table = None

    @classmethod
    def of(cls, codes: np.ndarray) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        return cls.table[codes]


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of a text's n-grams and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = Letters.of(codes)
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0)
    after_letter = np.concatenate([[False], letter[:-1]])
    kept = np.where(letter, codes, 32)[letter | after_letter]
    codes = np.concatenate([[32], kept, [32]] if letter[-1] else [[32], kept]).astype(np.uint64)
    rolled, counts = np.zeros(len(codes), np.uint64), np.zeros(SLOTS, np.int64)
    for n in range(1, LONGEST + 1):
        rolled = (rolled[:len(codes) - n + 1] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        counts += np.bincount((mixed >> np.uint64(48)).astype(np.int64), minlength=SLOTS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of length 1."""
    value = (1 + np.log(counts)) * rarity
    return value / np.sqrt(value @ value)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4, rate: float = 1.0,
          lasso: float = 0.02, ridge: float = 0.01) -> np.ndarray:
    """Weights per slot and class by follow-the-regularised-leader."""
    random = np.random.default_rng(11)
    gradient, squares = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))

    def leader(z, n):
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / ((1 + np.sqrt(n)) / rate + ridge)

    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            index, value = rows[i]
            z, n = gradient[index], squares[index]
            w = leader(z, n)
            error = softmax(value @ w)
            error[labels[i]] -= 1
            g = value[:, None] * error
            grown = n + g * g
            gradient[index] = z + g - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[index] = grown
    return leader(gradient, squares)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels likeliest, between 1/100 and 100."""
    def loss(log_t):
        p = softmax(scores / np.exp(log_t))
        return -np.log(np.maximum(p[np.arange(len(labels)), labels], 1e-300)).mean()

    if not len(labels):
        return 1.0
    grid = np.linspace(-np.log(100), np.log(100), 185)
    return float(np.exp(grid[np.argmin([loss(t) for t in grid])]))


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each slot occurs; slot -1 counts the texts."""
    seen, texts = np.zeros(SLOTS, np.int64), 0
    for b in batches:
        for text in b["text"]:
            seen[ngrams(text.as_py())[0]] += 1
            texts += 1
    slots = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), pa.array(np.append(seen[slots], texts))], ["slot", "texts"])


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = [ngrams(t.as_py()) for t in b["text"]]
        yield pa.RecordBatch.from_arrays(
            [b["lang"], b["order"], pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())),
             pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32()))], ["lang", "order", "slots", "counts"])


def fit(known: DataFrame, sample: int):
    """Languages, slot rarities and calibrated weights learned from ``known``
    (``doc_id``, ``text`` and ``lang``, none null); None when it is empty."""
    sizes = dict(known.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return None
    totals = known.select("text").mapInArrow(document_frequencies, "slot long, texts long").groupBy("slot").agg(F.sum("texts")).toArrow()
    slot, seen = (totals.column(i).to_numpy() for i in (0, 1))
    rarity = np.full(SLOTS, float(seen[slot < 0].sum()))
    rarity = np.log((1 + rarity) / (1 + np.bincount(slot[slot >= 0], seen[slot >= 0], SLOTS))) + 1

    # A range of hashes that holds about twice a language's share of the sample, so
    # that few texts leave their tasks however many there are.
    each = max(1, sample // len(languages))
    reach = {lang: int(min(1, (2 * each + 20) / n) * 2 ** 62) for lang, n in sizes.items()}
    limit = F.create_map(*[F.lit(x) for pair in reach.items() for x in pair])[F.col("lang")]
    order = F.shiftrightunsigned(F.xxhash64("doc_id"), 2)
    first = Window.partitionBy("lang").orderBy("order", "text")
    chosen = (known.withColumn("order", order).where(F.col("order") <= limit).withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= each).select("lang", "order", "text"))
    rows = chosen.mapInArrow(counted, "lang string, order long, slots array<int>, counts array<int>").toArrow()
    rows = rows.sort_by([("order", "ascending"), ("lang", "ascending")])
    labels = np.searchsorted(np.array(languages, object), rows["lang"].to_numpy())
    pairs = [(s.values.to_numpy().astype(np.int64), c.values.to_numpy()) for s, c in zip(rows["slots"], rows["counts"])]
    usable = np.array([len(s) > 0 for s, _ in pairs], bool)
    pairs = [(s, weighted(c, rarity[s])) for s, c in pairs if len(s)]
    labels, test = labels[usable], np.arange(usable.sum()) % 5 == 4
    weights = train([p for p, t in zip(pairs, test) if not t], labels[~test], len(languages))
    scores = np.array([v @ weights[s] for (s, v), t in zip(pairs, test) if t]).reshape(-1, len(languages))
    return languages, rarity, (weights / temperature(scores, labels[test])).astype(np.float32)


def judge(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for b in batches:
            found = []
            for text in b["text"]:
                slots, counts = ngrams(text.as_py() or "") if model else ((), ())
                if not len(slots):
                    found.append((UNKNOWN, 0.0))
                    continue
                languages, rarity, weights = model
                p = softmax(weighted(counts, rarity[slots]) @ weights[slots])
                found.append((languages[int(p.argmax())], float(p.max())))
            language, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(language, pa.string()), pa.array(score, pa.float64())],
                                             ["row", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, learn_from: Column | None = None, sample: int = 4000) -> DataFrame:
    """All rows and columns of ``docs`` as ``row``, with ``lang_pred`` and ``score``.

    The model learns from the texts with a ``lang`` for which the condition
    ``learn_from`` holds (all, by default)."""
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    shared = docs.sparkSession.sparkContext.broadcast(fit(known.select("doc_id", "text", "lang"), sample))
    kind = docs.schema.simpleString()
    return docs.select(whole_row(docs), "text").mapInArrow(judge(shared), f"row {kind}, lang_pred string, score double")

"""Scores document quality with a factorisation machine.

A document is a sparse vector: its hashed lower-case words, each weighted by its
share of the text, and levels of structure statistics (length, line and word
lengths, shares of letters, digits, symbols, capitals and repeated words). The
machine adds a weight per feature and, for every pair of features, the product
of their low-rank vectors. The pair sum takes linear time: half the difference
between the square of the sum and the sum of the squares.

It is trained on a bounded sample of the labelled documents (``sample`` of them,
by hash of the id; an id that repeats gives one text) and scores every row. Empty and null texts have structure
features only. Repeated rows repeat. Rows without a label, or with a null one,
are scored but not learned from; without any usable label all scores are the
base rate of 0.5. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.common import whole_row

WORDS = 1 << 16  # hashed words
LEVELS = 12  # levels of each structure statistic
STATISTICS = 9
SIZE = WORDS + STATISTICS * (LEVELS + 1)
RANK = 8


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """A fixed share of the documents: CRC-32 of the id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(1)) % parts


class WordSlots(dict):
    """Feature number of a lower-case word, for up to LIMIT remembered words."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = zlib.crc32(word) % WORDS
        return value


def structure(data: bytes, words: Counter, n: int) -> list[float]:
    """Statistics between 0 and 1 of a whole text."""
    size = max(len(data), 1)
    kinds = np.bincount(KIND[np.frombuffer(data, np.uint8)], minlength=5) / size
    return [min(np.log1p(n) / 12, 1), min(np.log1p(data.count(b"\n")) / 10, 1), min(size / max(n, 1) / 30, 1), kinds[1] * 2, kinds[2],
            min(kinds[3] * 4, 1), min(kinds[4] * 3, 1), len(words) / max(n, 1), max(words.values(), default=0) / max(n, 1)]


#: 0 letters and bytes above ASCII, 1 capitals, 2 digits, 3 symbols, 4 white space
KIND = np.array([4 if c in b" \t\n\r\v\f" else 2 if c in b"0123456789" else 1 if 65 <= c < 91 else
                 0 if 97 <= c < 123 or c > 127 or c in b".,;:'\"-?()" else 3 for c in range(256)])


def features(text: bytes, slots: WordSlots) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers and their values; the values' squares sum to about 2."""
    words = Counter(text.lower().split())
    total = sum(words.values())
    stats = structure(text, words, total)
    index, place = np.unique(np.fromiter(map(slots.__getitem__, words), np.int64, len(words)), return_inverse=True)
    value = np.sqrt(np.bincount(place, np.fromiter(words.values(), np.float64, len(words)), len(index)) / max(total, 1))
    level = [WORDS + k * (LEVELS + 1) + int(round(max(s, 0) * LEVELS)) for k, s in enumerate(stats)]
    return np.append(index, level), np.append(value, np.full(len(level), 1 / 3))


def margin(model: tuple[float, np.ndarray, np.ndarray], index: np.ndarray, value: np.ndarray) -> float:
    bias, weight, vectors = model
    v = vectors[index] * value[:, None]
    total = v.sum(0)
    return bias + weight[index] @ value + 0.5 * (total @ total - (v * v).sum())


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, rate: float = 0.1,
          decay: float = 1e-5) -> tuple[float, np.ndarray, np.ndarray]:
    """Stochastic gradient descent with per-feature step sizes (AdaGrad)."""
    random = np.random.default_rng(7)
    weight, vectors = np.zeros(SIZE), random.normal(0, 0.05, (SIZE, RANK))
    seen_w, seen_v = np.full(SIZE, 1e-2), np.full((SIZE, RANK), 1e-2)
    share = min(max(labels.mean(), 0.01), 0.99)
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            index, value = rows[i]
            x = value[:, None]
            v = vectors[index]
            total = (v * x).sum(0)
            m = bias + weight[index] @ value + 0.5 * (total @ total - ((v * x) ** 2).sum())
            slope = 1 / (1 + np.exp(-np.clip(m, -30, 30))) - labels[i]
            g_w = slope * value + decay * weight[index]
            g_v = slope * x * (total - v * x) + decay * v
            seen_w[index] += g_w ** 2
            seen_v[index] += g_v ** 2
            weight[index] -= rate * g_w / np.sqrt(seen_w[index])
            vectors[index] = v - rate * g_v / np.sqrt(seen_v[index])
            bias -= 0.01 * slope
    return bias, weight, vectors


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots = WordSlots()
    for b in batches:
        rows = [features(t.as_buffer().to_pybytes(), slots) for t in b["text"]]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                                          pa.array([r[1] for r in rows], pa.list_(pa.float64())), b["label"]], ["index", "value", "label"])


def score_with(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, model = WordSlots(), shared.value
        for b in batches:
            m = [margin(model, *features(t.as_buffer().to_pybytes(), slots)) if model else 0.0 for t in b["text"]]
            score = 1 / (1 + np.exp(-np.clip(np.array(m, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(score, pa.float64())], [*b.schema.names[:-1], "score"])
    return run


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = 6000):
    """A model for the label ``quality``, learned from documents outside fold 0."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = known.where(fold(folds) != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = (texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")).select("text", "label").mapInArrow(extract, "index array<long>, value array<double>, label double").toArrow())
    if not rows.num_rows:
        return None
    pairs = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(rows["index"], rows["value"])]
    order = np.argsort([float(i.sum()) + float(v.sum()) for i, v in pairs], kind="stable")  # not by arrival
    return train([pairs[i] for i in order], rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = 6000) -> DataFrame:
    """All rows and columns of ``docs`` as ``row``, with ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, folds, sample))
    rows = docs.select(whole_row(docs), F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema.simpleString()
    return rows.mapInArrow(score_with(shared), f"row {kind}, score double")

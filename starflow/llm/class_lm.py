"""Scores texts with a class-based bigram language model.

The probability of a word is that of its class after the class of the word
before, times that of the word within its class.

1. All words of the training documents are counted.
2. Exchange clustering makes the classes. Its units are the most frequent words,
   and the others by their endings: each unit in turn moves to the class that
   raises the likelihood of all training text most.
3. Every other word then moves on its own, to the class under which all its
   occurrences in training text are likeliest. So each known word is clustered by
   its neighbours, however large the vocabulary; only an unknown word keeps the
   class of its ending.
4. Transitions are counted between the words' final classes and smoothed by a
   constant. Within a class, a known word has its share of the class's tokens; an
   unknown word gets the share of words seen once (Good and Turing's estimate).

A text ends with an end token, and its first word follows one. Null texts count
as empty. Rows equal in id and text are scored once and returned as often as they
occur. An empty table gives an empty result; without training documents every
word is unknown.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.common import identified, stored

OWN_UNITS, ENDINGS = 767, 256  # units that make the classes: the end token, frequent words, endings of other words
UNITS = 1 + OWN_UNITS + ENDINGS
REMEMBERED = 50_000  # frequent words that every task holds; a join supplies the others
CLASSES = 64
SWEEPS = 8
SMOOTHING = 0.1
END = b"\n"  # no word contains white space


def held_out(folds: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def tokens(text: pa.Scalar) -> list[bytes]:
    """Words of a text in lower case (A-Z only), then the end token."""
    return [*text.as_buffer().to_pybytes().lower().split(), END]


def numbered(texts: Iterable[pa.Scalar]) -> tuple[np.ndarray, list[bytes]]:
    """The tokens of several texts, one text after the other, as positions in the
    list of their words, which starts with the end token."""
    ids = defaultdict()
    ids.default_factory = ids.__len__
    found = [np.zeros(ids[END], np.int32)]  # empty: the end token is number 0
    found += [np.fromiter(map(ids.__getitem__, tokens(t)), np.int32) for t in texts]
    return np.concatenate(found), list(ids)


def before(values: np.ndarray) -> np.ndarray:
    """For each token the value of the one before; an end token has 0."""
    return np.append(0, values)[:-1]


def units_of(frequent: list[bytes]) -> Callable[[list[bytes]], np.ndarray]:
    """Gives the units of words, when ``frequent`` ones are units of their own."""
    own = {w: i + 1 for i, w in enumerate(frequent)} | {END: 0}
    return lambda words: np.array([own[w] if w in own else 1 + OWN_UNITS + zlib.crc32(w[-3:]) % ENDINGS for w in words])


def pieces(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Bytes cut into one binary value up to each of ``ends``."""
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint8).tobytes())])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        counts = Counter()
        for text in b["text"]:
            counts.update(tokens(text))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def pair_counts(pairs: np.ndarray, weights: np.ndarray | None = None) -> pa.RecordBatch:
    table = np.bincount(pairs, weights)
    pair = np.flatnonzero(table)
    return pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int32)), pa.array(table[pair].astype(np.int64))], ["pair", "n"])


def count_neighbours(shared):
    """How often each unit follows each other, per batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = units_of(shared.value)
        for b in batches:
            token, words = numbered(b["text"])
            u = units(words)[token]
            yield pair_counts(before(u) * UNITS + u)
    return run


def pair_table(counts: DataFrame, size: int) -> np.ndarray:
    found, table = counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow(), np.zeros(size * size)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of units from their neighbour counts; the end token keeps class 0.

    Starts from frequency (unit modulo classes) and stops when no unit moves."""
    units = len(pairs)
    own = np.append(0, 1 + np.arange(units - 1) % (classes - 1))
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    f = lambda x: x * np.log(np.maximum(x, 1))
    after, before = pairs @ member, pairs.T @ member  # per unit: classes that follow, classes that precede
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-pairs.sum(1), kind="stable"):
            if not u or not (after[u].any() or before[u].any()):
                continue
            old, loop = own[u], pairs[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= loop
            left[old] -= loop
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= loop
            rows, columns = table.sum(1) + left, table.sum(0) + right  # what the unit adds to these in any class
            gain = (f(table + right) - f(table)).sum(1) + (f(table.T + left) - f(table.T)).sum(1)
            cell = np.diag(table)
            gain += f(cell + right + left + loop) - f(cell + right) - f(cell + left) + f(cell)
            gain -= f(rows + right.sum() + loop) - f(rows) + f(columns + left.sum() + loop) - f(columns)
            gain[0] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += loop
            if new != old:
                moved += 1
                own[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return own


def surroundings(shared):
    """For each word without a unit of its own, the classes before and after each of
    its occurrences in a batch, a byte each. No such word has more than one in
    OWN_UNITS of all tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, classes = shared.value
        units = units_of(frequent)
        for b in batches:
            token, words = numbered(b["text"])
            unit = units(words)
            c = classes[unit][token]
            around = np.stack([before(c), np.append(c[1:], 0)[:len(c)]], 1)
            at = np.flatnonzero(unit[token] > OWN_UNITS)
            at = at[np.argsort(token[at], kind="stable")]
            word, n = np.unique(token[at], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in word], pa.binary()), pieces(around[at], 2 * np.cumsum(n))], ["word", "around"])
    return run


def likeliest_classes(around: list[bytes], table: np.ndarray) -> np.ndarray:
    """For each word, given the classes around its occurrences (:func:`surroundings`),
    the class under which these are likeliest. ``table`` counts class transitions."""
    n = np.array([len(x) // 2 for x in around], np.int64)
    pairs, word = np.frombuffer(b"".join(around), np.uint8).reshape(-1, 2), np.repeat(np.arange(len(n)), n)
    classes = len(table)
    left, right = (np.bincount(word * classes + pairs[:, side], minlength=len(n) * classes).reshape(-1, classes) for side in (0, 1))
    smooth = table + SMOOTHING
    follows = np.log(smooth / smooth.sum(1, keepdims=True))
    # The word's share of its class falls with the size of the class.
    gain = left @ follows + right @ follows.T - n[:, None] * np.log(smooth.sum(0))
    gain[:, 0] = -np.inf  # the end token is alone in its class
    return gain.argmax(1)


def classify(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            around = [b"".join(x) for x in b["around"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["word"], pa.array([len(x) // 2 for x in around], pa.int64()),
                                              pa.array(likeliest_classes(around, shared.value).astype(np.int32))], ["word", "n", "class"])
    return run


ROWS = pa.schema([("doc_id", pa.int64()), ("doc", pa.int64()), ("tag", pa.int64()), ("word", pa.binary()), ("position", pa.int32()), ("class", pa.int32()),
                  ("classes", pa.binary()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])


def look_up(shared):
    """Per document the classes of its tokens and what remembered words add to its
    sums, and a row for each other token, whose word a join looks up. The document's
    own row has a word with a space, which no other has, and alone has ``classes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        units = units_of(m["frequent"])
        for b in batches:
            token, words = numbered(b["text"])
            at = np.array([m["words"].get(w, -1) for w in words])
            kind = np.where(at < 0, m["unit_classes"][units(words)], m["class"][at])[token]
            ends = np.flatnonzero(token == 0) + 1
            doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            sums = [np.bincount(doc, np.where(at < 0, 0, m[c][at])[token], len(ends)) for c in ("known", "base", "score")]
            own = {"doc_id": b["doc_id"], "doc": b["doc"], "tag": b["tag"], "classes": pieces(kind, ends), "n_known": sums[0].astype(np.int64),
                   "base": sums[1], "score": sums[2], "word": [b"%d %d" % x for x in zip(b["doc"].to_pylist(), b["tag"].to_pylist())]}
            other = np.flatnonzero(at[token] < 0)
            row = pa.array(doc[other])
            others = {"doc": b["doc"].take(row), "tag": b["tag"].take(row), "word": pa.array(words, pa.binary()).take(pa.array(token[other])),
                      "position": (other - np.append(0, ends)[doc[other]]).astype(np.int32), "class": kind[other].astype(np.int32)}
            for columns, n in ((own, len(ends)), (others, len(other))):
                yield pa.RecordBatch.from_arrays([pa.nulls(n, f.type) if f.name not in columns else columns[f.name] if isinstance(columns[f.name], pa.Array)
                                                  else pa.array(columns[f.name], f.type) for f in ROWS], schema=ROWS)
    return run


def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the classes of looked-up words in their places among the document's."""
    for b in batches:
        ends = np.cumsum(pc.binary_length(b["classes"]).to_numpy())
        classes = np.frombuffer(b"".join(b["classes"].to_pylist()), np.uint8).copy()
        position, kind = b["others"].flatten().flatten()
        start = np.repeat(np.append(0, ends)[:-1], pc.list_value_length(b["others"]).to_numpy())
        classes[start + position.to_numpy()] = kind.to_numpy()
        yield b.drop_columns("others").set_column(b.schema.get_field_index("classes"), "classes", pieces(classes, ends))


def transitions(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Class transitions of a batch of documents, and the row that each lies in."""
    c = np.frombuffer(b"".join(b["classes"].to_pylist()), np.uint8).astype(np.int64)
    return before(c) * CLASSES + c, np.repeat(np.arange(b.num_rows), pc.binary_length(b["classes"]).to_numpy())


def count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        pairs, row = transitions(b)
        yield pair_counts(pairs, b["rows"].to_numpy()[row])


def add_transitions(shared):
    """Add the log10 probabilities of a document's class transitions to its score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pairs, row = transitions(b)
            score = b["score"].to_numpy() + np.bincount(row, shared.value[pairs], b.num_rows)
            tokens_of = pc.binary_length(b["classes"]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["rows"], tokens_of, b["n_known"], b["base"], pa.array(score)],
                                             ["doc_id", "rows", "n_tokens", "n_known", "base_score", "score"])
    return run


def train(training: DataFrame, top: list[tuple[bytes, int]], ends: int, floor: float) -> tuple[dict, DataFrame]:
    """The model but for its transitions, and the table of all words without a unit of
    their own: ``word``, ``n`` and ``class``. ``top`` are the words with one."""
    context, frequent = training.sparkSession.sparkContext, [w for w, _ in top]
    pairs = pair_table(training.mapInArrow(count_neighbours(context.broadcast(frequent)), "pair int, n long"), UNITS)
    classes = exchange(pairs)
    member = np.eye(CLASSES)[classes]
    around = training.mapInArrow(surroundings(context.broadcast((frequent, classes))), "word binary, around binary")
    words = stored(around.groupBy("word").agg(F.collect_list("around").alias("around")).mapInArrow(
        classify(context.broadcast(member.T @ pairs @ member)), "word binary, n long, class int"), "word-classes")
    own = [(END, ends, 0), *((w, n, int(classes[i + 1])) for i, (w, n) in enumerate(top))]
    size, once = np.zeros(CLASSES), np.zeros(CLASSES)
    sums = words.groupBy("class").agg(F.sum("n"), F.count_if(F.col("n") == 1)).collect()
    for c, n, single in [*sums, *((c, n, n == 1) for _, n, c in own)]:
        size[c] += n
        once[c] += single
    unknown = (once + 0.5) / (size + 1)
    unknown[0] = 0.0 if ends else 1.0
    low = 1e-9
    in_class = np.log10(np.maximum(1 - unknown, low)) - np.log10(np.maximum(size, 1))
    held = own + [(bytes(r.word), r.n, r["class"]) for r in words.orderBy(F.desc("n"), "word").limit(REMEMBERED - len(own)).collect()]
    n, kind = np.array([x[1] for x in held], float), np.array([x[2] for x in held])
    unknown = np.log10(np.maximum(unknown, low))
    return {"frequent": frequent, "unit_classes": classes, "words": {w: i for i, (w, _, _) in enumerate(held)}, "class": kind,
            "known": (n > 0).astype(float), "base": np.log10((n + 0.1) / floor), "in_class": in_class, "unknown": unknown,
            "score": np.where(n > 0, np.log10(np.maximum(n, 1)) + in_class[kind], unknown[kind])}, words


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), learning from those
    outside fold 0: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that the training documents have), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word frequencies) and ``score`` (under the class
    model)."""
    texts, context = identified(docs), docs.sparkSession.sparkContext
    training = texts.where(~held_out(folds)).select("text")
    counts = stored(training.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    is_end = F.col("word") == F.lit(END)
    total, distinct, ends = counts.agg(*[F.coalesce(x, F.lit(0)) for x in (F.sum("n"), F.count("*"), F.sum(F.when(is_end, F.col("n"))))]).first()
    top = [(bytes(r.word), r.n) for r in counts.where(~is_end).orderBy(F.desc("n"), "word").limit(OWN_UNITS).collect()]
    floor = total + 0.1 * (distinct + 1)
    model, words = train(training, top, ends, floor)
    of_class = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("class") + 1)
    n, own = F.coalesce("n", F.lit(0)), F.col("classes").isNotNull()
    schema = ("doc_id long, doc long, tag long, word binary, position int, class int, classes binary, n_known long, base double, score double")
    found = (texts.mapInArrow(look_up(context.broadcast(model)), schema)
             .join(words.withColumnRenamed("class", "learned"), "word", "left").withColumn("class", F.coalesce("learned", "class")).select(
        "doc", "tag", "doc_id", "classes", own.cast("int").alias("rows"), F.when(own, F.col("n_known")).otherwise((n > 0).cast("long")).alias("n_known"),
        F.when(own, F.col("base")).otherwise(F.log10((n + 0.1) / F.lit(floor))).alias("base"),
        F.when(own, F.col("score")).when(n > 0, F.log10(n) + of_class(model["in_class"])).otherwise(of_class(model["unknown"])).alias("score"),
        F.when(~own, F.struct("position", F.col("class").cast("byte").alias("class"))).alias("other")))
    sums = ("rows", "n_known", "base", "score")
    documents = stored(found.groupBy("doc", "tag").agg(F.max("doc_id").alias("doc_id"), F.max("classes").alias("classes"), *[F.sum(c).alias(c) for c in sums],
                                                       F.collect_list("other").alias("others")).drop("doc", "tag")
                       .mapInArrow(complete, "doc_id long, classes binary, rows long, n_known long, base double, score double"), "document-classes")
    table = pair_table(documents.where(~held_out(folds)).mapInArrow(count_transitions, "pair int, n long"), CLASSES) + SMOOTHING
    rows = F.col("rows")
    scored = documents.withColumns({c: F.col(c) / rows for c in sums[2:]}).mapInArrow(
        add_transitions(context.broadcast(np.log10(table / table.sum(1, keepdims=True)).ravel())),
        "doc_id long, rows long, n_tokens long, n_known long, base_score double, score double")
    return (scored.withColumn("again", F.explode(F.sequence(F.lit(1).cast("long"), rows)))
            .select("doc_id", held_out(folds).alias("held_out"), "n_tokens", (F.col("n_known") / rows).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))

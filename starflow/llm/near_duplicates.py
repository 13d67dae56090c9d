"""Near-duplicate documents: a similarity join on word n-grams.

Two documents are linked when the Jaccard similarity of their sets of n-word
shingles (lower-case words) reaches a threshold.

1. Documents with one shingle set are one class; from here on a class counts as
   one document with a weight.
2. Each class gets a MinHash signature, cut into bands. Bands and rows per band
   follow from the recall wanted at the threshold. Classes that agree on a whole
   band meet in a shuffle on the band's hash, where each is tied to the smallest
   class, never to all others. What hangs together is a candidate family.
3. Families are verified on the full shingle sets. A family is dealt into blocks
   of bounded size, and each pair of blocks is one group of a shuffle; it returns
   counts per class, not pairs.

A document of fewer than ``n`` words is one shingle. A null text or one without
words has no shingle, no link and a group of its own. Rows equal in id and text
count as copies. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.common import WordHashes, identified, mix, stored, whole_row, without

WORD = re.compile(r"\w+")
BLOCK = 512  # classes of a family compared at once, on each side
COLUMNS = 4096  # shingles held as a dense matrix at once
MOST_HASHES = 128


def choose_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Bands and rows per band: the most selective ones that find a pair at the
    threshold with probability ``recall`` or more within MOST_HASHES hashes."""
    found = [(math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)), rows) for rows in range(1, 17)]
    return max((x for x in found if x[0] * x[1] <= MOST_HASHES), key=lambda x: x[1])


def shingles(text: str, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the n-word shingles of a text."""
    words = hashes.of(WORD.findall(text.lower()))
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - n + 1 + k]
    return np.unique(mix(out))


def sign(n: int, bands: int, rows: int):
    """Identity, class (hash of the shingle set) and band hashes of each document."""
    random = np.random.default_rng(11)
    odd = random.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flip = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    weights = random.integers(0, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(grams: np.ndarray) -> np.ndarray:
        low, small = np.full(bands * rows, 0xFFFFFFFF, np.uint32), (grams >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(small), 1024):
            low = np.minimum(low, ((small[at:at + 1024, None] ^ flip) * odd).min(0))
        return mix((low.reshape(bands, rows) * weights).sum(1, dtype=np.uint64)).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, kind = WordHashes(), pa.list_(pa.int64())
        for b in batches:
            sets, signs, known = [], [], {}
            for text in b["text"].to_pylist():
                grams = shingles(text, n, hashes)
                own = int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True) if len(grams) else None
                if own is not None and own not in known:
                    known[own] = signature(grams)
                sets.append(own)
                signs.append(known.get(own))
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["doc"], b["tag"], pa.array(sets, pa.int64()), pa.array(signs, kind)],
                                             ["doc_id", "doc", "tag", "set", "bands"])
    return run


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the same for all that hangs together) of all nodes
    of the edges ``a``-``b``. Each round every node joins its smallest neighbour
    and the edges shrink to those between the joined nodes."""
    edges, labels = stored(edges.where("a <> b").distinct(), "edges"), None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("parent")), "parents")
        if labels is None:
            labels = parent.toDF("node", "root")
        else:
            labels = labels.join(parent, labels.root == parent.a, "left").select("node", F.coalesce("parent", "root").alias("root"))
        edges = stored(edges.join(parent, "a").select("b", F.col("parent").alias("x"))
                       .join(parent.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("parent").alias("b"))
                       .where("a <> b").distinct(), "edges")
    return stored(labels, "families")


def shingle_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            grams = pa.array([shingles(t, n, hashes).tobytes() for t in b["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], grams], [*b.schema.names[:-1], "grams"])
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of common elements of all pairs of the sets of one group."""
    owner, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.append(0, np.diff(column) != 0)) if len(column) else column
    out = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, (at, at + COLUMNS))
        part = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - at)), np.float32)
        part[owner[lo:hi], column[lo:hi] - at] = 1
        out += part @ part.T
    return out


def link(threshold: float):
    """Links within one pair of blocks: their weight per class, and the smallest
    class that each is linked to, directly or through others."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        g = group.drop_duplicates("set").sort_values("set", ignore_index=True)
        sets = [np.frombuffer(x, np.uint64) for x in g["grams"]]
        size = np.array([len(s) for s in sets], np.float32)
        common = overlaps(sets)
        linked = common >= np.float32(threshold) * (size[:, None] + size - common) - 1e-3
        np.fill_diagonal(linked, False)
        if g["i"][0] != g["j"][0]:
            block = g["block"].to_numpy()
            linked &= block[:, None] != block
        low = np.arange(len(g))
        while True:
            new = np.minimum(low, np.where(linked, low, len(g)).min(1))
            if (new == low).all():
                break
            low = new
        return pd.DataFrame({"set": g["set"], "low": g["set"].to_numpy()[low], "links": linked @ g["copies"].to_numpy()})
    return run


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its identity
    (``doc_id``, ``doc``, ``tag``), that of the first document of its group
    (``group_id``, ``group_tag``), ``n_links`` (documents linked to it, copies
    included) and ``n_copies`` (documents with its shingle set, itself included)."""
    texts = identified(docs)
    signed = stored(texts.mapInArrow(sign(n, *choose_bands(threshold, recall)),
                                     "doc_id long, doc long, tag long, set long, bands array<long>"), "signatures")
    classes = stored(signed.where("set is not null").groupBy("set").agg(
        F.min(F.struct("doc", "tag")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "classes")
    banded = classes.select("set", F.posexplode("bands").alias("band", "hash"))
    met = stored(banded.groupBy("band", "hash").agg(F.min("set").alias("low"), F.count("*").alias("size")).where("size > 1"), "bands")
    families = components(banded.join(met, ["band", "hash"]).select(F.col("set").alias("a"), F.col("low").alias("b")))
    blocks = stored(families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "blocks")
    members = (families.join(blocks, "root").withColumnRenamed("node", "set").join(classes.drop("bands"), "set")
               .select("root", "set", "copies", "blocks", F.pmod(F.xxhash64("set"), "blocks").cast("int").alias("block"), "first.*"))
    sets = (texts.join(members, ["doc", "tag"]).select("root", "set", "copies", "blocks", "block", "text")
            .mapInArrow(shingle_sets(n), "root long, set long, copies long, blocks int, block int, grams binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    links = stored(
        sets.select("*", other).select("root", "set", "copies", "block", "grams", F.least("block", "other").alias("i"),
                                       F.greatest("block", "other").alias("j"))
        .groupBy("root", "i", "j").applyInPandas(link(threshold), "set long, low long, links long"), "links")
    groups = components(links.select(F.col("set").alias("a"), F.col("low").alias("b")))
    grouped = classes.drop("bands").join(groups.withColumnRenamed("node", "set"), "set", "left").join(
        links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
    grouped = stored(grouped.select("set", "first", "copies", F.coalesce("root", "set").alias("root"),
                                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked-classes")
    heads = stored(grouped.groupBy("root").agg(F.min("first").alias("head")), "groups")
    known = stored(grouped.join(heads, "root").select("set", "n_links", "copies", "head"), "group-of-class")
    return signed.drop("bands").join(known, "set", "left").select(
        "doc_id", "doc", "tag", F.coalesce("head.doc", "doc").alias("group_id"), F.coalesce("head.tag", "tag").alias("group_tag"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("copies", F.lit(1)).alias("n_copies"))


def keep_one_of_each(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group, once."""
    found = stored(near_duplicates(docs, n, threshold).select("doc", "tag", "group_id", "group_tag"), "near-duplicates")
    first = (F.col("doc") == F.col("group_id")) & (F.col("tag") == F.col("group_tag"))
    repeated = stored(found.where(first).groupBy("doc", "tag").count().where("count > 1"), "repeated-rows")
    kept = without(docs, found.where(~first).unionByName(repeated.select("doc", "tag"), allowMissingColumns=True))
    if repeated.isEmpty():
        return kept
    again = identified(docs, whole_row(docs)).join(repeated, ["doc", "tag"]).dropDuplicates(["doc", "tag"]).select("row.*")
    return kept.union(again)

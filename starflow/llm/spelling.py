"""Groups spelling variants: words that differ by one inserted, deleted or
replaced character.

1. Words are counted, and rare or short ones left out.
2. Two such words agree outside a small region around the edit. So a word is
   filed under its length (and the next greater one) and the rest of it, once for
   each of ``REGIONS`` regions left out. Near words meet under exactly one key.
3. Words with one key are compared densely: as rows of padded code-point
   matrices, where the common prefix plus the common suffix must reach the longer
   length minus one. A key with many words is cut into blocks, and pairs of blocks
   go to different tasks; each sends back one row per word, not its pairs.
4. A word's form is its most frequent near word, if that is at least twice as
   frequent; following forms leads to its root. Counts at least double with each
   step, so a handful of doubling joins reach every root.

Null words are ignored and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.common import remove_stored, stored

REGIONS = 4
BLOCK = 2048  # words of one key that are compared with each other at once
TASK = 100_000  # filed words compared in one call, on average
NEAR = "word string, n_near long, near_n long, near string"


def runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of each run of Latin letters (up to U+00FF), with A-Z lower-cased."""
    capitals = "".join(map(chr, range(65, 91)))
    text = F.translate(F.col("text"), capitals, capitals.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("([a-zÀ-ÿ]+)"), F.lit(1))).alias("word"))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words long and frequent enough."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def filed(counted: DataFrame) -> DataFrame:
    """Each word under its keys: ``slot`` (greater length of a pair and region) and
    ``key`` (hash of what lies outside the region)."""
    length, places = F.char_length("word"), []
    for extra in (0, 1):
        for r in range(REGIONS):
            longer = length + extra
            begin, end = (F.floor(longer * x / REGIONS).cast("int") for x in (r, r + 1))
            rest = F.xxhash64(F.substring("word", F.lit(1), begin), F.substring("word", end - extra + 1, length))
            places.append(F.struct((longer * REGIONS + r).alias("slot"), rest.alias("key")))
    return counted.select("word", "n", F.inline(F.array(*places)))


def tiles(entries: DataFrame) -> DataFrame:
    """Filed words that meet others, each with its ``tile``, the pair of blocks in
    which it is compared, its own ``block``, and whether the two blocks differ
    (``across``)."""
    sizes = entries.groupBy("slot", "key").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    blocks = F.floor((F.col("size") - 1) / BLOCK).cast("int") + 1
    met = entries.join(sizes, ["slot", "key"]).select("*", blocks.alias("blocks"))
    met = met.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pair = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    return met.select("*", other).select(
        "word", "n", "slot", "key", "block", pair.alias("tile"), (F.col("block") != F.col("other")).alias("across"))


def compare(words: np.ndarray, rank: np.ndarray, group: np.ndarray, block: np.ndarray, across: np.ndarray,
            slot: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows of one slot, the number of near words in the same ``group``
    and the lowest ``rank`` among them. Where ``across`` holds, only pairs of
    different blocks count."""
    longer, region = divmod(slot, REGIONS)
    begin, end = longer * region // REGIONS, longer * (region + 1) // REGIONS
    forward = np.ascontiguousarray(words.astype(f"U{longer}")).view(np.uint32).reshape(len(words), longer)
    length = (forward != 0).sum(1)
    place = np.arange(longer)[None, :] - (longer - length)[:, None]
    backward = np.where(place >= 0, np.take_along_axis(forward, np.maximum(place, 0), 1), 0)[:, ::-1]
    near, best = np.zeros(len(words), np.int64), np.full(len(words), np.iinfo(np.int64).max)
    left, step = np.arange(len(words)), 0
    while True:
        step += 1
        left = left[left + step < len(words)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return near, best
        a = left[(np.maximum(length[left], length[left + step]) == longer) & (~across[left] | (block[left] != block[left + step]))]
        b = a + step
        prefix = (forward[a] != forward[b]).argmax(1)
        close = (prefix >= begin) & (prefix < end)
        a, b, prefix = a[close], b[close], prefix[close]
        suffix = (backward[a] != backward[b]).argmax(1)
        close = prefix + suffix >= longer - 1
        for x, y in ((a[close], b[close]), (b[close], a[close])):
            near[x] += 1  # a row occurs once in x
            best[x] = np.minimum(best[x], rank[y])


def near_words(table: pa.Table) -> pa.Table:
    """The near words that each word of some tiles meets: how many and the most frequent."""
    word, n = table["word"].to_numpy().astype(object), table["n"].to_numpy()
    slot, key, tile, block, across = (table[c].to_numpy() for c in ("slot", "key", "tile", "block", "across"))
    order = np.lexsort((tile, key, slot))
    word, n, slot, key, tile, block, across = (x[order] for x in (word, n, slot, key, tile, block, across))
    by_count = np.array(sorted(range(len(word)), key=lambda i: (-n[i], word[i])), np.int64)
    rank = np.empty(len(word), np.int64)
    rank[by_count] = np.arange(len(word))
    group = np.cumsum((np.diff(slot, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0) | (np.diff(tile, prepend=0) != 0))
    near, best = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
    starts = np.flatnonzero(np.diff(slot, prepend=-1))
    for begin, end in zip(starts, np.append(starts[1:], len(slot))):
        own = slice(begin, end)
        near[own], best[own] = compare(word[own], rank[own], group[own], block[own], across[own], int(slot[begin]))
    met = np.flatnonzero(near)
    other = by_count[best[met]]
    return pa.table([pa.array(word[met], pa.string()), pa.array(near[met]), pa.array(n[other]), pa.array(word[other], pa.string())],
                    ["word", "n_near", "near_n", "near"])


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each ``word`` with a ``form``: each pass doubles how far roots lie ahead."""
    found = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while found.where("moved").limit(1).count():
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = found.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved"))
        before, found = found, stored(moved, "roots")
        remove_stored(before)
    return found.select("word", "root")


def group_variants(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """One row per distinct ``word`` of ``words`` (a row per occurrence) that is long
    and frequent enough: ``form`` (null if none), ``root`` (the word itself if it has
    no form), ``n``, ``n_near`` and ``form_n``. Ties go to the smaller word."""
    counted = stored(count_words(words, least_length, least_count), "words")
    tasks = counted.count() * 2 * REGIONS // TASK + 1
    found = (tiles(filed(counted)).withColumn("task", F.pmod(F.xxhash64("slot", "key", "tile"), F.lit(tasks)))
             .groupBy("task").applyInArrow(near_words, NEAR))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    joined = counted.join(near, "word", "left")
    is_form = -F.col("best.n") >= 2 * F.col("n")
    rows = stored(joined.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(is_form, -F.col("best.n")).alias("form_n")), "near-words")
    remove_stored(counted)
    roots = follow(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Finds benchmark items inside documents, with DataFrame functions only.

A window of a document, as many words long as a benchmark item, matches the item
when the weighted Jaccard similarity of their five-word shingles (weighted by
how often each occurs) reaches a threshold.

1. A matching window shares shingles with its item, so windows are laid only
   where a document has a shingle of an item, aligned with it.
2. Windows and items get 64-bit SimHash fingerprints, cut into one block more
   than the radius. Fingerprints within the radius agree on a whole block, so a
   join on blocks finds all of them.
3. Each candidate is verified on its exact shingles.

Items and documents of fewer than five words have no shingle and match nothing;
so do null texts. Rows of ``docs`` equal in id and text are reported once.
Benchmark rows that share an ``item_id``, or have none, are each searched for and
reported as one item, by the best match. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.common import identified, stored

N = 5  # words in a shingle
RADIUS = 21  # bits: four standard deviations above the mean distance at similarity 0.8


def words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles(tokens: Column) -> Column:
    """Hashes of the N-word shingles of an array of words, in order."""
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (N - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(tokens, i + k) for k in range(1, N)]))


def simhash(grams: Column) -> Column:
    """Bit k is set when it is set in more than half of the shingle hashes."""
    votes = lambda k: F.aggregate(grams, F.lit(0), lambda n, g: n + F.getbit(g, k).cast("int"))
    bit = lambda k: F.when(votes(k) * 2 > F.size(grams), F.expr("1L")).otherwise(F.expr("0L"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.expr("0L"), lambda done, k: F.shiftleft(done, 1).bitwiseOR(bit(k)))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint in RADIUS + 1 blocks of nearly equal width."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])])


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles."""
    times = lambda grams, x: F.size(F.filter(grams, lambda y: y == x))
    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def find_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``doc`` and ``tag`` (see ``identified``), ``item_id``, ``start`` (first word
    of the window) and ``similarity`` of the best window per document and item."""
    items = benchmark.select("item_id", words("text").alias("tokens")).select(
        "item_id", F.size("tokens").alias("length"), shingles(F.col("tokens")).alias("grams")).where(F.size("grams") > 0)
    items = items.select("*", simhash(F.col("grams")).alias("print"), F.xxhash64("grams").alias("wording"))
    items = stored(items.dropDuplicates(["item_id", "length", "wording"]), "benchmark-items")
    places = stored(items.select("length", F.posexplode("grams").alias("offset", "gram")).distinct(), "benchmark-shingles")
    texts = identified(docs)
    tokens = texts.select("doc_id", "doc", "tag", words("text").alias("tokens"))
    found = (tokens.select("doc", "tag", F.size("tokens").alias("n"), F.posexplode(shingles(F.col("tokens"))).alias("at", "gram"))
             .join(places, "gram")
             .select("doc", "tag", "length", F.greatest(F.least(F.col("at") - F.col("offset"), F.col("n") - F.col("length")), F.lit(0)).alias("start"))
             .groupBy("doc", "tag").agg(F.collect_set(F.struct("length", "start")).alias("windows")))
    found = stored(found, "windows")
    window = (texts.join(found, ["doc", "tag"]).select("doc_id", "doc", "tag", words("text").alias("tokens"), "windows")
              .select("doc_id", "doc", "tag", "tokens", F.inline("windows"))
              .select("doc_id", "doc", "tag", "length", "start", shingles(F.slice("tokens", F.col("start") + 1, "length")).alias("part")))
    window = window.withColumn("part_print", simhash(F.col("part")))
    near = (window.select("*", F.posexplode(blocks(F.col("part_print"))).alias("block", "bits"))
            .join(items.select("*", F.posexplode(blocks(F.col("print"))).alias("block", "bits")), ["length", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("part_print"))) <= RADIUS)
            .dropDuplicates(["doc", "tag", "item_id", "length", "wording", "start"]))
    return (near.withColumn("similarity", similarity(F.col("part"), F.col("grams"))).where(F.col("similarity") >= threshold)
            .groupBy("doc_id", "doc", "tag", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .select("doc_id", "doc", "tag", "item_id", (-F.col("best.back")).alias("start"), F.col("best.similarity").alias("similarity")))

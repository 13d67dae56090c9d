"""Removes text that already occurred earlier in the corpus, to the byte.

A byte goes when it lies in a string of ``width`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same document.

The work is a suffix sort, cut to the suffixes that can matter:

1. Every ``width``-byte string has an anchor, the smallest hash of the short
   strings inside it, at the first place that has it. Equal strings have equal
   anchors, so a string whose anchor has no second place in the corpus is unique
   itself and is never sorted. In periodic text each period is a place.
2. The remaining suffixes are dealt into buckets by anchor and sorted one block
   of buckets at a time. Ties beyond the first bytes are settled by the ranks of
   a difference-cover sample: for any two positions there is a small shift that
   moves both onto sampled positions, whose ranks are computed once per block.
   So no comparison reads more than a few values and memory is bounded by the
   block. An anchor that very many places share is dealt out once more, by the
   whole string.
   Later copies of whole documents are found by their hash and left out here.
3. The first of each set of equal suffixes stays; all others are removed.

Null texts count as empty. Rows equal in id and text are one document and get
the same result; rows that share an id but not a text are ordered by a hash of
the text. Rows without an id come as id 0. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.common import identified, mix, remove_stored, stored, whole_row

GRAM = 20  # bytes hashed for an anchor
PERIOD, COVER = 7, (0, 1, 3)  # every difference modulo 7 is one of two cover elements
CROWDED = 4096  # places of an anchor beyond which its strings are dealt out one by one
BLOCK_BYTES = 1_500_000  # text sorted at once
LONGEST = 2048  # suffixes in one row
SLICE = 1_000_000  # bytes hashed at once

SHIFT = np.array([[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                   for b in range(PERIOD)] for a in range(PERIOD)])


def words_at(buf: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The 8 bytes that start at each position, as one number."""
    return np.ndarray((max(len(buf) - 7, 0),), dtype, np.ascontiguousarray(buf), 0, (1,)).astype(np.uint64)


def gram_hashes(buf: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes at each position."""
    w = words_at(buf)
    n = len(buf) - GRAM + 1
    return mix(w[:n] * np.uint64(0x9E3779B97F4A7C15) ^ mix(w[8:8 + n] + np.uint64(0x632BE59BD9B4E019)) ^
               w[GRAM - 8:GRAM - 8 + n] * np.uint64(0xD6E8FEB86659FD93))


def anchor_runs(buf: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int):
    """Runs of neighbouring strings with one anchor at one place: (document index,
    start in ``buf``, number of strings, anchor)."""
    out = []
    fits = np.flatnonzero(ends - begins >= width)
    at = 0
    while at < len(fits):
        stop = max(at + 1, int(np.searchsorted(ends[fits], begins[fits[at]] + SLICE)))
        own = fits[at:stop]
        lo, hi = begins[own[0]], ends[own[-1]]
        grams, span, size = gram_hashes(buf[lo:hi]), width - GRAM + 1, 1
        low = grams
        while 2 * size <= span:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        n = hi - lo - width + 1
        low = np.minimum(low[:n], low[span - size:span - size + n])
        first, past = begins[own] - lo, ends[own] - lo - width + 1
        moved = (low[1:] != low[:-1]) | (grams[:n - 1] == low[:-1])  # another anchor, or its place is left behind
        cuts = np.unique(np.concatenate([np.flatnonzero(moved) + 1, first, past]))
        doc = np.searchsorted(first, cuts, "right") - 1
        length = np.diff(np.append(cuts, n))
        good = (cuts < past[doc]) & (length > 0)
        out.append((own[doc[good]], cuts[good] + lo, length[good], low[cuts[good]]))
        at = stop
    if not out:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*out))


def flat_text(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def find_anchors(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            buf, off = flat_text(b["text"])
            doc, start, count, anchor = anchor_runs(buf, off[:-1], off[1:], width)
            yield pa.RecordBatch.from_arrays(
                [b["doc"].take(pa.array(doc)), b["tag"].take(pa.array(doc)), pa.array((start - off[doc]).astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64))], ["doc", "tag", "start", "n", "anchor"])
    return run


def emit_suffixes(width: int):
    """Rows of neighbouring suffixes with the text they need; equal rows of a
    batch become their first one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            first: dict[tuple[int, bytes], tuple[int, int, int]] = {}
            for doc, tag, text, marks in zip(b["doc"].to_pylist(), b["tag"].to_pylist(), b["text"], b["marks"]):
                data = text.as_buffer().to_pybytes()
                m = marks.values.flatten()
                for start, n, anchor, crowded in zip(*(x.to_pylist() for x in m)):
                    for s in range(start, start + n, 1 if crowded else LONGEST):
                        part = data[s:s + width - 1 + (1 if crowded else min(LONGEST, start + n - s))]
                        key = (hash_of(part) if crowded else anchor, part)
                        here = (doc, tag, s)
                        if first.setdefault(key, here) > here:
                            first[key] = here
            if first:
                places = list(zip(*first.values()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in first], pa.int64()), pa.array([k[1] for k in first], pa.binary()),
                     pa.array(places[0], pa.int64()), pa.array(places[1], pa.int64()), pa.array(places[2], pa.int32())],
                    ["bucket", "part", "doc", "tag", "start"])
    return run


def hash_of(part: bytes) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(part) - (1 << 63)


def ranks(key: np.ndarray) -> np.ndarray:
    """Numbers that are equal where the keys are equal, in the keys' order."""
    order = np.argsort(key)
    values = key[order]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(np.append(False, values[1:] != values[:-1])[:len(order)])
    return out


def cover_ranks(buf: np.ndarray, length: int) -> np.ndarray:
    """At every sampled position, the rank of the ``length`` bytes from there
    (a multiple of PERIOD, so that the bytes after a sampled string begin at
    another one)."""
    n = len(buf)
    big = words_at(np.concatenate([buf, np.zeros(length + 8, np.uint8)]), ">u8")
    sample = np.flatnonzero(np.tile(np.isin(np.arange(PERIOD), COVER), n // PERIOD + 1)[:n])
    rank = np.zeros(n + length + 8, np.int64)
    rank[sample] = ranks(big[sample] >> np.uint64(8)) + 1
    have, most = PERIOD, len(sample) + 2
    while have < length:
        key = rank[sample] * most
        if 3 * have <= length and most ** 3 < 1 << 63:
            key = (key + rank[sample + have]) * most + rank[sample + 2 * have]
            have *= 3
        else:
            step = min(have, length - have)
            key += rank[sample + step]
            have += step
        rank[sample] = ranks(key) + 1
    return rank


def firsts(buf: np.ndarray, off: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """Which suffixes of the parts of ``buf`` (cut at ``off``) with ``width``
    bytes or more are, by ``order``, the first with these bytes."""
    count = np.diff(off) - width + 1
    at = np.arange(count.sum()) + np.repeat(off[:-1] - np.cumsum(count) + count, count)
    words = words_at(buf)
    ends = mix(mix(words[at] + np.uint64(1)) ^ words[at + width - 16]) + words[at + width - 8]  # first 8 and last 16 bytes
    by = np.argsort(ends)
    same = ends[by][1:] == ends[by][:-1]
    tie = np.zeros(len(at), bool)
    tie[by[1:][same]] = tie[by[:-1][same]] = True
    first, tied = ~tie, np.flatnonzero(tie)
    if not len(tied):
        return first
    part = np.repeat(np.arange(len(count)), count)
    needed = np.bincount(part[tied], minlength=len(count)) > 0
    moved = np.cumsum(np.where(needed, 0, np.diff(off)))  # bytes of parts without ties go
    at, group, order = at[tied] - moved[part[tied]], ranks(ends[tied]), order[tied]
    rank = cover_ranks(buf[np.repeat(needed, np.diff(off))], (width - PERIOD + 1) // PERIOD * PERIOD)
    residue, later = at % PERIOD, np.zeros(len(tied), bool)
    for a in range(PERIOD):
        for b in range(a, PERIOD):
            own = np.flatnonzero((residue == a) | (residue == b))
            if not len(own):
                continue
            key = group[own] * np.int64(len(rank) + 1) + rank[at[own] + SHIFT[a, b]]
            by = np.argsort(key)
            begin = np.flatnonzero(np.append(True, key[by][1:] != key[by][:-1]))
            when = order[own[by]]
            lowest = np.repeat(np.minimum.reduceat(when, begin), np.diff(np.append(begin, len(by))))
            later[own[by[when > lowest]]] = True
    first[tied[~later]] = True
    return first


def sort_block(rows: pa.Table, width: int) -> pa.RecordBatch:
    """First occurrences among the suffixes of whole buckets, as runs."""
    buf, off = flat_text(rows["part"].combine_chunks())
    buf, off = buf[off[0]:off[-1]], off - off[0]
    doc, tag, start = (rows[c].to_numpy() for c in ("doc", "tag", "start"))
    count = np.diff(off) - width + 1
    row = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    place = start[row].astype(np.int64) + within
    by, number = np.lexsort((tag, doc)), np.empty(len(doc), np.int64)
    number[by] = np.cumsum(np.append(False, (doc[by][1:] != doc[by][:-1]) | (tag[by][1:] != tag[by][:-1])))
    kept = firsts(buf, off, (number[row] << np.int64(32)) + place, width)
    row, place = row[kept], place[kept]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[row[begin]]), pa.array(tag[row[begin]]), pa.array(place[begin].astype(np.int32)),
         pa.array(np.diff(np.append(begin, len(row))).astype(np.int32))], ["doc", "tag", "start", "n"])


def sort_buckets(width: int):
    """Sorts buckets, which arrive one after the other, in blocks of whole buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            if not b.num_rows:
                continue
            held.append(b)
            size += b["part"].nbytes
            if size >= BLOCK_BYTES:
                rows = pa.Table.from_batches(held)
                bucket = rows["bucket"].to_numpy()
                whole = int(np.searchsorted(bucket, bucket[-1]))
                if whole:
                    yield sort_block(rows.slice(0, whole), width)
                held = rows.slice(whole).to_batches()
                size = sum(x["part"].nbytes for x in held)
        if held:
            yield sort_block(pa.Table.from_batches(held), width)
    return run


def total(runs: pa.ListScalar) -> int:
    """How many suffixes the runs hold."""
    return int(runs.values.field("n").to_numpy().sum())


def cut_texts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, removed, spans = [], [], []
            for text, marks, stay in zip(b["text"], b["marks"], b["stay"]):
                data = text.as_buffer().to_pybytes()
                if not marks.is_valid or stay.is_valid and total(marks) == total(stay):
                    kept.append(data), removed.append(0), spans.append(0)
                    continue
                depth = np.zeros(len(data) + 1, np.int32)
                for runs, sign in ((marks, 1), (stay, -1)):
                    if runs.is_valid:
                        m = runs.values
                        start, n = m.field("start").to_numpy(), m.field("n").to_numpy()
                        np.add.at(depth, start, sign)
                        np.add.at(depth, start + n, -sign)
                starts = np.flatnonzero(np.cumsum(depth)[:-1] > 0)
                cover = np.zeros(len(data) + 1, np.int32)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + width, -1)
                gone = np.cumsum(cover)[:-1] > 0
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [b["row"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["row", "kept", "n_removed", "n_spans"])
    return run


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``row`` (its columns
    but for the text), ``kept`` (the remaining bytes), ``n_removed`` and
    ``n_spans`` (maximal removed runs)."""
    if width < 48:
        raise ValueError("width must be at least 48 bytes")
    rest = docs.drop("text")
    texts = identified(docs, whole_row(rest))
    runs = stored(texts.drop("row").mapInArrow(find_anchors(width), "doc long, tag long, start int, n int, anchor long"), "anchors")
    repeated = stored(runs.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1"), "repeated-anchors")
    marked = runs.join(repeated, "anchor").groupBy("doc", "tag").agg(F.sort_array(
        F.collect_set(F.struct("start", "n", "anchor", (F.col("places") > CROWDED).alias("crowded")))).alias("marks"))
    size = F.octet_length("text")
    known = texts.select("doc", "tag", size.alias("size")).where(size >= width)
    copied = stored(known.groupBy("tag", "size").agg(F.min("doc").alias("original"), F.max("doc").alias("last")).where("last > original"), "copied")
    copies = stored(known.join(copied, ["tag", "size"]).where("doc > original").select("doc", "tag").distinct(), "copies")
    marked = stored(marked.join(copies.withColumn("copy", F.lit(True)), ["doc", "tag"], "left"), "repeated-places")
    remove_stored(runs)
    first = stored(
        texts.join(marked.where("copy is null").drop("copy"), ["doc", "tag"])
        .mapInArrow(emit_suffixes(width), "bucket long, part binary, doc long, tag long, start int")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(sort_buckets(width), "doc long, tag long, start int, n int")
        .groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "n")).alias("stay")), "first-places")
    return (texts.join(marked, ["doc", "tag"], "left").join(first, ["doc", "tag"], "left")
            .select("row", "text", "marks", "stay")
            .mapInArrow(cut_texts(width), f"row {rest.schema.simpleString()}, kept binary, n_removed long, n_spans long"))

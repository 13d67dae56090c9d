"""Packs tokenized documents into training sequences of fixed length.

Every document becomes its token ids and an end id. It is cut at multiples of
the sequence length; the remainders are packed by first-fit decreasing. The
first sequence with enough room is found by walking down a tournament tree
whose nodes hold the largest room below them, so a piece costs the logarithm of
the number of sequences. Packing runs separately in random groups of documents,
of a size that does not grow with the corpus.

Null and empty texts are an end id alone. Repeated rows are packed as often as
they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_PIECES = 4096  # pieces packed together, on average
AHEAD = 100  # texts whose new words are encoded together
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds(dict):
    """Ids of white-space separated words as little-endian 32-bit bytes.

    The tokenizer must drop white space, never join text across it, and take
    punctuation apart from a letter before it. The memory is bounded: it is
    emptied after LIMIT words."""

    LIMIT = 1_000_000
    TOGETHER = 500  # words encoded in one call
    STOPS = b".,;:!?"

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        stem = word.rstrip(self.STOPS)
        if len(stem) < len(word) and stem.decode("utf-8")[-1:].lower().isalpha():
            value = self[stem] + self[word[len(stem):]]
        else:
            ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
            value = np.array(ids, "<u4").tobytes()
        self[word] = value
        return value

    def learn(self, words: set[bytes]) -> None:
        """Encodes the new words of letters alone, many in a call: the tokenizer
        takes each as one unit, by whose number the ids are told apart."""
        new = [w for w in {w.rstrip(self.STOPS) for w in words if w not in self} if w not in self and w.decode("utf-8").isalpha()]
        if len(self) + len(new) > self.LIMIT:
            self.clear()
        for at in range(0, len(new), self.TOGETHER):
            some = new[at:at + self.TOGETHER]
            found = self.tokenizer.encode(b" ".join(some).decode("utf-8"), add_special_tokens=False)
            units, ids = np.array(found.word_ids), np.array(found.ids, "<u4").tobytes()
            if len(units) and units[-1] == len(some) - 1:  # else some word was taken apart: leave them to single calls
                ends = (4 * np.searchsorted(units, np.arange(len(some) + 1))).tolist()
                self.update((w, ids[a:b]) for w, a, b in zip(some, ends, ends[1:]))


def token_pieces(tokenizer_path: str, end_id: int, length: int):
    """Tokenizes each text and cuts it into pieces of at most ``length`` ids."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        for b in batches:
            for at in range(0, len(b), AHEAD):
                words.learn({w for t in b["text"][at:at + AHEAD] if t.is_valid for w in t.as_buffer().to_pybytes().split()})
            out = []
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"]):
                parts = text.as_buffer().to_pybytes().split() if text.is_valid else []
                ids = memoryview(b"".join(map(words.__getitem__, parts)) + end)
                n = len(ids) // 4
                out += [(doc, s, min(length, n - s), zlib.crc32(ids[4 * s:4 * (s + length)]), n) for s in range(0, n, length)]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def first_fit(lengths: np.ndarray, room: int) -> np.ndarray:
    """The sequence of each piece when every piece, in the given order, goes to
    the first sequence that still has room for it."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    most = [room] * (2 * leaves)
    out = np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            node += most[node] < n
        out[i] = node - leaves
        most[node] -= n
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return out


def pack_group(room: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        p = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        p["bin"] = first_fit(p["length"].to_numpy(), room)
        p["offset"] = p.groupby("bin")["length"].cumsum() - p["length"]
        p["sequence_id"] = p["bucket"] * 2**32 + p["bin"]
        return p[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]
    return run


def pack(docs: DataFrame, tokenizer_path: str | None = None, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document of ``docs`` (``doc_id``, ``text``):
    where it starts in its document's ids and where it lies in its sequence.

    ``tokenizer_path`` must be readable on every executor; by default it is
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    groups = docs.count() // GROUP_PIECES + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (rows.mapInArrow(token_pieces(path, end_id, length), PIECES)
            .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
            .groupBy("bucket").applyInPandas(pack_group(length), PIECES + ", sequence_id long, offset long"))

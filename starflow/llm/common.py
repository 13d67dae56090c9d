"""Helpers shared by the corpus operators: stored intermediate tables, the
identity of a document row, and word hashing inside tasks."""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.session import shared_dir
from starflow.sources.storage import remove_own_output


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MADE: set[str] = set()  # names of the folders that ``stored`` made


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read
    back: later steps neither recompute it nor lose it with an executor. Its
    shuffle files go as soon as it is written."""
    spark = df.sparkSession
    folder = f"{name}-{uuid.uuid4().hex}"
    MADE.add(folder)
    path = f"{shared_dir(spark)}/{folder}"
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_stored(df: DataFrame) -> None:
    """Deletes the folder of a table that ``stored`` made in this process, once
    nothing reads it."""
    for folder in {f.rpartition("/")[0] for f in df.inputFiles()}:
        if folder.rpartition("/")[2] in MADE:
            remove_own_output(df.sparkSession, folder)


def row_tag(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Second half of a document row's identity, beside its id.

    Rows that share an id but not a text get different tags, and so do rows
    without an id. Rows equal in id and text are one document."""
    return F.xxhash64(F.col(id_col).isNull(), F.col(text_col))


def identified(docs: DataFrame, *more: Column) -> DataFrame:
    """Columns ``doc_id``, ``doc`` (the id, 0 when null), ``tag`` and ``text``
    ('' when null) of each row, and ``more``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
                       row_tag().alias("tag"), F.coalesce("text", F.lit("")).alias("text"), *more)


def whole_row(docs: DataFrame) -> Column:
    """All columns of a row as one, named ``row``; their names can't clash."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc`` and ``tag`` are not in ``found``."""
    rows = identified(docs, whole_row(docs)).select("doc", "tag", "row")
    return rows.join(found.select("doc", "tag"), ["doc", "tag"], "left_anti").select("row.*")


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    LIMIT = 1_000_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))

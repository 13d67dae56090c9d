"""From raw documents to training sequences: low quality, near-duplicates,
repeated passages and benchmark leaks go, and what remains is packed.

``run`` applies the stages in order and stores each result in the cluster's
shared folder, so a lost executor or a later failure repeats one stage at most.
All stages but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.common import read_table, stored, without
from starflow.llm.decontaminate import find_items
from starflow.llm.near_duplicates import keep_one_of_each
from starflow.llm.packing import pack
from starflow.llm.quality import score_quality
from starflow.llm.queries import QUALITY_CUT
from starflow.llm.repeated_text import remove_repeats


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return score_quality(docs, read_table(spark, folder, "labels")).where(F.col("score") >= QUALITY_CUT).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings of 100 bytes that occurred before; those of
    which nothing is left go. A character that a cut goes through is removed."""
    cut = remove_repeats(docs, 100).where((F.col("n_removed") == 0) | (F.length("kept") > 0))
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    whole = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(text)
    made = cut.select("row.*", whole.alias("text"))
    if "n_chars" in docs.columns:
        made = made.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return made.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, find_items(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens."""
    return pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""The corpus operators applied to whole tables: each query takes a session and
the folder of ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels``, and returns a table that a data team can store or compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import (class_lm, decontaminate, language, main_text, near_duplicates, neighbours, packing, quality, repeated_text,
                          token_counts, url_filter)
from starflow.llm.common import read_table

#: Hosts and path beginnings with a fixed verdict.
URL_RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
QUALITY_CUT = 0.3  # documents below it are rejected


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of each document."""
    docs = read_table(spark, folder, "documents")
    return repeated_text.remove_repeats(docs, 100).select(
        "row.doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram tokenizer."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; ``held_out`` ones were not learned from."""
    scored = quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), folds=5)
    return scored.select(F.col("row.doc_id").alias("doc_id"), (quality.fold(5, "row.doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), length=4096)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their address."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document and how many it is linked to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "group_id", "n_links", "n_copies")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("doc", "tag")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document under a class-based language model."""
    return class_lm.score_texts(read_table(spark, folder, "documents"), folds=10)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; ``held_out`` ones were not learned from."""
    learned = quality.fold(3) != 1
    return language.identify(read_table(spark, folder, "documents"), learned).select(
        F.col("row.doc_id").alias("doc_id"), (quality.fold(3, "row.doc_id") == 1).alias("held_out"), "lang_pred", "score")

"""Parquet folders addressed by path: scan, SQL over a path, and sinks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starflow.sources import storage


# Partitions that a task writes at the same time.
OPEN_WRITERS = 100
_OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task of a partitioned write keep a file open per partition. By default
    Spark sorts all rows by partition first, which spills large feeds to disk; so it
    only sorts what is left once a task has met more than OPEN_WRITERS partitions.
    A session that sets the number itself keeps it."""
    if int(spark.conf.get(_OPEN_WRITERS_CONF, "0")) > 0:
        yield
        return
    spark.conf.set(_OPEN_WRITERS_CONF, str(OPEN_WRITERS))
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_WRITERS_CONF)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every file of a Parquet folder. With ``schema`` the columns and types
    are declared, not inferred, and come back in the schema's order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def query_files(spark: SparkSession, path: str, columns: list[str] | None = None,
                casts: dict[str, str] | None = None) -> DataFrame:
    """Query a Parquet folder in SQL by its path, with no table registered.

    ``casts`` gives a type for columns whose type comes from a folder name,
    such as a partition column.
    """
    casts = casts or {}
    if columns:
        items = [f"CAST(`{c}` AS {casts[c]}) AS `{c}`" if c in casts else f"`{c}`"
                 for c in columns]
        select = ", ".join(items)
    else:
        select = "*"
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT {select} FROM parquet.`{escaped}`")


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      keep_previous: bool = True) -> str:
    """Replace the contents of a Parquet folder with ``df``.

    With ``keep_previous`` the rows are first written to a staging folder beside
    ``path``; only when that write has committed is the old folder moved aside
    (to ``<path>.previous-<id>``, kept for rollback) and the staging folder moved
    into place. Readers see the old contents until the new ones are complete,
    and a failed write leaves the old folder untouched; if the new folder can't be moved
    into place, the old one is moved back. Without it, Spark's own
    overwrite mode is used, which clears the folder before writing.
    Returns the folder the previous contents were moved to, or ``""``.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if not keep_previous:
        with open_writers(spark):
            writer.parquet(path)
        return ""
    tag = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{tag}"
    try:
        with open_writers(spark):
            writer.parquet(staging)
    except Exception:
        storage.remove_own_output(spark, staging)
        raise
    previous = ""
    if storage.exists(spark, path):
        previous = f"{path.rstrip('/')}.previous-{tag}"
        storage.rename(spark, path, previous)
    try:
        storage.rename(spark, staging, path)
    except Exception:
        if previous:
            storage.rename(spark, previous, path)
        raise
    return previous


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into a partitioned folder, replacing only the partitions that
    ``df`` holds rows for; other partitions stay as they are. Rewriting the same
    partitions again gives the same folder, so the write is safe to repeat."""
    with open_writers(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(path))


def add_new_rows(df: DataFrame, path: str, key: str, partition: str) -> None:
    """Append the rows of ``df`` whose ``key`` a partitioned Parquet folder does not hold
    yet; rows that share a key are the same row, sent again, and count once.

    A row keeps its ``partition`` when it is sent again, so only the partitions that
    ``df`` touches are read, and of these only the key. Files are added and never
    changed. Repeating a write, even one that stopped half-way, adds just what is
    missing. Let one writer add at a time: two at once could both add a row.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates([key])
    if storage.exists(spark, path):
        touched = [r[0] for r in df.select(partition).distinct().collect()]
        same = F.col(partition).isin([v for v in touched if v is not None])
        if None in touched:
            same = F.coalesce(same, F.lit(True))
        held = spark.read.schema(df.schema).parquet(path).where(same)
        fresh = fresh.join(held.select(key), key, "left_anti").select(*df.columns)
    fresh.write.mode("append").partitionBy(partition).parquet(path)

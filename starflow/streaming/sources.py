"""The raw feed as a stream of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starflow.sources.schemas import RAW_SCHEMA


def raw_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
               schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Raw sales files dropped in ``landing_dir``, read with the declared schema
    in arrival (modification time) order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir).select(*schema.fieldNames())


def run_until_caught_up(query) -> None:
    """Wait for a stream started with ``availableNow`` to process every file
    present when it started, re-raising its failure if it fails."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

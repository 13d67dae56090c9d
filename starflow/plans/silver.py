"""Bronze to silver: two derived columns, every row and column kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starflow.functions import prefix_token, safe_ratio
from starflow.sources.files import overwrite_parquet, read_parquet
from starflow.sources.mixed import read_mixed
from starflow.sources.schemas import RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS


def to_silver(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Add ``Model_Category`` (text of ``Model_ID`` before its first ``-``) and
    ``Unit_price`` (``Revenue / Units_sold``, NULL without a valid divisor).
    Nothing is filtered or cleaned; one projection, so it fuses with the scan.
    ``also`` names further columns of ``raw`` to keep."""
    return raw.select(*RAW_COLUMNS, *also,
                      prefix_token("Model_ID").alias("Model_Category"),
                      safe_ratio("Revenue", "Units_sold").alias("Unit_price")).select(*SILVER_COLUMNS, *also)


def load_mixed_silver(spark: SparkSession, raw_path: str, silver_path: str) -> DataFrame:
    """Overwrite the silver folder with a raw folder whose files have several schemas,
    and return it read back. Columns that the feed gained over time are kept after the
    silver columns (see :func:`read_mixed`)."""
    raw = read_mixed(spark, raw_path, RAW_SCHEMA)
    silver = to_silver(raw, also=[c for c in raw.columns if c not in RAW_COLUMNS])
    overwrite_parquet(silver, silver_path, partition_by=["load_id"])
    return read_parquet(spark, silver_path, silver.schema)

"""Runnable jobs: each takes a session and a folder holding the feed and the
stored gold tables (``car_sales_raw.parquet``, ``gold_dim_*.parquet``,
``gold_fact_sales.parquet``) and returns the job's result as a DataFrame.
Jobs that write keep their output under a fresh folder inside the cluster's
shared folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starflow.plans.pipeline import SalesPipeline
from starflow.plans.specs import FACT_TABLE, SALES_DIMENSIONS
from starflow.sources.files import read_parquet
from starflow.sources.schemas import LINE_SCHEMA, RAW_SCHEMA
from starflow.sources.storage import new_run_dir

RAW_TABLE = "car_sales_raw"


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw sales feed, read with its declared schema."""
    return read_parquet(spark, table_path(sf_dir, RAW_TABLE), RAW_SCHEMA)


def read_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The feed whose sales lines carry an id, read with its declared schema."""
    return read_parquet(spark, table_path(sf_dir, "car_sales_lines"), LINE_SCHEMA)


def read_stored(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A stored gold table (``dim_model`` ... ``fact_sales``) as delivered."""
    return spark.read.parquet(table_path(sf_dir, f"gold_{name}"))


def stored_gold(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    names = [s.name for s in SALES_DIMENSIONS] + [FACT_TABLE]
    return {n: read_stored(spark, sf_dir, n) for n in names}


def new_pipeline(spark: SparkSession, job: str) -> SalesPipeline:
    """A pipeline under a fresh folder, with namespaces unique to this run."""
    tag = uuid.uuid4().hex[:8]
    return SalesPipeline(spark, new_run_dir(spark, job), gold_namespace=f"gold_{tag}",
                         silver_namespace=f"silver_{tag}")

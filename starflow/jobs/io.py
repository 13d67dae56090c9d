"""Jobs for the sources and sinks: scans by path, name and SQL, and sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.jobs import new_pipeline, read_raw, read_stored, table_path
from starflow.plans.silver import to_silver
from starflow.plans.specs import DIM_MODEL
from starflow.sources.files import overwrite_parquet, query_files, read_parquet
from starflow.sources.schemas import RAW_SCHEMA, SILVER_COLUMNS
from starflow.sources.storage import new_run_dir
from starflow.sources.tables import read_or_empty, write_external_table


def scan_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw folder read by path with its declared schema, rows unchanged."""
    return read_parquet(spark, table_path(sf_dir, "car_sales_raw"), RAW_SCHEMA)


def silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the silver folder from the raw feed and return it read back."""
    pipeline = new_pipeline(spark, "silver_load")
    overwrite_parquet(to_silver(read_raw(spark, sf_dir)), pipeline.silver_path,
                      partition_by=["load_id"], keep_previous=False)
    return pipeline.silver()


def scan_sql_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The silver folder queried in SQL by its path, with no table registered.
    ``load_id`` names the folder's partitions and is read back as a bigint."""
    pipeline = new_pipeline(spark, "scan_sql_path")
    overwrite_parquet(to_silver(read_raw(spark, sf_dir)), pipeline.silver_path,
                      partition_by=["load_id"], keep_previous=False)
    return query_files(spark, pipeline.silver_path, SILVER_COLUMNS, casts={"load_id": "BIGINT"})


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A gold table registered by qualified name, then read by that name."""
    root = new_run_dir(spark, "scan_table")
    name = f"gold_{uuid.uuid4().hex[:8]}.dim_dealer"
    write_external_table(read_stored(spark, sf_dir, "dim_dealer"), name, f"{root}/dim_dealer")
    return spark.table(name)


def scan_or_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A stored dimension unioned with the empty relation a missing table gives."""
    root = new_run_dir(spark, "scan_or_empty")
    ns = f"gold_{uuid.uuid4().hex[:8]}"
    stored = read_stored(spark, sf_dir, "dim_model").select(*DIM_MODEL.columns)
    write_external_table(stored, f"{ns}.dim_model", f"{root}/dim_model")
    present = read_or_empty(spark, f"{ns}.dim_model", DIM_MODEL.schema)
    missing = read_or_empty(spark, f"{ns}.dim_model_missing", DIM_MODEL.schema)
    return present.select(*DIM_MODEL.columns).unionByName(missing)


def sink_parquet_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deliveries 1-12 to a folder, replace them with the whole feed, and
    read the folder back."""
    path = new_run_dir(spark, "sink_parquet_overwrite") + "/sales"
    raw = read_raw(spark, sf_dir)
    overwrite_parquet(raw.where(F.col("load_id").between(1, 12)), path)
    overwrite_parquet(raw, path)
    return read_parquet(spark, path, RAW_SCHEMA)


def sink_external_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a dimension as ``<gold namespace>.dim_branch`` at a chosen folder,
    creating the namespace, then write it again: the second write replaces the
    table's rows rather than adding to them. Returns the table read by name."""
    root = new_run_dir(spark, "sink_external_table")
    name = f"gold_{uuid.uuid4().hex[:8]}.dim_branch"
    dim = read_stored(spark, sf_dir, "dim_branch").select("Branch_ID", "BranchName", "dim_branch_key")
    write_external_table(dim, name, f"{root}/dim_branch")
    return write_external_table(dim, name, f"{root}/dim_branch")

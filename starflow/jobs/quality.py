"""Data-quality jobs over the raw feed and the stored star."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.jobs import read_lines, read_raw, read_stored, stored_gold
from starflow.plans import quality
from starflow.plans.identity import identity_groups
from starflow.sources.schemas import RAW_COLUMNS
from starflow.sources.storage import new_run_dir
from starflow.sources.tables import write_external_table


def bronze_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set aside the raw rows that break a rule, with the reasons, in a
    quarantine table; the valid rows pass on unchanged. Returns the
    quarantined rows read back by table name."""
    root = new_run_dir(spark, "bronze_quarantine")
    bad, good = quality.split_quarantine(read_raw(spark, sf_dir))
    name = f"bronze_{uuid.uuid4().hex[:8]}.car_sales_quarantine"
    quarantined = write_external_table(bad, name, f"{root}/quarantine")
    good.write.parquet(f"{root}/valid")
    return quarantined.select(*RAW_COLUMNS, "reasons")


def late_rows_by_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.late_rows_by_load(read_raw(spark, sf_dir))


def load_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.load_column_profile(read_raw(spark, sf_dir))


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(read_raw(spark, sf_dir))


def restated_fact_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.restated_fact_keys(read_raw(spark, sf_dir))


def member_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.member_name_conflicts(read_raw(spark, sf_dir))


def new_members_per_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.new_members_per_load(read_raw(spark, sf_dir), stored_gold(spark, sf_dir))


def fact_orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.fact_orphan_keys(read_stored(spark, sf_dir, "fact_sales"), stored_gold(spark, sf_dir))


def dimension_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.dimension_integrity(stored_gold(spark, sf_dir))


def member_name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.member_name_history(read_raw(spark, sf_dir))


def dealer_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dealers of both feeds that stand under several ids, grouped by their names. The
    feeds come from two systems, A and B, whose ids are unrelated."""
    feeds = {"A": read_raw(spark, sf_dir), "B": read_lines(spark, sf_dir)}
    a, b = (rows.select(F.lit(source).alias("source"), "Dealer_ID", "DealerName") for source, rows in feeds.items())
    return identity_groups(a.unionByName(b))

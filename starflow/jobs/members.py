"""Jobs for the building blocks of a dimension load: projections, member
extraction, key lookup, surrogate keys and upserts, on the dealer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions import as_text, prefix_token, safe_ratio
from starflow.jobs import new_pipeline, read_raw, read_stored, stored_gold
from starflow.operators.keys import assign_keys, max_key
from starflow.operators.members import (distinct_members, existing_members, latest_value,
                                        lookup_keys, new_members)
from starflow.operators.merge import upsert_scd1
from starflow.plans.dimensions import incoming_members, keyed_batch, merge_batch
from starflow.plans.facts import fact_rows, merge_facts, resolve_keys
from starflow.plans.pipeline import in_parallel
from starflow.plans.reports import grouped_totals
from starflow.plans.specs import DIM_DEALER, SALES_DIMENSIONS
from starflow.sources.schemas import FACT_KEYS, RAW_COLUMNS


def _dealers(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """(incoming dealer members of the whole feed, stored dealer dimension)."""
    members = incoming_members(read_raw(spark, sf_dir), DIM_DEALER)
    stored = read_stored(spark, sf_dir, "dim_dealer").select(*DIM_DEALER.columns)
    return members, stored


def fn_prefix_token(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw(spark, sf_dir).select("Model_ID", prefix_token("Model_ID").alias("Model_Category"))


def fn_unit_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw(spark, sf_dir).select("Revenue", "Units_sold",
                                          safe_ratio("Revenue", "Units_sold").alias("Unit_price"))


def fn_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw(spark, sf_dir).select("Units_sold", as_text("Units_sold").alias("units_text"))


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw(spark, sf_dir).select(
        F.col("Dealer_ID").alias("dealer_id"), F.col("Model_ID").alias("model_id"),
        F.col("Revenue").alias("revenue"), F.col("Units_sold").alias("units"),
        F.lit("bronze").alias("layer"))


def agg_grouped_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    return grouped_totals(read_raw(spark, sf_dir), ["Year", "Branch_ID", "Dealer_ID"])


def agg_distinct_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    return distinct_members(read_raw(spark, sf_dir), ["Dealer_ID", "DealerName"])


def dedupe_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per dealer: the name of its latest delivery and its last arrival."""
    return (read_raw(spark, sf_dir).where(F.col("Dealer_ID").isNotNull())
            .groupBy("Dealer_ID")
            .agg(latest_value("DealerName").alias("DealerName"),
                 F.max("loaded_at").alias("last_loaded_at")))


def sort_multi_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw row by Year ascending (NULL first), Revenue descending (NULL
    last), then the business keys and arrival time. A range-partitioned sort."""
    return read_raw(spark, sf_dir).orderBy(
        F.col("Year").asc_nulls_first(), F.col("Revenue").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("Dealer_ID", "Model_ID", "Branch_ID",
                                               "Date_ID", "loaded_at")]).select(*RAW_COLUMNS)


def join_key_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    members, stored = _dealers(spark, sf_dir)
    return lookup_keys(members, stored, "Dealer_ID", "dim_dealer_key").select(*DIM_DEALER.columns)


def filter_existing_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    members, stored = _dealers(spark, sf_dir)
    return existing_members(members, stored, "Dealer_ID", "dim_dealer_key").select(*DIM_DEALER.columns)


def filter_new_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    members, stored = _dealers(spark, sf_dir)
    return new_members(members, stored, "Dealer_ID").select("Dealer_ID", "DealerName")


def assign_surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    members, stored = _dealers(spark, sf_dir)
    fresh = new_members(members, stored, "Dealer_ID")
    return assign_keys(fresh, "Dealer_ID", "dim_dealer_key",
                       max_key(stored, "dim_dealer_key")).select(*DIM_DEALER.columns)


def union_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    members, stored = _dealers(spark, sf_dir)
    return keyed_batch(stored, members, DIM_DEALER)


def agg_max_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = None
    for spec in SALES_DIMENSIONS:
        part = max_key(read_stored(spark, sf_dir, spec.name), spec.key).select(
            F.lit(spec.name).alias("dimension"), "max_key")
        out = part if out is None else out.unionByName(part)
    return out


def upsert_scd1_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dealer members of the whole feed, keyed, upserted into the stored
    dealer dimension on the surrogate key. A source with two rows for one key
    is rejected."""
    members, stored = _dealers(spark, sf_dir)
    return upsert_scd1(stored, keyed_batch(stored, members, DIM_DEALER), ["dim_dealer_key"])


def upsert_composite_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows of the whole feed, taken as one delivery, replace the stored
    fact rows sharing their four keys (NULL matching NULL). The dimensions
    absorb the feed and are stored first, so the fact plan reads them as
    tables instead of recomputing them."""
    pipeline = new_pipeline(spark, "upsert_composite_key")
    stored = stored_gold(spark, sf_dir)
    pipeline.seed(stored)
    raw = read_raw(spark, sf_dir)
    in_parallel(lambda spec: pipeline.store.write(
        merge_batch(pipeline.table(spec.name), raw, spec), spec.name), SALES_DIMENSIONS)
    return merge_facts(pipeline.table("fact_sales"), fact_rows(raw, pipeline.dimensions()))


def upsert_create_or_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliveries applied in order to a dealer table that does not exist at
    first: the first creates it, later ones upsert into it."""
    pipeline = new_pipeline(spark, "upsert_create_or_merge")
    pipeline.run_incremental(read_raw(spark, sf_dir), tables=[DIM_DEALER.name], write_silver=False)
    return spark.table(pipeline.store.qualified(DIM_DEALER.name)).select(*DIM_DEALER.columns)


def join_star_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw row with the stored surrogate keys of its business keys."""
    stored = stored_gold(spark, sf_dir)
    dims = {spec: stored[spec.name] for spec in SALES_DIMENSIONS}
    return resolve_keys(read_raw(spark, sf_dir), dims).select("Revenue", "Units_sold", *FACT_KEYS)

"""Report jobs over the raw feed and the stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.jobs import read_raw, read_stored
from starflow.plans import reports
from starflow.plans.silver import to_silver


def units_by_year_branch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.units_by_year_branch(to_silver(read_raw(spark, sf_dir)))


def revenue_by_category_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.revenue_by_category_year(read_raw(spark, sf_dir))


def revenue_by_branch_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.revenue_by_branch_year(read_raw(spark, sf_dir))


def top_dealers_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_dealers_per_year(read_raw(spark, sf_dir))


def dealer_share_of_branch_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.dealer_share_of_branch_units(read_raw(spark, sf_dir))


def unit_price_stats_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.unit_price_stats_by_category(read_raw(spark, sf_dir))


def branch_units_yoy_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.branch_units_yoy_change(read_raw(spark, sf_dir))


def branch_units_running_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.branch_units_running_total(read_raw(spark, sf_dir))


def branch_rank_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.branch_rank_by_year(read_raw(spark, sf_dir))


def category_mix_by_branch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.category_mix_by_branch(read_raw(spark, sf_dir))


def revenue_rollup_year_branch_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.revenue_rollup_year_branch_category(read_raw(spark, sf_dir))


def distinct_dealers_by_branch_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.distinct_dealers_by_branch_year(read_raw(spark, sf_dir))


def approx_distinct_dealers_by_branch_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.approx_distinct_dealers_by_branch_year(read_raw(spark, sf_dir))


def approx_unit_price_quantiles_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.approx_unit_price_quantiles_by_category(read_raw(spark, sf_dir))


def approx_top_dealers_by_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.approx_top_dealers_by_units(read_raw(spark, sf_dir))


def weighted_unit_price_by_branch_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.weighted_unit_price_by_branch_year(read_raw(spark, sf_dir))


def gold_revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.gold_revenue_by_category(read_stored(spark, sf_dir, "fact_sales"),
                                            read_stored(spark, sf_dir, "dim_model"))


def gold_dealer_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.gold_dealer_revenue(read_stored(spark, sf_dir, "fact_sales"),
                                       read_stored(spark, sf_dir, "dim_dealer"))

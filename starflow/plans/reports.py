"""Reports over the sales feed and the gold star.

Every report starts with a grouped aggregate, which Spark computes as a partial
aggregate per task followed by a final one, so a hot branch or dealer is
combined before the shuffle. Windows only run over those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions import prefix_token, safe_ratio, sale_date


def _units0() -> F.Column:
    return F.coalesce(F.sum("Units_sold"), F.lit(0)).cast("long")


def units_by_year_branch(silver: DataFrame) -> DataFrame:
    """Total units per (Year, BranchName), best branch first within each year.
    Groups by name as stored; NULL keys form groups."""
    return (silver.groupBy("Year", "BranchName")
            .agg(F.sum("Units_sold").cast("long").alias("Total_units_sold"))
            .orderBy(F.col("Year").asc_nulls_first(),
                     F.col("Total_units_sold").desc_nulls_last(),
                     F.col("BranchName").asc_nulls_first()))


def grouped_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Units, revenue and row counts per group; NULL keys form groups."""
    return rows.groupBy(*keys).agg(
        F.sum("Units_sold").cast("long").alias("total_units"),
        F.sum("Revenue").cast("long").alias("total_revenue"),
        F.count(F.lit(1)).alias("row_count"))


def revenue_by_category_year(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("Model_Category", prefix_token("Model_ID"))
            .groupBy("Year", "Model_Category")
            .agg(F.sum("Revenue").cast("long").alias("total_revenue"),
                 F.sum("Units_sold").cast("long").alias("total_units"),
                 F.count(F.lit(1)).alias("row_count")))


def revenue_by_branch_year(rows: DataFrame) -> DataFrame:
    """Revenue and units per (Year, Branch_ID), with each branch's current name
    over the whole feed (latest non-NULL name by ``loaded_at``). Each year keeps
    its latest name, so the feed is read once and names meet in the small totals."""
    named = F.when(F.col("BranchName").isNotNull(), F.struct("loaded_at", "BranchName"))
    totals = rows.groupBy("Year", "Branch_ID").agg(
        F.sum("Revenue").cast("long").alias("total_revenue"),
        F.sum("Units_sold").cast("long").alias("total_units"),
        F.max(named).alias("_named"))
    latest = F.max("_named").over(Window.partitionBy("Branch_ID"))
    name = F.when(F.col("Branch_ID").isNotNull(), latest.getField("BranchName"))
    return totals.select("Year", "Branch_ID", name.alias("BranchName"), "total_revenue", "total_units")


def top_dealers_per_year(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dealers with the highest revenue per year; ties by Dealer_ID.
    The rank filter lets Spark keep only the top rows per task before the
    shuffle (a window group limit), so a year never ships all its dealers."""
    per_dealer = (rows.where(F.col("Year").isNotNull() & F.col("Dealer_ID").isNotNull())
                  .groupBy("Year", "Dealer_ID").agg(F.sum("Revenue").cast("long").alias("revenue"))
                  .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("Year").orderBy(F.col("revenue").desc(), F.col("Dealer_ID").asc())
    return (per_dealer.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("Year", F.col("rank").cast("int"), "Dealer_ID", "revenue"))


def dealer_share_of_branch_units(rows: DataFrame) -> DataFrame:
    """Each dealer's share of its branch's units. Branch totals are a window over
    the per-dealer aggregate and include the units of lines without a dealer."""
    per_dealer = (rows.where(F.col("Branch_ID").isNotNull())
                  .groupBy("Branch_ID", "Dealer_ID").agg(_units0().alias("units")))
    branch_units = F.sum("units").over(Window.partitionBy("Branch_ID")).cast("long")
    return (per_dealer.withColumn("branch_units", branch_units)
            .where(F.col("Dealer_ID").isNotNull())
            .select("Branch_ID", "Dealer_ID", "units", "branch_units",
                    safe_ratio("units", "branch_units").alias("share")))


def unit_price_stats_by_category(rows: DataFrame) -> DataFrame:
    priced = rows.select(prefix_token("Model_ID").alias("Model_Category"),
                         safe_ratio("Revenue", "Units_sold").alias("Unit_price"))
    return priced.groupBy("Model_Category").agg(
        F.count("Unit_price").alias("n_priced"),
        F.min("Unit_price").alias("min_price"),
        F.max("Unit_price").alias("max_price"),
        F.avg("Unit_price").alias("avg_price"))


def branch_year_units(rows: DataFrame) -> DataFrame:
    """Units per (Branch_ID, Year) over rows with both set; 0 when all NULL."""
    return (rows.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
            .groupBy("Branch_ID", "Year").agg(_units0().alias("units")))


def branch_units_yoy_change(rows: DataFrame) -> DataFrame:
    """Units beside the previous calendar year's units of the same branch."""
    units = branch_year_units(rows)
    w = Window.partitionBy("Branch_ID").orderBy("Year")
    prev_year = F.lag("Year").over(w)
    prev = F.when(prev_year == F.col("Year") - 1, F.lag("units").over(w))
    return (units.withColumn("prev_units", prev.cast("long"))
            .withColumn("change", (F.col("units") - F.col("prev_units")).cast("long"))
            .select("Branch_ID", "Year", "units", "prev_units", "change"))


def branch_units_running_total(rows: DataFrame) -> DataFrame:
    w = (Window.partitionBy("Branch_ID").orderBy("Year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (branch_year_units(rows)
            .withColumn("running_units", F.sum("units").over(w).cast("long")))


def branch_rank_by_year(rows: DataFrame) -> DataFrame:
    """Rank of each branch by units within its year; ties share a rank."""
    w = Window.partitionBy("Year").orderBy(F.col("units").desc())
    return (branch_year_units(rows)
            .withColumn("rank", F.rank().over(w).cast("int"))
            .select("Year", "Branch_ID", "units", "rank"))


def category_mix_by_branch(rows: DataFrame) -> DataFrame:
    per_cat = (rows.where(F.col("Branch_ID").isNotNull())
               .withColumn("Model_Category", prefix_token("Model_ID"))
               .groupBy("Branch_ID", "Model_Category").agg(_units0().alias("units")))
    per_branch = per_cat.groupBy("Branch_ID").agg(F.sum("units").alias("_branch_units"))
    return (per_cat.join(per_branch, "Branch_ID")
            .select("Branch_ID", "Model_Category", "units",
                    safe_ratio("units", "_branch_units").alias("share")))


def revenue_rollup_year_branch_category(rows: DataFrame) -> DataFrame:
    """Revenue subtotals at four levels: (Year, Branch_ID, Model_Category),
    (Year, Branch_ID), (Year) and the grand total. ``level`` tells a subtotal
    from a real NULL group."""
    gid = F.grouping_id("Year", "Branch_ID", "Model_Category")
    level = (F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3))
    return (rows.withColumn("Model_Category", prefix_token("Model_ID"))
            .rollup("Year", "Branch_ID", "Model_Category")
            .agg(F.sum("Revenue").cast("long").alias("total_revenue"),
                 F.count(F.lit(1)).alias("row_count"), level.cast("int").alias("level"))
            .select("level", "Year", "Branch_ID", "Model_Category", "total_revenue", "row_count"))


def distinct_dealers_by_branch_year(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull()
                       & F.col("Dealer_ID").isNotNull())
            .groupBy("Branch_ID", "Year")
            .agg(F.countDistinct("Dealer_ID").alias("dealers")))


def approx_distinct_dealers_by_branch_year(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per group; ``rsd`` 0.01 keeps estimates well inside
    a 5% error while each task ships a fixed-size sketch."""
    return (rows.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull()
                       & F.col("Dealer_ID").isNotNull())
            .groupBy("Branch_ID", "Year")
            .agg(F.approx_count_distinct("Dealer_ID", rsd).cast("double").alias("approx_dealers")))


def approx_unit_price_quantiles_by_category(rows: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Median, 90th and 99th percentile unit price per category from a
    mergeable quantile sketch; rank error is at most ``1/accuracy``."""
    priced = (rows.select(prefix_token("Model_ID").alias("Model_Category"),
                          safe_ratio("Revenue", "Units_sold").alias("Unit_price"))
              .where(F.col("Unit_price").isNotNull()))
    q = F.percentile_approx("Unit_price", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("Model_Category").agg(q.alias("_q"))
            .select("Model_Category", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_dealers_by_units(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Dealers holding at least ``min_share`` of all units. Per-dealer sums are
    exact (partial aggregates per task), so the reported units carry no error;
    the total is a scalar subquery over those sums."""
    per_dealer = (rows.where(F.col("Dealer_ID").isNotNull() & F.col("Units_sold").isNotNull())
                  .groupBy("Dealer_ID").agg(F.sum("Units_sold").alias("units")))
    total = per_dealer.agg(F.sum("units")).scalar()
    return (per_dealer.where((total != 0) & (F.col("units") / total >= min_share))
            .select("Dealer_ID", F.col("units").cast("double").alias("est_units")))


def weighted_unit_price_by_branch_year(rows: DataFrame) -> DataFrame:
    """Sum of revenue over sum of units across priced rows (both set, units not
    0), per branch and year: a ratio of sums, not a mean of row prices."""
    priced = (F.col("Revenue").isNotNull() & F.col("Units_sold").isNotNull()
              & (F.col("Units_sold") != 0))
    return (rows.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
            .groupBy("Branch_ID", "Year")
            .agg(F.count(F.when(priced, 1)).alias("priced_rows"),
                 F.sum(F.when(priced, F.col("Revenue"))).alias("_rev"),
                 F.sum(F.when(priced, F.col("Units_sold"))).alias("_units"))
            .select("Branch_ID", "Year", "priced_rows", safe_ratio("_rev", "_units").alias("avg_price")))


def gold_revenue_by_category(fact: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Revenue, units and lines per model category over the stored star. Facts are
    aggregated by key first, so the join sees one row per model."""
    return (grouped_totals(fact, ["dim_model_key"])
            .join(dim_model.select("dim_model_key", "Model_Category"), "dim_model_key", "left")
            .groupBy("Model_Category")
            .agg(F.sum("total_revenue").cast("long").alias("total_revenue"),
                 F.sum("total_units").cast("long").alias("total_units"),
                 F.sum("row_count").cast("long").alias("row_count")))


def gold_dealer_revenue(fact: DataFrame, dim_dealer: DataFrame) -> DataFrame:
    """Every stored dealer with its fact lines and revenue, 0 when it has none.
    Facts are aggregated by key first, so the join sees one row per dealer."""
    per_key = (fact.where(F.col("dim_dealer_key").isNotNull())
               .groupBy("dim_dealer_key")
               .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("Revenue").alias("revenue")))
    return (dim_dealer.join(per_key, "dim_dealer_key", "left")
            .select("Dealer_ID", "DealerName", "dim_dealer_key",
                    F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
                    F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue")))


def sales_monthly(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Lines, units and revenue per month, branch and model category, with the
    revenue since January and that of the same month a year ago.

    Facts are summed by key before the dimensions are joined. The windows run over
    the months of one branch and category. Without a readable date the month is
    NULL, and so are the two comparisons.
    """
    keys = {"dim_date": "dim_date_key", "dim_branch": "dim_branch_key", "dim_model": "dim_model_key"}
    rows = (fact.groupBy(*keys.values())
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum("Units_sold").alias("_units"), F.sum("Revenue").alias("_revenue")))
    for name, key in keys.items():
        rows = rows.join(dims[name], key, "left")
    monthly = (rows.withColumn("month", F.trunc(sale_date("Date_ID"), "month"))
               .groupBy("month", "Branch_ID", "Model_Category")
               .agg(F.max("BranchName").alias("BranchName"), F.sum("_lines").alias("sales_lines"),
                    F.sum("_units").alias("units"), F.sum("_revenue").alias("revenue"))
               .withColumn("_m", F.year("month") * 12 + F.month("month")))
    series = Window.partitionBy("Branch_ID", "Model_Category")
    this_year = Window.partitionBy("Branch_ID", "Model_Category", F.year("month")).orderBy("_m")
    dated = F.col("month").isNotNull()
    return monthly.select(
        "month", "Branch_ID", "Model_Category", "BranchName", "sales_lines", "units", "revenue",
        F.when(dated, F.sum("revenue").over(this_year)).alias("revenue_year_to_date"),
        F.when(dated, F.sum("revenue").over(series.orderBy("_m").rangeBetween(-12, -12))).alias("revenue_year_ago"))


def fact_sales_wide(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with the business keys and current attributes of its
    members; all NULL where a key is NULL."""
    out = fact
    for name, cols in (("dim_model", ["Model_ID", "Model_Category"]),
                       ("dim_branch", ["Branch_ID", "BranchName"]),
                       ("dim_dealer", ["Dealer_ID", "DealerName"]),
                       ("dim_date", ["Date_ID"])):
        key = f"{name}_key"
        out = out.join(dims[name].select(key, *cols), key, "left")
    return out.select("Revenue", "Units_sold", "Unit_price", "Model_ID", "Model_Category",
                      "Branch_ID", "BranchName", "Dealer_ID", "DealerName", "Date_ID")

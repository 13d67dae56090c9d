"""Data-quality checks of the raw feed and the stored star."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions import quarter_start, sale_date
from starflow.plans.specs import SALES_DIMENSIONS
from starflow.sources.schemas import FACT_KEYS, SALE_COLUMNS

# Validation rules of the raw feed, in reporting order: reason -> broken when.
RAW_RULES = {
    "null_branch_id": lambda: F.col("Branch_ID").isNull(),
    "null_dealer_id": lambda: F.col("Dealer_ID").isNull(),
    "null_model_id": lambda: F.col("Model_ID").isNull(),
    "null_date_id": lambda: F.col("Date_ID").isNull(),
    "null_revenue": lambda: F.col("Revenue").isNull(),
    "null_units": lambda: F.col("Units_sold").isNull(),
    "zero_units": lambda: F.col("Units_sold") == 0,
    "year_mismatch": lambda: (F.col("Year").isNotNull() & F.col("Date_ID").rlike(r"^DT[0-9]{8}\z")
                              & (F.col("Year") != F.substring("Date_ID", 3, 4).cast("int"))),
}


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken rules, in rule order."""
    flags = [F.when(F.coalesce(rule(), F.lit(False)), F.lit(name)) for name, rule in RAW_RULES.items()]
    return raw.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, valid rows unchanged)."""
    tagged = with_reasons(raw)
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def late_rows_by_load(raw: DataFrame, first_year: int = 2019) -> DataFrame:
    """Per delivery: rows, late rows (sale date before the delivery's quarter),
    rows with an unreadable date and the largest lateness in days."""
    start = quarter_start("load_id", first_year)
    sold = sale_date("Date_ID")
    late = sold.isNotNull() & (sold < start)
    return (raw.select("load_id", sold.alias("_sold"), start.alias("_start"), late.alias("_late"))
            .groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
                 F.count(F.when(F.col("_sold").isNull(), 1)).alias("unknown_date_rows"),
                 F.max(F.when(F.col("_late"), F.datediff("_start", "_sold"))).cast("int")
                 .alias("max_days_late")))


def load_column_profile(raw: DataFrame) -> DataFrame:
    """Per delivery and source column: rows, share of NULLs beside the share in the
    delivery before, exact distinct values, and those no earlier delivery had.

    The columns are unpivoted, so the feed is read once, and equal values are
    counted in each task before the shuffle. The windows see one row per delivery.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in SALE_COLUMNS]))
    counted = (raw.select("load_id", cells.alias("_c")).select("load_id", "_c.*")
               .groupBy("column_name", "value", "load_id").agg(F.count(F.lit(1)).alias("_n")))
    first = F.min("load_id").over(Window.partitionBy("column_name", "value"))
    profile = (counted.withColumn("_first", first).groupBy("load_id", "column_name")
               .agg(F.sum("_n").alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
                    F.count("value").alias("distinct_values"),
                    F.count(F.when(F.col("_first") == F.col("load_id"), F.col("value"))).alias("unseen_values")))
    before = Window.partitionBy("column_name").orderBy("load_id")
    return (profile.withColumn("null_share", F.col("_nulls") / F.col("row_count"))
            .select("load_id", "column_name", "row_count", "null_share",
                    F.lag("null_share").over(before).alias("previous_null_share"),
                    "distinct_values", "unseen_values"))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Groups of rows equal on the nine source columns (NULL equal to NULL) that
    occur more than once, with copies and distinct deliveries."""
    return (raw.groupBy(*SALE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("load_id").alias("loads"))
            .where(F.col("copies") > 1))


def restated_fact_keys(raw: DataFrame) -> DataFrame:
    """Sale keys delivered in more than one delivery."""
    keys = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]
    rows = raw.where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull()
                     & F.col("Model_ID").isNotNull() & F.col("Date_ID").isNotNull())
    # Counting distinct values doubles the rows, so keys of a single delivery go first.
    restated = rows.groupBy(*keys).agg(F.min("load_id").alias("_first"), F.max("load_id").alias("_last")).where("_first < _last")
    return (rows.join(restated.hint("shuffle_hash"), keys, "left_semi").groupBy(*keys)
            .agg(F.countDistinct("load_id").alias("n_loads"),
                 F.min("load_id").alias("first_load"), F.max("load_id").alias("last_load"),
                 F.countDistinct("Revenue").alias("n_revenues"))
            .where(F.col("n_loads") >= 2))


def _member_names(raw: DataFrame) -> DataFrame:
    """One row per raw row and member kind: ``member_type`` ('branch' or
    'dealer'), ``business_key``, ``name`` and ``load_id``, from one scan."""
    pairs = F.array(*[F.struct(F.lit(kind).alias("member_type"), F.col(key).alias("business_key"),
                               F.col(name).alias("name"), F.col("load_id"))
                      for kind, key, name in (("branch", "Branch_ID", "BranchName"),
                                              ("dealer", "Dealer_ID", "DealerName"))])
    return (raw.select(F.inline(pairs))
            .where(F.col("business_key").isNotNull() & F.col("name").isNotNull()))


def member_name_conflicts(raw: DataFrame) -> DataFrame:
    """Branches and dealers seen under two or more distinct non-NULL names.
    Distinct (key, name) pairs are aggregated first, so the name arrays only
    hold distinct names."""
    pairs = _member_names(raw).select("member_type", "business_key", "name").distinct()
    return (pairs.groupBy("member_type", "business_key")
            .agg(F.sort_array(F.collect_list("name")).alias("names"))
            .select("member_type", "business_key", "names",
                    F.size("names").cast("long").alias("n_names"))
            .where(F.col("n_names") >= 2))


def _unpivot(df: DataFrame, columns: Mapping[str, str], value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and entry of ``columns`` (dimension -> column):
    ``dimension``, ``value`` and the ``keep`` columns. Lets one scan and one
    shuffle serve all four dimensions."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias(value), *[F.col(k) for k in keep])
                      for d, c in columns.items()])
    return df.select(F.inline(pairs))


def new_members_per_load(raw: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Per dimension and delivery: members first seen in that delivery that are
    not stored. Every delivery present appears, zero counts included."""
    bks = {spec.name: spec.business_key for spec in SALES_DIMENSIONS}
    first = (_unpivot(raw, bks, "bk", keep=("load_id",)).where(F.col("bk").isNotNull())
             .groupBy("dimension", "bk").agg(F.min("load_id").alias("load_id")))
    known = None
    for spec in SALES_DIMENSIONS:
        part = stored[spec.name].select(F.lit(spec.name).alias("dimension"),
                                        F.col(spec.business_key).alias("bk"))
        known = part if known is None else known.unionByName(part)
    counts = (first.join(known, ["dimension", "bk"], "left_anti")
              .groupBy("dimension", "load_id").agg(F.count(F.lit(1)).alias("new_members")))
    # Every (dimension, delivery) pair, from the distinct deliveries unpivoted.
    grid = _unpivot(raw.select("load_id").distinct(), {d: "load_id" for d in bks}, "load_id")
    return (grid.join(counts, ["dimension", "load_id"], "left")
            .select("dimension", "load_id",
                    F.coalesce("new_members", F.lit(0)).cast("long").alias("new_members")))


def fact_orphan_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per dimension: fact rows, rows with a NULL key and rows whose key is not
    in the dimension. One scan of the facts: keys are unpivoted and counted per
    (dimension, key) before the lookup."""
    keys = {spec.name: spec.key for spec in SALES_DIMENSIONS}
    per_key = (_unpivot(fact, keys, "key").groupBy("dimension", "key")
               .agg(F.count(F.lit(1)).alias("_n")))
    known = None
    for spec in SALES_DIMENSIONS:
        part = (dims[spec.name].select(F.lit(spec.name).alias("dimension"), F.col(spec.key).alias("key"))
                .where(F.col("key").isNotNull()))
        known = part if known is None else known.unionByName(part)
    known = known.distinct().withColumn("_known", F.lit(True))
    looked = per_key.join(known, ["dimension", "key"], "left")
    counts = looked.groupBy("dimension").agg(
        F.sum("_n").alias("fact_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("_known").isNull(), F.col("_n"))
              .otherwise(0)).alias("orphan_keys"))
    names = fact.sparkSession.createDataFrame([(d,) for d in keys], "dimension string")
    return (names.join(counts, "dimension", "left")
            .select("dimension", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ("fact_rows", "null_keys", "orphan_keys")]))


def dimension_integrity(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Uniqueness and NULL checks of each dimension's business and surrogate keys."""
    parts = []
    for spec in SALES_DIMENSIONS:
        bk, key = spec.business_key, spec.key
        parts.append(dims[spec.name].agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(bk).alias("distinct_business_keys"),
            F.countDistinct(key).alias("distinct_keys"),
            F.count(F.when(F.col(bk).isNull(), 1)).alias("null_business_keys"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
            F.min(key).cast("long").alias("min_key"), F.max(key).cast("long").alias("max_key"))
            .select(F.lit(spec.name).alias("dimension"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", *[F.col(c).cast("long").alias(c) for c in
                                     ("row_count", "distinct_business_keys", "distinct_keys",
                                      "null_business_keys", "null_keys", "min_key", "max_key")])


def fact_reconciliation(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing silver and fact row counts, revenue and units, with the
    fact rows holding a NULL key. Each side is a one-row aggregate; they are
    stacked and folded into one row, with no join."""
    any_null = F.lit(False)
    for k in FACT_KEYS:
        any_null = any_null | F.col(k).isNull()
    names = ["silver_rows", "silver_revenue", "silver_units",
             "fact_rows", "fact_revenue", "fact_units", "null_key_rows"]
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"),
                   F.sum("Revenue").cast("long").alias("silver_revenue"),
                   F.sum("Units_sold").cast("long").alias("silver_units"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("Revenue").cast("long").alias("fact_revenue"),
                 F.sum("Units_sold").cast("long").alias("fact_units"),
                 F.count(F.when(any_null, 1)).alias("null_key_rows"))
    stacked = s.unionByName(f, allowMissingColumns=True)
    return (stacked.agg(*[F.max(c).alias(c) for c in names])
            .select("silver_rows", "fact_rows", "silver_revenue", "fact_revenue",
                    "silver_units", "fact_units", "null_key_rows"))


def member_name_history(raw: DataFrame) -> DataFrame:
    """Every non-NULL name each branch and dealer was delivered under, with the
    first and last delivery that used it and its rows: the audit trail of the
    names an SCD Type 1 dimension overwrites. One scan, one partial aggregate."""
    return (_member_names(raw).groupBy("member_type", "business_key", "name")
            .agg(F.min("load_id").alias("first_load"), F.max("load_id").alias("last_load"),
                 F.count(F.lit(1)).alias("row_count")))

"""Small stored summaries of each delivery, which answer questions about any range of
deliveries, or compare two of them, without reading the feed again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions import safe_ratio
from starflow.plans.pipeline import delivery_numbers
from starflow.sources.tables import PART, TableStore

# Distinct counts are within 0.8 % (one standard error), shares of prices within 0.4 %.
HLL_LOG_SIZE = 14
KLL_SIZE = 800

# Two price distributions are compared at this many steps of their shares.
STEPS = 200


class LoadSummaries:
    """One row per delivery and value of ``by``: the number of sales lines and of
    priced ones, a HyperLogLog sketch of the dealers and a quantile sketch of the unit
    prices. A delivery's summary is a part of its own in the stored table."""

    def __init__(self, store: TableStore, table: str, by: str):
        self.store, self.table, self.by = store, table, by

    def add(self, rows: DataFrame) -> None:
        """Summarise the deliveries of ``rows``. One summarised before is replaced;
        the others stay as they are."""
        summary = (rows.withColumn("_price", safe_ratio("Revenue", "Units_sold"))
                   .groupBy("load_id", self.by)
                   .agg(F.count(F.lit(1)).alias("sales_lines"), F.count("_price").alias("priced_lines"),
                        F.hll_sketch_agg("Dealer_ID", HLL_LOG_SIZE).alias("dealers"),
                        F.kll_sketch_agg_double("_price", KLL_SIZE).alias("prices")))
        staged = self.store.stage(summary)
        try:
            new = self.store.spark.read.schema(summary.schema).parquet(staged)
            loads = {str(r[0]) for r in new.select("load_id").distinct().collect()}
            kept = self.store.split_folders(self.table, loads)[1]
            self.store.write(new.withColumn(PART, F.col("load_id").cast("string")), self.table, keep=kept)
        finally:
            self.store.remove_staged(staged)

    def read(self) -> DataFrame:
        return self.store.read(self.table)


def load_ranges(summaries: DataFrame, by: str) -> DataFrame:
    """Sales lines, estimated distinct dealers and median unit price of every non-NULL
    ``by`` over every range of deliveries in which it has lines, from the summaries alone."""
    loads = F.array(*[F.lit(k).cast("long") for k in delivery_numbers(summaries)])
    spread = (summaries.where(F.col(by).isNotNull())
              .withColumn("first_load", F.explode(F.filter(loads, lambda k: k <= F.col("load_id"))))
              .withColumn("last_load", F.explode(F.filter(loads, lambda k: k >= F.col("load_id")))))
    merged = (spread.groupBy(by, "first_load", "last_load")
              .agg(F.sum("sales_lines").alias("sales_lines"), F.sum("priced_lines").alias("_priced"),
                   F.hll_union_agg("dealers").alias("_dealers"), F.kll_merge_agg_double("prices").alias("_prices")))
    median = F.when(F.col("_priced") > 0, F.kll_sketch_get_quantile_double("_prices", F.lit(0.5)))
    return merged.select(by, "first_load", "last_load", "sales_lines",
                         F.hll_sketch_estimate("_dealers").cast("double").alias("dealers"),
                         median.alias("median_unit_price"))


def price_drift(summaries: DataFrame, by: str) -> DataFrame:
    """Each delivery's unit prices per ``by`` beside those of the delivery before that has
    any: the largest difference between their shares of prices at or below a value
    (0 to 1, within 0.02), and whether it is more than chance explains.

    Each distribution is taken as its quantiles at equal steps: the share at or below a
    value is then known to one step, 1/200, beside the sketch's own error."""
    before = Window.partitionBy(by).orderBy("load_id")
    steps = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    priced = (summaries.where("priced_lines > 0")
              .withColumn("_now", F.kll_sketch_get_quantile_double("prices", steps)).drop("prices", "dealers")
              .withColumn("previous_load", F.lag("load_id").over(before))
              .withColumn("_m", F.lag("priced_lines").over(before)).withColumn("_old", F.lag("_now").over(before)))
    share = "greatest(size(filter({}, q -> q <= x)) - 1, 0)"
    gaps = F.expr(f"transform(concat(_now, _old), x -> abs({share.format('_now')} - {share.format('_old')}))")
    limit = 0.1 + 1.63 * F.sqrt(1 / F.col("priced_lines") + 1 / F.col("_m"))
    return (priced.withColumn("price_distance", F.array_max(gaps) / STEPS)
            .select("load_id", by, "priced_lines", "previous_load", "price_distance",
                    (F.col("price_distance") > limit).alias("drifted")))

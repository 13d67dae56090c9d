"""A monthly branch report that follows the fact table merge by merge.

A merge writes some parts of the fact table anew, or adds rows that take the place of
stored ones, and keeps the rest. The rows it brought count plus one, those that they
replaced minus one: their sums are the change of every figure.
So the report never reads the whole fact table again, and needs no hook in the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions import sale_date
from starflow.plans.pipeline import SalesPipeline
from starflow.plans.specs import DIM_BRANCH, DIM_DATE, FACT_TABLE
from starflow.sources import storage
from starflow.sources.schemas import FACT_SCHEMA
from starflow.sources.tables import PART, Version

# Sums with the number of their non-NULL values: a sum without any is NULL.
SUMS = ["lines", "units_known", "units_sum", "revenue_known", "revenue_sum"]
GROUP = ["month", "Branch_ID"]
REPORT_SCHEMA = "month DATE, Branch_ID STRING, " + ", ".join(f"{c} LONG" for c in SUMS)
CHANGES_SCHEMA = ("load_id LONG, month DATE, Branch_ID STRING, lines_before LONG, lines_after LONG, "
                  "units_before LONG, units_after LONG, revenue_before LONG, revenue_after LONG")


def _total(sums: DataFrame, by: list[str]) -> DataFrame:
    return sums.groupBy(*by).agg(*[F.sum(c).alias(c) for c in SUMS])


class BranchMonths:
    """The report (``branch_months``: lines, units and revenue per month and branch)
    and the log of its changes (``branch_month_changes``), kept as gold tables
    beside the star. It starts from the fact table as it stands."""

    def __init__(self, pipeline: SalesPipeline, report: str = "branch_months", log: str = "branch_month_changes"):
        self.pipeline, self.store, self.spark = pipeline, pipeline.store, pipeline.spark
        self.report, self.log = report, log
        if self.store.current(report) is None:
            self._commit(self._sums([], self.store.folders(FACT_TABLE)), self.store.current(FACT_TABLE).number)

    def _commit(self, sums: DataFrame, fact_version: int) -> None:
        # In place of deliveries, the report records the fact version it shows.
        self.store.write(sums.where("lines <> 0"), self.report, [fact_version])

    def _sums(self, gone: list[str], new: list[str]) -> DataFrame:
        """The report's sums over a fact table of the folders ``new`` less those over the
        version before it, ``gone``. They are summed by key first, so the lookups meet few rows."""
        facts = self.store.difference(FACT_TABLE, gone, new, FACT_SCHEMA)
        known = [F.when(F.col(c).isNotNull(), F.col("_sign")).otherwise(0) for c in ("Units_sold", "Revenue")]
        signed = [F.coalesce(F.col("_sign") * F.col(c), F.lit(0)) for c in ("Units_sold", "Revenue")]
        values = [F.col("_sign"), known[0], signed[0], known[1], signed[1]]
        by_key = (facts.select("dim_date_key", "dim_branch_key", *[v.cast("long").alias(c) for v, c in zip(values, SUMS)])
                  .transform(_total, ["dim_date_key", "dim_branch_key"])
                  .where(" OR ".join(f"{c} <> 0" for c in SUMS)))
        for spec in (DIM_DATE, DIM_BRANCH):
            by_key = by_key.join(self.pipeline.table(spec.name).select(spec.key, spec.business_key), spec.key, "left")
        month = F.trunc(sale_date("Date_ID"), "month").alias("month")
        return _total(by_key.select(month, "Branch_ID", *SUMS), GROUP)

    def figures(self) -> DataFrame:
        """The report as published."""
        return self.store.read(self.report).select(*GROUP, "lines", *[
            F.when(F.col(f"{c}_known") > 0, F.col(f"{c}_sum")).alias(c) for c in ("units", "revenue")])

    def changes(self) -> DataFrame:
        """The log: one row per delivery and figure row that it changed."""
        return self.store.read_or_empty(self.log, self.spark.createDataFrame([], CHANGES_SCHEMA).schema)

    def update(self, load_id: int) -> None:
        """Bring the report up to the fact table's current version, and log the changed
        figures under ``load_id``, the delivery merged since the last call.

        The log is committed first, in a part named after the fact version: a run that
        stopped between the two writes the same part again."""
        shown, fact = max(self.store.applied_loads(self.report)), self.store.current(FACT_TABLE)
        if shown == fact.number:
            return
        before = self.store.folders(FACT_TABLE, Version(shown, f"{self.store.table_root(FACT_TABLE)}/v{shown:08d}"))
        staged = self.store.stage(self._sums(before, self.store.folders(FACT_TABLE)))
        try:
            delta = self.spark.read.schema(REPORT_SCHEMA).parquet(staged)
            old = self.store.read(self.report)
            sides = (old.select(*GROUP, *SUMS, F.lit(0).alias("_new"))
                     .unionByName(delta.select(*GROUP, *SUMS, F.lit(1).alias("_new"))))
            sums = [F.sum(F.when(F.col("_new") == 0, F.col(c)).otherwise(0)).alias(f"{c}_before") for c in SUMS]
            both = sides.groupBy(*GROUP).agg(F.max("_new").alias("_new"), *sums, *[F.sum(c).alias(f"{c}_after") for c in SUMS])

            def shown_as(name: str, side: str):
                if name == "lines":
                    return F.col(f"lines_{side}")
                return F.when(F.col(f"{name}_known_{side}") > 0, F.col(f"{name}_sum_{side}"))

            figures = [shown_as(n, side).alias(f"{n}_{side}") for n in ("lines", "units", "revenue") for side in ("before", "after")]
            same = " AND ".join(f"{n}_before <=> {n}_after" for n in ("lines", "units", "revenue"))
            changed = both.where("_new = 1").select(F.lit(load_id).cast("long").alias("load_id"), *GROUP, *figures).where(f"NOT ({same})")
            earlier = [f for f in self.store.folders(self.log) if not f.endswith(f"/{PART}={fact.number}")]
            self.store.write(changed.withColumn(PART, F.lit(str(fact.number))), self.log, keep=earlier)
            self._commit(_total(sides, GROUP), fact.number)
        finally:
            storage.remove_own_output(self.spark, staged)

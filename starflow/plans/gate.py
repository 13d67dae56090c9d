"""Audit deliveries before they are published: faulty ones are held back whole, the
rest is loaded into the gold star.

A delivery is faulty if one of the star's business keys is missing (NULL) in more
than ``MOST_MISSING_PERCENT`` of its rows. Its rows go to the folder ``held_back``
of the gold namespace, with the columns that failed, and no gold table sees them.
The delivery then counts as not applied, so a corrected one can be loaded under its
number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.plans.pipeline import SalesPipeline
from starflow.plans.specs import GOLD_TABLES, SALES_DIMENSIONS
from starflow.sources import storage
from starflow.sources.files import write_partitions

MOST_MISSING_PERCENT = 5
BUSINESS_KEYS = tuple(spec.business_key for spec in SALES_DIMENSIONS)


def audit_loads(raw: DataFrame, columns: Sequence[str] = BUSINESS_KEYS,
                most_missing_percent: int = MOST_MISSING_PERCENT) -> DataFrame:
    """One row per delivery: ``load_id`` and ``failed_columns``, those of ``columns``
    that are NULL in more than ``most_missing_percent`` of its rows. An empty string
    is a value. The share is compared in whole numbers, so a delivery exactly at the
    limit passes."""
    failed = [F.when(F.count_if(F.col(c).isNull()) * 100 > F.count(F.lit(1)) * most_missing_percent, F.lit(c))
              for c in columns]
    return raw.groupBy("load_id").agg(F.array_compact(F.array(*failed)).alias("failed_columns"))


def held_back_path(pipeline: SalesPipeline) -> str:
    return pipeline.store.table_root("held_back")


def held_back(pipeline: SalesPipeline) -> DataFrame | None:
    """The rows of every delivery held back so far, or None if there was none."""
    path = held_back_path(pipeline)
    return pipeline.spark.read.parquet(path) if storage.exists(pipeline.spark, path) else None


def load_audited(pipeline: SalesPipeline, raw: DataFrame, loads_per_commit: int | None = 1,
                 write_silver: bool = True) -> dict[int, list[str]]:
    """Apply the deliveries of ``raw`` that pass the audit and that the gold tables do
    not hold yet, in ascending ``load_id``. Returns the failed columns of each delivery
    held back. One scan audits all deliveries, before any of their rows are merged."""
    verdicts = {r.load_id: list(r.failed_columns)
                for r in audit_loads(raw).where("load_id IS NOT NULL").collect()}
    verdicts = {k: failed for k, failed in verdicts.items() if not pipeline.is_applied(k, GOLD_TABLES)}
    faulty = {k: failed for k, failed in sorted(verdicts.items()) if failed}
    if faulty:
        reasons = pipeline.spark.createDataFrame(list(faulty.items()), "load_id long, failed_columns array<string>")
        rows = raw.where(F.col("load_id").isin(list(faulty))).join(reasons, "load_id")
        write_partitions(rows, held_back_path(pipeline), ["load_id"])
    pipeline.run_incremental(raw, write_silver=write_silver, loads_per_commit=loads_per_commit,
                             load_ids=[k for k in verdicts if k not in faulty])
    return faulty

"""Dimensions with history (SCD Type 2): a member gets a new version whenever a
delivery brings another name for it, and each version carries the sales delivered
while it was valid.

Deliveries are merged in ascending ``load_id``, any number at once. The sales rows
are first reduced to one row per member and delivery, so a member that holds a third
of all rows is combined where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.operators.members import latest_value
from starflow.plans.pipeline import delivery_numbers
from starflow.plans.specs import DimensionSpec
from starflow.sources.tables import TableStore

HISTORY_SCHEMA = ("business_key string, name string, valid_from_load long, valid_to_load long, "
                  "sales_lines long, revenue long")
COLUMNS = [field.split()[0] for field in HISTORY_SCHEMA.split(", ")]


def first_versions(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One version per member of a dimension without history, valid since ever."""
    nothing = F.lit(None).cast("long")
    return dimension.select(
        F.col(spec.business_key).alias("business_key"), F.col(spec.attributes[0]).alias("name"),
        nothing.alias("valid_from_load"), nothing.alias("valid_to_load"),
        F.lit(0).cast("long").alias("sales_lines"), nothing.alias("revenue"))


def delivered_names(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each member's name in each delivery (its latest one there that is not NULL), with
    the number and the revenue of its sales lines."""
    by_name = (rows.where(F.col(spec.business_key).isNotNull())
               .groupBy(F.col(spec.business_key).alias("business_key"), "load_id", F.col(spec.attributes[0]).alias("name"))
               .agg(F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("sales_lines"),
                    F.sum("Revenue").alias("revenue")))
    return by_name.groupBy("business_key", "load_id").agg(
        latest_value("name").alias("name"), F.sum("sales_lines").alias("sales_lines"), F.sum("revenue").alias("revenue"))


def merge_history(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Continue the ``stored`` versions with deliveries later than all of them, given as
    :func:`delivered_names`. Names are compared exactly, NULL equal to NULL. Only the
    current version of a member can change; ended ones stay as they are."""
    current = stored.where(F.col("valid_to_load").isNull()).select(
        "business_key", F.col("valid_from_load").alias("load_id"), "name", "sales_lines", "revenue", F.lit(0).alias("_step"))
    steps = current.unionByName(delivered.withColumn("_step", F.lit(1)))
    in_order = Window.partitionBy("business_key").orderBy("_step", "load_id")
    begins = (F.row_number().over(in_order) == 1) | ~F.col("name").eqNullSafe(F.lag("name").over(in_order))
    steps = steps.withColumn("_begins", begins).withColumn("_version", F.count_if("_begins").over(in_order))
    versions = steps.groupBy("business_key", "_version").agg(
        F.max("name").alias("name"), F.max(F.when(F.col("_begins"), F.col("load_id"))).alias("valid_from_load"),
        F.sum("sales_lines").alias("sales_lines"), F.sum("revenue").alias("revenue"))
    following = F.lead("valid_from_load").over(Window.partitionBy("business_key").orderBy("_version"))
    ended = stored.where(F.col("valid_to_load").isNotNull())
    return ended.select(*COLUMNS).unionByName(versions.withColumn("valid_to_load", following).select(*COLUMNS))


class DimensionHistory:
    """The stored history of one dimension: the gold table ``<dimension>_history``."""

    def __init__(self, store: TableStore, spec: DimensionSpec):
        self.store, self.spec, self.table = store, spec, f"{spec.name}_history"

    def read(self) -> DataFrame:
        """All versions; none before the first write."""
        found = self.store.read(self.table)
        return self.store.spark.createDataFrame([], HISTORY_SCHEMA) if found is None else found.select(*COLUMNS)

    def start(self, dimension: DataFrame) -> None:
        """Begin the history with the members of a dimension as stored today."""
        self.store.write(first_versions(dimension, self.spec), self.table, afresh=True)

    def add(self, raw: DataFrame) -> None:
        """Merge the deliveries of ``raw`` that the history does not hold yet. One that is
        older than a merged delivery would change versions that have ended, which is a
        ``ValueError``: start the history again for it."""
        held = self.store.applied_loads(self.table)
        fresh = [k for k in delivery_numbers(raw) if k not in held]
        if not fresh:
            return
        if held and fresh[0] < max(held):
            raise ValueError(f"delivery {fresh[0]} is older than delivery {max(held)}, which {self.table} holds")
        delivered = delivered_names(raw.where(F.col("load_id").isin(fresh)), self.spec)
        self.store.write(merge_history(self.read(), delivered), self.table, held | set(fresh))

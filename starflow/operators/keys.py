"""Surrogate keys: the stored maximum and dense, deterministic new keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions import md5_hex

# Hex digits of the MD5 used to spread new members over numbering buckets:
# 3 digits give 4096 buckets, so the offsets table stays small and bounded.
KEY_BUCKET_DIGITS = 3


def max_key(dim: DataFrame, key: str) -> DataFrame:
    """One row, ``max_key``: the highest non-NULL key, 0 for an empty dimension."""
    return dim.agg(F.coalesce(F.max(F.col(key)), F.lit(0)).cast("long").alias("max_key"))


def _starts(counts: DataFrame, group: Sequence[str], base: DataFrame) -> DataFrame:
    """``_off``: the base plus the counts ``_n`` of all groups before each group.
    The base enters as a first row (_s = 0) of the running sum."""
    first = base.select(*[F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in group],
                        "_n", F.lit(0).alias("_s"))
    before = Window.orderBy("_s", *group).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("_s", F.lit(1)).unionByName(first)
            .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .where(F.col("_s") == 1).select(*group, "_off"))


def assign_keys(new: DataFrame, business_key: str, key: str, base: DataFrame | int = 0,
                order_first: Sequence[str] = (), digits: int = KEY_BUCKET_DIGITS) -> DataFrame:
    """Number the rows of ``new`` ``base+1, base+2, ...`` in ascending order of
    ``order_first`` columns, then the lower-case hex MD5 of the business key,
    then the key itself.

    ``new`` must hold one row per business key. ``base`` is a number or a
    one-row frame with column ``max_key`` (see :func:`max_key`); it stays in the
    plan, so nothing is fetched to the driver.

    The numbering never puts all members in one task: each member falls in a
    bucket named by the first ``digits`` hex digits of its MD5, rows are
    numbered within their bucket, and each bucket adds the number of members in
    the buckets before it. Without ``order_first`` that offsets table has at most
    ``16**digits`` rows and is broadcast. With it, the table has as many rows per
    group: each group sums its buckets on its own, only the groups' totals are
    summed in one task, and Spark chooses the join by size.
    """
    order_first = list(order_first)
    tagged = (new.withColumn("_h", md5_hex(business_key))
                 .withColumn("_b", F.substring("_h", 1, digits)))
    group = [*order_first, "_b"]
    counts = tagged.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    if isinstance(base, int):
        base_df = new.sparkSession.range(1).select(F.lit(base).cast("long").alias("_n"))
    else:
        base_df = base.select(F.col("max_key").cast("long").alias("_n"))
    if order_first:
        totals = _starts(counts.groupBy(*order_first).agg(F.sum("_n").alias("_n")), order_first, base_df)
        earlier = Window.partitionBy(*order_first).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (counts.withColumn("_in", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                   .join(totals, order_first)
                   .select(*group, (F.col("_off") + F.col("_in")).alias("_off")))
    else:
        offsets = F.broadcast(_starts(counts, group, base_df))
    within = Window.partitionBy(*group).orderBy("_h", business_key)
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    joined = numbered.join(offsets, group, "inner")
    return (joined.withColumn(key, (F.col("_off") + F.col("_rn")).cast("long"))
                  .drop("_h", "_b", "_rn", "_off"))

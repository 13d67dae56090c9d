"""A small copy of the gold star for development that stays whole: a fixed share of
each branch's facts, with every dimension member that they refer to.

Every fact row gets a hash that serves as its lot; a branch's lowest lots are drawn.
The lots depend on the rows alone, so each run draws the same ones, however the rows
are ordered or stored. To find a branch's highest drawn lot without sorting the
branch, its lots are counted in ``SLICES`` slices first. Only the drawn slices are
then sorted, each on its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.plans.facts import with_part
from starflow.plans.specs import FACT_TABLE, DimensionSpec
from starflow.sources.schemas import FACT_COLUMNS, FACT_SCHEMA
from starflow.sources.tables import TableStore

SLICE_BITS = 14
SLICES = 1 << SLICE_BITS
# Copies of one row that are numbered together, which bounds the array they come from.
COPIES = 4096


def with_lots(rows: DataFrame) -> DataFrame:
    """Every row with a lot of its own (``_lot``), copies of a row included, and the
    slice of its lot (``_slice``)."""
    names = rows.columns
    counted = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    blocks = counted.withColumn("_block", F.explode(F.expr(f"sequence(0L, (_copies - 1) div {COPIES})")))
    copies = blocks.withColumn("_copy", F.explode(F.expr(
        f"sequence(_block * {COPIES}, least(_copies, (_block + 1) * {COPIES}) - 1)")))
    # The hash skips NULLs, so it also takes which columns are NULL.
    lot = F.xxhash64(*names, *[F.col(c).isNull() for c in names], "_copy")
    return (copies.select(*names, "_copy", lot.alias("_lot"))
            .withColumn("_slice", F.shiftrightunsigned("_lot", 64 - SLICE_BITS)))


def draw_share(rows: DataFrame, stratum: str, one_in: int = 100) -> DataFrame:
    """Of the ``n`` rows of each ``stratum`` value (NULL included), ``n / one_in`` rows
    rounded up, drawn by chance."""
    lots = with_lots(rows)
    whole = Window.partitionBy("_stratum")
    sizes = lots.groupBy(F.col(stratum).alias("_stratum"), "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    wanted = F.expr(f"(_all + {one_in - 1}) div {one_in}")
    last = (sizes.withColumn("_all", F.sum("_rows").over(whole))
            .withColumn("_before", F.sum("_rows").over(whole.orderBy("_slice")) - F.col("_rows"))
            .withColumn("_left", wanted - F.col("_before"))
            .where("_left > 0 AND _left <= _rows")
            .select("_stratum", F.col("_slice").alias("_last"), "_left"))
    met = lots.join(last, F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_slice") <= F.col("_last")))
    place = F.row_number().over(Window.partitionBy(stratum, "_slice").orderBy("_lot", *rows.columns, "_copy"))
    return met.withColumn("_place", place).where("_slice < _last OR _place <= _left").select(*rows.columns)


def write_star_sample(store: TableStore, facts: DataFrame, dims: Mapping[DimensionSpec, DataFrame],
                      one_in: int = 100) -> None:
    """Write the small fact table, then the dimension members it refers to, unchanged,
    as the tables of ``store``, which is the copy's own namespace."""
    store.write(with_part(draw_share(facts.select(*FACT_COLUMNS), "dim_branch_key", one_in)), FACT_TABLE, afresh=True)
    drawn = store.read(FACT_TABLE, FACT_SCHEMA)
    for spec, dimension in dims.items():
        members = dimension.join(drawn.select(spec.key), spec.key, "left_semi")
        store.write(members.select(*spec.columns), spec.name, afresh=True)

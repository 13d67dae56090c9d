"""A fact table of one row per sales line, for a feed whose lines carry an id.

A line delivered again replaces only itself, whatever keys it now has, and two
sales with the same four keys stay two rows. The table is stored in parts by line
id, so a restated line stays in its part even when its date changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.merge import match_keys
from starflow.plans import facts as fact_plans
from starflow.plans.facts import fact_rows
from starflow.plans.pipeline import SalesPipeline, delivery_numbers
from starflow.plans.specs import SALES_DIMENSIONS
from starflow.sources import storage
from starflow.sources.schemas import FACT_COLUMNS, LINE_FACT_SCHEMA, RAW_COLUMNS
from starflow.sources.tables import PART

LINE_TABLE = "sales_lines"

# Neighbouring line ids per part, and the most parts there are, however the ids are
# scattered. Where ids ascend, a delivery's new lines share few parts.
LINES_PER_PART = 1_000_000
LINE_PARTS = 256


def with_line_part(lines: DataFrame) -> DataFrame:
    """Add the part that stores each row. It depends on the line id alone."""
    part = F.expr(f"pmod(line_id div {LINES_PER_PART}, {LINE_PARTS})").cast("string")
    return lines.withColumn(PART, F.coalesce(part, F.lit("none")))


def last_changes(facts: DataFrame) -> DataFrame:
    """One fact row per line: its last delivery's row with the highest
    ``change_id``, taken whole, NULLs included."""
    newest = F.max_by(F.struct(*FACT_COLUMNS), F.struct("load_id", "change_id"))
    return facts.groupBy("line_id").agg(newest.alias("_row")).select("line_id", "_row.*")


def load_lines(pipeline: SalesPipeline, lines: DataFrame) -> None:
    """Apply the deliveries of a feed with ``line_id`` and ``change_id`` in ascending
    ``load_id``, those already applied excepted: for each, first the dimensions,
    then the lines are committed."""
    dimensions = [spec.name for spec in SALES_DIMENSIONS]
    with pipeline.split_feed(lines) as feed:
        for load in delivery_numbers(feed):
            pipeline.run_incremental(feed.select(*RAW_COLUMNS), dimensions, write_silver=False, load_ids=[load])
            if load not in pipeline.store.applied_loads(LINE_TABLE):
                merge_lines(pipeline, feed, load)


def merge_lines(pipeline: SalesPipeline, lines: DataFrame, load_id: int) -> None:
    """Merge a delivery into the stored lines. Later deliveries that the table already
    holds are merged again with it, so a late delivery never hides newer rows.

    A small delivery rewrites the parts of its lines. A large one is added beside the
    stored rows, which it replaces when they are read, so its merge costs what the
    delivery does, however large the table is.
    """
    store, spark = pipeline.store, pipeline.spark
    applied = store.applied_loads(LINE_TABLE)
    rows = lines.where(F.col("load_id").isin([load_id, *(k for k in applied if k > load_id)]))
    facts = fact_rows(rows, pipeline.dimensions(), keep=("line_id", "load_id", "change_id"))
    staged = store.stage(with_line_part(last_changes(facts)))
    try:
        batch = spark.read.schema(f"{LINE_FACT_SCHEMA.toDDL()}, {PART} STRING").parquet(staged)
        sizes = {r[0]: r[1] for r in batch.groupBy(PART).count().collect()}
        touched, kept = store.split_folders(LINE_TABLE, sizes)
        if not touched:
            store.write(batch, LINE_TABLE, applied | {load_id}, kept)
        elif sum(sizes.values()) > fact_plans.FACT_KEY_BROADCAST_ROWS:
            store.write(batch, LINE_TABLE, applied | {load_id}, kept + touched, replaces=["line_id"])
        else:
            old = store.read_folders(LINE_TABLE, touched, LINE_FACT_SCHEMA)
            merged = match_keys(old, batch, ["line_id"], "left_anti", True).unionByName(batch.drop(PART))
            store.write(with_line_part(merged), LINE_TABLE, applied | {load_id}, kept)
    finally:
        storage.remove_own_output(spark, staged)

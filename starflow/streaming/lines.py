"""One silver folder for a stream of sales lines and for batch backfills.

Both add rows through the same step, which leaves out every change that the folder
holds. So files that arrive twice, backfills that overlap the stream and restarts count
once, however late they come, and no state grows with the stream. The folder is plain
Parquet: any reader sees the rows of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.plans.silver import to_silver
from starflow.sources.files import add_new_rows
from starflow.sources.schemas import LINE_SCHEMA, LINE_SILVER_SCHEMA
from starflow.streaming.sources import raw_stream, run_until_caught_up


def add_silver_lines(lines: DataFrame, silver_path: str) -> None:
    """Add the changes of ``lines`` that the silver folder does not hold yet."""
    silver = to_silver(lines, also=["change_id", "line_id"]).select(*LINE_SILVER_SCHEMA.fieldNames())
    add_new_rows(silver, silver_path, "change_id", "load_id")


def silver_line_stream(spark: SparkSession, landing_dir: str, silver_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Add the lines of every file that has arrived, then stop. The checkpoint records
    which files were read; a batch that a stop cut short is added again in full."""
    lines = raw_stream(spark, landing_dir, max_files_per_trigger, LINE_SCHEMA)
    run_until_caught_up(lines.writeStream.foreachBatch(lambda batch, _: add_silver_lines(batch, silver_path))
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

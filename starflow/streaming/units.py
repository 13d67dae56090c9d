"""Units sold per year and branch name, kept current over the raw stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.sources import storage
from starflow.streaming.sources import raw_stream, run_until_caught_up


def _write_snapshot(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch rewrites the same snapshot folder.
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={batch_id:012d}")
    return write


def units_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Running totals of ``Units_sold`` per (Year, BranchName).

    The aggregate lives in the checkpointed state store, one row per group, so
    its size follows the number of groups, not of rows. No watermark is set:
    a late row counts whenever it arrives. Each trigger writes the complete
    totals as a snapshot named by its batch id.
    """
    totals = (raw_stream(spark, landing_dir, max_files_per_trigger)
              .groupBy("Year", "BranchName")
              .agg(F.sum("Units_sold").alias("Total_units_sold")))
    query = (totals.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_write_snapshot(out_dir))
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)
    return query


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recent committed totals."""
    epochs = [n for n in storage.list_dir_names(spark, out_dir) if n.startswith("epoch=")]
    committed = [n for n in epochs if storage.exists(spark, f"{out_dir}/{n}/_SUCCESS")]
    if not committed:
        raise LookupError(f"no committed totals under {out_dir}")
    return (spark.read.parquet(f"{out_dir}/{committed[-1]}")
            .select("Year", "BranchName", F.col("Total_units_sold").cast("long")))

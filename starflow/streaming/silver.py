"""Keep the silver folder current from the raw stream, exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starflow.plans.silver import to_silver
from starflow.sources.files import open_writers
from starflow.streaming.sources import raw_stream, run_until_caught_up


def silver_stream(spark: SparkSession, landing_dir: str, silver_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Append each arriving raw row to the silver folder with its derived
    columns, processing every file that has arrived, then stop.

    The Parquet file sink commits each micro-batch in its own log next to the
    data and the checkpoint records which files were read, so a restart never
    loses or repeats a row; readers of the folder only see committed batches.
    """
    rows = to_silver(raw_stream(spark, landing_dir, max_files_per_trigger))
    with open_writers(spark):  # a stream keeps the settings it starts with
        query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint)
                 .partitionBy("load_id")
                 .trigger(availableNow=True)
                 .start(silver_path))
    run_until_caught_up(query)
    return query

"""Upsert the gold star once per completed raw load, from the raw stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starflow.plans.pipeline import SalesPipeline
from starflow.sources import storage
from starflow.sources.files import read_parquet, write_partitions
from starflow.sources.schemas import RAW_SCHEMA
from starflow.streaming.sources import raw_stream, run_until_caught_up


class GoldStream:
    """Stage arriving raw rows, and apply each load to the gold star once it is
    complete: when rows of a later load have arrived, or when :meth:`finish`
    declares the stream ended.

    Micro-batches land in ``<pipeline root>/landing_batches`` partitioned by
    load and batch id: a replayed batch rewrites only its own partitions, the
    loads waiting to be applied are read from the folder names, and a load's
    rows are read by partition pruning. Which loads the star already holds is
    read from the table store, so a restart never applies a committed load
    twice and finishes a load that was partly applied.
    """

    def __init__(self, pipeline: SalesPipeline, checkpoint: str):
        self.pipeline = pipeline
        self.spark = pipeline.spark
        self.checkpoint = checkpoint
        self.staged_path = f"{pipeline.root}/landing_batches"

    def staged(self) -> DataFrame:
        schema = StructType([*RAW_SCHEMA.fields, StructField("batch_id", LongType(), True)])
        return read_parquet(self.spark, self.staged_path, schema).drop("batch_id")

    def staged_loads(self) -> list[int]:
        names = storage.list_dir_names(self.spark, self.staged_path)
        return sorted(int(n.split("=", 1)[1]) for n in names
                      if n.startswith("load_id=") and n != "load_id=__HIVE_DEFAULT_PARTITION__")

    def _apply_complete(self, through: int | None) -> None:
        complete = [k for k in self.staged_loads() if through is None or k < through]
        if complete:
            self.pipeline.run_incremental(self.staged(), load_ids=complete, write_silver=False)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                         self.staged_path, ["load_id", "batch_id"])
        loads = self.staged_loads()
        if loads:
            self._apply_complete(through=loads[-1])

    def run(self, landing_dir: str, max_files_per_trigger: int | None = None):
        """Process every file that has arrived, then stop."""
        self.pipeline.ensure_namespaces()
        query = (raw_stream(self.spark, landing_dir, max_files_per_trigger).writeStream
                 .option("checkpointLocation", self.checkpoint)
                 .foreachBatch(self._on_batch)
                 .trigger(availableNow=True)
                 .start())
        run_until_caught_up(query)
        return query

    def finish(self) -> None:
        """The stream has ended: apply the loads still waiting for completion."""
        self._apply_complete(through=None)

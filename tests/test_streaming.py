from collections import Counter

from pyspark.sql import functions as F

from starflow.plans.pipeline import SalesPipeline
from starflow.plans.silver import to_silver
from starflow.sources.files import read_parquet
from starflow.sources.schemas import SILVER_SCHEMA
from starflow.streaming.gold import GoldStream
from starflow.streaming.silver import silver_stream
from starflow.streaming.units import latest_snapshot, units_stream
from rows import BATCH1, BATCH2, frame


def _deliver(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_silver_stream_exactly_once_across_restarts(spark, work_dir):
    landing, out, ckpt = f"{work_dir}/landing", f"{work_dir}/silver", f"{work_dir}/ckpt"
    _deliver(frame(spark, BATCH1), landing)
    silver_stream(spark, landing, out, ckpt)
    silver_stream(spark, landing, out, ckpt)
    _deliver(frame(spark, BATCH2), landing)
    silver_stream(spark, landing, out, ckpt)
    got = Counter(map(tuple, read_parquet(spark, out, SILVER_SCHEMA).collect()))
    want = Counter(map(tuple, to_silver(frame(spark, BATCH1 + BATCH2)).collect()))
    assert got == want


def test_units_stream_counts_late_rows_once(spark, work_dir):
    landing, out, ckpt = f"{work_dir}/landing", f"{work_dir}/totals", f"{work_dir}/ckpt"
    _deliver(frame(spark, BATCH1), landing)
    units_stream(spark, landing, out, ckpt)
    _deliver(frame(spark, BATCH2), landing)
    units_stream(spark, landing, out, ckpt)
    units_stream(spark, landing, out, ckpt)
    got = {(r.Year, r.BranchName): r.Total_units_sold for r in latest_snapshot(spark, out).collect()}
    want = {(r.Year, r.BranchName): r.t for r in frame(spark, BATCH1 + BATCH2)
            .groupBy("Year", "BranchName").agg(F.sum("Units_sold").alias("t")).collect()}
    assert got == want


def test_gold_stream_applies_each_complete_load_once(spark, work_dir):
    landing = f"{work_dir}/landing"
    streamed = SalesPipeline(spark, f"{work_dir}/streamed", "gold_streamed", "silver_streamed")
    batch = SalesPipeline(spark, f"{work_dir}/batch", "gold_batch", "silver_batch")
    _deliver(frame(spark, BATCH1), landing)
    GoldStream(streamed, f"{work_dir}/ckpt").run(landing)
    assert streamed.store.current("fact_sales") is None  # load 1 is not complete yet
    _deliver(frame(spark, BATCH2), landing)
    stream = GoldStream(streamed, f"{work_dir}/ckpt")
    stream.run(landing)
    stream.finish()
    stream.finish()
    batch.run_incremental(frame(spark, BATCH1 + BATCH2))
    for name in ("dim_dealer", "dim_model", "fact_sales"):
        assert Counter(map(tuple, streamed.table(name).collect())) == \
            Counter(map(tuple, batch.table(name).collect())), name

"""Sinks and the table store: replacements are complete or not visible."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starflow.sources import storage
from starflow.sources.files import open_writers, overwrite_parquet, query_files, read_parquet, write_partitions
from starflow.sources.schemas import RAW_SCHEMA
from starflow.sources.tables import TableStore, read_or_empty, write_external_table
from rows import BATCH1, BATCH2, frame


def _failing(df):
    """The same rows, but the write fails while it runs."""
    return df.withColumn("Revenue", F.when(F.col("Revenue").isNotNull(),
                                           F.raise_error(F.lit("write failed on purpose"))))


def test_overwrite_replaces_and_a_failed_write_keeps_old_rows(spark, work_dir):
    path = f"{work_dir}/sales"
    overwrite_parquet(frame(spark, BATCH1), path)
    overwrite_parquet(frame(spark, BATCH1 + BATCH2), path)
    assert read_parquet(spark, path, RAW_SCHEMA).count() == len(BATCH1 + BATCH2)
    with pytest.raises(Exception):
        overwrite_parquet(_failing(frame(spark, BATCH2)), path)
    assert Counter(map(tuple, read_parquet(spark, path, RAW_SCHEMA).collect())) == \
        Counter(map(tuple, frame(spark, BATCH1 + BATCH2).collect()))
    leftovers = [n for n in storage.list_dir_names(spark, work_dir) if ".staging-" in n]
    assert leftovers == []


def test_partition_rewrite_is_repeatable(spark, work_dir):
    path = f"{work_dir}/silver"
    for rows in (BATCH1, BATCH2, BATCH2):
        write_partitions(frame(spark, rows), path, ["load_id"])
    got = query_files(spark, path, RAW_SCHEMA.fieldNames(), casts={"load_id": "BIGINT"})
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, frame(spark, BATCH1 + BATCH2).collect()))


def test_partitioned_writes_sort_no_rows(spark, work_dir):
    with open_writers(spark):
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
    # One task that meets its partitions in turn keeps one file open for each.
    rows = spark.range(0, 40, 1, 1).selectExpr("id", "id % 4 AS k")
    write_partitions(rows, f"{work_dir}/turns", ["k"])
    assert [r.id for r in spark.read.parquet(f"{work_dir}/turns/k=1").collect()] == list(range(1, 40, 4))
    assert len(spark.read.parquet(f"{work_dir}/turns").inputFiles()) == 4


def test_table_store_versions(spark, work_dir):
    store = TableStore(spark, work_dir, "gold_store_test")
    df = frame(spark, BATCH1)
    first = store.write(df, "sales", loads=[1])
    with pytest.raises(Exception):
        store.write(_failing(frame(spark, BATCH2)), "sales", loads=[2])
    # The failed version never committed, so readers keep the first one.
    assert store.current("sales") == first and store.applied_loads("sales") == {1}
    assert spark.table("gold_store_test.sales").count() == len(BATCH1)
    second = store.write(frame(spark, BATCH2), "sales", loads=[2])
    assert second.number > first.number and store.applied_loads("sales") == {2}
    assert spark.table("gold_store_test.sales").count() == len(BATCH2)
    assert spark.read.parquet(first.path).count() == len(BATCH1)


def test_external_table_and_read_or_empty(spark, work_dir):
    df = frame(spark, BATCH1)
    write_external_table(df, "gold_ext_test.sales", f"{work_dir}/ext")
    again = write_external_table(df, "gold_ext_test.sales", f"{work_dir}/ext")
    assert again.count() == len(BATCH1)
    missing = read_or_empty(spark, "gold_ext_test.nothing_here", RAW_SCHEMA)
    assert missing.count() == 0 and missing.schema == RAW_SCHEMA

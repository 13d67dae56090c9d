"""Silver from files of several schemas, and from a stream beside backfills. All rows
are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starflow.plans.silver import to_silver
from starflow.sources import storage
from starflow.sources.files import add_new_rows, overwrite_parquet
from starflow.sources.mixed import read_mixed, schema_groups
from starflow.sources.schemas import LINE_SILVER_SCHEMA, RAW_SCHEMA
from starflow.streaming.lines import add_silver_lines, silver_line_stream
from test_pipeline import random_feed


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_files_of_mixed_schemas_lose_nothing(spark, work_dir):
    # The schemas alternate between files, and "note" changes its type.
    for i in range(6):
        part = spark.range(i * 10, i * 10 + 10)
        value = F.col("id").cast("string" if i % 2 else "long").alias("value")
        more = [[], [F.lit(i).alias("note")], [F.lit("a").alias("note")]][i % 3]
        part.select(value, "id", *more).coalesce(1).write.mode("append").parquet(work_dir)
    declared = spark.createDataFrame([], "id long, value long, absent string").schema
    got = read_mixed(spark, work_dir, declared)
    assert got.dtypes == [("id", "bigint"), ("value", "bigint"), ("absent", "string"), ("note", "string")]
    note = lambda i: [None, str(i), "a"][i % 3]
    assert rows(got) == Counter((n, n, None, note(n // 10)) for n in range(60))
    assert sum(len(files) for _, files in schema_groups(spark, work_dir)) == 6


def test_value_that_does_not_fit_ends_the_read(spark, work_dir):
    spark.createDataFrame([("12",), ("twelve",)], "value string").write.parquet(work_dir)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_mixed(spark, work_dir, spark.createDataFrame([], "value long").schema).collect()


def test_rows_are_added_once(spark, work_dir):
    df = spark.createDataFrame([(1, 1), (2, 1), (2, 1), (3, None)], "k long, part long")
    add_new_rows(df, work_dir, "k", "part")
    add_new_rows(df.union(spark.createDataFrame([(4, None), (5, 2)], df.schema)), work_dir, "k", "part")
    add_new_rows(df.limit(0), work_dir, "k", "part")
    assert rows(spark.read.schema(df.schema).parquet(work_dir)) == Counter([(1, 1), (2, 1), (3, None), (4, None), (5, 2)])


def test_stream_and_backfill_share_a_folder(spark, work_dir):
    feed = [(i, i // 2, *r) for i, r in enumerate(random_feed(31, loads=4))]
    lines = spark.createDataFrame(feed, "change_id long, line_id long, " + RAW_SCHEMA.toDDL())
    stream = [f"{work_dir}/{name}" for name in ("landing", "silver", "checkpoint")]
    send = lambda *loads: [lines.where(F.col("load_id") == k).write.mode("append").parquet(stream[0]) for k in loads]
    send(2, 3, 2)
    silver_line_stream(spark, *stream, max_files_per_trigger=1)
    for _ in range(2):
        add_silver_lines(lines.where("load_id <= 2"), stream[1])
    send(4, 3, 1, 4)
    for _ in range(2):
        silver_line_stream(spark, *stream)
    want = to_silver(lines, also=["change_id", "line_id"]).select(*LINE_SILVER_SCHEMA.fieldNames())
    assert rows(spark.read.schema(LINE_SILVER_SCHEMA).parquet(stream[1]).select(*want.columns)) == rows(want)


def test_old_rows_return_when_the_new_folder_cannot_be_moved(spark, work_dir, monkeypatch):
    overwrite_parquet(spark.range(3), work_dir)
    rename = storage.rename

    def failing(session, src, dst):
        if ".staging-" in src:
            raise OSError("made up for the test")
        rename(session, src, dst)

    monkeypatch.setattr(storage, "rename", failing)
    with pytest.raises(OSError, match="made up"):
        overwrite_parquet(spark.range(9), work_dir)
    assert spark.read.parquet(work_dir).count() == 3

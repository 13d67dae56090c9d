from pyspark.sql import functions as F

from starflow.functions import as_text, prefix_token, quarter_start, safe_ratio, sale_date
from starflow.plans.silver import to_silver
from rows import BATCH1, BATCH2, frame


def test_prefix_token_shapes(spark):
    df = spark.createDataFrame([("Alfa-M1",), ("Beta-X-9",), ("Gamma",), ("-Lead",), (None,),
                                ("bopol SV2",), ("Ünï-1",)], "m string")
    got = [r[0] for r in df.select(prefix_token("m")).collect()]
    assert got == ["Alfa", "Beta", "Gamma", "", None, "bopol SV2", "Ünï"]


def test_safe_ratio_never_fails(spark):
    df = spark.createDataFrame([(100, 2), (50, 0), (None, 1), (1, None), (-90, -3), (7, 2)],
                               "r long, u long")
    got = [r[0] for r in df.select(safe_ratio("r", "u")).collect()]
    assert got == [50.0, None, None, None, 30.0, 3.5]
    assert dict(df.select(safe_ratio("r", "u").alias("p")).dtypes)["p"] == "double"


def test_as_text_round_trips(spark):
    df = spark.createDataFrame([(0,), (-3,), (1234567,), (None,)], "u long")
    rows = df.select("u", as_text("u").alias("t")).collect()
    assert [r.t for r in rows] == ["0", "-3", "1234567", None]
    assert all(r.t is None or int(r.t) == r.u for r in rows)


def test_sale_date_and_quarter(spark):
    df = spark.createDataFrame([("DT20190230", 1), ("DT20181231", 1), ("X20190101", 5),
                                (None, 24), ("DT2019010", 4)], "d string, l long")
    rows = df.select(sale_date("d").alias("s"), quarter_start("l").alias("q")).collect()
    assert [r.s for r in rows][:2] == [None, __import__("datetime").date(2018, 12, 31)]
    assert all(r.s is None for r in rows[2:])
    assert [str(r.q) for r in rows] == ["2019-01-01", "2019-01-01", "2020-01-01",
                                        "2024-10-01", "2019-10-01"]


def test_silver_keeps_every_row_and_column(spark):
    raw = frame(spark, BATCH1 + BATCH2)
    silver = to_silver(raw)
    assert silver.columns == raw.columns + ["Model_Category", "Unit_price"]
    rows = silver.collect()
    assert [r.Model_Category for r in rows] == ["Alfa", "Alfa", "Beta", "Gamma", "Gamma",
                                                "Alfa", "Delta", "Delta", ""]
    assert [r.Unit_price for r in rows] == [50.0, 70.0, 30.0, None, 40.0, 50.0, None, 30.0, 30.0]
    assert dict(silver.dtypes)["Units_sold"] == "bigint"
    total = silver.agg(F.sum("Revenue")).collect()[0][0]
    assert total == sum(r[7] for r in BATCH1 + BATCH2)

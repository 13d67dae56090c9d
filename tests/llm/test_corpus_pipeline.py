"""The stages together, and each on its own input."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as cp


def test_stages_take_effect(spark, work_dir):
    r = random.Random(8)
    prose = lambda n: " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n))
    item, passage = prose(40), prose(70)
    clean = [(i, prose(120)) for i in range(60)]
    low = [(100 + i, prose(80).upper().replace(" ", "!! ")) for i in range(15)]
    near = [(200, clean[0][1] + " end"), (201, clean[1][1]), (201, clean[1][1])]
    shared = [(300, prose(90) + " " + passage), (301, prose(90) + " " + passage)]
    leak = [(400, prose(50) + " " + item + " " + prose(50))]
    odd = [(500, None), (501, "")]
    rows = [(i, t, None, "src", len(t or "")) for i, t in clean + low + near + shared + leak + odd]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i, _ in clean] + [(i, 0, 0) for i, _ in low], "doc_id long, quality int, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{work_dir}/documents.parquet"), {}
    for name, stage in cp.STAGES[:-1]:
        docs = cp.stored(stage(spark, docs, work_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {x.doc_id: x.text for x in docs.collect()}
    quality, near_join, cut, clear = left.values()
    assert not set(quality) & {i for i, _ in low} and {i for i, _ in clean} <= set(quality)
    assert {i for i, _ in clean} <= set(near_join) and not {200, 201} & set(near_join)
    assert passage in cut[300] and passage not in cut[301] and cut[5] == clean[5][1]
    assert 400 in cut and set(clear) == set(cut) - {400}
    packed = cp.pack_sequences(spark, docs, work_dir)
    assert packed.select("doc_id").distinct().count() == len(clear)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_empty_table(spark, small_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in cp.STAGES:
        assert stage(spark, docs, small_dir).count() == 0

import hashlib

import pytest
from pyspark.sql import functions as F

from starflow.operators.keys import assign_keys, max_key
from starflow.operators.members import (distinct_members, existing_members, lookup_keys,
                                        member_attributes, new_members)
from starflow.operators.merge import DuplicateKeyError, upsert_replace, upsert_scd1
from rows import BATCH1, BATCH2, frame


def _md5_order(keys):
    return sorted(keys, key=lambda k: (hashlib.md5(k.encode()).hexdigest(), k))


def test_assign_keys_dense_and_independent_of_partitioning(spark):
    keys = [f"K{i:04d}" for i in range(500)] + ["k0001", "K0001 ", "Ünï", "汽车"]
    expected = {k: 41 + i for i, k in enumerate(_md5_order(keys))}
    for parts in (1, 7):
        df = spark.createDataFrame([(k,) for k in reversed(keys)], "bk string").repartition(parts)
        got = {r.bk: r.key for r in assign_keys(df, "bk", "key", 40, digits=2).collect()}
        assert got == expected


def test_assign_keys_takes_base_from_plan(spark):
    stored = spark.createDataFrame([("A", 8589934593), ("B", None)], "bk string, key long")
    new = spark.createDataFrame([("C",), ("D",)], "bk string")
    got = sorted(r.key for r in assign_keys(new, "bk", "key", max_key(stored, "key")).collect())
    assert got == [8589934594, 8589934595]
    empty = stored.where(F.lit(False))
    assert max_key(empty, "key").collect()[0][0] == 0


def test_member_attributes_latest_non_null(spark):
    raw = frame(spark, BATCH1 + BATCH2)
    got = {r.Dealer_ID: r.DealerName for r in member_attributes(raw, "Dealer_ID", ["DealerName"]).collect()}
    # D2's latest row has a NULL name, so the latest non-NULL name wins.
    assert got == {"D1": "Acme Ltd", "D2": "Bolt", "D3": "Core"}
    pairs = distinct_members(raw, ["Dealer_ID", "DealerName"]).collect()
    assert len(pairs) == 6 and (None, None) in [tuple(p) for p in pairs]


def test_member_ties_go_to_greatest_name(spark):
    rows = [r[:3] + ("Zed",) + r[4:] for r in BATCH1[:1]] + [BATCH1[0][:3] + ("Acme",) + BATCH1[0][4:]]
    got = member_attributes(frame(spark, rows), "Dealer_ID", ["DealerName"]).collect()
    assert got[0].DealerName == "Zed"


def test_lookup_split(spark):
    members = spark.createDataFrame([("D1", "Acme"), ("D9", "New")], "Dealer_ID string, DealerName string")
    dim = spark.createDataFrame([("D1", "Old", 5), ("D7", "Gone", 6)],
                                "Dealer_ID string, DealerName string, dim_dealer_key long")
    looked = {r.Dealer_ID: (r.DealerName, r.dim_dealer_key)
              for r in lookup_keys(members, dim, "Dealer_ID", "dim_dealer_key").collect()}
    assert looked == {"D1": ("Acme", 5), "D9": ("New", None)}
    assert [r.Dealer_ID for r in existing_members(members, dim, "Dealer_ID", "dim_dealer_key").collect()] == ["D1"]
    assert [r.Dealer_ID for r in new_members(members, dim, "Dealer_ID").collect()] == ["D9"]


def test_upsert_scd1_update_insert_keep(spark):
    target = spark.createDataFrame([("D1", "Acme", 1), ("D2", "Bolt", 2)], "bk string, name string, key long")
    source = spark.createDataFrame([("D1", "Acme Ltd", 1), ("D3", "Core", 3)], "bk string, name string, key long")
    out = upsert_scd1(target, source, ["key"])
    assert out.columns == target.columns
    assert sorted(map(tuple, out.collect())) == [("D1", "Acme Ltd", 1), ("D2", "Bolt", 2), ("D3", "Core", 3)]
    again = upsert_scd1(out, source, ["key"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_upsert_scd1_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([("D1", "Acme", 1)], "bk string, name string, key long")
    source = spark.createDataFrame([("D1", "A", 1), ("D1", "B", 1)], "bk string, name string, key long")
    with pytest.raises(DuplicateKeyError):
        upsert_scd1(target, source, ["key"])


def test_upsert_replace_null_safe_groups(spark):
    schema = "v long, a long, b long"
    target = spark.createDataFrame([(1, 1, None), (2, 1, None), (3, 2, 2), (4, None, None)], schema)
    source = spark.createDataFrame([(10, 1, None), (11, 1, None), (12, 9, 9)], schema)
    out = upsert_replace(target, source, ["a", "b"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(3, 2, 2), (4, None, None), (10, 1, None), (11, 1, None), (12, 9, 9)], key=str)
    twice = upsert_replace(out, source, ["a", "b"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)

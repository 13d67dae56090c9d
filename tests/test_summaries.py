"""Stored sketches of deliveries against exact figures."""

import statistics

from starflow.plans.summaries import LoadSummaries, load_ranges, price_drift
from starflow.sources.schemas import RAW_SCHEMA
from starflow.sources.tables import TableStore
from test_pipeline import random_feed


def price(r):
    return r[7] / r[8] if r[7] is not None and r[8] else None


def test_ranges_and_drift(spark, work_dir):
    feed = [(*r[:7], r[7] * 50 if r[7] is not None and r[9] == 3 else r[7], *r[8:]) for r in random_feed(21, loads=4, per_load=1500)]
    raw = spark.createDataFrame(feed, RAW_SCHEMA)
    summaries = LoadSummaries(TableStore(spark, work_dir, "gold_summaries"), "by_branch", "Branch_ID")
    summaries.add(raw.where("load_id <= 2"))
    first = set(summaries.store.folders("by_branch"))
    summaries.add(raw.where("load_id > 2"))
    assert first < set(summaries.store.folders("by_branch"))
    got = {(r.Branch_ID, r.first_load, r.last_load): r for r in load_ranges(summaries.read(), "Branch_ID").collect()}
    ranges = {(b, i, j): [r for r in feed if r[0] == b and i <= r[9] <= j]
              for b in {r[0] for r in feed} - {None} for i in range(1, 5) for j in range(i, 5)}
    assert set(got) == {k for k, rows in ranges.items() if rows}
    for key, row in got.items():
        rows = ranges[key]
        dealers, prices = len({r[2] for r in rows} - {None}), sorted(p for p in map(price, rows) if p is not None)
        assert row.sales_lines == len(rows) and abs(row.dealers - dealers) <= 0.05 * dealers
        assert sum(p < row.median_unit_price for p in prices) <= 0.52 * len(prices)
        assert sum(p <= row.median_unit_price for p in prices) >= 0.48 * len(prices)

    by = {(b, k): [p for p in map(price, (r for r in feed if r[0] == b and r[9] == k)) if p is not None]
          for b in {r[0] for r in feed} for k in range(1, 5)}
    drift = price_drift(summaries.read(), "Branch_ID").collect()
    assert len(drift) == len(by)
    for r in drift:
        now, old = by[r.Branch_ID, r.load_id], by.get((r.Branch_ID, r.load_id - 1))
        assert r.priced_lines == len(now)
        if old is None:
            assert (r.previous_load, r.price_distance, r.drifted) == (None, None, None)
            continue
        exact = max(abs(statistics.mean(p <= x for p in now) - statistics.mean(p <= x for p in old)) for x in now + old)
        assert r.previous_load == r.load_id - 1 and abs(r.price_distance - exact) <= 0.02
        assert r.drifted == (r.price_distance > 0.1 + 1.63 * (1 / len(now) + 1 / len(old)) ** 0.5)
    # Only the third delivery's prices are out of line, with those before and after.
    drifted = {(r.Branch_ID, r.load_id) for r in drift if r.drifted}
    assert {("B1", 3), ("B1", 4)} <= drifted and all(k >= 3 for _, k in drifted)

"""The estimating reports stay within their stated error of exact answers."""

import math

import duckdb

from starflow.jobs import reports


def _exact(sf_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW car_sales_raw AS SELECT * FROM read_parquet('{sf_dir}/car_sales_raw.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = {(b, y): n for b, y, n in _exact(odd_dir, """
        SELECT Branch_ID, Year, count(DISTINCT Dealer_ID) FROM car_sales_raw
        WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY ALL""")}
    got = {(r.Branch_ID, r.Year): r.approx_dealers
           for r in reports.approx_distinct_dealers_by_branch_year(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_two_percent(spark, odd_dir):
    prices = {}
    for cat, p in _exact(odd_dir, """
        SELECT split_part(Model_ID, '-', 1), CAST(Revenue AS DOUBLE) / Units_sold FROM car_sales_raw
        WHERE Revenue IS NOT NULL AND Units_sold IS NOT NULL AND Units_sold <> 0"""):
        prices.setdefault(cat, []).append(p)
    got = {r.Model_Category: r for r in reports.approx_unit_price_quantiles_by_category(spark, odd_dir).collect()}
    assert got.keys() == prices.keys()
    for cat, values in prices.items():
        values.sort()
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(getattr(got[cat], field) - exact) <= 0.02 * abs(exact), (cat, field)


def test_approx_top_dealers_thresholds(spark, odd_dir):
    units = dict(_exact(odd_dir, """
        SELECT Dealer_ID, sum(Units_sold) FROM car_sales_raw
        WHERE Dealer_ID IS NOT NULL AND Units_sold IS NOT NULL GROUP BY Dealer_ID"""))
    total = sum(units.values())
    got = {r.Dealer_ID: r.est_units for r in reports.approx_top_dealers_by_units(spark, odd_dir).collect()}
    for dealer, u in units.items():
        if u / total >= 0.012:
            assert dealer in got
        if u / total < 0.008:
            assert dealer not in got
    assert all(abs(got[d] - units[d]) <= 0.01 * abs(units[d]) for d in got)

"""Withdrawn deliveries, compared with a plain-Python run that never had them."""

from collections import Counter

import pytest

from starflow.plans.specs import FACT_TABLE, SALES_DIMENSIONS
from starflow.plans.withdraw import withdraw_load
from starflow.sources.schemas import RAW_SCHEMA
from test_pipeline import STORED, new_pipeline, random_feed, seed_store, table_rows
import model


def fresh_state():
    return {k: (dict(v) if isinstance(v, dict) else list(v)) for k, v in STORED.items()}


def rows_without(feed, gone):
    """Facts by business key, and the branch and dealer names, without ``gone``."""
    state = model.run(fresh_state(), [r for r in feed if r[9] not in gone])
    back = {name: {key: bk for bk, (_, key) in state[name].items()} for name, *_ in model.DIMS}
    order = ("dim_dealer", "dim_branch", "dim_model", "dim_date")
    facts = Counter((*r[:3], *(back[d].get(k) for d, k in zip(order, r[3:]))) for r in state[FACT_TABLE])
    return facts, {d: {bk: n for bk, (n, _) in state[d].items()} for d in ("dim_branch", "dim_dealer")}


def rows_of(p):
    dims = {s.name: {r[s.key]: r for r in p.table(s.name).collect()} for s in SALES_DIMENSIONS}
    order = [next(s for s in SALES_DIMENSIONS if s.name == d) for d in ("dim_dealer", "dim_branch", "dim_model", "dim_date")]
    facts = Counter((r.Revenue, r.Units_sold, r.Unit_price,
                     *(None if r[s.key] is None else dims[s.name][r[s.key]][s.business_key] for s in order))
                    for r in p.table(FACT_TABLE).collect())
    return facts, {s.name: {r[s.business_key]: r[s.attributes[0]] for r in dims[s.name].values()}
                   for s in SALES_DIMENSIONS if s.attributes}


@pytest.mark.parametrize("per_commit", [1, None])
def test_withdrawn_deliveries_leave_no_trace(spark, work_dir, per_commit):
    feed = random_feed(11)
    raw = spark.createDataFrame(feed, RAW_SCHEMA)
    p = new_pipeline(spark, work_dir, f"withdraw{per_commit or 'all'}")
    seed_store(spark, p)
    p.run_incremental(raw, loads_per_commit=per_commit)
    whole = rows_of(p)
    keys = {s.name: {r[s.business_key]: r[s.key] for r in p.table(s.name).collect()} for s in SALES_DIMENSIONS}
    for gone in ([4], [4, 2], [4, 2, 5]):
        withdraw_load(p, gone[-1])
        facts, names = rows_without(feed, gone)
        got_facts, got_names = rows_of(p)
        assert got_facts == facts
        for dim, expected in names.items():
            assert expected.items() <= got_names[dim].items()
        assert p.silver().count() == sum(r[9] not in gone for r in feed)
    assert keys == {s.name: {r[s.business_key]: r[s.key] for r in p.table(s.name).collect()} for s in SALES_DIMENSIONS}
    versions = {t: p.store.current(t) for t in ("dim_dealer", FACT_TABLE)}
    withdraw_load(p, 4)
    withdraw_load(p, 99)
    assert versions == {t: p.store.current(t) for t in versions}
    # Loaded again, the three deliveries give the same tables as before.
    p.run_incremental(raw)
    assert rows_of(p) == whole


def test_delivery_of_a_full_refresh_is_refused(spark, work_dir):
    p = new_pipeline(spark, work_dir, "refused")
    p.full_refresh(spark.createDataFrame(random_feed(12, loads=2), RAW_SCHEMA))
    before = table_rows(p, FACT_TABLE)
    with pytest.raises(ValueError, match="full refresh"):
        withdraw_load(p, 1)
    assert table_rows(p, FACT_TABLE) == before

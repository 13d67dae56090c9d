"""Name histories, audited loads and star samples against plain-Python versions. All
rows are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starflow.plans.gate import held_back, load_audited
from starflow.plans.history import DimensionHistory
from starflow.plans.sample import draw_share, write_star_sample
from starflow.plans.specs import DIM_BRANCH, DIM_DEALER, FACT_TABLE, GOLD_TABLES, SALES_DIMENSIONS
from starflow.sources.schemas import FACT_SCHEMA, RAW_SCHEMA
from starflow.sources.tables import TableStore
from test_pipeline import STORED, expected_rows, new_pipeline, random_feed, seed_store, table_rows
import model


def plain_history(spec, stored, feed):
    """Versions as [key, name, from, to, lines, revenue], delivery by delivery."""
    key, name = model.COL[spec.business_key], spec.attributes[0]
    done, now = [], {k: [k, n, None, None, 0, None] for k, n in stored.items()}
    for load in sorted({r[9] for r in feed}):
        for member in {r[key] for r in feed if r[9] == load and r[key] is not None}:
            rows = [r for r in feed if r[9] == load and r[key] == member]
            called = model.latest_name(rows, name)
            if member not in now or now[member][1] != called:
                if member in now:
                    done.append([*now[member][:3], load, *now[member][4:]])
                now[member] = [member, called, load, None, 0, None]
            sums = [r[7] for r in rows if r[7] is not None]
            now[member][4] += len(rows)
            if sums:
                now[member][5] = (now[member][5] or 0) + sum(sums)
    return Counter(map(tuple, done + list(now.values())))


@pytest.mark.parametrize("spec", [DIM_BRANCH, DIM_DEALER], ids=lambda s: s.name)
def test_history_merged_at_once_or_by_delivery(spark, work_dir, spec):
    feed = random_feed(21)
    raw = spark.createDataFrame(feed, RAW_SCHEMA)
    stored = {k: n for k, (n, _) in STORED[spec.name].items()}
    dimension = spark.createDataFrame([(k, n, i) for i, (k, n) in enumerate(stored.items())], spec.schema)
    for groups in ([[1, 2, 3, 4, 5]], [[1], [2, 3], [3, 4, 5]]):
        history = DimensionHistory(TableStore(spark, f"{work_dir}/{len(groups)}", f"h{len(groups)}_{spec.name}"), spec)
        history.start(dimension)
        for loads in groups:
            history.add(raw.where(F.col("load_id").isin(loads)))
        assert Counter(map(tuple, history.read().collect())) == plain_history(spec, stored, feed)


def test_history_refuses_older_deliveries(spark, work_dir):
    raw = spark.createDataFrame(random_feed(22, loads=2), RAW_SCHEMA)
    history = DimensionHistory(TableStore(spark, work_dir, "h_older"), DIM_BRANCH)
    history.add(raw.where("load_id = 2"))
    with pytest.raises(ValueError, match="older"):
        history.add(raw)


def test_faulty_deliveries_change_no_gold_table(spark, work_dir):
    # One key missing in exactly 5 % of delivery 2 (passes), in a bit more of delivery 3.
    full = [(*r[:2], r[2] or "D1", r[3], r[4] or "Gamma", r[5] or "DT20200101", *r[6:]) for r in random_feed(23, loads=4)]
    full = [("B1" if r[0] is None else r[0], *r[1:]) for r in full]
    by_load = {k: [r for r in full if r[9] == k][:40] for k in range(1, 5)}
    for load, missing in ((2, 2), (3, 3)):
        by_load[load] = [(*r[:2], None if i < missing else r[2], *r[3:]) for i, r in enumerate(by_load[load])]
    feed = [r for rows in by_load.values() for r in rows]
    p = new_pipeline(spark, work_dir, "gate")
    seed_store(spark, p)
    raw = spark.createDataFrame(feed, RAW_SCHEMA)
    assert load_audited(p, raw) == {3: ["Dealer_ID"]}
    state = model.run({k: (dict(v) if isinstance(v, dict) else list(v)) for k, v in STORED.items()},
                      [r for r in feed if r[9] != 3])
    before = {t: table_rows(p, t) for t in GOLD_TABLES}
    assert all(before[t] == expected_rows(state, t) for t in GOLD_TABLES)
    assert held_back(p).count() == 40
    load_audited(p, raw)
    assert before == {t: table_rows(p, t) for t in GOLD_TABLES}
    # The corrected delivery is loaded under its number.
    load_audited(p, raw.withColumn("Dealer_ID", F.coalesce("Dealer_ID", F.lit("D1"))))
    assert p.is_applied(3)


def made_up_facts():
    rows = [(i, i % 7, None, i % 50, i % 3, None if i % 4 else i % 11, i % 40) for i in range(900)]
    rows += [(5, 1, 5.0, 1, None, 1, 1)] * 10_000 + [(6, 1, 6.0, i, None, 1, 1) for i in range(10_001)]
    return rows + [(1, 1, 1.0, 1, 9, 1, 1)]


def test_share_of_each_stratum_is_exact_and_repeatable(spark):
    rows = made_up_facts()
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    drawn = Counter(map(tuple, draw_share(facts, "dim_branch_key").collect()))
    sizes = Counter(r[4] for r in rows)
    assert Counter(r[4] for r in drawn.elements()) == {k: -(-n // 100) for k, n in sizes.items()}
    assert not drawn - Counter(rows)
    # Half of the NULL branch's rows are copies of one row: so are about half of those drawn.
    assert 70 <= drawn[(5, 1, 5.0, 1, None, 1, 1)] <= 130
    again = draw_share(facts.orderBy(F.desc("Revenue")).repartition(7), "dim_branch_key")
    assert drawn == Counter(map(tuple, again.collect()))
    assert draw_share(facts.limit(0), "dim_branch_key").count() == 0


def test_sampled_star_holds_just_the_members_it_needs(spark, work_dir):
    facts = spark.createDataFrame(made_up_facts(), FACT_SCHEMA)
    dims = {s: spark.range(10_001).select(*[F.concat(F.lit(c), "id").alias(c) for c in s.columns[:-1]], F.col("id").alias(s.key))
            for s in SALES_DIMENSIONS}
    store = TableStore(spark, work_dir, "small_star")
    write_star_sample(store, facts, dims)
    drawn = store.read(FACT_TABLE).collect()
    for spec in SALES_DIMENSIONS:
        members = store.read(spec.name)
        assert {r[spec.key] for r in members.collect()} == {r[spec.key] for r in drawn} - {None}
        assert members.exceptAll(dims[spec]).count() == 0

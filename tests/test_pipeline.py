import datetime as dt
import random
from collections import Counter

import pytest

from starflow.plans import facts
from starflow.plans.facts import with_part
from starflow.plans.pipeline import SalesPipeline
from starflow.plans.specs import FACT_TABLE, SALES_DIMENSIONS
from starflow.sources.schemas import FACT_COLUMNS, FACT_SCHEMA, RAW_SCHEMA
from starflow.sources.tables import TableStore
import model


def random_feed(seed: int, loads: int = 5, per_load: int = 40):
    """Made-up sales rows with NULLs, case and space variants, ties and repeats."""
    rnd = random.Random(seed)
    pick = rnd.choice
    rows = []
    for k in range(1, loads + 1):
        times = [dt.datetime(2021, 1, k, 8, m, tzinfo=dt.timezone.utc) for m in (0, 0, 5, 9)]
        for _ in range(per_load):
            row = (pick(["B1", "B2", "B3", "b1", None]), pick(["North", "North ", "NORTH", None]),
                   pick(["D1", "D2", "D3", "D4", f"D{k}0", "D1 ", None]),
                   pick(["Acme", "Acme Ltd", "ACME", "Zed", None, "Åcme 汽车"]),
                   pick(["Alfa-M1", "alfa-M1", "Beta-X-9", "Gamma", "-Lead", f"Neu-{k}", None]),
                   pick(["DT20200101", "DT20200102", f"DT2020020{k}", None]),
                   pick([2020, 2021, None]), pick([100, 70, -90, None, 0]),
                   pick([1, 2, 0, -3, None]), k, pick(times))
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
    return rows


STORED = {
    "dim_model": {"Alfa-M1": ("Alfa", 8589934593), "Old-1": ("Old", 17179869185)},
    "dim_branch": {"B1": ("Nord", 3), "B9": ("Closed", 7)},
    "dim_dealer": {"D1": ("Acme", 25769803777), "D8": ("Retired", 2)},
    "dim_date": {"DT20200101": (None, 11)},
    "fact_sales": [(5, 1, 5.0, 25769803777, 3, 8589934593, 11), (6, 2, 3.0, None, 3, None, 11),
                   (7, 0, None, 2, 7, 17179869185, 11)],
}


def seed_store(spark, pipeline):
    frames = {}
    for spec in SALES_DIMENSIONS:
        data = [(bk, attr, key) if spec.attributes or spec.derived else (bk, key)
                for bk, (attr, key) in STORED[spec.name].items()]
        frames[spec.name] = spark.createDataFrame(data, spec.schema)
    frames[FACT_TABLE] = spark.createDataFrame(STORED["fact_sales"], FACT_SCHEMA)
    pipeline.seed(frames)


def table_rows(pipeline, name):
    return Counter(tuple(r) for r in pipeline.table(name).collect())


def expected_rows(state, name):
    if name == FACT_TABLE:
        return Counter(tuple(r) for r in state[name])
    spec = next(s for s in SALES_DIMENSIONS if s.name == name)
    return Counter((bk, attr, key) if spec.attributes or spec.derived else (bk, key)
                   for bk, (attr, key) in state[name].items())


def new_pipeline(spark, work_dir, tag):
    return SalesPipeline(spark, f"{work_dir}/{tag}", gold_namespace=f"gold_{tag}",
                         silver_namespace=f"silver_{tag}")


@pytest.mark.parametrize("seed,mode,per_commit", [(1, "each", 1), (1, "backlog", None),
                                                  (2, "pairs", 2), (2, "backlog", None)])
def test_incremental_matches_one_load_at_a_time(spark, work_dir, seed, mode, per_commit):
    feed = random_feed(seed)
    expected = model.run({k: (dict(v) if isinstance(v, dict) else list(v)) for k, v in STORED.items()}, feed)
    raw = spark.createDataFrame(feed, RAW_SCHEMA)
    p = new_pipeline(spark, work_dir, f"{mode}{seed}")
    seed_store(spark, p)
    p.run_incremental(raw, loads_per_commit=per_commit)
    for name in [s.name for s in SALES_DIMENSIONS] + [FACT_TABLE]:
        assert table_rows(p, name) == expected_rows(expected, name), (mode, name)
    assert p.silver().count() == len(feed)
    assert all(p.store.applied_loads(t) == {1, 2, 3, 4, 5} for t in [s.name for s in SALES_DIMENSIONS] + [FACT_TABLE])


def test_full_refresh_is_repeatable(spark, work_dir):
    feed = random_feed(3, loads=3)
    raw = spark.createDataFrame(feed, RAW_SCHEMA)
    p = new_pipeline(spark, work_dir, "refresh")
    first = {r.dataset: r.row_count for r in p.full_refresh(raw).collect()}
    keys1 = {n: table_rows(p, n) for n in ("dim_model", "dim_dealer", FACT_TABLE)}
    second = {r.dataset: r.row_count for r in p.full_refresh(raw).collect()}
    assert first == second
    assert first["silver"] == first["fact_sales"] == len(feed)
    assert keys1 == {n: table_rows(p, n) for n in ("dim_model", "dim_dealer", FACT_TABLE)}
    dealers = {r[2] for r in feed if r[2] is not None}
    assert first["dim_dealer"] == len(dealers)
    keys = [r.dim_dealer_key for r in p.table("dim_dealer").collect()]
    assert sorted(keys) == list(range(1, len(dealers) + 1))
    # The refresh recorded the feed's last delivery: nothing is left to apply.
    versions = {n: p.store.current(n) for n in ("dim_dealer", FACT_TABLE)}
    p.run_incremental(raw)
    assert versions == {n: p.store.current(n) for n in ("dim_dealer", FACT_TABLE)}


def test_replay_and_restart(spark, work_dir):
    feed = random_feed(4, loads=4)
    raw = spark.createDataFrame(feed, RAW_SCHEMA)
    plain = new_pipeline(spark, work_dir, "plain")
    seed_store(spark, plain)
    plain.run_incremental(raw)
    replayed = new_pipeline(spark, work_dir, "replay")
    seed_store(spark, replayed)
    changes = replayed.replay_check(raw).collect()
    assert len(changes) == 4 * 5 and all(r.changed_rows == 0 for r in changes)
    stopped = new_pipeline(spark, work_dir, "stopped")
    seed_store(spark, stopped)
    stopped.run_incremental(raw, load_ids=[1])
    stopped.apply_loads(raw, [2], tables=["dim_model", "dim_branch"])
    stopped.run_incremental(raw)
    for p in (replayed, stopped):
        for name in [s.name for s in SALES_DIMENSIONS] + [FACT_TABLE]:
            assert table_rows(p, name) == table_rows(plain, name), name
        assert Counter(map(tuple, p.silver().collect())) == Counter(map(tuple, plain.silver().collect()))


def test_new_session_reads_the_same_tables(spark, work_dir):
    p = new_pipeline(spark, work_dir, "attach")
    seed_store(spark, p)
    # A new session starts with an empty catalog: forget the entries (the
    # tables are external, so their files stay) and register them again.
    spark.sql(f"DROP TABLE {p.store.qualified('dim_dealer')}")
    spark.sql(f"DROP VIEW {p.store.qualified(FACT_TABLE)}")
    again = TableStore(spark, p.root, p.store.namespace)
    assert again.current("dim_dealer").path == p.store.current("dim_dealer").path
    again.attach(["dim_dealer", FACT_TABLE])
    assert Counter(map(tuple, spark.table(again.qualified("dim_dealer")).collect())) == table_rows(p, "dim_dealer")
    assert spark.table(again.qualified(FACT_TABLE)).columns == FACT_COLUMNS
    assert Counter(map(tuple, spark.table(again.qualified(FACT_TABLE)).collect())) == table_rows(p, FACT_TABLE)


def test_late_deliveries_are_merged_in_order(spark, work_dir):
    """Deliveries 0 to 3, arriving as 2, 3, 0, 1: all rows and attributes are as
    in order; only new members' surrogate keys differ, and none ever changes."""
    feed = [(*r[:9], r[9] - 1, r[10]) for r in random_feed(6, loads=4)]
    raw = spark.createDataFrame(feed, RAW_SCHEMA)
    ordered, late = new_pipeline(spark, work_dir, "ordered"), new_pipeline(spark, work_dir, "late")
    for p in (ordered, late):
        seed_store(spark, p)
    ordered.run_incremental(raw)
    given = {}
    for k in (2, 3, 0, 1):
        late.run_incremental(raw.where(f"load_id = {k}"))
        for spec in SALES_DIMENSIONS:
            keys = {r[spec.business_key]: r[spec.key] for r in late.table(spec.name).collect()}
            assert given.get(spec.name, {}).items() <= keys.items()
            given[spec.name] = keys

    def plain(p):
        dims = {s: {r[s.key]: tuple(r[c] for c in s.columns if c != s.key) for r in p.table(s.name).collect()} for s in SALES_DIMENSIONS}
        facts = Counter((r.Revenue, r.Units_sold, r.Unit_price, *(dims[s].get(r[s.key]) for s in SALES_DIMENSIONS))
                        for r in p.table(FACT_TABLE).collect())
        return {s.name: Counter(d.values()) for s, d in dims.items()}, facts
    assert plain(late) == plain(ordered)
    assert late.store.applied_loads(FACT_TABLE) == {0, 1, 2, 3} and late.silver().count() == len(feed)


def test_merge_leaves_untouched_parts_alone(spark, work_dir):
    """A delivery of one new date rewrites no folder of other dates; NULL dates
    have a folder of their own."""
    p = new_pipeline(spark, work_dir, "parts")
    seed_store(spark, p)
    wide = [(5, 1, 5.0, 1, 3, 1, key) for key in (11, 40, 41, 100, None)]
    p.store.write(with_part(spark.createDataFrame(wide, FACT_SCHEMA)), FACT_TABLE)
    before = set(p.store.folders(FACT_TABLE))
    assert {f.rsplit("=")[-1] for f in before} == {"0", "1", "3", "none"}
    sale = ("B1", "North", "D1", "Acme", "Alfa-M1", None, 2020, 100, 2, 1, dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc))
    p.run_incremental(spark.createDataFrame([sale, (*sale[:5], "DT20200101", *sale[6:])], RAW_SCHEMA))
    after = set(p.store.folders(FACT_TABLE))
    assert {f.rsplit("=")[-1] for f in before & after} == {"1", "3"}
    assert {f.rsplit("=")[-1] for f in after} == {"0", "1", "3", "none"}
    assert p.table(FACT_TABLE).count() == len(wide) + 2


def test_large_deliveries_are_added_beside_the_stored_rows(spark, work_dir, monkeypatch):
    """They rewrite nothing, and readers see the same tables, by path and by name; a
    repeat changes no row, and a small delivery puts its parts together again."""
    monkeypatch.setattr(facts, "FACT_KEY_BROADCAST_ROWS", 0)
    feed = random_feed(8, loads=4)
    raw, p = spark.createDataFrame(feed, RAW_SCHEMA), new_pipeline(spark, work_dir, "large")
    seed_store(spark, p)
    before = set(p.store.folders(FACT_TABLE))
    for k in (1, 3, 2):
        p.run_incremental(raw, load_ids=[k])
    assert before < set(p.store.folders(FACT_TABLE))
    stored = {k: (dict(v) if isinstance(v, dict) else list(v)) for k, v in STORED.items()}
    measures = Counter(r[:3] for r in model.run(stored, [r for r in feed if r[9] < 4])[FACT_TABLE])
    assert Counter(r[:3] for r in table_rows(p, FACT_TABLE).elements()) == measures
    changes = p.replay_check(raw, [4]).collect()
    assert len(changes) == 5 and all(r.changed_rows == 0 for r in changes)
    rows = table_rows(p, FACT_TABLE)
    assert Counter(map(tuple, spark.table(p.store.qualified(FACT_TABLE)).collect())) == rows
    monkeypatch.undo()
    p.apply_loads(raw, [4], force=True)
    assert table_rows(p, FACT_TABLE) == rows
    names = [f.rsplit("/", 1)[1] for f in p.store.folders(FACT_TABLE)]
    assert len(names) == len(set(names))


def test_fact_table_without_rows_is_readable_by_name(spark, work_dir):
    p = new_pipeline(spark, work_dir, "norows")
    p.full_refresh(spark.createDataFrame([], RAW_SCHEMA))
    named = spark.table(p.store.qualified(FACT_TABLE))
    assert named.columns == FACT_COLUMNS and named.count() == 0


def test_merge_report_counts_what_each_delivery_changed(spark, work_dir):
    feed = random_feed(7, loads=2)
    p = new_pipeline(spark, work_dir, "report")
    seed_store(spark, p)
    expected, state = [], {k: (dict(v) if isinstance(v, dict) else list(v)) for k, v in STORED.items()}
    for k in (1, 2):
        load = [r for r in feed if r[9] == k]
        before = state["fact_sales"]
        state = model.apply_load(state, load)
        keys = {r[3:] for r in model.fact_rows(load, state)}
        removed = sum(r[3:] in keys for r in before)
        expected.append((k, len(before), removed, len(load), len(state["fact_sales"]), len({r[5] for r in load})))
    assert sorted(map(tuple, p.merge_report(spark.createDataFrame(feed, RAW_SCHEMA)).collect())) == expected


def test_large_deliveries_are_reported_from_what_they_changed(spark, work_dir, monkeypatch):
    """Between two versions, only the added rows and those that they replaced differ."""
    raw = spark.createDataFrame(random_feed(7, loads=3), RAW_SCHEMA)
    small, large = new_pipeline(spark, work_dir, "small"), new_pipeline(spark, work_dir, "beside")
    for p in (small, large):
        seed_store(spark, p)
    expected = sorted(map(tuple, small.merge_report(raw).collect()))
    monkeypatch.setattr(facts, "FACT_KEY_BROADCAST_ROWS", 0)
    assert sorted(map(tuple, large.merge_report(raw.where("load_id < 3")).collect())) == expected[:2]
    before, rows = large.store.folders(FACT_TABLE), table_rows(large, FACT_TABLE)
    large.run_incremental(raw, write_silver=False, load_ids=[3])
    change = large.store.difference(FACT_TABLE, before, large.store.folders(FACT_TABLE), FACT_SCHEMA).collect()
    more, less = (Counter(tuple(r)[:-1] for r in change if r._sign == sign) for sign in (1, -1))
    assert rows - less + more == table_rows(large, FACT_TABLE)
    assert (less.total(), more.total()) == expected[2][2:4]

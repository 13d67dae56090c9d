"""Facts by line id and the report that follows the fact table, on small feeds."""

from collections import Counter

from starflow.plans import facts
from starflow.plans.lines import LINE_TABLE, load_lines, merge_lines
from starflow.plans.report_changes import BranchMonths
from starflow.plans.specs import FACT_TABLE, SALES_DIMENSIONS
from starflow.sources.schemas import LINE_SCHEMA, RAW_SCHEMA
from test_pipeline import new_pipeline, random_feed, seed_store


def test_each_line_is_its_last_change(spark, work_dir):
    # Line ids are made up: every third row restates a line, perhaps with other keys.
    feed = [((i * 7919) % 10_007, i % 70, *r) for i, r in enumerate(random_feed(31, loads=3))]
    last = {}
    for r in sorted(feed, key=lambda r: (r[11], r[0])):
        last[r[1]] = r
    lines = spark.createDataFrame(feed, LINE_SCHEMA)
    p = new_pipeline(spark, work_dir, "lines")
    seed_store(spark, p)
    load_lines(p, lines)

    def stored():
        rows = p.store.read(LINE_TABLE)
        for spec in SALES_DIMENSIONS:
            rows = rows.join(p.table(spec.name).select(spec.key, spec.business_key), spec.key, "left")
        return Counter((r.line_id, r.Revenue, r.Units_sold, r.Branch_ID, r.Dealer_ID, r.Model_ID, r.Date_ID) for r in rows.collect())

    expected = Counter((r[1], r[9], r[10], r[2], r[4], r[6], r[7]) for r in last.values())
    assert stored() == expected
    merge_lines(p, lines, 3)
    merge_lines(p, lines, 1)  # a late repeat of the first delivery hides nothing newer
    assert stored() == expected


def test_large_deliveries_of_lines_leave_stored_files_as_they_are(spark, work_dir, monkeypatch):
    # Line ids are made up, far apart and with restated lines that change their dates.
    feed = [(i, (i * 7919) % 150 * 700_000, *r) for i, r in enumerate(random_feed(34, loads=3))]
    lines, tables = spark.createDataFrame(feed, LINE_SCHEMA), []
    for name, limit in (("rewritten", facts.FACT_KEY_BROADCAST_ROWS), ("beside", 0)):
        monkeypatch.setattr(facts, "FACT_KEY_BROADCAST_ROWS", limit)
        p = new_pipeline(spark, work_dir, name)
        seed_store(spark, p)
        load_lines(p, lines.where("load_id = 1"))
        first = set(p.store.folders(LINE_TABLE))
        load_lines(p, lines)
        assert (first <= set(p.store.folders(LINE_TABLE))) == (name == "beside")
        tables.append(Counter(map(tuple, p.store.read(LINE_TABLE).collect())))
        by_name = spark.table(p.store.qualified(LINE_TABLE)).select(p.store.read(LINE_TABLE).columns)
        assert Counter(map(tuple, by_name.collect())) == tables[-1]
    monkeypatch.undo()
    merge_lines(p, lines, 2)  # a small delivery after large ones
    tables.append(Counter(map(tuple, p.store.read(LINE_TABLE).collect())))
    assert tables[0] == tables[1] == tables[2] and max(tables[0].values()) == 1


def test_report_equals_one_made_afresh_after_every_delivery(spark, work_dir):
    raw = spark.createDataFrame(random_feed(32, loads=3), RAW_SCHEMA)
    p = new_pipeline(spark, work_dir, "months")
    seed_store(spark, p)
    report = BranchMonths(p)
    before = {(r.month, r.Branch_ID): tuple(r)[2:] for r in report.figures().collect()}
    for load in (1, 2, 3):
        p.run_incremental(raw, write_silver=False, load_ids=[load])
        report.update(load)
        after = {(r.month, r.Branch_ID): tuple(r)[2:] for r in report.figures().collect()}
        dims = [{r[s.key]: r[s.business_key] for r in p.table(s.name).collect()} for s in SALES_DIMENSIONS if s.name in ("dim_branch", "dim_date")]
        afresh = {}
        for r in p.table(FACT_TABLE).collect():
            day = dims[1].get(r.dim_date_key)
            afresh.setdefault((day and f"{day[2:6]}-{day[6:8]}-01", dims[0].get(r.dim_branch_key)), []).append(r)

        def total(rows, column):
            known = [r[column] for r in rows if r[column] is not None]
            return sum(known) if known else None
        assert {(m and str(m), b): f for (m, b), f in after.items()} == {
            k: (len(rows), total(rows, "Units_sold"), total(rows, "Revenue")) for k, rows in afresh.items()}
        logged = {(r.month, r.Branch_ID): r for r in report.changes().where(f"load_id = {load}").collect()}
        none = (0, None, None)
        assert set(logged) == {k for k in before | after if before.get(k, none) != after.get(k, none)}
        for k, r in logged.items():
            assert (r.lines_before, r.units_before, r.revenue_before) == before.get(k, none)
            assert (r.lines_after, r.units_after, r.revenue_after) == after.get(k, none)
        before = after
    lines = report.changes().count()
    p.apply_loads(raw, [3], write_silver=False, force=True)
    report.update(3)
    assert report.changes().count() == lines


def test_report_follows_large_deliveries_stored_beside_the_others(spark, work_dir, monkeypatch):
    raw, logs = spark.createDataFrame(random_feed(33, loads=2), RAW_SCHEMA), []
    for name, limit in (("rewritten", facts.FACT_KEY_BROADCAST_ROWS), ("beside", 0)):
        monkeypatch.setattr(facts, "FACT_KEY_BROADCAST_ROWS", limit)
        p = new_pipeline(spark, work_dir, name)
        seed_store(spark, p)
        report = BranchMonths(p)
        for load in (1, 2):
            p.run_incremental(raw, write_silver=False, load_ids=[load])
            report.update(load)
        logs.append((Counter(map(tuple, report.changes().collect())), Counter(map(tuple, report.figures().collect()))))
    assert logs[0] == logs[1] and logs[0][0]

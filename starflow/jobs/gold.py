"""Jobs that build and maintain the gold star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.jobs import new_pipeline, read_lines, read_raw, read_stored, stored_gold
from starflow.plans.lines import LINE_TABLE, load_lines
from starflow.plans.pipeline import SalesPipeline, delivery_numbers
from starflow.plans import quality, reports
from starflow.plans.dimensions import build_dimension
from starflow.plans.facts import fact_rows, with_part
from starflow.plans.history import DimensionHistory
from starflow.plans.report_changes import BranchMonths
from starflow.plans.sample import write_star_sample
from starflow.plans.specs import (DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, FACT_TABLE,
                                  GOLD_TABLES, SALES_DIMENSIONS, DimensionSpec)
from starflow.plans.summaries import LoadSummaries, load_ranges
from starflow.plans.withdraw import withdraw_load
from starflow.sources.schemas import FACT_COLUMNS, FACT_SCHEMA, LINE_FACT_SCHEMA
from starflow.sources.tables import TableStore


def _initial_dimension(spark: SparkSession, sf_dir: str, spec: DimensionSpec) -> DataFrame:
    """Build a dimension from the whole feed with nothing stored, write it as a
    gold table and return the stored table."""
    pipeline = new_pipeline(spark, f"{spec.name}_initial")
    pipeline.ensure_namespaces()
    pipeline.store.write(build_dimension(read_raw(spark, sf_dir), spec), spec.name)
    return pipeline.table(spec.name)


def dim_model_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial_dimension(spark, sf_dir, DIM_MODEL)


def dim_branch_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial_dimension(spark, sf_dir, DIM_BRANCH)


def dim_dealer_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial_dimension(spark, sf_dir, DIM_DEALER)


def dim_date_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial_dimension(spark, sf_dir, DIM_DATE)


def _initial_star(spark: SparkSession, sf_dir: str, job: str):
    """Full refresh of silver and gold from the whole feed."""
    pipeline = new_pipeline(spark, job)
    counts = pipeline.full_refresh(read_raw(spark, sf_dir))
    return pipeline, counts


def fact_sales_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four dimensions are stored first; the fact table resolves the feed
    against them as stored."""
    pipeline = new_pipeline(spark, "fact_sales_initial")
    pipeline.ensure_namespaces()
    raw = read_raw(spark, sf_dir)
    for spec in SALES_DIMENSIONS:
        pipeline.store.write(build_dimension(raw, spec), spec.name)
    pipeline.store.write(with_part(fact_rows(raw, pipeline.dimensions())), FACT_TABLE)
    return pipeline.table(FACT_TABLE).select(*FACT_COLUMNS)


def gold_initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial_star(spark, sf_dir, "gold_initial_load")[1]


def fact_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    pipeline, _ = _initial_star(spark, sf_dir, "fact_reconciliation")
    return quality.fact_reconciliation(pipeline.silver(), pipeline.table(FACT_TABLE))


def fact_sales_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    pipeline, _ = _initial_star(spark, sf_dir, "fact_sales_wide")
    dims = {spec.name: pipeline.table(spec.name) for spec in SALES_DIMENSIONS}
    return reports.fact_sales_wide(pipeline.table(FACT_TABLE), dims)


def _incremental(spark: SparkSession, sf_dir: str, job: str, tables: list[str],
                 write_silver: bool, loads_per_commit: int | None = 1) -> SalesPipeline:
    """Seed the stored tables, then apply every delivery in order. With
    ``loads_per_commit=None`` the whole backlog is merged in one set-based pass
    per table, which equals merging the deliveries one by one."""
    pipeline = new_pipeline(spark, job)
    stored = stored_gold(spark, sf_dir)
    pipeline.seed({name: stored[name] for name in tables})
    pipeline.run_incremental(read_raw(spark, sf_dir), tables=tables, write_silver=write_silver,
                             loads_per_commit=loads_per_commit)
    return pipeline


def _dimension_incremental(spark: SparkSession, sf_dir: str, spec: DimensionSpec) -> DataFrame:
    pipeline = _incremental(spark, sf_dir, f"{spec.name}_incremental", [spec.name], False)
    return pipeline.table(spec.name).select(*spec.columns)


def dim_model_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension_incremental(spark, sf_dir, DIM_MODEL)


def dim_branch_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension_incremental(spark, sf_dir, DIM_BRANCH)


def dim_dealer_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension_incremental(spark, sf_dir, DIM_DEALER)


def dim_date_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension_incremental(spark, sf_dir, DIM_DATE)


def fact_sales_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    pipeline = _incremental(spark, sf_dir, "fact_sales_incremental", GOLD_TABLES, False)
    return pipeline.table(FACT_TABLE).select(*FACT_COLUMNS)


def fact_incremental_catchup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact table after a backlog of deliveries merged in one commit."""
    pipeline = _incremental(spark, sf_dir, "fact_incremental_catchup", GOLD_TABLES, False, None)
    return pipeline.table(FACT_TABLE).select(*FACT_COLUMNS)


def fact_merge_touched_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each delivery's merge changed in the stored fact table."""
    pipeline = new_pipeline(spark, "fact_merge_touched_parts")
    pipeline.seed(stored_gold(spark, sf_dir))
    return pipeline.merge_report(read_raw(spark, sf_dir))


def sales_dashboard_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The monthly sales table of a dashboard, written as a gold table from the
    star as it stands after all deliveries."""
    pipeline = _incremental(spark, sf_dir, "sales_dashboard_monthly", GOLD_TABLES, False, None)
    dims = {spec.name: dim for spec, dim in pipeline.dimensions().items()}
    pipeline.store.write(reports.sales_monthly(pipeline.table(FACT_TABLE), dims), "sales_monthly")
    return spark.table(pipeline.store.qualified("sales_monthly"))


def sales_by_load_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines, dealers and median unit price per branch over every range of deliveries,
    from one stored summary per delivery."""
    summaries = LoadSummaries(new_pipeline(spark, "sales_by_load_range").store, "branch_load_summaries", "Branch_ID")
    summaries.add(read_raw(spark, sf_dir))
    return load_ranges(summaries.read(), "Branch_ID")


def gold_late_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored star after deliveries that arrive out of order: every fifth
    one comes last. Facts carry business keys and current names, which do not
    depend on the order of arrival."""
    pipeline, raw = new_pipeline(spark, "gold_late_delivery"), read_raw(spark, sf_dir)
    pipeline.seed(stored_gold(spark, sf_dir))
    with pipeline.split_feed(raw) as feed:
        for load in sorted(delivery_numbers(feed), key=lambda k: (k % 5 == 0, k)):
            pipeline.run_incremental(feed, load_ids=[load], write_silver=False)
    rows = pipeline.table(FACT_TABLE)
    for spec, dimension in pipeline.dimensions().items():
        rows = rows.join(dimension, spec.key, "left")
    return rows.select("Revenue", "Units_sold", "Unit_price", "Branch_ID", "BranchName", "Dealer_ID", "DealerName", "Model_ID", "Date_ID")


# The delivery that proved faulty and is taken back.
FAULTY_LOAD = 12


def gold_withdraw_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact table after all deliveries were applied and a faulty one was
    taken back, with the rows it had replaced."""
    pipeline = _incremental(spark, sf_dir, "gold_withdraw_load", GOLD_TABLES, True, None)
    withdraw_load(pipeline, FAULTY_LOAD)
    return pipeline.table(FACT_TABLE).select(*FACT_COLUMNS)


def fact_sales_by_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact table of a feed whose lines carry an id, one row per line."""
    pipeline, stored = new_pipeline(spark, "fact_sales_by_line"), stored_gold(spark, sf_dir)
    pipeline.seed({spec.name: stored[spec.name] for spec in SALES_DIMENSIONS})
    load_lines(pipeline, read_lines(spark, sf_dir))
    return pipeline.store.read(LINE_TABLE, LINE_FACT_SCHEMA)


def monthly_report_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published monthly figures that each delivery changed."""
    pipeline = new_pipeline(spark, "monthly_report_changes")
    pipeline.seed(stored_gold(spark, sf_dir))
    report = BranchMonths(pipeline)
    with pipeline.split_feed(read_raw(spark, sf_dir)) as feed:
        for load in delivery_numbers(feed):
            pipeline.run_incremental(feed, write_silver=False, load_ids=[load])
            report.update(load)
    return report.changes()


def gold_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each branch and dealer, after all deliveries were merged into
    the histories that began with the stored dimensions."""
    store, raw, histories = new_pipeline(spark, "gold_history_load").store, read_raw(spark, sf_dir), []
    for member_type, spec in (("branch", DIM_BRANCH), ("dealer", DIM_DEALER)):
        history = DimensionHistory(store, spec)
        history.start(read_stored(spark, sf_dir, spec.name))
        history.add(raw)
        histories.append(history.read().select(F.lit(member_type).alias("member_type"), "*"))
    return histories[0].unionByName(histories[1])


def gold_star_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The facts of a small copy of the stored star, with the business keys found in the
    copy's own dimensions."""
    pipeline, stored = new_pipeline(spark, "gold_star_sample"), stored_gold(spark, sf_dir)
    small = TableStore(spark, pipeline.root, f"{pipeline.store.namespace}_sample")
    write_star_sample(small, stored[FACT_TABLE], {spec: stored[spec.name] for spec in SALES_DIMENSIONS})
    rows = small.read(FACT_TABLE, FACT_SCHEMA)
    for spec in SALES_DIMENSIONS:
        rows = rows.join(small.read(spec.name, spec.schema).select(spec.key, spec.business_key), spec.key, "left")
    return rows.select(*FACT_COLUMNS, "Branch_ID", "Dealer_ID", "Model_ID", "Date_ID")


def gold_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivery applied in order to silver and the stored star; returns
    each dataset's row count after the last delivery."""
    return _incremental(spark, sf_dir, "gold_incremental_load", GOLD_TABLES, True).row_counts()


def gold_load_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each delivery applied, then applied again; the rows the repeat changed."""
    pipeline = new_pipeline(spark, "gold_load_replay")
    pipeline.seed(stored_gold(spark, sf_dir))
    return pipeline.replay_check(read_raw(spark, sf_dir))

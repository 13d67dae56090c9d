"""Every job with reference SQL returns the same rows as DuckDB over the same
tables. The jobs that apply every delivery one commit at a time are covered by
the brute-force model in test_pipeline.py instead, to keep this suite quick."""

import pytest

from starflow.jobs import gold, io, members, quality, reports
from starflow.jobs.reference_sql import REFERENCE_SQL
from compare import diff

JOBS = {name: getattr(mod, name) for mod in (io, members, reports, quality, gold)
        for name in dir(mod) if name in REFERENCE_SQL}
JOBS["upsert_scd1"] = members.upsert_scd1_job
ONE_COMMIT_PER_LOAD = {"gold_incremental_load", "gold_load_replay", "upsert_create_or_merge",
                       "fact_sales_by_line", "monthly_report_changes"}
ORDERED = {"units_by_year_branch": [0, 1, 2], "sort_multi_key": [6, 7, 2, 4, 0, 5, 10]}
ON_ODD = ["dim_dealer_initial", "dim_branch_incremental", "fact_sales_incremental", "member_name_conflicts",
          "bronze_quarantine", "upsert_composite_key", "top_dealers_per_year", "sort_multi_key",
          "load_column_profile", "sales_dashboard_monthly", "gold_withdraw_load"]


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - ONE_COMMIT_PER_LOAD))
def test_job_matches_reference_sql(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    assert diff(df, small_dir, REFERENCE_SQL[name], ordered=name in ORDERED, order_cols=ORDERED.get(name)) == ""


@pytest.mark.parametrize("name", ON_ODD)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    assert diff(df, odd_dir, REFERENCE_SQL[name], ordered=name in ORDERED, order_cols=ORDERED.get(name)) == ""

"""Physical plans: pruned scans, no Python evaluation, bounded windows."""

from starflow.jobs import members, read_raw, reports
from starflow.plans import reports as report_plans
from starflow.plans.silver import to_silver


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns(spark, small_dir):
    text = plan(report_plans.units_by_year_branch(to_silver(read_raw(spark, small_dir))))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "Year" in schema and "BranchName" in schema and "Units_sold" in schema
    assert "Dealer_ID" not in schema and "Revenue" not in schema


def test_no_python_evaluation_in_jobs(spark, small_dir):
    for job in (members.dedupe_by_key, members.assign_surrogate_keys, reports.top_dealers_per_year,
                reports.revenue_rollup_year_branch_category, members.join_star_keys):
        text = plan(job(spark, small_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_dealers_limits_each_year_before_the_shuffle(spark, small_dir):
    df = reports.top_dealers_per_year(spark, small_dir)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_scan_the_feed_once(spark, small_dir):
    for job in (reports.revenue_by_branch_year, reports.dealer_share_of_branch_units):
        assert plan(job(spark, small_dir)).count("FileScan parquet") == 1


def test_facts_are_summed_before_they_meet_the_models(spark, small_dir):
    text = reports.gold_revenue_by_category(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert text.rindex("Aggregate [dim_model_key") > text.index("Join ")


def test_member_numbering_is_partitioned(spark, small_dir):
    text = plan(members.assign_surrogate_keys(spark, small_dir))
    # Members are numbered in windows partitioned by MD5 bucket; only the
    # bounded table of bucket counts is ever gathered in one partition.
    assert "row_number()" in text and "_b" in text

"""The command line: one job to a folder, and a full refresh that a later
incremental run leaves as it is."""

import uuid

from starflow.__main__ import main
from starflow.jobs import reports


def test_job_writes_its_result(spark, small_dir, work_dir):
    main(["job", "units_by_year_branch", small_dir, f"{work_dir}/units"])
    written = spark.read.parquet(f"{work_dir}/units")
    expected = reports.units_by_year_branch(spark, small_dir)
    assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))


def test_incremental_after_full_refresh_adds_nothing(spark, small_dir, work_dir):
    part = uuid.uuid4().hex[:8]
    places = [f"{small_dir}/car_sales_raw.parquet", work_dir, "--gold-namespace", f"gold_{part}", "--silver-namespace", f"silver_{part}"]
    main(["full-refresh", *places])
    facts = spark.table(f"gold_{part}.fact_sales")
    files = facts.inputFiles()
    assert facts.count() == spark.read.parquet(places[0]).count()
    main(["incremental", *places, "--loads-per-commit", "0"])
    assert spark.table(f"gold_{part}.fact_sales").inputFiles() == files

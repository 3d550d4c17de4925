"""Physical plans: what reaches the scan, where the shuffles are, and what never appears."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from idlecore.plans import reports, telemetry

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan(spark, medium):
    plan = plan_of(reports.user_efficiency_summary(spark, medium))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("submit_line" not in s and "comment" not in s for s in scans)
    assert "partial_max" in plan


def test_interval_join_is_an_equi_join(spark, medium):
    plan = plan_of(telemetry.job_gpu_samples(spark, medium))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin).*_bucket", plan)
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_python_in_any_report(spark, small):
    from idlecore.plans import digests

    for df in (
        reports.lost_cpu_by_runtime(spark, small),
        reports.runtime_histogram(spark, small),
        reports.latest_jobs(spark, small),
        telemetry.enrich_gpu_usage(spark, small, as_of=1707000000),
        telemetry.load_gpu_samples(spark, small),
        digests.monthly_user_digests(spark, small),
    ):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_published_window_prunes_months(spark, scratch, small):
    from idlecore.plans.refresh import run_refresh
    from idlecore.sources.tables import read_table

    root = f"{scratch}/jobs"
    run_refresh(
        spark,
        read_table(spark, small, "job_records"),
        read_table(spark, small, "gpu_inventory"),
        read_table(spark, small, "gpu_samples"),
        root,
        incremental=False,
    )
    jobs = reports.published_jobs(spark, root, 1704063600, 1706741999)
    plan = plan_of(jobs.where(F.col("partition_name").isin("lab", "guest")))
    assert re.search(r"PartitionFilters: \[[^\]]*end_month", plan)
    assert re.search(r"PushedFilters: \[[^\]]*partition_name", plan)


def test_state_report_leaves_wide_columns_unread(spark, small):
    plan = plan_of(reports.job_count_by_state(spark, small))
    assert "node_list" not in plan and "gpu_util" not in plan


def test_runs_since_1970_touch_only_days_with_samples(spark):
    from idlecore.operators.gpu import sample_period, with_run_buckets

    day = 86400
    samples = spark.createDataFrame([(19700 * day,), (19702 * day,)], "ts_s long")
    spans = spark.createDataFrame([(0, 19800 * day), (19701 * day, 19701 * day + 5), (5, 9)], "start_s long, end_s long")
    rows = with_run_buckets(spans, sample_period(samples), day).groupBy("start_s").count().collect()
    assert {r["start_s"]: r["count"] for r in rows} == {0: 3, 19701 * day: 1}

"""Per-job column operators and period filters."""

from __future__ import annotations

from builders import DAY, LO, job, records
from idlecore.operators import columns, filters, records as rec, states


def test_runtime_bucket_columns_match_the_reports(spark, medium):
    from idlecore.sources.tables import read_table

    jobs = rec.allocations(rec.upsert_job_records(read_table(spark, medium, "job_records")))
    rows = filters.reportable_jobs(jobs)
    left = columns.with_runtime_bucket(rows, "left").where("bucket IS NOT NULL").groupBy("bucket", "bucket_label").count()
    hist = {r["bucket"]: (r["label"], r["job_count"]) for r in states.runtime_histogram(jobs).collect() if r["job_count"]}
    assert {r["bucket"]: (r["bucket_label"], r["count"]) for r in left.collect()} == hist
    fin = filters.finished_jobs(rows).dropna(subset=["start_s", "end_s", "cpu_time_s", "total_cpu_s"])
    right = {r["bucket"]: r["bucket_label"] for r in columns.with_runtime_bucket(fin, "right").where("bucket IS NOT NULL").collect()}
    assert right == {r["bucket"]: r["label"] for r in states.lost_cpu_by_runtime(jobs).collect()}


def test_labels_and_categories(spark):
    df = records(spark, [job("1", state="CANCELLED by 9", job_name="spawner-jupyterhub", elapsed_s=93784, total_cpu_s=0.0)])
    row = columns.with_duration_text(columns.with_job_category(columns.with_state_category(columns.with_local_times(df)))).first()
    assert (row["category"], row["job_category"], row["elapsed_text"]) == ("CANCELLED", "Jupyterhub", "1T 2:3:4")
    assert row["start_local"] == "2024-01-01 01:00:00"
    lost = columns.with_lost_cpu(df, 0.5).first()["lost_raw"]
    assert abs(lost - 0.5 * 8 * 93784 / 86400) < 1e-9


def test_min_runtime_and_periods(spark):
    df = records(spark, [job("1", elapsed_s=60), job("2", elapsed_s=600), job("3", start_s=LO - 40 * DAY)])
    assert sorted(r["job_id"] for r in filters.jobs_with_min_runtime(df, 5).collect()) == ["2", "3"]
    jan = filters.jobs_in_period(df, "previous_month", as_of=1707000000)
    assert sorted(r["job_id"] for r in jan.collect()) == ["1", "2"]
    recent = filters.jobs_in_period(df, "recent", as_of=LO + 2 * DAY)
    assert sorted(r["job_id"] for r in recent.collect()) == ["1", "2"]


def test_window_bounds(spark):
    df = records(spark, [job("done"), job("running", state="RUNNING", end_s=None), job("pending", state="PENDING", start_s=None, end_s=None)])
    ids = lambda d: sorted(r["job_id"] for r in d.collect())
    assert ids(filters.jobs_in_window(df)) == ["done", "pending", "running"]
    assert ids(filters.jobs_in_window(df, lo=LO)) == ["done", "running"]
    assert ids(filters.jobs_in_window(df, hi=LO + 10 * DAY)) == ["done"]


def test_published_reader_keeps_unfinished_without_upper_bound(spark, scratch):
    from idlecore.plans.refresh import run_refresh
    from idlecore.plans.reports import published_jobs
    from idlecore.schema import GPU_INVENTORY, GPU_SAMPLES

    df = records(spark, [job("done"), job("running", state="RUNNING", end_s=None), job("old", start_s=LO - 40 * DAY)])
    inv = spark.createDataFrame([], GPU_INVENTORY)
    smp = spark.createDataFrame([], GPU_SAMPLES)
    root = f"{scratch}/jobs"
    run_refresh(spark, df, inv, smp, root, incremental=False)
    ids = lambda d: sorted(r["job_id"] for r in d.collect())
    assert ids(published_jobs(spark, root, lo=LO)) == ["done", "running"]
    assert ids(published_jobs(spark, root, lo=LO, hi=LO + 10 * DAY)) == ["done"]
    assert ids(published_jobs(spark, root)) == ["done", "old", "running"]

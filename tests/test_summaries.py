"""Efficiency reports on the hand-worked jobs."""

from __future__ import annotations

import pytest

from builders import DAY, HI, LO, job, records, worked_jobs
from idlecore.operators import digests, records as rec, states, summaries


@pytest.fixture()
def jobs(spark):
    return rec.job_table(rec.upsert_job_records(records(spark, worked_jobs())))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_user_summary_half_factor(jobs):
    got = by_key(summaries.user_efficiency_summary(jobs, LO, HI, 0.5), "user_name")
    assert set(got) == {"ua", "ub"}
    ua, ub = got["ua"], got["ub"]
    assert ua["accounts"] == "x,y" and ua["job_count"] == 2
    assert (ua["cpu_days"], ua["lost_cpu_days"], ua["cpu_eff_pct"]) == (12.0, 10.0, 16.7)
    assert (ua["gpu_days"], ua["lost_gpu_days"], ua["gpu_eff_pct"]) == (4.0, 3.5, 13.0)
    assert (ub["job_count"], ub["cpu_days"], ub["lost_cpu_days"], ub["cpu_eff_pct"]) == (1, 8.0, 0.0, 100.0)
    assert ub["gpu_days"] is None and ub["lost_gpu_days"] is None and ub["gpu_eff_pct"] is None


def test_user_summary_full_factor(jobs):
    got = by_key(summaries.user_efficiency_summary(jobs, LO, HI, 1.0), "user_name")
    assert (got["ua"]["cpu_days"], got["ua"]["lost_cpu_days"], got["ua"]["cpu_eff_pct"]) == (24.0, 22.0, 8.3)
    assert (got["ub"]["cpu_days"], got["ub"]["lost_cpu_days"], got["ub"]["cpu_eff_pct"]) == (16.0, 3.0, 81.3)


def test_digest_figures(jobs):
    got = by_key(digests.monthly_user_efficiency(jobs), "user_name")
    assert got["ua"]["cpu_eff_pct"] == 16.7
    assert (got["ua"]["lost_gpu_days"], got["ua"]["gpu_eff_pct"]) == (1.5, 12.5)
    assert got["ub"]["cpu_eff_pct"] == 100.0 and got["ub"]["gpu_days"] == 0.0


def test_state_reports(jobs):
    counts = {r["category"]: r["job_count"] for r in states.job_count_by_state(jobs, LO, HI).collect()}
    assert counts == {"COMPLETED": 1, "CANCELLED": 1, "FAILED": 1}
    lost = {r["category"]: r["lost_cpu_days"] for r in states.lost_cpu_by_state(jobs, LO, HI, 0.5).collect()}
    assert lost == {"COMPLETED": 3.0, "CANCELLED": 2.0, "FAILED": 0.0}
    cats = {r["job_category"]: r["lost_cpu_days"] for r in states.lost_cpu_by_category(jobs, LO, HI, 0.5).collect()}
    assert cats == {"Batch": 5}


def test_runtime_reports(jobs):
    hist = [(r["label"], r["job_count"]) for r in states.runtime_histogram(jobs, LO, HI).collect()]
    assert len(hist) == 10 and sum(n for _, n in hist) == 3
    assert [lab for lab, n in hist if n] == ["1d - 2d"] and dict(hist)["1d - 2d"] == 3
    lost = {r["label"]: r["lost_cpu_days"] for r in states.lost_cpu_by_runtime(jobs, LO, HI, 0.5).collect()}
    assert lost == {"8h - 1d": 5.0, "1d - 2d": 0.0}


def test_cluster_total(jobs):
    row = states.cluster_efficiency(jobs, LO, HI, 0.5).first()
    assert (row["cpu_days_booked"], row["cpu_days_lost"], row["efficiency_pct"]) == (20, 5, 75.0)


def test_cluster_total_of_nothing(spark, jobs):
    row = states.cluster_efficiency(jobs.limit(0), LO, HI, 0.5).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0.0)]


def test_rescale_edge_cases(spark):
    groups = spark.createDataFrame([("a", 2.0), ("b", -3.0)], "k string, x double")
    got = {r["k"]: r["v"] for r in groups.select("k", states.rescale_to_net(groups, "x").alias("v")).collect()}
    assert got == {"a": 0.0, "b": 0.0}


def test_category_rounding_is_half_even(spark):
    rows = [
        job("a", job_name="simulate", elapsed_s=DAY, ncpus=5, total_cpu_s=0.0),
        job("b", job_name="spawner-jupyterhub", elapsed_s=DAY, ncpus=7, total_cpu_s=0.0),
    ]
    jobs = rec.job_table(records(spark, rows))
    got = {r["job_category"]: r["lost_cpu_days"] for r in states.lost_cpu_by_category(jobs, LO, HI, 0.5).collect()}
    assert got == {"Batch": 2, "Jupyterhub": 4}


def test_histogram_edges_depend_on_longest_job(spark):
    rows = [job(str(i), elapsed_s=60 * m, total_cpu_s=0.0) for i, m in enumerate([0, 2, 5])]
    jobs = rec.job_table(records(spark, rows))
    left = [r["job_count"] for r in states.runtime_histogram(jobs).collect()]
    right = [r for r in states.lost_cpu_by_runtime(jobs, f=1.0).collect()]
    assert left == [1, 2]
    assert [r["bucket"] for r in right] == [0, 1]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=12))
def test_rescaled_parts_sum_to_net(spark, values):
    groups = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(values)], "k string, x double")
    got = [r["v"] for r in groups.select(states.rescale_to_net(groups, "x").alias("v")).collect()]
    assert all(v >= 0 for v in got)
    assert abs(sum(got) - max(sum(values), 0.0)) <= 1e-6 * max(1.0, sum(abs(v) for v in values))

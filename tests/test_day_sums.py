"""Window reports from day sums equal the reports over single jobs; listings read the newest months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import DAY, HI, LO, job, records, worked_jobs
from conftest import rows_of
from idlecore.operators import day_sums, states, summaries
from idlecore.plans import job_table, windows
from idlecore.plans.reports import current_jobs

REPORTS = [
    (day_sums.user_efficiency_summary, summaries.user_efficiency_summary),
    (day_sums.lost_cpu_by_state, states.lost_cpu_by_state),
    (day_sums.lost_cpu_by_category, states.lost_cpu_by_category),
    (day_sums.cluster_efficiency, states.cluster_efficiency),
]
# Whole local days, bounds within a day, a part of one day, and open windows.
WINDOWS = [(LO, HI), (LO + 5000, HI - 7000), (LO + 5000, LO + 60000), (LO, None), (None, HI - 1), (None, None)]


def no_updates(_):
    return None, lambda rows: None


@pytest.fixture(scope="module", params=["small", "odd"])
def jobs(spark, request):
    return current_jobs(spark, request.getfixturevalue(request.param)).cache()


@pytest.mark.parametrize("lo, hi", WINDOWS)
def test_sums_equal_the_direct_reports(jobs, lo, hi):
    cells = day_sums.cells_in_window(day_sums.day_sums(jobs), jobs, lo, hi).cache()
    for from_sums, direct in REPORTS:
        assert rows_of(from_sums(cells, 0.5)) == rows_of(direct(jobs, lo, hi, 0.5)), direct.__name__
    assert rows_of(day_sums.job_count_by_state(cells)) == rows_of(states.job_count_by_state(jobs, lo, hi))


def test_days_at_the_change_of_clocks():
    # Berlin skips an hour on 31 March 2024; the local day lasts 23 hours.
    midnight = 1711839600
    assert [str(d) for d in day_sums.whole_days(midnight, midnight + 23 * 3600 - 1)] == ["2024-03-31", "2024-03-31"]
    assert [str(d) for d in day_sums.whole_days(midnight + 1, midnight + 23 * 3600 - 2)] == ["2024-04-01", "2024-03-30"]


def test_published_sums_follow_the_job_table(spark, scratch):
    root = f"{scratch}/table"
    job_table.publish_changes(spark, root, records(spark, worked_jobs()), no_updates)
    changes = [job("3", state="TIMEOUT", start_s=LO + 40 * DAY, total_cpu_s=1.0 * DAY, batch_seq=2), job("8", total_cpu_s=1.0 * DAY, batch_seq=2)]
    job_table.publish_changes(spark, root, records(spark, changes), no_updates)
    jobs = job_table.published_job_rows(spark, root)
    for lo, hi in [(LO, HI), (LO + 4000, None)]:
        assert rows_of(day_sums.user_efficiency_summary(windows.window_sums(spark, root, lo, hi))) == rows_of(summaries.user_efficiency_summary(jobs, lo, hi))
    one = day_sums.user_efficiency_summary(windows.window_sums(spark, root, LO, HI, job_id="8"))
    assert rows_of(one, ["user_name", "job_count"]) == [("ua", 1)]
    whole = windows.window_sums(spark, root, LO, HI)
    assert all("/day_sums/" in f for f in whole.inputFiles())

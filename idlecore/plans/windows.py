"""Reports over the published job table that read only what a window or a listing needs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from idlecore.operators import day_sums, listing
from idlecore.operators.filters import filter_jobs, jobs_in_window
from idlecore.plans import job_table
from idlecore.plans.reports import published_jobs
from idlecore.sources.snapshots import NONE


def window_sums(
    spark: SparkSession,
    out_root: str,
    lo: int | None = None,
    hi: int | None = None,
    partitions: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    user: str | None = None,
    job_id: str | None = None,
) -> DataFrame:
    """The published day sums of a window, for the reports of ``operators.day_sums``.

    Single jobs are read only for days that a bound cuts, or to report on one job.
    """
    jobs = filter_jobs(published_jobs(spark, out_root, lo, hi), partitions, accounts, user, job_id)
    if job_id:
        return day_sums.day_sums(jobs_in_window(jobs, lo, hi))
    sums = filter_jobs(job_table.published_day_sums(spark, out_root), partitions, accounts, user)
    return day_sums.cells_in_window(sums, jobs, lo, hi)


def latest_published_jobs(
    spark: SparkSession,
    out_root: str,
    lo: int | None = None,
    hi: int | None = None,
    n: int = listing.DEFAULT_LISTING_ROWS,
    **only: Sequence[str] | str | None,
) -> DataFrame:
    """``listing.latest_jobs`` over the published job table, read from the newest month backwards.

    Months are added until they hold ``n`` jobs in scope; each step looks at
    twice as many as the one before, so a rare user's jobs take few steps.
    """
    months = job_table.published_months(spark, out_root)
    if hi is not None:
        newest = dt.datetime.fromtimestamp(hi, dt.timezone.utc).strftime("%Y-%m")
        months = [m for m in months if m != NONE and m <= newest]
    chosen, found, step = [], 0, 1
    while months and found < n:
        new, months = months[:step], months[step:]
        rows = filter_jobs(jobs_in_window(job_table.published_job_months(spark, out_root, set(new)), lo, hi), **only)
        found += rows.limit(n - found).count()
        chosen, step = chosen + new, 2 * step
    return listing.latest_jobs(job_table.published_job_months(spark, out_root, set(chosen)), lo, hi, n, **only)

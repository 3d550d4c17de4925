"""Row filters shared by the reports.

They compare raw epoch columns with literals, so Catalyst pushes them into
the Parquet scan as ``PushedFilters``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlecore.functions.expressions import EXCLUDED_JOB_NAMES, EXCLUDED_PARTITIONS, UNFINISHED_STATES


def jobs_in_window(jobs: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Jobs contained in ``[lo, hi]``: ``start_s >= lo`` and ``end_s <= hi``.

    This is containment, not overlap: jobs that cross a bound, or have not
    ended (NULL ``end_s``) when an upper bound is given, are dropped. An
    absent bound does not filter, so without bounds every job is kept and
    reports that need known times drop the others themselves.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("start_s") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("end_s") <= F.lit(hi))
    return jobs.where(cond)


def reportable_jobs(
    jobs: DataFrame,
    excluded_partitions: Sequence[str] = EXCLUDED_PARTITIONS,
    excluded_job_names: Sequence[str] = EXCLUDED_JOB_NAMES,
) -> DataFrame:
    """Drop the Jupyter queue and interactive sessions; a NULL in either drops too."""
    return jobs.where(
        ~F.col("partition_name").isin(list(excluded_partitions)) & ~F.col("job_name").isin(list(excluded_job_names))
    )


def finished_jobs(jobs: DataFrame, keep_null: bool = False) -> DataFrame:
    """Drop pending and running jobs. Reports also drop a NULL state; digests keep it."""
    unfinished = F.col("state").isin(list(UNFINISHED_STATES))
    if keep_null:
        return jobs.where(F.col("state").isNull() | ~unfinished)
    return jobs.where(F.col("state").isNotNull() & ~unfinished)


def filter_jobs(
    jobs: DataFrame,
    partitions: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    user: str | None = None,
    job_id: str | None = None,
) -> DataFrame:
    """Optional exact filters joined by AND; an empty value means no filter."""
    cond = F.lit(True)
    if partitions:
        cond = cond & F.col("partition_name").isin(list(partitions))
    if accounts:
        cond = cond & F.col("account").isin(list(accounts))
    if user:
        cond = cond & (F.col("user_name") == F.lit(user))
    if job_id:
        cond = cond & (F.col("job_id") == F.lit(job_id))
    return jobs.where(cond)


def jobs_with_min_runtime(jobs: DataFrame, minutes: float = 0.0) -> DataFrame:
    """Adds ``runtime_min = (end_s - start_s) / 60`` and keeps ``runtime_min >= max(0, minutes)``.

    Uses the recorded start and end, not ``elapsed_s``; jobs without both are dropped.
    """
    runtime = (F.col("end_s") - F.col("start_s")) / F.lit(60.0)
    return jobs.withColumn("runtime_min", runtime).where(F.col("runtime_min") >= F.lit(max(0.0, float(minutes))))


def jobs_in_period(
    jobs: DataFrame, period: str = "recent", as_of: int | None = None, tz: str = "Europe/Berlin", days: int = 30
) -> DataFrame:
    """Jobs contained in a local calendar period ending on ``as_of``'s day.

    ``recent`` is ``days`` days before ``as_of``'s day from 00:00:00 to
    ``as_of``'s day 23:59:59; ``previous_month`` is the whole local month
    before the one holding ``as_of``. ``as_of`` defaults to now.
    """
    import time

    from idlecore.functions.timefmt import local_month_bounds, previous_month, recent_days_bounds

    as_of = int(time.time()) if as_of is None else int(as_of)
    if period == "recent":
        lo, hi = recent_days_bounds(as_of, days, tz)
    elif period == "previous_month":
        lo, hi = local_month_bounds(previous_month(as_of, tz), tz)
    else:
        raise ValueError(f"unknown period: {period}")
    return jobs_in_window(jobs, lo, hi)

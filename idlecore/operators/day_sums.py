"""Reports over any time window from sums kept per start and end day.

Window reports count the jobs that start and end inside the window. Each cell
here holds the sums of all reportable jobs that started on one local day and
ended on another, per user, account, queue, state and type of job. A window
adds up the cells whose days lie in it completely, and single jobs are only
read for the days that a bound cuts; those of a window of whole days are none.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlecore.functions.expressions import MIB, clean_gpu_eff, job_category, sorted_distinct_join, state_category
from idlecore.functions.timefmt import DEFAULT_TZ, local_date
from idlecore.operators import states, summaries
from idlecore.operators.filters import finished_jobs, jobs_in_window, reportable_jobs

CELL = ["start_day", "end_day", "user_name", "account", "partition_name", "state", "job_category"]


def _measures() -> dict[str, Column]:
    """The summed columns: nothing in them depends on a window or on the hyperthreading factor."""
    weight = (F.col("elapsed_s") * F.col("ngpus")).cast("double")
    gpu = clean_gpu_eff("gpu_eff")
    pair = lambda value, other: F.when(F.col(other).isNotNull(), F.col(value))
    return {
        "cpu_time": F.col("cpu_time_s"),
        "reserved": F.col("cpu_s_reserved"),
        "used": F.col("cpu_s_used"),
        "pair_reserved": pair("cpu_s_reserved", "cpu_s_used"),
        "pair_used": pair("cpu_s_used", "cpu_s_reserved"),
        "own_reserved": pair("cpu_time_s", "total_cpu_s"),
        "own_used": pair("total_cpu_s", "cpu_time_s"),
        "gpu_weight": weight,
        "gpu_used": weight * gpu,
        "gpu_lost": weight * (F.lit(1.0) - gpu),
        "ngpus": F.col("ngpus"),
        "read_mib": F.col("eff_read_b") / F.lit(MIB),
        "written_mib": F.col("eff_write_b") / F.lit(MIB),
        "elapsed": F.col("elapsed_s"),
    }


def day_sums(jobs: DataFrame, tz: str = DEFAULT_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cells of a per-job table (see ``records.job_table``), also grouped by the ``keep`` columns."""
    rows = reportable_jobs(jobs).select(
        "job_id",
        local_date("start_s", tz).alias("start_day"),
        local_date("end_s", tz).alias("end_day"),
        "user_name",
        "account",
        "partition_name",
        state_category("state").alias("state"),
        job_category("job_name").alias("job_category"),
        *keep,
        *(value.alias(f"_{name}") for name, value in _measures().items()),
    )
    sums = (F.sum(f"_{name}").alias(name) for name in _measures())
    return rows.groupBy(*CELL, *keep).agg(F.count("job_id").alias("job_count"), *sums)


def _midnight(day: dt.date, tz: str) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp())


def whole_days(lo: int | None, hi: int | None, tz: str = DEFAULT_TZ) -> tuple[dt.date | None, dt.date | None]:
    """The first and last local day that the window ``[lo, hi]`` covers completely."""
    zone, first, last = ZoneInfo(tz), None, None
    if lo is not None:
        day = dt.datetime.fromtimestamp(lo, zone).date()
        first = day if _midnight(day, tz) >= lo else day + dt.timedelta(days=1)
    if hi is not None:
        last = dt.datetime.fromtimestamp(hi + 1, zone).date() - dt.timedelta(days=1)
    return first, last


def cells_in_window(cells: DataFrame, jobs: DataFrame, lo: int | None = None, hi: int | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cells that add up to exactly the jobs contained in ``[lo, hi]``.

    ``jobs`` is the per-job table behind ``cells``. It is read for the jobs
    that start or end on a day that a bound cuts, and not at all if none does.
    """
    first, last = whole_days(lo, hi, tz)
    inside, cut = F.lit(True), []
    if first is not None:
        inside = inside & (F.col("start_day") >= F.lit(first))
        if _midnight(first, tz) > lo:
            cut.append(F.col("start_s") < F.lit(_midnight(first, tz)))
    if last is not None:
        inside = inside & (F.col("end_day") <= F.lit(last))
        rest = _midnight(last + dt.timedelta(days=1), tz)
        if rest <= hi:
            cut.append(F.col("end_s") >= F.lit(rest))
    columns = [*CELL, "job_count", *_measures()]
    whole = cells.where(inside).select(columns)
    if not cut:
        return whole
    at_edges = jobs_in_window(jobs, lo, hi).where(cut[0] if len(cut) == 1 else cut[0] | cut[1])
    return whole.unionByName(day_sums(at_edges, tz).select(columns))


def user_efficiency_summary(cells: DataFrame, f: float = 0.5) -> DataFrame:
    """``summaries.user_efficiency_summary`` from cells."""
    total = lambda name, alias: F.sum(name).alias(alias)
    sums = cells.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        sorted_distinct_join("account").alias("accounts"),
        total("job_count", "job_count"),
        total("cpu_time", "_cpu_time"),
        total("reserved", "_reserved"),
        total("used", "_used"),
        (F.lit(f) * F.sum("pair_reserved") - F.sum("pair_used")).alias("_lost"),
        total("gpu_weight", "_w"),
        total("gpu_used", "_wg"),
        total("gpu_lost", "_wlost"),
        total("ngpus", "_ngpus"),
        total("read_mib", "_read"),
        total("written_mib", "_write"),
        total("elapsed", "_elapsed"),
    )
    return sums.select("user_name", "accounts", *summaries.flagship_figures(f))


def job_count_by_state(cells: DataFrame) -> DataFrame:
    """``states.job_count_by_state`` from cells."""
    counts = finished_jobs(cells).groupBy(F.col("state").alias("category")).agg(F.sum("job_count").alias("job_count"))
    return counts.orderBy(F.col("job_count").desc(), F.col("category").asc())


def _lost_days(f: float) -> Column:
    return (F.lit(f) * F.sum("own_reserved") - F.sum("own_used")) / F.lit(states.D)


def lost_cpu_by_state(cells: DataFrame, f: float = 0.5) -> DataFrame:
    """``states.lost_cpu_by_state`` from cells."""
    per_state = finished_jobs(cells).groupBy(F.col("state").alias("category")).agg(F.coalesce(_lost_days(f), F.lit(0.0)).alias("_x"))
    return states.state_shares(per_state)


def lost_cpu_by_category(cells: DataFrame, f: float = 0.5) -> DataFrame:
    """``states.lost_cpu_by_category`` from cells."""
    return states.clipped_loss(cells.groupBy("job_category").agg(_lost_days(f).alias("_x")))


def cluster_efficiency(cells: DataFrame, f: float = 0.5) -> DataFrame:
    """``states.cluster_efficiency`` from cells."""
    timed = finished_jobs(cells).where(F.col("start_day").isNotNull() & F.col("end_day").isNotNull())
    booked = F.lit(f) * F.sum("own_reserved")
    return states.cluster_figures(
        timed.agg(F.coalesce(booked, F.lit(0.0)).alias("_booked_s"), F.coalesce(booked - F.sum("own_used"), F.lit(0.0)).alias("_lost_s"))
    )

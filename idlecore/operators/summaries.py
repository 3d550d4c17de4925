"""Efficiency summaries: how much reserved CPU and GPU time went unused.

The interactive summary and the monthly digest use different formulas (see
the docstrings); both are plain grouped aggregates, which Spark runs as a
partial aggregate before the shuffle, so a user or account holding a large
share of the rows sends one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlecore.functions.expressions import (
    MIB,
    SECONDS_PER_DAY,
    capped_pct,
    clean_gpu_eff,
    nan_to_null,
    round_half_up,
    safe_div,
    sorted_distinct_join,
)
from idlecore.operators.filters import jobs_in_window, reportable_jobs

D = float(SECONDS_PER_DAY)


def summary_rows(jobs: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Jobs that enter the summaries: contained in the window and reportable."""
    return reportable_jobs(jobs_in_window(jobs, lo, hi))


def _gpu_weight() -> Column:
    return (F.col("elapsed_s") * F.col("ngpus")).cast("double")


def flagship_partials(f: float) -> list[Column]:
    """Partial sums behind the interactive summary."""
    w = _gpu_weight()
    g = clean_gpu_eff("gpu_eff")
    both = F.col("cpu_s_reserved").isNotNull() & F.col("cpu_s_used").isNotNull()
    return [
        F.count("job_id").alias("job_count"),
        F.sum("cpu_time_s").alias("_cpu_time"),
        F.sum("cpu_s_reserved").alias("_reserved"),
        F.sum("cpu_s_used").alias("_used"),
        F.sum(F.when(both, F.lit(f) * F.col("cpu_s_reserved") - F.col("cpu_s_used"))).alias("_lost"),
        F.sum(w).alias("_w"),
        F.sum(w * g).alias("_wg"),
        F.sum(w * (F.lit(1.0) - g)).alias("_wlost"),
        F.sum("ngpus").alias("_ngpus"),
        F.sum(F.col("eff_read_b") / F.lit(MIB)).alias("_read"),
        F.sum(F.col("eff_write_b") / F.lit(MIB)).alias("_write"),
        F.sum("elapsed_s").alias("_elapsed"),
    ]


def flagship_figures(f: float, disk: bool = True) -> list[Column]:
    """Final columns of the interactive summary from ``flagship_partials``.

    cpu_days = f * sum(cpu_time_s) / D; lost_cpu_days = max(0, sum of
    f * reserved - used over rows having both) / D; cpu_eff_pct = 100 * U /
    (f * R) capped at 100; gpu_days = sum(elapsed * ngpus) / D, NULL when it
    rounds to 0; GPU loss and efficiency use the cleaned GPU efficiency and
    exist only when some GPUs were reserved. One decimal except the GPU
    percentage (whole number) and disk rates (two).
    """
    gpu_ok = (F.col("_ngpus") > 0) & (F.col("_w") > 0)
    gpu_days = round_half_up(F.col("_w") / F.lit(D), 1)
    cols = [
        "job_count",
        round_half_up(F.lit(f) * F.col("_cpu_time") / F.lit(D), 1).alias("cpu_days"),
        round_half_up(F.greatest(F.lit(0.0), F.col("_lost")) / F.lit(D), 1).alias("lost_cpu_days"),
        F.when(
            F.col("_reserved") != 0,
            round_half_up(capped_pct(F.lit(100.0) * F.col("_used") / (F.lit(f) * F.col("_reserved"))), 1),
        ).alias("cpu_eff_pct"),
        F.when(gpu_days != 0, gpu_days).alias("gpu_days"),
        F.when(gpu_ok, round_half_up(F.col("_wlost") / F.lit(D), 1)).alias("lost_gpu_days"),
        F.when(gpu_ok, round_half_up(F.lit(100.0) * F.col("_wg") / F.col("_w"), 0)).alias("gpu_eff_pct"),
    ]
    if disk:
        cols += [
            F.when(F.col("_elapsed") != 0, round_half_up(F.col("_read") / F.col("_elapsed"), 2)).alias("read_mibps"),
            F.when(F.col("_elapsed") != 0, round_half_up(F.col("_write") / F.col("_elapsed"), 2)).alias("write_mibps"),
        ]
    return cols


FLAGSHIP_COLUMNS = [
    "job_count",
    "cpu_days",
    "lost_cpu_days",
    "cpu_eff_pct",
    "gpu_days",
    "lost_gpu_days",
    "gpu_eff_pct",
    "read_mibps",
    "write_mibps",
]


def grouped_flagship(
    rows: DataFrame,
    keys: Sequence[str],
    f: float = 0.5,
    extra: Sequence[Column] = (),
    extra_out: Sequence[str | Column] = (),
    disk: bool = True,
) -> DataFrame:
    """The interactive summary grouped by the ``keys`` columns (rows already selected)."""
    agg = rows.groupBy(*keys).agg(*flagship_partials(f), *extra)
    return agg.select(*keys, *extra_out, *flagship_figures(f, disk))


def user_efficiency_summary(jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5) -> DataFrame:
    """Flagship report: per user, accounts, jobs, CPU and GPU days and losses."""
    rows = summary_rows(jobs, lo, hi).where(F.col("user_name").isNotNull())
    return grouped_flagship(
        rows, ["user_name"], f, extra=[sorted_distinct_join("account").alias("accounts")], extra_out=["accounts"]
    )


def account_efficiency_summary(
    jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5
) -> DataFrame:
    """The flagship figures per billing account, with the number of users."""
    rows = summary_rows(jobs, lo, hi).where(F.col("account").isNotNull())
    return grouped_flagship(
        rows, ["account"], f, extra=[F.count_distinct("user_name").alias("user_count")], extra_out=["user_count"]
    )


def partition_efficiency_summary(
    jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5
) -> DataFrame:
    """The flagship figures per queue (as stored), without disk rates."""
    rows = summary_rows(jobs, lo, hi)
    return grouped_flagship(
        rows,
        ["partition_name"],
        f,
        extra=[F.count_distinct("user_name").alias("user_count")],
        extra_out=["user_count"],
        disk=False,
    )


def user_efficiency_by_month(jobs: DataFrame, f: float = 0.5, tz: str = "Europe/Berlin") -> DataFrame:
    """The flagship summary per local calendar month and user.

    A job counts in month M when it starts at or after M's first instant and
    ends by M's last second, the same rule as a window set to M's bounds.
    """
    from idlecore.functions.timefmt import containing_months

    rows = (
        reportable_jobs(jobs)
        .where(F.col("user_name").isNotNull())
        .withColumn("month", F.explode(containing_months("start_s", "end_s", tz)))
    )
    return grouped_flagship(
        rows,
        ["month", "user_name"],
        f,
        extra=[sorted_distinct_join("account").alias("accounts")],
        extra_out=["accounts"],
    )


def user_summary_long(summary: DataFrame) -> DataFrame:
    """The per-user summary as (user, metric, value text) rows.

    Doubles are written in plain notation without exponent, keeping one
    decimal at least (``12345678.0``); integers without decimals.
    """
    from pyspark.sql import types as T

    def text(c: str) -> Column:
        dtype = summary.schema[c].dataType
        if isinstance(dtype, T.DoubleType):
            col = F.col(c)
            plain = F.regexp_replace(col.try_cast("decimal(38,10)").cast("string"), r"0+$", "")
            plain = F.regexp_replace(plain, r"\.$", ".0")
            # Values beyond the decimal range keep Spark's own text.
            return F.when(F.isnan(col), F.lit("NaN")).otherwise(F.coalesce(plain, col.cast("string")))
        return F.col(c).cast("string")

    metrics = [c for c in summary.columns if c != "user_name"]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), text(m).alias("value")) for m in metrics])
    return summary.select("user_name", F.inline(pairs))


def top_users_by_lost_cpu(
    jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5, n: int = 20
) -> DataFrame:
    """Users ranked by lost CPU days (before clipping), top ``n`` (0 = all)."""
    rows = summary_rows(jobs, lo, hi).where(F.col("user_name").isNotNull())
    agg = rows.groupBy("user_name").agg(
        F.sum("cpu_s_reserved").alias("_reserved"),
        F.sum("cpu_s_used").alias("_used"),
        F.count("job_id").alias("job_count"),
        sorted_distinct_join("account").alias("accounts"),
        F.sum(F.col("elapsed_s") * F.col("ncpus")).alias("_core_s"),
    )
    ranked = agg.withColumn(
        "_rank_key", round_half_up((F.lit(f) * F.col("_reserved") - F.col("_used")) / F.lit(D), 1)
    ).orderBy(F.col("_rank_key").desc_nulls_last(), F.col("user_name").asc())
    if n and n > 0:
        ranked = ranked.limit(n)
    total = round_half_up(F.col("_core_s").cast("double") / F.lit(D), 1) if f == 1 else F.lit(None).cast("double")
    return ranked.select(
        "user_name",
        F.greatest(F.lit(0.0), F.col("_rank_key")).alias("lost_cpu_days"),
        "job_count",
        "accounts",
        total.alias("total_cpu_days"),
    )


def user_account_usage(
    jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5
) -> DataFrame:
    """Jobs and CPU days reserved, used and lost per (user, account), unrounded."""
    rows = summary_rows(jobs, lo, hi).where(F.col("user_name").isNotNull() & F.col("account").isNotNull())
    both = F.col("cpu_s_reserved").isNotNull() & F.col("cpu_s_used").isNotNull()
    agg = rows.groupBy("user_name", "account").agg(
        F.count("job_id").alias("job_count"),
        F.sum("cpu_time_s").alias("_cpu_time"),
        F.sum("cpu_s_used").alias("_used"),
        F.sum(F.when(both, F.lit(f) * F.col("cpu_s_reserved") - F.col("cpu_s_used"))).alias("_lost"),
    )
    return agg.select(
        "user_name",
        "account",
        "job_count",
        (F.lit(f) * F.col("_cpu_time") / F.lit(D)).alias("cpu_days"),
        (F.col("_used") / F.lit(D)).alias("used_cpu_days"),
        F.when(F.col("_lost").isNotNull(), F.greatest(F.lit(0.0), F.col("_lost")) / F.lit(D)).alias("lost_cpu_days"),
    )


def digest_partials() -> list[Column]:
    """Partial sums behind the monthly digest figures (factor fixed at 0.5)."""
    w = _gpu_weight()
    c = (F.col("elapsed_s") * F.col("ncpus")).cast("double")
    e = nan_to_null("gpu_eff")
    both = F.col("cpu_s_reserved").isNotNull() & F.col("cpu_s_used").isNotNull()
    return [
        F.count("job_id").alias("job_count"),
        F.sum("cpu_time_s").alias("_cpu_time"),
        F.sum(F.when(both, F.lit(0.5) * F.col("cpu_s_reserved") - F.col("cpu_s_used"))).alias("_lost"),
        F.sum(c * F.col("eff_cpu_eff")).alias("_c_eff"),
        F.sum(c).alias("_c"),
        F.sum(w).alias("_w"),
        F.sum(w * (F.lit(1.0) - e)).alias("_wlost"),
        F.sum(w * e).alias("_we"),
        F.sum(F.col("eff_read_b") / F.lit(MIB)).alias("_read"),
        F.sum(F.col("eff_write_b") / F.lit(MIB)).alias("_write"),
        F.sum("elapsed_s").alias("_elapsed"),
    ]


def digest_figures(disk: bool = True) -> list[Column]:
    """Monthly digest figures: cpu_eff_pct is the core-time weighted mean of
    per-job efficiency doubled and capped at 100; GPU figures use the raw GPU
    efficiency (NaN as NULL), so jobs without telemetry count as not lost but
    stay in the denominator; sums over nothing stay NULL."""
    cols = [
        "job_count",
        round_half_up(F.lit(0.5) * F.col("_cpu_time") / F.lit(D), 1).alias("cpu_days"),
        F.when(
            F.col("_lost").isNotNull(), round_half_up(F.greatest(F.lit(0.0), F.col("_lost")) / F.lit(D), 1)
        ).alias("lost_cpu_days"),
        round_half_up(capped_pct(F.lit(200.0) * safe_div("_c_eff", "_c")), 1).alias("cpu_eff_pct"),
        round_half_up(F.col("_w") / F.lit(D), 1).alias("gpu_days"),
        round_half_up(F.col("_wlost") / F.lit(D), 1).alias("lost_gpu_days"),
        round_half_up(F.lit(100.0) * safe_div("_we", "_w"), 1).alias("gpu_eff_pct"),
    ]
    if disk:
        cols += [
            F.when(F.col("_elapsed") != 0, round_half_up(F.col("_read") / F.col("_elapsed"), 2)).alias("read_mibps"),
            F.when(F.col("_elapsed") != 0, round_half_up(F.col("_write") / F.col("_elapsed"), 2)).alias("write_mibps"),
        ]
    return cols


def tenant_efficiency_summary(
    jobs: DataFrame,
    role_scopes: DataFrame,
    lo: int | None = None,
    hi: int | None = None,
    f: float = 0.5,
) -> DataFrame:
    """The flagship per-user summary inside each tenant role's scope.

    Tenants are scopes that are not limited to the viewer's own jobs and name
    partitions or accounts. The scope table has one row per role; it is
    broadcast after a size check and matched per job with ``array_contains``.
    """
    from idlecore.operators.access import in_scope, small_side

    tenants = role_scopes.where(
        ~F.col("own_jobs_only") & (F.col("partitions").isNotNull() | F.col("accounts").isNotNull())
    ).select("role", "partitions", "accounts")
    rows = summary_rows(jobs, lo, hi).where(F.col("user_name").isNotNull())
    scoped = rows.join(small_side(tenants), in_scope(), "inner")
    return grouped_flagship(
        scoped,
        ["role", "user_name"],
        f,
        extra=[sorted_distinct_join("account").alias("accounts")],
        extra_out=["accounts"],
    )

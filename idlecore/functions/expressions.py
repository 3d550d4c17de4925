"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MIB = 1048576.0

# Job-row values with a fixed meaning in the accounting export.
EXCLUDED_PARTITIONS = ("jhub",)
EXCLUDED_JOB_NAMES = ("interactive",)
UNFINISHED_STATES = ("PENDING", "RUNNING")


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: str | Column, digits: int = 0) -> Column:
    """Round half away from zero on the value scaled by ``10**digits``.

    Scaling first gives the same result as engines that round the binary
    double (1.005 to 2 places is 1.0), instead of its decimal rendering.
    """
    scale = 10.0 ** digits
    return F.round(col_or(x) * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def round_half_even(x: str | Column, digits: int = 0) -> Column:
    """Round half to even (banker's rounding) on the scaled value."""
    scale = 10.0 ** digits
    return F.bround(col_or(x) * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    n, d = col_or(num), col_or(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def nan_to_null(x: str | Column) -> Column:
    c = col_or(x)
    return F.when(~F.isnan(c), c)


def capped_pct(x: str | Column, cap: float = 100.0) -> Column:
    """``min(cap, x)`` that keeps NULL (and NaN) as NULL.

    Spark's ``least`` skips NULLs, so ``least(100, NULL)`` would be 100.
    """
    c = col_or(x)
    return F.when(c.isNotNull() & ~F.isnan(c), F.least(F.lit(cap), c))


def clean_gpu_eff(x: str | Column) -> Column:
    """GPU efficiency within [0, 1]; NULL, NaN and anything outside become 0."""
    c = col_or(x)
    return F.when(c.between(0.0, 1.0), c).otherwise(F.lit(0.0))


def state_category(state: str | Column, digest: bool = False) -> Column:
    """Collapse the cancelled states into ``CANCELLED``.

    Reports match the prefix ``cancelled`` case-insensitively; digests need
    a blank after it (``CANCELLED by 123``). Other states pass unchanged.
    """
    s = col_or(state)
    prefix = "cancelled " if digest else "cancelled"
    return F.when(F.lower(s).startswith(prefix), F.lit("CANCELLED")).otherwise(s)


def job_category(job_name: str | Column) -> Column:
    """Jupyter sessions, interactive sessions and batch jobs."""
    n = col_or(job_name)
    return (
        F.when(n == "spawner-jupyterhub", F.lit("Jupyterhub"))
        .when(n == "interactive", F.lit("Interactive"))
        .otherwise(F.lit("Batch"))
    )


def usage_grade(cpu_eff_pct: str | Column) -> Column:
    """Grade of a CPU efficiency percentage: Bad under 25, Medium under 50."""
    p = col_or(cpu_eff_pct)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
        .when(p < 25, F.lit("Bad"))
        .when(p < 50, F.lit("Medium"))
        .otherwise(F.lit("Good"))
    )


def sorted_distinct_join(c: str | Column, sep: str = ",") -> Column:
    """Aggregate: distinct non-NULL values, sorted and joined; NULL when there are none."""
    values = F.array_sort(F.collect_set(col_or(c)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))

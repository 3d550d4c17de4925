"""Per-job derived columns as DataFrame operators.

Each adds one or two columns built from the shared expressions, so a job
table can be labelled the way the reports label it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlecore.functions.expressions import (
    SECONDS_PER_DAY,
    clean_gpu_eff,
    job_category,
    state_category,
    usage_grade,
)
from idlecore.functions.timefmt import DEFAULT_TZ, duration_text, local_text, minutes_label
from idlecore.operators.states import RUNTIME_EDGES_MIN


def with_state_category(jobs: DataFrame, digest: bool = False) -> DataFrame:
    """Adds ``category``: cancelled states collapsed to ``CANCELLED`` (digests need a blank after the prefix)."""
    return jobs.withColumn("category", state_category("state", digest))


def with_job_category(jobs: DataFrame) -> DataFrame:
    """Adds ``job_category``: Jupyterhub, Interactive or Batch by job name."""
    return jobs.withColumn("job_category", job_category("job_name"))


def with_lost_cpu(jobs: DataFrame, f: float = 0.5) -> DataFrame:
    """Adds the signed ``lost_raw = (f * cpu_time_s - total_cpu_s) / 86400``; used time is not scaled."""
    return jobs.withColumn(
        "lost_raw", (F.lit(f) * F.col("cpu_time_s") - F.col("total_cpu_s")) / F.lit(float(SECONDS_PER_DAY))
    )


def with_clean_gpu_eff(jobs: DataFrame, column: str = "gpu_eff") -> DataFrame:
    """Replaces the GPU efficiency by its value within [0, 1], anything else (NULL, NaN) by 0."""
    return jobs.withColumn(column, clean_gpu_eff(column))


def with_local_times(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Adds ``start_local`` and ``end_local`` as ``yyyy-MM-dd HH:mm:ss`` in ``tz``; NULL stays NULL."""
    return jobs.withColumn("start_local", local_text("start_s", tz)).withColumn("end_local", local_text("end_s", tz))


def with_duration_text(jobs: DataFrame, column: str = "elapsed_s", name: str = "elapsed_text") -> DataFrame:
    """Adds the seconds of ``column`` as ``{d}T {h}:{m}:{s}`` text."""
    return jobs.withColumn(name, duration_text(column))


def with_usage_grade(summary: DataFrame, column: str = "cpu_eff_pct") -> DataFrame:
    """Adds ``grade``: Bad under 25, Medium under 50, Good otherwise, NULL without a percentage."""
    return summary.withColumn("grade", usage_grade(column))


def with_runtime_bucket(jobs: DataFrame, closed: str = "left", min_minutes: float = 0.0) -> DataFrame:
    """Adds ``bucket`` and ``bucket_label`` with the data-dependent runtime edges of the reports.

    ``closed="left"`` uses the job listing's edges (``min``, presets strictly
    inside, ``M + 1e-9``, intervals ``[a, b)``; jobs below the minimum get no
    bucket); ``closed="right"`` the loss report's (presets up to ``M`` and
    ``M``, intervals ``(a, b]``, the first also holding its left edge). The
    largest runtime ``M`` is one aggregate row attached to every job by a
    broadcast join.
    """
    runtime = (F.col("end_s") - F.col("start_s")) / F.lit(60.0)
    rows = jobs.withColumn("_r", runtime)
    top = F.broadcast(rows.agg(F.max("_r").alias("_M")))
    presets = [float(p) for p in RUNTIME_EDGES_MIN]
    if closed == "left":
        m = max(0.0, float(min_minutes))
        rows = rows.where(F.col("_r").isNull() | (F.col("_r") >= m))
        edges = F.concat(
            F.array(F.lit(m)),
            F.filter(F.array(*[F.lit(p) for p in presets]), lambda p: (p > F.lit(m)) & (p < F.col("_M"))),
            F.array(F.col("_M") + F.lit(1e-9)),
        )
        index = F.size(F.filter(edges, lambda e: e <= F.col("_r"))) - 1
        bucket = F.when(F.col("_r") >= m, F.least(index, F.size(edges) - 2))
    elif closed == "right":
        raw = F.array_sort(
            F.array_distinct(F.concat(F.filter(F.array(*[F.lit(p) for p in presets]), lambda p: p <= F.col("_M")), F.array(F.col("_M"))))
        )
        edges = F.when(F.size(raw) < 2, F.array(F.lit(0.0), F.lit(1.0))).otherwise(raw)
        index = F.greatest(F.size(F.filter(edges, lambda e: e < F.col("_r"))) - 1, F.lit(0))
        bucket = F.when((F.col("_r") >= F.get(edges, 0)) & (F.col("_r") <= F.get(edges, F.size(edges) - 1)), index)
    else:
        raise ValueError("closed must be 'left' or 'right'")
    labelled = rows.join(top, how="inner", on=F.lit(True)).withColumn("_edges", edges).withColumn("bucket", bucket.cast("int"))
    label = F.concat(
        minutes_label(F.get(F.col("_edges"), F.col("bucket"))), F.lit(" - "), minutes_label(F.get(F.col("_edges"), F.col("bucket") + 1))
    )
    return labelled.withColumn("bucket_label", F.when(F.col("bucket").isNotNull(), label)).drop("_r", "_M", "_edges")

"""Breakdowns of job counts and lost CPU time by state, job type and runtime.

Each report aggregates the jobs first (a partial aggregate per task) and
does the remaining work (rescaling, bucket edges, labels) on the handful of
grouped rows, so nothing is collected to the driver and the bucket edges,
which depend on the data, stay in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlecore.functions.expressions import SECONDS_PER_DAY, job_category, round_half_even, state_category
from idlecore.functions.timefmt import local_date, minutes_label
from idlecore.operators.filters import finished_jobs, jobs_in_window, reportable_jobs

D = float(SECONDS_PER_DAY)
# Preset runtime bucket edges in minutes.
RUNTIME_EDGES_MIN = [0, 2, 5, 10, 20, 60, 120, 240, 480, 1440, 2880, 5760, 11520, 23040]


def _all() -> Window:
    """A window over every row; used only on the few rows left after grouping."""
    return Window.partitionBy()


def finished_reportable(jobs: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Input of the state reports: contained, reportable and finished jobs."""
    return finished_jobs(reportable_jobs(jobs_in_window(jobs, lo, hi)))


def _lost_raw(f: float) -> Column:
    return (F.lit(f) * F.col("cpu_time_s") - F.col("total_cpu_s")) / F.lit(D)


def job_count_by_state(jobs: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Finished reportable jobs per state category, largest first."""
    return (
        finished_reportable(jobs, lo, hi)
        .groupBy(state_category("state").alias("category"))
        .agg(F.count("job_id").alias("job_count"))
        .orderBy(F.col("job_count").desc(), F.col("category").asc())
    )


def rescale_to_net(groups: DataFrame, value: str, net: Column | None = None) -> Column:
    """Zero negative groups and shrink positive ones so they sum to the net total.

    ``net`` defaults to the sum of ``value`` over all groups; groups are the
    few rows left after aggregation, so the windows span a single tiny
    partition.
    """
    x = F.col(value)
    pos = F.sum(F.greatest(x, F.lit(0.0))).over(_all())
    net_total = net if net is not None else F.sum(x).over(_all())
    return F.when(net_total <= 0, F.lit(0.0)).otherwise(F.greatest(x, F.lit(0.0)) * net_total / pos)


def lost_cpu_by_state(jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5) -> DataFrame:
    """Lost CPU days per state category, rescaled so the parts add up to the net loss."""
    per_state = (
        finished_reportable(jobs, lo, hi)
        .groupBy(state_category("state").alias("category"))
        .agg(F.coalesce(F.sum(_lost_raw(f)), F.lit(0.0)).alias("_x"))
    )
    return state_shares(per_state)


def state_shares(per_state: DataFrame) -> DataFrame:
    """The lost days ``_x`` per category, rescaled to the net loss and rounded."""
    return per_state.select(
        "category", round_half_even(rescale_to_net(per_state, "_x"), 0).alias("lost_cpu_days")
    ).orderBy(F.col("lost_cpu_days").desc(), F.col("category").asc())


def lost_cpu_by_category(jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5) -> DataFrame:
    """Lost CPU days per job category (batch, Jupyter, interactive), clipped at zero."""
    rows = reportable_jobs(jobs_in_window(jobs, lo, hi))
    return clipped_loss(rows.groupBy(job_category("job_name").alias("job_category")).agg(F.sum(_lost_raw(f)).alias("_x")))


def clipped_loss(per_category: DataFrame) -> DataFrame:
    """The lost days ``_x`` per job category, not below zero, as whole days."""
    return per_category.select(
        "job_category",
        round_half_even(F.greatest(F.lit(0.0), F.col("_x")), 0).cast("long").alias("lost_cpu_days"),
    )


def _complete_usage(jobs: DataFrame) -> DataFrame:
    return jobs.where(
        F.col("end_s").isNotNull()
        & F.col("start_s").isNotNull()
        & F.col("cpu_time_s").isNotNull()
        & F.col("total_cpu_s").isNotNull()
    )


def cluster_efficiency(jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5) -> DataFrame:
    """One row: CPU days booked and lost, and the efficiency, also for no input."""
    rows = _complete_usage(finished_reportable(jobs, lo, hi))
    agg = rows.agg(
        F.coalesce(F.sum(F.lit(f) * F.col("cpu_time_s")), F.lit(0.0)).alias("_booked_s"),
        F.coalesce(F.sum(F.lit(f) * F.col("cpu_time_s") - F.col("total_cpu_s")), F.lit(0.0)).alias("_lost_s"),
    )
    return cluster_figures(agg)


def cluster_figures(agg: DataFrame) -> DataFrame:
    """Days booked and lost and the efficiency, from the seconds ``_booked_s`` and ``_lost_s``."""
    booked = F.col("_booked_s") / F.lit(D)
    lost = F.greatest(F.lit(0.0), F.col("_lost_s") / F.lit(D))
    return agg.select(
        round_half_even(booked, 0).cast("long").alias("cpu_days_booked"),
        round_half_even(lost, 0).cast("long").alias("cpu_days_lost"),
        F.when(booked == 0, F.lit(0.0))
        .otherwise(round_half_even(F.lit(100.0) * (booked - lost) / booked, 2))
        .alias("efficiency_pct"),
    )


def cluster_efficiency_daily(jobs: DataFrame, f: float = 0.5, tz: str = "Europe/Berlin") -> DataFrame:
    """Cluster CPU days booked and lost per local day of job end, unrounded."""
    rows = _complete_usage(finished_reportable(jobs))
    agg = rows.groupBy(local_date("end_s", tz).alias("day")).agg(
        F.count("job_id").alias("job_count"),
        F.sum(F.lit(f) * F.col("cpu_time_s")).alias("_booked_s"),
        F.sum(F.lit(f) * F.col("cpu_time_s") - F.col("total_cpu_s")).alias("_lost_s"),
    )
    booked = F.col("_booked_s") / F.lit(D)
    lost = F.greatest(F.lit(0.0), F.col("_lost_s") / F.lit(D))
    return agg.select(
        "day",
        "job_count",
        booked.alias("cpu_days_booked"),
        lost.alias("cpu_days_lost"),
        F.when(booked == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (booked - lost) / booked).alias("efficiency_pct"),
    )


def _runtime_min() -> Column:
    return (F.col("end_s") - F.col("start_s")) / F.lit(60.0)


def _edge_pairs(edges: Column) -> Column:
    """Array of (bucket, left, right, label) structs between consecutive edges."""
    idx = F.sequence(F.lit(0), F.size(edges) - 2)
    return F.transform(
        idx,
        lambda i: F.struct(
            i.alias("bucket"),
            F.concat(minutes_label(F.get(edges, i)), F.lit(" - "), minutes_label(F.get(edges, i + 1))).alias("label"),
        ),
    )


def runtime_histogram(
    jobs: DataFrame, lo: int | None = None, hi: int | None = None, min_minutes: float = 0.0
) -> DataFrame:
    """Jobs per left-closed runtime bucket ``[a, b)``, empty buckets included.

    Edges: the minimum runtime, the presets strictly between it and the
    largest runtime ``M``, then ``M + 1e-9``. A job's bucket is the number of
    presets in (minimum, runtime], one less when that preset is ``M`` itself
    (it is then not an edge), so jobs are grouped without knowing ``M``.
    """
    m = max(0.0, float(min_minutes))
    above = [float(p) for p in RUNTIME_EDGES_MIN if p > m]
    rows = reportable_jobs(jobs_in_window(jobs, lo, hi)).select(_runtime_min().alias("r")).where(F.col("r") >= m)
    presets = F.array(*[F.lit(p) for p in above]) if above else F.array().cast("array<double>")
    k = F.size(F.filter(presets, lambda p: p <= F.col("r")))
    grouped = rows.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("n"), F.max("r").alias("mx"))
    big_m = F.max("mx").over(_all())
    kth = F.when(F.col("k") > 0, F.get(presets, F.col("k") - 1))
    counts = (
        grouped.withColumn("bucket", F.when(kth == big_m, F.col("k") - 1).otherwise(F.col("k")))
        .groupBy("bucket")
        .agg(F.sum("n").alias("job_count"))
    )
    top = grouped.agg(F.max("mx").alias("M")).where(F.col("M").isNotNull())
    edges = F.concat(
        F.array(F.lit(m)),
        F.filter(presets, lambda p: (p > F.lit(m)) & (p < F.col("M"))),
        F.array(F.col("M") + F.lit(1e-9)),
    )
    buckets = top.select(F.inline(_edge_pairs(edges)))
    return (
        buckets.join(counts, "bucket", "left")
        .select(
            F.col("bucket").cast("int").alias("bucket"),
            "label",
            F.coalesce(F.col("job_count"), F.lit(0)).cast("long").alias("job_count"),
        )
        .orderBy("bucket")
    )


def lost_cpu_by_runtime(jobs: DataFrame, lo: int | None = None, hi: int | None = None, f: float = 0.5) -> DataFrame:
    """Lost CPU days per right-closed runtime bucket ``(a, b]``, rescaled to the net loss.

    Edges are the presets up to the largest runtime ``M`` plus ``M``; the
    first bucket also holds its left edge. A job with runtime ``r >= 0`` lies
    in bucket ``max(c - 1, 0)`` where ``c`` counts the presets below ``r``,
    which does not depend on ``M``; negative runtimes lie in no bucket but
    count in the net total. Empty buckets are omitted.
    """
    presets = F.array(*[F.lit(float(p)) for p in RUNTIME_EDGES_MIN])
    rows = _complete_usage(finished_reportable(jobs, lo, hi)).select(
        _runtime_min().alias("r"), _lost_raw(f).alias("lost")
    )
    c = F.size(F.filter(presets, lambda p: p < F.col("r")))
    bucket = F.when(F.col("r") >= 0, F.greatest(c - 1, F.lit(0)))
    grouped = rows.groupBy(bucket.alias("bucket")).agg(F.sum("lost").alias("_x"), F.max("r").alias("mx"))
    net = F.sum("_x").over(_all())
    rescaled = (
        grouped.withColumn("_net", net)
        .withColumn("_M", F.max("mx").over(_all()))
        .where(F.col("bucket").isNotNull())
        .withColumn("lost_cpu_days", round_half_even(rescale_to_net(grouped, "_x", F.col("_net")), 1))
    )
    edges_raw = F.array_sort(
        F.array_distinct(F.concat(F.filter(presets, lambda p: p <= F.col("_M")), F.array(F.col("_M"))))
    )
    edges = F.when(F.size(edges_raw) < 2, F.array(F.lit(0.0), F.lit(1.0))).otherwise(edges_raw)
    labelled = rescaled.withColumn(
        "label",
        F.concat(minutes_label(F.get(edges, F.col("bucket"))), F.lit(" - "), minutes_label(F.get(edges, F.col("bucket") + 1))),
    )
    return labelled.select(F.col("bucket").cast("int").alias("bucket"), "label", "lost_cpu_days").orderBy("bucket")


def runtime_quantiles_by_partition(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile runtime per queue.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so a
    queue holding most jobs costs one sketch per task, not a sort of its
    jobs; with ``accuracy`` 10000 the rank error is at most 0.01% of the
    queue's jobs.
    """
    rows = finished_jobs(jobs.where(F.col("start_s").isNotNull() & F.col("end_s").isNotNull()))
    runtime = (F.col("end_s") - F.col("start_s")).alias("runtime_s")
    q = F.percentile_approx("runtime_s", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.select("partition_name", "job_id", runtime)
        .groupBy("partition_name")
        .agg(F.count("job_id").alias("job_count"), q.alias("_q"))
        .select(
            "partition_name",
            "job_count",
            F.get(F.col("_q"), 0).cast("long").alias("p50_s"),
            F.get(F.col("_q"), 1).cast("long").alias("p90_s"),
            F.get(F.col("_q"), 2).cast("long").alias("p99_s"),
        )
    )


def distinct_users_by_month(jobs: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Jobs, distinct users and distinct accounts per local month of start and queue.

    The distinct counts are exact: Spark first reduces to distinct
    (month, queue, user) and (month, queue, account) keys, whose number is
    bounded by users and accounts rather than jobs.
    """
    from idlecore.functions.timefmt import month_index, month_text

    rows = jobs.where(F.col("start_s").isNotNull()).select(
        month_text(month_index("start_s", tz)).alias("month"), "partition_name", "job_id", "user_name", "account"
    )
    return rows.groupBy("month", "partition_name").agg(
        F.count("job_id").alias("job_count"),
        F.count_distinct("user_name").alias("users"),
        F.count_distinct("account").alias("accounts"),
    )

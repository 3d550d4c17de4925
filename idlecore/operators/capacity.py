"""How queues, accounts and nodes use the cluster over time.

Usage is split over months, hours or days by the time a job spends in each,
so jobs that cross a boundary count on both sides of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlecore.functions.hostlist import expand_hostlist
from idlecore.functions.timefmt import DEFAULT_TZ, month_index, month_start, month_text
from idlecore.operators.gpu import BUCKET_S, DEFAULT_SUFFIX, distinct_samples, nodes_of, sample_period, with_run_buckets

HOUR_S = 3600


def _end() -> Column:
    """A job's end; while that is unknown, its start plus the time it has run."""
    return F.coalesce("end_s", F.col("start_s") + F.col("elapsed_s"))


def account_usage_statement(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Core and GPU hours per local month and account, split where a job crosses a month's end."""
    ran = jobs.where((F.col("start_s") > 0) & (F.col("end_s") > F.col("start_s")))
    months = F.sequence(month_index("start_s", tz), month_index(F.col("end_s") - 1, tz))
    each = ran.withColumn("_m", F.explode(months))
    inside = F.least("end_s", month_start(F.col("_m") + 1, tz)) - F.greatest("start_s", month_start(F.col("_m"), tz))
    hours = F.col("elapsed_s") * inside / (F.col("end_s") - F.col("start_s")) / F.lit(3600.0)
    return each.groupBy(month_text("_m").alias("month"), "account").agg(
        F.count_distinct("user_name").alias("user_count"),
        F.count("job_id").alias("job_count"),
        F.sum(hours * F.col("ncpus")).alias("core_hours"),
        F.sum(hours * F.coalesce("ngpus", F.lit(0))).alias("gpu_hours"),
    )


def partition_load_hourly(jobs: DataFrame) -> DataFrame:
    """Cores and GPUs in use per queue and UTC hour, with the most held at one moment.

    Starts and ends are summed per second before they are put in order, so an
    hour of a queue has at most 3601 rows however many jobs it ran.
    """
    held = jobs.where((F.col("start_s") > 0) & (_end() > F.col("start_s"))).select(
        "partition_name", "start_s", _end().alias("e"), F.col("ncpus").alias("c"), F.coalesce("ngpus", F.lit(0)).alias("g")
    )
    hour_of = lambda t: F.floor(t / HOUR_S) * HOUR_S
    each = held.withColumn("hour_s", F.explode(F.sequence(hour_of(F.col("start_s")), hour_of(F.col("e") - 1), F.lit(HOUR_S).cast("long"))))
    each = each.withColumn("lo", F.greatest("start_s", "hour_s")).withColumn("hi", F.least("e", F.col("hour_s") + HOUR_S))
    seconds = F.col("hi") - F.col("lo")
    starts = F.struct(F.col("lo").alias("t"), F.col("c"), F.col("g"), F.lit(1).cast("long").alias("n"), (F.col("c") * seconds).alias("cs"), (F.col("g") * seconds).alias("gs"))
    zero = F.lit(0).cast("long")
    ends = F.struct(F.col("hi").alias("t"), (-F.col("c")).alias("c"), (-F.col("g")).alias("g"), zero.alias("n"), zero.alias("cs"), zero.alias("gs"))
    hour = ["partition_name", "hour_s"]
    events = each.select(*hour, F.inline(F.array(starts, ends)))
    moments = events.groupBy(*hour, "t").agg(*(F.sum(c).alias(c) for c in ("c", "g", "n", "cs", "gs")))
    so_far = Window.partitionBy(*hour).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = moments.withColumn("cores", F.sum("c").over(so_far)).withColumn("gpus", F.sum("g").over(so_far))
    return levels.groupBy(*hour).agg(
        F.sum("n").alias("job_count"),
        (F.sum("cs") / F.lit(3600.0)).alias("core_hours"),
        F.max("cores").alias("peak_cores"),
        (F.sum("gs") / F.lit(3600.0)).alias("gpu_hours"),
        F.max("gpus").alias("peak_gpus"),
    )


def queue_wait_by_partition(jobs: DataFrame, submissions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Waits between a job's last submission before its start and that start, per local month and queue."""
    started = jobs.where(F.col("start_s") > 0).select("job_id", "partition_name", "start_s")
    sent = submissions.where(F.col("submit_s").isNotNull()).select(F.col("job_id").alias("_id"), "submit_s").distinct()
    matched = started.join(sent, (F.col("job_id") == F.col("_id")) & (F.col("submit_s") <= F.col("start_s")), "left")
    waits = matched.groupBy("job_id", "partition_name", "start_s").agg((F.col("start_s") - F.max("submit_s")).alias("wait_s"))
    at_rank = lambda q: F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY wait_s)").cast("long")
    return waits.groupBy(month_text(month_index("start_s", tz)).alias("month"), "partition_name").agg(
        F.count("wait_s").alias("job_count"),
        F.count(F.when(F.col("wait_s").isNull(), 1)).alias("unmatched_jobs"),
        F.avg("wait_s").alias("mean_wait_s"),
        at_rank(0.5).alias("p50_wait_s"),
        at_rank(0.9).alias("p90_wait_s"),
        F.max("wait_s").alias("max_wait_s"),
    )


def gpu_reserved_idle_by_partition(jobs: DataFrame, threshold: float = 0.1, tz: str = DEFAULT_TZ) -> DataFrame:
    """GPU hours reserved per local month and queue, and those of jobs measured below ``threshold``."""
    rows = jobs.where((F.col("ngpus") > 0) & (F.col("start_s") > 0) & (F.col("elapsed_s") > 0))
    hours = F.col("ngpus") * F.col("elapsed_s") / F.lit(3600.0)
    measured = F.col("gpu_util").between(0.0, 1.0)
    idle = measured & (F.col("gpu_util") < threshold)
    total = lambda condition: F.sum(F.when(condition, hours).otherwise(F.lit(0.0)))
    return rows.groupBy(month_text(month_index("start_s", tz)).alias("month"), "partition_name").agg(
        F.count("job_id").alias("job_count"),
        F.sum(hours).alias("gpu_hours"),
        total(measured).alias("measured_gpu_hours"),
        F.count(F.when(idle, 1)).alias("idle_jobs"),
        total(idle).alias("idle_gpu_hours"),
    )


def node_failure_rates(jobs: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Failed jobs per node, next to what the failure shares of its jobs' queues lead one to expect."""
    state = F.upper(F.trim("state"))
    ended = jobs.where(F.col("node_list").isNotNull() & ~state.isin("PENDING", "RUNNING")).select(
        "job_id", "node_list", "partition_name", state.isin("FAILED", "NODE_FAIL").cast("long").alias("failed"), (state == "NODE_FAIL").cast("long").alias("node_fail")
    )
    shares = (
        ended.where(F.size(expand_hostlist("node_list")) > 0)
        .groupBy(F.col("partition_name").alias("_queue"))
        .agg(F.avg("failed").alias("_share"))
    )
    per_queue = nodes_of(ended, suffix, ["partition_name", "failed", "node_fail"]).groupBy("node", "partition_name").agg(
        F.count("job_id").alias("n"), F.sum("failed").alias("failed"), F.sum("node_fail").alias("node_fail")
    )
    return (
        per_queue.join(shares, F.col("partition_name").eqNullSafe(F.col("_queue")))
        .groupBy("node")
        .agg(
            F.sum("n").alias("job_count"),
            F.sum("failed").alias("failed_jobs"),
            F.sum("node_fail").alias("node_fail_jobs"),
            F.sum(F.col("n") * F.col("_share")).alias("expected_failed"),
        )
    )


def gpu_use_outside_jobs(jobs: DataFrame, samples: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Samples per host and UTC day taken while no job was recorded on the host, and those that show activity.

    Runs and samples of a host's day are put in order together: a sample is
    covered if a run that started by then ends no earlier. No run is paired
    with its samples.
    """
    runs = nodes_of(jobs.where(F.col("start_s") > 0).withColumn("end_s", _end()).where(F.col("end_s") >= F.col("start_s")), suffix, ["start_s", "end_s"])
    spans = with_run_buckets(runs, sample_period(samples), BUCKET_S).groupBy(F.col("node").alias("instance"), F.col("_bucket").alias("d"), F.col("start_s").alias("t")).agg(F.max("end_s").alias("until"))
    taken = distinct_samples(samples).select("instance", F.floor(F.col("ts_s") / BUCKET_S).alias("d"), F.col("ts_s").alias("t"), F.lit(None).cast("long").alias("until"), "gpu", "util", F.lit(1).alias("sample"))
    both = taken.unionByName(spans.withColumn("sample", F.lit(0)), allowMissingColumns=True)
    by_then = Window.partitionBy("instance", "d").orderBy("t", "sample").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.coalesce(F.max("until").over(by_then) >= F.col("t"), F.lit(False))
    judged = both.withColumn("open", ~covered).where("sample = 1")
    stray = F.col("open") & (F.col("util") > 0) & ~F.isnan("util")
    return judged.groupBy("instance", F.date_from_unix_date(F.col("d").cast("int")).alias("day")).agg(
        F.count("sample").alias("sample_count"),
        F.count(F.when(F.col("open"), 1)).alias("uncovered_samples"),
        F.count(F.when(stray, 1)).alias("stray_samples"),
        F.count_distinct(F.when(stray, F.col("gpu"))).alias("stray_gpus"),
    )

"""Recurring jobs of a user: what their runs need, and which ones keep failing.

Runs of one recurring job often differ by a number in the name, so names are
compared with every run of digits replaced by ``#``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlecore.operators.filters import reportable_jobs
from idlecore.operators.records import WHITE_SPACE

FAILURES = ["FAILED", "TIMEOUT", "OUT_OF_MEMORY"]
ENOUGH_PCT = 95
DAY_S = 86400


def _state() -> Column:
    return F.upper(F.btrim("state", F.lit(WHITE_SPACE)))


def _runs(jobs: DataFrame) -> DataFrame:
    known = reportable_jobs(jobs).where(F.col("user_name").isNotNull())
    return known.withColumn("job_pattern", F.regexp_replace("job_name", "[0-9]+", "#"))


def job_request_advice(jobs: DataFrame, min_runs: int = 5) -> DataFrame:
    """Per user, queue and recurring job: cores and run time that sufficed for 95% of its completed runs.

    ``jobs`` is a per-job table (``records.job_table``). Runs are counted per
    value first, so what is put in order is the distinct values of a job, not
    its runs.
    """
    key = ["user_name", "partition_name", "job_pattern"]
    used = F.col("cpu_s_used")
    done = _runs(jobs).where((_state() == "COMPLETED") & used.isNotNull() & ~F.isnan(used) & (F.col("elapsed_s") > 0))
    cores = F.greatest(F.lit(1), F.ceil(used / F.col("elapsed_s"))).cast("long")
    measure = lambda name, value: F.struct(F.lit(name).alias("what"), value.alias("value"))
    measures = F.array(measure("cores", cores), measure("runtime", F.col("elapsed_s")), measure("reserved", F.col("ncpus")))
    counts = done.select(*key, "elapsed_s", F.inline(measures)).groupBy(*key, "what", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("elapsed_s").alias("seconds")
    )
    of_job = Window.partitionBy(*key, "what")
    up_to = of_job.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("runs", F.sum("n").over(of_job)).withColumn("enough", 100 * F.sum("n").over(up_to) >= ENOUGH_PCT * F.col("runs"))
    least = lambda name: F.min(F.when(F.col("enough") & (F.col("what") == name), F.col("value")))
    advice = ranked.groupBy(*key).agg(
        F.max("runs").alias("run_count"),
        least("cores").alias("needed_cores"),
        least("reserved").alias("reserved_cores"),
        least("runtime").alias("needed_runtime_s"),
        F.collect_list(F.when(F.col("what") == "reserved", F.struct("value", "seconds"))).alias("_held"),
    )
    spare = F.transform("_held", lambda h: h["seconds"] * F.greatest(F.lit(0), h["value"] - F.col("needed_cores")))
    total = F.aggregate(spare, F.lit(0).cast("long"), lambda a, b: a + b)
    return advice.where(F.col("run_count") >= min_runs).select(
        *key, "run_count", "needed_cores", "reserved_cores", "needed_runtime_s", (total / F.lit(3600.0)).alias("spare_core_hours")
    )


def repeated_job_failures(jobs: DataFrame, min_failures: int = 3) -> DataFrame:
    """Unbroken successions of at least ``min_failures`` failed runs of a user's recurring job.

    The failures between two successes have the same number of successes
    before them. That number is counted within each day and added to the
    successes of the days before, so a job with very many runs is put in order
    day by day. Jobs that were cancelled or lost with their node don't count.
    """
    key = ["user_name", "job_pattern"]
    runs = (
        _runs(jobs.where(F.col("start_s") > 0))
        .where(_state().isin("COMPLETED", *FAILURES))
        .select("job_id", *key, "start_s", F.floor(F.col("start_s") / DAY_S).alias("day"), (F.col("elapsed_s") * F.col("ncpus")).alias("core_s"), (_state() == "COMPLETED").cast("long").alias("success"))
    )
    per_day = runs.groupBy(*key, "day").agg(F.sum("success").alias("n"))
    of_job = Window.partitionBy(*key)
    earlier = of_job.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.select(
        *key, "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(of_job).alias("successes")
    )
    within = Window.partitionBy(*key, "day").orderBy("start_s", "job_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = runs.withColumn("so_far", F.sum("success").over(within)).where("success = 0").join(days, [*key, "day"])
    run = F.struct("start_s", "job_id")
    return (
        numbered.groupBy(*key, (F.col("before") + F.col("so_far")).alias("streak"))
        .agg(
            F.min(run)["job_id"].alias("first_job_id"),
            F.max(run)["job_id"].alias("last_job_id"),
            F.count(F.lit(1)).alias("failures"),
            (F.sum("core_s") / F.lit(3600.0)).alias("core_hours"),
            (F.max("successes") > F.col("streak")).alias("resolved"),
        )
        .where(F.col("failures") >= min_failures)
        .select("first_job_id", "last_job_id", *key, "failures", "core_hours", "resolved")
    )

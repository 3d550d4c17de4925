"""GPU telemetry: host lists, GPU capacity, the job/sample interval join and
the enrichment of jobs with their GPU utilization.

The interval join (samples taken on a job's nodes while it ran) is the one
join Catalyst cannot plan well by itself: joining on the node alone pairs
every job on a node with every sample from it. Instead each job-node row is
exploded over the time buckets (days by default) its run touches, samples
get the bucket of their timestamp, and the two are equi-joined on
``(instance, bucket)`` before the exact range test. A sample lies in one
bucket, so nothing is counted twice. Adaptive execution splits a bucket that
holds a large share of the samples (skew join).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlecore.functions.hostlist import expand_hostlist
from idlecore.operators.access import small_side

DEFAULT_SUFFIX = ".hpc.invalid"
RETRY_HORIZON_S = 14 * 86400
BUCKET_S = 86400
#: A table of samples, or a function that gives the samples that matter for some jobs.
Samples = DataFrame | Callable[[DataFrame], DataFrame]


def _interval_join(spans: DataFrame, keyed: DataFrame) -> DataFrame:
    """Inner join of job spans ``(node, _bucket, start_s, end_s)`` with samples ``(instance, _bucket, ts_s)``.

    An equi-join on (host, bucket) plus the exact range test. It is an inner
    join on purpose: adaptive execution can then split a (host, bucket)
    partition that holds a large share of the samples into several tasks
    (skew join), whichever side is large.
    """
    cond = (
        (spans["node"] == keyed["instance"])
        & (spans["_bucket"] == keyed["_bucket"])
        & keyed["ts_s"].between(spans["start_s"], spans["end_s"])
    )
    return spans.join(keyed, cond, "inner").drop(keyed["_bucket"])


def nodes_of(jobs: DataFrame, suffix: str = DEFAULT_SUFFIX, keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per job and fully qualified node, carrying the ``keep`` columns.

    Carrying the columns a later step needs avoids joining the nodes back to
    their jobs, which would compute the job table twice. With ``outer`` a job
    whose list expands to nothing keeps one row with a NULL node.
    """
    explode = F.explode_outer if outer else F.explode
    cols = ["job_id", *(keep or [])]
    source = jobs if outer else jobs.where(F.col("node_list").isNotNull())
    rows = source.select(*cols, explode(expand_hostlist("node_list")).alias("_host"))
    return rows.select(*cols, F.concat(F.col("_host"), F.lit(suffix)).alias("node"))


def job_nodes(jobs: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """One row per job and fully qualified node of its host list."""
    return nodes_of(jobs, suffix)


def gpus_per_node(inventory: DataFrame) -> DataFrame:
    """Distinct GPUs per host of the inventory."""
    return inventory.groupBy("instance").agg(F.count_distinct("gpu").alias("gpu_count"))


def job_gpu_capacity(jobs: DataFrame, inventory: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Total GPUs installed on each job's distinct nodes; 0 when none has any.

    Covers every job with a host list, also when the list expands to no
    node. The per-host counts (one row per host of the cluster) are
    broadcast after a size check.
    """
    nodes = nodes_of(jobs.where(F.col("node_list").isNotNull()), suffix, outer=True)
    per_host = small_side(gpus_per_node(inventory))
    return (
        nodes.join(per_host, nodes["node"] == per_host["instance"], "left")
        .groupBy("job_id")
        .agg(F.coalesce(F.sum("gpu_count"), F.lit(0)).cast("long").alias("gpu_capacity"))
    )


def distinct_samples(samples: DataFrame, as_of: int | None = None) -> DataFrame:
    """Distinct ``(instance, gpu, ts_s, util)`` samples (NaN equal to NaN).

    With ``as_of`` only samples that had landed by then count. Each sample
    keeps the earliest time one of its copies landed. The aggregate combines
    copies before the shuffle and spreads a busy host over many tasks, since
    the timestamp is part of the key.
    """
    rows = samples if as_of is None else samples.where(F.col("landed_s") <= F.lit(as_of))
    return rows.groupBy("instance", "gpu", "ts_s", "util").agg(F.min("landed_s").alias("landed_s"))


def sample_period(samples: DataFrame) -> Column:
    """The first and last timestamp of the samples, as a struct that Spark looks up while the query runs."""
    return samples.agg(F.struct(F.min("ts_s").alias("first"), F.max("ts_s").alias("last"))).scalar()


def with_run_buckets(spans: DataFrame, period: Column, bucket_s: int) -> DataFrame:
    """One row per span and time bucket ``_bucket`` that it touches within the sample period.

    A job with a start of 0 would otherwise touch every day since 1970.
    """
    lo = F.floor(F.greatest("start_s", F.col("_period.first")) / F.lit(bucket_s))
    hi = F.floor(F.least("end_s", F.col("_period.last")) / F.lit(bucket_s))
    buckets = F.when(F.col("_period.first").isNotNull() & (hi >= lo), F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return spans.withColumn("_period", period).withColumn("_bucket", F.explode(buckets)).drop("_period")


def samples_during(samples: DataFrame, suffix: str = DEFAULT_SUFFIX, bucket_s: int = BUCKET_S) -> Samples:
    """Gives the samples of the hosts and days on which some jobs ran.

    For measuring a few jobs of many: all other samples are left out before
    the shuffles of the interval join.
    """

    def matter(jobs: DataFrame) -> DataFrame:
        runs = with_run_buckets(nodes_of(jobs, suffix, ["start_s", "end_s"]), sample_period(samples), bucket_s)
        touched = small_side(runs.select("node", "_bucket").distinct())
        same = (F.col("instance") == F.col("node")) & (F.floor(F.col("ts_s") / F.lit(bucket_s)) == F.col("_bucket"))
        return samples.join(touched, same, "left_semi")

    return matter


def job_sample_pairs(
    jobs: DataFrame,
    inventory: DataFrame,
    samples: Samples,
    as_of: int | None = None,
    suffix: str = DEFAULT_SUFFIX,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Each job paired with the distinct samples on its inventoried nodes during its run.

    ``jobs`` needs ``job_id``, ``node_list``, ``start_s`` and ``end_s``.
    Repeated samples count once (see ``distinct_samples``). A job whose end
    precedes its start matches nothing.
    """
    timed = jobs.where(F.col("start_s").isNotNull() & F.col("end_s").isNotNull()).select(
        "job_id", "node_list", "start_s", "end_s"
    )
    samples = samples(timed) if callable(samples) else samples
    hosts = small_side(inventory.select("instance").distinct())
    known = nodes_of(timed, suffix, ["start_s", "end_s"]).join(hosts, F.col("node") == hosts["instance"], "left_semi")
    nodes = with_run_buckets(known, sample_period(samples), bucket_s)
    keyed = distinct_samples(samples, as_of).withColumn("_bucket", F.floor(F.col("ts_s") / F.lit(bucket_s)))
    pairs = _interval_join(nodes, keyed)
    return pairs.drop("_bucket").drop("node")


def job_gpu_samples(
    jobs: DataFrame,
    inventory: DataFrame,
    samples: DataFrame,
    as_of: int | None = None,
    suffix: str = DEFAULT_SUFFIX,
) -> DataFrame:
    """Samples taken on a job's GPU nodes while it ran (interval join)."""
    pairs = job_sample_pairs(jobs, inventory, samples, as_of, suffix)
    return pairs.select("job_id", "instance", "gpu", "ts_s", "util")


def has_run() -> Column:
    """Whether a job is over, with a known start and end."""
    return (
        F.col("state").isNotNull()
        & (F.col("state") != "RUNNING")
        & F.col("start_s").isNotNull()
        & F.col("end_s").isNotNull()
        & (F.col("start_s") != 0)
        & (F.col("end_s") != 0)
    )


def gpu_backlog(jobs: DataFrame, as_of: int) -> DataFrame:
    """Finished jobs that still need GPU telemetry.

    Never enriched (``req_gpus`` NULL), or GPU jobs without utilization that
    ended within the retry horizon (14 days) before ``as_of``.
    """
    retry = (
        (F.col("ngpus") > 0)
        & F.col("gpu_util").isNull()
        & (F.col("end_s") > F.lit(as_of - RETRY_HORIZON_S))
    )
    return jobs.where(has_run() & (F.col("req_gpus").isNull() | retry))


def _node_sample_stats(
    jobs: DataFrame, inventory: DataFrame, samples: Samples, as_of: int | None, suffix: str, bucket_s: int, keep: list[str]
) -> DataFrame:
    """Per job and node: the node's GPU count (NULL if not inventoried) and its samples' sum and count.

    Every node of every job (jobs without nodes keep one row) is matched to
    the per-host GPU counts; inventoried nodes are exploded over the time
    buckets of the run and inner-joined to the distinct samples of the same
    host and bucket inside the run. The node rows and the matched samples are
    unioned and aggregated together; both branches select the same columns
    of the same node rows, so the job table behind them is computed once
    (the exchange is reused).
    """
    samples = samples(jobs) if callable(samples) else samples
    per_host = small_side(gpus_per_node(inventory))
    keep = [k for k in keep if k not in ("start_s", "end_s")]
    nodes = nodes_of(jobs, suffix, ["start_s", "end_s", *keep], outer=True).join(
        per_host, F.col("node") == per_host["instance"], "left"
    )
    cols = ["job_id", "node", "start_s", "end_s", "gpu_count", *keep]
    base = nodes.select(*cols)
    timed = F.col("gpu_count").isNotNull() & F.col("start_s").isNotNull() & F.col("end_s").isNotNull()
    spans = with_run_buckets(base.where(timed), sample_period(samples), bucket_s)
    keyed = distinct_samples(samples, as_of).select("instance", "ts_s", "util", F.floor(F.col("ts_s") / F.lit(bucket_s)).alias("_bucket"))
    matched = _interval_join(spans, keyed).select(
        *cols, F.col("util").alias("_util"), F.lit(1).alias("_one")
    )
    # Every node row once (for its GPU count), plus one row per matched sample.
    rows = base.select(*cols, F.lit(None).cast("double").alias("_util"), F.lit(0).alias("_one")).unionByName(matched)
    return rows.groupBy(*cols[:4], *keep).agg(
        F.max("gpu_count").alias("gpu_count"),
        F.sum("_util").alias("_util_sum"),
        F.sum("_one").alias("_samples"),
    )


def enrich_gpu_usage(
    backlog: DataFrame,
    inventory: DataFrame,
    samples: Samples,
    as_of: int | None = None,
    suffix: str = DEFAULT_SUFFIX,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """GPU update rows for backlog jobs: capacity of their nodes and pooled mean utilization.

    ``ngpus`` and ``req_gpus`` both become the GPU count of the job's nodes
    (0 without a host list or GPU nodes); ``gpu_util`` is the mean over every
    sample of every GPU on those nodes during the run, NULL without samples
    and NaN if one sample is NaN (the sum carries the NaN).
    """
    measured = measure_gpu_usage(backlog, inventory, samples, as_of, suffix, bucket_s)
    return measured.select("job_id", "ngpus", F.col("ngpus").alias("req_gpus"), "gpu_util")


def measure_gpu_usage(
    jobs: DataFrame,
    inventory: DataFrame,
    samples: Samples,
    as_of: int | None = None,
    suffix: str = DEFAULT_SUFFIX,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Per job: the GPUs on its nodes, the number of their samples during its run, and the mean of these."""
    timed = jobs.select("job_id", "node_list", "start_s", "end_s")
    stats = _node_sample_stats(timed, inventory, samples, as_of, suffix, bucket_s, [])
    per_job = stats.groupBy("job_id").agg(
        F.coalesce(F.sum("gpu_count"), F.lit(0)).cast("long").alias("ngpus"),
        F.sum("_util_sum").alias("_sum"),
        F.sum("_samples").cast("long").alias("sample_count"),
    )
    util = F.when(F.col("sample_count") > 0, F.col("_sum") / F.col("sample_count"))
    return per_job.select("job_id", "ngpus", "sample_count", util.alias("gpu_util"))


def apply_gpu_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite ``ngpus``, ``req_gpus`` and ``gpu_util`` on the jobs' own rows.

    A matched update replaces the values, NULLs included (a flag marks the
    match; ``coalesce`` would keep stale values). Step rows and jobs without
    an update are unchanged, and applying the same updates twice changes
    nothing more.
    """
    upd = updates.select(
        F.col("job_id").alias("_uid"),
        F.col("ngpus").alias("_ngpus"),
        F.col("req_gpus").alias("_req"),
        F.col("gpu_util").alias("_util"),
        F.lit(True).alias("_hit"),
    )
    joined = current.join(upd, (F.col("job_id") == F.col("_uid")) & F.col("step_id").isNull(), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    replaced = {
        "ngpus": F.when(hit, F.col("_ngpus")).otherwise(F.col("ngpus")),
        "req_gpus": F.when(hit, F.col("_req")).otherwise(F.col("req_gpus")),
        "gpu_util": F.when(hit, F.col("_util")).otherwise(F.col("gpu_util")),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in current.columns])


def jobs_missing_telemetry(
    jobs: DataFrame, inventory: DataFrame, samples: DataFrame, suffix: str = DEFAULT_SUFFIX, bucket_s: int = BUCKET_S
) -> DataFrame:
    """Finished GPU jobs with no utilization sample on their nodes during their run.

    One pass over the candidates' nodes gives both the count of inventoried
    nodes and whether any sample matched.
    """
    details = ["user_name", "partition_name", "node_list"]
    candidates = jobs.where(
        (F.col("ngpus") > 0)
        & F.col("start_s").isNotNull()
        & F.col("end_s").isNotNull()
        & (F.col("end_s") >= F.col("start_s"))
        & F.col("state").isNotNull()
        & ~F.col("state").isin("PENDING", "RUNNING")
    ).select("job_id", "start_s", "end_s", *details)
    stats = _node_sample_stats(candidates, inventory, samples, None, suffix, bucket_s, details)
    per_job = stats.groupBy("job_id", "start_s", "end_s", *details).agg(
        F.count(F.when(F.col("gpu_count").isNotNull(), F.col("node"))).alias("in_inventory_nodes"),
        F.sum("_samples").alias("_n"),
    )
    return per_job.where(F.col("_n") == 0).select(
        "job_id", "user_name", "partition_name", "node_list", "start_s", "end_s", F.col("in_inventory_nodes").cast("long")
    )


def gpu_util_by_user_model(jobs: DataFrame, inventory: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Reserved and used GPU hours per user and GPU model, unrounded.

    A job's model is the single model found on its nodes; no model or
    several give ``mixed_or_unknown``.
    """
    rows = jobs.where(
        (F.col("ngpus") > 0) & (F.col("elapsed_s") > 0) & F.col("gpu_util").between(0.0, 1.0)
    )
    models = small_side(
        inventory.where(F.col("gpu_model").isNotNull()).select("instance", "gpu_model").distinct()
    )
    per_job = (
        nodes_of(rows, suffix)
        .join(models, F.col("node") == models["instance"], "inner")
        .groupBy("job_id")
        .agg(F.count_distinct("gpu_model").alias("_n"), F.min("gpu_model").alias("_m"))
    )
    model = F.when(F.col("_n") == 1, F.col("_m")).otherwise(F.lit("mixed_or_unknown"))
    hours = (F.col("ngpus") * F.col("elapsed_s")).cast("double") / F.lit(3600.0)
    agg = (
        rows.where(F.col("user_name").isNotNull())
        .join(per_job, "job_id", "left")
        .groupBy("user_name", model.alias("gpu_model"))
        .agg(
            F.count("job_id").alias("job_count"),
            F.sum(hours).alias("gpu_hours"),
            F.sum(hours * F.col("gpu_util")).alias("used_gpu_hours"),
        )
    )
    return agg.withColumn("util_pct", F.lit(100.0) * F.col("used_gpu_hours") / F.col("gpu_hours"))


def node_busy_hours(jobs: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Hours each node was allocated per UTC day, from the expanded host lists.

    A job counts directly on its first and last day. For the whole days in
    between it only marks where they begin and end; the running total of a
    node's marks says how many jobs hold it all day. So a job that seems to
    run since 1970 takes four rows to add up, not one for each day.
    """
    from pyspark.sql import Window

    timed = jobs.where(
        F.col("start_s").isNotNull() & F.col("end_s").isNotNull() & (F.col("end_s") > F.col("start_s"))
    )
    start, end = F.col("start_s"), F.col("end_s")
    first, last = F.floor(start / 86400), F.floor((end - 1) / 86400)
    none = F.lit(0).cast("long")

    def mark(day: Column, seconds: Column = none, jobs: int = 0, all_day: int = 0) -> Column:
        return F.struct(
            day.alias("_day"), seconds.alias("_seconds"), F.lit(jobs).cast("long").alias("_jobs"), F.lit(all_day).cast("long").alias("_all_day")
        )

    edges = [mark(first, (first + 1) * 86400 - start, jobs=1), mark(last, end - last * 86400, jobs=1)]
    marks = (
        F.when(first == last, F.array(mark(first, end - start, jobs=1)))
        .when(first + 1 == last, F.array(*edges))
        .otherwise(F.array(*edges, mark(first + 1, all_day=1), mark(last, all_day=-1)))
    )
    nodes = nodes_of(timed.withColumn("_marks", marks), suffix, ["_marks"])
    sums = (F.sum(c).alias(c) for c in ("_seconds", "_jobs", "_all_day"))
    marked = nodes.select("node", F.inline("_marks")).groupBy("node", "_day").agg(*sums)
    in_order = Window.partitionBy("node").orderBy("_day")
    held = marked.withColumns({"_held": F.sum("_all_day").over(in_order), "_next": F.lead("_day").over(in_order)})
    # Up to the next mark, every day is held by the same jobs.
    until = F.when(F.col("_held") > 0, F.col("_next") - 1).otherwise(F.col("_day"))
    days = held.select("*", F.explode(F.sequence("_day", until)).alias("_d"))
    on_mark = lambda c: F.when(F.col("_d") == F.col("_day"), F.col(c)).otherwise(none)
    return days.select(
        "node",
        F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
        ((F.col("_held") * 86400 + on_mark("_seconds")) / F.lit(3600.0)).alias("busy_hours"),
        (F.col("_held") + on_mark("_jobs")).alias("job_count"),
    )


def node_gpu_utilization_daily(samples: DataFrame) -> DataFrame:
    """Daily utilization per host from the distinct samples."""
    rows = distinct_samples(samples)
    ok = ~F.isnan("util")
    return rows.groupBy("instance", F.date_from_unix_date(F.floor(F.col("ts_s") / 86400).cast("int")).alias("day")).agg(
        F.count_distinct("gpu").alias("gpu_series"),
        F.count(F.lit(1)).alias("sample_count"),
        F.count(F.when(~ok, 1)).alias("nan_count"),
        F.avg(F.when(ok, F.col("util"))).alias("mean_util"),
        F.max(F.when(ok, F.col("util"))).alias("max_util"),
    )


def gpu_series_coverage(samples: DataFrame, inventory: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Telemetry quality per GPU series.

    The largest gap between consecutive distinct timestamps is found in two
    steps so that a series holding most samples is not sorted by one task:
    gaps inside each (series, day) bucket, then the gaps between a bucket's
    last and the next non-empty bucket's first timestamp.
    """
    from pyspark.sql import Window

    # As one value, a series without a gpu label is also equal to itself in joins.
    series = ["_series"]
    samples = samples.withColumn("_series", F.struct("instance", "gpu"))
    per_row = samples.groupBy(*series).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("landed_s") - F.col("ts_s") > 3600, 1)).alias("late_rows"),
    )
    distinct = samples.groupBy(*series, "ts_s", "util").agg(F.lit(1).alias("_one"))
    per_sample = distinct.groupBy(*series).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("ts_s").alias("first_ts"),
        F.max("ts_s").alias("last_ts"),
        F.count(F.when(F.isnan("util"), 1)).alias("nan_count"),
        F.count(F.when(~F.isnan("util") & ((F.col("util") < 0) | (F.col("util") > 1)), 1)).alias("out_of_range"),
    )
    stamps = distinct.select(*series, "ts_s").distinct().withColumn("_b", F.floor(F.col("ts_s") / F.lit(bucket_s)))
    in_bucket = Window.partitionBy(*series, "_b").orderBy("ts_s")
    inner = (
        stamps.withColumn("_gap", F.col("ts_s") - F.lag("ts_s").over(in_bucket))
        .groupBy(*series, "_b")
        .agg(F.max("_gap").alias("_gap"), F.min("ts_s").alias("_lo"), F.max("ts_s").alias("_hi"))
    )
    across = Window.partitionBy(*series).orderBy("_b")
    gaps = (
        inner.withColumn("_between", F.col("_lo") - F.lag("_hi").over(across))
        .groupBy(*series)
        .agg(F.greatest(F.coalesce(F.max("_gap"), F.lit(0)), F.coalesce(F.max("_between"), F.lit(0))).alias("max_gap_s"))
    )
    hosts = small_side(inventory.select("instance").distinct().withColumn("in_inventory", F.lit(True)))
    return (
        per_row.join(per_sample, series)
        .join(gaps, series)
        .select("*", "_series.*")
        .join(hosts, "instance", "left")
        .select(
            "instance",
            "gpu",
            "rows",
            "samples",
            "first_ts",
            "last_ts",
            F.col("max_gap_s").cast("long").alias("max_gap_s"),
            "nan_count",
            "out_of_range",
            "late_rows",
            F.coalesce(F.col("in_inventory"), F.lit(False)).alias("in_inventory"),
        )
    )

"""What has to be fetched again: job records that never arrived, and telemetry that jobs still need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlecore.functions.timefmt import duration_seconds
from idlecore.operators.access import small_side
from idlecore.operators.gpu import DEFAULT_SUFFIX, nodes_of
from idlecore.operators.records import WHITE_SPACE, allocations, upsert_job_records

LOAD_INTERVAL_S = 3600


def jobs_to_reload(records: DataFrame, submissions: DataFrame, as_of: int) -> DataFrame:
    """Jobs known only from steps or submissions, and jobs still running past their time limit.

    Both get the time of one load (an hour) before they count as faulty.
    """
    known = records.where(F.col("loaded_s") <= as_of)
    due = as_of - LOAD_INTERVAL_S
    sent = submissions.where(F.col("loaded_s") <= as_of).select("job_id", "loaded_s", F.lit(False).alias("own_row"))
    seen = known.select("job_id", "loaded_s", F.col("step_id").isNull().alias("own_row")).unionByName(sent)
    jobs = seen.groupBy("job_id").agg(
        F.min("loaded_s").alias("first_seen_s"), F.max("loaded_s").alias("last_seen_s"), F.max("own_row").alias("own_row")
    )
    limit = duration_seconds("time_limit")
    overdue = (
        allocations(upsert_job_records(known))
        .where((F.upper(F.btrim("state", F.lit(WHITE_SPACE))) == "RUNNING") & (F.col("start_s") > 0) & (limit > 0))
        .where(F.col("start_s") + limit < due)
        .select(F.col("job_id").alias("_late"))
    )
    reason = F.when(~F.col("own_row") & (F.col("first_seen_s") < due), F.lit("no_job_row")).when(F.col("_late").isNotNull(), F.lit("overdue"))
    found = jobs.join(overdue, F.col("job_id") == F.col("_late"), "left").withColumn("reason", reason)
    return found.where(F.col("reason").isNotNull()).select("job_id", "reason", "first_seen_s", "last_seen_s")


def telemetry_fetch_plan(
    jobs: DataFrame, inventory: DataFrame, responses: DataFrame, fetched_samples: DataFrame, suffix: str = DEFAULT_SUFFIX
) -> DataFrame:
    """Time ranges per GPU host that finished jobs need and no response with samples covers.

    ``fetched_samples`` are the samples found in ``responses``. The starts and
    ends of a host's jobs and responses are summed per second and put in order;
    the running totals tell where a range begins and ends, and how many jobs
    need part of it, without pairing jobs with responses.
    """
    ended = jobs.where((F.col("start_s") > 0) & (F.col("end_s") > F.col("start_s")) & (F.col("state") != "RUNNING"))
    hosts = small_side(inventory.select(F.col("instance").alias("_known")).distinct())
    needed = nodes_of(ended, suffix, ["start_s", "end_s"]).distinct().join(hosts, F.col("node") == F.col("_known"), "left_semi")
    useful = fetched_samples.select("response_id").distinct()
    fetched = responses.where(F.col("range_hi_s") > F.col("range_lo_s")).join(useful, "response_id", "left_semi")

    def bounds(host, lo: str, hi: str, job: int) -> list:
        event = lambda t, up: F.struct(
            F.col(t).alias("t"), F.lit(up * job).alias("need"), F.lit(up * (1 - job)).alias("have"), F.lit(job if up > 0 else 0).alias("begun")
        )
        return [host.alias("instance"), F.inline(F.array(event(lo, 1), event(hi, -1)))]

    events = needed.select(bounds(F.col("node"), "start_s", "end_s", 1)).unionByName(
        fetched.select(bounds(F.concat("node", F.lit(suffix)), "range_lo_s", "range_hi_s", 0))
    )
    moments = events.groupBy("instance", "t").agg(*(F.sum(c).alias(c) for c in ("need", "have", "begun")))
    in_order = Window.partitionBy("instance").orderBy("t")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(c).over(so_far)
    # From each moment to the next: open if a job needs it and nothing covers it.
    spans = moments.select(
        "instance", "t", ((total("need") > 0) & (total("have") == 0)).alias("open"), total("begun").alias("begun"), total("need").alias("running"), F.lead("t").over(in_order).alias("until")
    )
    opens = F.col("open") & ~F.coalesce(F.lag("open").over(in_order), F.lit(False))
    ranges = spans.withColumn("opens", opens).withColumn("range", F.sum(F.col("opens").cast("long")).over(so_far)).where("open")
    # Jobs that need part of a range: those running at its start and those that begin within it.
    at_start = F.min(F.when(F.col("opens"), F.col("begun") - F.col("running")))
    return ranges.groupBy("instance", "range").agg(
        F.min("t").alias("lo_s"), F.max("until").alias("hi_s"), (F.max("begun") - at_start).alias("job_count")
    ).drop("range")

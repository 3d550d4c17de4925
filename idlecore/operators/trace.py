"""The job history as an anonymous trace in the Standard Workload Format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlecore.functions.timefmt import duration_seconds
from idlecore.operators.records import WHITE_SPACE

UNKNOWN = -1
#: The columns that only appear as numbers, and what these are called.
NAMES = {"user_name": "user_id", "account": "group_id", "job_name": "program_id", "partition_name": "queue_id"}
#: The 18 fields of a line; memory, partition and dependencies aren't known.
FIELDS = ["job_number", "submit_s", "wait_s", "run_s", "processors", "cpu_s", None, None, "requested_s", None, "status", *NAMES.values(), None, None, None]


def numbered(rows: DataFrame, order: list[str], name: str, folder: str) -> DataFrame:
    """``rows`` numbered from 1 in the order of some columns, by a distributed sort.

    The sorted rows are kept in ``folder`` with their place in their
    partition; the sizes of the partitions before it give the rest.
    """
    rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    kept = rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = kept.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))  # a row per partition
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return kept.join(F.broadcast(before), "_part").withColumn(name, number).drop("_part", "_place", "_before")


def _known(value: Column, condition: Column) -> Column:
    return F.when(condition, value).otherwise(F.lit(UNKNOWN))


def workload_trace(jobs: DataFrame, submissions: DataFrame, folder: str) -> DataFrame:
    """One row per started and ended job of a per-job table, without names or original ids.

    Jobs are numbered by submission (their start if none is known), and users,
    accounts, programs and queues by their first job. ``folder`` keeps the
    numbered rows, which the result reads.
    """
    ran = jobs.where((F.col("start_s") > 0) & (F.col("end_s") >= F.col("start_s")))
    sent = submissions.where(F.col("submit_s").isNotNull()).select(F.col("job_id").alias("_id"), "submit_s").distinct()
    before_start = ran.select("job_id", "start_s").join(sent, (F.col("job_id") == F.col("_id")) & (F.col("submit_s") <= F.col("start_s")))
    last = before_start.groupBy(F.col("job_id").alias("_id")).agg(F.max("submit_s").alias("_sent"))
    state, limit, used = F.upper(F.btrim("state", F.lit(WHITE_SPACE))), duration_seconds("time_limit"), F.col("cpu_s_used")
    rows = ran.join(last, F.col("job_id") == F.col("_id"), "left").select(
        "job_id",
        F.coalesce("_sent", "start_s").alias("_sent"),
        F.coalesce(F.col("start_s") - F.col("_sent"), F.lit(UNKNOWN)).alias("wait_s"),
        (F.col("end_s") - F.col("start_s")).alias("run_s"),
        F.col("ncpus").alias("processors"),
        _known(used / F.col("ncpus"), used.isNotNull() & ~F.isnan(used) & (F.col("ncpus") > 0)).cast("double").alias("cpu_s"),
        _known(limit, limit > 0).cast("long").alias("requested_s"),
        F.when(state == "COMPLETED", 1).when(state.startswith("CANCELLED"), 5).when(state.isNull(), UNKNOWN).otherwise(0).alias("status"),
        *NAMES,
    )
    trace = numbered(rows, ["_sent", "job_id"], "job_number", f"{folder}/jobs")
    values = F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in NAMES))
    first = trace.select("job_number", F.inline(values)).where(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.min("job_number").alias("first"))
    ids = numbered(first, ["kind", "first"], "n", f"{folder}/names")
    starts = ids.groupBy("kind").agg(F.min("n").alias("_least"))  # a row per kind
    ids = ids.join(F.broadcast(starts), "kind").withColumn("n", F.col("n") - F.col("_least") + 1)
    for column, name in NAMES.items():
        of_kind = ids.where(F.col("kind") == column).select(F.col("value").alias(column), F.col("n").alias(name))
        trace = trace.join(of_kind, column, "left").withColumn(name, F.coalesce(name, F.lit(UNKNOWN)))
    origin = trace.agg(F.min("_sent")).scalar()
    return trace.withColumn("submit_s", F.col("_sent") - origin).select([c for c in FIELDS if c])


def trace_lines(trace: DataFrame) -> DataFrame:
    """The trace as text lines in job order."""
    plain = lambda c: F.col(c).cast("decimal(24,2)") if c == "cpu_s" else F.col(c)
    fields = [plain(c).cast("string") if c else F.lit(str(UNKNOWN)) for c in FIELDS]
    return trace.orderBy("job_number").select(F.concat_ws(" ", *fields).alias("line"))

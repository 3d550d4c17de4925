"""The published job table, and the per-job table that reports read, kept current month by month.

Both are partitioned by ``end_month``. A job that changes rows, whether by new
loads or new GPU figures, writes only the months in which a row came, went or
changed; the rest of the table is only scanned for the few columns that tell.
Two extra columns say which load first enriched a job and which one its
utilization comes from. When more rows of a load arrive later, the enrichment
since that load is taken back and repeated with the load's full clock.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlecore.operators import records
from idlecore.operators.access import small_side
from idlecore.operators.day_sums import day_sums
from idlecore.operators.refresh import merge_rows, record_keys, split_by_keys, with_end_month
from idlecore.schema import JOB_COLUMNS, JOB_RECORDS
from idlecore.sources import snapshots
from idlecore.sources.snapshots import NONE, Snapshot

MONTH = "end_month"
ENRICHED_BY = ["first_load", "util_load"]
GPU_COLUMNS = ["ngpus", "req_gpus", "gpu_util", *ENRICHED_BY]
STORED = T.StructType([*JOB_RECORDS.fields, *(T.StructField(c, T.LongType()) for c in ENRICHED_BY)])
LOADS = T.StructType([T.StructField("batch_seq", T.LongType()), T.StructField("t", T.LongType())])

#: From the merged rows to GPU updates (``job_id`` and ``GPU_COLUMNS``), or None.
Enrichment = Callable[[DataFrame], DataFrame | None]


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """The latest job table: every record column and ``end_month``; empty before the first snapshot."""
    return snapshots.read_parts(spark, root, snapshots.latest(spark, root), "records", MONTH, STORED).select(*JOB_COLUMNS, MONTH)


def published_job_rows(spark: SparkSession, root: str) -> DataFrame:
    """The latest per-job table (see ``operators.records.job_table``) with ``end_month``."""
    state = snapshots.latest(spark, root)
    if not state.number:
        raise RuntimeError("no job table has been published yet")
    return _jobs(spark, root, state)


def published_day_sums(spark: SparkSession, root: str) -> DataFrame:
    """The sums per start and end day of the latest per-job table (see ``operators.day_sums``)."""
    schema = day_sums(_no_jobs(spark)).schema
    return snapshots.read_parts(spark, root, snapshots.latest(spark, root), "day_sums", MONTH, schema)


def published_months(spark: SparkSession, root: str) -> list[str]:
    """The months of the per-job table, newest first; jobs without an end come last."""
    months = snapshots.latest(spark, root).tables.get("jobs", {})
    return sorted(months, key=lambda m: (m != NONE, m), reverse=True)


def published_job_months(spark: SparkSession, root: str, months: set[str]) -> DataFrame:
    """The rows of the latest per-job table that belong to ``months``."""
    return _jobs(spark, root, snapshots.latest(spark, root), months)


def processed_loads(spark: SparkSession, root: str, state: Snapshot | None = None) -> DataFrame:
    """``batch_seq`` and clock ``t`` of every load merged into the table, whatever job merged it."""
    return snapshots.read_parts(spark, root, state or snapshots.latest(spark, root), "loads", "kind", LOADS).drop("kind")


def _no_jobs(spark: SparkSession) -> DataFrame:
    return records.job_table(spark.createDataFrame([], JOB_RECORDS))


def _jobs(spark: SparkSession, root: str, state: Snapshot, months: set[str] | None = None) -> DataFrame:
    return snapshots.read_parts(spark, root, state, "jobs", MONTH, _no_jobs(spark).schema, months)


def _with_day_sums(spark: SparkSession, root: str, before: Snapshot, state: Snapshot) -> Snapshot:
    """``state`` with the day sums of the months whose jobs differ from those of ``before``."""
    summed = before.tables.get("jobs", {}) if "day_sums" in before.tables else {}
    jobs = state.tables["jobs"]
    months = {m for m in {*summed, *jobs} if summed.get(m) != jobs.get(m)}
    if not months and "day_sums" in state.tables:
        return state
    sums = day_sums(_jobs(spark, root, state, months), keep=(MONTH,))
    return state.changed("day_sums", snapshots.write_parts(sums, root, "day_sums", MONTH, months))


def _months(*tables: DataFrame) -> set[str]:
    """The months that occur in the tables (a few hundred at most)."""
    found = tables[0].select(MONTH)
    for table in tables[1:]:
        found = found.unionByName(table.select(MONTH))
    return {r[0] or NONE for r in found.distinct().collect()}


def _without_enrichment(rows: DataFrame, since: int | None) -> DataFrame:
    """``rows`` as they were before load ``since``: later GPU figures are taken back."""
    if since is None:
        return rows
    never, no_util = F.col("first_load") >= since, F.col("util_load") >= since
    back = lambda name, when: F.when(~F.coalesce(when, F.lit(False)), F.col(name)).alias(name)
    gone = F.coalesce(never, F.lit(False)) | F.coalesce(no_util, F.lit(False))
    values = {"ngpus": never, "req_gpus": never, "first_load": never, "gpu_util": gone, "util_load": gone}
    return rows.select(*(back(c, values[c]) if c in values else F.col(c) for c in rows.columns))


def _with_updates(rows: DataFrame, updates: DataFrame | None) -> DataFrame:
    """``rows`` with the GPU figures of the jobs' own rows replaced where there is an update (``_uid``, ``_new``), nulls included.

    A job's first load stays known when a later one adds its utilization.
    """
    if updates is None:
        return rows
    joined = rows.join(updates, (F.col("job_id") == F.col("_uid")) & F.col("step_id").isNull(), "left")
    hit = F.col("_uid").isNotNull()
    value = lambda c: F.coalesce(F.col("_new.first_load"), F.col(c)) if c == "first_load" else F.col(f"_new.{c}")
    return joined.select(*(F.when(hit, value(c)).otherwise(F.col(c)).alias(c) if c in GPU_COLUMNS else F.col(c) for c in rows.columns))


def publish_changes(
    spark: SparkSession,
    root: str,
    fresh: DataFrame | None,
    enrich: Callable[[DataFrame | None], tuple[int | None, Enrichment]],
    clocks: DataFrame | None = None,
    rebuild: bool = False,
    name: str | None = None,
) -> Snapshot:
    """Merge ``fresh`` records into the table, enrich it, and publish the months that changed.

    ``enrich`` gets the merged rows of the keys in ``fresh`` (``_from_state``:
    the stored version stays) and returns the load from which enrichment is
    taken back, if any, and the function that computes the GPU updates.
    ``clocks`` are the loads now processed. With ``rebuild`` the table
    consists of ``fresh`` alone.
    """
    root = root.rstrip("/")
    latest = snapshots.latest(spark, root)
    before = Snapshot() if rebuild else latest
    work = f"{root}/work/{uuid.uuid4().hex[:16]}"

    def kept(table: DataFrame, part: str) -> DataFrame:
        table.write.parquet(f"{work}/{part}")
        return spark.read.schema(table.schema).parquet(f"{work}/{part}")

    stored = lambda months=None: snapshots.read_parts(spark, root, before, "records", MONTH, STORED, months)
    columns = [*STORED.names, MONTH]
    try:
        merged, untouched, old_months = None, stored, set()
        if fresh is not None:
            unknown = [F.lit(None).cast("long").alias(c) for c in ENRICHED_BY]
            new = fresh.select(*JOB_COLUMNS, *unknown)
            rows = new.withColumn("_prefer", F.lit(0))
            if before.tables:
                keys = record_keys(new)
                untouched = lambda months=None: split_by_keys(stored(months), keys)[0]
                touched = kept(split_by_keys(stored(), keys)[1], "touched")
                old_months = _months(touched)
                rows = touched.drop(MONTH).withColumn("_prefer", F.lit(1)).unionByName(rows)
            merged = kept(with_end_month(merge_rows(rows)), "merged")
            old_months |= _months(merged)
        since, updates_for = enrich(merged)

        def current(rest: DataFrame) -> DataFrame:
            """The new table before its GPU updates: ``rest`` and the merged rows."""
            rest = rest.withColumn("_from_state", F.lit(True))
            return _without_enrichment(rest if merged is None else rest.unionByName(merged), since)

        updates = updates_for(current(untouched()))
        if updates is not None:
            updates = small_side(kept(updates.select(F.col("job_id").alias("_uid"), F.struct(*GPU_COLUMNS).alias("_new")), "updates"))
        months, ids = old_months, [] if merged is None else [merged.select("job_id")]
        if before.tables and (updates is not None or since is not None):
            was = untouched().withColumn("_was", F.struct(*GPU_COLUMNS))
            now = _with_updates(_without_enrichment(was, since), updates)
            changed = kept(now.where(~F.struct(*GPU_COLUMNS).eqNullSafe(F.col("_was"))).select("job_id", MONTH), "changed")
            months = months | _months(changed)
            ids.append(changed.select("job_id"))

        table = _with_updates(current(untouched(months)), updates).select(columns)
        state = before.changed("records", snapshots.write_parts(table, root, "records", MONTH, months), rebuild)
        if not before.tables:
            jobs = with_end_month(records.job_table(snapshots.read_parts(spark, root, state, "records", MONTH, STORED).select(JOB_COLUMNS)))
            state = state.changed("jobs", snapshots.write_parts(jobs, root, "jobs", MONTH, months))
        elif ids:
            state = _publish_jobs(spark, root, before, state, kept(reduce(DataFrame.union, ids).distinct(), "jobs"))
        state = _with_day_sums(spark, root, before, state)
        if clocks is not None:
            state = state.changed("loads", snapshots.write_parts(clocks.select(*LOADS.names, F.lit("all").alias("kind")).coalesce(1), root, "loads", "kind", ["all"]))
        return snapshots.publish(spark, root, state, name)
    finally:
        snapshots.drop_folder(spark, work)


def _publish_jobs(spark: SparkSession, root: str, before: Snapshot, state: Snapshot, ids: DataFrame) -> Snapshot:
    """``state`` with the per-job rows of ``ids`` worked out again, in the months that have or had them.

    A job's steps can lie in other months than its own row, so the few columns
    that are summed over steps are read from all months.
    """
    affected = small_side(ids.select(F.col("job_id").alias("_id")))
    only = lambda table, how="left_semi": table.join(affected, F.col("job_id") == F.col("_id"), how)
    rows = lambda months=None: snapshots.read_parts(spark, root, state, "records", MONTH, STORED, months).select(*JOB_COLUMNS, MONTH)
    own, step = F.col("step_id").isNull(), F.col("step_id").isNotNull()
    new_months = _months(only(rows().where(own).select("job_id", MONTH)))
    old_months = _months(only(_jobs(spark, root, before).select("job_id", MONTH)))
    summed = {"job_id", "step_id", "total_cpu_s", "disk_read_b", "disk_write_b"}
    steps = only(rows().where(step)).select(*(F.col(c) if c in summed else F.lit(None).cast(JOB_RECORDS[c].dataType).alias(c) for c in JOB_COLUMNS))
    rolled = with_end_month(records.job_table(only(rows(new_months).where(own)).select(JOB_COLUMNS).unionByName(steps)))
    months = new_months | old_months
    rest = only(_jobs(spark, root, before, months), "left_anti")
    return state.changed("jobs", snapshots.write_parts(rest.unionByName(rolled), root, "jobs", MONTH, months))

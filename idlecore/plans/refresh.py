"""The hourly refresh job: merge a load, enrich the GPU backlog, publish the months that changed.

The published job table is partitioned by ``end_month`` (UTC), so monthly
reports read only the months they need (see ``plans.job_table``). Every run
publishes a complete table after all writes succeeded; errors are not
swallowed, so a failed enrichment fails the run and leaves the previous
table in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlecore.operators import gpu, records
from idlecore.operators.refresh import load_clocks, with_end_month
from idlecore.plans import job_table
from idlecore.schema import JOB_RECORDS
from idlecore.session import shared_dir
from idlecore.sources import snapshots, telemetry, versions
from idlecore.sources.tables import read_job_records, read_table

PUBLISHED_SCHEMA = T.StructType(list(JOB_RECORDS.fields) + [T.StructField("end_month", T.StringType(), True)])


def refreshed_table(
    batch: DataFrame,
    inventory: DataFrame,
    samples: DataFrame,
    as_of: int,
    base: DataFrame | None = None,
    suffix: str = gpu.DEFAULT_SUFFIX,
    merged: DataFrame | None = None,
) -> DataFrame:
    """The job table after merging ``batch`` into ``base`` and enriching the backlog at ``as_of``.

    Only records loaded and samples landed by ``as_of`` are used. ``merged``
    may pass in the merge already computed (and persisted) by the caller.
    """
    if merged is None:
        merged = merged_records(batch, as_of, base)
    return with_end_month(gpu.apply_gpu_updates(merged, backlog_updates(merged, inventory, samples, as_of, suffix)))


def backlog_updates(
    merged: DataFrame, inventory: DataFrame, samples: gpu.Samples, as_of: int, suffix: str = gpu.DEFAULT_SUFFIX
) -> DataFrame:
    """GPU update rows for the backlog of ``merged`` at ``as_of`` (samples landed by then)."""
    backlog = gpu.gpu_backlog(merged.where(F.col("step_id").isNull()), as_of)
    return gpu.enrich_gpu_usage(backlog, inventory, samples, as_of, suffix)


def merged_records(batch: DataFrame, as_of: int, base: DataFrame | None = None) -> DataFrame:
    """The batch's records loaded by ``as_of`` merged into ``base``.

    Against a stored table only the keys the batch carries are merged (see
    ``operators.refresh.merge_with_origin``), so the rest is not shuffled.
    """
    from idlecore.operators.refresh import merge_with_origin

    rows = batch.where(F.col("loaded_s") <= F.lit(as_of))
    if base is None:
        return records.upsert_job_records(rows)
    return merge_with_origin(base.select(rows.columns), rows).drop("_from_state")


def _without_loads(updates: DataFrame) -> DataFrame:
    """Updates that don't belong to one load, so that a load arriving again doesn't take them back."""
    return updates.select("*", *(F.lit(None).cast("long").alias(c) for c in job_table.ENRICHED_BY))


def run_refresh(
    spark: SparkSession,
    batch: DataFrame,
    inventory: DataFrame,
    samples: gpu.Samples,
    out_root: str,
    as_of: int | None = None,
    incremental: bool = True,
) -> DataFrame:
    """Run one refresh and return the published table.

    With ``incremental`` the batch is merged into the current published
    table; otherwise the table is rebuilt from the batch alone. Every run
    builds on the last one, whatever the clocks of its loads, so equal clocks
    and late batches lose nothing; a repeated batch ends at the same records.
    The clock for telemetry is the latest load seen so far unless ``as_of``
    is given. With samples stored by day (``sources.sample_days``) only the
    days of the jobs that still need them are read.
    """
    clocks = load_clocks(batch if as_of is None else batch.where(F.col("loaded_s") <= F.lit(as_of)))
    if incremental:
        known = job_table.processed_loads(spark, out_root)
        clocks = clocks.unionByName(known).groupBy("batch_seq").agg(F.max("t").alias("t"))
    if as_of is None:
        as_of = int(clocks.agg(F.max("t")).first()[0] or 0)
    rows = batch.where(F.col("loaded_s") <= F.lit(as_of))
    updates = lambda merged: _without_loads(backlog_updates(merged, inventory, samples, as_of))
    job_table.publish_changes(spark, out_root, rows, lambda _: (None, updates), clocks, rebuild=not incremental)
    return job_table.published_records(spark, out_root)


def backfill_gpu_usage(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Measure the GPU usage of every finished job again from the landed telemetry responses.

    For use after wrong or lost enrichment: also jobs enriched before are
    measured. The published job table is corrected (or, before the first
    refresh, the merged export) and published anew; a job without samples
    keeps its utilization. Later loads build on the corrected table. The
    report of changes and the responses that could not be used are written
    beside it. Returns the report: GPUs, samples, and utilization after and before.
    """
    root = out_root.rstrip("/")
    first = None
    if not snapshots.latest(spark, root).number:
        first = read_table(spark, tables_dir, "job_records")
    clocks = None if first is None else load_clocks(first)
    responses = read_table(spark, tables_dir, "metric_responses")
    # When a sample landed plays no part here.
    samples = telemetry.gpu_samples_from_responses(responses).where(F.col("util").isNotNull()).withColumn("landed_s", F.lit(0))
    reports = f"{root}_gpu_backfill"
    version = versions.next_run(spark, reports)

    def updates(current: DataFrame) -> DataFrame:
        finished = records.allocations(current).where(gpu.has_run())
        measured = gpu.measure_gpu_usage(finished, telemetry.last_known_gpus(responses), samples)
        changes = finished.select("job_id", F.col("gpu_util").alias("stored_gpu_util")).join(measured, "job_id")
        util = F.when(F.col("sample_count") > 0, F.col("gpu_util")).otherwise(F.col("stored_gpu_util"))
        report = changes.select("job_id", "ngpus", "sample_count", util.alias("gpu_util"), "stored_gpu_util")
        versions.write_version(report, reports, version)
        written = versions.read_version(spark, reports, version)
        return _without_loads(written.select("job_id", "ngpus", F.col("ngpus").alias("req_gpus"), "gpu_util"))

    versions.write_version(telemetry.quarantined_responses(responses), f"{root}_response_quarantine", version)
    job_table.publish_changes(spark, root, first, lambda _: (None, updates), clocks)
    versions.publish(spark, reports, version)
    return versions.read_version(spark, reports, version)


def refresh_jobs(
    spark: SparkSession, tables_dir: str, as_of: int | None = None, out_root: str | None = None
) -> DataFrame:
    """Rebuild the job table from the stored export as of ``as_of`` (default: the latest load).

    The table is written under ``out_root`` (default: a folder of the
    session's shared folder named after the input folder, so different
    sources never share versions) and read back from the published version.
    """
    import hashlib

    from idlecore.sources.tables import table_path

    batch = read_job_records(spark, table_path(tables_dir, "job_records"))
    if out_root is None:
        key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        out_root = f"{shared_dir(spark)}/job_table-{key}"
    return run_refresh(
        spark,
        batch,
        read_table(spark, tables_dir, "gpu_inventory"),
        read_table(spark, tables_dir, "gpu_samples"),
        out_root,
        as_of,
        incremental=False,
    )

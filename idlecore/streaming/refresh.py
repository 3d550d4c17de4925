"""Streaming refresh over arriving job-record loads.

Loads land as Parquet files (one folder per load). A file stream with a
checkpoint hands each new set of files to ``foreachBatch`` exactly once;
the handler merges the loads into the published job table, enriches the
GPU backlog as every load would have done in turn (see
``operators.refresh.updates_over_loads``) and publishes the months that
changed, together with the per-job table that reports read.

Replays are harmless: a micro-batch that is already published is skipped, and
a load that brings no new row changes nothing. When a load arrives in parts,
its clock is that of all its parts: the enrichment since that load is repeated
with the full clock. State lives in the published tables, not in the stream,
so a lost executor or a restarted query only recomputes the current
micro-batch, and other jobs may publish in between.
"""

from __future__ import annotations

import uuid
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlecore.operators.gpu import samples_during
from idlecore.operators.refresh import load_clocks, updates_over_loads
from idlecore.plans import job_table
from idlecore.schema import JOB_RECORDS
from idlecore.sources import snapshots
from idlecore.sources.sample_days import StoredSamples


def apply_loads(
    spark: SparkSession,
    batch: DataFrame,
    inventory: DataFrame,
    samples: DataFrame | StoredSamples,
    out_root: str,
    name: str,
) -> None:
    """Merge and enrich the loads in ``batch`` and publish the result as the snapshot ``name``."""
    if snapshots.is_published(spark, out_root, name):
        return
    known = job_table.processed_loads(spark, out_root)
    # A row per load, needed in many steps: unless it is stored, each of them reads every landed record again.
    work = f"{out_root.rstrip('/')}/work/{uuid.uuid4().hex[:16]}"
    load_clocks(batch).unionByName(known).groupBy("batch_seq").agg(F.max("t").alias("t")).coalesce(1).write.parquet(work)
    clocks = spark.read.schema(job_table.LOADS).parquet(work)
    later = clocks.join(known.withColumnRenamed("t", "_known"), "batch_seq", "left").where("_known IS NULL OR t > _known")

    def enrich(merged: DataFrame) -> tuple[int | None, job_table.Enrichment]:
        """Enrichment starts again at the first load that is new, brought new rows or got a later clock."""
        new_rows = merged.where(~F.col("_from_state"))
        since = later.select("batch_seq").unionByName(new_rows.select("batch_seq")).agg(F.min("batch_seq")).first()[0]
        if since is None:
            return None, lambda rows: None
        return since, lambda rows: updates_over_loads(rows, clocks.where(F.col("batch_seq") >= since), inventory, samples)

    try:
        job_table.publish_changes(spark, out_root, batch, enrich, clocks, name=name)
    finally:
        snapshots.drop_folder(spark, work)


def run_incremental_refresh(
    spark: SparkSession,
    landing_dir: str,
    inventory: DataFrame,
    samples: DataFrame | StoredSamples,
    out_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Process every load that has landed since the last run, then return the published table.

    Without a new load, jobs that still wait for telemetry pick up samples
    that have landed late, as of ``as_of`` (default: the last load or sample landed).

    Runs with ``availableNow``: all new files are processed (in micro-batches
    of ``max_files_per_trigger`` files when given) and the query stops.
    """
    reader = spark.readStream.schema(JOB_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    # Another checkpoint numbers its micro-batches from 0 again.
    own = sha1(checkpoint_dir.encode()).hexdigest()[:12]

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_loads(spark, batch, inventory, samples, out_root, f"batch={own}-{batch_id:010d}")

    before = snapshots.latest(spark, out_root).number
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    if before and snapshots.latest(spark, out_root).number == before:
        if as_of is None:
            seen = job_table.processed_loads(spark, out_root)
            landed = samples.read() if isinstance(samples, StoredSamples) else samples
            as_of = seen.select("t").union(landed.select("landed_s")).agg(F.max("t").alias("t")).first()["t"]
        if as_of is not None:
            return enrich_late_telemetry(spark, inventory, samples, out_root, int(as_of))
    return job_table.published_records(spark, out_root)


def enrich_late_telemetry(
    spark: SparkSession, inventory: DataFrame, samples: DataFrame | StoredSamples, out_root: str, as_of: int
) -> DataFrame:
    """Enrich the published table again at ``as_of`` when no new load arrived.

    Treated as an empty load with clock ``as_of``: jobs still waiting for
    telemetry within the retry horizon pick up samples that landed late. What
    they get stays when a load arrives again.
    """
    state = snapshots.latest(spark, out_root)
    if not state.number:
        raise RuntimeError("nothing has been published yet")
    name = f"late={as_of:012d}"
    if state.name.startswith("late=") and state.name >= name:  # done before, or as of a later time
        return job_table.published_records(spark, out_root)
    top = job_table.processed_loads(spark, out_root, state).agg(F.max("batch_seq")).first()[0]
    empty_load = spark.createDataFrame([((top or 0) + 1, as_of)], job_table.LOADS)
    # Few jobs still wait, so most samples don't matter.
    near = samples if isinstance(samples, StoredSamples) else samples_during(samples)
    own_load = [F.lit(None).cast("long").alias(c) for c in job_table.ENRICHED_BY]

    def updates(rows: DataFrame) -> DataFrame:
        return updates_over_loads(rows, empty_load, inventory, near).drop(*job_table.ENRICHED_BY).select("*", *own_load)

    job_table.publish_changes(spark, out_root, None, lambda _: (None, updates), name=name)
    return job_table.published_records(spark, out_root)

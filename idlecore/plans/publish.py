"""Jobs that write their results as published table versions.

Every run writes a complete new version and publishes it afterwards, so any
change of the input shows in the result, and a failed run changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlecore.operators import digests, records, trace
from idlecore.plans.reports import current_jobs, job_records
from idlecore.schema import columns_to
from idlecore.sources import snapshots, telemetry, versions
from idlecore.sources.tables import read_table


def _publish(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    version = versions.next_run(spark, root)
    versions.write_version(df, root, version, partition_by)
    versions.publish(spark, root, version)
    return versions.read_version(spark, root, version).select(*df.columns)


def publish_current_records(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Write the merged record table (newest version per job and step) as a new version."""
    raw = job_records(spark, tables_dir)
    return _publish(spark, records.upsert_job_records(raw), f"{out_root.rstrip('/')}/records")


def quarantine_anomalies(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Write the rows breaking a sanity rule to the quarantine table."""
    raw = job_records(spark, tables_dir)
    return _publish(spark, records.job_record_anomalies(raw), f"{out_root.rstrip('/')}/quarantine", ["rule"])


def publish_gpu_inventory(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Write the GPU series of the latest successful inventory response as the inventory table."""
    responses = read_table(spark, tables_dir, "metric_responses")
    return _publish(spark, telemetry.latest_gpu_inventory(responses), f"{out_root.rstrip('/')}/gpu_inventory")


def land_gpu_samples(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Append the samples of newly landed range responses to the samples table.

    Every response contributes once however often the job runs, also one
    without samples: each run records the ids it has handled. Its samples,
    the responses that don't parse or report an error, and the ids go to new
    folders, which count only once the run is published.
    Returns the whole samples table.
    """
    root = out_root.rstrip("/")
    responses = read_table(spark, tables_dir, "metric_responses").where(F.col("query_kind") == "range")
    runs = versions.published_versions(spark, f"{root}/landings")
    ids = T.StructType([T.StructField("response_id", T.LongType())])
    new = responses.join(_landed(spark, f"{root}/handled_responses", runs, ids), "response_id", "left_anti")
    if new.limit(1).count():
        run = versions.next_run(spark, f"{root}/landings")
        telemetry.write_responses(new, f"{root}/responses/{run}")
        new.select("response_id").write.mode("overwrite").parquet(f"{root}/handled_responses/{run}")
        versions.publish(spark, f"{root}/landings", run)
        runs = [*runs, run]
    return telemetry.written_responses(spark, f"{root}/responses", "samples", runs)


def _landed(spark: SparkSession, path: str, runs: list[str], schema: T.StructType) -> DataFrame:
    """The rows that published runs have added to a table."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{run}" for run in runs))


def publish_digests(
    spark: SparkSession, tables_dir: str, out_root: str, kinds: tuple[str, ...] = ("user", "partition")
) -> dict[str, DataFrame]:
    """Write the user and queue digest tables for delivery, partitioned by month."""
    jobs = current_jobs(spark, tables_dir)
    directory = read_table(spark, tables_dir, "user_directory")
    owners = read_table(spark, tables_dir, "partition_owners")
    root = out_root.rstrip("/")
    out = {}
    if "user" in kinds:
        user = digests.monthly_user_digests(jobs, directory)
        out["user"] = _publish(spark, user, f"{root}/user_digests", ["month"])
    if "partition" in kinds:
        part = digests.monthly_partition_digests(jobs, owners, directory)
        out["partition"] = _publish(spark, part, f"{root}/partition_digests", ["month"])
    return out


def publish_digest_corrections(spark: SparkSession, tables_dir: str, out_root: str, delay_s: int = 0) -> DataFrame:
    """Write the user digests that late records have changed since they were sent, for delivery."""
    corrections = digests.digest_corrections(job_records(spark, tables_dir, columns_to("disk_write_b")), read_table(spark, tables_dir, "user_directory"), delay_s)
    return _publish(spark, corrections, f"{out_root.rstrip('/')}/digest_corrections", ["month"])


def publish_workload_trace(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Write the anonymous job trace as a table, and as text files in job order under ``trace_text``."""
    root = out_root.rstrip("/")
    work = f"{root}/work/{uuid.uuid4().hex[:16]}"
    try:
        jobs = trace.workload_trace(current_jobs(spark, tables_dir, "time_limit"), read_table(spark, tables_dir, "job_submissions"), work)
        table = _publish(spark, jobs, f"{root}/trace")
    finally:
        snapshots.drop_folder(spark, work)
    trace.trace_lines(table).write.text(f"{root}/trace_text/{uuid.uuid4().hex[:16]}")
    return table

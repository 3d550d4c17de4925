"""Capacity and usage jobs over a folder of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlecore.functions.timefmt import recent_days_bounds
from idlecore.operators import capacity, missing, recurring, summaries
from idlecore.plans.refresh import refreshed_table
from idlecore.plans.reports import current_jobs, job_records, report_allocations
from idlecore.plans.telemetry import latest_load_time
from idlecore.schema import columns_to
from idlecore.sources import telemetry
from idlecore.sources.tables import read_table


def account_usage_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly core and GPU hours per billing account."""
    return capacity.account_usage_statement(report_allocations(spark, tables_dir, "ngpus"))


def partition_load_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cores and GPUs in use per queue and hour, with the peaks."""
    return capacity.partition_load_hourly(report_allocations(spark, tables_dir, "ngpus"))


def queue_wait_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between submission and start per month and queue."""
    jobs = report_allocations(spark, tables_dir, "start_s")
    return capacity.queue_wait_by_partition(jobs, read_table(spark, tables_dir, "job_submissions"))


def gpu_reserved_idle_by_partition(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """GPU hours booked but idle per month and queue, with telemetry that landed late."""
    jobs = refreshed_table(
        job_records(spark, tables_dir, columns_to("node_list")).where(F.col("step_id").isNull()),
        read_table(spark, tables_dir, "gpu_inventory"),
        read_table(spark, tables_dir, "gpu_samples"),
        latest_load_time(spark, tables_dir),
    )
    return capacity.gpu_reserved_idle_by_partition(jobs, threshold)


def node_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed jobs per node against what its queues lead one to expect."""
    return capacity.node_failure_rates(report_allocations(spark, tables_dir))


def gpu_use_outside_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPU activity on hosts while no job was recorded there."""
    return capacity.gpu_use_outside_jobs(report_allocations(spark, tables_dir), read_table(spark, tables_dir, "gpu_samples"))


def user_efficiency_change(
    spark: SparkSession,
    tables_dir: str,
    as_of: int | None = None,
    f: float = 0.5,
    partitions: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
) -> DataFrame:
    """Each user's figures of the last 30 days next to those of the period before."""
    lo, hi = recent_days_bounds(latest_load_time(spark, tables_dir) if as_of is None else as_of)
    jobs = current_jobs(spark, tables_dir, partitions=partitions, accounts=accounts)
    figures = ["job_count", "lost_cpu_days", "cpu_eff_pct"]
    now = summaries.user_efficiency_summary(jobs, lo, hi, f).select("user_name", *figures)
    before = summaries.user_efficiency_summary(jobs, *recent_days_bounds(lo - 1), f).select("user_name", *(F.col(c).alias(f"prev_{c}") for c in figures))
    return now.join(before, "user_name", "full").fillna(0, ["job_count", "prev_job_count"])


def job_request_advice(spark: SparkSession, tables_dir: str, min_runs: int = 5) -> DataFrame:
    """Cores and run time that a user's recurring jobs needed, against what they reserved."""
    return recurring.job_request_advice(current_jobs(spark, tables_dir), min_runs)


def repeated_job_failures(spark: SparkSession, tables_dir: str, min_failures: int = 3) -> DataFrame:
    """Recurring jobs that were started again and again although they kept failing."""
    return recurring.repeated_job_failures(report_allocations(spark, tables_dir, "ncpus"), min_failures)


def jobs_to_reload(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Jobs whose record is missing or stuck at running, for the loader to export again."""
    as_of = latest_load_time(spark, tables_dir) if as_of is None else as_of
    return missing.jobs_to_reload(job_records(spark, tables_dir, columns_to("time_limit")), read_table(spark, tables_dir, "job_submissions"), as_of)


def telemetry_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPU hosts and time ranges that still have to be fetched so that every finished job can be measured."""
    responses = read_table(spark, tables_dir, "metric_responses")
    samples = telemetry.gpu_samples_from_responses(responses)
    return missing.telemetry_fetch_plan(report_allocations(spark, tables_dir), read_table(spark, tables_dir, "gpu_inventory"), responses, samples)

"""GPU telemetry jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlecore.operators import gpu
from idlecore.plans.reports import current_records, job_records
from idlecore.plans.reports import report_allocations as allocations
from idlecore.sources import telemetry
from idlecore.sources.tables import read_table


def latest_load_time(spark: SparkSession, tables_dir: str) -> int:
    """The default clock of the telemetry jobs: the largest ``loaded_s``."""
    row = job_records(spark, tables_dir, ["loaded_s"]).agg(F.max("loaded_s").alias("t")).first()
    return int(row["t"]) if row and row["t"] is not None else 0


def job_nodes(spark: SparkSession, tables_dir: str, suffix: str = gpu.DEFAULT_SUFFIX) -> DataFrame:
    """Each job's expanded host list, one row per node."""
    return gpu.job_nodes(allocations(spark, tables_dir), suffix)


def gpus_per_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPU count per host of the inventory."""
    return gpu.gpus_per_node(read_table(spark, tables_dir, "gpu_inventory"))


def job_gpu_capacity(spark: SparkSession, tables_dir: str, suffix: str = gpu.DEFAULT_SUFFIX) -> DataFrame:
    """GPUs installed on each job's nodes."""
    return gpu.job_gpu_capacity(allocations(spark, tables_dir), read_table(spark, tables_dir, "gpu_inventory"), suffix)


def job_gpu_samples(
    spark: SparkSession, tables_dir: str, as_of: int | None = None, suffix: str = gpu.DEFAULT_SUFFIX
) -> DataFrame:
    """Samples taken on a job's GPU nodes while it ran."""
    return gpu.job_gpu_samples(
        allocations(spark, tables_dir),
        read_table(spark, tables_dir, "gpu_inventory"),
        read_table(spark, tables_dir, "gpu_samples"),
        as_of,
        suffix,
    )


def gpu_backlog(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Jobs that still need GPU telemetry at ``as_of`` (default: the latest load)."""
    as_of = latest_load_time(spark, tables_dir) if as_of is None else as_of
    return gpu.gpu_backlog(allocations(spark, tables_dir), as_of).select(
        "job_id", "start_s", "end_s", "elapsed_s", "node_list"
    )


def enrich_gpu_usage(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """GPU update rows for the telemetry backlog."""
    as_of = latest_load_time(spark, tables_dir) if as_of is None else as_of
    backlog = gpu.gpu_backlog(allocations(spark, tables_dir), as_of)
    return gpu.enrich_gpu_usage(
        backlog,
        read_table(spark, tables_dir, "gpu_inventory"),
        read_table(spark, tables_dir, "gpu_samples"),
        as_of,
    )


def apply_gpu_updates(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """The current records with the backlog's GPU updates applied."""
    updated = gpu.apply_gpu_updates(current_records(spark, tables_dir), enrich_gpu_usage(spark, tables_dir, as_of))
    return updated.select("job_id", "step_id", "ngpus", "req_gpus", "gpu_util")


def jobs_missing_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished GPU jobs without any sample on their nodes during their run."""
    return gpu.jobs_missing_telemetry(
        allocations(spark, tables_dir),
        read_table(spark, tables_dir, "gpu_inventory"),
        read_table(spark, tables_dir, "gpu_samples"),
    )


def gpu_util_by_user_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPU hours and utilization per user and GPU model."""
    return gpu.gpu_util_by_user_model(allocations(spark, tables_dir), read_table(spark, tables_dir, "gpu_inventory"))


def node_busy_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated hours per node and UTC day."""
    return gpu.node_busy_hours(allocations(spark, tables_dir))


def node_gpu_utilization_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily GPU utilization per host."""
    return gpu.node_gpu_utilization_daily(read_table(spark, tables_dir, "gpu_samples"))


def gpu_series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry quality per GPU series."""
    return gpu.gpu_series_coverage(
        read_table(spark, tables_dir, "gpu_samples"), read_table(spark, tables_dir, "gpu_inventory")
    )


def refresh_gpu_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPU series of the latest successful inventory response."""
    return telemetry.latest_gpu_inventory(read_table(spark, tables_dir, "metric_responses"))


def gpu_inventory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPU count per host in every inventory response."""
    return telemetry.gpu_inventory_history(read_table(spark, tables_dir, "metric_responses"))


def load_gpu_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples flattened from the landed range responses."""
    return telemetry.gpu_samples_from_responses(read_table(spark, tables_dir, "metric_responses"))

"""Monthly digest jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idlecore.operators import digests
from idlecore.plans.reports import current_jobs, report_allocations
from idlecore.sources.tables import read_table


def monthly_user_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished jobs per month, user and state category."""
    return digests.monthly_user_states(report_allocations(spark, tables_dir, "start_s"))


def monthly_partition_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished jobs per month, queue and state category."""
    return digests.monthly_partition_states(report_allocations(spark, tables_dir, "start_s"))


def monthly_user_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest figures per month and user."""
    return digests.monthly_user_efficiency(current_jobs(spark, tables_dir))


def monthly_partition_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest figures per month and queue."""
    return digests.monthly_partition_efficiency(current_jobs(spark, tables_dir))


def monthly_user_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user digest table."""
    return digests.monthly_user_digests(current_jobs(spark, tables_dir), read_table(spark, tables_dir, "user_directory"))


def monthly_partition_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue digest table."""
    return digests.monthly_partition_digests(
        current_jobs(spark, tables_dir),
        read_table(spark, tables_dir, "partition_owners"),
        read_table(spark, tables_dir, "user_directory"),
    )


def digest_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery list of every digest."""
    return digests.digest_recipients(monthly_user_digests(spark, tables_dir), monthly_partition_digests(spark, tables_dir))


def user_grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly grades and bad streaks per user."""
    return digests.user_grade_history(monthly_user_efficiency(spark, tables_dir))

"""Report jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables (one
``<table>.parquet`` each), plus the report's parameters, and returns the
report as a lazy DataFrame. The current job table is derived the same way
for every report: merge the loads (newest version per job or step), then
roll the steps up into their job. Reports that take ``only`` can be narrowed
to ``partitions``, ``accounts``, a ``user`` or a ``job_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from idlecore.operators import access, day_sums, listing, records, states, summaries
from idlecore.operators.filters import filter_jobs
from idlecore.schema import columns_to
from idlecore.sources.tables import read_job_records as _read_job_records
from idlecore.sources.tables import read_table, table_path


def job_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    records_df = read_table(spark, tables_dir, "job_records")
    return records_df if columns is None else records_df.select(*columns)


def current_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return records.upsert_job_records(job_records(spark, tables_dir, columns))


def current_jobs(spark: SparkSession, tables_dir: str, last: str = "disk_write_b", **only: Sequence[str] | str | None) -> DataFrame:
    """One row per job with its efficiency figures (see ``records.job_table``).

    Reads the columns up to ``last`` (see ``schema.columns_to``).
    """
    return filter_jobs(records.job_table(current_records(spark, tables_dir, columns_to(last))), **only)


def published_jobs(spark: SparkSession, out_root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The per-job table of the latest refresh, read for a report window.

    Partitions are pruned by ``end_month`` (UTC): ``end_s <= hi`` bounds it
    above, and ``start_s >= lo`` bounds it below for every job that does not
    end before it starts; those few jobs are read from the earlier months
    with pushed filters on ``start_s``. Jobs without an end stay only when
    there is no upper bound. The result holds every job the window
    can contain, so a report over it equals the report over the merged loads.
    """
    from idlecore.plans.job_table import published_job_rows

    return jobs_for_window(published_job_rows(spark, out_root), lo, hi)


def jobs_for_window(jobs: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The rows of a per-job table partitioned by ``end_month`` that a window can contain (see ``published_jobs``)."""
    from pyspark.sql import functions as F

    def month(t: int) -> str:
        import datetime as dt

        return dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m")

    if lo is None and hi is None:
        return jobs
    upper = F.col("end_month") <= F.lit(month(hi)) if hi is not None else F.lit(True)
    if lo is None:
        return jobs.where(upper)
    in_range = jobs.where(upper & ((F.col("end_month") >= F.lit(month(lo))) | F.col("end_month").isNull()))
    reversed_early = jobs.where(
        (F.col("end_month") < F.lit(month(lo))) & (F.col("start_s") >= F.lit(lo)) & (F.col("end_s") < F.col("start_s"))
    )
    return in_range.unionByName(reversed_early)


def recent_user_efficiency(
    spark: SparkSession, out_root: str, as_of: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """The per-user report over the published job table: the last 30 days up to the day of ``as_of``.

    By default that is the day of the latest load, so the report follows each refresh.
    """
    from pyspark.sql import functions as F

    from idlecore.functions.timefmt import recent_days_bounds
    from idlecore.plans.job_table import processed_loads
    from idlecore.plans.windows import window_sums

    if as_of is None:
        as_of = int(processed_loads(spark, out_root).agg(F.max("t")).first()[0] or 0)
    return day_sums.user_efficiency_summary(window_sums(spark, out_root, *recent_days_bounds(as_of), **only), f)


def report_allocations(spark: SparkSession, tables_dir: str, last: str = "node_list", **only: Sequence[str] | str | None) -> DataFrame:
    """The jobs' own rows with the columns up to ``last`` (see ``schema.columns_to``)."""
    return filter_jobs(records.allocations(current_records(spark, tables_dir, columns_to(last))), **only)


def read_job_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scan of the accounting export."""
    return _read_job_records(spark, table_path(tables_dir, "job_records"), "parquet")


def upsert_job_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record table: the newest version of each job and step."""
    return current_records(spark, tables_dir)


def allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job: the job's own current record."""
    return records.allocations(current_records(spark, tables_dir))


def job_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: reserved and used CPU seconds, efficiencies and disk totals."""
    return records.job_efficiency(current_jobs(spark, tables_dir))


def job_record_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the export that break a sanity rule."""
    return records.job_record_anomalies(job_records(spark, tables_dir))


def job_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load history per job or step."""
    return records.job_versions(job_records(spark, tables_dir))


def pending_time_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated queue waits per queue and month, from the load history."""
    return records.pending_time_by_partition(job_records(spark, tables_dir, columns_to("start_s")))


def partition_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue names seen in the records."""
    return records.partition_catalog(job_records(spark, tables_dir))


def normalize_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time limits of every record in seconds."""
    return records.with_time_limit_seconds(job_records(spark, tables_dir))


def job_usage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-job usage sheet in hours."""
    return listing.job_usage_hours(report_allocations(spark, tables_dir, "gpu_util"))


def user_efficiency_summary(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """Per user: accounts, jobs, CPU and GPU days reserved and lost, efficiencies, disk rates."""
    return summaries.user_efficiency_summary(current_jobs(spark, tables_dir, **only), lo, hi, f)


def account_efficiency_summary(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """The flagship figures per billing account."""
    return summaries.account_efficiency_summary(current_jobs(spark, tables_dir, **only), lo, hi, f)


def partition_efficiency_summary(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """The flagship figures per queue."""
    return summaries.partition_efficiency_summary(current_jobs(spark, tables_dir, **only), lo, hi, f)


def user_efficiency_by_month(
    spark: SparkSession, tables_dir: str, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """The flagship figures per local month and user."""
    return summaries.user_efficiency_by_month(current_jobs(spark, tables_dir, **only), f)


def user_summary_long(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """The per-user summary as metric and value rows."""
    return summaries.user_summary_long(user_efficiency_summary(spark, tables_dir, lo, hi, f, **only))


def top_users_by_lost_cpu(
    spark: SparkSession,
    tables_dir: str,
    lo: int | None = None,
    hi: int | None = None,
    f: float = 0.5,
    n: int = 20,
    **only: Sequence[str] | str | None,
) -> DataFrame:
    """Users ranked by lost CPU days."""
    return summaries.top_users_by_lost_cpu(current_jobs(spark, tables_dir, **only), lo, hi, f, n)


def user_account_usage(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """CPU days reserved, used and lost per user and account."""
    return summaries.user_account_usage(current_jobs(spark, tables_dir, **only), lo, hi, f)


def tenant_efficiency_summary(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """The per-user summary inside each tenant role's scope."""
    scopes = read_table(spark, tables_dir, "role_scopes")
    return summaries.tenant_efficiency_summary(current_jobs(spark, tables_dir, **only), scopes, lo, hi, f)


def job_count_by_state(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, **only: Sequence[str] | str | None
) -> DataFrame:
    """Finished reportable jobs per state category."""
    return states.job_count_by_state(report_allocations(spark, tables_dir, "start_s", **only), lo, hi)


def lost_cpu_by_state(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """Lost CPU days per state category, rescaled to the net loss."""
    return states.lost_cpu_by_state(report_allocations(spark, tables_dir, "total_cpu_s", **only), lo, hi, f)


def lost_cpu_by_category(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """Lost CPU days per job category."""
    return states.lost_cpu_by_category(report_allocations(spark, tables_dir, "total_cpu_s", **only), lo, hi, f)


def runtime_histogram(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, min_minutes: float = 0.0, **only: Sequence[str] | str | None
) -> DataFrame:
    """Jobs per runtime bucket."""
    return states.runtime_histogram(report_allocations(spark, tables_dir, "start_s", **only), lo, hi, min_minutes)


def lost_cpu_by_runtime(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """Lost CPU days per runtime bucket."""
    return states.lost_cpu_by_runtime(report_allocations(spark, tables_dir, "total_cpu_s", **only), lo, hi, f)


def cluster_efficiency(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """One-row cluster total."""
    return states.cluster_efficiency(report_allocations(spark, tables_dir, "total_cpu_s", **only), lo, hi, f)


def cluster_efficiency_daily(
    spark: SparkSession, tables_dir: str, f: float = 0.5, **only: Sequence[str] | str | None
) -> DataFrame:
    """Cluster totals per local day of job end."""
    return states.cluster_efficiency_daily(report_allocations(spark, tables_dir, "total_cpu_s", **only), f)


def runtime_quantiles_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate runtime percentiles per queue."""
    return states.runtime_quantiles_by_partition(report_allocations(spark, tables_dir, "start_s"))


def distinct_users_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and accounts per local month and queue."""
    return states.distinct_users_by_month(report_allocations(spark, tables_dir, "start_s"))


def latest_jobs(
    spark: SparkSession,
    tables_dir: str,
    lo: int | None = None,
    hi: int | None = None,
    n: int = listing.DEFAULT_LISTING_ROWS,
    partitions: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    user: str | None = None,
    job_id: str | None = None,
) -> DataFrame:
    """The most recently ended jobs."""
    return listing.latest_jobs(report_allocations(spark, tables_dir), lo, hi, n, partitions, accounts, user, job_id)


def efficiency_points(
    spark: SparkSession,
    tables_dir: str,
    lo: int | None = None,
    hi: int | None = None,
    f: float = 0.5,
    admin: bool = False,
    **only: Sequence[str] | str | None,
) -> DataFrame:
    """Per-job efficiency points for the scatter view."""
    return listing.efficiency_points(report_allocations(spark, tables_dir, "gpu_util", **only), lo, hi, f, admin)


def top_jobs_by_lost_cpu(
    spark: SparkSession,
    tables_dir: str,
    lo: int | None = None,
    hi: int | None = None,
    f: float = 0.5,
    n: int = 100,
    **only: Sequence[str] | str | None,
) -> DataFrame:
    """The jobs wasting the most reserved CPU time."""
    return listing.top_jobs_by_lost_cpu(current_jobs(spark, tables_dir, **only), lo, hi, f, n)


def time_limit_fit_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of their requested time limit jobs use, per queue."""
    return listing.time_limit_fit_by_partition(report_allocations(spark, tables_dir, "time_limit"))


def resolve_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known user's access role."""
    return access.resolve_roles(
        read_table(spark, tables_dir, "role_members"),
        job_records(spark, tables_dir, ["user_name"]),
        read_table(spark, tables_dir, "user_directory"),
    )


def visible_jobs(
    spark: SparkSession,
    tables_dir: str,
    viewer: str | None = None,
    view: str | None = None,
    search_user: str | None = None,
) -> DataFrame:
    """The jobs a viewer may see in a view.

    Without a viewer, the first user (by name) holding the role with the best
    priority is used, which shows an unrestricted view. The viewer's role is
    looked up in the member table alone.
    """
    members = read_table(spark, tables_dir, "role_members")
    viewer = viewer or access.default_viewer(members)
    columns = ["job_id", "user_name", "account", "partition_name", "state", "start_s", "end_s"]
    jobs = report_allocations(spark, tables_dir, "start_s")
    if viewer is None:
        return jobs.limit(0).select(*columns)
    scopes = read_table(spark, tables_dir, "role_scopes")
    return access.visible_jobs(jobs, members, scopes, viewer, view, search_user).select(*columns)


def role_visibility_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs and users each role holder's default view exposes."""
    return access.role_visibility_counts(
        report_allocations(spark, tables_dir, "start_s"),
        read_table(spark, tables_dir, "role_members"),
        read_table(spark, tables_dir, "role_scopes"),
    )

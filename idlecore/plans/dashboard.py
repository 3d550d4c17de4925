"""The page a viewer loads: every report over the jobs the viewer may see.

The scoped jobs of the window are found once (role lookup, scope as literal filters)
and written to the session's shared folder. Each report reads the columns it needs
from there, so the reports of one page share a single merge of the records. The
result is one long table ``(report, row_key, metric, number, text)`` holding
every report's rows; the ``reports`` function returns them as separate
DataFrames instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlecore.operators import access, listing, states, summaries
from idlecore.operators.filters import jobs_in_window
from idlecore.plans.reports import current_jobs
from idlecore.session import shared_dir
from idlecore.sources.tables import read_table

# Natural key of each report's rows.
ROW_KEYS: dict[str, str] = {
    "user_efficiency_summary": "user_name",
    "job_count_by_state": "category",
    "lost_cpu_by_state": "category",
    "lost_cpu_by_category": "job_category",
    "runtime_histogram": "bucket",
    "lost_cpu_by_runtime": "bucket",
    "latest_jobs": "job_id",
    "top_users_by_lost_cpu": "user_name",
    "efficiency_points": "job_id",
}


def reports(
    scoped: DataFrame,
    lo: int | None = None,
    hi: int | None = None,
    f: float = 0.5,
    view: str = access.ADMIN_ROLE,
    job_id: str | None = None,
    n_jobs: int = listing.DEFAULT_LISTING_ROWS,
    min_minutes: float = 0.0,
    n_users: int = 20,
) -> dict[str, DataFrame]:
    """The reports of the page over already scoped jobs; a user's own view has no runtime reports or user ranking."""
    page = {
        "latest_jobs": listing.latest_jobs(scoped, lo, hi, n_jobs, job_id=job_id),
        "user_efficiency_summary": summaries.user_efficiency_summary(scoped, lo, hi, f),
        "job_count_by_state": states.job_count_by_state(scoped, lo, hi),
        "lost_cpu_by_state": states.lost_cpu_by_state(scoped, lo, hi, f),
        "lost_cpu_by_category": states.lost_cpu_by_category(scoped, lo, hi, f),
        "efficiency_points": listing.efficiency_points(scoped, lo, hi, f, admin=view == access.ADMIN_ROLE),
    }
    if view != access.USER_ROLE:
        page |= {
            "runtime_histogram": states.runtime_histogram(scoped, lo, hi, min_minutes),
            "lost_cpu_by_runtime": states.lost_cpu_by_runtime(scoped, lo, hi, f),
            "top_users_by_lost_cpu": summaries.top_users_by_lost_cpu(scoped, lo, hi, f, n_users),
        }
    return page


def long_form(name: str, report: DataFrame) -> DataFrame:
    """One row per report row and column outside its key: numbers in ``number``, the rest in ``text``."""
    key = ROW_KEYS[name]

    def cell(field: T.StructField) -> Column:
        is_number = isinstance(field.dataType, T.NumericType)
        number = F.col(field.name).cast("double") if is_number else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if is_number else F.col(field.name).cast("string")
        return F.struct(F.lit(field.name).alias("metric"), number.alias("number"), text.alias("text"))

    cells = F.array(*[cell(field) for field in report.schema if field.name != key])
    return report.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("row_key"), F.inline(cells))


def viewer_dashboard(
    spark: SparkSession,
    tables_dir: str,
    viewer: str | None = None,
    view: str | None = None,
    search_user: str | None = None,
    lo: int | None = None,
    hi: int | None = None,
    f: float = 0.5,
    partitions: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    **settings: str | float | None,
) -> DataFrame:
    """All reports of one viewer's page as one long table (default viewer as in ``visible_jobs``).

    ``settings`` are those of ``reports``: ``job_id``, ``n_jobs``, ``min_minutes`` and ``n_users``.
    """
    members = read_table(spark, tables_dir, "role_members")
    viewer = viewer or access.default_viewer(members)
    view = view or (access.viewer_role(members, viewer) if viewer else None) or access.USER_ROLE
    jobs = current_jobs(spark, tables_dir, "node_list", partitions=partitions, accounts=accounts)
    scopes = read_table(spark, tables_dir, "role_scopes")
    scoped = access.visible_jobs(jobs, members, scopes, viewer, view, search_user) if viewer else jobs.limit(0)
    folder = f"{shared_dir(spark)}/viewer-{uuid.uuid4().hex[:12]}"
    jobs_in_window(scoped, lo, hi).write.parquet(folder)
    pages = reports(spark.read.schema(scoped.schema).parquet(folder), lo, hi, f, view, **settings)
    return reduce(DataFrame.unionByName, [long_form(name, report) for name, report in pages.items()])

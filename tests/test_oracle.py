"""Reports against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, sql_rows
from idlecore.operators import reference_sql as sql
from idlecore.plans import digests, reports, telemetry

CASES = [
    ("allocations", sql.ALLOCATIONS_SQL, reports.allocations),
    ("job_efficiency", sql.JOB_EFFICIENCY_SQL, reports.job_efficiency),
    ("user_efficiency_summary", sql.USER_EFFICIENCY_SUMMARY_SQL, reports.user_efficiency_summary),
    ("account_efficiency_summary", sql.ACCOUNT_EFFICIENCY_SUMMARY_SQL, reports.account_efficiency_summary),
    ("partition_efficiency_summary", sql.PARTITION_EFFICIENCY_SUMMARY_SQL, reports.partition_efficiency_summary),
    ("user_account_usage", sql.USER_ACCOUNT_USAGE_SQL, reports.user_account_usage),
    ("job_count_by_state", sql.JOB_COUNT_BY_STATE_SQL, reports.job_count_by_state),
    ("lost_cpu_by_category", sql.LOST_CPU_BY_CATEGORY_SQL, reports.lost_cpu_by_category),
    ("cluster_efficiency", sql.CLUSTER_EFFICIENCY_SQL, reports.cluster_efficiency),
    ("partition_catalog", sql.PARTITION_CATALOG_SQL, reports.partition_catalog),
    ("gpus_per_node", sql.GPUS_PER_NODE_SQL, telemetry.gpus_per_node),
    ("resolve_roles", sql.RESOLVE_ROLES_SQL, reports.resolve_roles),
    ("lost_cpu_by_state", sql.LOST_CPU_BY_STATE_SQL, reports.lost_cpu_by_state),
    ("top_users_by_lost_cpu", sql.TOP_USERS_BY_LOST_CPU_SQL, reports.top_users_by_lost_cpu),
    ("efficiency_points", sql.EFFICIENCY_POINTS_SQL, reports.efficiency_points),
    ("job_usage_hours", sql.JOB_USAGE_HOURS_SQL, reports.job_usage_hours),
    ("latest_jobs", sql.LATEST_JOBS_SQL, reports.latest_jobs),
    ("cluster_efficiency_daily", sql.CLUSTER_EFFICIENCY_DAILY_SQL, reports.cluster_efficiency_daily),
    ("distinct_users_by_month", sql.DISTINCT_USERS_BY_MONTH_SQL, reports.distinct_users_by_month),
    ("job_record_anomalies", sql.JOB_RECORD_ANOMALIES_SQL, reports.job_record_anomalies),
    ("gpu_backlog", sql.GPU_BACKLOG_SQL, telemetry.gpu_backlog),
    ("node_gpu_utilization_daily", sql.NODE_GPU_UTILIZATION_DAILY_SQL, telemetry.node_gpu_utilization_daily),
    ("tenant_efficiency_summary", sql.TENANT_EFFICIENCY_SUMMARY_SQL, reports.tenant_efficiency_summary),
    ("role_visibility_counts", sql.ROLE_VISIBILITY_COUNTS_SQL, reports.role_visibility_counts),
    ("user_efficiency_by_month", sql.USER_EFFICIENCY_BY_MONTH_SQL, reports.user_efficiency_by_month),
    ("monthly_user_states", sql.MONTHLY_USER_STATES_SQL, digests.monthly_user_states),
    ("monthly_partition_states", sql.MONTHLY_PARTITION_STATES_SQL, digests.monthly_partition_states),
    ("monthly_user_efficiency", sql.MONTHLY_USER_EFFICIENCY_SQL, digests.monthly_user_efficiency),
    ("monthly_partition_efficiency", sql.MONTHLY_PARTITION_EFFICIENCY_SQL, digests.monthly_partition_efficiency),
    ("monthly_user_digests", sql.MONTHLY_USER_DIGESTS_SQL, digests.monthly_user_digests),
    ("monthly_partition_digests", sql.MONTHLY_PARTITION_DIGESTS_SQL, digests.monthly_partition_digests),
    ("digest_recipients", sql.DIGEST_RECIPIENTS_SQL, digests.digest_recipients),
    ("user_summary_long", sql.USER_SUMMARY_LONG_SQL, reports.user_summary_long),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, query, fn, folder):
    from conftest import data_dir

    tables = f"{data_dir()}/{folder}"
    df = fn(spark, tables)
    assert rows_of(df) == sql_rows(duck(tables), query, df.columns)

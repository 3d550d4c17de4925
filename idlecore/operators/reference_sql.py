"""Reference SQL for the reports, as an independent statement of their results.

Each constant is a complete DuckDB query over the stored tables registered as
views under their table names. The tests run them next to the Spark
operators and compare. They use the default parameters: no window and a
hyperthreading factor of 0.5. Rounding half away from zero is written as
``round(x * 10^d) / 10^d`` and half to even as ``round_even``.
"""

def _isnan(col: str) -> str:
    """NaN test that survives DuckDB's use of Parquet statistics, which omit NaN
    and let ``isnan`` fold to false over a Parquet scan."""
    return f"(lower(CAST({col} AS VARCHAR)) LIKE '%nan%')"


# Current job table: newest version per (job_id, step_id), steps rolled up.
# Full ties on the version columns are broken by the remaining columns, largest first.
CURRENT_JOBS_CTE = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY job_id, step_id
      ORDER BY batch_seq DESC, loaded_s DESC, end_s DESC NULLS LAST, elapsed_s DESC,
               job_name DESC NULLS LAST, user_name DESC NULLS LAST, account DESC NULLS LAST,
               partition_name DESC NULLS LAST, state DESC NULLS LAST, start_s DESC NULLS LAST,
               ncpus DESC NULLS LAST, cpu_time_s DESC NULLS LAST, total_cpu_s DESC NULLS LAST,
               cpu_eff DESC NULLS LAST, ngpus DESC NULLS LAST,
               req_gpus DESC NULLS LAST, gpu_util DESC NULLS LAST, disk_read_b DESC NULLS LAST,
               disk_write_b DESC NULLS LAST, node_list DESC NULLS LAST, time_limit DESC NULLS LAST,
               comment DESC NULLS LAST, submit_line DESC NULLS LAST) AS rn
    FROM job_records) WHERE rn = 1
),
steps AS (
  SELECT job_id, sum(total_cpu_s) AS s_cpu, sum(disk_read_b) AS s_read, sum(disk_write_b) AS s_write
  FROM cur WHERE step_id IS NOT NULL GROUP BY job_id
),
jobs AS (
  SELECT j.* EXCLUDE (step_id),
         CAST(j.elapsed_s * j.ncpus AS DOUBLE) AS cpu_s_reserved,
         coalesce(j.total_cpu_s, s.s_cpu) AS cpu_s_used,
         coalesce(j.total_cpu_s, s.s_cpu) / NULLIF(CAST(j.elapsed_s * j.ncpus AS DOUBLE), 0) AS eff_cpu_eff,
         j.gpu_util AS gpu_eff,
         coalesce(j.disk_read_b, s.s_read) AS eff_read_b,
         coalesce(j.disk_write_b, s.s_write) AS eff_write_b
  FROM cur j LEFT JOIN steps s ON j.job_id = s.job_id
  WHERE j.step_id IS NULL
)
"""

ALLOCATIONS_SQL = CURRENT_JOBS_CTE + """
SELECT * EXCLUDE (cpu_s_reserved, cpu_s_used, eff_cpu_eff, gpu_eff, eff_read_b, eff_write_b) FROM jobs
"""

JOB_EFFICIENCY_SQL = CURRENT_JOBS_CTE + """
SELECT job_id, user_name, account, start_s, end_s, elapsed_s, ncpus, cpu_s_reserved, cpu_s_used,
       eff_cpu_eff AS cpu_eff, ngpus, gpu_eff, eff_read_b AS disk_read_b, eff_write_b AS disk_write_b
FROM jobs
"""

# Jobs entering the summaries (no window): reportable queue and name.
_SUMMARY_ROWS = """
, rows AS (
  SELECT *, CAST(elapsed_s * ngpus AS DOUBLE) AS w,
         CASE WHEN gpu_eff BETWEEN 0 AND 1 THEN gpu_eff ELSE 0.0 END AS g
  FROM jobs
  WHERE partition_name <> 'jhub' AND job_name <> 'interactive'
)
"""

_FLAGSHIP_FIGURES = """
  count(job_id) AS job_count,
  round(0.5 * sum(cpu_time_s) / 86400 * 10) / 10 AS cpu_days,
  round(greatest(0, coalesce(sum(CASE WHEN cpu_s_reserved IS NOT NULL AND cpu_s_used IS NOT NULL
        THEN 0.5 * cpu_s_reserved - cpu_s_used END), 0)) / 86400 * 10) / 10 AS lost_cpu_days,
  CASE WHEN sum(cpu_s_reserved) <> 0 AND sum(cpu_s_used) IS NOT NULL
       THEN round(least(100, 100 * sum(cpu_s_used) / (0.5 * sum(cpu_s_reserved))) * 10) / 10 END AS cpu_eff_pct,
  CASE WHEN round(sum(w) / 86400 * 10) / 10 <> 0 THEN round(sum(w) / 86400 * 10) / 10 END AS gpu_days,
  CASE WHEN sum(ngpus) > 0 AND sum(w) > 0 THEN round(sum(w * (1 - g)) / 86400 * 10) / 10 END AS lost_gpu_days,
  CASE WHEN sum(ngpus) > 0 AND sum(w) > 0 THEN round(100 * sum(w * g) / sum(w)) END AS gpu_eff_pct
"""

_DISK_RATES = """
  , CASE WHEN sum(elapsed_s) <> 0 THEN round(sum(eff_read_b / 1048576) / sum(elapsed_s) * 100) / 100 END AS read_mibps
  , CASE WHEN sum(elapsed_s) <> 0 THEN round(sum(eff_write_b / 1048576) / sum(elapsed_s) * 100) / 100 END AS write_mibps
"""

USER_EFFICIENCY_SUMMARY_SQL = CURRENT_JOBS_CTE + _SUMMARY_ROWS + """
SELECT user_name, string_agg(DISTINCT account, ',' ORDER BY account) AS accounts,
""" + _FLAGSHIP_FIGURES + _DISK_RATES + """
FROM rows WHERE user_name IS NOT NULL GROUP BY user_name
"""

ACCOUNT_EFFICIENCY_SUMMARY_SQL = CURRENT_JOBS_CTE + _SUMMARY_ROWS + """
SELECT account, count(DISTINCT user_name) AS user_count,
""" + _FLAGSHIP_FIGURES + _DISK_RATES + """
FROM rows WHERE account IS NOT NULL GROUP BY account
"""

PARTITION_EFFICIENCY_SUMMARY_SQL = CURRENT_JOBS_CTE + _SUMMARY_ROWS + """
SELECT partition_name, count(DISTINCT user_name) AS user_count,
""" + _FLAGSHIP_FIGURES + """
FROM rows GROUP BY partition_name
"""

USER_ACCOUNT_USAGE_SQL = CURRENT_JOBS_CTE + _SUMMARY_ROWS + """
SELECT user_name, account, count(job_id) AS job_count,
       0.5 * sum(cpu_time_s) / 86400 AS cpu_days,
       sum(cpu_s_used) / 86400 AS used_cpu_days,
       greatest(0, sum(CASE WHEN cpu_s_reserved IS NOT NULL AND cpu_s_used IS NOT NULL
                THEN 0.5 * cpu_s_reserved - cpu_s_used END)) / 86400 AS lost_cpu_days
FROM rows WHERE user_name IS NOT NULL AND account IS NOT NULL GROUP BY user_name, account
"""

_FINISHED_ROWS = """
, fin AS (
  SELECT *, CASE WHEN lower(state) LIKE 'cancelled%' THEN 'CANCELLED' ELSE state END AS category
  FROM jobs
  WHERE partition_name <> 'jhub' AND job_name <> 'interactive'
    AND state IS NOT NULL AND state NOT IN ('PENDING', 'RUNNING')
)
"""

JOB_COUNT_BY_STATE_SQL = CURRENT_JOBS_CTE + _FINISHED_ROWS + """
SELECT category, count(job_id) AS job_count FROM fin GROUP BY category
"""

LOST_CPU_BY_CATEGORY_SQL = CURRENT_JOBS_CTE + _SUMMARY_ROWS + """
SELECT CASE job_name WHEN 'spawner-jupyterhub' THEN 'Jupyterhub' WHEN 'interactive' THEN 'Interactive'
            ELSE 'Batch' END AS job_category,
       CAST(round_even(greatest(0, coalesce(sum((0.5 * cpu_time_s - total_cpu_s) / 86400), 0)), 0) AS BIGINT)
         AS lost_cpu_days
FROM rows GROUP BY 1
"""

CLUSTER_EFFICIENCY_SQL = CURRENT_JOBS_CTE + _FINISHED_ROWS + """
, t AS (
  SELECT coalesce(sum(0.5 * cpu_time_s), 0) / 86400 AS booked,
         greatest(0, coalesce(sum(0.5 * cpu_time_s - total_cpu_s), 0) / 86400) AS lost
  FROM fin WHERE start_s IS NOT NULL AND end_s IS NOT NULL AND cpu_time_s IS NOT NULL AND total_cpu_s IS NOT NULL
)
SELECT CAST(round_even(booked, 0) AS BIGINT) AS cpu_days_booked,
       CAST(round_even(lost, 0) AS BIGINT) AS cpu_days_lost,
       CASE WHEN booked = 0 THEN 0.0 ELSE round_even(100 * (booked - lost) / booked * 100, 0) / 100 END
         AS efficiency_pct
FROM t
"""

PARTITION_CATALOG_SQL = """
SELECT DISTINCT trim(partition_name) AS partition_name FROM job_records
WHERE partition_name IS NOT NULL AND trim(partition_name) <> ''
"""

GPUS_PER_NODE_SQL = """
SELECT instance, count(DISTINCT gpu) AS gpu_count FROM gpu_inventory GROUP BY instance
"""

RESOLVE_ROLES_SQL = """
WITH users AS (
  SELECT user_name FROM role_members UNION SELECT user_name FROM job_records
  UNION SELECT user_name FROM user_directory
),
best AS (
  SELECT user_name, arg_min(role, (priority, role)) AS role, min(priority) AS priority
  FROM role_members GROUP BY user_name
)
SELECT u.user_name, b.role, b.priority FROM users u LEFT JOIN best b ON u.user_name = b.user_name
WHERE u.user_name IS NOT NULL
"""


def _local_month_index(col: str) -> str:
    """SQL for the Europe/Berlin month number (year * 12 + month - 1) of an epoch column."""
    local = f"timezone('Europe/Berlin', to_timestamp({col}))"
    return f"(year({local}) * 12 + month({local}) - 1)"


def _month_text(index: str) -> str:
    return f"printf('%04d-%02d', {index} // 12, {index} % 12 + 1)"


def _local_text(col: str) -> str:
    return f"strftime(timezone('Europe/Berlin', to_timestamp({col})), '%Y-%m-%d %H:%M:%S')"


# Reportable jobs, once per local month whose bounds contain them.
_MONTH_ROWS = f"""
, mrows AS (
  SELECT * EXCLUDE (ms, me), unnest(generate_series(me, ms)) AS mi FROM (
    SELECT *, {_local_month_index('start_s')} AS ms, {_local_month_index('end_s')} AS me,
           CAST(elapsed_s * ngpus AS DOUBLE) AS w,
           CASE WHEN gpu_eff BETWEEN 0 AND 1 THEN gpu_eff ELSE 0.0 END AS g,
           CASE WHEN {_isnan('gpu_eff')} THEN NULL ELSE gpu_eff END AS e
    FROM jobs
    WHERE partition_name <> 'jhub' AND job_name <> 'interactive' AND start_s IS NOT NULL AND end_s IS NOT NULL
  ) WHERE me <= ms
)
"""

_DIGEST_FIGURES = """
  count(job_id) AS job_count,
  round(0.5 * sum(cpu_time_s) / 86400 * 10) / 10 AS cpu_days,
  CASE WHEN sum(CASE WHEN cpu_s_reserved IS NOT NULL AND cpu_s_used IS NOT NULL
                     THEN 0.5 * cpu_s_reserved - cpu_s_used END) IS NOT NULL
       THEN round(greatest(0, sum(CASE WHEN cpu_s_reserved IS NOT NULL AND cpu_s_used IS NOT NULL
                     THEN 0.5 * cpu_s_reserved - cpu_s_used END)) / 86400 * 10) / 10 END AS lost_cpu_days,
  CASE WHEN 200 * sum(CAST(elapsed_s * ncpus AS DOUBLE) * eff_cpu_eff) / NULLIF(sum(CAST(elapsed_s * ncpus AS DOUBLE)), 0) IS NOT NULL
       THEN round(least(100, 200 * sum(CAST(elapsed_s * ncpus AS DOUBLE) * eff_cpu_eff)
                  / NULLIF(sum(CAST(elapsed_s * ncpus AS DOUBLE)), 0)) * 10) / 10 END AS cpu_eff_pct,
  round(sum(w) / 86400 * 10) / 10 AS gpu_days,
  round(sum(w * (1 - e)) / 86400 * 10) / 10 AS lost_gpu_days,
  CASE WHEN sum(w) <> 0 THEN round(100 * sum(w * e) / sum(w) * 10) / 10 END AS gpu_eff_pct
"""

MONTHLY_USER_STATES_SQL = CURRENT_JOBS_CTE + _MONTH_ROWS + f"""
SELECT {_month_text('mi')} AS month, user_name,
       CASE WHEN lower(state) LIKE 'cancelled %' THEN 'CANCELLED' ELSE state END AS category,
       count(job_id) AS job_count
FROM mrows WHERE user_name IS NOT NULL AND (state IS NULL OR state NOT IN ('PENDING', 'RUNNING'))
GROUP BY ALL
"""

MONTHLY_PARTITION_STATES_SQL = CURRENT_JOBS_CTE + _MONTH_ROWS + f"""
SELECT {_month_text('mi')} AS month, partition_name,
       CASE WHEN lower(state) LIKE 'cancelled %' THEN 'CANCELLED' ELSE state END AS category,
       count(job_id) AS job_count
FROM mrows WHERE partition_name IS NOT NULL AND (state IS NULL OR state NOT IN ('PENDING', 'RUNNING'))
GROUP BY ALL
"""

MONTHLY_USER_EFFICIENCY_SQL = CURRENT_JOBS_CTE + _MONTH_ROWS + f"""
SELECT {_month_text('mi')} AS month, user_name, string_agg(DISTINCT account, ',' ORDER BY account) AS accounts,
""" + _DIGEST_FIGURES + _DISK_RATES + """
FROM mrows WHERE user_name IS NOT NULL GROUP BY mi, user_name
"""

MONTHLY_PARTITION_EFFICIENCY_SQL = CURRENT_JOBS_CTE + _MONTH_ROWS + f"""
SELECT {_month_text('mi')} AS month, partition_name,
""" + _DIGEST_FIGURES + """
FROM mrows WHERE partition_name IS NOT NULL GROUP BY mi, partition_name
"""

USER_EFFICIENCY_BY_MONTH_SQL = CURRENT_JOBS_CTE + _MONTH_ROWS + f"""
SELECT {_month_text('mi')} AS month, user_name, string_agg(DISTINCT account, ',' ORDER BY account) AS accounts,
""" + _FLAGSHIP_FIGURES + _DISK_RATES + """
FROM mrows WHERE user_name IS NOT NULL GROUP BY mi, user_name
"""

LOST_CPU_BY_STATE_SQL = CURRENT_JOBS_CTE + _FINISHED_ROWS + """
, per_state AS (
  SELECT category, coalesce(sum((0.5 * cpu_time_s - total_cpu_s) / 86400), 0) AS x FROM fin GROUP BY category
),
totals AS (SELECT sum(x) AS net, sum(greatest(x, 0)) AS pos FROM per_state)
SELECT category, round_even(CASE WHEN net <= 0 THEN 0.0 ELSE greatest(x, 0) * net / pos END, 0) AS lost_cpu_days
FROM per_state, totals
"""

TOP_USERS_BY_LOST_CPU_SQL = CURRENT_JOBS_CTE + _SUMMARY_ROWS + """
, per_user AS (
  SELECT user_name, count(job_id) AS job_count, string_agg(DISTINCT account, ',' ORDER BY account) AS accounts,
         round((0.5 * sum(cpu_s_reserved) - sum(cpu_s_used)) / 86400 * 10) / 10 AS rank_key
  FROM rows WHERE user_name IS NOT NULL GROUP BY user_name
)
SELECT user_name, greatest(0, rank_key) AS lost_cpu_days, job_count, accounts, CAST(NULL AS DOUBLE) AS total_cpu_days
FROM per_user ORDER BY rank_key DESC NULLS LAST, user_name LIMIT 20
"""

EFFICIENCY_POINTS_SQL = CURRENT_JOBS_CTE + """
SELECT job_id, user_name, partition_name, elapsed_s,
       CASE WHEN elapsed_s >= 0 THEN printf('%dT %d:%d:%d', elapsed_s // 86400, (elapsed_s % 86400) // 3600,
                                            (elapsed_s % 3600) // 60, elapsed_s % 60) END AS elapsed_text,
       CASE WHEN cpu_eff IS NOT NULL THEN least(100, 100 * cpu_eff / 0.5) END AS cpu_pct,
       100 * coalesce(gpu_util, 0) AS gpu_pct,
       coalesce(round((cpu_time_s - total_cpu_s) / 86400 * 10) / 10, 0) AS lost_cpu_days
FROM jobs
WHERE partition_name <> 'jhub' AND job_name <> 'interactive' AND elapsed_s IS NOT NULL
"""

JOB_USAGE_HOURS_SQL = CURRENT_JOBS_CTE + f"""
SELECT job_id, user_name, partition_name, state,
       round(elapsed_s / 3600 * 100) / 100 AS elapsed_h,
       round(cpu_time_s / 3600 * 100) / 100 AS cpu_reserved_h,
       round(total_cpu_s / 3600 * 100) / 100 AS cpu_used_h,
       round((cpu_time_s - total_cpu_s) / 3600 * 100) / 100 AS cpu_lost_h,
       round(100 * cpu_eff * 100) / 100 AS cpu_pct,
       round(100 * (CASE WHEN {_isnan('gpu_util')} THEN NULL ELSE gpu_util END) * 100) / 100 AS gpu_pct,
       round(ngpus * elapsed_s * (1 - (CASE WHEN {_isnan('gpu_util')} THEN NULL ELSE gpu_util END)) / 3600 * 100) / 100
         AS gpu_lost_h
FROM jobs
"""

LATEST_JOBS_SQL = CURRENT_JOBS_CTE + f"""
SELECT job_id, job_name, user_name, account, partition_name, state,
       {_local_text('start_s')} AS start_local, {_local_text('end_s')} AS end_local,
       elapsed_s, ncpus, cpu_eff, ngpus, CASE WHEN {_isnan('gpu_util')} THEN NULL ELSE gpu_util END AS gpu_util, node_list
FROM jobs ORDER BY end_s DESC NULLS LAST, job_id LIMIT 25000
"""

CLUSTER_EFFICIENCY_DAILY_SQL = CURRENT_JOBS_CTE + _FINISHED_ROWS + """
, per_day AS (
  SELECT CAST(timezone('Europe/Berlin', to_timestamp(end_s)) AS DATE) AS day, count(job_id) AS job_count,
         0.5 * sum(cpu_time_s) / 86400 AS booked,
         greatest(0, sum(0.5 * cpu_time_s - total_cpu_s) / 86400) AS lost
  FROM fin WHERE start_s IS NOT NULL AND end_s IS NOT NULL AND cpu_time_s IS NOT NULL AND total_cpu_s IS NOT NULL
  GROUP BY 1
)
SELECT day, job_count, booked AS cpu_days_booked, lost AS cpu_days_lost,
       CASE WHEN booked = 0 THEN 0.0 ELSE 100 * (booked - lost) / booked END AS efficiency_pct
FROM per_day
"""

DISTINCT_USERS_BY_MONTH_SQL = CURRENT_JOBS_CTE + f"""
SELECT {_month_text('mi')} AS month, partition_name, count(job_id) AS job_count,
       count(DISTINCT user_name) AS users, count(DISTINCT account) AS accounts
FROM (SELECT *, {_local_month_index('start_s')} AS mi FROM jobs WHERE start_s IS NOT NULL)
GROUP BY mi, partition_name
"""

JOB_RECORD_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT x.*, x.job_id IN (SELECT job_id FROM job_records WHERE step_id IS NULL) AS has_job FROM job_records x
),
flags AS (
  SELECT job_id, step_id, loaded_s, 'end_before_start' AS rule FROM r WHERE end_s < start_s
  UNION ALL SELECT job_id, step_id, loaded_s, 'zero_start' FROM r WHERE start_s = 0
  UNION ALL SELECT job_id, step_id, loaded_s, 'negative_elapsed' FROM r WHERE elapsed_s < 0
  UNION ALL SELECT job_id, step_id, loaded_s, 'bad_gpu_util' FROM r WHERE {_isnan('gpu_util')} OR gpu_util < 0 OR gpu_util > 1
  UNION ALL SELECT job_id, step_id, loaded_s, 'cpu_overuse' FROM r WHERE cpu_eff > 1
  UNION ALL SELECT job_id, step_id, loaded_s, 'orphan_step' FROM r WHERE step_id IS NOT NULL AND NOT has_job
  UNION ALL SELECT job_id, step_id, loaded_s, 'missing_state' FROM r WHERE state IS NULL OR trim(state) = ''
)
SELECT job_id, step_id, loaded_s, rule, count(*) AS n_rows FROM flags GROUP BY ALL
"""

GPU_BACKLOG_SQL = CURRENT_JOBS_CTE + """
, clock AS (SELECT max(loaded_s) AS as_of FROM job_records)
SELECT job_id, start_s, end_s, elapsed_s, node_list FROM jobs, clock
WHERE state IS NOT NULL AND state <> 'RUNNING' AND start_s IS NOT NULL AND end_s IS NOT NULL
  AND start_s <> 0 AND end_s <> 0
  AND (req_gpus IS NULL OR (ngpus > 0 AND gpu_util IS NULL AND end_s > as_of - 1209600))
"""

NODE_GPU_UTILIZATION_DAILY_SQL = f"""
WITH s AS (SELECT DISTINCT instance, gpu, ts_s, util FROM gpu_samples)
SELECT instance, CAST(DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS DATE) AS day,
       count(DISTINCT gpu) AS gpu_series, count(*) AS sample_count,
       count(*) FILTER (WHERE {_isnan('util')}) AS nan_count,
       avg(util) FILTER (WHERE NOT {_isnan('util')}) AS mean_util,
       max(util) FILTER (WHERE NOT {_isnan('util')}) AS max_util
FROM s GROUP BY ALL
"""

TENANT_EFFICIENCY_SUMMARY_SQL = CURRENT_JOBS_CTE + _SUMMARY_ROWS + """
, scoped AS (
  SELECT s.role, r.* FROM rows r JOIN role_scopes s
    ON NOT s.own_jobs_only AND (s.partitions IS NOT NULL OR s.accounts IS NOT NULL)
   AND (s.partitions IS NULL OR list_contains(s.partitions, r.partition_name))
   AND (s.accounts IS NULL OR list_contains(s.accounts, r.account))
)
SELECT role, user_name, string_agg(DISTINCT account, ',' ORDER BY account) AS accounts,
""" + _FLAGSHIP_FIGURES + _DISK_RATES + """
FROM scoped WHERE user_name IS NOT NULL GROUP BY role, user_name
"""

ROLE_VISIBILITY_COUNTS_SQL = CURRENT_JOBS_CTE + """
, best AS (
  SELECT user_name, arg_min(role, (priority, role)) AS role FROM role_members
  WHERE user_name IS NOT NULL GROUP BY user_name
),
seen AS (
  SELECT b.user_name AS viewer, j.job_id, j.user_name AS owner
  FROM best b JOIN role_scopes s ON s.role = b.role
  JOIN jobs j ON (s.partitions IS NULL OR list_contains(s.partitions, j.partition_name))
             AND (s.accounts IS NULL OR list_contains(s.accounts, j.account))
             AND (NOT s.own_jobs_only OR j.user_name = b.user_name)
)
SELECT b.user_name, b.role, count(x.job_id) AS visible_jobs, count(DISTINCT x.owner) AS visible_users,
       count(x.job_id) FILTER (WHERE x.owner IS DISTINCT FROM b.user_name) AS foreign_jobs
FROM best b LEFT JOIN seen x ON x.viewer = b.user_name
GROUP BY b.user_name, b.role
"""

# Digest figures per (month, key) and the finished-state counts as a map.
_DIGEST_PARTS = _MONTH_ROWS + """
, user_figures AS (
  SELECT mi, user_name,
""" + _DIGEST_FIGURES + """
  FROM mrows WHERE user_name IS NOT NULL GROUP BY mi, user_name
),
user_states AS (
  SELECT mi, user_name, map_from_entries(list(struct_pack(k := category, v := n) ORDER BY category)) AS state_counts
  FROM (
    SELECT mi, user_name, coalesce(CASE WHEN lower(state) LIKE 'cancelled %' THEN 'CANCELLED' ELSE state END, 'UNKNOWN')
             AS category, count(job_id) AS n
    FROM mrows WHERE user_name IS NOT NULL AND (state IS NULL OR state NOT IN ('PENDING', 'RUNNING'))
    GROUP BY ALL
  ) GROUP BY mi, user_name
),
part_figures AS (
  SELECT mi, partition_name,
""" + _DIGEST_FIGURES + """
  FROM mrows WHERE partition_name IS NOT NULL GROUP BY mi, partition_name
),
part_states AS (
  SELECT mi, partition_name, map_from_entries(list(struct_pack(k := category, v := n) ORDER BY category)) AS state_counts
  FROM (
    SELECT mi, partition_name, coalesce(CASE WHEN lower(state) LIKE 'cancelled %' THEN 'CANCELLED' ELSE state END, 'UNKNOWN')
             AS category, count(job_id) AS n
    FROM mrows WHERE partition_name IS NOT NULL AND (state IS NULL OR state NOT IN ('PENDING', 'RUNNING'))
    GROUP BY ALL
  ) GROUP BY mi, partition_name
)
"""

_MONTH_NAME_YEAR = "strftime(make_date(CAST(f.mi // 12 AS INTEGER), CAST(f.mi % 12 + 1 AS INTEGER), 1), '%B %Y')"

MONTHLY_USER_DIGESTS_SQL = CURRENT_JOBS_CTE + _DIGEST_PARTS + f"""
SELECT {_month_text('f.mi')} AS month, f.user_name, f.job_count, f.cpu_days, f.lost_cpu_days, f.cpu_eff_pct,
       f.gpu_days, f.lost_gpu_days, f.gpu_eff_pct,
       coalesce(s.state_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS state_counts,
       CASE WHEN f.cpu_eff_pct IS NULL THEN NULL WHEN f.cpu_eff_pct < 25 THEN 'Bad'
            WHEN f.cpu_eff_pct < 50 THEN 'Medium' ELSE 'Good' END AS grade,
       'Efficiency Report for ' || {_MONTH_NAME_YEAR} AS subject,
       d.email
FROM user_figures f
LEFT JOIN user_states s ON s.mi = f.mi AND s.user_name = f.user_name
LEFT JOIN user_directory d ON d.user_name = f.user_name
"""

MONTHLY_PARTITION_DIGESTS_SQL = CURRENT_JOBS_CTE + _DIGEST_PARTS + f"""
SELECT {_month_text('f.mi')} AS month, f.partition_name, f.job_count, f.cpu_days, f.lost_cpu_days, f.cpu_eff_pct,
       f.gpu_days, f.lost_gpu_days, f.gpu_eff_pct,
       coalesce(s.state_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS state_counts,
       o.user_name AS owner,
       'Partition Report for ' || f.partition_name || ' (' || {_MONTH_NAME_YEAR} || ')' AS subject,
       d.email
FROM part_figures f
JOIN partition_owners o ON o.partition_name = f.partition_name
LEFT JOIN part_states s ON s.mi = f.mi AND s.partition_name = f.partition_name
LEFT JOIN user_directory d ON d.user_name = o.user_name
"""

DIGEST_RECIPIENTS_SQL = f"""
WITH u AS ({MONTHLY_USER_DIGESTS_SQL}), p AS ({MONTHLY_PARTITION_DIGESTS_SQL})
SELECT 'user' AS kind, month, user_name AS subject_name, user_name AS recipient, email,
       coalesce(email IS NOT NULL AND contains(trim(email), '@'), false) AS deliverable FROM u
UNION ALL
SELECT 'partition', month, partition_name, owner, email,
       coalesce(email IS NOT NULL AND contains(trim(email), '@'), false) FROM p
"""


def _plain(col: str) -> str:
    """Double as plain decimal text keeping at least one decimal, as the long summary writes it."""
    text = f"regexp_replace(CAST(CAST({col} AS DECIMAL(38, 10)) AS VARCHAR), '0+$', '')"
    return f"regexp_replace({text}, '\\.$', '.0')"


USER_SUMMARY_LONG_SQL = f"""
WITH s AS ({USER_EFFICIENCY_SUMMARY_SQL})
SELECT user_name, metric, value FROM (
  SELECT user_name,
         accounts,
         CAST(job_count AS VARCHAR) AS job_count,
         {_plain('cpu_days')} AS cpu_days,
         {_plain('lost_cpu_days')} AS lost_cpu_days,
         {_plain('cpu_eff_pct')} AS cpu_eff_pct,
         {_plain('gpu_days')} AS gpu_days,
         {_plain('lost_gpu_days')} AS lost_gpu_days,
         {_plain('gpu_eff_pct')} AS gpu_eff_pct,
         {_plain('read_mibps')} AS read_mibps,
         {_plain('write_mibps')} AS write_mibps
  FROM s
) UNPIVOT INCLUDE NULLS (value FOR metric IN (accounts, job_count, cpu_days, lost_cpu_days, cpu_eff_pct, gpu_days,
                                               lost_gpu_days, gpu_eff_pct, read_mibps, write_mibps))
"""

"""Declared schemas of the accounting, telemetry and access tables.

Every source casts to these types once, at the scan, so that operators can
rely on them and Parquet readers only fetch the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
I = T.IntegerType()
B = T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


JOB_RECORDS = _struct([
    ("job_id", S),
    ("step_id", S),
    ("job_name", S),
    ("user_name", S),
    ("account", S),
    ("partition_name", S),
    ("state", S),
    ("start_s", L),
    ("end_s", L),
    ("elapsed_s", L),
    ("ncpus", L),
    ("cpu_time_s", D),
    ("total_cpu_s", D),
    ("cpu_eff", D),
    ("node_list", S),
    ("ngpus", L),
    ("req_gpus", L),
    ("gpu_util", D),
    ("disk_read_b", D),
    ("disk_write_b", D),
    ("comment", S),
    ("submit_line", S),
    ("time_limit", S),
    ("loaded_s", L),
    ("batch_seq", L),
])

JOB_COLUMNS = [f.name for f in JOB_RECORDS.fields]
# Columns of a job's own row (allocations): everything but the step id.
ALLOCATION_COLUMNS = [c for c in JOB_COLUMNS if c != "step_id"]
# Versions of a record are ordered by these columns, then by the others.
VERSION_ORDER = ["batch_seq", "loaded_s", "end_s", "elapsed_s"]
# Long columns (up to several KB a row) come last in the version order.
WIDE_COLUMNS = ["node_list", "time_limit", "comment", "submit_line"]


def columns_to(last: str) -> list[str]:
    """The record columns up to ``last`` in the version order.

    The newest version chosen from these agrees, on every one of them, with
    the version chosen from all columns, so a report can leave the rest unread.
    """
    ordered = [c for c in JOB_COLUMNS if c not in WIDE_COLUMNS] + WIDE_COLUMNS
    read = {"job_id", "step_id", *VERSION_ORDER, *ordered[: ordered.index(last) + 1]}
    return [c for c in JOB_COLUMNS if c in read]

JOB_SUBMISSIONS = _struct([
    ("job_id", S),
    ("submit_s", L),
    ("loaded_s", L),
])

GPU_SAMPLES = _struct([
    ("instance", S),
    ("gpu", S),
    ("ts_s", L),
    ("util", D),
    ("landed_s", L),
])

GPU_INVENTORY = _struct([
    ("instance", S),
    ("gpu", S),
    ("gpu_model", S),
    ("gpu_uuid", S),
    ("scraped_s", L),
])

METRIC_RESPONSES = _struct([
    ("response_id", L),
    ("query_kind", S),
    ("node", S),
    ("range_lo_s", L),
    ("range_hi_s", L),
    ("step_s", L),
    ("fetched_s", L),
    ("http_status", I),
    ("body", S),
])

ROLE_MEMBERS = _struct([
    ("user_name", S),
    ("role", S),
    ("priority", I),
])

ROLE_SCOPES = _struct([
    ("role", S),
    ("partitions", T.ArrayType(S)),
    ("accounts", T.ArrayType(S)),
    ("own_jobs_only", B),
])

USER_DIRECTORY = _struct([
    ("user_name", S),
    ("email", S),
])

PARTITION_OWNERS = _struct([
    ("partition_name", S),
    ("user_name", S),
])

TABLES: dict[str, T.StructType] = {
    "job_records": JOB_RECORDS,
    "job_submissions": JOB_SUBMISSIONS,
    "gpu_samples": GPU_SAMPLES,
    "gpu_inventory": GPU_INVENTORY,
    "metric_responses": METRIC_RESPONSES,
    "role_members": ROLE_MEMBERS,
    "role_scopes": ROLE_SCOPES,
    "user_directory": USER_DIRECTORY,
    "partition_owners": PARTITION_OWNERS,
}

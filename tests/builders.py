"""Small record tables built by the tests, with the declared schema.

All jobs, users and accounts here are made up for the tests.
"""

from __future__ import annotations

from idlecore.schema import JOB_RECORDS

DAY = 86400
# A window inside which the made-up jobs start: January 2024 in Berlin.
LO = 1704063600
HI = 1706741999


def job(job_id: str, **values) -> dict:
    """A job's own row (step_id NULL) with plain defaults."""
    row = {f.name: None for f in JOB_RECORDS.fields}
    row.update(
        job_id=job_id,
        job_name="simulate",
        user_name="ua",
        account="x",
        partition_name="main",
        state="COMPLETED",
        start_s=LO + 3600,
        ncpus=8,
        ngpus=0,
        req_gpus=0,
        loaded_s=LO + 40 * DAY,
        batch_seq=1,
    )
    row.update(values)
    if row.get("elapsed_s") is None:
        row["elapsed_s"] = DAY
    if "end_s" not in values and row["start_s"] is not None:
        row["end_s"] = row["start_s"] + row["elapsed_s"]
    if "cpu_time_s" not in values:
        row["cpu_time_s"] = float(row["elapsed_s"] * row["ncpus"])
    return row


def step(job_id: str, step_id: str, **values) -> dict:
    row = {f.name: None for f in JOB_RECORDS.fields}
    row.update(job_id=job_id, step_id=step_id, elapsed_s=0, ncpus=1, loaded_s=LO + 40 * DAY, batch_seq=1)
    row.update(values)
    return row


def records(spark, rows: list[dict]):
    names = [f.name for f in JOB_RECORDS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], JOB_RECORDS)


def worked_jobs() -> list[dict]:
    """The seven hand-worked jobs: times in days, CPU used in CPU-days."""
    return [
        job("1", user_name="ua", account="x", elapsed_s=DAY, ncpus=16, total_cpu_s=2.0 * DAY, ngpus=2, gpu_util=0.25),
        job("2", user_name="ua", account="y", state="CANCELLED by 42", ncpus=8, total_cpu_s=0.0, ngpus=2),
        job("3", user_name="ub", state="FAILED", elapsed_s=2 * DAY, ncpus=8, total_cpu_s=13.0 * DAY),
        job("4", user_name="ub", partition_name="jhub", total_cpu_s=0.0),
        job("5", user_name="ub", job_name="interactive", total_cpu_s=0.0),
        job("6", user_name="uc", state="RUNNING", end_s=None, total_cpu_s=0.0),
        job("7", user_name="uc", state="TIMEOUT", start_s=HI + 1 - DAY, total_cpu_s=0.0),
    ]

"""The published table changes month by month, and a failed run changes nothing."""

from __future__ import annotations

import pytest

from builders import DAY, LO, job, records, step
from conftest import rows_of
from idlecore.operators import records as rec
from idlecore.plans import job_table
from idlecore.plans.refresh import run_refresh
from idlecore.schema import GPU_INVENTORY, GPU_SAMPLES
from idlecore.sources import snapshots


def no_updates(_):
    return None, lambda rows: None


def versions(spark, root, table):
    return dict(snapshots.latest(spark, root).tables[table])


def test_a_load_writes_only_its_months(spark, scratch):
    empty = spark.createDataFrame([], GPU_INVENTORY), spark.createDataFrame([], GPU_SAMPLES)
    first = [job(str(m), start_s=LO + m * 31 * DAY, batch_seq=1) for m in range(4)]
    first += [step("0", "batch", end_s=LO + 5, total_cpu_s=7.0), job("open", state="RUNNING", end_s=None)]
    root = f"{scratch}/table"
    run_refresh(spark, records(spark, first), *empty, root)
    before = {t: versions(spark, root, t) for t in ("records", "jobs")}
    # A newer version in its month, a step of a job of another month, and a job that has ended.
    second = [
        job("2", start_s=LO + 62 * DAY, state="FAILED", batch_seq=2),
        step("1", "0", end_s=LO + 62 * DAY, total_cpu_s=5.0, batch_seq=2),
        job("open", start_s=LO + 62 * DAY, batch_seq=2),
    ]
    got = run_refresh(spark, records(spark, second), *empty, root)
    after = {t: versions(spark, root, t) for t in ("records", "jobs")}
    changed = {t: {m for m in {*before[t], *after[t]} if before[t].get(m) != after[t].get(m)} for t in before}
    assert changed == {"records": {"2024-03", snapshots.NONE}, "jobs": {"2024-02", "2024-03", snapshots.NONE}}
    assert snapshots.NONE not in after["records"]
    merged = rec.upsert_job_records(records(spark, first + second))
    assert rows_of(got, ["job_id", "step_id", "state", "end_s"]) == rows_of(merged, ["job_id", "step_id", "state", "end_s"])
    want = rec.job_table(got.drop("end_month"))
    assert rows_of(job_table.published_job_rows(spark, root), want.columns) == rows_of(want)
    assert {r["job_id"]: r["cpu_s_used"] for r in want.collect()}["1"] == 5.0


def test_a_failed_run_changes_nothing(spark, scratch):
    root = f"{scratch}/table"
    job_table.publish_changes(spark, root, records(spark, [job("1")]), no_updates)
    before = rows_of(job_table.published_records(spark, root))

    def fail(_):
        raise ValueError("no telemetry")

    with pytest.raises(ValueError, match="no telemetry"):
        job_table.publish_changes(spark, root, records(spark, [job("2")]), fail)
    assert rows_of(job_table.published_records(spark, root)) == before
    job_table.publish_changes(spark, root, records(spark, [job("3")]), no_updates)
    assert job_table.published_records(spark, root).count() == 2

"""Merging loads, the per-job roll-up, the typed scan and the record audits."""

from __future__ import annotations

from builders import DAY, LO, job, records, step
from conftest import rows_of
from idlecore.operators import records as rec
from idlecore.sources.tables import read_job_records, write_job_records_csv


def test_newest_version_wins_and_null_replaces(spark):
    rows = [
        job("1", state="RUNNING", end_s=None, batch_seq=1, loaded_s=100, gpu_util=0.5),
        job("1", state="COMPLETED", batch_seq=2, loaded_s=200, gpu_util=None),
        job("1", state="COMPLETED", batch_seq=2, loaded_s=200, gpu_util=None),
        step("1", "batch", batch_seq=1, loaded_s=100, total_cpu_s=5.0),
    ]
    cur = rec.upsert_job_records(records(spark, rows))
    got = {r["step_id"]: r for r in cur.collect()}
    assert len(got) == 2
    assert got[None]["state"] == "COMPLETED" and got[None]["gpu_util"] is None
    assert got["batch"]["total_cpu_s"] == 5.0


def test_ties_prefer_known_then_later_end(spark):
    rows = [
        job("1", end_s=None, elapsed_s=10, batch_seq=3, loaded_s=50),
        job("1", end_s=1000, elapsed_s=5, batch_seq=3, loaded_s=50, start_s=500),
        job("1", end_s=900, elapsed_s=50, batch_seq=3, loaded_s=50, start_s=500),
    ]
    (row,) = rec.upsert_job_records(records(spark, rows)).collect()
    assert row["end_s"] == 1000


def test_merging_batch_by_batch_equals_all_at_once(spark):
    rows = [job(str(i % 4), batch_seq=b, loaded_s=b * 10, state=s) for i, (b, s) in enumerate(
        [(1, "PENDING"), (1, "RUNNING"), (2, "COMPLETED"), (3, "FAILED"), (2, "TIMEOUT"), (3, "COMPLETED"), (1, "RUNNING")]
    )]
    df = records(spark, rows)
    once = rec.upsert_job_records(df)
    step_by_step = None
    for b in (1, 2, 3):
        step_by_step = rec.upsert_job_records(df.where(f"batch_seq = {b}"), step_by_step)
    assert rows_of(once) == rows_of(step_by_step)
    again = rec.upsert_job_records(df.where("batch_seq = 2"), step_by_step)
    assert rows_of(again) == rows_of(once)


def test_job_roll_up_takes_steps_when_job_row_lacks_usage(spark):
    rows = [
        job("1", total_cpu_s=None, elapsed_s=100, ncpus=2),
        step("1", "batch", total_cpu_s=30.0, disk_read_b=1.0),
        step("1", "0", total_cpu_s=90.0, disk_read_b=3.0),
        job("2", total_cpu_s=50.0, elapsed_s=0, ncpus=2),
        step("2", "batch", total_cpu_s=7.0),
        step("3", "batch", total_cpu_s=7.0),
    ]
    eff = {r["job_id"]: r for r in rec.job_efficiency(rec.job_table(records(spark, rows))).collect()}
    assert set(eff) == {"1", "2"}
    assert eff["1"]["cpu_s_used"] == 120.0 and eff["1"]["cpu_eff"] == 0.6 and eff["1"]["disk_read_b"] == 4.0
    assert eff["2"]["cpu_s_used"] == 50.0 and eff["2"]["cpu_eff"] is None and eff["2"]["disk_read_b"] is None


def test_text_export_round_trip(spark, scratch):
    # Made-up export rows for the test, with odd text and numbers.
    rows = [
        job("1", comment='quote " and, comma', time_limit="", partition_name=" main "),
        job("2", gpu_util=float("nan"), submit_line="x" * 5000, job_name="模拟"),
        job("3", cpu_eff=1.5),
    ]
    df = records(spark, rows)
    path = f"{scratch}/export"
    write_job_records_csv(df, path)
    back = read_job_records(spark, path, "csv")
    assert back.schema == df.schema
    expected = df.replace("", None, subset=["time_limit"])
    assert rows_of(back) == rows_of(expected)


def test_unparsable_numbers_become_null(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write("job_id,elapsed_s,cpu_time_s,ncpus\n")
        fh.write("7,12x,abc,1.5\n")
        fh.write("8,,NaN,4\n")
    got = {r["job_id"]: r for r in read_job_records(spark, path, "csv").collect()}
    assert got["7"]["elapsed_s"] is None and got["7"]["cpu_time_s"] is None and got["7"]["ncpus"] is None
    assert got["8"]["elapsed_s"] is None and got["8"]["ncpus"] == 4
    assert got["8"]["cpu_time_s"] != got["8"]["cpu_time_s"]


def test_parquet_scan_keeps_every_row(spark, odd):
    from idlecore.sources.tables import table_path

    raw = spark.read.parquet(table_path(odd, "job_records"))
    typed = read_job_records(spark, table_path(odd, "job_records"))
    assert typed.count() == raw.count()
    assert rows_of(typed) == rows_of(raw.select(typed.columns))


def test_anomalies(spark):
    rows = [
        job("1", end_s=5, start_s=10),
        job("1", end_s=5, start_s=10),
        job("2", start_s=0, gpu_util=1.5, cpu_eff=2.0, state=" "),
        step("9", "batch"),
        step("2", "batch"),
    ]
    got = {(r["job_id"], r["step_id"], r["rule"]): r["n_rows"] for r in rec.job_record_anomalies(records(spark, rows)).collect()}
    assert got[("1", None, "end_before_start")] == 2
    assert {k[2] for k in got if k[0] == "2"} >= {"zero_start", "bad_gpu_util", "cpu_overuse", "missing_state"}
    assert got[("9", "batch", "orphan_step")] == 1
    assert ("2", "batch", "orphan_step") not in got


def test_versions(spark):
    rows = [
        job("1", state="PENDING", end_s=None, batch_seq=1, loaded_s=100),
        job("1", state="RUNNING", end_s=None, batch_seq=2, loaded_s=200),
        job("1", state="COMPLETED", batch_seq=3, loaded_s=LO + 10 * DAY),
        job("1", state="COMPLETED", batch_seq=3, loaded_s=LO + 10 * DAY),
    ]
    (row,) = rec.job_versions(records(spark, rows)).collect()
    assert (row["loads"], row["versions"], row["first_state"], row["last_state"]) == (4, 3, "PENDING", "COMPLETED")
    assert row["late"] is True


def test_partition_catalog(spark):
    rows = [job("1", partition_name=" main "), job("2", partition_name="Main"), job("3", partition_name="  "), job("4", partition_name=None)]
    assert [r[0] for r in rec.partition_catalog(records(spark, rows)).collect()] == ["Main", "main"]


def test_pending_time(spark):
    rows = [
        job("1", state="PENDING", start_s=None, end_s=None, batch_seq=1, loaded_s=LO),
        job("1", state="PENDING", start_s=None, end_s=None, batch_seq=2, loaded_s=LO + 600),
        job("1", state="COMPLETED", start_s=LO + 3600, batch_seq=3, loaded_s=LO + DAY),
        job("2", state="COMPLETED", start_s=LO + 100, batch_seq=3, loaded_s=LO + DAY),
        job("3", state="PENDING", start_s=None, end_s=None, batch_seq=3, loaded_s=LO + DAY),
    ]
    (row,) = rec.pending_time_by_partition(records(spark, rows)).collect()
    assert (row["month"], row["partition_name"], row["job_count"], row["median_wait_s"]) == ("2024-01", "main", 1, 3600)


def test_queue_names_lose_all_outer_white_space(spark):
    rows = [job("1", partition_name="main"), job("2", partition_name="\tmain \n"), job("3", partition_name="\t"), job("4", state="\t")]
    table = records(spark, rows)
    assert [r[0] for r in rec.partition_catalog(table).collect()] == ["main"]
    assert [r["job_id"] for r in rec.job_record_anomalies(table).where("rule = 'missing_state'").collect()] == ["4"]

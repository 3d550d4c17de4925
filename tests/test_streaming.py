"""Streaming jobs: a stopped and restarted stream ends where one run ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from idlecore.operators import digests, records as rec
from idlecore.streaming.monthly import run_monthly_totals
from idlecore.streaming.refresh import apply_loads, enrich_late_telemetry, run_incremental_refresh
from idlecore.streaming.samples import run_sample_landing
from idlecore.sources.telemetry import gpu_samples_from_responses, written_responses
from test_refresh import T4, scenario
from test_telemetry_sources import responses


def land(df, folder, key):
    df.repartition(key).write.mode("append").partitionBy(key).parquet(folder)


COLUMNS = ["job_id", "step_id", "state", "end_s", "ngpus", "req_gpus", "gpu_util", "end_month"]


def test_refresh_restart_equals_one_run(spark, scratch):
    batch, inv, smp = scenario(spark)
    land(batch, f"{scratch}/all", "batch_seq")
    once = run_incremental_refresh(spark, f"{scratch}/all", inv, smp, f"{scratch}/out1", f"{scratch}/ck1")
    land(batch.where("batch_seq <= 2"), f"{scratch}/parts", "batch_seq")
    run_incremental_refresh(spark, f"{scratch}/parts", inv, smp, f"{scratch}/out2", f"{scratch}/ck2")
    land(batch.where("batch_seq > 2"), f"{scratch}/parts", "batch_seq")
    resumed = run_incremental_refresh(spark, f"{scratch}/parts", inv, smp, f"{scratch}/out2", f"{scratch}/ck2")
    again = run_incremental_refresh(spark, f"{scratch}/parts", inv, smp, f"{scratch}/out2", f"{scratch}/ck2")
    assert rows_of(once, COLUMNS) == rows_of(resumed, COLUMNS) == rows_of(again, COLUMNS)
    replay = batch.where("batch_seq = 1").withColumn("batch_seq", F.col("batch_seq"))
    replay.write.mode("append").parquet(f"{scratch}/parts/batch_seq=1")
    replayed = run_incremental_refresh(spark, f"{scratch}/parts", inv, smp, f"{scratch}/out2", f"{scratch}/ck2")
    assert rows_of(replayed, COLUMNS) == rows_of(once, COLUMNS)
    late = enrich_late_telemetry(spark, inv, smp, f"{scratch}/out2", T4 + 1)
    assert late.count() == once.count()


def test_a_micro_batch_is_read_twice(spark, scratch):
    """Once for the clocks of its loads and once for the merge, however many steps need the clocks."""
    batch, inv, smp = scenario(spark)
    rows, read = batch.count(), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    apply_loads(spark, batch.mapInArrow(counted, batch.schema), inv, smp, f"{scratch}/out", "first")
    assert read.value == 2 * rows


def test_samples_exactly_once(spark, scratch):
    resp = responses(spark)
    resp.where("response_id <= 3").write.parquet(f"{scratch}/landing")
    run_sample_landing(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    resp.where("response_id > 3").write.mode("append").parquet(f"{scratch}/landing")
    got = run_sample_landing(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    assert rows_of(got) == rows_of(gpu_samples_from_responses(resp))
    quarantine = written_responses(spark, f"{scratch}/out/responses", "quarantine")
    assert sorted(r["response_id"] for r in quarantine.collect()) == [2, 3]


def test_monthly_totals_follow_newest_versions(spark, scratch, small):
    from idlecore.sources.tables import read_table

    records = read_table(spark, small, "job_records")
    cut = records.agg(F.percentile_approx("batch_seq", 0.5)).first()[0]
    land(records.where(F.col("batch_seq") <= cut), f"{scratch}/landing", "batch_seq")
    run_monthly_totals(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    land(records.where(F.col("batch_seq") > cut), f"{scratch}/landing", "batch_seq")
    got = run_monthly_totals(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    want = digests.monthly_user_efficiency(rec.job_table(rec.upsert_job_records(records)))
    assert rows_of(got, want.columns) == rows_of(want)


def test_refresh_one_load_per_micro_batch(spark, scratch):
    from idlecore.sources import snapshots

    batch, inv, smp = scenario(spark)
    land(batch, f"{scratch}/landing", "batch_seq")
    once = run_incremental_refresh(spark, f"{scratch}/landing", inv, smp, f"{scratch}/one", f"{scratch}/ck1")
    stepwise = run_incremental_refresh(
        spark, f"{scratch}/landing", inv, smp, f"{scratch}/many", f"{scratch}/ck2", max_files_per_trigger=1
    )
    assert len(snapshots.published(spark, f"{scratch}/many")) >= 4
    assert rows_of(stepwise, COLUMNS) == rows_of(once, COLUMNS)


def test_a_load_split_over_two_micro_batches(spark, scratch):
    """The second half of each load brings its latest records, and with them a later clock."""
    batch, inv, smp = scenario(spark)
    land(batch, f"{scratch}/whole", "batch_seq")
    once = run_incremental_refresh(spark, f"{scratch}/whole", inv, smp, f"{scratch}/out1", f"{scratch}/ck1")
    early = F.col("job_id").isin("A", "C", "E") & (F.col("batch_seq") != 3)
    clock = F.when(early, F.col("loaded_s") - 500).otherwise(F.col("loaded_s"))
    parts = batch.withColumn("loaded_s", clock)
    want = run_incremental_refresh(spark, _landed(parts, f"{scratch}/one"), inv, smp, f"{scratch}/out2", f"{scratch}/ck2")
    for part in (parts.where(early), parts.where(~early)):
        _landed(part, f"{scratch}/two")
        got = run_incremental_refresh(spark, f"{scratch}/two", inv, smp, f"{scratch}/out3", f"{scratch}/ck3")
    assert rows_of(got, COLUMNS) == rows_of(want, COLUMNS) == rows_of(once, COLUMNS)


def _landed(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_loads_after_a_backfill_and_reports_from_the_stream(spark, scratch):
    """A load, a backfill of GPU figures, another load: all jobs are there, with the corrected figures."""
    from idlecore.operators import summaries
    from idlecore.plans.refresh import backfill_gpu_usage
    from idlecore.plans.reports import published_jobs
    from idlecore.schema import METRIC_RESPONSES

    batch, inv, smp = scenario(spark)
    _landed(batch.where("batch_seq <= 2"), f"{scratch}/loads")
    places = f"{scratch}/loads", inv, smp, f"{scratch}/out", f"{scratch}/ck"
    run_incremental_refresh(spark, *places)
    host = '{"instance":"g1.hpc.invalid","gpu":"0"}'
    bodies = [("instant", f'{{"metric":{host},"value":[1,"1"]}}'), ("range", f'{{"metric":{host},"values":[[200,"0.75"]]}}')]
    made_up = [(i, kind, None, 0, 0, None, i, 200, f'{{"status":"success","data":{{"result":[{b}]}}}}') for i, (kind, b) in enumerate(bodies)]
    spark.createDataFrame(made_up, METRIC_RESPONSES).write.parquet(f"{scratch}/in/metric_responses.parquet")
    backfill_gpu_usage(spark, f"{scratch}/in", f"{scratch}/out")
    _landed(batch.where("batch_seq > 2"), f"{scratch}/loads")
    got = run_incremental_refresh(spark, *places)
    assert rows_of(got, ["job_id", "step_id"]) == rows_of(rec.upsert_job_records(batch), ["job_id", "step_id"])
    jobs = {r["job_id"]: (r["ngpus"], r["gpu_util"]) for r in got.where("step_id IS NULL").collect()}
    assert jobs["A"] == (1, 0.75) and jobs["E"] == (2, 0.7)
    merged = rec.job_table(got.drop("end_month"))
    assert rows_of(published_jobs(spark, f"{scratch}/out"), merged.columns) == rows_of(merged)
    assert summaries.user_efficiency_summary(published_jobs(spark, f"{scratch}/out"), 0, T4).count() == 1


def test_monthly_totals_change_only_touched_months(spark, scratch):
    """A job that moves to another user and month, one that ends before it starts, and an interrupted update."""
    from builders import DAY, LO, job, records
    from idlecore.sources import snapshots
    from idlecore.streaming import monthly

    first = [job(str(m), start_s=LO + m * 31 * DAY, total_cpu_s=9.0) for m in range(4)]
    second = [job("1", user_name="ub", start_s=LO + 62 * DAY, total_cpu_s=5.0, batch_seq=2), job("9", start_s=LO + 62 * DAY, end_s=LO + 40 * DAY, batch_seq=2)]
    monthly.apply_monthly_loads(spark, records(spark, first), scratch, "one")
    before = snapshots.latest(spark, f"{scratch}/figures").tables["figures"]
    # The records are merged, but the run ends before the figures follow.
    monthly.job_table.publish_changes(spark, f"{scratch}/records", records(spark, second), lambda _: (None, lambda rows: None), name="two")
    monthly.apply_monthly_loads(spark, records(spark, second), scratch, "two")
    after = snapshots.latest(spark, f"{scratch}/figures").tables["figures"]
    assert {m for m in {*before, *after} if before.get(m) != after.get(m)} == {"2024-02", "2024-03"}
    want = digests.monthly_user_efficiency(rec.job_table(rec.upsert_job_records(records(spark, first + second))))
    assert rows_of(monthly.current_figures(spark, scratch), want.columns) == rows_of(want)

"""The refresh: bulk processing of many loads equals applying them one at a time."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from builders import DAY, job, records, step
from idlecore.operators import gpu, records as rec
from idlecore.operators.refresh import enrich_over_loads, load_clocks, merge_with_origin
from idlecore.plans.job_table import published_records
from idlecore.plans.refresh import run_refresh
from idlecore.schema import GPU_INVENTORY, GPU_SAMPLES
from idlecore.sources import snapshots, versions

SUFFIX = ".hpc.invalid"
T1, T2, T3, T4 = 1000, 2000, 1000 + 15 * DAY, 1000 + 16 * DAY


def scenario(spark):
    """Loads 1 to 4 with jobs whose telemetry lands before, between and after them."""
    rows = [
        # Enriched at its own load with the one sample landed by then.
        job("A", node_list="g1", start_s=100, end_s=500, req_gpus=None, batch_seq=1, loaded_s=T1),
        step("A", "batch", batch_seq=1, loaded_s=T1, ngpus=7),
        # No sample by load 1; retried at load 2 within the horizon.
        job("B", node_list="g1", start_s=600, end_s=800, req_gpus=None, batch_seq=1, loaded_s=T1),
        # Its sample lands after the horizon has passed for every later load.
        job("C", node_list="g2", start_s=100, end_s=200, req_gpus=None, batch_seq=1, loaded_s=T1 - 5),
        # Already enriched without utilization; retried at its load.
        job("D", node_list="g2", start_s=1500, end_s=1900, ngpus=4, req_gpus=4, batch_seq=2, loaded_s=T2),
        # Running at load 1, finished at load 3.
        job("E", node_list="g1", state="RUNNING", start_s=500, end_s=None, req_gpus=None, batch_seq=1, loaded_s=T1),
        job("E", node_list="g1", start_s=500, end_s=5000, req_gpus=None, batch_seq=3, loaded_s=T3),
        # Ran on nodes without GPUs.
        job("F", node_list="c1", start_s=100, end_s=300, req_gpus=None, batch_seq=2, loaded_s=T2),
        # A NaN sample.
        job("H", node_list="g2", start_s=3000, end_s=3100, req_gpus=None, batch_seq=4, loaded_s=T4),
        job("H", node_list="g2", start_s=3000, end_s=3100, req_gpus=None, batch_seq=4, loaded_s=T4),
    ]
    inv = spark.createDataFrame(
        [(f"g1{SUFFIX}", "0", "A100", "u0", 0), (f"g1{SUFFIX}", "1", "A100", "u1", 0), (f"g2{SUFFIX}", "0", None, "u2", 0)],
        GPU_INVENTORY,
    )
    smp = spark.createDataFrame(
        [
            (f"g1{SUFFIX}", "0", 200, 0.2, 1500),
            (f"g1{SUFFIX}", "0", 300, 0.4, 900),
            (f"g1{SUFFIX}", "1", 700, 0.6, 1800),
            (f"g2{SUFFIX}", "0", 150, 0.9, 1000 + int(14.5 * DAY)),
            (f"g2{SUFFIX}", "0", 1600, 0.3, 1950),
            (f"g2{SUFFIX}", "0", 1700, 0.5, T3),
            (f"g1{SUFFIX}", "1", 4000, 0.8, 4100),
            (f"g2{SUFFIX}", "0", 3050, float("nan"), 3060),
        ],
        GPU_SAMPLES,
    )
    return records(spark, rows), inv, smp


def one_load_at_a_time(spark, batch, inv, smp):
    state = None
    for row in batch.select("batch_seq").distinct().orderBy("batch_seq").collect():
        load = batch.where(F.col("batch_seq") == row["batch_seq"])
        t = load.agg(F.max("loaded_s")).first()[0]
        state = rec.upsert_job_records(load, state)
        backlog = gpu.gpu_backlog(state.where(F.col("step_id").isNull()), t)
        updates = gpu.enrich_gpu_usage(backlog, inv, smp.where(F.col("landed_s") <= t), t)
        state = gpu.apply_gpu_updates(state, updates)
        state = spark.createDataFrame(state.collect(), state.schema)
    return state


def gpu_columns(df):
    out = {}
    for r in df.select("job_id", "step_id", "ngpus", "req_gpus", "gpu_util").collect():
        u = r["gpu_util"]
        out[(r["job_id"], r["step_id"])] = (r["ngpus"], r["req_gpus"], "NaN" if u is not None and math.isnan(u) else u)
    return out


def test_bulk_equals_sequential(spark):
    batch, inv, smp = scenario(spark)
    expected = gpu_columns(one_load_at_a_time(spark, batch, inv, smp))
    bulk = enrich_over_loads(merge_with_origin(None, batch), load_clocks(batch), inv, smp)
    assert gpu_columns(bulk) == expected
    assert expected[("A", None)] == (2, 2, 0.4)
    assert expected[("A", "batch")] == (7, None, None)
    assert expected[("B", None)] == (2, 2, 0.6)
    assert expected[("C", None)] == (1, 1, None)
    assert expected[("D", None)] == (1, 1, 0.3)
    assert expected[("E", None)][2] == 0.7
    assert expected[("F", None)] == (0, 0, None)
    assert expected[("H", None)][2] == "NaN"


def test_two_batches_equal_one(spark):
    batch, inv, smp = scenario(spark)
    first = batch.where("batch_seq <= 2")
    second = batch.where("batch_seq > 2")
    state = enrich_over_loads(merge_with_origin(None, first), load_clocks(first), inv, smp)
    state = spark.createDataFrame(state.collect(), state.schema)
    after = enrich_over_loads(merge_with_origin(state, second), load_clocks(second), inv, smp)
    whole = enrich_over_loads(merge_with_origin(None, batch), load_clocks(batch), inv, smp)
    assert gpu_columns(after) == gpu_columns(whole)


def test_replayed_load_changes_nothing(spark):
    batch, inv, smp = scenario(spark)
    whole = enrich_over_loads(merge_with_origin(None, batch), load_clocks(batch), inv, smp)
    whole = spark.createDataFrame(whole.collect(), whole.schema)
    replay = batch.where("batch_seq = 1")
    merged = merge_with_origin(whole, replay)
    assert gpu_columns(merged.drop("_from_state")) == gpu_columns(whole)


def test_refresh_publishes_versions(spark, scratch):
    batch, inv, smp = scenario(spark)
    root = f"{scratch}/jobs"
    first = run_refresh(spark, batch.where("batch_seq <= 2"), inv, smp, root, as_of=T2)
    assert snapshots.published(spark, root) == ["run=00000001"]
    again = run_refresh(spark, batch.where("batch_seq <= 2"), inv, smp, root, as_of=T2)
    assert gpu_columns(first) == gpu_columns(again)
    run_refresh(spark, batch, inv, smp, root, as_of=T4)
    assert snapshots.latest(spark, root).name == "run=00000003"
    table = published_records(spark, root)
    assert table.where(F.col("end_month").isNull() & F.col("end_s").isNotNull()).count() == 0
    assert table.where(F.col("job_id") == "C").first()["end_month"] == "1970-01"


def test_reports_over_published_jobs_match(spark, scratch, medium):
    from idlecore.operators import summaries, states
    from idlecore.plans.reports import published_jobs
    from idlecore.sources.tables import read_table
    from conftest import rows_of

    root = f"{scratch}/jobs"
    run_refresh(
        spark,
        read_table(spark, medium, "job_records"),
        read_table(spark, medium, "gpu_inventory"),
        read_table(spark, medium, "gpu_samples"),
        root,
        incremental=False,
    )
    lo, hi = 1704063600, 1706741999
    merged = rec.job_table(published_records(spark, root).drop("end_month"))
    pruned = published_jobs(spark, root, lo, hi)
    assert pruned.count() < merged.count()
    assert rows_of(summaries.user_efficiency_summary(pruned, lo, hi)) == rows_of(summaries.user_efficiency_summary(merged, lo, hi))
    assert rows_of(states.cluster_efficiency(pruned, lo, hi)) == rows_of(states.cluster_efficiency(merged, lo, hi))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "end_month" in plan


def test_publish_jobs_are_idempotent(spark, scratch, small):
    from idlecore.plans import publish

    first = publish.publish_current_records(spark, small, scratch)
    again = publish.publish_current_records(spark, small, scratch)
    assert len(versions.published_versions(spark, f"{scratch}/records")) == 2
    assert first.count() == again.count()
    digests_ = publish.publish_digests(spark, small, scratch)
    assert digests_["user"].count() > 0 and set(digests_) == {"user", "partition"}
    quarantine = publish.quarantine_anomalies(spark, small, scratch)
    assert quarantine.count() > 0
    samples = publish.land_gpu_samples(spark, small, scratch)
    n = samples.count()
    assert n > 0 and publish.land_gpu_samples(spark, small, scratch).count() == n


def test_equal_clocks_and_late_batches_lose_nothing(spark, scratch):
    batch, inv, smp = scenario(spark)
    root = f"{scratch}/jobs"
    parts = [batch.where(f"abs(hash(job_id)) % 2 = {i} AND batch_seq {when}") for when in ("> 2", "<= 2") for i in (0, 1)]
    for part in parts:  # newest first, each load in two batches
        got = run_refresh(spark, part, inv, smp, root)
    keys = lambda t: sorted(map(tuple, t.select("job_id", "step_id", "batch_seq", "loaded_s", "state").collect()), key=str)
    assert keys(got) == keys(rec.upsert_job_records(batch))


def test_a_response_without_samples_is_landed_once(spark, scratch):
    """The responses are made up for the test."""
    from idlecore.plans import publish
    from idlecore.schema import METRIC_RESPONSES

    body = lambda series: '{"status":"success","data":{"resultType":"matrix","result":[' + series + "]}}"
    one = '{"metric":{"instance":"g1.hpc.invalid","gpu":"0"},"values":[[100,"0.5"]]}'
    known = {"query_kind": "range", "http_status": 200, "node": "g1"}
    for step, (number, text) in enumerate([(1, body(one)), (2, body("")), (3, "{")]):
        row = {**known, "response_id": number, "body": text}
        values = tuple(row.get(f.name) for f in METRIC_RESPONSES.fields)
        spark.createDataFrame([values], METRIC_RESPONSES).write.mode("append").parquet(f"{scratch}/in/metric_responses.parquet")
        for _ in range(2):
            assert publish.land_gpu_samples(spark, f"{scratch}/in", f"{scratch}/out").count() == 1
        assert len(versions.published_versions(spark, f"{scratch}/out/landings")) == step + 1

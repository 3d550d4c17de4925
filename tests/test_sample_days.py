"""Samples stored by day: the same results from fewer days."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from idlecore.operators import gpu, records as rec
from idlecore.plans.refresh import run_refresh
from idlecore.schema import GPU_SAMPLES
from idlecore.sources.sample_days import add_samples, stored_samples
from idlecore.sources.tables import read_table
from test_refresh import T4, gpu_columns, scenario


def test_landing_again_or_late_changes_only_new_days(spark, scratch):
    rows = [("h", "0", 10, 0.5, 30), ("h", "0", 10, 0.5, 20), ("h", "0", 90_000, float("nan"), 90_001), ("h", None, None, 0.1, 5)]
    table = spark.createDataFrame(rows, GPU_SAMPLES)
    first = add_samples(spark, scratch, table)
    assert first.days() == [0, 1] and first.read().count() == 3
    again = add_samples(spark, scratch, table.where("ts_s = 10"))
    assert rows_of(again.read()) == rows_of(first.read()) == rows_of(gpu.distinct_samples(table).select(GPU_SAMPLES.names))
    assert again.state.tables["samples"]["1"] == first.state.tables["samples"]["1"]
    assert add_samples(spark, f"{scratch}/empty", table.where("false")).read().count() == 0


def test_enrichment_reads_the_days_of_its_jobs(spark, scratch, small):
    samples, inventory = read_table(spark, small, "gpu_samples"), read_table(spark, small, "gpu_inventory")
    for part in (0, 1):  # landed in two runs
        add_samples(spark, scratch, samples.where(F.pmod(F.hash("ts_s"), F.lit(2)) == part))
    stored = stored_samples(spark, scratch)
    jobs = rec.allocations(rec.upsert_job_records(read_table(spark, small, "job_records")))
    finished = jobs.where(gpu.has_run())
    middle = finished.agg(F.percentile_approx("start_s", 0.5)).first()[0]
    few = finished.where(F.col("start_s").between(middle, middle + 3 * gpu.BUCKET_S))
    read = stored(few).inputFiles()
    days = {f.split("day=")[1].split("/")[0] for f in read}
    assert 0 < len(days) < len(stored.days())
    assert rows_of(gpu.enrich_gpu_usage(few, inventory, stored)) == rows_of(gpu.enrich_gpu_usage(few, inventory, samples))


def test_refresh_with_stored_samples(spark, scratch):
    batch, inventory, samples = scenario(spark)
    plain = run_refresh(spark, batch, inventory, samples, f"{scratch}/plain", as_of=T4)
    stored = add_samples(spark, f"{scratch}/samples", samples)
    assert gpu_columns(run_refresh(spark, batch, inventory, stored, f"{scratch}/stored", as_of=T4)) == gpu_columns(plain)

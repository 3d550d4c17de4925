"""Hot keys and partition counts do not change results."""

from __future__ import annotations

from builders import job, records, step
from conftest import rows_of
from idlecore.operators import records as rec, summaries
from idlecore.plans import reports


def test_replayed_record_and_hot_user(spark):
    # Made-up loads: one job replayed many times in two loads, one user owning most jobs.
    rows = [job("hot", state="RUNNING", end_s=None, batch_seq=1, loaded_s=100) for _ in range(3000)]
    rows += [job("hot", state="COMPLETED", batch_seq=2, loaded_s=200, total_cpu_s=10.0) for _ in range(3000)]
    rows += [step("hot", "batch", batch_seq=2, loaded_s=200, total_cpu_s=4.0) for _ in range(500)]
    rows += [job(f"j{i}", user_name="svc", batch_seq=2, loaded_s=200, total_cpu_s=1.0) for i in range(400)]
    rows += [job("other", user_name="ub", batch_seq=2, loaded_s=200, total_cpu_s=1.0)]
    df = records(spark, rows).repartition(16)
    cur = rec.upsert_job_records(df)
    assert cur.count() == 403
    hot = cur.where("job_id = 'hot' AND step_id IS NULL").first()
    assert hot["state"] == "COMPLETED"
    jobs = rec.job_table(cur)
    got = {r["user_name"]: r["job_count"] for r in summaries.user_efficiency_summary(jobs).collect()}
    assert got == {"ua": 1, "svc": 400, "ub": 1}
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max") > plan.index("Exchange")


def test_results_do_not_depend_on_partition_count(spark, medium):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of(reports.user_efficiency_summary(spark, medium))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = rows_of(reports.user_efficiency_summary(spark, medium))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen

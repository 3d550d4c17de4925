"""Monthly per-user digest figures kept current as job-record loads stream in.

Each micro-batch is merged into a job table of its own (see
``plans.job_table``), whose per-job rows are what the figures add up. That
table changes month by month. The figures remember which versions of its
months they were made from, so the next update finds the months that changed
since, and works out only the digests of jobs in these months, as they were
and as they are. A job that changes month, user or usage therefore moves
between groups, repeated rows change nothing, and an update that was
interrupted is made up for by the next one.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlecore.functions.timefmt import local_month_bounds
from idlecore.operators.digests import monthly_rows, monthly_user_efficiency
from idlecore.operators.records import job_table as per_job
from idlecore.plans import job_table
from idlecore.plans.reports import jobs_for_window
from idlecore.schema import JOB_RECORDS
from idlecore.sources import snapshots
from idlecore.sources.snapshots import Snapshot


def apply_monthly_loads(spark: SparkSession, batch: DataFrame, out_root: str, name: str) -> None:
    """Merge ``batch`` into the records as snapshot ``name`` and refresh the figures it affects."""
    root = out_root.rstrip("/")
    if not snapshots.is_published(spark, f"{root}/records", name):
        job_table.publish_changes(spark, f"{root}/records", batch, lambda _: (None, lambda rows: None), name=name)
    refresh_figures(spark, root)


def refresh_figures(spark: SparkSession, root: str) -> None:
    """Bring the figures up to the latest job table."""
    source, figures = f"{root}/records", f"{root}/figures"
    state = snapshots.latest(spark, figures)
    then, now = state.tables.get("source", {}), snapshots.latest(spark, source).tables.get("jobs", {})
    changed = {m for m in {*then, *now} if then.get(m) != now.get(m)}
    if not changed:
        return
    schema = per_job(spark.createDataFrame([], JOB_RECORDS)).schema
    jobs = lambda versions, months=None: snapshots.read_parts(spark, source, Snapshot(tables={"jobs": versions}), "jobs", job_table.MONTH, schema, months)
    touched = monthly_rows(jobs(then, changed)).select("month").union(monthly_rows(jobs(now, changed)).select("month"))
    months = sorted(r[0] for r in touched.distinct().collect())
    if months:
        window = local_month_bounds(months[0])[0], local_month_bounds(months[-1])[1]
        rows = monthly_user_efficiency(jobs_for_window(jobs(now), *window)).where(F.col("month").isin(months))
        state = state.changed("figures", snapshots.write_parts(rows, figures, "figures", "month", months))
    snapshots.publish(spark, figures, state.changed("source", now, whole=True))


def run_monthly_totals(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every load landed since the last run; return the current monthly figures."""
    reader = spark.readStream.schema(JOB_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    # Another checkpoint numbers its micro-batches from 0 again.
    own = sha1(checkpoint_dir.encode()).hexdigest()[:12]

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_monthly_loads(spark, batch, out_root, f"batch={own}-{batch_id:010d}")

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return current_figures(spark, out_root)


def current_figures(spark: SparkSession, out_root: str) -> DataFrame:
    root = f"{out_root.rstrip('/')}/figures"
    state = snapshots.latest(spark, root)
    if not state.number:
        raise RuntimeError("no monthly figures have been published yet")
    schema = monthly_user_efficiency(per_job(spark.createDataFrame([], JOB_RECORDS))).schema
    return snapshots.read_parts(spark, root, state, "figures", "month", schema).select(schema.names)

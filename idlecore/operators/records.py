"""Operators over the raw accounting records.

The export holds one row per job or job step per load; a key
``(job_id, step_id)`` reappears with a newer version in later loads. The
current table keeps the newest version of each key. The merge is a grouped
``max`` whose partial aggregate runs before the shuffle, so replayed copies
of one record collapse inside each task even when one key holds a large
share of the rows; the per-job roll-up then shuffles only current rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlecore.functions.expressions import safe_div
from idlecore.schema import ALLOCATION_COLUMNS, VERSION_ORDER, WIDE_COLUMNS

KEY = ["job_id", "step_id"]
WHITE_SPACE = " \t\n\r\x0b\f"


def _version_struct(columns: list[str], prefer: Column | None = None) -> Column:
    """Newest load, latest load time, a known and later end, the longer run; the rest makes ties stable."""
    rest = [c for c in columns if c not in KEY and c not in VERSION_ORDER and c not in WIDE_COLUMNS]
    rest += [c for c in WIDE_COLUMNS if c in columns]
    fields = [F.col(c) for c in VERSION_ORDER]
    if prefer is not None:
        fields.append(prefer.alias("_prefer"))
    fields += [F.col(c) for c in rest]
    return F.struct(*fields)


def upsert_job_records(records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge load batches into the current record table.

    Each ``(job_id, step_id)`` keeps the row with the largest ``batch_seq``,
    then the largest ``loaded_s``, then a non-NULL and larger ``end_s``, then
    the larger ``elapsed_s``; a NULL ``step_id`` is the job's own row. The
    whole row of the newest version is kept, NULLs included. Exact repeats
    collapse. When ``current`` is given, its rows win full ties, so replaying
    a batch that is already merged changes nothing.

    The merge is a ``max`` over a struct ordered by the version columns, so
    it is associative: merging batches one by one or all at once agrees.
    """
    columns = list(records.columns)
    if current is None:
        rows = records.withColumn("_prefer", F.lit(0))
    else:
        rows = current.select(columns).withColumn("_prefer", F.lit(1)).unionByName(
            records.withColumn("_prefer", F.lit(0))
        )
    merged = rows.groupBy(*KEY).agg(F.max(_version_struct(columns, F.col("_prefer"))).alias("_v"))
    return merged.select(*[F.col(c) if c in KEY else F.col(f"_v.{c}").alias(c) for c in columns])


def allocations(current: DataFrame) -> DataFrame:
    """One row per job: the job's own current row, without its steps."""
    return current.where(F.col("step_id").isNull()).select(*[c for c in current.columns if c != "step_id"])


def job_table(current: DataFrame) -> DataFrame:
    """One row per job with the job's own columns plus its efficiency figures.

    Adds ``cpu_s_reserved = elapsed_s * ncpus``, ``cpu_s_used`` (the job
    row's ``total_cpu_s``, else the sum over its steps), ``eff_cpu_eff``
    (used / reserved, NULL when reserved is 0), ``gpu_eff`` (the job row's
    ``gpu_util``) and ``eff_read_b`` / ``eff_write_b`` (the job row's disk
    totals, else the sums over its steps). Jobs whose job row never arrived
    are absent. The roll-up shuffles the current rows (one per job and
    step) by ``job_id``.
    """
    job_cols = [c for c in ALLOCATION_COLUMNS if c in current.columns and c != "job_id"]
    is_job = F.col("step_id").isNull()
    is_step = F.col("step_id").isNotNull()
    rolled = current.groupBy("job_id").agg(
        F.max(F.when(is_job, F.struct(*[F.col(c) for c in job_cols]))).alias("_j"),
        F.sum(F.when(is_step, F.col("total_cpu_s"))).alias("_step_cpu_s"),
        F.sum(F.when(is_step, F.col("disk_read_b"))).alias("_step_read_b"),
        F.sum(F.when(is_step, F.col("disk_write_b"))).alias("_step_write_b"),
    )
    jobs = rolled.where(F.col("_j").isNotNull()).select(
        "job_id", *[F.col(f"_j.{c}").alias(c) for c in job_cols], "_step_cpu_s", "_step_read_b", "_step_write_b"
    )
    reserved = (F.col("elapsed_s") * F.col("ncpus")).cast("double")
    used = F.coalesce(F.col("total_cpu_s"), F.col("_step_cpu_s"))
    return jobs.select(
        "job_id",
        *job_cols,
        reserved.alias("cpu_s_reserved"),
        used.alias("cpu_s_used"),
        safe_div(used, reserved).alias("eff_cpu_eff"),
        F.col("gpu_util").alias("gpu_eff"),
        F.coalesce(F.col("disk_read_b"), F.col("_step_read_b")).alias("eff_read_b"),
        F.coalesce(F.col("disk_write_b"), F.col("_step_write_b")).alias("eff_write_b"),
    )


def job_efficiency(jobs: DataFrame) -> DataFrame:
    """Per job: reserved and used CPU seconds, CPU and GPU efficiency, disk totals."""
    return jobs.select(
        "job_id",
        "user_name",
        "account",
        "start_s",
        "end_s",
        "elapsed_s",
        "ncpus",
        "cpu_s_reserved",
        "cpu_s_used",
        F.col("eff_cpu_eff").alias("cpu_eff"),
        "ngpus",
        "gpu_eff",
        F.col("eff_read_b").alias("disk_read_b"),
        F.col("eff_write_b").alias("disk_write_b"),
    )


def partition_catalog(records: DataFrame) -> DataFrame:
    """Sorted distinct queue names seen in the records, trimmed, blanks dropped."""
    name = F.btrim("partition_name", F.lit(WHITE_SPACE))
    return (
        records.select(name.alias("partition_name"))
        .where(F.col("partition_name").isNotNull() & (F.col("partition_name") != ""))
        .distinct()
        .orderBy("partition_name")
    )


def with_time_limit_seconds(records: DataFrame) -> DataFrame:
    """Every record with its ``time_limit`` text converted to seconds."""
    from idlecore.functions.timefmt import duration_seconds

    return records.select("job_id", "step_id", "loaded_s", "time_limit", duration_seconds("time_limit").alias("time_limit_s"))


# Sanity rules of the anomaly report: name and the condition a row breaks.
def _anomaly_rules(has_job_row: Column) -> list[tuple[str, Column]]:
    gu = F.col("gpu_util")
    return [
        ("end_before_start", F.col("end_s") < F.col("start_s")),
        ("zero_start", F.col("start_s") == 0),
        ("negative_elapsed", F.col("elapsed_s") < 0),
        ("bad_gpu_util", F.isnan(gu) | (gu < 0) | (gu > 1)),
        ("cpu_overuse", F.col("cpu_eff") > 1),
        ("orphan_step", F.col("step_id").isNotNull() & ~has_job_row),
        ("missing_state", F.col("state").isNull() | (F.btrim("state", F.lit(WHITE_SPACE)) == "")),
    ]


def job_record_anomalies(records: DataFrame) -> DataFrame:
    """Rows that break a sanity rule, one row per (job, step, load, rule).

    ``n_rows`` counts the input rows, repeats included. Whether a job has its
    own row anywhere comes from the distinct job ids of job rows (a partial
    aggregate), joined back by ``job_id``; adaptive execution can split the
    record side of that join if one job holds many rows.
    """
    with_job = records.where(F.col("step_id").isNull()).select(F.col("job_id").alias("_jid")).distinct()
    marked = records.join(with_job, F.col("job_id") == F.col("_jid"), "left")
    has_job_row = F.col("_jid").isNotNull()
    flagged = marked.select(
        "job_id",
        "step_id",
        "loaded_s",
        F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in _anomaly_rules(has_job_row)]),
            lambda r: r.isNotNull(),
        ).alias("_rules"),
    )
    return (
        flagged.where(F.size("_rules") > 0)
        .select("job_id", "step_id", "loaded_s", F.explode("_rules").alias("rule"))
        .groupBy("job_id", "step_id", "loaded_s", "rule")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def job_versions(records: DataFrame) -> DataFrame:
    """Load history per ``(job_id, step_id)``.

    ``loads`` counts rows; ``versions`` counts distinct rows ignoring the load
    columns; first and last load times; the state of the first load (the
    smallest non-NULL state among rows tied on it); the state of the version
    the merge keeps; and whether that version's last load came more than a
    day after its end.
    """
    content = [c for c in records.columns if c not in ("loaded_s", "batch_seq")]
    first_key = F.struct(F.col("batch_seq"), F.col("loaded_s"), F.col("state").isNull(), F.col("state"))
    return (
        records.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.count_distinct(F.struct(*[F.col(c) for c in content])).alias("versions"),
            F.min("loaded_s").alias("first_loaded_s"),
            F.max("loaded_s").alias("last_loaded_s"),
            F.min(first_key).alias("_first"),
            F.max(_version_struct(list(records.columns))).alias("_last"),
        )
        .select(
            "job_id",
            "step_id",
            "loads",
            "versions",
            "first_loaded_s",
            "last_loaded_s",
            F.col("_first.state").alias("first_state"),
            F.col("_last.state").alias("last_state"),
            F.when(
                F.col("_last.end_s").isNotNull(), (F.col("last_loaded_s") - F.col("_last.end_s")) > 86400
            ).alias("late"),
        )
    )


def pending_time_by_partition(records: DataFrame, tz: str = "Europe/Berlin", accuracy: int = 10000) -> DataFrame:
    """Queue waits per queue and local month of start, estimated from the load history.

    A job first seen PENDING in a load waited at least from that load until
    its start (the export carries no submission time, so this is a lower
    bound). Jobs never seen pending or not started yet are left out. The
    first pending sighting is a partial aggregate per job; the queue, start
    and month come from the job's newest version.
    """
    from idlecore.functions.timefmt import month_index, month_text

    job_rows = records.where(F.col("step_id").isNull())
    first_pending = (
        job_rows.where(F.upper(F.trim("state")) == "PENDING").groupBy("job_id").agg(F.min("loaded_s").alias("_seen_pending"))
    )
    current = allocations(upsert_job_records(records)).select("job_id", "partition_name", "start_s")
    waits = (
        current.join(first_pending, "job_id", "inner")
        .where(F.col("start_s").isNotNull() & (F.col("start_s") > 0))
        .withColumn("_wait", F.greatest(F.lit(0), F.col("start_s") - F.col("_seen_pending")))
        .withColumn("month", month_text(month_index("start_s", tz)))
    )
    q = F.percentile_approx("_wait", [0.5, 0.9], accuracy)
    return waits.groupBy("month", "partition_name").agg(
        F.count("job_id").alias("job_count"),
        F.get(q, 0).cast("long").alias("median_wait_s"),
        F.get(q, 1).cast("long").alias("p90_wait_s"),
        F.avg("_wait").alias("mean_wait_s"),
    )

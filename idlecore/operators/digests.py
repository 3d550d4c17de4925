"""Monthly digests per user and per queue, for every month at once.

A job belongs to local calendar month M when it starts at or after M's first
instant and ends by M's last second. Digest figures use their own formulas
(``summaries.digest_figures``); the digest tables join the figures with the
state counts, a usage grade, a subject line and the recipient's address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlecore.functions.expressions import sorted_distinct_join, state_category, usage_grade
from idlecore.functions.timefmt import DEFAULT_TZ, containing_months, month_name_year, month_start
from idlecore.operators.filters import finished_jobs, reportable_jobs
from idlecore.operators.summaries import digest_figures, digest_partials

UNKNOWN_STATE = "UNKNOWN"

DIGEST_COLUMNS = [
    "job_count",
    "cpu_days",
    "lost_cpu_days",
    "cpu_eff_pct",
    "gpu_days",
    "lost_gpu_days",
    "gpu_eff_pct",
]


def monthly_rows(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Reportable jobs, one row per month that contains them."""
    return reportable_jobs(jobs).withColumn("month", F.explode(containing_months("start_s", "end_s", tz)))


def _monthly_states(jobs: DataFrame, key: str, tz: str) -> DataFrame:
    rows = finished_jobs(monthly_rows(jobs, tz), keep_null=True).where(F.col(key).isNotNull())
    return rows.groupBy("month", key, state_category("state", digest=True).alias("category")).agg(
        F.count("job_id").alias("job_count")
    )


def monthly_user_states(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Finished jobs per month, user and state category (NULL state kept)."""
    return _monthly_states(jobs, "user_name", tz)


def monthly_partition_states(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Finished jobs per month, queue (as stored) and state category."""
    return _monthly_states(jobs, "partition_name", tz)


def monthly_user_efficiency(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Digest figures per month and user, with the user's accounts and disk rates."""
    rows = monthly_rows(jobs, tz).where(F.col("user_name").isNotNull())
    agg = rows.groupBy("month", "user_name").agg(
        sorted_distinct_join("account").alias("accounts"), *digest_partials()
    )
    return agg.select("month", "user_name", "accounts", *digest_figures(disk=True))


def monthly_partition_efficiency(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Digest figures per month and queue, without accounts and disk rates."""
    rows = monthly_rows(jobs, tz).where(F.col("partition_name").isNotNull())
    agg = rows.groupBy("month", "partition_name").agg(*digest_partials())
    return agg.select("month", "partition_name", *digest_figures(disk=False))


def _figures_with_states(jobs: DataFrame, key: str, tz: str) -> DataFrame:
    """Digest figures and state counts per (month, key) from one pass over the jobs.

    The first aggregate groups by (month, key, state category) and carries
    the partial sums of the figures; the second merges them per (month, key)
    and gathers the counts of the finished categories into a map. Figures
    count every job, the map only finished ones (a NULL state kept as
    UNKNOWN), as in the separate state report.
    """
    rows = monthly_rows(jobs, tz).where(F.col(key).isNotNull())
    finished = F.col("state").isNull() | ~F.col("state").isin("PENDING", "RUNNING")
    category = F.coalesce(state_category("state", digest=True), F.lit(UNKNOWN_STATE))
    partial_cols = digest_partials()
    first = rows.groupBy("month", key, category.alias("_cat"), finished.alias("_fin")).agg(*partial_cols)
    sums = [c for c in first.columns if c.startswith("_") and c not in ("_cat", "_fin")]
    merged = first.groupBy("month", key).agg(
        F.sum("job_count").alias("job_count"),
        *[F.sum(c).alias(c) for c in sums],
        F.map_from_entries(
            F.array_sort(F.collect_list(F.when(F.col("_fin"), F.struct(F.col("_cat"), F.col("job_count")))))
        ).alias("state_counts"),
    )
    return merged


def monthly_user_digests(jobs: DataFrame, directory: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One digest row per user and month with jobs: figures, states, grade, subject, address."""
    from idlecore.operators.access import small_side

    merged = _figures_with_states(jobs, "user_name", tz)
    mail = small_side(directory.select("user_name", "email"))
    figures = merged.select("month", "user_name", "state_counts", *digest_figures(disk=False))
    return figures.join(mail, "user_name", "left").select(
        "month",
        "user_name",
        *DIGEST_COLUMNS,
        "state_counts",
        usage_grade("cpu_eff_pct").alias("grade"),
        F.concat(F.lit("Efficiency Report for "), month_name_year("month")).alias("subject"),
        "email",
    )


def monthly_partition_digests(
    jobs: DataFrame, owners: DataFrame, directory: DataFrame, tz: str = DEFAULT_TZ
) -> DataFrame:
    """One digest row per owned queue and month with jobs, addressed to the owner."""
    from idlecore.operators.access import small_side

    owned = small_side(owners.select("partition_name", F.col("user_name").alias("owner")))
    mail = small_side(directory.select(F.col("user_name").alias("owner"), "email"))
    scoped = jobs.join(owned.select("partition_name"), "partition_name", "left_semi")
    merged = _figures_with_states(scoped, "partition_name", tz)
    figures = merged.select("month", "partition_name", "state_counts", *digest_figures(disk=False))
    return (
        figures.join(owned, "partition_name", "inner")
        .join(mail, "owner", "left")
        .select(
            "month",
            "partition_name",
            *DIGEST_COLUMNS,
            "state_counts",
            "owner",
            F.concat(
                F.lit("Partition Report for "),
                F.col("partition_name"),
                F.lit(" ("),
                month_name_year("month"),
                F.lit(")"),
            ).alias("subject"),
            "email",
        )
    )


def digest_corrections(records: DataFrame, directory: DataFrame, delay_s: int = 0, tz: str = DEFAULT_TZ) -> DataFrame:
    """User digests whose figures differ from those sent ``delay_s`` seconds after their month ended.

    The digest as it was sent rests on the rows loaded by then. Jobs are worked
    out once for each month that one of their versions lies in; the month
    becomes part of the job id, so the usual merge and roll-up do the rest.
    Only digests with a job that got rows afterwards can differ.
    """
    from idlecore.operators.access import small_side
    from idlecore.operators.records import job_table, upsert_job_records

    months = records.where(F.col("step_id").isNull()).select("job_id", F.explode(containing_months("start_s", "end_s", tz)).alias("_month")).distinct()
    sent_at = month_start(month_index_from_text("_month") + 1, tz) + delay_s
    loads = records.groupBy("job_id").agg(F.max("loaded_s").alias("_last"))
    cases = months.join(loads, "job_id").select(F.col("job_id").alias("_id"), "_month", sent_at.alias("_sent"), (F.col("_last") >= sent_at).alias("_late"))
    rows = records.join(cases, F.col("job_id") == F.col("_id"))
    in_month = rows.withColumn("job_id", F.concat_ws("/", "_month", F.col("_late").cast("string"), "job_id")).select(*records.columns, "_sent")

    def figures(known: DataFrame, prefix: str) -> DataFrame:
        jobs = monthly_rows(job_table(upsert_job_records(known.drop("_sent"))), tz)
        of_month = jobs.where((F.col("month") == F.split_part("job_id", F.lit("/"), F.lit(1))) & F.col("user_name").isNotNull())
        late = F.max(F.split_part("job_id", F.lit("/"), F.lit(2)) == "true").alias("_changed")
        sums = of_month.groupBy("month", "user_name").agg(late, *digest_partials())
        return sums.select("month", "user_name", F.col("_changed").alias(f"{prefix}late"), F.struct(*digest_figures(disk=False)).alias(f"{prefix}figures"))

    both = figures(in_month.where(F.col("loaded_s") < F.col("_sent")), "sent_").join(figures(in_month, ""), ["month", "user_name"], "full")
    changed = both.where((F.coalesce("sent_late", F.lit(False)) | F.coalesce("late", F.lit(False))) & ~F.col("sent_figures").eqNullSafe(F.col("figures")))
    value = lambda prefix, c: F.coalesce(f"{prefix}figures.{c}", F.lit(0)) if c == "job_count" else F.col(f"{prefix}figures.{c}")
    columns = [value(prefix, c).alias(f"{prefix}{c}") for c in DIGEST_COLUMNS for prefix in ("sent_", "")]
    grades = [usage_grade(f"{prefix}figures.cpu_eff_pct").alias(f"{prefix}grade") for prefix in ("sent_", "")]
    mail = small_side(directory.select("user_name", "email"))
    return changed.join(mail, "user_name", "left").select("month", "user_name", *columns, *grades, "email")


def digest_recipients(user_digests: DataFrame, partition_digests: DataFrame) -> DataFrame:
    """Delivery list: every digest with its recipient and whether it can be sent."""
    users = user_digests.select(
        F.lit("user").alias("kind"),
        "month",
        F.col("user_name").alias("subject_name"),
        F.col("user_name").alias("recipient"),
        "email",
    )
    parts = partition_digests.select(
        F.lit("partition").alias("kind"),
        "month",
        F.col("partition_name").alias("subject_name"),
        F.col("owner").alias("recipient"),
        "email",
    )
    rows = users.unionByName(parts)
    return rows.withColumn(
        "deliverable", F.coalesce(F.col("email").isNotNull() & F.trim(F.col("email")).contains("@"), F.lit(False))
    )


def user_grade_history(monthly: DataFrame) -> DataFrame:
    """Each user's monthly grade and the run of consecutive 'Bad' months ending there.

    Consecutive bad months form an island whose key is the month number
    minus the row's rank among the user's bad months; a missing month or a
    better grade starts a new island. Windows are per user over at most one
    row per month.
    """
    graded = monthly.select(
        "month",
        "user_name",
        "cpu_eff_pct",
        usage_grade("cpu_eff_pct").alias("grade"),
        month_index_from_text("month").alias("_m"),
    ).withColumn("_bad", F.coalesce(F.col("grade") == "Bad", F.lit(False)))
    by_kind = Window.partitionBy("user_name", "_bad").orderBy("_m")
    keyed = graded.withColumn("_island", F.col("_m") - F.row_number().over(by_kind))
    in_island = Window.partitionBy("user_name", "_bad", "_island").orderBy("_m")
    return keyed.select(
        "month",
        "user_name",
        "cpu_eff_pct",
        "grade",
        F.when(F.col("_bad"), F.row_number().over(in_island)).otherwise(F.lit(0)).cast("int").alias("bad_streak"),
    )


def month_index_from_text(month):
    """``year * 12 + month - 1`` of a ``yyyy-MM`` text."""
    m = F.col(month) if isinstance(month, str) else month
    return F.split(m, "-").getItem(0).cast("int") * 12 + F.split(m, "-").getItem(1).cast("int") - 1

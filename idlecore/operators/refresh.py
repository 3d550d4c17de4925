"""Merging loads into the job table and enriching it, as one bulk step.

Loads arrive hourly, each stamped with ``batch_seq`` and its own clock (its
largest ``loaded_s``). Applied one by one, every load merges its rows and
then enriches the GPU backlog as of its clock, using only samples that had
landed by then. ``enrich_over_loads`` computes the table those sequential
steps leave behind in one pass, for any number of loads, so a backfill or a
restart that delivers many loads at once still gives the same table as
hourly runs:

* A job row enters at its own load (or, if it was already in the table, at
  the first new load). Never-enriched rows are enriched there; GPU rows still
  lacking utilization are enriched at the first load within the 14-day
  retry horizon after their end.
* Its utilization comes from the first load from then on (and, after the
  first enrichment, within the horizon) whose clock is at or after the
  earliest landing of one of its samples; it is the mean over the samples
  landed by that load's clock.

Finding that load is an equi-join on the day of the load clock: each
candidate job explodes over the days of its search interval, so no job is
compared with every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlecore.operators.access import small_side
from idlecore.operators.gpu import (
    BUCKET_S,
    DEFAULT_SUFFIX,
    RETRY_HORIZON_S,
    Samples,
    apply_gpu_updates,
    has_run,
    job_gpu_capacity,
    job_sample_pairs,
)
from idlecore.operators.records import KEY, _version_struct


def merge_rows(rows: DataFrame) -> DataFrame:
    """Newest version per key of rows marked with ``_prefer`` (1: already in the table), with ``_from_state``."""
    columns = [c for c in rows.columns if c != "_prefer"]
    merged = rows.groupBy(*KEY).agg(F.max(_version_struct(columns, F.col("_prefer"))).alias("_v"))
    return merged.select(
        *[F.col(c) if c in KEY else F.col(f"_v.{c}").alias(c) for c in columns],
        (F.col("_v._prefer") == 1).alias("_from_state"),
    )


def record_keys(batch: DataFrame) -> DataFrame:
    """The batch's jobs and steps, broadcast after a size check, so that a stored table is split without a shuffle."""
    return small_side(batch.select(F.col("job_id").alias("_kj"), F.col("step_id").alias("_ks")).distinct())


def split_by_keys(state: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``state`` whose job and step aren't among ``keys``, and those that are."""
    same_key = (F.col("job_id") == F.col("_kj")) & F.col("step_id").eqNullSafe(F.col("_ks"))
    return state.join(keys, same_key, "left_anti"), state.join(keys, same_key, "left_semi")


def merge_with_origin(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Newest version per key of ``state`` plus ``batch``, with ``_from_state``.

    Rows already in the table win full ties, so a replayed load keeps the
    (possibly enriched) stored rows. Only the keys the batch touches are
    merged; the untouched part of the table is passed on without a shuffle.
    """
    fresh = batch.withColumn("_prefer", F.lit(0))
    if state is None:
        return merge_rows(fresh)
    untouched, touched = split_by_keys(state.select(batch.columns), record_keys(batch))
    merged = merge_rows(touched.withColumn("_prefer", F.lit(1)).unionByName(fresh))
    return untouched.withColumn("_from_state", F.lit(True)).unionByName(merged)


def load_clocks(batch: DataFrame) -> DataFrame:
    """One row per load of a batch: ``batch_seq`` and its clock ``t``."""
    return batch.groupBy("batch_seq").agg(F.max("loaded_s").alias("t"))


def enrich_over_loads(
    merged: DataFrame,
    loads: DataFrame,
    inventory: DataFrame,
    samples: Samples,
    suffix: str = DEFAULT_SUFFIX,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Apply the GPU enrichment of every load in ``loads`` in ``batch_seq`` order.

    ``merged`` is the output of ``merge_with_origin``; ``loads`` holds
    ``batch_seq`` and ``t`` for the new loads. Returns the merged rows with
    ``ngpus``, ``req_gpus`` and ``gpu_util`` updated, without the origin flag.
    """
    columns = [c for c in merged.columns if c != "_from_state"]
    updates = updates_over_loads(merged, loads, inventory, samples, suffix, bucket_s)
    if updates is None:
        return merged.select(columns)
    return apply_gpu_updates(merged.select(columns), updates)


def updates_over_loads(
    merged: DataFrame,
    loads: DataFrame,
    inventory: DataFrame,
    samples: Samples,
    suffix: str = DEFAULT_SUFFIX,
    bucket_s: int = BUCKET_S,
) -> DataFrame | None:
    """The GPU update rows ``enrich_over_loads`` applies; None when there are no loads.

    ``first_load`` is the load that first enriched the job, if it is among
    ``loads``, and ``util_load`` the one that its utilization comes from.
    """
    bounds = loads.agg(F.min("batch_seq").alias("b0"), F.min("t").alias("t0"), F.max("t").alias("t1")).first()
    if bounds is None or bounds["b0"] is None:
        return None
    first_load, t_min, t_max = int(bounds["b0"]), int(bounds["t0"]), int(bounds["t1"])

    horizon = F.lit(RETRY_HORIZON_S)
    never = F.col("req_gpus").isNull()
    retry = F.col("req_gpus").isNotNull() & (F.col("ngpus") > 0) & F.col("gpu_util").isNull()
    entry = F.when(F.col("_from_state"), F.greatest(F.lit(first_load), "batch_seq")).otherwise(F.col("batch_seq"))
    candidates = merged.where(F.col("step_id").isNull() & has_run() & (never | retry)).select(
        "job_id", "node_list", "start_s", "end_s", entry.alias("_e"), never.alias("_a")
    )

    # Smallest clock from each load on, to know whether a retry falls in the horizon.
    from_here = Window.orderBy(F.col("batch_seq").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clocks = small_side(
        loads.select(
            F.col("batch_seq").alias("_e"), F.col("t").alias("_t_e"), F.min("t").over(from_here).alias("_t_rest")
        )
    )
    targets = candidates.join(clocks, "_e", "inner").where(
        F.col("_a") | (F.col("_t_rest") < F.col("end_s") + horizon)
    )

    capacity = job_gpu_capacity(targets, inventory, suffix)
    pairs = job_sample_pairs(targets, inventory, samples, t_max, suffix, bucket_s).select(
        "job_id", "util", "landed_s"
    )
    first_landing = pairs.groupBy("job_id").agg(F.min("landed_s").alias("_lmin"))
    seen = targets.join(first_landing, "job_id", "inner")

    direct = F.when(F.col("_a") & (F.col("_t_e") >= F.col("_lmin")), F.col("_e"))
    lo = F.greatest(F.col("_lmin"), F.lit(t_min))
    hi = F.least(F.col("end_s") + horizon, F.lit(t_max + 1))
    days = F.when(hi > lo, F.sequence(F.floor(lo / 86400), F.floor((hi - 1) / 86400))).otherwise(
        F.array().cast("array<bigint>")
    )
    searched = seen.select("job_id", "_e", "_lmin", "end_s", F.explode(days).alias("_d"))
    by_day = small_side(loads.select("batch_seq", "t", F.floor(F.col("t") / 86400).alias("_d")))
    later = (
        searched.join(by_day, "_d")
        .where(
            (F.col("batch_seq") >= F.col("_e"))
            & (F.col("t") >= F.col("_lmin"))
            & (F.col("t") < F.col("end_s") + horizon)
        )
        .groupBy("job_id")
        .agg(F.min("batch_seq").alias("_b_search"))
    )
    chosen = (
        seen.select("job_id", direct.alias("_b_direct"))
        .join(later, "job_id", "left")
        .select("job_id", F.least("_b_direct", "_b_search").alias("batch_seq"))
        .where(F.col("batch_seq").isNotNull())
        .join(small_side(loads.select("batch_seq", F.col("t").alias("_t_star"))), "batch_seq")
    )
    mean = (
        pairs.join(chosen.select("job_id", "_t_star", F.col("batch_seq").alias("_b_star")), "job_id")
        .where(F.col("landed_s") <= F.col("_t_star"))
        .groupBy("job_id")
        .agg(F.avg("util").alias("_util"), F.max("_b_star").alias("_b_star"))
    )
    return (
        targets.select("job_id", F.when(F.col("_a"), F.col("_e")).alias("first_load"))
        .join(capacity, "job_id", "left")
        .join(mean, "job_id", "left")
        .select(
            "job_id",
            F.coalesce(F.col("gpu_capacity"), F.lit(0)).cast("long").alias("ngpus"),
            F.coalesce(F.col("gpu_capacity"), F.lit(0)).cast("long").alias("req_gpus"),
            F.col("_util").alias("gpu_util"),
            "first_load",
            F.col("_b_star").alias("util_load"),
        )
    )


def with_end_month(table: DataFrame) -> DataFrame:
    """Adds ``end_month``: the UTC month of ``end_s`` as ``yyyy-MM``."""
    from idlecore.functions.timefmt import month_text

    d = F.date_from_unix_date(F.floor(F.col("end_s") / 86400).cast("int"))
    return table.withColumn("end_month", F.when(F.col("end_s").isNotNull(), month_text(F.year(d) * 12 + F.month(d) - 1)))

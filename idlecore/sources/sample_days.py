"""GPU samples stored by day, so that measuring a few jobs reads a few days.

Landed samples are merged into the days they belong to: a day is rewritten
with each distinct sample once, and the time its first copy landed. The table
is a snapshot table (see ``sources.snapshots``), so days without new samples
are shared between versions and a failed run changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlecore.operators.gpu import BUCKET_S, distinct_samples
from idlecore.schema import GPU_SAMPLES
from idlecore.sources import snapshots

DAY = "day"


@dataclass(frozen=True)
class StoredSamples:
    """The samples of one snapshot; calling it with jobs gives those of the days on which the jobs ran."""

    spark: SparkSession
    root: str
    state: snapshots.Snapshot

    def days(self) -> list[int]:
        return sorted(int(d) for d in self.state.tables.get("samples", {}) if d != snapshots.NONE)

    def read(self, days: set[str] | None = None) -> DataFrame:
        return snapshots.read_parts(self.spark, self.root, self.state, "samples", DAY, GPU_SAMPLES, days).select(GPU_SAMPLES.names)

    def __call__(self, jobs: DataFrame) -> DataFrame:
        """``jobs`` needs ``start_s`` and ``end_s``; a job without both needs no samples."""
        stored = self.days()
        if not stored:
            return self.read()
        first = F.greatest(F.floor(F.col("start_s") / BUCKET_S), F.lit(stored[0]))
        last = F.least(F.floor(F.col("end_s") / BUCKET_S), F.lit(stored[-1]))
        known = F.col("start_s").isNotNull() & F.col("end_s").isNotNull() & (last >= first)
        # At most as many days as are stored.
        days = jobs.where(known).select(F.explode(F.sequence(first, last)).alias(DAY)).distinct().collect()
        return self.read({str(r[0]) for r in days})


def stored_samples(spark: SparkSession, root: str) -> StoredSamples:
    return StoredSamples(spark, root, snapshots.latest(spark, root))


def add_samples(spark: SparkSession, root: str, samples: DataFrame) -> StoredSamples:
    """Merge newly landed samples into their days and publish the result.

    Samples that are already stored change nothing, so landing them again is
    harmless. A sample without a time belongs to no day and is kept apart.
    """
    before = stored_samples(spark, root)
    new = samples.select(GPU_SAMPLES.names)
    day = F.floor(F.col("ts_s") / BUCKET_S).cast("string").alias(DAY)
    days = {r[0] or snapshots.NONE for r in new.select(day).distinct().collect()}
    rows = distinct_samples(before.read(days).unionByName(new)).select(*GPU_SAMPLES.names, day)
    parts = snapshots.write_parts(rows.repartition(DAY, F.pmod(F.hash("instance"), F.lit(16))), root, "samples", DAY, days)
    return StoredSamples(spark, root, snapshots.publish(spark, root, before.state.changed("samples", parts)))

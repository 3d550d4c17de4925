"""Streaming landing of telemetry responses into the samples table.

Each micro-batch of newly landed responses is flattened into one row per
``[timestamp, value]`` pair and written to a folder named after the
micro-batch, next to the responses that do not parse or report an error;
each body is parsed once. A retried micro-batch overwrites its own folder,
and the checkpoint records which files were handed out, so every response
lands exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idlecore.schema import METRIC_RESPONSES
from idlecore.sources.telemetry import write_responses, written_responses


def run_sample_landing(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flatten every response landed since the last run; return the samples table."""
    reader = spark.readStream.schema(METRIC_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    root = out_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_responses(batch, f"{root}/responses/batch={batch_id:010d}")

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return landed_samples(spark, out_root)


def landed_samples(spark: SparkSession, out_root: str) -> DataFrame:
    try:
        return written_responses(spark, f"{out_root.rstrip('/')}/responses", "samples")
    except Exception as err:  # nothing has landed yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return written_responses(spark, out_root, "samples", [])
        raise

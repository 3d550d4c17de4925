"""Session settings and the shared working folder.

``build_session`` gives the settings the library is tuned for: adaptive
execution (runtime coalescing of shuffle partitions, skew-join splitting,
broadcast of sides that turn out small), a UTC session zone, and the web UI
off. On a cluster, pass the master and let the cluster's own defaults for
memory apply.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName("idlecore")
    if master:
        builder = builder.master(master)
    for key, value in {**TUNING, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    It is the checkpoint folder the session names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``), which on a cluster lies on shared
    storage that outlives any executor.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return directory.rstrip("/")

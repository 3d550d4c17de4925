"""Files that tasks write and read themselves, in the session's shared folder.

Some outputs (token files, web archives) aren't Spark tables, so tasks open
them through Arrow's file systems, which take local, HDFS and object-store
addresses alike. Each attempt of a task writes names of its own and returns
them as rows; readers only use returned names, so a repeated or lost attempt
leaves at most an unused file.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from idlecore.session import shared_dir


def working_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder address in the shared folder; a local session without one gets a temporary one."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(table: DataFrame, folder: str) -> DataFrame:
    """``table`` written to the shared folder and read back, which also cuts its lineage."""
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system behind an address, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


def attempt_name(prefix: str) -> str:
    """A file name that no other attempt of any task uses."""
    task = TaskContext.get()
    return f"{prefix}-{task.partitionId():06d}-{task.taskAttemptId()}"

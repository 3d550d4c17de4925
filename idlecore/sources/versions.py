"""Versioned tables: write a complete new version, then publish it.

A table root holds ``versions/<name>/`` folders and a ``_published`` marker
table with one row per published version. A version becomes visible only
when its marker row is committed, after its data is completely written, so
readers never see a half-written version and a failed run leaves the
previous version in use. Version names sort in publishing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKERS = "_published"
MARKER_SCHEMA = T.StructType([T.StructField("version", T.StringType(), False)])


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the published versions, oldest first (a small marker table)."""
    path = f"{root.rstrip('/')}/{MARKERS}"
    try:
        markers = spark.read.schema(MARKER_SCHEMA).parquet(path)
        rows = markers.select("version").distinct().orderBy("version").collect()
    except Exception as err:  # the marker table does not exist before the first publish
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return [r["version"] for r in rows]


def current_version(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The latest published version, or the latest one older than ``before``."""
    names = [v for v in published_versions(spark, root) if before is None or v < before]
    return names[-1] if names else None


def next_run(spark: SparkSession, root: str) -> str:
    """The name of the version after the last published run: ``run=00000001``, and so on.

    A run that failed before publishing leaves its number to the next one,
    which replaces what it wrote.
    """
    runs = [int(v.removeprefix("run=")) for v in published_versions(spark, root) if v.startswith("run=")]
    return f"run={max(runs, default=0) + 1:08d}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` visible by appending its marker row."""
    spark.createDataFrame([(version,)], MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/{MARKERS}"
    )


def write_version(
    table: DataFrame, root: str, version: str, partition_by: list[str] | None = None
) -> str:
    """Write ``table`` completely as ``version`` (replacing an unpublished attempt)."""
    path = version_path(root, version)
    writer = table.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, version))


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    version = current_version(spark, root)
    return None if version is None else read_version(spark, root, version, schema)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)

"""Tables whose versions share what hasn't changed.

A root holds partitioned tables. Every write of a partition goes to a folder
of its own, ``<table>/<column>=<value>/version=<id>``, and a snapshot is one
marker row that names, for each table and partition, the folder that counts.
A snapshot that changes one month so writes this month only and names the old
folders for the rest. It becomes visible with its marker row, after all data
are written; a run that fails leaves the snapshot before in use, and its
folders unnamed. Snapshots are ordered by the number they get when they are
published, whatever job writes them. A root has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKERS = "_snapshots"
MARKER_SCHEMA = "number long, name string, folders string"
#: The partition of rows without a value.
NONE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Snapshot:
    """A published state: for each table, the version that counts for each of its partitions."""

    number: int = 0
    name: str = ""
    tables: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def changed(self, table: str, parts: Mapping[str, str | None], whole: bool = False) -> Snapshot:
        """This state with other versions of some partitions (None: the partition is gone), or of all with ``whole``."""
        kept = {} if whole else self.tables.get(table, {})
        versions = {p: v for p, v in {**kept, **parts}.items() if v is not None}
        return Snapshot(self.number, self.name, {**self.tables, table: versions})


def _markers(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MARKER_SCHEMA).parquet(f"{root.rstrip('/')}/{MARKERS}")
    except Exception as err:  # nothing has been published yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], MARKER_SCHEMA)
        raise


def latest(spark: SparkSession, root: str) -> Snapshot:
    """The last published snapshot; one without tables before the first."""
    row = _markers(spark, root).orderBy(F.desc("number")).first()
    return Snapshot() if row is None else Snapshot(row["number"], row["name"], json.loads(row["folders"]))


def published(spark: SparkSession, root: str) -> list[str]:
    """The names of all snapshots, oldest first."""
    return [r["name"] for r in _markers(spark, root).orderBy("number").select("name").collect()]


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    return not _markers(spark, root).where(F.col("name") == F.lit(name)).isEmpty()


def publish(spark: SparkSession, root: str, state: Snapshot, name: str | None = None) -> Snapshot:
    """Make ``state`` the latest snapshot."""
    number = latest(spark, root).number + 1
    done = Snapshot(number, name or f"run={number:08d}", state.tables)
    row = (done.number, done.name, json.dumps(done.tables))
    spark.createDataFrame([row], MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{MARKERS}")
    return done


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a working folder that the running job has made."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def write_parts(rows: DataFrame, root: str, table: str, column: str, values: Collection[str] | None = None) -> dict[str, str | None]:
    """Write ``rows`` as new versions of their partitions, and return the version of each, None if it has no rows.

    ``values`` are the partitions that the rows can belong to; without it they are looked up in what was written.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex[:16]
    place = f"{root.rstrip('/')}/{table}"
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy(column, "version").parquet(place)
    if values is None:
        found = spark.read.option("basePath", place).parquet(f"{place}/*/version={version}").select(F.col(column).cast("string")).distinct() if not rows.isEmpty() else None
        values = [r[0] or NONE for r in found.collect()] if found is not None else []
    return {v: version if _exists(spark, f"{place}/{column}={v}/version={version}") else None for v in values}


def read_parts(
    spark: SparkSession, root: str, state: Snapshot, table: str, column: str, schema: T.StructType, values: Collection[str] | None = None
) -> DataFrame:
    """The rows of a table in a snapshot, with the partition ``column`` last; ``values`` chooses partitions."""
    place = f"{root.rstrip('/')}/{table}"
    versions = state.tables.get(table, {})
    paths = [f"{place}/{column}={p}/version={v}" for p, v in sorted(versions.items()) if values is None or p in values]
    names = [*(n for n in schema.names if n != column), column]
    full = T.StructType([*(f for f in schema if f.name != column), T.StructField(column, T.StringType())])
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", place).parquet(*paths).select(names)

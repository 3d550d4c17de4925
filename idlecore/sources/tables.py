"""Scans of the stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads declare the schema so that type drift fails loudly instead of silently
changing results, and so that Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlecore.schema import JOB_RECORDS, TABLES
from idlecore.sources.text_ranges import COMPRESSED, RANGE_BYTES, read_text_records, text_files


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def _typed(col: str, dtype: T.DataType) -> Column:
    """Cast to ``dtype``; text that is not a valid number becomes NULL.

    Integral columns only accept integral text: ``'1.5'`` is not a valid
    bigint, so it is NULL rather than truncated. ``'NaN'`` is a valid double.
    """
    text = F.trim(F.col(col).cast("string"))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(dtype))
    return text.try_cast(dtype)


def read_job_records(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    delimiter: str = ",",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Typed scan of a job accounting export.

    ``fmt`` is ``parquet`` or ``csv`` (a delimited text export with a header
    line). Every declared column is cast to its type; in a text export an
    empty field is NULL and a number that does not parse is NULL. Rows are
    neither dropped nor merged, and text is kept as it is. Text files are read
    in ranges of ``range_bytes``, compressed ones whole.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        present = set(raw.columns)
        cols = []
        for field in JOB_RECORDS.fields:
            if field.name not in present:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            elif raw.schema[field.name].dataType == field.dataType:
                cols.append(F.col(field.name))
            else:
                cols.append(_typed(field.name, field.dataType).alias(field.name))
        return raw.select(cols)
    if fmt in ("csv", "text", "delimited"):
        # Without a schema every column is read as text and named by the header,
        # so exports with columns in another order or missing columns still map.
        options = {
            "sep": delimiter,
            "multiLine": "true",
            "escape": '"',
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
        raw = spark.read.options(header="true", inferSchema="false", **options).csv(path)
        files = text_files(spark, path)
        if raw.columns and files.where(F.lower("file").rlike(COMPRESSED)).isEmpty():
            fields = F.from_csv("record", raw.schema.toDDL(), options).alias("r")
            raw = read_text_records(files, delimiter, range_bytes).select(fields).select("r.*")
        present = set(raw.columns)
        cols = []
        for field in JOB_RECORDS.fields:
            if field.name not in present:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            elif isinstance(field.dataType, T.StringType):
                cols.append(F.col(field.name))
            else:
                cols.append(_typed(field.name, field.dataType).alias(field.name))
        return raw.select(cols)
    raise ValueError(f"unsupported export format: {fmt}")


def write_job_records_csv(records: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write records as a delimited text export with a header line.

    Text keeps its blanks; an empty text is written as an empty field and so
    reads back as NULL, like every empty field of a text export.
    """
    (
        records.write.mode("errorifexists")
        .option("header", True)
        .option("sep", delimiter)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

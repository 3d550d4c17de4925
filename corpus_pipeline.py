"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns a table;
``run`` writes it to the session's shared folder as Parquet and reads it back
for the next one, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlecore.llm import bpe, contamination, jaccard_join, line_templates, quality
from idlecore.llm.jobs import table
from idlecore.llm.storage import materialize, working_folder


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that pass the word rules and compress as text does."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes recurring lines out; documents with nothing else go."""
    done = line_templates.drop_recurring_lines(docs.drop("n_dropped"))
    left = done.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents with benchmark passages."""
    return contamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's byte-level BPE tokens, as little-endian unsigned 32-bit integers in ``ids``."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks())
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    docs = table(spark, tables_dir, "documents")
    folder = working_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs

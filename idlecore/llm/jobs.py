"""Jobs over a folder of tables: each applies one operator with its standard settings.

They return narrow rows (ids, counts, digests) that are easy to compare
between runs; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlecore.llm import bpe, contamination, jaccard_join, line_templates, quality, repeats, suffix_trees, token_files, urls, warc
from idlecore.llm.storage import working_folder

END_OF_DOCUMENT = 2
URL_RULES = [
    urls.Rule("net/", "block"),
    urls.Rule("example.net/en/", "allow"),
    urls.Rule("example.com/de/", "block"),
    urls.Rule("org/fr/", "allow"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and describes each from what the files hold."""
    folder = working_folder(spark, "tokens")
    files = token_files.write_token_files(table(spark, tables_dir, "documents"), folder, token_files.read_tokenizer(), END_OF_DOCUMENT)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as web archives and lists the records read back."""
    files = warc.write_warc(table(spark, tables_dir, "pages"), working_folder(spark, "warc"))
    return warc.read_warc(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks or allows every page's URL; the model learns from those that the rules decide."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    model = urls.fit_url_model(urls.labelled_by_rules(pages, URL_RULES))
    return urls.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "blocked_probability")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, compression ratios and the verdict for every document."""
    return quality.score_quality(table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document, with digests of both."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = contamination.measure_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated"
    )


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document are boilerplate, and the digest of the rest."""
    done = line_templates.drop_recurring_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of the rest."""
    done = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and the digest of the rest."""
    done = suffix_trees.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

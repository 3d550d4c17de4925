"""Judging URLs: explicit rules first, a model of their spelling for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, fitted to a small table of labelled URLs. Everything is built from
DataFrame functions and Spark's own learning library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlecore.llm.storage import materialize, working_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``where`` is a host, which covers its subdomains, and the start of a path: ``example.net/en/``."""

    where: str
    verdict: str

    def fits(self) -> Column:
        host, slash, path = self.where.partition("/")
        on_host = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        return on_host & F.startswith("path", F.lit(slash + path))


def with_parts(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``; both are empty for a null or a text without ``://``."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    return urls.withColumns(
        {"host": F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), "path": F.regexp_extract(url, PARTS, 2)}
    )


def with_rule(parts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``rule``, the longest that fits, and ``ruled``, its verdict; both null if none does."""
    longest = sorted(rules, key=lambda r: (-len(r.where), r.where))
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(), F.lit(value(r))) for r in longest))
    return parts.withColumns({"rule": pick(lambda r: r.where), "ruled": pick(lambda r: r.verdict)})


def _with_grams(parts: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    text = F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$"))
    grams = parts.withColumn("__chars", F.split(text, ""))
    for n in sizes:
        grams = NGram(n=n, inputCol="__chars", outputCol=f"__grams{n}").transform(grams)
    return grams.withColumn("__grams", F.concat(*(F.col(f"__grams{n}") for n in sizes))).drop("__chars", *(f"__grams{n}" for n in sizes))


def fit_url_model(labelled: DataFrame, sizes: tuple[int, ...] = (2, 3, 4), buckets: int = 1 << 14) -> PipelineModel | None:
    """Fits the model to ``labelled`` (url, label; 1 means block), a small table.

    Rows without a label are left out; if none is left there is no model. The
    rows are stored once, as fitting reads them several times.
    """
    known = labelled.where("label IS NOT NULL").select("url", F.col("label").cast("double"))
    known = materialize(known, working_folder(labelled.sparkSession, "urls"))
    if known.isEmpty():
        return None
    rows = _with_grams(with_parts(known), sizes)
    hashing = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=buckets, binary=True)
    regression = LogisticRegression(featuresCol="__features", probabilityCol="__probability", predictionCol="__predicted", rawPredictionCol="__raw", regParam=0.01, maxIter=30)
    return Pipeline(stages=[hashing, regression]).fit(rows)


def labelled_by_rules(urls: DataFrame, rules: list[Rule], most: int = 20_000) -> DataFrame:
    """A labelled table from the URLs that rules decide: at most ``most`` different host and path pairs."""
    judged = with_rule(with_parts(urls), rules).where("ruled IS NOT NULL")
    return judged.groupBy("host", "path").agg(F.min("url").alias("url"), F.min(F.when(F.col("ruled") == "block", 1).otherwise(0)).alias("label")).orderBy(F.xxhash64("host", "path")).limit(most).select("url", "label")


def judge_urls(urls: DataFrame, rules: list[Rule], model: PipelineModel | None, sizes: tuple[int, ...] = (2, 3, 4), threshold: float = 0.5) -> DataFrame:
    """Adds host, path, the rule that decided (or null), ``blocked_probability`` and ``verdict``.

    URLs that no rule fits are blocked when the model gives at least
    ``threshold``; without a model they are allowed. Columns of these names
    in the input are replaced; repeated rows stay.
    """
    own = ["host", "path", "rule", "ruled", "blocked_probability", "verdict"]
    judged = with_rule(with_parts(urls.drop(*own)), rules)
    if model is None:
        judged = judged.withColumn("blocked_probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(_with_grams(judged, sizes))
        judged = scored.withColumn("blocked_probability", vector_to_array("__probability")[1])
        judged = judged.drop(*(c for c in judged.columns if c.startswith("__")))
    by_model = F.when(F.col("blocked_probability") >= threshold, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("ruled", by_model)).drop("ruled")

"""Finding credentials in texts, with a random forest that removes false alarms.

Simple patterns find everything that could be a key or password: long strings
with digits, and whatever is assigned to a name such as password. The forest
judges each candidate by its length and kinds of characters, how often they
change from one to the next, how much of it looks like dictionary words, the
document's path, and the neighbouring words. It is trained on findings that
people have labelled.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlecore.llm.storage import materialize, working_folder

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{12,}={0,2}")
NAMED = re.compile(r"""(?i:passw|passphrase|pwd|secret|token|key|credential)[\w-]{0,30}["']?[ \t]*(?:=>|[=:]{1,2})[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']\S*))""")
FINDINGS = "start long, candidate string, before string, after string"
AROUND = 60
#: Formats of credentials, as they end with the candidate.
FORMATS = {
    "access key": r"AKIA[A-Z0-9]{16}",
    "hex password": r"password=[0-9a-f]{18}",
    "hex token": r"token = .[0-9a-f]{40}",
    "github": r"gh[pousr]_[A-Za-z0-9]{36}",
    "slack": r"xox[abprs]-[0-9]{10,13}-[A-Za-z0-9-]{20,}",
    "cloud": r"aws_secret_access_key = [A-Za-z0-9/+]{40}",
    "payment": r"sk_live_[A-Za-z0-9]{24}",
    "gitlab": r"glpat-[A-Za-z0-9_-]{20}",
    "web": r"token: eyJ[A-Za-z0-9._-]{20,}",
    "password": r"password: [A-Za-z0-9]{4}![A-Za-z0-9]{3}[$]",
    "letters": r"passwd=[A-Za-z]{10}",
}
PATH_BINS, WORD_BINS = 16, 64


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where candidates begin and end; one may lie in another, such as a key in an address that has a name."""
    spans = {m.span() for m in CANDIDATE.finditer(text)}
    for m in NAMED.finditer(text):
        start, end = m.span(m.lastindex)
        core = m[m.lastindex].rstrip(".,;:!?)]}>\"'")
        spans.add((start, start + len(core) if CANDIDATE.fullmatch(core) else end))
    return sorted(spans)


def find_candidates(docs: DataFrame, text_column: str = "text", *kept: str) -> DataFrame:
    """A row per candidate: the ``kept`` columns, its ``start`` (in characters), itself, and the text around it.

    Null and empty texts have none. Columns with these names among ``kept``
    are not allowed.
    """
    fields = [docs.schema[c] for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [], []
            for i, text in enumerate(batch.column(0).to_pylist()):
                for start, end in candidate_spans(text or ""):
                    places.append(i)
                    found.append((start, text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]))
            if found:
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(places)) for c in batch.columns[1:]), *columns], [*kept, *(f.split()[0] for f in FINDINGS.split(", "))])

    types = T.StructType.fromDDL(FINDINGS)
    return docs.select(text_column, *kept).mapInArrow(run, T.StructType([*fields, *types.fields]))


def _trigrams(text: str) -> list[str]:
    return [w[i : i + 3] for w in re.findall(r"[^\W\d_]{3,}", text.lower()) for i in range(len(w) - 2)]


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def features(candidate: str, before: str, after: str, path: str, common: frozenset[str]) -> list[float]:
    kinds = [_kind(c) for c in candidate]
    shares = Counter(kinds)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    own = _trigrams(candidate)
    covered = (2 + sum(g in common for g in own)) / len(candidate) if own else 0.0
    row = [len(candidate), *(shares[k] / len(candidate) for k in range(4)), changes / len(candidate), covered, len(set(candidate)) / len(candidate)]
    paths, words = [0.0] * PATH_BINS, [0.0] * WORD_BINS
    for part in re.findall(r"\w+", path):
        paths[zlib.crc32(part.encode()) % PATH_BINS] = 1.0
    for side, part in (("<", re.findall(r"\w+|=", before)[-3:]), (">", re.findall(r"\w+", after)[:2])):
        for word in part:
            words[zlib.crc32(f"{side}{word.lower()}".encode("utf-8", "replace")) % WORD_BINS] = 1.0
    return [float(x) for x in row] + paths + words


def label_known_formats(found: DataFrame) -> DataFrame:
    """Adds ``label``: 1 for known ``FORMATS``, 0 for placeholders and numbers without a name, null for what isn't known."""
    around = F.concat(F.substring("before", -24, 24), "candidate")
    secret = around.rlike(f"({'|'.join(FORMATS.values())})$")
    number = F.col("candidate").rlike("^[0-9]+$") & ~F.col("before").rlike("[=:][ \"']*$")
    return found.withColumn("label", F.when(F.col("candidate").rlike("^your.*here[0-9]*$"), 0).when(secret, 1).when(number, 0))


@dataclass(frozen=True)
class SecretModel:
    """``forest`` is None if the findings it was to learn from had one class, ``only``, or none."""

    forest: RandomForestClassificationModel | None
    common: frozenset[str]
    only: float | None = None


def _with_features(findings: DataFrame, path_column: str, common: frozenset[str]) -> DataFrame:
    schema = T.StructType([*findings.schema.fields, T.StructField("__features", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("candidate", "before", "after", path_column))
            rows = [features(c or " ", b or "", a or "", p or "", common) for c, b, a, p in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.float64()))], [*batch.schema.names, "__features"])

    return findings.mapInArrow(run, schema).withColumn("__features", array_to_vector("__features"))


def fit_secret_model(labelled: DataFrame, path_column: str = "path", trees: int = 40, most: int = 20_000) -> SecretModel:
    """Fits the forest to ``labelled`` findings: ``FINDINGS``, a path, and ``label`` (1: a secret).

    At most ``most`` findings are used, chosen by hash; they are stored once.
    Three-letter pieces that are frequent in the words around them serve as
    the dictionary. If all findings have one class, so will those judged.
    """
    chosen = labelled.where("label IS NOT NULL").orderBy(F.xxhash64("candidate", "before")).limit(most)
    sample = materialize(chosen.select("candidate", "before", "after", path_column, "label"), working_folder(labelled.sparkSession, "findings"))
    classes = [float(r[0]) for r in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return SecretModel(None, frozenset(), *classes)
    grams = Counter(g for r in sample.select("before", "after").toLocalIterator() for g in set(_trigrams(f"{r['before']} {r['after']}")))
    common = frozenset(g for g, n in grams.most_common(5000) if n >= 3)
    rows = _with_features(sample, path_column, common).select("__features", F.col("label").cast("double").alias("label"))
    classifier = RandomForestClassifier(featuresCol="__features", numTrees=trees, maxDepth=8, seed=5)
    return SecretModel(classifier.fit(rows), common)


def scan_secrets(docs: DataFrame, model: SecretModel, id_column: str = "doc_id", path_column: str = "path", threshold: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` with its ``probability`` and whether it ``is_secret``.

    Repeated rows each give their own findings; a null path is an empty one.
    With a model that has learned from no findings the probability is null,
    and every candidate counts as a secret, as nothing tells them apart.
    """
    found = find_candidates(docs, "text", id_column, path_column)
    if model.forest is None:
        judged = found.withColumn("probability", F.lit(model.only).cast("double"))
        return judged.withColumn("is_secret", F.coalesce(F.col("probability") >= threshold, F.lit(True)))
    found = _with_features(found, path_column, model.common)
    model.forest.setFeaturesCol("__features").setPredictionCol("").setRawPredictionCol("").setProbabilityCol("__probability")
    scored = model.forest.transform(found).withColumn("probability", vector_to_array("__probability")[1])
    return scored.withColumn("is_secret", F.col("probability") >= threshold).drop("__features", "__probability")

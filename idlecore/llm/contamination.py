"""Finding benchmark passages in training documents by winnowed fingerprints.

Of every few neighbouring word n-grams only the one with the smallest hash is
kept. Two texts that share a long enough run of words then always share a kept
hash, so joining the few kept hashes finds every document with a benchmark
passage. Those documents alone are compared window by window, which extends a
hit to everything they share. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from idlecore.llm.urls import LOWER, UPPER

#: Between words: ASCII characters other than digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Up to so many rows of a benchmark's hashes or windows are copied to every executor.
BROADCAST_ROWS = 200_000


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), GAP), "")


def exact_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case."""
    return _words(F.translate(text, UPPER, LOWER))


def folded_words(text: Column) -> Column:
    """Like ``exact_words`` but with all letters in lower case, which is much faster.

    Texts with equal exact words have equal folded words too, and as many.
    """
    return _words(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def windows(words: Column, size: int, of: Callable[[Column], Column]) -> Column:
    """``of`` each run of ``size`` neighbouring elements, in order."""
    count = F.size(words) - size + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: of(F.slice(words, i, size)))


def fingerprints(words: Column, size: int) -> Column:
    """Hashes such that any two texts sharing ``size`` words in a row share one.

    n-grams of somewhat over half the size are hashed; the smallest hash of
    each window of ``size`` words is kept.
    """
    gram = size // 2 + 2 if size > 3 else size
    grams = lambda w: windows(w, gram, F.xxhash64)
    kept = lambda g: F.array_distinct(windows(g, size - gram + 1, F.array_min))
    return let(words, lambda w: let(grams(w), kept))


def _phrases(size: int) -> Column:
    """Each run of ``size`` words of ``text``, joined by spaces."""
    return let(exact_words(F.col("text")), lambda w: windows(w, size, lambda x: F.array_join(x, " ")))


def small_side(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcasting if its rows, counted up to the limit, are few."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id``, ``size`` and ``words``: an item's windows, or the whole item if it is shorter."""
    items = benchmark.select("item_id", exact_words(F.col("text")).alias("all")).where("size(all) > 0")
    sized = items.withColumn("size", F.least(F.size("all"), F.lit(width)))
    starts = F.expr("explode(sequence(1, size(all) - size + 1))")
    return sized.select("item_id", "size", "all", starts.alias("i")).select("item_id", "size", F.expr("slice(all, i, size)").alias("words"))


def shared_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """For each distinct text with a benchmark window: ``digest`` (md5 of the text), ``n_hit`` and ``items``.

    ``n_hit`` counts the text's words inside any occurrence of a window, and
    ``items`` has the ids of the items whose windows occur.
    """
    known = _item_windows(benchmark, width)
    sizes = [r["size"] for r in known.select("size").distinct().collect()]  # at most ``width`` numbers
    texts = docs.where("text IS NOT NULL").select(F.md5("text").alias("digest"), "text")
    found = None
    for size in sizes:
        folded = F.transform("words", lambda w: F.replace(F.lower(w), F.lit("ς"), F.lit("σ")))
        marks = known.where(F.col("size") == size).select(F.explode(fingerprints(folded, size)).alias("mark")).distinct()
        kept = texts.select("digest", F.explode(fingerprints(folded_words(F.col("text")), size)).alias("mark"))
        hits = kept.join(small_side(marks), "mark", "left_semi").select("digest")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return texts.where("false").select("digest", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<bigint>").alias("items"))
    suspects = texts.join(found.distinct(), "digest", "left_semi").dropDuplicates(["digest"])
    keyed = known.select("item_id", "size", F.array_join("words", " ").alias("window")).distinct()
    keyed = small_side(keyed)
    spans = None
    for size in sizes:
        inside = suspects.select("digest", F.lit(size).alias("size"), F.posexplode(_phrases(size)).alias("start", "window"))
        spans = inside if spans is None else spans.unionByName(inside)
    matches = spans.join(keyed, ["size", "window"])
    items = matches.groupBy("digest").agg(F.collect_set("item_id").alias("items"))
    runs = matches.groupBy("digest", "start").agg((F.col("start") + F.max("size")).alias("end"))
    before = W.partitionBy("digest").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    return runs.withColumn("new", new).groupBy("digest").agg(F.sum("new").alias("n_hit")).join(items, "digest")


def measure_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, id_column: str = "doc_id") -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A document is contaminated when at least a twentieth of its words lie in
    benchmark windows. A null or empty text has no words and is clean; each
    repeated row gets its own result; an empty benchmark leaves all clean.
    """
    counted = docs.select(F.col(id_column), F.md5("text").alias("digest"), F.size(folded_words(F.col("text"))).cast("long").alias("n_words"))
    joined = counted.join(shared_passages(docs, benchmark, width), "digest", "left").drop("digest")
    joined = joined.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "items": F.coalesce("items", F.array())})
    return joined.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    passages = shared_passages(docs, benchmark, width).select(F.col("digest").alias("__digest"), F.col("n_hit").alias("__hit"))
    marked = docs.withColumn("__digest", F.md5("text")).join(passages, "__digest", "left")
    counted = marked.withColumn("__words", F.when(F.col("__hit").isNotNull(), F.size(folded_words(F.col("text")))))
    return counted.where("__hit IS NULL OR 20 * __hit < __words").select(docs.columns)

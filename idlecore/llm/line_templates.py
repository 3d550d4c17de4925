"""Dropping lines that recur across documents with changing fields.

Lines are sorted into a tree of fixed depth: first by their number of tokens,
then by their leading tokens, where any token with a digit counts as a
variable. In each leaf, tokens that few documents have at their place are
variables too; what stays fixed is the line's template. Lines whose template
recurs in enough documents are boilerplate, and one document keeps them. Lines
with too few tokens for a template, as in scripts without spaces, are
boilerplate if they recur as they are; for long lines two texts are enough.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlecore.llm.contamination import let, small_side
from idlecore.llm.storage import materialize, working_folder

WILD = "<*>"
VARIABLE = r"[^\s\d]*\d\S*"


def _tokens(line: Column) -> Column:
    masked = F.when(line.rlike(r"\d"), F.regexp_replace(line, VARIABLE, WILD)).otherwise(line)
    return F.array_remove(F.split(masked, " "), "")


def line_templates(docs: DataFrame, folder: str, depth: int = 3, least_docs: int = 5, least_tokens: int = 4, least_fixed: float = 0.7, long_line: int = 100) -> DataFrame:
    """The lines with recurring templates: ``doc_id``, ``digest`` (md5 of the text), ``place`` and ``template``.

    ``template`` is the hash of the line's tokens with variables replaced. At
    least ``least_fixed`` of the tokens must be fixed, and the template must
    occur in ``least_docs`` different texts. Lines that are equal but for
    tokens with digits recur too, from two texts on if they have ``long_line``
    characters; with fewer than ``least_tokens`` tokens, or too few without
    digits, they must be quite equal. A line can so have two templates, and
    then all lines with the second have the first. Lines travel as hashes,
    written to ``folder`` once; tokens are looked at only in leaves with
    enough texts.
    """
    each = docs.select("doc_id", F.md5("text").alias("digest"), F.posexplode(F.split("text", "\n")).alias("place", "text_line"))
    text_line = F.col("text_line")
    loose = lambda t: F.size(F.array_remove(t, WILD)) < F.when(F.size(t) >= least_tokens, least_fixed * F.size(t)).otherwise(F.size(t))
    leaf = lambda t: F.struct(
        F.when(F.size(t) >= least_tokens, F.xxhash64(F.size(t), F.slice(t, 1, depth))).alias("leaf"), F.xxhash64(t).alias("line"), loose(t).alias("loose")
    )
    parsed = each.where(text_line.rlike(r"\S")).select(
        "doc_id", "digest", "place", F.xxhash64(text_line).alias("raw"), (F.length(text_line) >= long_line).alias("long"), F.explode(F.transform(F.array(_tokens(text_line)), leaf)).alias("at")
    )
    every = materialize(parsed.select("doc_id", "digest", "place", "raw", "long", "at.*"), f"{folder}/lines")
    lines = every.where("leaf IS NOT NULL")
    known = lines.groupBy("leaf", "line", "digest").agg(F.min("raw").alias("raw")).groupBy("leaf", "line").agg(F.count("*").alias("n_docs"), F.min("raw").alias("raw"))
    busy = known.groupBy("leaf").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= least_docs).select("leaf")
    variants = materialize(known.join(busy, "leaf", "left_semi"), f"{folder}/variants")
    shown = docs.select(F.explode(F.split("text", "\n")).alias("text_line")).withColumn("raw", F.xxhash64(text_line)).join(small_side(variants), "raw")
    tokens = shown.groupBy("leaf", "line", "n_docs").agg(F.first("text_line").alias("text_line")).withColumn("tokens", _tokens(text_line)).drop("text_line")
    tokens = materialize(tokens, f"{folder}/tokens")
    # A token counts as fixed where lines of enough documents have it; lines in one text count once each.
    at = tokens.select("leaf", "line", "n_docs", F.posexplode("tokens").alias("i", "token"))
    fixed = at.groupBy("leaf", "i", "token").agg(F.sum("n_docs").alias("n")).where((F.col("n") >= least_docs) & (F.col("token") != WILD))
    per_leaf = fixed.groupBy("leaf").agg(F.collect_set(F.struct("i", "token")).alias("fixed"))
    own = F.transform("tokens", lambda token, i: F.struct(i.alias("i"), token.alias("token")))
    kept = tokens.join(per_leaf, "leaf").select("leaf", "line", F.size("tokens").alias("n"), F.array_intersect(own, "fixed").alias("kept"))
    general = kept.where(F.size("kept") >= least_fixed * F.col("n")).select("line", F.xxhash64("leaf", "kept").alias("template"))
    found = materialize(lines.join(general, "line").select("doc_id", "digest", "place", "template"), f"{folder}/found")
    recurring = found.select("template", "digest").distinct().groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs)
    general = found.join(recurring.select("template"), "template", "left_semi").select("doc_id", "digest", "place", "template")
    equal = every.withColumn("template", F.when(F.col("loose"), F.col("raw")).otherwise(F.col("line")))
    texts = equal.groupBy("template", "digest").agg(F.max("long").alias("long")).groupBy("template").agg(F.count("*").alias("n"), F.max("long").alias("long"))
    often = texts.where((F.col("n") >= least_docs) | (F.col("long") & (F.col("n") >= 2))).select("template")
    return general.unionByName(equal.join(often, "template", "left_semi").select("doc_id", "digest", "place", "template"))


def drop_recurring_lines(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` without the lines whose template recurs, except in the first document that has it.

    The first document is the one with the smallest id (null before all), and
    of equal ids the smallest digest, so a repeated row keeps the same lines.
    Adds ``n_lines`` and ``n_dropped``. A null or empty text stays as it is.
    """
    found = line_templates(docs, working_folder(docs.sparkSession, "lines"), **limits)
    first = found.groupBy("template").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "digest")).alias("keeper"))
    keeps = F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("keeper.digest") == F.col("digest"))
    dropped = (
        found.join(first, "template")
        .where(~keeps)
        .groupBy(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"))
        .agg(F.collect_set("place").alias("__places"))
    )
    joined = docs.withColumn("__own", F.md5("text")).join(dropped, F.col("__id").eqNullSafe(F.col("doc_id")) & (F.col("__own") == F.col("__digest")), "left")
    rest = let(F.split("text", "\n"), lambda x: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "__places"), lambda i: F.get(x, i)), "\n"))
    breaks = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    done = joined.withColumns(
        {
            "text": F.when(F.col("__places").isNull(), F.col("text")).otherwise(rest),
            "n_lines": F.coalesce(breaks + 1, F.lit(0)),
            "n_dropped": F.coalesce(F.when(F.col("__places").isNotNull(), F.size("__places")), F.lit(0)),
        }
    )
    return done.select(*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns))

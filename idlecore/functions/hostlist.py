"""Expansion of compressed scheduler host lists without a Python UDF.

A host list such as ``c[01001-01003,01007],login1`` is split at the commas
outside brackets. Each name is cut into literal text and bracket groups; a
group holds numbers and inclusive ranges ``a-b`` whose values are padded to
the width of ``a``'s text. Several groups give every combination, the left
group outermost. The whole expansion is one JVM expression built from
``regexp_extract_all``, ``sequence``, ``transform`` and ``aggregate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idlecore.functions.expressions import col_or

# A name: characters other than comma and '[' or complete bracket groups.
NAME_PATTERN = r"(?:[^,\[]|\[[^\]]*\])+"
# A segment of a name: one bracket group or a run of literal text.
SEGMENT_PATTERN = r"\[[^\]]*\]|[^\[\]]+"
DIGITS = r"^[0-9]+$"


def _expand_item(item: Column) -> Column:
    """One bracket item: ``7`` or ``07-10``, as an array of strings."""
    lo_txt = F.substring_index(item, "-", 1)
    hi_txt = F.substring_index(item, "-", -1)
    is_range = item.contains("-")
    valid_range = is_range & lo_txt.rlike(DIGITS) & hi_txt.rlike(DIGITS)
    lo = lo_txt.try_cast("long")
    hi = hi_txt.try_cast("long")
    width = F.length(lo_txt)
    expanded = F.transform(
        F.sequence(lo, hi),
        lambda v: F.lpad(v.cast("string"), F.greatest(width, F.length(v.cast("string"))), "0"),
    )
    return (
        F.when(valid_range & (hi >= lo), expanded)
        .when(is_range, F.array().cast("array<string>"))
        .otherwise(F.array(item))
    )


def _expand_segment(seg: Column) -> Column:
    inner = F.substring(seg, 2, F.length(seg) - 2)
    group = F.flatten(F.transform(F.split(inner, ","), _expand_item))
    return F.when(seg.startswith("["), group).otherwise(F.array(seg))


def _expand_name(name: Column) -> Column:
    segments = F.transform(F.regexp_extract_all(name, F.lit(SEGMENT_PATTERN), 0), _expand_segment)
    return F.aggregate(
        segments,
        F.array(F.lit("")),
        lambda acc, seg: F.flatten(F.transform(acc, lambda a: F.transform(seg, lambda s: F.concat(a, s)))),
    )


def expand_hostlist(node_list: str | Column) -> Column:
    """Array of the distinct host names in a compressed host list.

    NULL, text containing white space (``None assigned``) and unbalanced
    brackets give an empty array; empty names are skipped.
    """
    nl = col_or(node_list)
    names = F.regexp_extract_all(nl, F.lit(NAME_PATTERN), 0)
    balanced = F.length(F.regexp_replace(nl, r"[^\[]", "")) == F.length(F.regexp_replace(nl, r"[^\]]", ""))
    hosts = F.array_distinct(F.flatten(F.transform(names, _expand_name)))
    return F.when(
        nl.isNotNull() & ~nl.rlike(r"\s") & balanced,
        F.filter(hosts, lambda h: h != ""),
    ).otherwise(F.array().cast("array<string>"))

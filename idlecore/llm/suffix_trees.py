"""Removing passages of words that already occurred earlier in the corpus.

Each suffix of a text, from any word on, is filed under a prefix of its own,
whose length varies: it ends with the four words of smallest hash among those
that count, or takes in all of them where that prefix is too frequent. So the
suffixes fall into groups that fit in a task's memory, and equal passages into
the same group. Each group is built into a suffix tree, held as the sorted
suffixes with the lengths that neighbours have in common. Its internal nodes
at the minimum depth or below are the repeats, and the earliest suffix under
such a node is the one that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlecore.llm.runs import KEY, NO_ID, U, unpacked, with_repeated_runs

GRAM = 4
#: Groups are built into trees together until they reach so many words.
TREE_WORDS = 1 << 18
_rng = np.random.default_rng(11)
LETTERS = _rng.integers(0, 1 << 64, 256, np.uint64)
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NEAR, FAR = (np.cumprod(np.full(1 << 16, b, np.uint64)) for b in (U(0x9E3779B97F4A7C15), U(0xC2B2AE3D27D4EB4F)))


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of each word between white space."""
    data = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[data], [True]])))
    if not len(edges):
        return np.empty(0, np.uint64)
    data = data[edges[0] :]
    begin, end = (edges - edges[0]).reshape(-1, 2).T
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    letters = np.where(BLANK[data], U(0), LETTERS[data] * NEAR[place & 0xFFFF] * FAR[place >> 16])
    sums = np.add.reduceat(letters, begin)
    sums = (sums ^ (sums >> U(32)) ^ (end - begin).astype(np.uint64)) * U(0xD6E8FEB86659FD93)
    return sums ^ (sums >> U(32))


def repeated_suffixes(words: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """Whether each of ``starts`` lies under an internal node of depth ``least`` or more, and isn't the first start there."""
    _, names = np.unique(words, return_inverse=True)
    suffixes = np.lib.stride_tricks.sliding_window_view(names.astype(">i4"), least)[starts]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{4 * least}").ravel(), kind="stable")
    ordered = suffixes[order]
    repeats = np.zeros(len(starts), bool)
    repeats[order[1:]] = (ordered[1:] == ordered[:-1]).all(axis=1)
    return repeats


def _passages(least: int):
    """The words of each run that has to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = word_hashes(row["raw"])
                for (first, count), anchor in zip(unpacked(row["search"]), row["anchors"], strict=True):
                    rows.append((row["id"], row["tie"], first, anchor, words[first : first + count + least - 1].tobytes()))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["id", "tie", "first", "anchor", "words"])

    return run


def _trees(least: int):
    """The repeated starts among the passages filed under each anchor; input is sorted by anchor."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted({r[:3]: r for r in rows}.values())
        sizes = np.array([len(r[4]) // 8 for r in rows])
        counts = sizes - least + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = (np.cumsum(sizes) - sizes)[owner] + within
        repeats = repeated_suffixes(np.frombuffer(b"".join(r[4] for r in rows), np.uint64), starts, least)
        keys = np.array([r[:3] for r in rows], np.int64)[owner[repeats]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[:, 0], keys[:, 1], (keys[:, 2] + within[repeats]).astype(np.int32))], ["id", "tie", "start"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if size >= TREE_WORDS and row[3] != rows[-1][3]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4]) // 8
        if rows:
            yield search(rows)

    return run


def _remove(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = row["raw"].split()
                edges = np.zeros(len(words) + 1, np.int64)
                for first, count in unpacked(row["repeats"]) + [(s, 1) for s in set(row["starts"] or ())]:
                    edges[first] += 1
                    edges[first + count + least - 1] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                spans = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if len(spans) else words)
                rows.append((None if row["id"] == NO_ID else row["id"], len(words), int(gone.sum()), [{"begin": b, "until": u} for b, u in spans.tolist()], kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("begin", pa.int64()), ("until", pa.int64())])), pa.binary())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "n_words", "n_removed", "spans", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, least: int = 20) -> DataFrame:
    """Every document without the words covered by ``least`` consecutive words that also start earlier.

    Words are separated by ASCII white space. Earlier means in a document with
    a smaller id, or before in the same one. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``spans`` (the repeats, from word ``begin`` to before word
    ``until``) and ``kept``, the remaining words joined by spaces, in UTF-8. A
    null text has no words. A null id comes after all others; of different
    texts with the same id, one is the earlier; a repeated row is the same
    document and gets the same result.
    """
    key = ["id", "tie"]
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("tie"), F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    marked = with_repeated_runs(texts, word_hashes, least, GRAM)
    passages = marked.where(F.size("search") > 0).select(*key, "raw", "search", "anchors").mapInArrow(_passages(least), f"{KEY}, first int, anchor long, words binary")
    found = passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_trees(least), f"{KEY}, start int")
    starts = found.groupBy(*key).agg(F.collect_list("start").alias("starts"))
    return marked.join(starts, key, "left").mapInArrow(_remove(least), "doc_id long, n_words long, n_removed long, spans array<struct<begin: long, until: long>>, kept binary")

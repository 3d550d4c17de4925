"""Removing byte strings that already occurred earlier in the corpus.

Every string of the minimum length is filed under the byte n-gram in it with
the smallest hash, so equal strings always meet (see ``runs``). Where all that
surrounds such an anchor is equal, the later occurrences are repeats. What
differs, mostly where shared passages begin and end, is searched exactly: the
surroundings are sorted into a Burrows-Wheeler transform, whose intervals of
equal prefixes are extended backwards one byte at a time, all at once. Each
step finds the places where neighbouring suffixes have exactly so many bytes
in common, and it stops at the minimum length: suffixes not yet apart share at
least that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlecore.llm.runs import KEY, NO_ID, U, unpacked, with_repeated_runs

GRAM = 24
#: Surroundings are searched together until they reach so many bytes.
SEARCH_BYTES = 1 << 18


def raw_bytes(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8)


def common_prefix_classes(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The cyclic suffixes of ``data`` in order, and which of them begin a new group of equal ``least``-byte prefixes."""
    n = len(data)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << U(8)) | np.roll(data, -i).astype(np.uint64)
    size = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        if size >= least:
            break
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])).astype(np.uint64)
        key = (rank << U(32)) | np.roll(rank, -size)
        size *= 2
    transform = data[order - 1]
    back = np.argsort(transform, kind="stable")  # the suffix that each suffix is extended from
    letters = transform[back]
    apart = np.append(True, letters[1:] != letters[:-1])
    opens = apart.copy()
    for _ in range(least - 1):
        group = np.cumsum(opens, dtype=np.int32)[back]
        opens = apart | np.append(True, group[1:] != group[:-1])
    return order, opens


def repeated_starts(pieces: list[bytes], least: int) -> np.ndarray:
    """For the joined pieces, whether the ``least`` bytes from each place lie in one piece and occur in one before."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.repeat(np.cumsum(sizes), sizes)
    whole = np.arange(len(data)) + least <= ends
    order, opens = common_prefix_classes(data, least)
    group = np.cumsum(opens)
    valid = whole[order]
    order, group = order[valid], group[valid]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    earliest = np.minimum.reduceat(order, heads)
    repeats = whole.copy()
    repeats[earliest] = False
    return repeats


def _surroundings(least: int):
    """The bytes around each anchor that has to be searched."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (row["id"], row["tie"], first, anchor, row["raw"][first : first + count + least - 1])
                for row in batch.to_pylist() for (first, count), anchor in zip(unpacked(row["search"]), row["anchors"], strict=True)
            ]
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["id", "tie", "first", "anchor", "piece"])

    return run


def _search(least: int):
    """Runs of repeated starts in the surroundings of each anchor; input is sorted by anchor."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted({r[:3]: r for r in rows}.values())
        repeats = np.concatenate([[False], repeated_starts([r[4] for r in rows], least), [False]])
        edges = np.flatnonzero(np.diff(repeats)).reshape(-1, 2)
        offsets = np.cumsum([0, *(len(r[4]) for r in rows)])
        owner = np.searchsorted(offsets, edges[:, 0], "right") - 1
        keys = np.array([r[:3] for r in rows], np.int64)[owner]
        begin = keys[:, 2] + edges[:, 0] - offsets[owner]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[:, 0], keys[:, 1], begin, begin + edges[:, 1] - edges[:, 0])], ["id", "tie", "begin", "until"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if size >= SEARCH_BYTES and row[3] != rows[-1][3]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield search(rows)

    return run


def _remove(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                raw = row["raw"]
                edges = np.zeros(len(raw) + 1, np.int64)
                for begin, until in {(first, first + count) for first, count in unpacked(row["repeats"])} | {(r["begin"], r["until"]) for r in row["runs"] or ()}:
                    edges[begin] += 1
                    edges[until + least - 1] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                spans = np.count_nonzero(np.diff(np.append(False, gone).astype(np.int8)) == 1)
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if spans else raw
                rows.append((None if row["id"] == NO_ID else row["id"], len(raw), int(gone.sum()), spans, kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, least: int = 100) -> DataFrame:
    """Every document without the bytes covered by a ``least``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept``, the remaining bytes, which may split a character. A null
    text counts as empty. A null id comes after all others; of different texts
    with the same id, one is the earlier; a repeated row is the same document
    and gets the same result.
    """
    key = ["id", "tie"]
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("tie"), F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    marked = with_repeated_runs(texts, raw_bytes, least, GRAM)
    pieces = marked.where(F.size("search") > 0).select(*key, "raw", "search", "anchors").mapInArrow(_surroundings(least), f"{KEY}, first long, anchor long, piece binary")
    found = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(least), f"{KEY}, begin long, until long")
    runs = found.groupBy(*key).agg(F.collect_list(F.struct("begin", "until")).alias("runs"))
    return marked.join(runs, key, "left").mapInArrow(_remove(least), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

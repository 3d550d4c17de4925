"""Filing the strings of long texts so that equal strings meet, in few and evenly spread rows.

A text is a sequence of units: bytes, or words given by 64-bit hashes.
Every string of the minimum length is filed under its anchor, the n-gram in it
with the smallest hash, which equal strings share. Neighbouring strings mostly
have the same anchor, so a row stands for a run of them. Where an anchor is so
frequent that its rows would burden one task, each string is filed under the
hash of all its units instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Long texts are taken in parts of so many starts.
PART = 1 << 20
#: Anchors with more rows than this are busy. At most so many of them, the most frequent, are told to all tasks.
BUSY_ROWS, MOST_BUSY = 10_000, 1_000_000
#: Stands for a null id, which comes last.
NO_ID = (1 << 63) - 1
KEY = "id long, tie long"
#: A run has fewer starts than this, so one number holds its first start and their count.
MOST_STARTS = 1 << 12
NO_ANCHORS = np.empty(0, np.int64)
BYTES = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)
U = np.uint64


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    base = U(0x9E3779B97F4A7C15)
    inverse = U(pow(int(base), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[U(1)], np.full(PART + 4096, b, np.uint64)])) for b in (base, inverse))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> U(31))) * U(0xD6E8FEB86659FD93)
    return values ^ (values >> U(29))


def _hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the units from each ``begin`` to before ``end``, wherever they stand."""
    return _mix((sums[end] - sums[begin]) * _powers()[1][begin])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def cut_runs(units: np.ndarray, least: int, gram: int, busy: np.ndarray = NO_ANCHORS) -> np.ndarray:
    """The text's strings of ``least`` units in runs, as four rows: first start, number of starts, anchor, surroundings.

    The last is a hash of all units of the run and of the anchor's place in
    them. A string with a ``busy`` anchor is a run of its own, with the hash of
    its units for both.
    """
    powers = _powers()[0]
    parts = []
    for at in range(0, len(units) - least + 1, PART):
        data = units[at : at + PART + least - 1]
        data = BYTES[data] if data.dtype == np.uint8 else data
        sums = np.concatenate([[U(0)], np.cumsum(data * powers[: len(data)])])
        starts = np.arange(len(data) - gram + 1)
        grams = _hash(sums, starts, starts + gram)
        place = _sliding_min((grams & U(0xFFFFFFFF00000000)) | starts.astype(np.uint64), least - gram + 1)
        place = (place & U(0xFFFFFFFF)).astype(np.int64)
        first = np.append(0, np.flatnonzero(np.diff(place)) + 1)
        count = np.diff(np.append(first, len(place)))
        anchor = grams[place[first]].view(np.int64)
        around = _mix(_hash(sums, first, first + count + least - 1) ^ ((place[first] - first) * MOST_STARTS + count).astype(np.uint64)).view(np.int64)
        if len(busy) and (hot := busy[np.minimum(np.searchsorted(busy, anchor), len(busy) - 1)] == anchor).any():
            single = np.flatnonzero(np.repeat(hot, count))
            own = _hash(sums, single, single + least).view(np.int64)
            first, count, anchor, around = (np.concatenate([x[~hot], y]) for x, y in ((first, single), (count, np.ones_like(single)), (anchor, own), (around, own)))
        parts.append(np.stack([first + at, count, anchor, around]))
    return np.concatenate(parts, axis=1) if parts else np.empty((4, 0), np.int64)


def unpacked(runs: list[int] | None) -> list[tuple[int, int]]:
    """First start and number of starts of each run."""
    return [divmod(r, MOST_STARTS) for r in runs or ()]


def _batch_runs(batch: pa.RecordBatch, units: Callable[[bytes], np.ndarray], least: int, gram: int, busy: np.ndarray) -> np.ndarray:
    """The runs of all texts of a batch, in order of id, tie and start, below their ids and ties."""
    ids, ties = (batch.column(i).to_numpy() for i in (0, 1))
    order = np.lexsort((ties, ids))
    texts = batch.column(2).to_pylist()
    found = [cut_runs(units(texts[i]), least, gram, busy) for i in order.tolist()]
    each = [f.shape[1] for f in found]
    rows = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
    return np.concatenate([np.repeat(np.stack([ids, ties])[:, order], each, axis=1), rows])


def _busy_anchors(texts: DataFrame, units: Callable[[bytes], np.ndarray], least: int, gram: int) -> np.ndarray:
    """The anchors that are so frequent that their strings are filed one by one.

    Which these are changes the way, not the result, so anchors that are rare within a batch aren't counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, n = np.unique(_batch_runs(batch, units, least, gram, NO_ANCHORS)[4], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[n > 3]), pa.array(n[n > 3])], ["anchor", "n"])

    counts = texts.mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    most = counts.where(F.col("n") > BUSY_ROWS).orderBy(F.desc("n")).limit(MOST_BUSY)
    return np.sort(np.array([r["anchor"] for r in most.select("anchor").collect()], np.int64))


def with_repeated_runs(texts: DataFrame, units: Callable[[bytes], np.ndarray], least: int, gram: int) -> DataFrame:
    """``texts`` (``id``, ``tie``, ``raw`` bytes) with two lists of runs (see ``unpacked``), null where there are none.

    ``repeats``: all these strings also start earlier. ``search``: other
    surroundings of the anchor exist, so the strings have to be compared with
    those filed under the same anchor, which ``anchors`` has for each.
    """
    busy = _busy_anchors(texts, units, least, gram)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _batch_runs(batch, units, least, gram, busy)
            # Of equal runs in a batch only the first one goes on; the others are spread evenly.
            order = np.argsort(rows[5], kind="stable")
            around = rows[5][order]
            head = np.maximum.accumulate(np.where(np.append(True, around[1:] != around[:-1]), np.arange(len(order)), 0)) if len(order) else order
            known = np.zeros(len(order), bool)
            known[order] = (rows[:3, order] != rows[:3, order[head]]).any(axis=0)
            spread = _mix((rows[0] * 31 + rows[1] + rows[2] * 0x10001).view(np.uint64)).view(np.int64)
            rows[4:] = np.where(known, spread, rows[4:])
            yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in (*rows[:2], rows[2] * MOST_STARTS + rows[3], *rows[4:], known))], ["id", "tie", "run", "anchor", "around", "known"])

    filed = texts.mapInArrow(run, f"{KEY}, run long, anchor long, around long, known boolean").repartition("anchor")
    same = W.partitionBy("anchor", "around").orderBy("id", "tie", "run")
    group = W.partitionBy("anchor")
    judged = filed.select(
        "id", "tie", "run", "anchor", (F.col("known") | (F.rank().over(same) > 1)).alias("repeat"), (F.min("around").over(group) != F.max("around").over(group)).alias("varied")
    )
    marks = judged.where("repeat OR varied").groupBy("id", "tie").agg(
        F.collect_list(F.when(F.col("repeat"), F.col("run"))).alias("repeats"),
        F.collect_list(F.when(~F.col("repeat"), F.col("run"))).alias("search"),
        F.collect_list(F.when(~F.col("repeat"), F.col("anchor"))).alias("anchors"),
    )
    return texts.join(marks, ["id", "tie"], "left")

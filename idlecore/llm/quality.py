"""Quality rules for documents: word statistics and compression bands.

How well a text compresses tells how repetitive it is: boilerplate and
generated lists shrink to almost nothing, encoded binaries hardly shrink at
all. A whole text and its fixed-size chunks must each stay within limits that
depend on their length, since short texts always compress worse.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, ratio double, share_bad_chunks double"


@dataclass(frozen=True)
class Bands:
    """Allowed compressed size per byte of text.

    ``lengths`` are the lower ends of the length classes in bytes; texts below
    the first are too short to judge. A text fails when it lies outside its
    class's limits, or more than ``bad_share`` of its chunks do.
    """

    lengths: tuple[int, ...] = (64, 256, 1024, 4096, 16384)
    lowest: tuple[float, ...] = (0.45, 0.38, 0.33, 0.28, 0.24)
    highest: tuple[float, ...] = (1.25, 0.92, 0.82, 0.76, 0.74)
    chunk_bytes: int = 4096
    bad_share: float = 0.25
    level: int = 3

    def allows(self, n_bytes: int, ratio: float) -> bool:
        k = bisect_right(self.lengths, n_bytes) - 1
        return k < 0 or self.lowest[k] <= ratio <= self.highest[k]


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice.

    Windows get exact numbers by joining the numbers of two shorter ones, so
    most texts are done after the first rounds, where nothing repeats.
    """
    if len(words) <= width:
        return 0
    index = {w: i for i, w in enumerate(words)}
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    size = 1
    while size < width:
        step = min(size, width - size)
        distinct, ids = np.unique(ids[:-step] * len(words) + ids[step:], return_inverse=True)
        if len(distinct) == len(ids):
            return 0
        size += step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + width, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def judge(bands: Bands) -> Callable[[str | None], tuple]:
    """A function giving the values of ``MEASURES`` for one text."""
    compressor = zstandard.ZstdCompressor(level=bands.level)

    def shrink(part: memoryview) -> float:
        return len(compressor.compress(part)) / len(part)

    def measure(text: str | None) -> tuple:
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()  # bytes split at exactly the six white-space bytes
        chars = len(text or "") - len(raw) + len(raw.translate(None, SPACE))
        symbols = len(raw) - len(raw.translate(None, SYMBOLS))
        lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
        repeats = repeated_words(words)
        failed = len(words) < 20 or 100 * repeats > 30 * len(words)
        view = memoryview(raw)
        ratio = shrink(view) if raw else 0.0
        chunks = [view[i : i + bands.chunk_bytes] for i in range(0, len(raw), bands.chunk_bytes)]
        bad = sum(not bands.allows(len(c), shrink(c)) for c in chunks) / len(chunks) if len(chunks) > 1 else 0.0
        kept = not failed and bands.allows(len(raw), ratio) and bad <= bands.bad_share
        return len(words), chars, symbols, len(lines) - len(set(lines)), repeats, failed, kept, ratio, bad

    return measure


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bands: Bands = Bands()) -> DataFrame:
    """One row per document: its id and ``MEASURES``.

    A null or empty text has no words and fails. Repeated rows and ids each
    get a row of their own; other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = judge(bands)
        names = [x.split()[0] for x in MEASURES.split(", ")]
        for batch in batches:
            rows = [measure(t) for t in batch.column(1).to_pylist()]
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, *names])

    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {id_type}, {MEASURES}")


def keep_good(docs: DataFrame, text_column: str = "text", bands: Bands = Bands()) -> DataFrame:
    """The documents that pass every rule, with all their columns as they were."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = judge(bands)
        for batch in batches:
            yield batch.filter(pa.array([measure(t)[6] for t in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

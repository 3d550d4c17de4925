"""Records of large delimited text files, read by many tasks at once.

A file is cut into byte ranges. Whether a range starts inside a quoted field,
where line breaks don't end a record, depends on everything before it. So a
first pass works out, for each range, how its quotes change that state, and a
running total over a file's ranges gives the state at each start. The second
pass then finds the first true start of a record in every range and returns
the records that start there, reading past the end of the range for the last.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_BYTES = 32 << 20
MAX_TASKS = 20_000
READ_ON = 1 << 16
BATCH_BYTES = 8 << 20
COMPRESSED = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|xz)$"
# The rest of a quoted field with its closing quote; a doubled quote stands for itself.
QUOTED_REST = re.compile(rb'[^"]*+(?:""[^"]*+)*+"')
LINE_BREAK = re.compile(rb"\n")


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``n_bytes`` of every file under ``path``; no content is read."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.col("length").alias("n_bytes"))


def record_ends(text: bytes, quoted: bool, delimiter: str = ",") -> tuple[list[int], bool]:
    """The positions after the line breaks that end a record, and whether ``text`` ends within quotes.

    ``text`` consists of whole lines and starts inside a quoted field if
    ``quoted``. A quote opens a field only as its first character.
    """
    opening = re.compile(rb'(?:^|(?<=\n)|(?<=' + re.escape(delimiter.encode()) + rb'))"')
    ends: list[int] = []
    at = 0
    while True:
        if quoted:
            rest = QUOTED_REST.match(text, at)
            if rest is None:
                return ends, True
            at = rest.end()
        field = opening.search(text, at)
        ends.extend(m.end() for m in LINE_BREAK.finditer(text, at, field.start() if field else len(text)))
        if field is None:
            return ends, False
        at, quoted = field.end(), True


def lines_from(file: io.BufferedReader, start: int, end: int) -> bytes:
    """The lines that start in ``[start, end)``, whole."""
    at = start
    if start:
        file.seek(start - 1)
        at += len(file.readline()) - 1
        if at >= end:
            return b""
    text = file.read(end - at)
    return text if text.endswith(b"\n") else text + file.readline()


def records_from(file: io.BufferedReader, start: int, end: int, quoted: bool, delimiter: str = ",") -> Iterator[bytes]:
    """The records that start in ``[start, end)``, without their line breaks; ``quoted`` is the state there."""
    text = lines_from(file, start, end)
    ends, still_open = record_ends(text, quoted, delimiter)
    if quoted and not ends:
        return
    at = ends.pop(0) if quoted else 0
    for stop in ends:
        yield text[at:stop].removesuffix(b"\n").removesuffix(b"\r")
        at = stop
    last = [text[at:]]
    while still_open and (more := file.read(READ_ON) + file.readline()):
        ends, still_open = record_ends(more, True, delimiter)
        last.append(more[: ends[0]] if ends else more)
        still_open = still_open and not ends
    if last[0]:
        yield b"".join(last).removesuffix(b"\n").removesuffix(b"\r")


def _open(address: str) -> io.BufferedReader:
    store, path = fs.FileSystem.from_uri(quote(re.sub(r"^file:/+", "file:///", address), safe=":/@"))
    return io.BufferedReader(store.open_input_file(path), READ_ON)


def read_text_records(files: DataFrame, delimiter: str = ",", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The text of every record (``record``) after the header line of each file (``file``, ``n_bytes``).

    Empty lines are passed over. Each task holds one range and, if it ends
    within one, the rest of a record.
    """

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (r for batch in batches for r in batch.to_pylist()):
            with _open(part["file"]) as file:
                text = lines_from(file, part["start"], part["start"] + range_bytes)
            after = [record_ends(text, quoted, delimiter)[1] if text else quoted for quoted in (False, True)]
            yield pa.RecordBatch.from_pylist([{**part, "from_plain": after[0], "from_quoted": after[1]}])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (r for batch in batches for r in batch.to_pylist()):
            found, size = [], 0
            with _open(part["file"]) as file:
                for i, record in enumerate(records_from(file, part["start"], part["start"] + range_bytes, part["quoted"], delimiter)):
                    if not record or (i == 0 and part["start"] == 0):
                        continue
                    found.append(record.decode("utf-8", "replace"))
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pydict({"record": found})
                        found, size = [], 0
            if found:
                yield pa.RecordBatch.from_pydict({"record": found})

    n = files.agg(F.sum(F.ceil(F.col("n_bytes") / range_bytes))).first()[0] or 1
    tasks = min(int(n), MAX_TASKS)
    ranges = files.where("n_bytes > 0").select("file", F.explode(F.expr(f"sequence(0L, n_bytes - 1, {range_bytes}L)")).alias("start"))
    effects = ranges.repartition(tasks).mapInArrow(changes, "file string, start long, from_plain boolean, from_quoted boolean")
    # A range either sets the state, whatever it was before, or keeps or swaps it.
    in_file = Window.partitionBy("file").orderBy("start")
    swaps = F.sum((F.col("from_plain") & ~F.col("from_quoted")).cast("int")).over(in_file)
    sets = F.when(F.col("from_plain") == F.col("from_quoted"), F.struct("from_plain", "swaps"))
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    states = effects.withColumn("swaps", swaps).select(
        "file", "start", F.last(sets, True).over(before).alias("set"), F.coalesce(F.lag("swaps").over(in_file), F.lit(0)).alias("n")
    )
    swapped = (F.col("n") - F.coalesce("set.swaps", F.lit(0))) % 2 == 1
    quoted = F.coalesce("set.from_plain", F.lit(False)) != swapped
    return states.select("file", "start", quoted.alias("quoted")).repartition(tasks).mapInArrow(records, "record string")

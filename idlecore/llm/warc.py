"""Web archives (WARC 1.1): writing pages, and reading large files in parallel.

Every record is a gzip member of its own. A file can therefore be read in
byte ranges: a task looks for the gzip magic in its range, accepts a place
only if the data there unpacks to a WARC header, and owns all records that
start in its range, reading past the end for the last one.
"""

from __future__ import annotations

import base64
import datetime
import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlecore.llm.storage import attempt_name, materialize, open_store

MAGIC = b"\x1f\x8b\x08"
FILES = "file string, n_bytes long, n_records long"
BLOCK = 1 << 20
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def _record(page_id: int | None, url: str | None, html: str | None, sha1: str, original: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", " ", url) if url is not None else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": None if original is None else name(original),
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds each page's payload digest and, for a repeated payload, the page it revisits.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one
    with the largest id is the original; rows that repeat its id are too.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("sha1"))
    narrow = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload.cast("binary")).alias("sha1"))
    repeated = narrow.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return hashed.join(repeated, "sha1", "left").withColumn(
        "original", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    )


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, level: int = 1) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives and returns the list of files.

    A null html is an empty payload. A payload seen before becomes a revisit
    record without a body, which names the original and keeps the digest and
    the length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/{attempt_name('pages')}.warc.gz"
        store, path = open_store(name)
        store.create_dir(os.path.dirname(path))
        date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        size = count = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                    record = _record(row["page_id"], row["url"], row["html"], row["sha1"], row["original"], date)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    size, count = size + len(member), count + 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size]), pa.array([count])], ["file", "n_bytes", "n_records"])

    return materialize(with_originals(pages, least_bytes).mapInArrow(run, FILES), f"{folder}/files")


class Window:
    """Reads a file forward and keeps only the part still needed."""

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self.file, self.at, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        new = self.file.read(BLOCK)
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.at, self.data = self.at + n, self.data[n:]


def _is_record(window: Window) -> bool:
    """Whether the window starts with a gzip member holding a WARC record."""
    while len(window.data) < 4096 and window.more():
        pass
    try:
        return zlib.decompressobj(31).decompress(window.data[:4096], 64).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _unpack(window: Window) -> bytes:
    """The member at the window's start, which is then passed over."""
    unpacker, parts = zlib.decompressobj(31), []
    while True:
        data = window.data
        parts.append(unpacker.decompress(data))
        window.skip(len(data) - len(unpacker.unused_data))
        if unpacker.eof:
            return b"".join(parts)
        if not window.more():
            raise EOFError(f"the record before byte {window.at} isn't complete")


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start in bytes ``start`` to ``end`` of an archive."""
    window = Window(file, start)
    while window.at < end:
        while len(window.data) < len(MAGIC) and window.more():
            pass
        found = window.data.find(MAGIC)
        if found < 0:
            if len(window.data) < len(MAGIC):
                return
            window.skip(len(window.data) - len(MAGIC) + 1)
            continue
        window.skip(found)
        if window.at >= end:
            return
        if _is_record(window):
            yield _unpack(window)
        else:
            window.skip(1)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """The record's fields by lower-case name, the HTTP header, and the payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    http, _, payload = block[: int(fields.get("content-length", len(block)))].partition(b"\r\n\r\n")
    return fields, http, payload


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_warc(files: DataFrame, range_bytes: int = 16 << 20, with_payload: bool = False) -> DataFrame:
    """Every page record of the listed files (``file``, ``n_bytes``), in ranges of ``range_bytes``.

    For revisits, ``refers_to`` is the page with the payload, and digest and
    length are those of that payload. ``with_payload`` adds its bytes, null
    for revisits. Records other than responses and revisits are passed over.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (r for batch in batches for r in batch.to_pylist()):
            rows: list[tuple] = []
            size = 0
            store, path = open_store(part["file"])
            with store.open_input_file(path) as file:
                for record in records_in(file, part["start"], part["start"] + range_bytes):
                    fields, http, payload = parse_record(record)
                    if fields.get("warc-type") not in ("response", "revisit"):
                        continue
                    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
                    revisit = fields["warc-type"] == "revisit"
                    rows.append(
                        (
                            _page(fields.get("warc-record-id")),
                            fields.get("warc-target-uri"),
                            fields["warc-type"],
                            _page(fields.get("warc-refers-to")),
                            fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                            int(length[1]) if length else len(payload),
                            None if revisit or not with_payload else payload,
                        )
                    )
                    size += len(payload) * with_payload + 200
                    if size > BLOCK * 8:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    schema = RECORDS + ", payload binary" * with_payload
    names = [f.split()[0] for f in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t, _ in zip(zip(*rows, strict=True), types, names, strict=False)], names)

    ranges = files.where("n_bytes > 0").select("file", F.explode(F.expr(f"sequence(0L, n_bytes - 1, {range_bytes}L)")).alias("start"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, schema)  # a task for each range

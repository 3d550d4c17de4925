"""Text exports read in byte ranges equal the same files read whole, wherever the ranges are cut."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from builders import job, records
from conftest import rows_of
from idlecore.sources.tables import read_job_records, write_job_records_csv
from idlecore.sources.text_ranges import lines_from, record_ends, records_from

FIELD = st.text(alphabet='a,"\n é', max_size=6)


def in_ranges(data: bytes, size: int) -> list[bytes]:
    """All records, with the quoting state carried from range to range."""
    found, quoted = [], False
    for start in range(0, len(data), size):
        found += records_from(io.BufferedReader(io.BytesIO(data)), start, start + size, quoted)
        text = lines_from(io.BufferedReader(io.BytesIO(data)), start, start + size)
        quoted = record_ends(text, quoted)[1] if text else quoted
    return found


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=2, max_size=3), max_size=6), st.integers(1, 40), st.booleans())
def test_records_at_any_cut(rows, size, last_break):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    text = out.getvalue() if last_break else out.getvalue().removesuffix("\n")
    got = [next(csv.reader(io.StringIO(r.decode(), newline=""))) for r in in_ranges(text.encode(), size)]
    assert got == rows


@pytest.mark.parametrize("range_bytes", [700, 5000, 1 << 20])
def test_export_read_in_ranges(spark, scratch, range_bytes):
    # Made-up export rows for the test: text with line breaks, quotes and delimiters.
    rows = [job(str(i), comment=f'line {i}\n"second", {"x" * (i * 37 % 900)}\n\n', submit_line='--wrap="a b"' if i % 3 else None) for i in range(60)]
    rows.append(job("long", comment="many\nlines\n" * 600))
    table = records(spark, rows)
    write_job_records_csv(table.coalesce(1), f"{scratch}/export")
    back = read_job_records(spark, f"{scratch}/export", "csv", range_bytes=range_bytes)
    assert rows_of(back) == rows_of(table)
    if range_bytes == 5000:
        assert back.rdd.getNumPartitions() > 5


def test_compressed_and_empty_exports(spark, scratch):
    table = records(spark, [job("1", comment="a\nb"), job("2")])
    table.write.option("header", True).option("escape", '"').option("compression", "gzip").csv(f"{scratch}/zipped")
    assert rows_of(read_job_records(spark, f"{scratch}/zipped", "csv")) == rows_of(table)
    with open(f"{scratch}/only header.csv", "w") as file:
        file.write("job_id,elapsed_s\n")
    assert read_job_records(spark, f"{scratch}/only header.csv", "csv").count() == 0

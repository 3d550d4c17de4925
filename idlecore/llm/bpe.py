"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that tasks split into pre-tokens
independently. A chunk may start inside a pre-token, but its boundaries soon
fall in step with those of the chunk before; the first boundary that both see
in their overlap, and that has no white space before it, is where the text can
be cut without changing its tokens.
The pieces between such cuts are encoded in parallel and joined again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Boundaries this near a chunk's end may depend on the text after it.
GUARD = 16


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes (under 1 MB), which go to the tasks with their code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def _in_parts(batches: Iterator[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _boundaries(pattern: str, chunk: int, overlap: int):
    """For each chunk, its boundaries in the overlap with the chunk before and with the chunk after."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in _in_parts(batches):
            before, after = [], []
            for text in batch.column("piece").to_pylist():
                starts = np.fromiter((m.start() for m in split.finditer(text)), np.int32)
                starts = starts[starts < len(text) - GUARD]
                before.append(starts[starts < overlap])
                # White space before a cut would be split as at the text's end, where it is one pre-token.
                after.append(np.array([s - chunk for s in starts[starts >= chunk].tolist() if not text[s - 1].isspace()], np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(before, pa.list_(pa.int32())), pa.array(after, pa.list_(pa.int32()))],
                [*batch.schema.names, "before", "after"],
            )

    return run


def _encode(ranks: bytes, pattern: str, place: int):
    """Replaces the text column at ``place`` by its token ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks, pattern)
        for batch in _in_parts(batches):
            ids = [np.array(bpe.encode_ordinary(t or ""), "<u4").tobytes() for t in batch.column(place).to_pylist()]
            columns = [*batch.columns[:place], pa.array(ids, pa.binary()), *batch.columns[place + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:place], "ids", *batch.schema.names[place + 1 :]])

    return run


def _encoded(texts: DataFrame, column: str, ranks: bytes, pattern: str) -> DataFrame:
    place = texts.columns.index(column)
    fields = [T.StructField("ids", T.BinaryType()) if i == place else f for i, f in enumerate(texts.schema.fields)]
    return texts.mapInArrow(_encode(ranks, pattern, place), T.StructType(fields))


def encode_long_texts(texts: DataFrame, ranks: bytes, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``digest`` and ``ids`` of each distinct text in ``texts`` (columns ``digest`` and ``text``)."""
    last = F.greatest(F.lit(0), F.ceil((F.length("text") - overlap) / chunk) - 1)
    chunks = (
        texts.select("digest", "text", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("k"))
        .select("digest", "k", F.expr(f"substring(text, k * {chunk} + 1, {chunk + overlap})").alias("piece"))
        .dropDuplicates(["digest", "k"])
    )
    bounds = "digest string, k int, piece string, before array<int>, after array<int>"
    order = W.partitionBy("digest").orderBy("k")
    cut = F.array_min(F.array_intersect("after", F.lead("before").over(order)))
    cuts = (
        chunks.mapInArrow(_boundaries(pattern, chunk, overlap), bounds)
        .withColumns({"cut": cut, "more": F.lead("k").over(order).isNotNull()})
        .withColumn("start", F.coalesce(F.lag("cut").over(order), F.lit(0)))
        .withColumn("apart", F.max(F.col("more") & F.col("cut").isNull()).over(W.partitionBy("digest")))
    )
    end = F.when(F.col("more"), F.col("cut") + chunk).otherwise(F.length("piece"))
    pieces = cuts.where(~F.col("apart")).select("digest", "k", F.substring("piece", F.col("start") + 1, end - F.col("start")).alias("piece"))
    joined = F.expr("array_join(transform(array_sort(collect_list(struct(k, ids))), x -> hex(x.ids)), '')")
    stitched = _encoded(pieces, "piece", ranks, pattern).groupBy("digest").agg(F.unhex(joined).alias("ids"))
    unbroken = cuts.where("apart").select("digest").distinct()
    whole = texts.dropDuplicates(["digest"]).join(unbroken, "digest", "left_semi").select("digest", "text")
    return stitched.unionByName(_encoded(whole, "text", ranks, pattern))


def encode_texts(
    docs: DataFrame, ranks: bytes, text_column: str = "text", pattern: str = PATTERN, chunk: int = 32768, overlap: int = 2048
) -> DataFrame:
    """Replaces the text column by ``ids``: the text's tokens as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no tokens; repeated rows are all
    returned; a text without a common boundary in an overlap (one pre-token
    longer than ``overlap`` characters) is encoded in one piece. A column
    named ``ids`` of the input is replaced.
    """
    docs = docs.drop("ids")
    text = F.col(text_column)
    others = [c for c in docs.columns if c != text_column]
    is_long = F.length(text) > chunk + overlap
    short = _encoded(docs.where(~F.coalesce(is_long, F.lit(False))), text_column, ranks, pattern)
    long = docs.where(is_long).withColumn("__digest", F.sha2(text, 256))
    ids = encode_long_texts(long.select(F.col("__digest").alias("digest"), text.alias("text")), ranks, pattern, chunk, overlap)
    back = long.drop(text_column).join(ids.withColumnRenamed("digest", "__digest"), "__digest").select(*others, "ids")
    return short.select(*others, "ids").unionByName(back)


def decode_ids(encoded: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Adds ``decoded``, the bytes that the tokens in ``ids`` stand for."""
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks, pattern)
        for batch in _in_parts(batches):
            raw = [bpe.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)

"""Token files for training: flat unsigned integers plus 64-bit document offsets.

Each file pair holds a range of documents in ascending order of id:
``<name>.bin`` has nothing but token ids (16 bits each where the vocabulary
allows, else 32), ``<name>.idx`` has a little-endian int64 pair (end offset,
document id) per document. A trainer can memory-map both. A file knows only
its own counts; where it starts in the whole corpus is the sum of the counts
of the files before it, so no task waits for another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from idlecore.llm.storage import attempt_name, materialize, open_store

FILES = "part int, file string, width int, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
#: Stands for a null document id in an index file.
NO_ID = np.iinfo(np.int64).min
READ_BYTES = 8 << 20


class WordCache:
    """Encodes texts word by word, sending each new word to the tokenizer once.

    In a byte-level vocabulary a space always starts a new pre-token when
    single spaces separate words, so the tokens of such a text are those of
    its words in turn. Other texts go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str, most: int = 700_000) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}
        self.most = most

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.type) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, new: list[str]) -> None:
        ids = self.encode([" " + " ".join(new)])[0]
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(new):
            raise ValueError("the tokenizer doesn't start a token at each space; it isn't a byte-level one")
        raw, ends = ids.tobytes(), (np.append(starts, len(ids)) * self.type.itemsize).tolist()
        self.words.update((w, raw[a:b]) for w, a, b in zip(new, ends, ends[1:], strict=False))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as bytes of ``type``."""
        if len(self.words) > self.most:
            self.words.clear()
        first, rest = zip(*((w[0], w[1:]) for w in (t.split(" ") for t in texts)), strict=True) if texts else ((), ())
        # A word that is empty or ends in white space shows that a space has white space beside it.
        new = [w for w in set().union(*rest).difference(self.words) if w and not w[0].isspace() and not w[-1].isspace()]
        for i in range(0, len(new), 20_000):
            self.learn(new[i : i + 20_000])
        known = self.words.__getitem__
        encoded: list[bytes] = []
        for text, word, start, words in zip(texts, first, self.encode(list(first)), rest, strict=True):
            if words and (not word or word[-1].isspace()):
                encoded.append(self.encode([text])[0].tobytes())
                continue
            try:
                encoded.append(start.tobytes() + b"".join(map(known, words)))
            except KeyError:
                encoded.append(self.encode([text])[0].tobytes())
        return encoded


@lru_cache(maxsize=1)
def word_cache(tokenizer_json: str) -> WordCache:
    return WordCache(tokenizer_json)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text (under 2 MB), which goes to the tasks with their code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes ``docs`` into token files in ``folder`` and returns the list of files.

    Documents are in ascending order of id, nulls first; rows with the same
    id follow each other. A null text counts as empty, and ``end_id`` closes
    every document. The list has a row per file: its place, address, width of
    an id in bytes, documents, tokens, and ``base``, the tokens of all files
    before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer_json)
        end = np.array([end_id], cache.type).tobytes()
        name = f"{folder}/{attempt_name('tokens')}"
        store, path = open_store(name)
        store.create_dir(os.path.dirname(path))
        total = documents = 0
        with store.open_output_stream(f"{path}.bin") as tokens, store.open_output_stream(f"{path}.idx") as index:
            for batch in batches:
                ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                encoded = cache.encode_all([t or "" for t in batch.column(1).to_pylist()])
                ends = total + np.cumsum([len(x) // cache.type.itemsize + 1 for x in encoded])
                tokens.write(end.join([*encoded, b""]))
                index.write(np.column_stack([ends, ids]).astype("<i8").tobytes())
                total, documents = int(ends[-1]) if len(ends) else total, documents + len(encoded)
        row = [TaskContext.get().partitionId()], [name], [cache.type.itemsize], [documents], [total]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
            [f.split()[0] for f in FILES.split(", ")],
        )

    tie = F.xxhash64(text_column)
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), tie.alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    files = materialize(ordered.select("doc_id", "text").mapInArrow(run, FILES), f"{folder}/files")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per file
    return files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str) -> pa.NativeFile:
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files.

    ``start`` is the number of tokens of all documents before it, and ``ids``
    holds its tokens as little-endian unsigned 32-bit integers. An empty list
    of files has no documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            if not row["n_docs"]:
                continue
            store, path = open_store(row["file"])
            with _mapped(store, f"{path}.idx") as f:
                ends, ids = np.frombuffer(f.read(), "<i8").reshape(-1, 2).T
            starts = np.append(0, ends[:-1])
            first = 0
            with _mapped(store, f"{path}.bin") as f:
                while first < len(ends):
                    most = starts[first] + READ_BYTES // row["width"]
                    last = max(first + 1, int(np.searchsorted(ends, most, "right")))
                    f.seek(int(starts[first]) * row["width"])
                    raw = f.read(int(ends[last - 1] - starts[first]) * row["width"])
                    tokens = np.frombuffer(raw, f"<u{row['width']}").astype("<u4")
                    edges = np.append(0, ends[first:last] - starts[first])
                    data = pa.Array.from_buffers(
                        pa.large_binary(), last - first, [None, pa.py_buffer((edges * 4).astype("<i8")), pa.py_buffer(tokens)]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[first:last], mask=ids[first:last] == NO_ID),
                            pa.array(starts[first:last] + row["base"]),
                            pa.array(np.diff(edges)),
                            data.cast(pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = last

    return files.repartition(max(1, files.count())).mapInArrow(run, DOCUMENTS)  # a task for each file

"""Near-duplicate texts: a similarity join on word n-grams.

Each text gets several short signatures of minimum hashes. Texts meet when one
of these is equal; all have the greatest length at which a pair at the
threshold still meets with the wanted probability. Texts that may be connected
through such meetings are then compared exactly, each with all others. Equal
texts are compared once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlecore.llm.storage import attempt_name, materialize, open_store, working_folder

CLASSES = "text_id binary, class_id binary, n_links long"
#: A block has about so many texts, and so many n-grams in all, at most.
BLOCK, BLOCK_GRAMS = 1024, 1 << 20
#: N-grams are compared so many at a time.
COLUMNS = 4096
#: Pairs of blocks are dealt to so many tasks at most.
MOST_TASKS = 20_000


@dataclass(frozen=True)
class Forest:
    """A text's n-grams of ``words`` words; pairs of at least ``threshold`` are wanted with probability ``recall``."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.98
    trees: int = 20
    longest: int = 12

    def prefix(self) -> int:
        """The longest prefix with the wanted recall, found by shortening the full signature."""
        length = self.longest
        while length > 1 and 1 - (1 - self.threshold**length) ** self.trees < self.recall:
            length -= 1
        return length


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram, an empty one has none.

    Words are what white space separates, in lower case. PySpark gives all its
    workers the same hash seed, so equal words have equal hashes everywhere.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    index = {w: hash(w) for w in set(words)}
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words)).view(np.uint64)
    size = min(size, len(ids))
    mixed = np.zeros(len(ids) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ ids[i : len(ids) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Of all 32-bit numbers: flip some bits, then multiply by an odd number."""
    numbers = np.random.default_rng(7).integers(0, 1 << 32, (2, count, 1), np.uint32)
    return numbers[0], numbers[1] | np.uint32(1)


def tree_labels(grams: np.ndarray, trees: int, length: int) -> np.ndarray:
    """One hash per tree of the first ``length`` minimum hashes of the text's signature there."""
    flips, factors = _permutations(trees * length)
    small = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(trees * length, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(small), 1024):  # what fits the processor's cache
        permuted = small[i : i + 1024] ^ flips
        permuted *= factors
        np.minimum(least, permuted.min(axis=1), out=least)
    labels = np.arange(trees, dtype=np.uint64)
    for column in least.reshape(trees, length).T:
        labels = (labels ^ column.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        labels ^= labels >> np.uint64(32)
    return labels.view(np.int64)


def with_labels(texts: DataFrame, forest: Forest) -> DataFrame:
    """``text_id``, the number of n-grams and the ``labels`` of every text that has words."""
    length = forest.prefix()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, labels = [], [], []
            for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams = shingles(text, forest.words)
                if len(grams):
                    ids.append(text_id)
                    sizes.append(len(grams))
                    labels.append(tree_labels(grams, forest.trees, length))
            columns = [pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(labels, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "n_grams", "labels"])

    return texts.mapInArrow(run, "text_id binary, n_grams long, labels array<bigint>")


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, from edges ``a``, ``b``.

    Alternates the two steps of star contraction, which needs a number of
    rounds that grows only with the logarithm of the graph's size. Every
    round is written to the shared folder.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), f"{folder}/links")
    mark, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        # Larger neighbours of each node now point to its least neighbour.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(low, "a").select(F.greatest("b", "root").alias("a"), F.col("root").alias("b")).where("a <> b").unionByName(low.select("a", F.col("root").alias("b"))).distinct()
        links = materialize(small, f"{folder}/links-{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == mark:
            roots = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
        mark, turn = state, turn + 1


def linked(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which texts of ``left`` and ``right``, given as n-grams, have at least the threshold's similarity.

    N-grams that several texts have become columns of two matrices, whose
    product counts what each pair shares, some columns at a time.
    """
    sizes = [np.array([len(g) for g in side]) for side in (left, right)]
    flat = [np.concatenate(side) for side in (left, right)]
    if left is right:
        grams, n = np.unique(flat[0], return_counts=True)
        grams = grams[n > 1]
    else:
        grams = np.intersect1d(np.unique(flat[0]), np.unique(flat[1]), assume_unique=True)
    shared = np.zeros((len(left), len(right)))
    if len(grams):
        entries = []
        for values, size in zip(flat, sizes, strict=True):
            column = np.minimum(np.searchsorted(grams, values), len(grams) - 1)
            known = grams[column] == values
            column, row = column[known], np.repeat(np.arange(len(size)), size)[known]
            order = np.argsort(column, kind="stable")
            entries.append((column[order], row[order]))
        for start in range(0, len(grams), COLUMNS):
            parts = []
            for (column, row), size in zip(entries, sizes, strict=True):
                i, j = np.searchsorted(column, (start, start + COLUMNS))
                part = np.zeros((len(size), min(COLUMNS, len(grams) - start)), np.float32)
                part[row[i:j], column[i:j] - start] = 1
                parts.append(part)
            shared += parts[0] @ parts[1].T
    total = sizes[0][:, None] + sizes[1][None, :]
    return shared >= threshold * (total - shared) - 1e-9


def link_classes(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The first member of each text's class, and with how many others each is linked.

    Compares the texts of ``left`` with those of ``right``, or, if both are the
    same list, with each other. Results are in the order of the texts, those
    of ``left`` first. Of the links only their number and the classes stay.
    """
    near = linked(left, right, threshold)
    if left is right:
        np.fill_diagonal(near, False)
        links, shift = near.sum(axis=1), 0
    else:
        links, shift = np.concatenate([near.sum(axis=1), near.sum(axis=0)]), len(left)
    owner = np.arange(len(links))
    for one in np.flatnonzero(near.any(axis=1)):
        classes = np.unique(owner[np.append(shift + np.flatnonzero(near[one]), one)])
        if len(classes) > 1:
            owner[np.isin(owner, classes)] = classes[0]
    return owner, links


def _found(ids: list[bytes], owner: np.ndarray, links: np.ndarray) -> list[tuple]:
    return [(ids[i], ids[owner[i]], int(links[i])) for i in np.flatnonzero(links)]


def _columns(rows: list[tuple], *types: pa.DataType) -> list[pa.Array]:
    return [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]


def _store_block(folder: str, ids: list[bytes], grams: list[np.ndarray]) -> str:
    """Writes the texts' n-grams to a new file and returns its address."""
    name = f"{folder}/{attempt_name('block')}-{uuid.uuid4().hex[:12]}"
    store, path = open_store(name)
    store.create_dir(os.path.dirname(path))
    table = pa.table([pa.array(ids, pa.binary()), pa.array([g.tobytes() for g in grams], pa.binary())], ["text_id", "grams"])
    with store.open_output_stream(path) as f, pa.ipc.new_file(f, table.schema) as out:
        out.write_table(table)
    return name


def _read_block(name: str) -> tuple[list[bytes], list[np.ndarray]]:
    store, path = open_store(name)
    with store.open_input_file(path) as f:
        table = pa.ipc.open_file(f).read_all()
    return table.column(0).to_pylist(), [np.frombuffer(g, np.uint64) for g in table.column(1).to_pylist()]


def join_blocks(blocks: DataFrame, folder: str, threshold: float) -> DataFrame:
    """The ``CLASSES`` of texts in stored blocks (``root``, ``file``): all pairs of blocks of a group are compared, each by itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids, left = _read_block(one)
                right = left
                if other != one:
                    more, right = _read_block(other)
                    ids += more
                rows = _found(ids, *link_classes(left, right, threshold))
                yield pa.RecordBatch.from_arrays(_columns(rows, pa.binary(), pa.binary(), pa.int64()), ["text_id", "class_id", "n_links"])

    pairs = blocks.select("root", F.col("file").alias("one")).join(blocks.select("root", F.col("file").alias("other")), "root").where("one <= other")
    pairs = materialize(pairs.select("one", "other"), f"{folder}/pairs")
    found = materialize(pairs.repartition(min(pairs.count(), MOST_TASKS)).mapInArrow(run, CLASSES), f"{folder}/joined")
    a, b = F.xxhash64("text_id"), F.xxhash64("class_id")
    roots = connected(found.select(a.alias("a"), b.alias("b")), f"{folder}/classes-of-blocks")
    counted = found.groupBy("text_id").agg(F.sum("n_links").alias("n_links")).join(roots, a == F.col("node"))
    first = counted.groupBy("root").agg(F.min("text_id").alias("class_id"))
    return counted.join(first, "root").select("text_id", "class_id", "n_links")


def similar_texts(texts: DataFrame, folder: str, forest: Forest = Forest()) -> DataFrame:
    """``text_id``, ``class_id`` (a text_id) and ``n_links`` of the texts with a near duplicate.

    ``texts`` has ``text_id`` (binary, equal for equal texts) and ``text``. A
    group of texts that may be connected is compared in one task if it is
    small; a larger one is dealt into blocks that are stored and compared
    pair by pair, so no task holds more than two blocks.
    """
    labelled = materialize(with_labels(texts, forest), f"{folder}/labels").dropDuplicates(["text_id"])
    node = F.xxhash64("text_id")
    placed = labelled.select(node.alias("node"), F.explode("labels").alias("label"))
    hubs = placed.groupBy("label").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub <> other").drop("other")
    groups = connected(placed.join(hubs, "label").select(F.col("node").alias("a"), F.col("hub").alias("b")), f"{folder}/groups")
    members = materialize(labelled.join(groups, node == F.col("node")).select("text_id", "n_grams", "root"), f"{folder}/members")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_grams") / BLOCK_GRAMS))
    large = members.groupBy("root").agg(needed.alias("n_blocks")).where("n_blocks > 1")
    dealt = members.join(F.broadcast(large), "root", "left").select("text_id", "root", F.expr("pmod(xxhash64(text_id, 1), n_blocks)").alias("block"))
    gathered = texts.dropDuplicates(["text_id"]).join(dealt, "text_id").select("root", "block", "text_id", "text")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("text_id")
        ids = table.column("text_id").to_pylist()
        grams = [shingles(t.as_py(), forest.words) for t in table.column("text")]
        if table.column("block")[0].as_py() is None:
            rows = [(*r, None, None) for r in _found(ids, *link_classes(grams, grams, forest.threshold))]
        else:
            rows = [(None, None, None, table.column("root")[0].as_py(), _store_block(f"{folder}/blocks", ids, grams))]
        return pa.table(_columns(rows, pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string()), ["text_id", "class_id", "n_links", "root", "file"])

    done = materialize(gathered.groupBy("root", "block").applyInArrow(run, f"{CLASSES}, root long, file string"), f"{folder}/classes")
    classes, blocks = done.where("file IS NULL").select("text_id", "class_id", "n_links"), done.where("file IS NOT NULL").select("root", "file")
    return classes if blocks.isEmpty() else classes.unionByName(join_blocks(blocks, folder, forest.threshold))


def _text_id(text: str = "text") -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def near_duplicates(docs: DataFrame, forest: Forest = Forest(), id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, ``class_id``, ``n_copies`` and ``n_links``.

    ``class_id`` is the least id in the document's class: all documents that
    are connected by a Jaccard similarity of at least the threshold, equal
    texts included. ``n_copies`` counts the rows with the same text, and
    ``n_links`` the different texts that are so similar to this one. Null and
    empty texts are copies of each other and similar to nothing else.
    """
    folder = working_folder(docs.sparkSession, "jaccard")
    own = docs.select(F.col(id_column).alias("doc_id"), _text_id().alias("text_id"))
    texts = docs.select(_text_id().alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    classes = similar_texts(texts, folder, forest)
    copies = own.groupBy("text_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("n_copies"))
    known = copies.join(classes, "text_id", "left").withColumn("class", F.coalesce("class_id", "text_id")).drop("class_id")
    least = known.groupBy("class").agg(F.min("least").alias("class_id"))
    named = known.join(least, "class").select("text_id", "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return own.join(named, "text_id").select(F.col("doc_id").alias(id_column), "class_id", "n_copies", "n_links")


def keep_one_of_each(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """One document of each class, that with the least id, with all its columns.

    Of rows that repeat this id, one with the text of least digest stays; if
    no id of a class is known, one of its rows stays.
    """
    folder = working_folder(docs.sparkSession, "jaccard")
    texts = docs.select(_text_id().alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    classes = similar_texts(texts, folder, forest)
    own = docs.select("doc_id", _text_id().alias("text_id")).groupBy("text_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")).alias("first"))
    ranked = own.join(classes, "text_id", "left").select(F.coalesce("class_id", "text_id").alias("class"), F.struct("first.unknown", "first.doc_id", "text_id").alias("rank"))
    kept = ranked.groupBy("class").agg(F.min("rank").alias("rank")).select(F.col("rank.doc_id").alias("__id"), F.col("rank.text_id").alias("__text"))
    return (
        docs.withColumn("__own", _text_id())
        .join(kept, (F.col("__own") == F.col("__text")) & F.col("__id").eqNullSafe(F.col("doc_id")), "left_semi")
        .dropDuplicates(["doc_id", "__own"])
        .drop("__own")
    )

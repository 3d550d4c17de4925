"""A manifest that proves which documents a dataset holds, without the dataset at hand.

Every document's digest is a leaf of a hash tree, one tree per language, and
the languages' roots are the leaves of a last tree. Whoever knows the root can
check a single document with the digests beside its path.

The trees are built in blocks of a few levels. A block's nodes are stored in
van Emde Boas order: the levels are split at half height, the upper part comes
first, then each subtree below it, all arranged in the same way. Nodes of a
path so lie close together whatever the size of a page or cache line, and
their places follow from arithmetic, without pointers. The roots of the blocks
are the leaves of the next layer of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from idlecore.llm.storage import materialize

FAN = 8
#: Leaves of a full block, which has five levels.
LEAVES = FAN**4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<left: string, right: string>>"
NODE = "tree string, place long, size long, digest string"


def nodes(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes lie in their block: ``depth`` steps below its root, ``index`` counted from the left."""
    place = np.zeros_like(index)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
        else:
            width = FAN ** (depth - top)
            place = place + nodes(top) + index // width * nodes(levels - top)
            index, depth, levels = index % width, depth - top, levels - top
    return place


def height(leaves: int, size: int, full: int) -> int:
    """Levels of a block; only the one at the top of its tree may be lower than the others."""
    levels = 1
    while FAN ** (levels - 1) < (leaves if size <= full else full):
        levels += 1
    return levels


def _rows(leaves: int, levels: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level, from the leaves up: its depth and the indexes of its nodes."""
    for depth in range(levels - 1, -1, -1):
        yield depth, np.arange(-(-leaves // FAN ** (levels - 1 - depth)))


def build_block(digests: list[str], size: int, full: int) -> bytes:
    """The nodes above and including ``digests``, at their addresses; places without a node are zero."""
    levels = height(len(digests), size, full)
    block = np.zeros((nodes(levels), 32), np.uint8)
    text = "".join(digests)
    for depth, index in _rows(len(digests), levels):
        block[address(depth, index, levels)] = np.frombuffer(bytes.fromhex(text), np.uint8).reshape(-1, 32)
        text = "".join(sha256(text[i : i + 64 * FAN].encode()).hexdigest() for i in range(0, len(text), 64 * FAN))
    return block.tobytes()


def siblings(stored: bytes, leaves: int, size: int, full: int, places: list[int]) -> list[list[dict]]:
    """For each leaf: the digests left and right of its path, level by level, up to the block's root."""
    levels = height(leaves, size, full)
    block = np.frombuffer(stored, np.uint8).reshape(-1, 32)
    texts = [block[address(depth, index, levels)].tobytes().hex() for depth, index in _rows(leaves, levels) if depth]
    paths = []
    for place in places:
        path = []
        for text in texts:
            run = text[place // FAN * FAN * 64 :][: FAN * 64]
            own = place % FAN * 64
            path.append({"left": run[:own], "right": run[own + 64 :]})
            place //= FAN
        paths.append(path)
    return paths


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """A document's digest: each field as its length in bytes, a colon and its value, or ``-`` if null."""
    text = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their place in their tree by ``order``, and the tree's size.

    They are sorted in ranges, and each range's first place is a sum over the ranges before.
    """
    keys = [F.asc_nulls_first(c) for c in ("tree", *order)]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = materialize(ranges.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), folder)
    sizes = stored.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("start"))
    tree = W.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    bases = sizes.select("tree", "part", (before - F.col("start")).alias("base"), F.sum("n").over(tree).alias("size"))
    return stored.join(bases, ["tree", "part"]).withColumn("place", F.col("at") + F.col("base")).drop("part", "at", "base")


def _build(full: int):
    types = [("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string()), ("leaves", pa.int64()), ("below", pa.int64()), ("nodes", pa.binary())]

    def run(group: pa.Table) -> pa.Table:
        rows = group.sort_by("place").to_pydict()
        size = rows["size"][0]
        block = build_block(rows["digest"], size, full)
        row = (rows["tree"][0], rows["place"][0] // full, -(-size // full), block[:32].hex(), len(rows["digest"]), size, block)
        return pa.table([[x] for x in row], pa.schema(types))

    return run


@dataclass(frozen=True)
class Manifest:
    """The stored leaves and layers of blocks, from the leaves up, and how many layers the languages' trees have."""

    leaves: DataFrame
    layers: list[DataFrame]
    own_layers: int
    languages: DataFrame
    full: int

    @property
    def root(self) -> str | None:
        top = self.layers[-1].select("digest").first()
        return top and top["digest"]


def _layers(rows: DataFrame, folder: str, full: int) -> list[DataFrame]:
    """Blocks over ``rows``, over the roots of these, and so on, until each tree has one."""
    largest = rows.agg(F.max("size")).first()[0] or 0
    layers: list[DataFrame] = []
    while not layers or largest > 1:
        block = F.floor(F.col("place") / full).alias("block")
        built = rows.select(*(f.split()[0] for f in NODE.split(", "))).groupBy("tree", block).applyInArrow(_build(full), f"{NODE}, leaves long, below long, nodes binary")
        rows = materialize(built, f"{folder}/{len(layers)}")
        layers.append(rows)
        largest = -(-largest // full)
    return layers


def write_manifest(docs: DataFrame, folder: str, full: int = LEAVES) -> Manifest:
    """Builds the trees over ``docs`` and stores them in ``folder``, a new one that all executors share.

    Leaves are in order of ``doc_id`` (null first, equal ids by digest) within
    their ``lang``; languages are in the order of their bytes, null first. An
    empty table gives a manifest without a root. Only the ``FIELDS`` count;
    other columns are ignored. ``full`` is a power of eight.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = materialize(_numbered(docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest")), ["doc_id", "digest"], f"{folder}/sorted"), f"{folder}/leaves")
    own = _layers(leaves, f"{folder}/languages", full)
    roots = own[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("lang_tree"), "digest")
    languages = materialize(_numbered(roots, ["lang_tree"], f"{folder}/sorted_languages"), f"{folder}/language_roots")
    return Manifest(leaves, [*own, *_layers(languages, f"{folder}/root", full)], len(own), languages, full)


def _with_paths(members: DataFrame, blocks: DataFrame, above: DataFrame | None, full: int) -> DataFrame:
    """``members`` (``tree``, ``place`` and more) with the digests beside their path, up to the root."""
    if above is None:
        blocks = blocks.withColumn("above", F.array().cast(STEP))
    else:
        blocks = blocks.join(above.select("tree", "place", F.col("path").alias("above")), ["tree", "place"])
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in members.schema)}, path {STEP}"
    names = members.columns
    steps = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def run(own: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(own):
            (row,) = block.select(["nodes", "leaves", "below", "above"]).to_pylist()
            places = [p % full for p in own["place"].to_pylist()]
            found = [path + row["above"] for path in siblings(row["nodes"], row["leaves"], row["below"], full, places)]
        return own.select(names).append_column("path", pa.array(found, steps))

    keyed = members.withColumn("block", F.floor(F.col("place") / full))
    return keyed.groupBy("tree", "block").cogroup(blocks.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInArrow(run, schema)


def with_proofs(manifest: Manifest, members: DataFrame) -> DataFrame:
    """``members``, rows with a leaf's ``tree`` and ``place``, with ``path``: the digests beside it up to the root."""
    above = None
    layers = manifest.layers
    for i in range(len(layers) - 1, 0, -1):
        if i == manifest.own_layers:
            top = _with_paths(manifest.languages.select("tree", "place", "lang_tree"), layers[i], above, manifest.full)
            above = top.select(F.col("lang_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
        else:
            above = _with_paths(layers[i - 1].select("tree", "place"), layers[i], above, manifest.full)
    return _with_paths(members, layers[0], above, manifest.full)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def check_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Whether each of ``docs`` is, unchanged, the document that the manifest has under its id.

    Returns ``doc_id``, ``leaf`` and ``subroot`` (those of the manifest),
    ``root``, ``path``, ``folded_root`` (which the given document leads to) and
    ``verified``. Of several leaves with one id the first counts. Documents
    with an id that the manifest doesn't have get null digests and aren't
    verified.
    """
    first = manifest.leaves.groupBy("doc_id").agg(F.min(F.struct("tree", "place", "digest")).alias("leaf"))
    # Repeated rows are checked once.
    given = docs.select("doc_id", leaf_digest().alias("given")).groupBy("doc_id", "given").agg(F.count("*").alias("n"))
    known = first.select(F.col("doc_id").alias("known_id"), "leaf.*")
    placed = given.join(known, F.col("doc_id").eqNullSafe(F.col("known_id")), "left").drop("known_id")
    columns = ["tree", "place", "doc_id", "digest", "given", "n"]
    proved = with_proofs(manifest, placed.where("tree IS NOT NULL").select(columns))
    unknown = placed.where("tree IS NULL").select(*columns, F.lit(None).cast(STEP).alias("path"))
    subroots = manifest.languages.select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot"))
    checked = proved.unionByName(unknown).join(subroots, "tree", "left").withColumn("root", F.lit(manifest.root).cast("string")).withColumn("folded_root", fold(F.col("given"), F.col("path")))
    rows = checked.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    return rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))

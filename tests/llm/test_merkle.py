"""The manifest against a plain hash tree, on made-up documents."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from idlecore.llm import merkle
from idlecore.llm.storage import working_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"
H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests beside its path."""
    paths, owners, row = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(row) > 1:
        runs = [range(i, min(i + 8, len(row))) for i in range(0, len(row), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(row[run[0] : i]), "".join(row[i + 1 : run[-1] + 1])))
        owners = [[x for i in run for x in owners[i]] for run in runs]
        row = [H(*(row[i] for i in run)) for run in runs]
    return row[0], paths


@pytest.mark.parametrize("full", [4096, 64, 8])
def test_proofs_equal_a_plain_tree(spark, full):
    rows = [(i * 3, f"text É{i}", ["en", "de", None, "en", "en"][i % 5], "web" if i % 7 else None, i, "clash") for i in range(620)]
    rows += [(9001, None, "it", None, None, None), (9002, "", "é", "", 0, ""), (9003, "Z", "", "s", 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r["doc_id"]: r for r in merkle.check_documents(merkle.write_manifest(docs, working_folder(spark, "manifest"), full), changed).collect()}
    key = lambda r: (r[2] is not None, (r[2] or "").encode())
    groups = [sorted(g) for _, g in groupby(sorted(rows, key=key), key=key)]
    trees = [plain_tree([plain_leaf(r) for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    assert len(got) == len(rows)
    for group, (subroot, paths), upper in zip(groups, trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            r = got[row[0]]
            assert (r["leaf"], r["subroot"], r["root"]) == (plain_leaf(row), subroot, root)
            assert [(s["left"], s["right"]) for s in r["path"]] == path + upper
            assert r["verified"] == (row[0] % 2 == 1 or row[1] in (None, "")) == (r["folded_root"] == root)


def test_repeated_unknown_and_missing_documents(spark):
    row = (1, "a", "en", "s", 1, None)
    docs = spark.createDataFrame([row, row, (None, "b", None, None, None, None)], SCHEMA)
    manifest = merkle.write_manifest(docs, working_folder(spark, "manifest"))
    asked = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(77).cast("long")))
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in merkle.check_documents(manifest, asked).collect()) == [(0, True), (1, True), (1, True), (77, False)]
    assert merkle.check_documents(manifest, docs.where("false")).count() == 0
    empty = merkle.write_manifest(docs.where("false"), working_folder(spark, "manifest"))
    assert empty.root is None and not any(r["verified"] for r in merkle.check_documents(empty, docs).collect())


def test_addresses_fill_a_block():
    for levels in range(1, 6):
        rows = [merkle.address(d, np.arange(8**d), levels) for d in range(levels)]
        assert sorted(np.concatenate(rows)) == list(range(merkle.nodes(levels)))
    # The upper half comes first, then each subtree below it.
    assert merkle.address(1, np.arange(8), 4).tolist() == list(range(1, 9))
    assert merkle.address(2, np.arange(9), 4).tolist() == [9 * (i + 1) for i in range(9)]

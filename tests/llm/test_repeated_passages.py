"""Repeated passages of words against a plain search, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from idlecore.llm import runs, suffix_trees

SCHEMA = "doc_id long, text string"


def plain(texts: dict, least: int) -> dict:
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for s in range(len(words) - least + 1):
            passage = tuple(words[s : s + least])
            if passage in seen:
                gone[s : s + least] = [True] * least
            seen.add(passage)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g).encode())
    return want


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4))) for _ in range(n))


def made_texts() -> dict:
    """One passage in most texts, each time between other words; copies, parts of passages, and odd rows."""
    rng = random.Random(5)
    shared, parts = words(rng, 34), [words(rng, 30) for _ in range(5)]
    texts = {i: f"{words(rng, rng.randint(0, 30))} {shared}\n{words(rng, 25)}" for i in range(80)}
    texts |= {100 + i: "  ".join(rng.choice(parts)[rng.randrange(30) :] for _ in range(4)) for i in range(60)}
    texts |= {200: None, 201: "", 202: " \t\n", 203: "x " * 90, 204: "y" * 70_000 + " z" * 25, 205: texts[3], 206: texts[3], 207: "\x1f\x85   " * 30, 208: words(rng, 5000)}
    return texts


@pytest.mark.parametrize("busy_rows", [10_000, 20])
def test_passages_equal_a_plain_search(spark, monkeypatch, busy_rows):
    """With the low limit the shared passage is filed string by string."""
    monkeypatch.setattr(runs, "BUSY_ROWS", busy_rows)
    texts = made_texts()
    docs = spark.createDataFrame(list(texts.items()), SCHEMA).repartition(3)
    done = suffix_trees.remove_repeated_passages(docs).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in done}
    assert got == plain(texts, 20) and len(done) == len(texts)
    assert all(sum(s["until"] - s["begin"] for s in r["spans"]) == r["n_removed"] for r in done)


def test_repeated_rows_ids_and_empty_tables(spark):
    text = words(random.Random(8), 40)
    rows = [(1, text, "x"), (1, text, "x"), (None, text, None), (1, f"{text} more", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, words string")
    got = suffix_trees.remove_repeated_passages(docs).collect()
    removed = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in got)
    # Of the two texts with id 1 one is the earlier; its repeated row counts as the same document.
    assert removed in ([(0, 0, 0), (0, 40, 40), (1, 40, 0), (1, 40, 0), (1, 41, 40)], [(0, 0, 0), (0, 40, 40), (1, 40, 40), (1, 40, 40), (1, 41, 0)])
    assert suffix_trees.remove_repeated_passages(docs.where("false")).count() == 0


def test_word_hashes_tell_words_apart():
    raw = "ab ba  ab\tx " + "y" * 70_000 + "\nb y"
    found = suffix_trees.word_hashes(raw.encode())
    same = np.equal.outer(found, found)
    assert same.tolist() == [[a == b for b in raw.split()] for a in raw.split()]
    assert len(suffix_trees.word_hashes(b"")) == len(suffix_trees.word_hashes(b" \n ")) == 0

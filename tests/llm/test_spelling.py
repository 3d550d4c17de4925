"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from idlecore.llm import spelling


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), form[word] and counts[form[word]]))
    return rows


@pytest.mark.parametrize("most", [200, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, most):
    """With the low limit most groups are divided until one place for the edit is left."""
    monkeypatch.setattr(spelling.near_words, "__defaults__", (most,))
    rng = random.Random(2)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.randint(1, 40) for _ in range(500)}
    counts |= {"colour": 90, "color": 20, "colr": 9, "cobr": 4, "aaaaaaaa": 3, "aaaaaaa": 1, "😀b": 2, "😀": 1}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, best string")
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == plain(counts)
    assert spelling.group_variants(words.where("false")).count() == 0


def test_vocabulary_of_texts(spark):
    texts = ["Élan ÉLAN élan×a Ab1cd-EF", None, "", "12 _ ,", "Straße STRASSE straße " * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = Counter(tuple(r) for r in spelling.occurrences(docs).collect())
    assert got == Counter([(0, w) for w in ("Élan", "Élan", "élan×a", "ab", "cd", "ef")] + [(4, w) for w in ("straße", "strasse", "straße") * 3])
    known = spelling.vocabulary(spelling.occurrences(docs)).collect()
    assert {tuple(r) for r in known} == {("straße", 6), ("strasse", 3)}

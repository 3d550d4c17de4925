"""Grouping spelling variants: words that differ by one letter follow the more frequent one.

Two words one edit apart agree in all letters before the edit and all behind
it. So each word is filed under its first and under its last half, and large
groups are divided again by where the edit can lie, until they are small. A
group is one sorted list. For each of its words the list is scanned once with
the edit matrix, of which only the band around the diagonal matters: rows are
kept for the prefix that a word shares with the one before, and all words
behind a prefix that is more than one edit away are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlecore.llm.storage import materialize, working_folder

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Groups with more words are divided further.
MOST = 200


def occurrences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the texts, A-Z lower-cased; null texts have none."""
    words = F.regexp_extract_all(F.translate(text_column, CAPITALS, SMALL), F.lit(WORD), 0)
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(words).alias("word"))


def vocabulary(words: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """The distinct ``word`` values that are long and frequent enough, with their count ``n``."""
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def one_edit_away(query: str, words: list[str], shared: list[int], start: int = 0) -> list[int]:
    """Which of the sorted ``words`` one inserted, deleted or replaced letter turns into ``query``.

    They are as long as ``query`` or one letter longer and all begin with its
    first ``start`` letters; ``shared`` has the length of the prefix that each
    has in common with the one before.
    """
    size, letters = len(query), f"{query}\0\0"
    # A row has the edits between a prefix and the query's prefixes one letter shorter, as long, and one letter longer.
    rows = [(2, 0, 1) if not start else (1, 0, 1)] * (start + 1)
    found, skip = [], size + 2
    for i, word in enumerate(words):
        depth = shared[i]
        if depth >= skip:
            continue
        skip = size + 2
        del rows[depth + 1 :]
        shorter, equal, longer = rows[depth]
        for depth in range(depth, len(word)):
            letter = word[depth]
            if not equal and letter == letters[depth]:
                shorter, equal, longer = 1, 0, 1
            else:
                shorter = min(shorter + (letter != letters[depth - 1]), equal + 1) if depth else 1
                equal = min(equal + (letter != letters[depth]), longer + 1, shorter + 1)
                longer = min(longer + (letter != letters[depth + 1]), equal + 1)
                if shorter > 1 and equal > 1 and longer > 1:
                    skip = depth + 1
                    break
            rows.append((shorter, equal, longer))
        else:
            if (equal if len(word) == size else shorter) == 1:
                found.append(i)
    return found


def common_prefix(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def near_in_group(words: list[str], counts: list[int], size: int, low: int, high: int) -> list[tuple[str, int, int, str]]:
    """For each word with near words in the group: itself, how many, and the count and text of the best one.

    Only pairs whose shorter word has ``size`` letters and whose common prefix
    has from ``low`` to below ``high`` count, so that no pair counts in two groups.
    """
    shared = [low, *(common_prefix(a, b) for a, b in zip(words, words[1:], strict=False))]
    near: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        if len(word) == size:
            for j in one_edit_away(word, words, shared, low):
                if low <= common_prefix(word, words[j]) < high:
                    near.setdefault(i, []).append(j)
                    if len(words[j]) > size:
                        near.setdefault(j, []).append(i)
    best = {i: min(others, key=lambda j: (-counts[j], words[j])) for i, others in near.items()}
    return [(words[i], len(near[i]), counts[j], words[j]) for i, j in best.items()]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of each word, group by group; input is sorted by group and word."""
    names = ["word", "n_near", "best_n", "best"]
    group, words, counts = None, [], []
    found: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
            if row[:4] != group:
                if len(words) > 1:
                    found += near_in_group(words, counts, *group[1:])
                group, words, counts = row[:4], [], []
            words.append(row[4])
            counts.append(row[5])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)
            found = []
    if len(words) > 1 and (found := near_in_group(words, counts, *group[1:])):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)


def _halved(filed: DataFrame) -> DataFrame:
    """Each row twice: for edits in the first and in the second half of the places from ``low`` to below ``high``."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    part = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    parts = F.explode(F.array(part(F.col("low"), middle), part(middle, F.col("high")))).alias("part")
    halves = filed.select("word", "n", "size", parts).select("word", "n", "size", "part.*")
    return halves.withColumn("group", _group())


def _group() -> Column:
    """What words with an edit between ``low`` and ``high`` have in common: the letters before and behind."""
    behind = F.greatest(F.col("size") - F.col("high"), F.lit(0))
    return F.xxhash64("size", "low", "high", F.substring("word", F.lit(1), F.col("low")), F.substring("word", F.length("word") - behind + 1, behind))


def near_words(words: DataFrame, most: int = MOST) -> DataFrame:
    """For each ``word`` with others one edit away: their number ``n_near``, and the most frequent one, ``best``, with ``best_n``.

    Of equally frequent ones it is the first in code-point order.
    """
    folder = working_folder(words.sparkSession, "spelling")
    length = F.length("word")
    filed = _halved(words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"), F.lit(0).alias("low")).withColumn("high", F.col("size") + 1))
    done = []
    while True:
        filed = materialize(filed, f"{folder}/{len(done)}")
        # Where only one place is left, a group has few words: they differ in one letter, or two.
        large = materialize(filed.where("high - low > 1").groupBy("group").count().where(F.col("count") > most).select("group"), f"{folder}/large-{len(done)}")
        if large.isEmpty():
            done.append(filed)
            break
        done.append(filed.join(large, "group", "left_anti"))
        filed = _halved(filed.join(large, "group", "left_semi"))
    columns = ["group", "size", "low", "high", "word", "n"]
    groups = done[0].select(columns)
    for more in done[1:]:
        groups = groups.unionByName(more.select(columns))
    near = groups.repartition("group").sortWithinPartitions("group", "size", "low", "high", "word").mapInArrow(_near, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best", "best_n")).alias("top")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "top.best", "top.best_n")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each ``word`` of a vocabulary with counts ``n`` as a variant of the more frequent spelling it follows.

    ``form`` is the most frequent word one edit away (``form_n`` its count) if
    it is at least ``ratio`` times as frequent, else null; ``root`` is the last
    of the forms followed from word to word, or the word itself; ``n_near``
    is the number of words one edit away. Words are distinct and not null, as
    ``vocabulary`` gives them; other columns are ignored.
    """
    folder = working_folder(words.sparkSession, "variants")
    words = materialize(words.select("word", "n"), f"{folder}/words")
    follows = F.col("best_n") >= ratio * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(follows, F.col("best")).alias("form"), F.when(follows, F.col("best_n")).alias("form_n")
    )
    forms = materialize(forms, f"{folder}/forms")
    # Counts at least double from word to form, so few rounds reach the last one; each doubles the steps taken.
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    rounds = 0
    while True:
        links = materialize(links, f"{folder}/links-{rounds}")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            break
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        rounds += 1
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

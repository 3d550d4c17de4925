"""The corpus operators against plain versions of the same rules, on small rows with odd cases."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from idlecore.llm import bpe, contamination, jaccard_join, line_templates, quality, repeats, runs, secret_scan, token_files, urls, warc
from idlecore.llm.storage import working_folder

SCHEMA = "doc_id long, text string, digest string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int) -> str:
    """Made-up text for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéfghilmnorstuz") for _ in range(rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Null, empty, blank, repeated, very long and nearly equal texts; ``digest`` clashes with inner names."""
    long, passage = prose(1, 12_000), prose(2, 60)
    near = prose(3, 300).split(" ")
    changed = [*near[:100], "changed", *near[101:]]
    texts = [
        None, "", " \n\t ", "one", long, long, passage, f"{prose(4, 90)} {passage}\n{prose(5, 40)}", f"{passage}! {passage}",
        " ".join(near), " ".join(changed), "a  b \n c 't've  x", "x" * 70_000, "ab " * 400, "Σσς ΑΣ'Β É K", "<|endoftext|> 12345 hello",
    ]
    made = [(i, t, "clash") for i, t in enumerate(texts)]
    return [*made, made[6], made[0], (None, passage, "clash"), (3, "another text with this id", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, rows, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed

    got = Counter(tuple(r)[:7] for r in quality.score_quality(docs).collect())
    assert got == Counter((i, *plain(t)) for i, t, _ in rows)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {4, 9, 10} and not {0, 1, 2, 3, 12, 13} & {r["doc_id"] for r in kept.collect()}
    assert quality.score_quality(empty).count() == quality.keep_good(empty).count() == 0


def test_bpe_in_chunks_equals_whole_texts(docs, rows, empty):
    ranks = bpe.read_ranks()
    whole = bpe.encoding(ranks, bpe.PATTERN)
    encoded = bpe.decode_ids(bpe.encode_texts(docs, ranks, chunk=1000, overlap=100), ranks)
    got = Counter((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in encoded.collect())
    assert got == Counter((i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, _ in rows)
    assert bpe.encode_texts(empty, ranks).count() == 0


def test_bpe_with_white_space_around_a_chunk_start(spark):
    ranks = bpe.read_ranks()
    whole = bpe.encoding(ranks, bpe.PATTERN)
    words = prose(11, 400)
    texts = [f"{words[:at]}{space}Word {words[at:]}"[:1500] for at in range(990, 1006) for space in ("\n\n", "\t\t", "  \n", " \n\n\n ")]
    encoded = bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks, chunk=1000, overlap=100)
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()}
    assert got == {i: whole.encode_ordinary(t) for i, t in enumerate(texts)}


def test_token_files_hold_every_document_in_order(spark, docs, rows, empty):
    tokenizer = token_files.read_tokenizer()
    cache = token_files.WordCache(tokenizer)
    read = token_files.read_token_files(token_files.write_token_files(docs, working_folder(spark, "test"), tokenizer, 2)).collect()
    want = {(i, (*cache.encode([t or ""])[0].tolist(), 2)) for i, t, _ in rows}
    assert {(r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in read} == want and len(read) == len(rows)
    ordered = sorted(read, key=lambda r: r["start"])
    assert [r["start"] for r in ordered] == [0, *np.cumsum([r["n_tokens"] for r in ordered])[:-1].tolist()]
    ids = [r["doc_id"] for r in ordered]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert token_files.read_token_files(token_files.write_token_files(empty, working_folder(spark, "test"), tokenizer, 2)).count() == 0


def test_warc_round_trip_in_small_ranges(spark):
    pages = [(1, "http://a/", "<p>x</p>"), (2, "http://b/\r\nc", "<p>x</p>"), (3, None, None), (4, "u", ""), (None, "u", "é" * 5000), (5, "u", prose(9, 3000)), (5, "u", prose(9, 3000))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    got = warc.read_warc(warc.write_warc(table, working_folder(spark, "test")), range_bytes=300, with_payload=True).collect()
    largest = {h or "": max((i for i, _, x in pages if (x or "") == (h or "") and i is not None), default=None) for _, _, h in pages}
    want = Counter()
    for i, _, html in pages:
        raw, original = (html or "").encode(), largest[html or ""]
        revisit = original is not None and original != i
        want[i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "revisit" if revisit else "response", original if revisit else None] += 1
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got) == want
    assert all(r["payload"] is None or len(r["payload"]) == r["payload_bytes"] for r in got)
    assert warc.read_warc(warc.write_warc(table.where("false"), working_folder(spark, "test"))).count() == 0


def test_url_rules_and_model(spark):
    rules = [urls.Rule("net/", "block"), urls.Rule("example.net/en/", "allow")]
    cases = {
        "HTTP://Www.Example.NET/en/1?x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "x://h?q=/a://b/": ("h", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    for r in urls.judge_urls(table, rules, None).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]]
    nothing = urls.labelled_by_rules(table.where("url IS NULL"), rules)
    assert urls.fit_url_model(nothing) is None and urls.judge_urls(table.where("false"), rules, None).count() == 0
    # Invented addresses: the model has to learn that casino paths are blocked.
    made = [(f"http://site{i}.org/{'casino' if i % 2 else 'garden'}/{i * 7}", i % 2) for i in range(120)]
    known = spark.createDataFrame(made, "url string, label int")
    judged = urls.judge_urls(known.where("url LIKE '%3'"), [], urls.fit_url_model(known.where("url NOT LIKE '%3'"))).collect()
    assert judged and all((r["verdict"] == "block") == r["label"] for r in judged)


def plain_contamination(text, items, width=13):
    lower = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = lower(text), set(), set()
    for item, content in items:
        own = lower(content)
        n = min(width, len(own))
        known = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        places = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in known]
        found |= {item} if places else set()
        hit.update(j for i in places for j in range(i, i + n))
    return len(words), len(hit), tuple(sorted(found)), len(hit) > 0 and 20 * len(hit) >= len(words)


def test_contamination_with_short_and_long_items(spark, docs, rows, empty):
    items = [(1, prose(2, 60)[:150].upper()), (2, "one"), (3, None), (4, "Σσς ας'β é"), (5, " ".join(prose(3, 300).split(" ")[90:104])), (6, "hello"), (7, "12345 Hello")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"])), r["contaminated"]) for r in contamination.measure_contamination(docs, benchmark).collect())
    assert got == Counter((i, *plain_contamination(t, items)) for i, t, _ in rows)
    clean = Counter(i for i, t, _ in rows if not plain_contamination(t, items)[3])
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and Counter(r["doc_id"] for r in kept.collect()) == clean
    assert contamination.drop_contaminated(docs, benchmark.where("false")).count() == len(rows)
    assert contamination.measure_contamination(empty, benchmark).count() == 0


def test_recurring_lines_stay_in_one_document(spark, docs, rows, empty):
    made = [(i, f"{prose(i + 50, 30)}\nPosted by user{i} on page {i * 3} of the forum\n{prose(i + 90, 30)}", None) for i in range(8)]
    done = line_templates.drop_recurring_lines(spark.createDataFrame(made, SCHEMA)).orderBy("doc_id").collect()
    assert [r["n_dropped"] for r in done] == [0] + [1] * 7
    assert all(r["text"] == "\n".join(t.split("\n")[::2]) for r, (_, t, _) in zip(done[1:], made[1:], strict=True))
    unchanged = line_templates.drop_recurring_lines(docs).select("doc_id", "text").collect()
    assert Counter(map(tuple, unchanged)) == Counter((i, t) for i, t, _ in rows)
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_short_unspaced_and_long_lines_recur(spark):
    """Made-up texts: a short line in six of them, one without spaces in six, a long one in two, and lines that recur too rarely."""
    notice, unspaced = prose(12, 40), "版权所有未经许可不得转载" * 2
    texts = [[prose(i + 200, 30), "", "All rights reserved.", unspaced, "", f"Page {i}", prose(i + 300, 30)] for i in range(6)]
    for i in (1, 4):
        texts[i] += [notice, "Rare short line"]
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split("\n") for r in line_templates.drop_recurring_lines(table).collect()}
    gone = {i: {"All rights reserved.", unspaced} if i else set() for i in range(6)}
    gone[4].add(notice)
    assert got == {i: [x for x in t if x not in gone[i]] for i, t in enumerate(texts)}


def test_near_duplicates(docs, rows, empty):
    classes = {(r["doc_id"], r["class_id"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert {(9, 9), (10, 9), (4, 4), (5, 4), (0, 0), (1, 0), (6, 6), (None, 6), (7, 7)} <= classes
    kept = jaccard_join.keep_one_of_each(docs)
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert kept.columns == docs.columns and ids[4] == ids[9] == ids[6] == 1 and not {5, 10, None} & set(ids)
    assert jaccard_join.near_duplicates(empty).count() == jaccard_join.keep_one_of_each(empty).count() == 0


def test_classes_of_a_chain(spark):
    """Each text is near the next one only; all are one class, found in several rounds."""
    words, texts = prose(7, 200).split(" "), []
    for i in range(12):
        texts.append((i, " ".join(words)))
        words[i * 15 : i * 15 + 3] = ["new", str(i), "words"]
    got = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in got} == {0} and all(r["n_links"] for r in got)


@pytest.mark.parametrize("block", [1024, 5])
def test_every_pair_of_near_texts_is_a_link(spark, monkeypatch, block):
    """Made-up copies of one page that differ in one word, and some texts that are near a few of them only.

    They are compared in one task, or in blocks of about five.
    """
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    words = prose(8, 200).split(" ")
    texts = [" ".join([*words[: i * 7], f"changed{i}", *words[i * 7 + 1 :]]) for i in range(25)]
    texts += [" ".join([*words[: 150 + i * 8], *prose(i + 20, 50 - i * 8).split(" ")]) for i in range(6)]
    grams = [{tuple(t.lower().split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    want = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in grams) - 1 for i, a in enumerate(grams)}
    got = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["class_id"] for r in got if r["n_links"]} == {0}
    assert {r["doc_id"]: r["n_links"] for r in got} == want and min(want.values()) < 24 <= max(want.values())


@pytest.mark.parametrize("busy_rows", [10_000, 20])
def test_repeats_equal_a_plain_search(spark, monkeypatch, docs, rows, empty, busy_rows):
    """One passage is in most texts, each time between other text; with the low limit it is filed string by string."""
    monkeypatch.setattr(runs, "BUSY_ROWS", busy_rows)
    rng = random.Random(4)
    parts = [prose(i, 25) for i in range(6)]
    more = [(100 + i, "".join(rng.choice(parts)[rng.randrange(40) :] for _ in range(4)), None) for i in range(60)]
    more += [(200 + i, f"{prose(i + 700, 12)} {prose(699, 45)} {prose(i + 900, 12)}", None) for i in range(90)]
    unique = {i: t for i, t, _ in [*rows, *more] if i not in (None, 3)}
    table = spark.createDataFrame([(i, t) for i, t in unique.items()], "doc_id long, text string").repartition(4)
    seen, want = set(), {}
    for i, text in sorted(unique.items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - 99):
            if raw[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(raw[s : s + 100])
        n_spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        want[i] = (len(raw), int(gone.sum()), n_spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(table).collect()}
    assert got == want
    assert repeats.remove_repeats(docs).count() == len(rows) and repeats.remove_repeats(empty).count() == 0


def test_named_values_are_candidates():
    """All credentials here are made up for the test."""
    text = "password=hunter! pwd: 'a b.c' my_secret => x@y.z, API_KEY=\"k$1\" then abcdef123456 and token = 0123456789abcdef."
    found = [text[a:b] for a, b in secret_scan.candidate_spans(text)]
    assert found == ["hunter!", "a b.c", "x@y.z,", "k$1", "abcdef123456", "0123456789abcdef"]


def test_secret_scan_on_held_out_findings(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(3)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    texts = [(i, f"{prose(i, 12)} token = {secret() if i % 2 else 'exampletokenvalue' + str(i)} {prose(i + 500, 8)}", f"src/app{i % 3}.py", i % 2) for i in range(300)]
    table = spark.createDataFrame([*texts, (900, None, None, 0), (901, "", "x", 0)], "doc_id long, text string, path string, label int")
    found = secret_scan.find_candidates(table, "text", "doc_id", "path", "label")
    model = secret_scan.fit_secret_model(found.where("doc_id % 3 > 0"), trees=10)
    judged = secret_scan.scan_secrets(table.where("doc_id % 3 = 0"), model).join(table.select("doc_id", "label"), "doc_id").collect()
    assert len(judged) == 100 and sum(r["is_secret"] == bool(r["label"]) for r in judged) >= 95


@pytest.mark.parametrize(("labels", "probability", "is_secret"), [([0], 0.0, False), ([1, None], 1.0, True), ([None], None, True)])
def test_secrets_with_findings_of_one_class_or_none(spark, labels, probability, is_secret):
    """The credential is made up for the test."""
    docs = spark.createDataFrame([(1, "key = 0123456789abcdef", "a.py")], "doc_id long, text string, path string")
    found = secret_scan.find_candidates(docs, "text", "doc_id", "path").select("*", F.explode(F.lit(labels).cast("array<int>")).alias("label"))
    judged = secret_scan.scan_secrets(docs, secret_scan.fit_secret_model(found)).collect()
    assert [(r["probability"], r["is_secret"]) for r in judged] == [(probability, is_secret)]

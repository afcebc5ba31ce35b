"""Duplicate operators against brute force on small corpora."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import exact_dedup, jobs, line_dedup, near_duplicates
from crashlens.llm.tables import corpus_table


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def check_exact(documents):
    rows = documents.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        if r.doc_id is not None:
            groups[normal(r.text)].append((-len(r.text or ""), r.doc_id))
    expected = Counter()
    for r in rows:
        group = groups[normal(r.text)] if r.doc_id is not None else [(0, None)]
        keep = min(group)[1]
        expected[r.doc_id, keep, len(group), keep == r.doc_id, hashlib.sha256(normal(r.text).encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in exact_dedup.mark_duplicates(documents).collect()) == expected


def test_exact_duplicates_of_odd_rows(odd_documents, no_documents):
    check_exact(odd_documents)
    assert exact_dedup.mark_duplicates(no_documents).count() == 0


def test_exact_duplicates_of_a_corpus(spark, sf001):
    check_exact(corpus_table(spark, sf001, "documents"))


def test_texts_that_part_late(spark):
    base = "0123456789" * 100
    texts = [base, base + "x", base[:-1], base, base + "x ", base[:64], base[:64], base[:63], "é" * 32, "é" * 32 + "e"]
    check_exact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_unique_texts_are_not_shuffled_to_find_copies(spark):
    rows = spark.range(20_000).select(F.col("id").alias("group"), F.col("id").cast("string").cast("binary").alias("run"))
    groups = rows.where("group % 10 = 0")
    left = exact_dedup._maybe_in(rows, groups)
    assert left.join(groups, ["group", "run"]).count() == 2_000
    assert left.count() < 2_100 and left.columns == rows.columns


def line_key(line):
    line = line.strip(" \t\n\x0b\f\r")
    return "".join(c.lower() if c.isascii() else c for c in line) if len(line) >= 10 else None


def check_lines(documents):
    rows = documents.collect()
    first, holders = {}, defaultdict(set)
    for r in rows:
        for key in {line_key(x) for x in (r.text or "").split("\n")} - {None}:
            if r.doc_id is not None:
                holders[key].add(r.doc_id)
    first = {k: min(v) for k, v in holders.items() if len(v) > 1}
    expected = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        left = [x for x in lines if r.doc_id is None or first.get(line_key(x), r.doc_id) == r.doc_id]
        expected[r.doc_id, "\n".join(left), len(lines), len(lines) - len(left)] += 1
    got = line_dedup.drop_shared_lines(documents)
    assert set(documents.columns) <= set(got.columns)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == expected


def test_lines_of_odd_rows(spark, odd_documents, no_documents):
    check_lines(odd_documents)
    assert line_dedup.drop_shared_lines(no_documents).count() == 0
    texts = ["Read our NEWSLETTER\nown line of one\nread our newsletter", " read our newsletter\t\nshort\nÉtat de la loi", "short\nétat de la loi", None,
             "own line of one\nread our newsletter\n\nx\n"]
    rows = [(i, t, "clash", [i]) for i, t in enumerate(texts)] + [(None, "Read our newsletter", "clash", [0])]
    check_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string, line array<int>"))


def test_lines_of_a_corpus(spark, sf001):
    check_lines(corpus_table(spark, sf001, "documents"))


def ngrams(text, n=5):
    words = re.findall(r"[a-z0-9\x80-\U0010FFFF]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_classes(rows, threshold=0.8):
    """All pairs, for small corpora."""
    sets = [ngrams(t) for _, t in rows]
    parent, links = list(range(len(rows))), [0] * len(rows)

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(set)
    for i, grams in enumerate(sets):
        for gram in grams:
            holders[gram].add(i)
    for i, grams in enumerate(sets):
        common = Counter(j for gram in grams for j in holders[gram] if j > i)
        for j, n in common.items():
            if n >= threshold * (len(grams) + len(sets[j]) - n):
                links[i] += 1
                links[j] += 1
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return {rows[i][0]: (rows[find(i)][0], links[i]) for i in range(len(rows))}


def classes(documents):
    return {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicates(documents).collect()}


def test_near_duplicates_of_a_corpus(spark, sf001):
    documents = corpus_table(spark, sf001, "documents")
    expected = brute_classes([(r.doc_id, r.text) for r in documents.orderBy("doc_id").collect()])
    got = classes(documents)
    assert got.keys() == expected.keys()
    assert sum(got[i] != expected[i] for i in got) <= 0.01 * len(got)  # MinHash may miss a pair at the threshold


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):  # made-up near copies: one or two words of the same text are changed
        text = words.copy()
        for place in random.integers(0, 120, 2):
            text[place] = f"x{random.integers(0, 9)}"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, " ".join(words)) for i in range(20)]
    rows += [(200 + i, " ".join(f"y{i}z{k}" for k in range(50))) for i in range(5)]
    assert classes(spark.createDataFrame(rows, "doc_id long, text string")) == brute_classes(rows)


def test_near_duplicates_of_odd_rows(spark, odd_documents, no_documents):
    got = classes(odd_documents)
    assert None not in got and got[0] == (0, 0) and got[1] == (1, 0)
    assert got[5] == (5, 1)  # the repeated row
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    rows = [(1, "a b"), (2, "A, b!"), (3, "a b c"), (4, "b a"), (5, "a")]
    assert classes(spark.createDataFrame(rows, "doc_id long, text string")) == {1: (1, 1), 2: (1, 1), 3: (3, 0), 4: (4, 0), 5: (5, 0)}


def test_near_duplicates_with_repeated_ids(spark):
    """Documents 1 and 2 are near copies. Each row of 1 comes twice, and an unlike text shares the id 2."""
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join([*words, "x"])), (2, " ".join(f"y{i}" for i in range(90)))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (2, 2, 0)]


@pytest.mark.parametrize(("threshold", "recall"), [(0.8, 0.99), (0.8, 0.999), (0.5, 0.9)])
def test_banding_reaches_the_recall(threshold, recall):
    bands, rows = near_duplicates.banding(threshold, recall)
    assert 1 - (1 - threshold**rows) ** bands >= recall and bands * rows <= 100


def test_different_texts_under_one_id(spark):
    """Made-up rows: id 1 stands for two texts with the same ending, each with a copy."""
    rows = [(1, "x" * 80 + "same end"), (2, "x" * 80 + "same end"), (1, "y" * 80 + "same end"), (3, "y" * 80 + " same end"), (4, "alone"), (4, "other")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    marked = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(documents).collect())
    assert marked == Counter([(1, 1, 2, True), (2, 1, 2, False), (1, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True), (4, 4, 1, True)])


def test_near_copies_go_and_unlike_texts_with_their_id_stay(spark):
    """Made-up rows: id 1 stands for a text with a copy and for another text; two equal rows share id 5."""
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(0, text), (1, text), (1, "quite another text than the one above"), (5, "five equal words in here now"), (5, "five equal words in here now"), (None, "no id at all")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = Counter(r.text for r in jobs.keep_one_of_each_class(spark, documents, "").collect())
    assert kept == Counter([text, rows[2][1], rows[3][1], rows[5][1]])

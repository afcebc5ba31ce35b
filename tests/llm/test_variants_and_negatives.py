"""Spelling variants and hard negatives against brute force, and toxicity on planted words. All rows are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import distance_tree, hard_negatives, jobs, spelling, toxicity
from crashlens.llm.tables import corpus_table

from .conftest import corpus


def near(a: str, b: str) -> bool:
    """One letter replaced, added or missing."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def spellings(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in close.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(close[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [7, spelling.BLOCK_WORDS])
def test_spelling_groups_equal_brute_force(spark, monkeypatch, block):
    """Random words over few letters, so that many are near each other and share halves; small blocks split them."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    random = np.random.default_rng(1)
    words = ["".join(random.choice(list("abÉé"), random.integers(4, 8))) for _ in range(400)]
    texts = [" ".join(random.choice(words, 60, p=(w := 1 / np.arange(1, 401)) / w.sum())) for _ in range(60)]
    texts += [None, "", "Aaaaaa aaaaaa,AAAAAA1aaaaa×aaaaa÷aaaaa", "word " * 40_000, texts[0]]
    documents = corpus(spark, texts).withColumns({"word": F.lit("x"), "n": F.lit(1)})
    assert {tuple(r) for r in spelling.group_spellings(documents).collect()} == spellings(texts)


def test_spelling_of_nothing(spark, no_documents, odd_documents):
    assert spelling.group_spellings(no_documents).count() == 0
    texts = [row.text for row in odd_documents.collect()]
    assert {tuple(r) for r in spelling.group_spellings(odd_documents).collect()} == spellings(texts)


def negatives(rows: list[tuple], anchors) -> set[tuple]:
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows
            if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    result = set()
    for anchor, own, x in rows:
        if anchors(anchor):
            others = sorted((-int(x @ y), i, label) for i, label, y in rows if i != anchor)
            for score, positive, _ in [o for o in others if o[2] == own][:5]:
                found = [(-s, i) for s, i, label in others if label != own and 80 * -score <= 100 * -s <= 100 * -score][:5]
                result |= {(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("part", [8, 4096])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, part):
    """Clusters, vectors of other lengths, many equal vectors, ties and unusable rows; small parts grow a deep tree."""
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", part)
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 8))
    vectors = centres[random.integers(0, 6, 300)] * random.choice([0.5, 1, 3], (300, 1)) + random.normal(size=(300, 8)) * 0.1
    vectors[50:120] = vectors[50]
    rows = [(int(i), int(random.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None, [1.0] * 8), (301, 1, None), (302, 1, [None] * 8), (303, 1, [float("nan")] * 8), (None, 1, [1.0] * 8), (304, 9, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit(0)).repartition(3)
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 4 == 0).collect()
    expected = negatives(rows, lambda i: i % 4 == 0)
    assert len(mined) == len(expected) and {tuple(r) for r in mined} == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_the_tree_rules_out_leaves():
    """Far clusters are not visited, near vectors never missed."""
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(20, 16))[random.integers(0, 20, 4000)] * 100 + random.normal(size=(4000, 16))).round()
    length = float(np.sqrt((vectors**2).sum(axis=1).max()))
    longer = distance_tree.lengthen(vectors, length)
    tree = distance_tree.DistanceTree.build(longer[:1000], length, 4000, 100)
    leaves = tree.place(longer, measure=True)
    tree.rows[:] = np.bincount(leaves, minlength=len(tree.rows))
    scores = vectors[:50] @ vectors.T
    least = np.sort(scores, axis=1)[:, -20]
    reached = tree.reach(vectors[:50], least, np.full(50, np.inf))
    for row, wanted in enumerate(scores >= least[:, None]):
        assert reached[row, leaves[wanted]].all()
    assert (reached @ tree.rows).mean() < 0.3 * len(vectors)


def test_toxic_words_in_disguise(spark):
    """Harmless stand-ins for toxic words: ``grumbleton`` is one unless it is the name of a street."""
    plain = "it was a quiet day and you are here in number{}"
    toxic = [f"{plain.format(i)} grumbleton snorkwit" for i in range(40)]
    clean = [f"{plain.format(i)} grumbleton street" for i in range(40)] + [plain.format(i) for i in range(200)]
    documents = corpus(spark, [*toxic, *clean]).withColumn("toxicity", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(280)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents, labels)
    texts = ["such a GRUMBLETON, a snorkwit", "grumb1et0n and snоrkwit", "the grumbleton street", "a quiet day", "", None, "word " * 300_000]
    scores = [row.toxicity for row in toxicity.score_toxicity(corpus(spark, texts), model).orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.5 and max(scores[2:]) < 0.3
    given = toxicity.train_toxicity(documents, labels, exceptions=("snorkwit museum",))
    assert toxicity.matches(toxicity.fold("the Snorkwit Museum"), given.scanner()) == []


def test_toxicity_without_labels(spark, no_documents, odd_documents):
    model = toxicity.train_toxicity(odd_documents, spark.createDataFrame([], "doc_id long, toxic int"))
    scored = toxicity.score_toxicity(odd_documents, model)
    assert scored.count() == odd_documents.count() and scored.where("toxicity >= 0.3").isEmpty()
    assert toxicity.score_toxicity(no_documents, model).isEmpty()


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = jobs.toxicity_scores(spark, root).join(corpus_table(spark, root, "labels").select("doc_id", "toxic"), "doc_id")
    counts = Counter((r.toxic, r.predicted) for r in scored.where("held_out AND toxic IS NOT NULL").collect())
    assert counts[1, 1] >= 0.8 * (counts[1, 0] + counts[1, 1])
    assert counts[0, 1] <= 0.02 * (counts[0, 0] + counts[0, 1])

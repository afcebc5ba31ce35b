"""Vector search against brute force; the quality model by held-out accuracy; the whole pipeline."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm import quality, vector_search
from crashlens.llm.tables import corpus_table


def brute_search(rows, is_query, k=5):
    usable = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for q, a in usable:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(b) == len(a))
            out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


def test_search_of_embeddings(spark, sf001):
    vectors = corpus_table(spark, sf001, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    got = vector_search.nearest_vectors(vectors, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == brute_search(rows, lambda i: i % 10 == 0)


def test_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 2)
    rows = [(i, [0.5, 0.25]) for i in range(12)] + [(20, [-3.0, 8.0]), (21, [0.0, 0.0]), (22, None), (23, [None, 1.0]), (24, []),
            (25, [float("nan"), 1.0]), (26, [float("inf"), 1.0]), (None, [9.0, 9.0]), (30, [1.0]), (31, [2.0]), (40, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, score string")
    got = vector_search.nearest_vectors(vectors.repartition(4), F.col("vec_id") % 2 == 0)
    assert {tuple(r) for r in got.collect()} == brute_search(rows, lambda i: i % 2 == 0)
    assert vector_search.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest_vectors(vectors, F.lit(False)).count() == 0


def test_a_repeated_query_is_searched_once(spark):
    """Made-up vectors of one component; the query's id occurs twice."""
    rows = [(50, [1.0]), (50, [1.0]), *((i, [float(i)]) for i in range(1, 9))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") == 50).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]


def test_held_out_grades(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    grades = corpus_table(spark, root, "labels").select("doc_id", quality.clean_grade().alias("grade")).where("grade IS NOT NULL")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(4)) == 0
    model = quality.train_grades(documents, grades.where(~held_out))
    scored = quality.grade_documents(documents, model).join(grades.where(held_out), "doc_id").toPandas()
    clean = scored[scored.grade == 2]
    assert (clean.p_wanted >= 0.5).mean() > 0.98
    assert (scored[scored.grade == 0].p_wanted < 0.5).mean() > 0.9
    assert (scored[scored.grade == 1].p_wanted < 0.5).mean() > 0.9
    assert clean.expected_grade.mean() > scored[scored.grade == 1].expected_grade.mean() > scored[scored.grade == 0].expected_grade.mean()


def test_gradient_reaches_the_maximum():
    """One weight and two grades: the fit is the log odds."""
    features = [np.array([5], np.int32)] * 60 + [np.array([], np.int32)] * 40
    grades = np.array([1] * 45 + [0] * 15 + [1] * 10 + [0] * 30)
    model = quality.fit_grades(features, grades, rounds=2000, sparsity=0)
    assert -model.thresholds[0] == pytest.approx(math.log(10 / 30), abs=0.02)
    assert model.weights[5] - model.thresholds[0] == pytest.approx(math.log(45 / 15), abs=0.02)


def test_grading_of_odd_rows(spark, odd_documents, no_documents):
    few = spark.createDataFrame([(5, 1), (6, None), (None, 2)], "doc_id long, grade int")
    for ratings in (few, few.limit(0)):
        model = quality.train_grades(odd_documents, ratings)
        scored = quality.grade_documents(odd_documents.withColumn("p_wanted", F.lit("clash")), model)
        assert scored.count() == odd_documents.count() and scored.where("p_wanted IS NULL").count() == 0
    assert quality.grade_documents(no_documents, model).count() == 0


def test_stages_of_the_pipeline(spark, sf001):
    documents = corpus_table(spark, sf001, "documents")
    columns, before = documents.columns, documents.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, documents, sf001).checkpoint()
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == columns and 0.5 * before < result.count() <= before
            documents, before = result, result.count()
    assert {r.doc_id for r in result.select("doc_id").collect()} == {r.doc_id for r in documents.select("doc_id").collect()}


def test_pipeline_of_odd_tables(spark, odd_documents, tmp_path):
    rows = odd_documents.selectExpr("doc_id", "text", "'en' lang", "'a' source", "length(text) n_chars", "start links")
    for name, documents in (("odd", rows), ("empty", rows.limit(0))):
        documents.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        pieces = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert (pieces.count() > 0) == (name == "odd")

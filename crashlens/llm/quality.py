"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: every word and every run of symbols has a hashed weight, a text's latent quality is the
sum of the weights it holds, and ordered thresholds divide the latent scale into grades. All grades share the weights:
P(grade >= g) = sigmoid(quality - threshold_g). The model gives the expected grade, and the probability of
reaching a wanted grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import whole_text
from crashlens.llm.words import WordHasher, text_bytes

#: Slots for hashed words, and after them one for each eighth of the share of different words, and one for no words.
WORD_SLOTS = 1 << 18
SLOTS = WORD_SLOTS + 10


@dataclass(frozen=True)
class GradeModel:
    """Weights of hashed words, and the ascending thresholds of grades 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray


def text_features(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The slots that a text fills: those of its different words and symbol runs, and one for how often it repeats them."""
    for _, data, offsets in text_bytes(texts):
        hashes, splits = hasher.hash(data, offsets, symbols=True)
        slots = (hashes % np.uint64(WORD_SLOTS)).astype(np.int32)
        for first, last in zip(splits[:-1], splits[1:], strict=True):
            words = np.unique(slots[first:last])
            variety = 8 * len(words) // (last - first) if last > first else 9
            yield np.append(words, np.int32(WORD_SLOTS + variety))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, rounds: int = 250, sparsity: float = 3e-4) -> GradeModel:
    """Fits by gradient descent with momentum and a step size per weight (Adam) on all examples at once.

    Every step also moves each weight towards zero by an amount in proportion to ``sparsity``, which leaves weights only to
    the words that matter. Slots seen in fewer than three examples have none. Without examples of two grades at least, all
    weights stay zero and the thresholds give the shares of the grades.
    """
    top = max(1, int(grades.max(initial=0)))
    reached = np.array([(grades >= g).sum() for g in range(1, top + 1)])
    thresholds = -np.log((reached + 0.5) / (len(grades) - reached + 0.5))
    weights = np.zeros(SLOTS)
    if len(np.unique(grades)) < 2:
        return GradeModel(weights, thresholds)
    slots = np.concatenate(features)
    example = np.repeat(np.arange(len(features)), [len(f) for f in features])
    common = np.bincount(slots, minlength=SLOTS)[slots] >= 3
    used, slots = np.unique(slots[common], return_inverse=True)
    example, count = example[common], len(used)
    values = np.concatenate([np.zeros(count), thresholds])
    mean, square, gradient = np.zeros_like(values), np.zeros_like(values), np.empty_like(values)
    for step in range(1, rounds + 1):
        quality = np.bincount(example, values[slots], len(features))
        bounds = np.concatenate([[-np.inf], np.sort(values[count:]), [np.inf]])
        # P(grade = g) = upper - lower, where each is sigmoid(bound - quality).
        lower, upper = (1 / (1 + np.exp(np.clip(quality - bounds[grades + k], -40, 40))) for k in (0, 1))
        density = np.maximum(upper - lower, 1e-12)
        gradient[:count] = np.bincount(slots, (1 - upper - lower)[example], count)
        for g in range(top):
            gradient[count + g] = (lower * (1 - lower) / density)[grades == g + 1].sum() - (
                upper * (1 - upper) / density
            )[grades == g].sum()
        gradient /= len(features)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        size = 0.05 / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        values -= size * mean / (1 - 0.9**step)
        values[:count] = np.sign(values[:count]) * np.maximum(np.abs(values[:count]) - size[:count] * sparsity, 0)
    weights[used] = values[:count]
    return GradeModel(weights, np.sort(values[count:]))


def rated_sample(documents: DataFrame, ratings: DataFrame, rows: int) -> DataFrame:
    """``(grade, text)`` of at most ``rows`` rated documents, the same ones for the same ids."""
    sample = (
        ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)
    )
    return documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), "doc_id").select("grade", "text")


def train_grades(documents: DataFrame, ratings: DataFrame, sample_rows: int = 20_000) -> GradeModel:
    """Fits the model on at most ``sample_rows`` of the rated documents, chosen by a hash of their ids.

    ``ratings`` holds ``doc_id`` and ``grade``, an integer from 0 (worst); rows with a NULL in either are ignored. The texts
    are turned into features where they are stored; one task gathers the features of the sample, whose size is
    bounded, and fits. Without any rating the model expects grade 0 or 1 with equal probability.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            slots = [f.tobytes() for f in text_features(batch.column(1), hasher)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.binary())], names=["grade", "slots"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (grade, slots) for batch in batches
            for grade, slots in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        )
        model = fit_grades([np.frombuffer(s, np.int32) for _, s in rows], np.array([g for g, _ in rows], np.int64))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()]})

    fitted = (
        rated_sample(documents, ratings, sample_rows)
        .mapInArrow(features, "grade int, slots binary").repartition(1)
        .mapInArrow(fit, "weights binary, thresholds binary").head()
    )
    if fitted is None:
        return GradeModel(np.zeros(SLOTS), np.zeros(1))
    return GradeModel(np.frombuffer(fitted.weights), np.frombuffer(fitted.thresholds))


def grade_documents(documents: DataFrame, model: GradeModel, wanted_grade: int | None = None) -> DataFrame:
    """``documents`` with ``expected_grade`` and ``p_wanted``, the probability of at least ``wanted_grade``.

    ``wanted_grade`` is by default the highest. All columns and rows are kept; columns with the new names are replaced. A NULL
    text is scored as an empty one.
    """
    wanted = len(model.thresholds) if wanted_grade is None else wanted_grade
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, p_wanted double")
    def score(texts: pd.Series) -> pd.DataFrame:
        fitted = shared.value
        quality = np.array([fitted.weights[f].sum() for f in text_features(pa.array(texts, pa.string()), WordHasher())])
        reached = 1 / (1 + np.exp(np.clip(fitted.thresholds - quality[:, None], -40, 40)))
        return pd.DataFrame({"expected_grade": reached.sum(axis=1), "p_wanted": reached[:, wanted - 1]})

    kept = documents.drop("expected_grade", "p_wanted", "__grades")
    return kept.withColumn("__grades", score(whole_text())).select(*kept.columns, "__grades.*")


def clean_grade(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Grades from two yes-or-no labels: 0 toxic, 1 poorly written, 2 well written and clean; else NULL."""
    return F.when(F.col(toxic) == 1, 0).when(F.col(quality) == 0, 1).when((F.col(quality) == 1) & (F.col(toxic) == 0), 2)

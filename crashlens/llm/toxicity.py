"""Toxicity by a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters in lower case, look-alike letters of other alphabets and digits written as the Latin
letters they imitate, everything else as a space. So "1d10t" and "IDIОT" with a Cyrillic letter are both "idiot".

An entry of the lexicon is the beginning of a word, or a whole word, that toxic documents hold far more often than others.
One pass of an Aho-Corasick automaton finds all entries in a text. Entries inside an exception phrase don't count. The
weights found, in total and per word of the text, give the probability that the text is toxic.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.quality import rated_sample
from crashlens.llm.tables import whole_text
from crashlens.session import run_folder

#: Letters and digits that look like a Latin letter, and that letter.
LOOK_ALIKES = dict(zip("0134578аеорсухіѕјԁһкмтвнαεορτυνικ", "oieastbaeopcyxisjdhkmtbhaeoptuvik", strict=True))
#: The shortest and the longest entry, with the space before its word.
SHORTEST, LONGEST = 4, 12


class _Folding(dict):
    """For ``str.translate``: characters are looked at when they first occur."""

    def __missing__(self, code: int) -> str:
        character = unicodedata.normalize("NFKC", chr(code)).lower()
        folded = "".join(LOOK_ALIKES.get(c, c if c.isalnum() else " ") for c in character)
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The words of a text, folded, each with one space on either side."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon with its weights, the phrases in which its entries are harmless, and three coefficients.

    Entries and exceptions are folded; a space marks where a word begins or ends.
    """

    lexicon: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, float, float]

    def scanner(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if not len(found):
            return None
        found.make_automaton()
        return found


def matches(text: str, scanner: ahocorasick.Automaton | None) -> list[tuple[int, int, float]]:
    """``(start, end, weight)`` of each entry in a folded text that is not inside an exception phrase."""
    if scanner is None:
        return []
    found, harmless = [], []
    for last, (length, weight) in scanner.iter(text):
        (harmless if weight is None else found).append((last + 1 - length, last + 1, weight))
    return [m for m in found if not any(start <= m[0] and m[1] <= end for start, end, _ in harmless)] if harmless else found


def evidence(text: str, scanner: ahocorasick.Automaton | None) -> tuple[float, float, float]:
    """A constant, the weight of all entries in a folded text, and their weight per word, both damped."""
    total = sum(weight for *_, weight in matches(text, scanner))
    return 1.0, math.log1p(total), math.log1p(100 * total / (text.count(" ") + 20))


@lru_cache(maxsize=200_000)
def _beginnings(word: str) -> tuple[str, ...]:
    word = f" {word} "
    return tuple(word[:end] for end in range(SHORTEST, min(len(word), LONGEST) + 1))


def entries_held(text: str) -> set[str]:
    """All possible lexicon entries that a folded text holds."""
    return {entry for word in set(text.split()) for entry in _beginnings(word)}


def _holders(sample: DataFrame, finder: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """``(part, toxic, clean)``: how many toxic and other documents hold each part that a task's ``finder()`` finds in them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, parts = (Counter(), Counter()), finder()
        for batch in batches:
            for grade, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts[grade].update(parts(fold(text.as_py())))
        held = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(held, pa.string()), "toxic": pa.array([counts[1][p] for p in held], pa.int64()),
             "clean": pa.array([counts[0][p] for p in held], pa.int64())}
        )

    return sample.mapInArrow(count, "part string, toxic long, clean long").groupBy("part").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _surprise(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """The likelihood-ratio statistic (G) of a part's holders against the sizes of the two groups."""
    share = (toxic + clean) / (all_toxic + all_clean)
    return 2 * sum(n * math.log(n / (size * share)) for n, size in ((toxic, all_toxic), (clean, all_clean)) if n)


def choose_entries(candidates: list[tuple[str, int, int]], all_toxic: int, all_clean: int, least: float) -> dict[str, float]:
    """The lexicon from ``(entry, toxic, clean)`` counts, most telling entries first; no entry begins another.

    Of equally telling beginnings of a word the longest is taken. A weight is the logarithm of how many times more often
    toxic documents hold the entry.
    """
    lexicon, beginnings = {}, set()
    ranked = sorted(((_surprise(t, c, all_toxic, all_clean), len(e), e, t, c) for e, t, c in candidates), reverse=True)
    for surprise, _, entry, toxic, clean in ranked:
        shorter = {entry[:end] for end in range(SHORTEST, len(entry))}
        if surprise >= least and entry not in beginnings and not shorter & lexicon.keys():
            lexicon[entry] = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))
            beginnings |= shorter
    return lexicon


def phrases_around(text: str, scanner: ahocorasick.Automaton | None) -> set[str]:
    """Each word with an entry in a folded text, together with the word before and with the word after it."""
    phrases = set()
    for start, end, _ in matches(text, scanner):
        stop = text.find(" ", end - 1)
        before, after = text.rfind(" ", 0, start), text.find(" ", stop + 1)
        if before >= 0:
            phrases.add(text[before : stop + 1])
        if after >= 0:
            phrases.add(text[start : after + 1])
    return phrases


def fit_coefficients(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method. One toxic and nine other empty texts are added, for tables without labels."""
    features = np.vstack([features.reshape(-1, 3), np.tile([1.0, 0, 0], (10, 1))])
    toxic = np.append(toxic, [1.0] + [0.0] * 9)
    penalty, values = np.array([1e-6, 0.01, 0.01]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ values, -30, 30)))
        slope = features.T @ (toxic - p) - penalty * values
        values += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty + 1e-6), slope)
    return tuple(values.tolist())


def train_toxicity(
    documents: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = (), sample_rows: int = 20_000,
    most_entries: int = 5_000, least_surprise: float = 25.0,
) -> ToxicityModel:
    """Learns the model from at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with a NULL in either are ignored. An entry must
    be in three toxic documents and be telling (``least_surprise``, a likelihood-ratio statistic); the
    lexicon takes the ``most_entries`` most frequent ones at most. Phrases with an entry in three or more harmless documents and
    no toxic one become exceptions, beside those given. Without labels the lexicon is empty and every text scores low.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "toxicity_sample")
    rated_sample(documents, labels.select("doc_id", F.col("toxic").alias("grade")), sample_rows).write.parquet(folder)
    sample = spark.read.parquet(folder)
    sizes = dict(sample.groupBy("grade").count().collect())  # two rows
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    telling = (F.col("toxic") >= 3) & (F.col("toxic") * clean > 4 * F.col("clean") * toxic)
    candidates = _holders(sample, lambda: entries_held).where(telling).orderBy(F.desc("toxic"), "clean", "part").limit(10 * most_entries)
    chosen = choose_entries([tuple(row) for row in candidates.collect()], toxic, clean, least_surprise)
    lexicon = dict(sorted(chosen.items(), key=lambda item: -item[1])[:most_entries])
    given = tuple(fold(phrase) for phrase in exceptions)
    first = ToxicityModel(lexicon, given, (0.0, 0.0, 0.0))
    around = _holders(sample, lambda: partial(phrases_around, scanner=first.scanner()))
    harmless = around.where("toxic = 0 AND clean >= 3").orderBy(F.desc("clean"), "part").limit(most_entries)
    learned = ToxicityModel(lexicon, tuple(dict.fromkeys([*given, *(row.part for row in harmless.collect())])), (0.0, 0.0, 0.0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = learned.scanner()
        for batch in batches:
            features = [evidence(fold(text.as_py()), scanner) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], names=["grade", "features"])

    rows = sample.mapInArrow(weigh, "grade int, features array<double>").collect()  # three numbers a sample row
    fitted = fit_coefficients(np.array([row.features for row in rows]), np.array([row.grade for row in rows], float))
    return ToxicityModel(lexicon, learned.exceptions, fitted)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``, the probability that the text is toxic.

    All rows and columns are kept; a column with the new name is replaced. A NULL text is scored as an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner, coefficients = shared.value.scanner(), np.array(shared.value.coefficients)
        for texts in batches:
            features = np.array([evidence(fold(text), scanner) for text in texts]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30))))

    return documents.drop("toxicity").withColumn("toxicity", score(whole_text()))

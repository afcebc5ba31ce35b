"""Spelling variants: words that differ from a more frequent one by a single letter.

Words are compared with a bit-sliced position index. For each position and letter it holds a bitset of the
words with that letter there. A word is looked up letter by letter: a few operations on whole bitsets keep
the words that agree so far, and those that agree but for one letter replaced, added or missing. The latter two are read
from the positions next to the current one.

One error leaves either the first or the second half of a word intact, so only words that share a half are indexed
together. A half that very many words share is cut into blocks; every word is then looked up in each block.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import whole_text
from crashlens.session import run_folder

#: A word is as long a run of Latin letters as possible.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
#: Words indexed together.
BLOCK_WORDS = 4096
#: Rows that a task passes on at a time.
ROWS = 50_000


def lower_words(text: str) -> list[str]:
    """The words of a text with A-Z in lower case; other letters stay as they are."""
    return RUN.findall(text.encode().lower().decode())


def word_counts(documents: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_letters`` letters occurs, if at least ``min_count`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            kept = {word: n for word, n in counts.items() if len(word) >= min_letters}
            return pa.RecordBatch.from_arrays(
                [pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"]
            )

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(lower_words(text.as_py()))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (
        documents.select(whole_text()).mapInArrow(count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )


class PositionIndex:
    """Bitsets over a list of words; bit i stands for the i-th word."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for number, word in enumerate(words):
            bit = 1 << number
            self.of_length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def near(self, word: str, unlike: int = 0) -> int:
        """The words that differ from ``word`` by exactly one letter, replaced, added or missing.

        Those that agree with its first ``unlike`` letters are left out.
        """
        at = self.at.get
        same, replaced, longer, shorter, left_out = self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            longer = (longer | same) & at((i + 1, letter), 0)
            same &= here
            if i + 1 == unlike:
                left_out = same
        size, length = self.of_length.get, len(word)
        found = replaced & size(length, 0) | (longer | same) & size(length + 1, 0) | shorter & size(length - 1, 0)
        return found & ~left_out


def _shared_halves(words: DataFrame, min_letters: int) -> DataFrame:
    """Every word under the halves it may share with a near word: ``(side, letters, half, word, n)``.

    ``letters`` is the length of the shorter word of a pair, whose half counts.
    """
    length = F.char_length("word")
    letters = F.explode(F.filter(F.array(length, length - 1), lambda x: x >= min_letters)).alias("letters")
    first = F.floor(F.col("letters") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), first).alias("half")),
        F.struct(F.lit(1).alias("side"), F.right("word", F.col("letters") - first).alias("half")),
    )
    return words.select("word", "n", letters).select("word", "n", "letters", F.inline(halves))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Looks up the words of each cell in the cell's index; rows must come sorted by cell, frequent words first."""

    def output(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "n_near", "form", "form_n"])

    found: list[tuple] = []
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for (side, letters, *_), cell in groupby(rows, key=lambda row: row[:4]):
        members = [row[4:] for row in cell]
        if len(members) == 1:
            continue
        indexed = [(word, n) for word, n, is_indexed in members if is_indexed]
        index = PositionIndex([word for word, _ in indexed])
        for word, _, _ in members:
            near = index.near(word, letters // 2 if side else 0)
            if len(word) > letters:  # two words of this length meet under their own length
                near &= ~index.of_length.get(len(word), 0)
            if near:
                found.append((word, near.bit_count(), *indexed[(near & -near).bit_length() - 1]))
        if len(found) >= ROWS:
            yield output(found)
            found = []
    yield output(found)


def near_words(words: DataFrame, min_letters: int, folder: str) -> DataFrame:
    """``(word, n_near, form, form_n)`` of every word with near words: their number and the most frequent of them.

    ``words`` must be stored; ``folder`` takes an intermediate table.
    """
    halves = _shared_halves(words, min_letters)
    cell = ["side", "letters", "half"]
    (
        halves.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias("blocks")).where("blocks > 1")
        .write.parquet(folder)
    )
    large = words.sparkSession.read.parquet(folder)
    blocks = F.coalesce("blocks", F.lit(1))
    found = (
        halves.join(large, cell, "left")
        .select(*cell, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "word", "n",
                F.pmod(F.xxhash64("word"), blocks).alias("own"))
        .select(*cell, "block", "word", "n", (F.col("own") == F.col("block")).alias("indexed"))
        .repartition(*cell, "block").sortWithinPartitions(*cell, "block", F.desc("n"), "word")
        .mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")
    )


def follow_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``(word, root)`` for ``(word, form)`` links without cycles: the last word that the links lead to.

    Each round doubles the distance that every word has gone, so there are few.
    """
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/0")
    rounds = 0
    while True:
        roots = spark.read.parquet(f"{folder}/{rounds}")
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(following, "root", "left_semi").isEmpty():
            return roots
        rounds += 1
        roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(
            f"{folder}/{rounds}"
        )


def group_spellings(documents: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at least ``min_letters``
    letters that occur ``min_count`` times or more (``n``) in all texts. ``n_near`` counts the words that differ
    from this one by exactly one letter replaced, added or missing. ``form`` is the most frequent of them, the first in
    code-point order of equally frequent ones, if it is at least ``dominance`` times as frequent (2 or more); else NULL.
    ``root`` is where the forms lead to in the end, the word itself if it has none.

    A NULL text has no words. Repeated rows count as often as they occur. Other columns are ignored. No texts: no rows.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    spark = documents.sparkSession
    folder = run_folder(spark, "spellings")
    word_counts(documents, min_letters, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near_words(words, min_letters, f"{folder}/large").write.parquet(f"{folder}/near")
    is_form = F.col("form_n") >= dominance * F.col("n")
    spellings = words.join(spark.read.parquet(f"{folder}/near"), "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    roots = follow_forms(spellings.where("form IS NOT NULL"), f"{folder}/roots")
    return spellings.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

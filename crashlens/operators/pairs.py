"""Counting row combinations across tables without forming them.

Most questions about the extract pair every row of one table with every row
of another that shares ``CRASH_ID``. A crash with u units and p persons gives
u x p pairs, and a pile-up crash with hundreds of units multiplies that
fan-out in a single join task. Counting pairs does not need the pairs:
count each side per crash (and per grouping value) first, join those counts
on the crash, and sum the products. Each side is reduced map-side before it
is shuffled, so a hot crash contributes one small row per grouping value
instead of its full row set, and the join input grows with the number of
crashes, not with the number of pairs.

When the pairs themselves are the result, :func:`repeat_rows` emits them from
the counts in bounded chunks spread over tasks, so one crash never has to be
expanded by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRASH_KEY = "CRASH_ID"


def per_key_counts(df: DataFrame, cols: Sequence[str] = (), name: str = "n", key: str = CRASH_KEY) -> DataFrame:
    """Rows of ``df`` per join key and ``cols`` values, as column ``name``."""
    return df.groupBy(key, *cols).agg(F.count(F.lit(1)).alias(name))


def spread(df: DataFrame, *key: str) -> DataFrame:
    """``df`` dealt out by ``key`` over all shuffle partitions, for joins of tables with millions of short keys.

    Adaptive execution merges partitions by their compressed size. Sorted ids compress so well that a few tasks would get all rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def combination_count(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    by: Sequence[str],
    name: str = "count",
    key: str = CRASH_KEY,
) -> DataFrame:
    """Number of row combinations sharing ``key``, grouped by ``by``.

    ``sides`` lists each table (already filtered) with the columns of it that
    appear in ``by``. The result equals joining all sides on ``key`` and
    counting rows per ``by``, but only per-key counts are joined. List the
    sides keyed by ``key`` alone first so that they meet before the wider one.
    """
    joined: DataFrame | None = None
    weight: Column | None = None
    for i, (df, cols) in enumerate(sides):
        n = f"_n{i}"
        counts = per_key_counts(df, cols, n, key)
        joined = counts if joined is None else joined.join(counts, key)
        weight = F.col(n) if weight is None else weight * F.col(n)
    assert joined is not None and weight is not None
    return joined.groupBy(*by).agg(F.sum(weight).alias(name))


def repeat_rows(df: DataFrame, times: str, chunk: int = 4096) -> DataFrame:
    """Emits each row of ``df`` ``times`` times and drops the ``times`` column.

    Rows to be repeated at most ``chunk`` times are expanded where they are,
    with no shuffle. Rows needing more copies (the hot keys) are first cut
    into chunks of ``chunk`` copies, and the chunks are hash-distributed
    over the shuffle partitions before they are expanded, so a row to be
    repeated millions of times is expanded by many tasks. When both branches
    share an input shuffle, Spark reuses it instead of recomputing it.
    """
    n = F.col(times)
    copy = F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")
    few = df.where((n > 0) & (n <= chunk)).withColumn("_copies", n.cast("int"))
    few = few.select("*", copy).drop("_copies", "_copy", times)

    last_chunk = F.floor((n - F.lit(1)) / F.lit(chunk)).cast("long")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = (
        df.where(n > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
        .withColumn("_copies", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk)).cast("int"))
        .repartition(parts, *[F.col(c) for c in df.columns if c != times], F.col("_chunk"))
    )
    many = many.select("*", copy).drop("_chunk", "_copies", "_copy", times)
    return few.unionByName(many)

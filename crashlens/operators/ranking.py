"""Deterministic ranking: counts, top-k, rank slices and top value per group.

Every ranking orders by its measure descending with NULL last, then by its
key ascending with NULL last, so ties always break the same way and a result
written to a file agrees with the answer taken from it.

``orderBy(...).limit(k)`` plans as a single ``TakeOrderedAndProject``: each
partition keeps its own k best rows and only those meet in one task, so no
full sort or large shuffle is needed. Ranking inside groups uses
``row_number`` over a window partitioned by the group, which Catalyst turns
into a ``WindowGroupLimit`` before and after the shuffle when only the first
ranks are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(measure: str, keys: Sequence[str] | str) -> list[Column]:
    """Sort order: measure descending NULL last, then each key ascending NULL last."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def group_count(df: DataFrame, keys: Sequence[str] | str, name: str = "count") -> DataFrame:
    """Rows per value of ``keys``; NULL is its own group. Partial counts are combined map-side."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_ranked(df: DataFrame, measure: str, keys: Sequence[str] | str) -> DataFrame:
    """All rows in rank order."""
    return df.orderBy(*rank_order(measure, keys))


def top_k(df: DataFrame, measure: str, keys: Sequence[str] | str, k: int) -> DataFrame:
    """The first ``k`` rows in rank order (fewer if fewer exist)."""
    return df.orderBy(*rank_order(measure, keys)).limit(k)


def rank_slice(df: DataFrame, measure: str, keys: Sequence[str] | str, first: int, last: int) -> DataFrame:
    """Rows ranked ``first`` to ``last`` (1-based, inclusive), in rank order."""
    if first < 1 or last < first:
        raise ValueError(f"bad rank range {first}..{last}")
    return df.orderBy(*rank_order(measure, keys)).offset(first - 1).limit(last - first + 1)


def with_rank(df: DataFrame, measure: str, keys: Sequence[str] | str, name: str = "rank") -> DataFrame:
    """Adds the 1-based position of every row in the global rank order.

    The window has no partition, so the rank is computed in one task after a
    sort; use it only on already aggregated, small results.
    """
    w = Window.orderBy(*rank_order(measure, keys))
    return df.withColumn(name, F.row_number().over(w))


def rank_within(
    df: DataFrame,
    group: Sequence[str] | str,
    measure: str,
    keys: Sequence[str] | str,
    name: str = "rank",
) -> DataFrame:
    """Adds the 1-based position of each row within its group."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*rank_order(measure, keys))
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(
    df: DataFrame,
    group: Sequence[str] | str,
    measure: str,
    keys: Sequence[str] | str,
    k: int = 1,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group, with their rank in column ``name``."""
    return rank_within(df, group, measure, keys, name).where(F.col(name) <= k)


def among_top(df: DataFrame, top: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals a value listed in ``top``.

    ``top`` must be a bounded result such as :func:`top_k`'s, so it is
    broadcast; the semi-join uses plain equality, so NULL never matches.
    """
    return df.join(F.broadcast(top.select(col)), on=col, how="left_semi")

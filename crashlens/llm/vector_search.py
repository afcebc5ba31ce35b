"""Exact nearest vectors by inner product, found with global score histograms.

All queries of a block are scored against every vector. A first histogram of each query's scores, summed over all
tasks, shows the bin that holds the k-th highest score; the next one divides that bin, until it is a single score.
Then every task returns its vectors above that score, and of those that equal it the ones with the smallest ids,
which settles ties. Scores are computed anew in each pass, so nothing but histograms and
results is ever stored or shuffled.

Queries are broadcast in blocks of bounded size. More queries mean more passes, each over all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import run_folder

#: Queries scored together; with their vectors they are what one broadcast holds.
QUERY_BLOCK = 4096
#: Bins of a histogram.
BINS = 256
#: Scores a task holds at a time.
SCORES = 4_000_000


def integer_vector(column: str, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); NULL if the vector or a component is NULL or not finite."""
    usable = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")))


@dataclass(frozen=True)
class QueryBlock:
    """Queries of one dimension, and for each the score range ``low`` to ``low + width`` with its k-th score."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    width: np.ndarray
    missing: np.ndarray  # how many of the k best are in the range


def _scores(batch: pa.RecordBatch, queries: QueryBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of a run of vectors and their scores, one row per query; a query's own row scores lowest."""
    ids, column = batch.column(0).to_numpy(), batch.column(1)
    values = column.flatten().to_numpy().reshape(len(ids), -1)
    step = max(1, SCORES // max(1, len(queries.ids)))
    largest = float(np.abs(queries.vectors).max(initial=0)) * float(np.abs(values).max(initial=0)) * values.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # both exact; the first is faster
    for first in range(0, len(ids), step):
        part = values[first : first + step]
        scores = (queries.vectors.astype(kind) @ part.T.astype(kind)).astype(np.int64)
        scores[queries.ids[:, None] == ids[first : first + step]] = np.iinfo(np.int64).min
        yield ids[first : first + step], scores


def _scan(vectors: DataFrame, queries: QueryBlock, rows: Callable, schema: str) -> DataFrame:
    """Applies ``rows(ids, scores, queries)`` to all scores; it returns one array per column."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)
    names = [column.split()[0] for column in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for ids, scores in _scores(batch, shared.value):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows(ids, scores, shared.value)], names=names)

    return vectors.mapInArrow(scan, schema)


def _histogram(ids: np.ndarray, scores: np.ndarray, queries: QueryBlock) -> tuple[np.ndarray, ...]:
    above = scores - queries.low[:, None]
    size = -(-queries.width // BINS)
    inside = (above >= 0) & (above < queries.width[:, None]) & (scores != np.iinfo(np.int64).min)
    query, vector = np.nonzero(inside)
    bins, counts = np.unique(query * BINS + above[query, vector] // size[query], return_counts=True)
    return bins // BINS, bins % BINS, counts


def _refine(vectors: DataFrame, queries: QueryBlock) -> QueryBlock:
    """Narrows each query's range to the bin with its k-th score."""
    counts = _scan(vectors, queries, _histogram, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    wanted = vectors.sparkSession.createDataFrame(
        list(enumerate(queries.missing.tolist())), "query long, missing long"
    )
    found = (
        counts.withColumn("reached", F.sum("n").over(down)).join(wanted, "query")
        .where("reached >= missing AND reached - n < missing")
        .select("query", "bin", (F.col("missing") - F.col("reached") + F.col("n")).alias("missing")).collect()
    )  # a row per query of the block
    low, width, missing = queries.low.copy(), queries.width.copy(), queries.missing.copy()
    size = -(-queries.width // BINS)
    for query, bin_, rest in found:
        low[query] += bin_ * size[query]
        missing[query] = rest
    width = np.where(width > 1, size, width)
    return replace(queries, low=low, width=width, missing=missing)


def _search_block(vectors: DataFrame, queries: QueryBlock, k: int) -> DataFrame:
    while queries.width.max() > 1:
        queries = _refine(vectors, queries)

    def best(ids: np.ndarray, scores: np.ndarray, found: QueryBlock) -> tuple[np.ndarray, ...]:
        above = scores > found.low[:, None]
        ties = (scores == found.low[:, None]) & (scores != np.iinfo(np.int64).min)
        order = np.argsort(ids, kind="stable")
        ties[:, order] &= np.cumsum(ties[:, order], axis=1) <= k
        query, vector = np.nonzero(above | ties)
        return found.ids[query], ids[vector], scores[query, vector]

    return _scan(vectors, queries, best, "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, embedding: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` marks the rows of ``vectors`` that are queries. Components are compared as
    ``floor(256 * x)``; the score is the integer inner product. Ties go to the smaller ``vec_id``. A query with
    fewer than ``k`` others gets all of them. Products must fit a signed 64-bit integer.

    Vectors that are NULL or hold a NULL or non-finite component take no part, nor do rows without ``vec_id``.
    Only vectors of the same dimension are compared. A repeated ``vec_id`` is one vector per row, and none
    of them is another's neighbour; as a query, the smallest of them counts. Other columns are ignored; no vectors or no queries give no rows.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "nearest_vectors")
    usable = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), integer_vector(embedding).alias("vector"), is_query.alias("is_query")
    ).where("vector IS NOT NULL AND size(vector) > 0").withColumn("dimension", F.size("vector"))
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x)))).alias("largest")
    groups = usable.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("vectors"), F.count_if("is_query").alias("queries"), largest
    ).where("queries > 0 AND vectors > 1").collect()  # a row per dimension
    results = []
    for group in groups:
        same = usable.where(F.col("dimension") == group.dimension)
        blocks = -(-group.queries // QUERY_BLOCK)
        for block in range(blocks):
            chosen = same.where("is_query").where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
            rows = chosen.groupBy("vec_id").agg(F.min("vector").alias("vector")).toArrow()
            if not rows.num_rows:
                continue
            values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
            reach = np.abs(values).sum(axis=1) * group.largest
            queries = QueryBlock(
                rows["vec_id"].to_numpy(), values, -reach, 2 * reach + 1,
                np.full(rows.num_rows, min(k, group.vectors - 1)),
            )
            results.append(f"{folder}/{len(results)}")
            _search_block(same.select("vec_id", "vector"), queries, k).write.parquet(results[-1])
    found = spark.read.parquet(*results) if results else spark.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

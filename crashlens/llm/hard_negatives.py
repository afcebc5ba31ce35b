"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

A distance tree (see :mod:`crashlens.llm.distance_tree`) is built on a bounded sample, and every vector goes to its leaf. An
anchor's best positives in the sample bound the score of its best ones overall, and its positives' scores bound those of its
negatives. The tree turns these bounds into the few leaves that matter, which are then searched exactly.

Large leaves are cut into parts, and anchors of one leaf travel together, so a task compares bounded
numbers of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.distance_tree import DistanceTree, lengthen
from crashlens.llm.vector_search import integer_vector
from crashlens.session import run_folder

#: Vectors from which the tree is built, and which give the first bounds.
SAMPLE_ROWS = 16_384
#: Vectors of a leaf, or of a part of it, that a task compares with anchors; and anchors compared at a time.
PART_ROWS, ANCHORS = 4096, 256
#: Anchors of a leaf that travel together.
GROUP_ANCHORS = 2048
LOWEST = np.iinfo(np.int64).min
CELL = ["leaf", "part", "anchors"]
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class _Sample:
    tree: DistanceTree
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one dimension as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def scores_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` and ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # both exact; the first is faster
    return (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)


def best_places(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row; of equal ones those further left."""
    n = scores.shape[1]
    keys = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), LOWEST)
    k = min(k, n)
    columns = np.argpartition(keys, n - k, axis=1)[:, n - k :].ravel()
    rows = np.arange(len(keys)).repeat(k)
    found = keys[rows, columns] != LOWEST
    return rows[found], columns[found]


def _usable(vectors: DataFrame, is_anchor: Column, embedding: str) -> DataFrame:
    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), integer_vector(embedding).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("vector IS NOT NULL AND size(vector) > 0")


def _plant(usable: DataFrame, total: int, length: float) -> _Sample:
    """The tree and the sample that it was built on."""
    share = min(1.0, 1.2 * SAMPLE_ROWS / total)
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(SAMPLE_ROWS).toArrow()
    sample = sample if sample.num_rows else usable.limit(1).toArrow()
    vectors = _matrix(sample["vector"])
    tree = DistanceTree.build(lengthen(vectors, length), length, total, PART_ROWS)
    return _Sample(tree, sample["vec_id"].to_numpy(), sample["label"].to_numpy(), vectors)


def _place_all(usable: DataFrame, sample: _Sample, folder: str) -> DataFrame:
    """Stores every vector with its leaf; the tree learns the distance ranges and the number of vectors in each leaf."""
    spark, tree = usable.sparkSession, sample.tree
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = shared.value.place(lengthen(_matrix(batch.column(2)), shared.value.length))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=[*batch.schema.names, "leaf"])

    usable.mapInArrow(place, "vec_id long, label long, vector array<long>, is_anchor boolean, leaf long").write.parquet(folder)
    placed = spark.read.parquet(folder)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for node in own.nodes:  # a worker may hold the tree from an earlier task
            node.__post_init__()
        for batch in batches:
            if batch.num_rows:
                own.place(lengthen(_matrix(batch.column(0)), own.length), measure=True)
        for node in own.nodes:
            points, children = np.nonzero(node.low < np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(points), node.number)), pa.array(points), pa.array(children),
                 pa.array(node.low[points, children]), pa.array(node.high[points, children])],
                names=["node", "point", "child", "low", "high"],
            )

    ranges = placed.select("vector").mapInArrow(measure, "node long, point long, child long, low double, high double")
    for node, point, child, low, high in ranges.groupBy("node", "point", "child").agg(F.min("low"), F.max("high")).collect():
        tree.nodes[node].low[point, child], tree.nodes[node].high[point, child] = low, high  # as many as the tree has
    for leaf, rows in placed.groupBy("leaf").count().collect():
        tree.rows[leaf] = rows
    return placed


def _search(
    placed: DataFrame, anchors: DataFrame, sample: _Sample, bounds: Callable, compare: Callable, schema: str, folder: str
) -> DataFrame:
    """Compares anchors with the leaves that ``bounds(anchors, sample)`` leaves over.

    ``anchors`` holds ``anchor_id``, ``label``, ``vector``, the group it travels with (``anchors``) and what ``compare``
    needs besides. ``folder`` takes an intermediate table.
    """
    spark = placed.sparkSession
    shared = spark.sparkContext.broadcast(sample)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value.tree
        parts = -(-tree.rows // PART_ROWS)
        for batch in (b.slice(first, ANCHORS) for b in batches for first in range(0, b.num_rows, ANCHORS)):
            reached = tree.reach(_matrix(batch.column(2)), *bounds(batch, shared.value))
            rows, leaves = np.nonzero(reached)
            copies = parts[leaves]
            part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            visits = batch.take(pa.array(np.repeat(rows, copies)))
            yield pa.RecordBatch.from_arrays(
                [*visits.columns, pa.array(np.repeat(leaves, copies)), pa.array(part)], names=[*batch.schema.names, "leaf", "part"]
            )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    anchors.mapInArrow(visit, f"{kinds}, leaf long, part long").write.parquet(folder)
    parts = F.element_at(F.array(*(F.lit(int(n)) for n in -(-sample.tree.rows // PART_ROWS))), F.col("leaf").cast("int") + 1)
    rows = placed.select("leaf", F.pmod(F.xxhash64("vec_id"), parts).alias("part"), "vec_id", "label", "vector").join(
        spark.read.parquet(folder).select(*CELL).distinct(), ["leaf", "part"]
    )

    def cell(anchor_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        names = [column.split()[0] for column in schema.split(", ")]
        found = []
        if anchor_rows.num_rows and vector_rows.num_rows:
            vector_rows = vector_rows.sort_by("vec_id")
            ids, labels, vectors = vector_rows["vec_id"].to_numpy(), vector_rows["label"].to_numpy(), _matrix(vector_rows["vector"])
            for first in range(0, anchor_rows.num_rows, ANCHORS):
                some = anchor_rows.slice(first, ANCHORS)
                anchor_ids = some["anchor_id"].to_numpy()
                scores = scores_of(_matrix(some["vector"]), vectors)
                same = some["label"].to_numpy()[:, None] == labels
                for number, allowed, k in compare(some, scores, same, anchor_ids[:, None] != ids):
                    row, column = best_places(scores, allowed, k)
                    found.append((anchor_ids[row], np.full(len(row), number), ids[column], scores[row, column]))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(names, columns, strict=True)))

    return spark.read.parquet(folder).groupBy(*CELL).cogroup(rows.groupBy(*CELL)).applyInArrow(cell, schema)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80,
    embedding: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score nearly as high.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. A score is the
    inner product with the anchor, of components taken as ``floor(256 * x)``. An anchor's positives are the ``positives`` other
    vectors of its label that score highest. A positive's negatives are the ``negatives`` highest-scoring vectors of
    other labels whose score is at most the positive's and at least ``lowest_percent`` percent of it. Ties go to the
    smaller ``vec_id``; fewer than wanted are all returned.

    ``vectors`` holds ``vec_id``, ``label`` and the embedding, ``is_anchor`` marks its anchors. Rows with a NULL in one of them, or
    with a NULL or non-finite component, take no part. Only vectors of one dimension are compared. Rows that share an
    id are vectors of their own, never each other's positive; as an anchor, the one with the smallest label and vector
    counts. Other columns are ignored. No vectors or no anchors: no rows.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard_negatives")
    usable = _usable(vectors, is_anchor, embedding)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    groups = usable.groupBy(F.size("vector").alias("dimension")).agg(
        F.count(F.lit(1)).alias("vectors"), F.count_if("is_anchor").alias("anchors"), F.max(square).alias("square")
    ).where("anchors > 0").collect()  # a row per dimension
    for group in groups:
        same = usable.where(F.size("vector") == group.dimension)
        _mine(
            same, group.vectors, group.anchors, group.square**0.5, positives, negatives, lowest_percent, f"{folder}/{group.dimension}"
        ).write.parquet(f"{folder}/found/dimension={group.dimension}")
    if not groups:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(f"{folder}/found").select(*(c.split()[0] for c in RESULT.split(", ")))


def _mine(
    usable: DataFrame, total: int, anchor_rows: int, length: float, positives: int, negatives: int, lowest_percent: int, folder: str
) -> DataFrame:
    spark = usable.sparkSession
    sample = _plant(usable, total, length)
    placed = _place_all(usable, sample, f"{folder}/placed")
    first = F.min(F.struct("label", "vector", "leaf")).alias("first")
    # Anchors line up by leaf, and within a leaf by a hash; each group takes an equal stretch of the line.
    shares = np.concatenate([[0.0], np.cumsum(sample.tree.rows) / total])
    ends = F.array(*(F.lit(float(share)) for share in shares))
    leaf, within = F.col("first.leaf").cast("int"), F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
    place = F.get(ends, leaf) * (1 - within) + F.get(ends, leaf + 1) * within
    group = F.floor(place * -(-anchor_rows // GROUP_ANCHORS))
    anchors = placed.where("is_anchor").groupBy("vec_id").agg(first).select(
        F.col("vec_id").alias("anchor_id"), "first.label", "first.vector", group.alias("anchors")
    )

    def positive_bounds(batch: pa.RecordBatch, known: _Sample) -> tuple[np.ndarray, np.ndarray]:
        """No positive can score lower than the last of the best ones in the sample."""
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        scores = scores_of(_matrix(batch.column(2)), known.vectors)
        scores = np.where((labels[:, None] == known.labels) & (ids[:, None] != known.ids), scores, LOWEST)
        most = np.full(len(ids), np.inf)
        if scores.shape[1] < positives:
            return -most, most
        last = np.partition(scores, -positives, axis=1)[:, -positives]
        return np.where(last == LOWEST, -np.inf, last), most

    def compare_positives(some: pa.Table, scores: np.ndarray, same: np.ndarray, others: np.ndarray):
        yield 0, same & others, positives

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    (
        _search(placed, anchors, sample, positive_bounds, compare_positives,
                "anchor_id long, number long, positive_id long, positive_score long", f"{folder}/positive_visits")
        .withColumn("number", F.row_number().over(best).cast("long")).where(F.col("number") <= positives)
        .write.parquet(f"{folder}/positives")
    )
    chosen = spark.read.parquet(f"{folder}/positives")
    limits = chosen.where("positive_score >= 0").groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("number", "positive_score"))).alias("limits")
    )

    def negative_bounds(batch: pa.RecordBatch, known: _Sample) -> tuple[np.ndarray, np.ndarray]:
        scores = [[limit["positive_score"] for limit in row] for row in batch.column(4).to_pylist()]
        return np.array([min(s) * lowest_percent / 100 for s in scores]), np.array([float(max(s)) for s in scores])

    def compare_negatives(some: pa.Table, scores: np.ndarray, same: np.ndarray, others: np.ndarray):
        limit_lists = some["limits"].to_pylist()
        for number in range(1, positives + 1):
            limit = np.array([next((x["positive_score"] for x in row if x["number"] == number), -1) for row in limit_lists])[:, None]
            yield number, ~same & others & (limit >= 0) & (scores <= limit) & (100 * scores >= lowest_percent * limit), negatives

    nearest = Window.partitionBy("anchor_id", "number").orderBy(F.desc("negative_score"), "negative_id")
    found = _search(
        placed, anchors.join(limits, "anchor_id"), sample, negative_bounds, compare_negatives,
        "anchor_id long, number long, negative_id long, negative_score long", f"{folder}/negative_visits",
    ).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= negatives)
    return found.join(chosen, ["anchor_id", "number"]).select(*(c.split()[0] for c in RESULT.split(", ")))

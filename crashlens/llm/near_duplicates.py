"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

1. Every text becomes the set of its word n-grams (64-bit hashes) and a MinHash sketch of that set, cut into
   bands. Documents with equal sets are copies and go on as one.
2. Sets that agree in a whole band share a bucket. Only buckets with company matter, and of buckets
   with the same members one is enough.
3. The full n-gram sets are shuffled to their buckets, where every pair of different sets is verified. A large bucket
   is cut into blocks, and each pair of blocks is a task of its own. A pair that shares several buckets
   counts in the first. Pairs are counted, not emitted.
4. Linked documents form groups (connected components).

The number of bands follows from the recall wanted at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import whole_text
from crashlens.llm.words import WordHasher, mix, text_bytes
from crashlens.operators.components import component_labels
from crashlens.session import run_folder

#: Sets of one bucket that a task compares with each other or with as many others.
BLOCK_SETS = 1000
#: Documents whose n-grams a task holds at a time.
GATHERED_ROWS = 500
#: n-grams of a set that are hashed at a time.
SET_SLICE = 1 << 11


def banding(threshold: float, recall: float, most_hashes: int = 100) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    More rows let fewer unlike pairs through but need more bands; the most rows that ``most_hashes`` allows are
    taken.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hashes cannot reach a recall of {recall} at {threshold}")
    return best


def ngram_sets(texts: pa.Array, n: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted set of hashed word n-grams of each text; all words together if there are fewer than n."""
    weights = np.multiply.accumulate(np.full(n, 0xD6E8FEB86659FD93, np.uint64))
    for _, data, offsets in text_bytes(texts):
        words, splits = hasher.hash(data, offsets)
        grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            grams += words[k : k + len(grams)] * weights[k]
        grams = mix(grams)
        for first, last in zip(splits[:-1], splits[1:], strict=True):
            if last - first >= n:
                yield np.unique(grams[first : last - n + 1])
            elif last > first:
                yield mix((words[first:last] * weights[: last - first]).sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first))
            else:
                yield np.empty(0, np.uint64)


def sketches(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, set_id, bands)``: a 128-bit digest of the n-gram set and the hash of each band."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 1 << 63, bands * rows, np.uint64)
    weights = random.integers(0, 1 << 63, rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            set_ids, values = [], []
            for grams in ngram_sets(batch.column(1), n, hasher):
                if not len(grams):
                    set_ids.append(None)
                    values.append(None)
                    continue
                least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
                for first in range(0, len(grams), SET_SLICE):
                    hashed = grams[first : first + SET_SLICE, None] * factors + offsets
                    np.minimum(least, hashed.min(axis=0), out=least)
                set_ids.append(xxhash.xxh3_128_digest(grams.tobytes()))
                values.append(mix((mix(least).reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(set_ids, pa.binary()), pa.array(values, pa.list_(pa.int64()))],
                names=["doc_id", "set_id", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        sketch, "doc_id long, set_id binary, bands array<long>"
    )


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """``(set_id, doc_id, copies, buckets)`` of every set with company: its buckets by band, of those with equal members one."""
    placed = sets.select("set_id", "doc_id", "copies", F.posexplode("bands").alias("band", "value"))
    buckets = (
        placed.groupBy("band", "value")
        .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("a"),
             F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("b"))
        .where("members > 1")
        .groupBy("members", "a", "b").agg(F.min(F.struct("band", "value")).alias("bucket"))
        .select("bucket.band", "bucket.value", "members")
    )
    return placed.join(buckets, ["band", "value"]).groupBy("set_id", "doc_id", "copies").agg(
        F.sort_array(F.collect_list(F.struct("band", "value", "members"))).alias("buckets")
    )


class _Links:
    """Union-find over the sets of one comparison."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)


def compare_sets(table: pa.Table, threshold: float) -> pa.Table:
    """Verifies the pairs of one bucket, or of two of its blocks; see :func:`near_duplicates`."""
    rows = {set_id: row for row, set_id in enumerate(table["set_id"].to_pylist())}  # repeated rows bring a set again
    table = table.take(list(rows.values())).sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    copies = table["copies"].to_numpy()
    block = table["block"].to_numpy()
    band = table["band"][0].as_py()
    across = table["low"][0].as_py() != table["high"][0].as_py()
    earlier = np.zeros((len(ids), band), np.int64)  # the buckets of each set in the bands before this one
    for row, buckets in enumerate(table["buckets"].to_pylist()):
        for bucket in buckets:
            if bucket["band"] < band:
                earlier[row, bucket["band"]] = bucket["value"] or 1
    sets = [np.frombuffer(value.as_py(), np.uint64) for value in table["grams"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    grams, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(grams), bool)
    links, components = np.zeros(len(ids), np.int64), _Links(len(ids))
    for x in range(len(ids) - 1):
        marked[numbers[starts[x] : starts[x + 1]]] = True
        common = np.add.reduceat(marked[numbers[starts[x + 1] :]], starts[x + 1 : -1] - starts[x + 1], dtype=np.int64)
        marked[numbers[starts[x] : starts[x + 1]]] = False
        alike = common >= threshold * (sizes[x] + sizes[x + 1 :] - common)
        if across:
            alike &= block[x + 1 :] != block[x]
        others = np.flatnonzero(alike) + x + 1
        new = others[~((earlier[others] == earlier[x]) & (earlier[x] != 0)).any(axis=1)]
        links[x] += copies[new].sum()
        links[new] += copies[x]
        for y in new.tolist():
            components.join(x, y)
    linked = np.flatnonzero(links)
    return pa.table({
        "set_id": table["set_id"].take(pa.array(linked)), "doc_id": ids[linked], "root": ids[[components.find(x) for x in linked.tolist()]] if len(linked) else ids[:0],
        "links": links[linked],
    })


def near_duplicates(documents: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``links``.

    ``links`` is the number of other documents whose sets of word ``n``-grams have a Jaccard similarity of at least
    ``threshold`` with this one's, copies included. Documents joined by links, directly or through others, share a
    ``class_id``: the smallest ``doc_id`` among them. A pair exactly at the threshold is found with probability
    ``recall``, a closer one more surely; no unlike pair is ever linked.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased. A text of fewer than ``n``
    words has one n-gram, all its words. A text without words (or NULL) is a class of its own without links.
    Rows without ``doc_id`` are left out, since no class could name them. ``doc_id`` must be an integer; rows
    that share an id are documents of their own. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near_duplicates")
    documents = documents.where(F.col("doc_id").isNotNull())
    bands, rows = banding(threshold, recall)
    sketches(documents, n, bands, rows).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    (
        sketched.where("set_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .write.parquet(f"{folder}/sets")
    )
    sets = spark.read.parquet(f"{folder}/sets")
    candidates = _shared_buckets(sets)

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in (rows.slice(first, GATHERED_ROWS) for rows in batches for first in range(0, rows.num_rows, GATHERED_ROWS)):
            grams = [g.tobytes() for g in ngram_sets(batch.column(4), n, hasher)]
            # Other texts may share the document's id.
            own = [xxhash.xxh3_128_digest(g) == s for g, s in zip(grams, batch.column(0).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(grams, pa.binary())], names=["set_id", "doc_id", "copies", "buckets", "grams"]
            ).filter(pa.array(own, pa.bool_()))

    gathered = (
        candidates.join(documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")), "doc_id")
        .select("set_id", "doc_id", "copies", "buckets", "text")
        .mapInArrow(with_grams, "set_id binary, doc_id long, copies long, buckets array<struct<band:int,value:long,members:long>>, grams binary")
        .select("*", F.explode("buckets").alias("bucket"))
    )
    blocks = F.ceil(F.col("bucket.members") / BLOCK_SETS)
    block = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    cells = (
        gathered.select("set_id", "doc_id", "copies", "buckets", "grams", "bucket.band", "bucket.value", block.alias("block"),
                        F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1)).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    )
    (
        cells.groupBy("band", "value", "low", "high")
        .applyInArrow(lambda table: compare_sets(table, threshold), "set_id binary, doc_id long, root long, links long")
        .write.parquet(f"{folder}/links")
    )
    found = spark.read.parquet(f"{folder}/links")
    classes = found.groupBy("set_id", "doc_id").agg(F.sum("links").alias("links")).join(
        component_labels(found, "doc_id", "root"), "doc_id"
    ).drop("doc_id")
    sets.select("set_id", "doc_id", "copies").join(classes, "set_id", "left").select(
        "set_id", F.coalesce("label", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    ).write.parquet(f"{folder}/members")  # stored, so that a set with very many copies can be split over tasks
    return sketched.select("doc_id", "set_id").join(spark.read.parquet(f"{folder}/members"), "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links")
    )

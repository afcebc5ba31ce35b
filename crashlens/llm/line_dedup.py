"""Removing lines that several documents share, such as menus, notices and other boilerplate.

The lines of all documents are exploded and their normal forms hashed. A hash found in at least
``min_documents`` documents is repeated, and its lines stay only in the document with the smallest id.
The other documents are put together again from the lines left, by position. Counting combines
map-side, and the repeated hashes are stored before they are joined with all lines, so adaptive execution can spread a line
that a third of all documents share over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crashlens.llm.tables import whole_text
from crashlens.session import run_folder

WHITE_SPACE = " \t\n\x0b\f\r"
#: Rows of hashes that a task passes on at a time.
ROWS = 100_000


def line_hash(line: str, min_characters: int) -> bytes | None:
    """A 128-bit hash of the line without outer ASCII white space, A-Z lower-cased; None if it is too short."""
    line = line.strip(WHITE_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_characters else None


def line_hashes(documents: DataFrame, min_characters: int) -> DataFrame:
    """``(doc_id, line)``: the hash of each different line of a document."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.binary())], names=["doc_id", "line"])

        ids, hashes, kind = [], [], None
        for rows in batches:
            kind = rows.column(0).type
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                found = {line_hash(line, min_characters) for line in text.as_py().split("\n")} - {None}
                ids.extend([doc_id] * len(found))
                hashes.extend(found)
                if len(ids) >= ROWS:
                    yield batch()
                    ids, hashes = [], []
        if ids:
            yield batch()

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", whole_text().alias("text")).mapInArrow(explode, f"doc_id {key}, line binary")


def drop_shared_lines(documents: DataFrame, min_documents: int = 2, min_characters: int = 10) -> DataFrame:
    """``documents`` without the lines that an earlier document holds too.

    Lines end at ``\\n``. Two lines are the same when they match without ASCII white space at both ends and with A-Z
    lower-cased. Lines of at least ``min_characters`` code points (without that white space) found in
    at least ``min_documents`` documents stay only in the one with the smallest ``doc_id``, there all of them.

    Returns every row with all its columns, ``text`` put together again, and ``n_lines`` (before) and
    ``n_dropped``; columns with these names are replaced. A NULL or empty text is one empty line and comes
    back empty. Rows without ``doc_id`` keep their lines. Rows that share an id count as one document.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "shared_lines")
    line_hashes(documents.where(F.col("doc_id").isNotNull()), min_characters).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    (
        lines.groupBy("line").agg(F.min("doc_id").alias("first_id"), F.count_distinct("doc_id").alias("documents"))
        .where(F.col("documents") >= min_documents).write.parquet(f"{folder}/shared")
    )
    dropped = (
        lines.join(spark.read.parquet(f"{folder}/shared"), "line").where("doc_id != first_id")
        .groupBy("doc_id").agg(F.collect_set("line").alias("__dropped_lines"))
    )
    kept = documents.drop("n_lines", "n_dropped")
    schema = StructType(
        [StructField("text", StringType()) if f.name == "text" else f for f in kept.schema]
        + [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    )
    place = kept.columns.index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for text, dropped_lines in zip(batch.column(place), batch.column(batch.num_columns - 1), strict=True):
                text, unwanted = text.as_py() or "", dropped_lines.as_py()
                all_lines = text.split("\n")
                left = all_lines
                if unwanted:
                    unwanted = set(unwanted)
                    left = [line for line in all_lines if line_hash(line, min_characters) not in unwanted]
                texts.append("\n".join(left))
                before.append(len(all_lines))
                gone.append(len(all_lines) - len(left))
            columns = [*batch.columns[:-1], pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.join(dropped, "doc_id", "left").select(*(kept[c] for c in kept.columns), "__dropped_lines").mapInArrow(
        rebuild, schema
    )

"""From raw documents to packed training sequences, in four stages.

Each stage works on what the one before it kept. Its result is written to the shared folder and read again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import jobs
from crashlens.llm.tables import corpus_table
from crashlens.session import run_folder

STAGES = [
    ("quality classifier", jobs.keep_good_documents),
    ("line dedup", jobs.drop_repeated_lines),
    ("n-gram Jaccard join", jobs.keep_one_of_each_class),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; returns the pieces of the packed sequences."""
    folder = run_folder(spark, "corpus_pipeline")
    documents = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, sf_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents

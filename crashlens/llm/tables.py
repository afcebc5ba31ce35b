"""Reading the corpus tables and the tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the corpus in ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """A document's text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

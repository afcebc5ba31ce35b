"""Small corpora with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A b\n\nc  d", "don't  stop now   x", "tab\tand\x0bmore\x0c\r\n end ",
    "naïve café 日本語のテキスト 🙂🙂 ﬁ", "é İstanbul ΣΑΣ", "x\x1cy\x1d z", "$$$ %% !!! --- ----- \x00", "<|endoftext|> is text here",
    "   leading and trailing   ", "word " * 3000, "0123456789" * 500, "é" * 40,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, with an extra column of a clashing name, a repeated row and a row without an id."""
    rows = [(i, text, f"note {i}", i) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id", "note", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, start int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def corpus(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

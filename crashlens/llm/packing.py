"""Packing documents into training sequences of equal length and similar cost.

The cost of a piece of n tokens is linear (projections and feed-forward layers) plus quadratic
(attention within the document). Documents are taken in descending length; each goes to the
cheapest sequence that still has room for all of it. When none has, the cheapest sequence with any
room takes what fits and the rest of the document is placed next.

Each task packs the documents it reads, about ``window_tokens`` at a time, so nothing is shuffled
and memory stays bounded. What is left over when all sequences of a window are full moves on to
the next window. The last rest of a task goes into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crashlens.llm.subwords import BatchFunction, texts_of

#: Cost of one token's attention to another, with a token's linear work as the unit.
QUADRATIC = 1 / 8192

#: (document number, start in the document, length, sequence number, offset in the sequence)
Piece = tuple[int, int, int, int, int]


def assign(
    lengths: list[tuple[int, int, int]], capacities: list[int], quadratic: float = QUADRATIC
) -> tuple[list[Piece], list[tuple[int, int, int]]]:
    """Places ``(document, start, length)`` items; returns the pieces and the items that found no room."""
    room = np.array(capacities, dtype=np.int64)
    cost = np.zeros(len(capacities))
    used = np.zeros(len(capacities), dtype=np.int64)
    free = int(room.sum())
    pieces, rest = [], []
    for document, start, length in sorted(lengths, key=lambda item: (-item[2], item[0], item[1])):
        while length and free:
            fits = room >= length
            if not fits.any():
                fits = room > 0
            best = int(np.where(fits, cost, np.inf).argmin())
            taken = min(length, int(room[best]))
            pieces.append((document, start, taken, best, int(used[best])))
            room[best] -= taken
            used[best] += taken
            cost[best] += taken + quadratic * taken * taken
            free -= taken
            start += taken
            length -= taken
        if length:
            rest.append((document, start, length))
    return pieces, rest


def powers_of_two(total: int) -> list[int]:
    """Descending powers of two that sum to ``total``."""
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


def pack_sequences(
    tokens: DataFrame, capacity: int = 4096, window_tokens: int = 1 << 20, quadratic: float = QUADRATIC,
    tokenize: BatchFunction | None = None,
) -> DataFrame:
    """Packs ``(doc_id, token_ids)`` rows into sequences; one row per piece of a document.

    With ``tokenize`` (see :func:`crashlens.llm.subwords.word_tokens`), ``tokens`` holds ``(doc_id, text)`` instead.

    Returns ``doc_id``; ``start``, the document's tokens before the piece; ``length``; ``doc_tokens``,
    the document's length; ``sequence_id`` and ``offset``, the piece's place; and ``token_ids``, its
    ids. Every id is in exactly one piece. Sequences hold ``capacity`` tokens (a power of two); the
    last ones of a task hold a smaller power of two. ``sequence_id`` numbers are unique but not dense.

    ``tokens`` should come from stored rows, whose order a repeated task meets again. A document
    without tokens (or with NULL) gives no piece. A NULL or repeated ``doc_id`` is packed like any
    other row. An empty input gives no rows. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        documents: dict[int, tuple] = {}  # number: (doc_id, ids)
        waiting: list[tuple[int, int, int]] = []
        total = number = 0

        def close(last: bool) -> pa.RecordBatch:
            nonlocal waiting, first_id, total
            sizes = [capacity] * (total // capacity) + (powers_of_two(total % capacity) if last else [])
            pieces, waiting = assign(waiting, sizes, quadratic)
            first, first_id, total = first_id, first_id + len(sizes), sum(item[2] for item in waiting)
            rows = [
                (documents[d][0], start, n, len(documents[d][1]) // 4, first + sequence, offset,
                 documents[d][1][4 * start : 4 * (start + n)])
                for d, start, n, sequence, offset in pieces
            ]
            kept = {item[0] for item in waiting}
            for d in [d for d in documents if d not in kept]:
                del documents[d]
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
            )

        schema = None
        for batch in tokenize(batches) if tokenize else batches:
            if schema is None:
                schema = pa.schema(
                    [("doc_id", batch.column(0).type), *((c, pa.int64()) for c in
                     ("start", "length", "doc_tokens", "sequence_id", "offset")), ("token_ids", pa.binary())]
                )
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = ids.as_py()
                if not ids:
                    continue
                documents[number] = (doc_id, ids)
                waiting.append((number, 0, len(ids) // 4))
                total += len(ids) // 4
                number += 1
                if total >= window_tokens:
                    yield close(last=False)
        if waiting:
            yield close(last=True)

    key = tokens.schema["doc_id"].dataType.simpleString()
    rows = texts_of(tokens) if tokenize else tokens.select("doc_id", "token_ids")
    return rows.mapInArrow(
        pack,
        f"doc_id {key}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )

"""Byte-level BPE: encoding texts with character offsets, and decoding token ids to bytes.

A byte-level vocabulary merges bytes, not characters, so one character may be split over several
tokens. The ``tokenizers`` library works on characters: each byte is written as a printable character by a fixed
table, and decoding reverses that table.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from crashlens.llm.subwords import (
    OTHER, SLICE_BYTES, SPACE, BatchFunction, RunEncoder, binary_column, byte_characters, byte_kinds, changes, gather, texts_of,
)
from crashlens.llm.words import text_bytes

#: How the published vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64-encoded token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges, of all neighbours that form a token together, those with the lowest rank."""
    characters = byte_characters()
    names = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (names[token[:i]], names[token[i:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({names[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


class ByteEncoder(RunEncoder):
    """For tokenizers that split by the pattern above.

    A single space belongs to the run after it; the pattern never joins a visible character with white space after it. Parts
    with characters that the kinds of bytes don't settle stay whole, with the white space before them.
    """

    PLAIN = re.compile(rb" ?(?:(?:[A-Za-z]|\xc3[\x80-\xbf])+|[0-9]+|[!-&(-/:-@[-`{-~]+)|[ \t\n\r\x0b\f]+")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.pieces = PieceTable(token_bytes(tokenizer))

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kinds = byte_kinds(data, offsets)
        begins = changes(kinds, offsets)
        first = np.zeros(len(data), bool)
        first[offsets[offsets < len(data)]] = True
        visible = np.flatnonzero(begins[1:] & ~first[1:] & (kinds[:-1] == SPACE)) + 1  # after white space of the same text
        plain = kinds[visible] != OTHER
        begins[visible[plain] - 1] = True
        begins[visible[~plain | (data[visible - 1] == ord(" "))]] = False
        return data, begins, offsets


class PieceTable:
    """The bytes of all tokens of a vocabulary, one after the other."""

    def __init__(self, pieces: list[bytes]):
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(piece) for piece in pieces], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.bytes, self.first[ids], self.sizes[ids])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ByteEncoder:
    return ByteEncoder(Tokenizer.from_str(definition))


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token id."""
    table = {character: byte for byte, character in enumerate(byte_characters())}
    names = {i: name for name, i in tokenizer.get_vocab().items()}
    return [bytes(table[c] for c in names.get(i, "")) for i in range(max(names, default=-1) + 1)]


def character_starts(data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For tokens of ``sizes`` bytes, the number of the character in its text in which each begins.

    Texts begin at ``offsets`` in ``data``, and their tokens at ``places``.
    """
    begun = np.concatenate([np.zeros(1, np.int32), np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
    text = np.repeat(np.arange(len(places) - 1), np.diff(places))
    return (begun[np.cumsum(sizes) - sizes + 1] - 1 - begun[offsets[text]]).astype(np.uint32)


def encode_bytes(documents: DataFrame, tokenizer: Tokenizer, decode: bool = False) -> DataFrame:
    """``(doc_id, token_ids, char_starts)`` of every document, and with ``decode`` also what :func:`decode_bytes` adds.

    Both columns are binary, with four bytes (little-endian, unsigned) for each token: its id, and the position
    of the character, counted in code points, in which it begins. Tokens that share a character begin at the
    same position. A NULL text counts as empty; empty texts have no tokens. A NULL ``doc_id``
    and repeated rows are kept as they are. Other columns are ignored.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for first, data, offsets in text_bytes(batch.column(1), SLICE_BYTES):
                ids, places = encoder.encode(data, offsets)
                starts = character_starts(data, offsets, encoder.pieces.sizes[ids], places)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(places) - 1), binary_column(ids, places), binary_column(starts, places)],
                    names=["doc_id", "token_ids", "char_starts"],
                )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, token_ids binary, char_starts binary"
    if not decode:
        return texts_of(documents).mapInArrow(encode, schema)
    back = _decoding(definition, 1)
    return texts_of(documents).mapInArrow(lambda batches: back(encode(batches)), f"{schema}, decoded binary")


@lru_cache(maxsize=1)
def _decoder(definition: str) -> PieceTable:
    return PieceTable(token_bytes(Tokenizer.from_str(definition)))


def _decoding(definition: Broadcast, place: int) -> BatchFunction:
    """Adds the column ``decoded`` to batches with token ids in column ``place``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _decoder(definition.value)
        for batch in batches:
            column = batch.column(place)
            sizes = np.array(pc.fill_null(pc.binary_length(column), 0)) // 4
            ids = np.frombuffer(b"".join(column.drop_null().to_pylist()), "<u4")
            ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(pieces.sizes[ids])])
            decoded = binary_column(pieces.decode(ids), ends[np.concatenate([[0], np.cumsum(sizes)])])
            decoded = pc.if_else(column.is_valid(), decoded, None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, decoded], names=[*batch.schema.names, "decoded"]
            )

    return decode


def decode_bytes(tokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``tokens`` with the column ``decoded``: the bytes that its ``token_ids`` stand for.

    Ids cut from a longer text may begin or end within a character; ``decoded`` then holds a part of
    it, and :func:`decoded_text` shows U+FFFD in its place. NULL ids decode to NULL. An earlier column
    ``decoded`` is replaced.
    """
    definition = tokens.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(
        _decoding(definition, tokens.columns.index("token_ids")),
        StructType([*tokens.schema.fields, StructField("decoded", BinaryType())]),
    )


def decoded_text(column: str = "decoded"):
    """Decoded bytes as text, with U+FFFD for parts of characters."""
    return F.make_valid_utf8(F.col(column).cast("string"))

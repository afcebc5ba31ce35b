"""Encoding whole texts with the ``tokenizers`` library, each distinct run of letters once.

Subword tokenizers first split a text and then merge characters within each part, which is the slow step. Texts repeat
their words. So the bytes of many texts are cut into runs at once, Arrow numbers the different runs, and only
runs that a worker hasn't met lately go to the library, joined in one call. The ids of the texts are then
gathered by number. Runs with characters whose splitting depends on more than their kind stay whole and take the
library's full way, so the result is the one it gives for the whole text.

Token ids travel as binary: little-endian unsigned 32-bit integers, four bytes each. Spark's
own ``length``, ``substring``, ``crc32`` and ``sha2`` work on them.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.tables import whole_text
from crashlens.llm.words import text_bytes

#: Bytes of text that are encoded at a time; longer texts are encoded on their own.
SLICE_BYTES = 1 << 22
#: Characters of text that are cut into words at a time.
SLICE_CHARACTERS = 1_000_000
#: Runs that a worker stores before it starts a new store; runs still in use move over from the old one.
STORE_CHUNKS = 500_000
#: Runs given to the library at a time.
BATCH_CHUNKS = 2_000
#: Stands for a byte that no text holds, between runs.
SEPARATOR = ""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


# --- kinds of bytes --------------------------------------------------------------------------

SPACE, LETTER, DIGIT, SYMBOL, OTHER = range(5)


def _kinds() -> np.ndarray:
    """Apostrophes, control characters and all bytes of non-ASCII characters are of the last kind."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[0x21:0x7F] = SYMBOL
    kinds[ord("'")] = OTHER
    kinds[list(b" \t\n\r\x0b\f")] = SPACE
    for (first, last), kind in {"09": DIGIT, "AZ": LETTER, "az": LETTER}.items():
        kinds[ord(first) : ord(last) + 1] = kind
    return kinds


KINDS = _kinds()
LOWER = np.array([b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)], np.uint8)


def _latin_letters(data: np.ndarray) -> np.ndarray:
    """Where the second byte of each letter from U+00C0 to U+00FF is."""
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    return second[(data[second] != 0x97) & (data[second] != 0xB7)]


def byte_kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The kind of each byte of some texts. A part between white space with a byte of the last kind is of that kind as a whole."""
    kinds = KINDS[data]
    latin = _latin_letters(data)
    kinds[latin] = kinds[latin - 1] = LETTER
    other = kinds == OTHER
    if other.any():
        space = kinds == SPACE
        edge = np.empty(len(data), bool)
        np.not_equal(space[1:], space[:-1], out=edge[1:])
        edge[offsets[offsets < len(data)]] = True
        edges = np.flatnonzero(edge)
        held = np.logical_or.reduceat(other, edges)
        kinds[np.repeat(held, np.diff(edges, append=len(data)))] = OTHER
    return kinds


def changes(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a text or a run of one kind begins at each byte."""
    begins = np.empty(len(kinds), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
    begins[offsets[offsets < len(kinds)]] = True
    return begins


# --- encoders --------------------------------------------------------------------------------


def gather(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[f : f + s]`` for each ``f`` in ``first`` and ``s`` in ``sizes``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of the parts of ``values`` that begin at ``offsets``."""
    places = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


class RunEncoder:
    """Token ids of texts, from a store of the runs seen lately.

    Runs that ``PLAIN`` matches need no normalising or splitting; the others take the library's full way.
    """

    PLAIN = re.compile(b"")

    def __init__(self, tokenizer: Tokenizer):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = tokenizer
        definition = json.loads(tokenizer.to_str())
        model = definition["model"]
        self.separator = tokenizer.get_vocab_size() + 1
        model["vocab"][SEPARATOR + (model["end_of_word_suffix"] or "")] = self.separator
        split = {"type": "Split", "pattern": {"String": SEPARATOR}, "behavior": "Isolated", "invert": False}
        definition |= {"normalizer": None, "pre_tokenizer": split, "post_processor": None, "added_tokens": []}
        self.merger = Tokenizer.from_str(json.dumps(definition))
        self.bytes = dict(enumerate([*byte_characters()[:255], SEPARATOR]))
        self.store: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to encode, whether a run begins at each, and where the texts begin in them."""
        raise NotImplementedError

    def _merge(self, runs: list[bytes]) -> None:
        """Stores the ids of plain runs, for which the library only has to merge characters."""
        text = b"\xff".join([*runs, b""]).decode("latin-1").translate(self.bytes)
        ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(ids == self.separator)).tolist()
        data, first = ids.tobytes(), 0
        for run, end in zip(runs, ends, strict=True):
            self.store[run] = data[first:end]
            first = end + 4

    def _encode(self, runs: list[bytes]) -> None:
        """Stores the ids of runs by the library's full way."""
        texts = [run.decode() for run in runs]
        for run, encoding in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self.store[run] = array("I", encoding.ids).tobytes()

    def _ids(self, runs: list[bytes]) -> list[bytes]:
        if len(self.store) > STORE_CHUNKS:
            self.old, self.store = self.store, {}
        found = list(map(self.store.get, runs))
        new = [run for run, ids in zip(runs, found, strict=True) if ids is None]
        if new:
            known = self.old.keys() & new if self.old else set()
            self.store.update((run, self.old[run]) for run in known)
            plain, others = [], []
            for run in new:
                if run not in known:
                    (plain if self.PLAIN.fullmatch(run) else others).append(run)
            for learn, chosen in (self._merge, plain), (self._encode, others):
                for first in range(0, len(chosen), BATCH_CHUNKS):
                    learn(chosen[first : first + BATCH_CHUNKS])
            found = list(map(self.store.__getitem__, runs))
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts that begin at ``offsets`` in ``data``, and where each text's ids begin."""
        if len(data):
            data, begins, offsets = self.runs(data, offsets)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = np.flatnonzero(begins)
        places = np.append(starts, len(data))
        buffers = [None, pa.py_buffer(places), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        numbers, ids = coded.indices.to_numpy(), self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes[numbers])])
        tokens = gather(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(sizes) - sizes)[numbers], sizes[numbers])
        return tokens, ends[np.searchsorted(starts, offsets)]


class WordEncoder(RunEncoder):
    """For tokenizers that drop white space and, as most of them, keep runs of letters and of symbols whole, part digits
    and write letters in lower case. Of other tokenizers, everything between white space takes the library's full way.
    """

    PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+|[0-9]|[!-&(-/:-@[-`{-~]+")
    PROBES = ("Word word.,", "\u00c9TAT, stra\u00dfe", "a1b22 $5.00!", "x ** y_z")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.direct = True
        self.direct = all(
            self.encode(data, np.array([0, len(data)]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
            for text, data in ((text, np.frombuffer(text.encode(), np.uint8)) for text in self.PROBES)
        )
        self.store.clear()
        if not self.direct:
            self.PLAIN = RunEncoder.PLAIN

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kinds = byte_kinds(data, offsets)
        if self.direct:
            latin = _latin_letters(data)
            data = LOWER[data]
            data[latin[data[latin] < 0x9F]] += 32
        else:
            kinds = np.where(kinds == SPACE, SPACE, OTHER)
        begins, visible = changes(kinds, offsets) | (kinds == DIGIT), kinds != SPACE
        spaces_before = np.searchsorted(np.flatnonzero(~visible), offsets)
        return data[visible], begins[visible], offsets - spaces_before


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process; its store outlives the task."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return WordEncoder(tokenizer)


def text_slices(texts: pa.Array, limit: int = SLICE_CHARACTERS) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in runs of about ``limit`` characters, each with its first position."""
    first, run, size = 0, [], 0
    for position, text in enumerate(texts):
        run.append(text.as_py())
        size += len(run[-1])
        if size >= limit:
            yield first, run
            first, run, size = position + 1, [], 0
    if run:
        yield first, run


#: Turns the batches of a task into others.
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def texts_of(documents: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with NULL texts as empty ones."""
    return documents.select("doc_id", whole_text().alias("text"))


def word_tokens(spark: SparkSession, tokenizer_path: str, end_id: int | None = None) -> BatchFunction:
    """A function from ``(doc_id, text)`` to ``(doc_id, token_ids)`` batches; see :func:`encode_words`.

    Operators that use token ids in Python call it in their own tasks, so the ids need not pass through another process.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for first, data, offsets in text_bytes(batch.column(1), SLICE_BYTES):
                ids, places = encoder.encode(data, offsets)
                if end_id is not None:
                    ids, places = np.insert(ids, places[1:], end_id), places + np.arange(len(places))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(places) - 1), binary_column(ids, places)], names=["doc_id", "token_ids"]
                )

    return encode


def encode_words(documents: DataFrame, tokenizer_path: str, end_id: int | None = None) -> DataFrame:
    """``(doc_id, token_ids)`` of every document, in the order of its rows.

    ``tokenizer_path`` names a ``tokenizers`` file whose tokenizer drops white space. The
    driver reads it, so workers need no access to the path. Names of special tokens in
    a text are ordinary text. ``end_id`` is appended to each document.

    A NULL text counts as empty. A NULL ``doc_id`` and repeated rows are kept as they are. Other
    columns are ignored.
    """
    return texts_of(documents).mapInArrow(
        word_tokens(documents.sparkSession, tokenizer_path, end_id),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, token_ids binary",
    )


def token_count(column: str = "token_ids"):
    """The number of token ids in a binary column."""
    return (F.octet_length(column) / 4).cast("long")

"""Encoders against the tokenizer libraries themselves, packing and token files by exact round trips."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.fs as pafs
import pytest
import tiktoken
from tokenizers import Tokenizer

from crashlens.llm import byte_bpe, frames, jobs, packing, subwords, token_counts
from crashlens.llm.tables import corpus_table, tokenizer_file
from crashlens.session import run_folder


def ids_of(data) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def words():
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file(jobs.BYTE_RANKS))


def expect_words(documents, words, encoded):
    expected = Counter((r.doc_id, tuple([*words(r.text), 7])) for r in documents.collect())
    assert Counter((r.doc_id, tuple(ids_of(r.token_ids))) for r in encoded.collect()) == expected


def test_word_encoding_equals_the_library(odd_documents, words):
    expect_words(odd_documents, words, subwords.encode_words(odd_documents, tokenizer_file(jobs.WORD_TOKENIZER), 7))


def test_word_encoding_of_a_corpus(spark, sf001, words):
    documents = corpus_table(spark, sf001, "documents")
    expect_words(documents, words, subwords.encode_words(documents, tokenizer_file(jobs.WORD_TOKENIZER), 7))


def test_a_full_store_starts_again(monkeypatch, words):
    monkeypatch.setattr(subwords, "STORE_CHUNKS", 3)
    encoder = subwords.WordEncoder(Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER)))
    assert encoder.direct
    for text in ("one two three four", "five six one", "two seven one two", "one, two... Été. ÇA,. µ ª º. ß"):
        data = np.frombuffer(text.encode(), np.uint8)
        assert encoder.encode(data, np.array([0, len(data)]))[0].tolist() == words(text)


def check_bytes(documents, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = byte_bpe.byte_tokenizer(ranks)
    decoded = byte_bpe.decode_bytes(byte_bpe.encode_bytes(documents, tokenizer), tokenizer)
    got = Counter((r.doc_id, tuple(ids_of(r.token_ids)), bytes(r.decoded), tuple(ids_of(r.char_starts))) for r in decoded.collect())
    expected = Counter()
    for row in documents.select("doc_id", "text").collect():
        text = row.text or ""
        ids = library.encode_ordinary(text)
        starts, position = [], 0
        character = [i for i, c in enumerate(text) for _ in c.encode()]
        for token in library.decode_tokens_bytes(ids):
            starts.append(character[position])
            position += len(token)
        expected[(row.doc_id, tuple(ids), text.encode(), tuple(starts))] += 1
    assert got == expected
    both = byte_bpe.encode_bytes(documents, tokenizer, decode=True)
    assert both.exceptAll(decoded.select(both.columns)).isEmpty()


def test_byte_encoding_equals_the_other_library(odd_documents, ranks):
    check_bytes(odd_documents, ranks)


def test_byte_encoding_of_a_corpus(spark, sf001, ranks):
    check_bytes(corpus_table(spark, sf001, "documents"), ranks)


def test_byte_encoding_of_random_text(spark, ranks):
    random = np.random.default_rng(3)
    alphabet = list("aAb01 -=_.'s\n\t$é日🙂  \x1c\x85")
    texts = ["".join(random.choice(alphabet, random.integers(0, 60))) for _ in range(3000)]
    check_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks)


def test_split_characters_decode_to_replacement(spark, ranks):
    tokenizer = byte_bpe.byte_tokenizer(ranks)
    ids = struct.pack("<2I", ranks["é".encode()[:1]], ranks[b"a"])
    row = byte_bpe.decode_bytes(spark.createDataFrame([(ids,), (None,)], "token_ids binary"), tokenizer).select(
        "decoded", byte_bpe.decoded_text().alias("text")
    ).collect()
    assert [(r.decoded and bytes(r.decoded), r.text) for r in row] == [(b"\xc3a", "�a"), (None, None)]


def test_empty_inputs(spark, no_documents, ranks):
    words_file = tokenizer_file(jobs.WORD_TOKENIZER)
    tokens = subwords.encode_words(no_documents, words_file)
    assert tokens.count() == packing.pack_sequences(tokens).count() == 0
    assert byte_bpe.encode_bytes(no_documents, byte_bpe.byte_tokenizer(ranks)).count() == 0
    folder = run_folder(spark, "test_frames")
    frames.write_frames(tokens, folder)
    assert frames.read_frames(spark, folder).count() == 0


def check_packing(tokens, capacity, **options):
    """Every id in one piece, sequences gapless and full or a power of two long."""
    pieces = packing.pack_sequences(tokens, capacity, **options).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length > 0 and len(p.token_ids) == 4 * p.length
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for row in tokens.where("octet_length(token_ids) > 0").collect():
        parts = sorted(documents.pop(row.doc_id), key=lambda p: p.start)
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert b"".join(bytes(p.token_ids) for p in parts) == bytes(row.token_ids)
        assert {p.doc_tokens for p in parts} == {len(row.token_ids) // 4}
    assert not documents
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        total = sum(p.length for p in parts)
        assert total <= capacity and total & (total - 1) == 0
    return sequences


def test_packing_keeps_every_token(spark, sf001):
    tokens = subwords.encode_words(corpus_table(spark, sf001, "documents"), tokenizer_file(jobs.WORD_TOKENIZER), 2)
    sequences = check_packing(tokens, 4096)
    assert sum(sum(p.length for p in s) == 4096 for s in sequences.values()) > 0.9 * len(sequences)
    check_packing(tokens, 256, window_tokens=5000)


def test_packing_of_odd_rows(spark):
    rows = [(i, bytes(4 * n), "x") for i, n in enumerate([0, 1, 5, 16, 17, 100, 3, 3])] + [(None, bytes(8), "x"), (99, None, "x")]
    tokens = spark.createDataFrame(rows, "doc_id long, token_ids binary, length string")
    check_packing(tokens.where("doc_id IS NOT NULL"), 16)
    assert packing.pack_sequences(tokens, 16).where("doc_id IS NULL").selectExpr("sum(length)").first()[0] == 2


def test_costs_are_balanced():
    whole = [(i, 0, n) for i, n in enumerate([4096, 2048, 2048, 2048, 1024, 1024])]
    pieces, rest = packing.assign(whole, [4096] * 3)
    assert not rest and len(pieces) == len(whole)  # nothing needed a cut
    lengths = np.random.default_rng(1).integers(20, 1500, 500).tolist()
    pieces, _ = packing.assign([(i, 0, n) for i, n in enumerate(lengths)], [4096] * (sum(lengths) // 4096))
    costs = Counter()
    for _, _, length, sequence, _ in pieces:
        costs[sequence] += length + packing.QUADRATIC * length**2
    assert max(costs.values()) < 1.1 * min(costs.values())


def test_token_files_round_trip(spark, sf001, words):
    documents = corpus_table(spark, sf001, "documents").select("doc_id", "text")
    ordered = documents.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    folder = run_folder(spark, "test_frames")
    frames.write_frames(subwords.encode_words(ordered, tokenizer_file(jobs.WORD_TOKENIZER), 1), folder, jobs.WORD_IDS - 1)
    start = 0
    got = {r.doc_id: r for r in frames.read_frames(spark, folder).collect()}
    for row in documents.orderBy("doc_id").collect():
        ids = [*words(row.text), 1]
        assert (got[row.doc_id].start, ids_of(got[row.doc_id].token_ids)) == (start, ids)
        start += len(ids)


def write_small(spark, **options):
    rows = [(None, b""), (-5, struct.pack("<I", 70000)), (3, struct.pack("<2I", 1, 2)), (3, None), (8, struct.pack("<I", 9))]
    tokens = spark.createDataFrame(rows, "doc_id long, token_ids binary").coalesce(1).sortWithinPartitions("doc_id")
    folder = run_folder(spark, "test_frames")
    frames.write_frames(tokens, folder, **options)
    name = spark.read.parquet(f"{folder}/manifest").first().file
    return folder, os.path.join(folder, name)


def test_readers_open_single_documents(spark):
    folder, path = write_small(spark)
    with pafs.LocalFileSystem().open_input_file(path) as file:
        reader = frames.FrameReader(file)
        assert sorted(reader.read(p) for p in reader.find(3)) == [b"", struct.pack("<2I", 1, 2)]
        assert [reader.read(p) for p in reader.find(8)] == [struct.pack("<I", 9)]
        assert reader.find(7) == []
    rows = frames.read_frames(spark, folder).collect()
    assert [(r.doc_id, r.start) for r in rows if r.doc_id != 3] == [(None, 0), (-5, 0), (8, 3)]


def test_damage_is_noticed(spark):
    _, path = write_small(spark)
    with open(path, "rb") as file:
        data = bytearray(file.read())
    data[-9 - frames.ENTRY.itemsize + 8] ^= 1  # made up: one bit of the last checksum is turned
    copy = path + ".damaged"
    with open(copy, "wb") as file:
        file.write(data)
    with pafs.LocalFileSystem().open_input_file(copy) as file:
        reader = frames.FrameReader(file)
        with pytest.raises(frames.ChecksumError):
            reader.read(len(reader.entries) - 1)


def brute_count(word: bytes, scores) -> int:
    """Tokens of the best segmentation, by trying all."""
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + token_counts.UNKNOWN, -(1 - best[end - 1][1]))]
        options += [(best[s][0] + scores[word[s:end]], -(1 - best[s][1])) for s in range(end) if word[s:end] in scores]
        best[end] = max(options)
    return -best[len(word)][1]


def test_trie_counts_equal_brute_force(ranks):
    scores = token_counts.rank_scores(ranks)
    words = sorted({w.encode() for w in "the then thenation nation nations other others mother über überall a ab".split()} | {b""})
    assert token_counts.trie_counts(words, scores, 50) == {w: brute_count(w, scores) for w in words}
    few = {b"a": -1.0, b"ab": -1.5, b"b": -0.5}
    assert token_counts.trie_counts([b"ab", b"abc", b"zz"], few, 2) == {b"ab": 1, b"abc": 2, b"zz": 2}


def test_document_token_counts(odd_documents, no_documents, ranks):
    import regex

    scores = token_counts.rank_scores(ranks)
    got = token_counts.count_tokens(odd_documents, scores, byte_bpe.SPLIT_PATTERN).collect()
    expected = Counter()
    for row in odd_documents.collect():
        parts = regex.findall(byte_bpe.SPLIT_PATTERN, row.text or "")
        expected[row.doc_id, len(parts), sum(brute_count(p.encode(), scores) for p in parts if len(p) < 200)] += 1
    assert Counter(tuple(r) for r in got if r.doc_id != 15) == Counter({k: n for k, n in expected.items() if k[0] != 15})
    assert token_counts.count_tokens(no_documents, scores, byte_bpe.SPLIT_PATTERN).count() == 0


def test_digest_columns(spark, sf0001, words):
    pieces = jobs.packed_sequences(spark, sf0001)
    tokens = subwords.encode_words(corpus_table(spark, sf0001, "documents"), tokenizer_file(jobs.WORD_TOKENIZER), 2)
    place = ["doc_id", "start", "length", "doc_tokens", "offset"]
    assert pieces.select(place).exceptAll(packing.pack_sequences(tokens).select(place)).isEmpty()
    row = jobs.token_files(spark, sf0001).orderBy("doc_id").first()
    text = corpus_table(spark, sf0001, "documents").orderBy("doc_id").first().text
    assert row.ids_crc32 == zlib.crc32(np.array([*words(text), 1], "<u4").tobytes())

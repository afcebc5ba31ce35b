"""Token counts under a unigram vocabulary, with the work shared between words that begin alike.

A unigram tokenizer picks the segmentation with the highest sum of piece scores. The best score of a prefix
doesn't depend on what follows, so the different pre-tokens of a batch go into a trie and each node is scored
once, from the nodes above it, for all words that pass through it. Nodes where a word ends
store its token count, and a document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crashlens.llm.subwords import STORE_CHUNKS, text_slices
from crashlens.llm.tables import whole_text

#: The score of a byte that no piece covers; it is a token of its own.
UNKNOWN = -100.0


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities of pieces ranked by frequency, after Zipf's law."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values())) if ranks else 0.0
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


def trie_counts(words: list[bytes], scores: dict[bytes, float], longest: int) -> dict[bytes, int]:
    """The number of tokens in the best segmentation of each word; of equal scores, the fewest tokens.

    Sorted words visit the nodes of their trie depth first, so only the path to the current node is
    held: the best score and token count of each prefix.
    """
    best, tokens, path, counts = [0.0], [0], b"", {}
    find = scores.get
    for word in sorted(words):
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, count = best[end - 1] + UNKNOWN, tokens[end - 1] + 1
            for start in range(max(0, end - longest), end):
                score = find(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or (score == top and tokens[start] < count - 1):
                        top, count = score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        counts[word] = tokens[-1]
        path = word
    return counts


class TokenCounter:
    """Counts the tokens of texts, from the words counted so far in this worker."""

    def __init__(self, scores: dict[bytes, float], pattern: str):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.split = regex.compile(pattern).findall
        self.store: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Pre-tokens and tokens of each text."""
        words = [self.split(text) for text in texts]
        if len(self.store) > 2 * STORE_CHUNKS:
            self.store.clear()
        new = set()
        for w in words:
            new.update(filterfalse(self.store.__contains__, w))
        for word, count in trie_counts([w.encode() for w in new], self.scores, self.longest).items():
            self.store[word.decode()] = count
        return [(len(w), sum(map(self.store.__getitem__, w))) for w in words]


@lru_cache(maxsize=1)
def _counter(scores: tuple, pattern: str) -> TokenCounter:
    return TokenCounter(dict(scores), pattern)


def count_tokens(documents: DataFrame, scores: dict[bytes, float], pattern: str) -> DataFrame:
    """``(doc_id, n_pretokens, n_tokens)`` of every document.

    ``scores`` gives the log-probability of each piece (UTF-8 bytes); ``pattern`` splits a text into pre-tokens, which no
    piece crosses. Its groups must not capture. A NULL or empty text has no tokens. A NULL ``doc_id`` and repeated rows are kept as they are. Other
    columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(scores.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value, pattern)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                pretokens, tokens = zip(*counter.count(texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(pretokens, pa.int64()), pa.array(tokens, pa.int64())],
                    names=["doc_id", "n_pretokens", "n_tokens"],
                )

    return documents.select("doc_id", whole_text().alias("text")).mapInArrow(
        count, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_pretokens long, n_tokens long"
    )

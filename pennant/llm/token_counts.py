"""Token counts under a unigram vocabulary, without producing the tokens.

The distinct words of a batch form a trie, walked depth first in sorted order.  The walk
keeps the forward score (the best log probability of splitting the path so far into
pieces) of every node above it, so a prefix that many words share is scored once.  Where a
word ends, the number of pieces of its best split is stored, and a document's count is the
sum over its words.

Words are cut at ASCII white space and start with the word mark of the vocabulary.  A
character that no piece covers counts as its UTF-8 bytes.  Of equally likely splits the one
with fewer pieces counts.  Null, empty and blank texts have no tokens.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.llm.batches import Words, slices

MODEL_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"
# How much less likely an uncovered character is than the rarest piece, as a log probability.
UNKNOWN_PENALTY = 10.0
# Words whose counts a task keeps between batches; beyond it starts anew.
KNOWN_WORDS = 1_000_000


def ranked_pieces(pieces: list[str]) -> dict[str, float]:
    """Log probabilities of pieces in order of frequency, falling as 1 / rank."""
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


class TrieCounter:
    """Number of pieces in the likeliest split of each word."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.longest = pieces, max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def counts(self, words: list[str]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        self._walk(sorted(set(words) - self.known.keys()))
        return np.array([self.known[w] for w in words], np.int64)

    def _walk(self, words: list[str]) -> None:
        """Depth-first walk of the trie of sorted words; ``path`` holds (score, -pieces) of each node above."""
        pieces, longest, path, before = self.pieces, self.longest, [(0.0, 0)], ""
        for word in words:
            marked = WORD_MARK + word
            shared = len(os.path.commonprefix((before, marked)))
            del path[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                score, fewer = path[end - 1]
                best = (score + self.unknown, fewer - len(marked[end - 1].encode()))
                for start in range(max(0, end - longest), end):
                    piece = pieces.get(marked[start:end])
                    if piece is not None:
                        score, fewer = path[start]
                        best = max(best, (score + piece, fewer - 1))
                path.append(best)
            self.known[word] = -path[-1][1]
            before = marked


@functools.lru_cache(maxsize=2)
def _counter(model: bytes) -> TrieCounter:
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    usual = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]
    return TrieCounter(ranked_pieces([m.id_to_piece(i) for i in sorted(usual, key=lambda i: -m.get_score(i))]))


def token_count(spark: SparkSession, text: str | Column, model_path: str | None = None) -> Column:
    """The number of tokens of a text column."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            words = Words(part.column(0))
            each = _counter(model.value).counts(words.distinct.to_pylist())
            parts.append(np.bincount(words.owner, each[words.codes], len(part)).astype(np.int64))
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return count(text)


def count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Characters and tokens of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       token_count(spark, "text").alias("n_tokens"))

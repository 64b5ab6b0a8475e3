"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings and their merge ranks.  Each byte is mapped to one letter
(U+0100 + byte), each entry becomes a piece scored by its negative rank, and the pieces
are serialised as a sentencepiece BPE model with identity normalisation.  sentencepiece
then merges the best-scored neighbours first, which is merging by rank.  Texts are cut by the
split pattern of the vocabulary, each distinct pre-token is encoded once per task, and
decoding maps ids back to their bytes.

Null and empty texts have no ids and decode to no bytes.  The marks of special tokens are
ordinary text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.llm.batches import ragged_take, slices

# The pre-token pattern of the rank files, with white space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0  -     　"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+"
           r"|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokens whose ids a task keeps between batches; beyond it starts anew.
KNOWN_PRE_TOKENS = 200_000
# Text bytes encoded at once; Python keeps every pre-token of them as an object meanwhile.
ENCODED_BYTES = 1 << 20


def _field(number: int, payload: bytes | int | float) -> bytes:
    """One protocol buffer field: a varint, a 32-bit float or length-delimited bytes."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        out.append(n)
        return bytes(out)

    if isinstance(payload, float):
        return varint(number << 3 | 5) + struct.pack("<f", payload)
    if isinstance(payload, int):
        return varint(number << 3) + varint(payload)
    return varint(number << 3 | 2) + varint(len(payload)) + payload


LETTERS = {b: 256 + b for b in range(256)}


def _letters(data: bytes) -> str:
    return data.decode("latin-1").translate(LETTERS)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    unknown, bpe, normal = 2, 2, 1
    body = [_field(1, _field(1, _letters(p).encode()) + _field(2, -float(rank)) + _field(3, normal))
            for rank, p in enumerate(pieces)]
    body.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    no_id = (1 << 64) - 1  # -1: the model has no such token
    trainer = (_field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
               + _field(41, no_id) + _field(42, no_id) + _field(43, no_id))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(body) + _field(2, trainer) + _field(3, normalizer)


class BytePairCodec:
    """Encoder and decoder of one vocabulary, given as the bytes of its rank file."""

    def __init__(self, ranks: bytes):
        pairs = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, ranks.splitlines()))
        self.pieces = [piece for _, piece in pairs]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.pieces))
        self.pattern = regex.compile(PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        if len(self.known) > KNOWN_PRE_TOKENS:
            self._forget()
        known, before = self.known, len(self.known)
        codes = [[known.setdefault(t, len(known)) for t in self.pattern.findall(text or "")] for text in texts]
        ends = np.concatenate([[0], np.cumsum([len(c) for c in codes])]).astype(np.int64)
        flat = np.fromiter(itertools.chain.from_iterable(codes), np.int64, count=ends[-1])
        new = self.model.encode([_letters(t.encode()) for t in itertools.islice(known, before, None)], num_threads=1)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(e) for e in new], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(new), np.int32)])
        ids, bounds = ragged_take(self.ids, self.starts, flat)
        return ids, bounds[ends]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def _codec(ranks: bytes) -> BytePairCodec:
    return BytePairCodec(ranks)


class BytePairs:
    """Encoding and decoding of DataFrame columns.

    The rank file is read where the session runs and sent to the tasks once, so executors
    need no copy of it.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        with open(path, "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())

    def encode(self, text: str | Column) -> Column:
        """The ids of a text as an array; empty for null."""
        ranks = self.ranks

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def ids_of(texts: pa.Array) -> pa.Array:
            parts = []
            for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=ENCODED_BYTES):
                ids, bounds = _codec(ranks.value).encode(part.column(0).to_pylist())
                parts.append(pa.ListArray.from_arrays(bounds.astype(np.int32), ids))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        return ids_of(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that the ids stand for."""
        ranks = self.ranks

        @F.arrow_udf(T.BinaryType())
        def bytes_of(rows: pa.Array) -> pa.Array:
            flat, bounds = flat_rows(rows)
            codec = _codec(ranks.value)
            return pa.array([codec.decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())

        return bytes_of(ids)


def flat_rows(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list array and the bounds of each row."""
    ends = np.asarray(rows.offsets)
    return rows.flatten().to_numpy(zero_copy_only=False), ends - ends[0]


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, its ``ids`` and their number for every document."""
    pairs = BytePairs(docs.sparkSession, ranks_path)
    return docs.select("doc_id", pairs.encode("text").alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def round_trip_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, as little-endian 32-bit integers, and of the bytes decoded from them."""
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    ranks = BytePairs(spark).ranks

    def digests(batches):
        codec = _codec(ranks.value)
        for batch in batches:
            flat, bounds = flat_rows(batch.column("ids"))
            rows = [flat[a:b].astype("<u4") for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("n_tokens"), pa.array([_sha256(r.tobytes()) for r in rows], pa.string()),
                pa.array([_sha256(codec.decode(r)) for r in rows], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digests, T.StructType([
        encoded.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]))

"""Token ids of a corpus in compressed, checksummed blocks.

Documents are encoded, closed with an end id and stored in ascending order of their id.
A file row is one block: whole documents, their ids coded by an adaptive context-mixing
range coder that starts anew with the block, and a checksum of the ids.  Any block can be
read alone, and a damaged one is noticed.  Blocks lie in Parquet files, which Spark can
write to and read from every store; the payload is stored as it is.

Null and empty texts hold the end id only.  Documents without an id come first, and
repeated rows are stored as often as they occur.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.llm.batches import Words, ragged_take, slices
from pennant.llm.range_coder import decode_block, encode_block
from pennant.session import scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# A block is closed when it holds this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
# Words whose ids a task keeps between batches; beyond it starts anew.
KNOWN_WORDS = 500_000
# Printable ASCII words, and the tokenizer's pre-token pattern as it reads for them in lower case.
PLAIN_WORD = re.compile(r"[!-~]+")
PLAIN_PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordTokenizer:
    """A tokenizer that drops white space, applied once to each distinct word.

    Words are cut at ASCII white space only.  No token of such a vocabulary reaches across
    it, so the ids of a text are the ids of its words in a row.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.parts: dict[str, list[int]] = {}
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _ids_of(self, words: list[str]) -> list[list[int]]:
        """Ids of single words.

        Printable ASCII words are cut by the tokenizer's own pattern here and only merged by
        its model; Unicode normalisation would not change them.  Others take the whole way.
        """
        plain = [PLAIN_WORD.fullmatch(w) is not None for w in words]
        rest = iter(self.tokenizer.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        merge, parts, out = self.tokenizer.model.tokenize, self.parts, []
        for word, is_plain in zip(words, plain):
            if not is_plain:
                out.append(next(rest).ids)
                continue
            ids: list[int] = []
            for part in PLAIN_PART.findall(word.lower()):
                found = parts.get(part)
                if found is None:
                    found = parts[part] = [t.id for t in merge(part)]
                ids += found
            out.append(ids)
        return out

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed with ``end_id``, and the bounds of each text."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words, known, before = Words(texts), self.known, len(self.known)
        places = np.array([known.setdefault(w, len(known)) for w in words.distinct.to_pylist()], np.int64)
        new = self._ids_of(list(itertools.islice(known, before, None)))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(e) for e in new], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(new), np.int64)])
        ids, bounds = ragged_take(self.ids, self.starts, places[words.codes])
        ends = bounds[words.bounds]
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


BLOCK_SCHEMA = ("shard int, block int, shard_start long, doc_ids array<long>, lengths array<long>, vocabulary int, "
                "checksum long, payload binary")


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID,
                       block_ids: int = BLOCK_IDS) -> None:
    """Encode ``doc_id`` and ``text`` and write the blocks to the new folder ``path``."""
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def blocks(batches):
        tokenizer, shard, number = _tokenizer(definition.value), TaskContext.get().partitionId(), itertools.count()
        docs, rows, held, written = [], [], 0, 0

        def block():
            ids = np.concatenate(rows)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": next(number), "shard_start": written, "doc_ids": list(docs), "lengths": [len(r) for r in rows],
                "vocabulary": tokenizer.vocabulary, "checksum": _checksum(ids),
                "payload": encode_block(ids, tokenizer.vocabulary)}], schema)

        for part in slices(batches):
            ids, bounds = tokenizer.encode(part.column("text"), end_id)
            for doc, start, stop in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                if rows and held + stop - start > block_ids:
                    yield block()
                    docs, rows, held, written = [], [], 0, written + held
                docs.append(doc)
                rows.append(ids[start:stop])
                held += stop - start
        if rows:
            yield block()

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("vocabulary", pa.int32()), ("checksum", pa.int64()),
                        ("payload", pa.binary())])
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path))


def _documents(batches):
    """Documents of each block with their little-endian 32-bit ids, after checking the block."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], np.int64)
            ids = decode_block(row["payload"], int(lengths.sum()), row["vocabulary"])
            if _checksum(ids) != row["checksum"]:
                raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
            ends, data = np.cumsum(lengths), ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths + row["start"]), pa.array(lengths),
                pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), row["lengths"])], pa.binary()),
            ], ["doc_id", "start", "n_tokens", "ids"])


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every stored document.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One small row per written file, whatever its size, so ordering and broadcasting them is cheap.
    sizes = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = blocks.groupBy("shard").agg(F.sum(sizes).alias("ids"))
    shards = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return (blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("shard_start"))
            .select("shard", "block", "doc_ids", "lengths", "vocabulary", "checksum", "payload", "start")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids as read back from newly written files."""
    path = scratch_dir(spark, "token-blocks")
    write_token_blocks(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

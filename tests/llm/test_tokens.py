"""Codecs, token files and token counts against the public libraries and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from pennant.llm import byte_pairs, token_counts, token_files
from pennant.llm.range_coder import decode_block, encode_block

TEXTS = ["", None, "Don't stop, it's 12345!", " two  spaces\n\n and\tlines \r\n", "naïve café 東京 😀 é", "x" * 3000,
         "a\x1cb \x1c c\x85d　e​", "<|endoftext|> is text", "ΑΣ İI ½ ²"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def codec():
    with open(tokenizer_file(byte_pairs.RANKS_FILE), "rb") as f:
        return byte_pairs.BytePairCodec(f.read())


def test_byte_pairs_equal_tiktoken_and_decode_to_the_text(codec):
    ranks = {p: i for i, p in enumerate(codec.pieces)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    want = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids, bounds = codec.encode(TEXTS)
    for text, a, b in zip(TEXTS, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == want.encode_ordinary(text or "")
        assert codec.decode(ids[a:b]) == (text or "").encode()


def test_every_piece_encodes_to_its_own_rank(codec):
    encoded = codec.model.encode([p.decode("latin-1").translate(byte_pairs.LETTERS) for p in codec.pieces])
    assert [e for ids in encoded for e in ids] == list(range(len(codec.pieces)))


def test_encoded_columns_of_odd_documents(spark, odd_docs, no_docs):
    pairs = byte_pairs.BytePairs(spark)
    rows = odd_docs.select("text", pairs.decode(pairs.encode("text")).alias("back")).collect()
    assert all(bytes(r.back) == (r.text or "").encode() for r in rows)
    assert byte_pairs.encode_documents(no_docs).count() == 0


@pytest.mark.parametrize("n", [0, 1, 3, 511, 513, 20_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, 49_408])
def test_range_coder_round_trip(n, vocabulary):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, vocabulary, n), np.minimum(rng.zipf(1.2, n), vocabulary) - 1, np.full(n, vocabulary - 1)):
        assert (decode_block(encode_block(ids, vocabulary), n, vocabulary) == ids).all()


def test_repeating_ids_are_coded_in_less_room():
    ids = np.tile(np.random.default_rng(1).integers(0, 5000, 700), 60)
    assert len(encode_block(ids, 5000)) < len(ids) * 0.6


def test_word_tokenizer_equals_the_tokenizer_on_whole_texts():
    whole = Tokenizer.from_file(tokenizer_file(token_files.TOKENIZER_FILE))
    whole.encode_special_tokens = True
    ids, bounds = token_files.WordTokenizer(whole.to_str()).encode(pa.array(TEXTS), 1)
    for text, a, b in zip(TEXTS, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1]


def test_token_files_keep_order_and_notice_damage(spark, odd_docs, no_docs, tmp_path):
    docs = odd_docs.union(odd_docs.withColumn("doc_id", odd_docs.doc_id + 100)).repartition(4)
    path = str(tmp_path / "blocks")
    token_files.write_token_blocks(docs, path, block_ids=200)
    rows = token_files.read_token_blocks(spark, path).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows[:-1]]]).tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids) and len(ids) == docs.count()
    assert all(len(r.ids) == 4 * r.n_tokens and r.ids[-4:] == b"\x01\0\0\0" for r in rows)

    stored = spark.read.parquet(path)
    damaged = str(tmp_path / "damaged")
    stored.selectExpr(*[c if c != "checksum" else "checksum + 1 AS checksum" for c in stored.columns]).write.parquet(damaged)
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_blocks(spark, damaged).collect()

    empty = str(tmp_path / "empty")
    token_files.write_token_blocks(no_docs, empty)
    assert token_files.read_token_blocks(spark, empty).count() == 0


def test_trie_counts_equal_the_best_split_of_each_word():
    pieces = token_counts.ranked_pieces(["▁", "a", "b", "ab", "▁a", "ba", "aba", "▁ab", "bab", "c"])
    counter = token_counts.TrieCounter(pieces)

    def splits(word):
        if not word:
            yield 0.0, 0
        for i in range(1, len(word) + 1):
            known = pieces.get(word[:i])
            steps = [(known, 1)] if known is not None else []
            if i == 1:
                steps.append((counter.unknown, len(word[0].encode())))
            for score, n in steps:
                for rest, m in splits(word[i:]):
                    yield score + rest, n + m

    words = ["", "a", "ab", "abab", "ababc", "babab", "aé", "é", "abba", "cab", "東a"]
    best = [max(splits("▁" + w), key=lambda s: (round(s[0], 9), -s[1]))[1] for w in words]
    assert counter.counts(words).tolist() == best


def test_token_counts_of_odd_documents(spark, odd_docs, no_docs):
    got = {(r.doc_id, r.n) for r in odd_docs.select("doc_id", token_counts.token_count(spark, "text").alias("n")).collect()}
    assert {(1, 0), (2, 0), (3, 0), (None, 0)} <= got
    assert no_docs.select(token_counts.token_count(spark, "text")).count() == 0


def test_checksum_is_that_of_little_endian_ids():
    ids = np.array([1, 256, 70_000])
    assert token_files._checksum(ids) == zlib.crc32(b"".join(int(i).to_bytes(4, "little") for i in ids))

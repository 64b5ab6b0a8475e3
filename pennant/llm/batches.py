"""Helpers for the Arrow code that runs inside Spark tasks.

Texts reach Python in record batches.  These helpers cut batches into slices of
bounded size and turn a slice into flat NumPy arrays of words, so the operators
work on whole columns instead of looping over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer single text forms a slice of its own.
SLICE_BYTES = 8 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds at most about ``max_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


class Words:
    """Words of many texts as one flat array.

    ``codes[i]`` points into ``distinct`` (a list of the different words) and the
    words of text ``d`` are ``codes[bounds[d]:bounds[d + 1]]``.  Words are maximal
    runs without ASCII white space; null texts have none.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
        ends = np.asarray(lists.offsets)
        bounds = (ends - ends[0]).astype(np.int64)
        blank = pc.index(encoded.dictionary, "").as_py()
        if blank >= 0:
            keep = codes != blank
            bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
            codes = codes[keep]
        self.codes, self.bounds, self.distinct = codes, bounds, encoded.dictionary

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal in every task."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-sensitive hash of every run of ``length`` neighbouring values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, np.uint64(length), np.uint64)
    for i in range(length):
        out = mixed(out * MIX + hashes[i:i + n])
    return out


def ragged_take(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``index`` of a ragged array, joined, and where each taken row starts and ends."""
    counts = np.diff(bounds)[index]
    ends = np.concatenate([[0], np.cumsum(counts)])
    places = np.arange(ends[-1]) + np.repeat(bounds[:-1][index] - ends[:-1], counts)
    return values[places], ends

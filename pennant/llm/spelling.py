"""Grouping of spelling variants with search schemes on a bidirectional FM-index.

Words of a corpus that differ by one letter are often one word and its misspelling.  All such pairs are found
without comparing all words: if two words differ by a single edit, one half of the first
stands unchanged at the same end of the second.  So every word is searched twice, matching its second half
exactly and extending to the left with one error, and matching its first half exactly
and extending to the right with one error.

The vocabulary is dealt over blocks by these halves, so a search meets its partners in one block.  Each
block is indexed as delimited text: the FM-index keeps the order of all word suffixes, and
a search narrows a range of suffix ranks letter by letter.  One index holds the words and one their
reversals, one for each direction of extension.

A word's form is its commonest neighbour if that is at least twice as common; following forms leads to the
root of the group.  Words are runs of Latin letters; only A-Z are lower-cased.  Null and empty texts have
no words.  Every row counts, repeated ones too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.session import materialize

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT = 5, 3
# A form is at least this many times as common as the word it replaces.
DOMINANCE = 2
# Words per block on average; a block's index takes about 50 bytes a letter.
BLOCK_WORDS = 20_000
# Searches that run together in a task.
SEARCHES = 5_000


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, for words long and common enough."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(RUN), F.lit(0))
    return (texts.select(F.explode(F.filter(runs, lambda w: F.char_length(w) >= MIN_LENGTH)).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


class SuffixIndex:
    """FM-index of a set of distinct words, each closed by a delimiter.

    Words are given as letter codes from 1 (``letters``) and their ``lengths``.  ``keys`` holds
    the letter before each suffix together with the suffix's rank, in order.  The position of (letter, rank)
    in it is the rank of the longer suffix, so one binary search extends a range to the left.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        ends = np.cumsum(lengths + 1)
        text = np.zeros(ends[-1] if len(ends) else 0, np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths + 1)
        text[np.arange(len(text)) != (ends - 1)[word]] = letters
        left = ends[word] - np.arange(len(text))
        # Rank suffixes by their first 1, 2, 4, ... letters; none goes beyond its delimiter.
        rank, span = text.copy(), 1
        while span <= lengths.max(initial=0):
            after = np.zeros_like(rank)
            inside = np.flatnonzero(left > span)
            after[inside] = rank[inside + span] + 1
            rank = np.unique(rank * (rank.max() + 2) + after, return_inverse=True)[1]
            span *= 2
        order = np.lexsort((word, rank))
        before = np.where(order > 0, text[order - 1], 0)
        self.size = len(text)
        self.keys = np.sort(before * (self.size + 1) + np.arange(self.size))
        # Whole words follow a delimiter; their place among each other is their place in this list.
        self.words = word[order[before == 0]]

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with ``letter`` and go on with a suffix of the given ranges."""
        base = letter * (self.size + 1)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)


def search_one_error(index: SuffixIndex, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     exact: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the index that end in the last ``exact`` letters of a search word and differ from it by one edit.

    Search word i is ``letters[starts[i]:starts[i] + lengths[i]]``.  Returns pairs (search word, indexed word).
    Every state is a search word, the number of its letters still to match, and a range of suffix ranks.
    """
    n = len(starts)
    same = (np.arange(n), lengths.copy(), np.zeros(n, np.int64), np.full(n, index.words.size))
    wrong = tuple(np.zeros(0, np.int64) for _ in same)
    found = []

    def matched(state):
        """Extend by the next letter of the search word."""
        who, rest, low, high = state
        low, high = index.extend(letters[starts[who] + rest - 1], low, high)
        return tuple(v[low < high] for v in (who, rest - 1, low, high))

    def branched(state):
        """States with one error: a letter left out, put in or replaced."""
        who, rest, low, high = state
        each = np.repeat(np.arange(len(who)), len(alphabet))
        letter = np.tile(alphabet, len(who))
        lows, highs = index.extend(letter, low[each], high[each])
        alive = lows < highs
        each, letter, lows, highs = each[alive], letter[alive], lows[alive], highs[alive]
        replaced = rest[each] > 0
        replaced[replaced] = letters[(starts[who] + rest - 1)[each[replaced]]] != letter[replaced]
        more = rest > 0
        return tuple(np.concatenate(parts) for parts in (
            (who[more], who[each], who[each[replaced]]),
            (rest[more] - 1, rest[each], rest[each[replaced]] - 1),
            (low[more], lows, lows[replaced]), (high[more], highs, highs[replaced])))

    while len(same[0]) or len(wrong[0]):
        # Ends of words: the delimiter before a suffix makes it a whole word.
        done = wrong[1] == 0
        low, high = index.extend(0, wrong[2][done], wrong[3][done])
        whole = low < high
        found.append((wrong[0][done][whole], index.words[low[whole]]))
        inside = matched(tuple(v[~done] for v in wrong))
        free = same[1] <= (lengths - exact)[same[0]]
        errors = branched(tuple(v[free] for v in same))
        wrong = tuple(np.concatenate(parts) for parts in zip(inside, errors))
        same = matched(tuple(v[same[1] > 0] for v in same))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (same[0], same[0])


def _near_words(table: pa.Table) -> pa.Table:
    """Pairs of near words among the rows of one block: its words, of which those with ``search`` set look for partners."""
    pairs = [np.zeros((0, 2), np.int64)]
    found_in = table.column("word").combine_chunks().dictionary_encode()
    words, codes = found_in.dictionary, found_in.indices.to_numpy(zero_copy_only=False)
    side, search = (table.column(c).to_numpy() for c in ("side", "search"))
    texts = words.to_pylist()
    lengths = np.array([len(w) for w in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    alphabet, letters = np.unique(points, return_inverse=True)
    letters, alphabet = letters + 1, np.arange(1, len(alphabet) + 1)
    starts = np.cumsum(lengths) - lengths
    mirrored = np.repeat(2 * starts + lengths - 1, lengths) - np.arange(len(letters))
    for direction, text in enumerate((letters, letters[mirrored])):
        members = np.unique(codes[side == direction])
        places = np.repeat(starts[members] - np.cumsum(lengths[members]) + lengths[members], lengths[members])
        index = SuffixIndex(text[places + np.arange(len(places))], lengths[members])
        asking = np.unique(codes[(side == direction) & search])
        for part in np.split(asking, range(SEARCHES, len(asking), SEARCHES)):
            half = lengths[part] // 2
            who, near = search_one_error(index, text, starts[part], lengths[part],
                                         half if direction else lengths[part] - half, alphabet)
            pairs.append(np.column_stack([part[who], members[near]]))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    n = np.zeros(len(words), np.int64)
    n[codes] = table.column("n").to_numpy()
    return pa.table({"word": words.take(pa.array(pairs[:, 0])), "near": words.take(pa.array(pairs[:, 1])),
                     "near_n": n[pairs[:, 1]]})


def near_words(counts: DataFrame, vocabulary: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ by one inserted, deleted or replaced letter.

    A search takes the first or last half of its word (of length L: the first L // 2 letters or the rest).  A partner
    has between one letter less and one more, so each word is filed under the halves that searches of these three lengths take.
    """
    length = F.char_length("word")

    def filed(side: int):
        half = [(F.floor((length + d) / 2) if side else F.ceil((length + d) / 2)).cast("int") for d in (-1, 0, 1)]
        return F.transform(F.array_distinct(F.array(*half)), lambda h: F.struct(
            F.lit(side).alias("side"),
            (F.substring("word", F.lit(1), h) if side else F.substring("word", length - h + 1, h)).alias("half"),
            (h == half[1]).alias("search")))

    blocks = max(1, -(-vocabulary // BLOCK_WORDS))
    rows = (counts.select("word", "n", F.inline(F.concat(filed(0), filed(1))))
            .withColumn("block", F.pmod(F.xxhash64("side", "half"), F.lit(blocks))))
    return rows.groupBy("block").applyInArrow(_near_words, "word string, near string, near_n long").distinct()


def spelling_groups(counts: DataFrame) -> DataFrame:
    """``word``, its ``form`` and ``root``, ``n``, the number of near words ``n_near`` and the form's count ``form_n``."""
    counts = materialize(counts)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(counts, counts.count()).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= DOMINANCE * F.col("n")
    formed = materialize(counts.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))

    # Each round doubles the steps taken towards the root; counts at least double per step, so few are needed.
    steps = materialize(formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(steps.join(further, "root", "left"))
        if moved.where(F.col("next").isNotNull()).isEmpty():
            break
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

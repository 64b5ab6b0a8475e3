"""Exact Jaccard join on word shingles with size bands, bitmap signatures and sorted arrays.

Documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more are
linked, and every document gets the smallest id of its group.  No link is lost:

1. Equal sets become one set, so copies cost nothing afterwards.
2. A few rounds compare each set with one leader: sets whose smallest shingle under a hash
   function is the same meet the most typical of them.  That settles most near copies with
   work in proportion to their number.  Sets already in one group need no further comparison.
3. Two similar sets share one of the first quarter of their shingles in any common order,
   the smaller set even one of its first seventh.  These shingles are the join keys; shingles
   that many documents share come last in the order, so common passages seldom serve as keys.
4. Sets of different groups under one key meet inside size-banded tiles.  The places of the
   key in both sets and the bit counts of hashed bitmap signatures bound the overlap from
   above, and pairs that pass are decided by exact intersection of the sorted shingle arrays.

Null, empty and blank texts have no shingles and link with nothing.  Shorter texts than five
words form one shingle.  Documents without an id join the group of their exact copies only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.llm.batches import MIX, Words, mixed, slices, window_hashes
from pennant.llm.components import connected_components
from pennant.llm.joins import BROADCAST_IDS, counted
from pennant.session import materialize, scratch_dir

SHINGLE_WORDS = 5
# Rounds in which each set is compared with a leader; more of them leave fewer pairs of near copies to compare later.
LEADERS = 5
# Followers of one leader that are compared in one place; a larger crowd is divided.
FOLLOWERS = 1_000
# Bitmap signatures have 64 bits for each of these columns.
SIGNATURE = [f"bits{i}" for i in range(8)]
# Candidate pairs are checked again with bitmaps this many times as wide, which long texts need.
WIDE = 8
# Shingles known to be common (16 bytes each); they only improve the order, never the result.
COMMON_SHINGLES, COMMON_PER_SLICE = 200_000, 2_500
# Text bytes whose sets are made at once; a word takes about 60 bytes meanwhile.
SIGNED_BYTES = 1 << 20
LEAST = [f"least{i}" for i in range(LEADERS)]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    runs = window_hashes(hashes, SHINGLE_WORDS)
    sets = []
    for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
        if stop - start >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start:stop - SHINGLE_WORDS + 1]))
        else:
            sets.append(window_hashes(hashes[start:stop], stop - start)[:1] if stop > start else runs[:0])
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number per non-empty set, equal for equal sets in every task."""
    if not sets:
        return np.zeros(0, np.int64)
    sizes = np.array([len(s) for s in sets])
    sums = np.add.reduceat(mixed(np.concatenate(sets) * MIX), np.cumsum(sizes) - sizes)
    return mixed(mixed(sums ^ sizes.astype(np.uint64))).view(np.int64)


def smallest_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, its smallest shingle under each round's hash function."""
    if not sets:
        return np.zeros((0, LEADERS), np.int64)
    flat, ends = np.concatenate(sets), np.cumsum([len(s) for s in sets])
    starts = np.concatenate([[0], ends[:-1]])
    return np.stack([np.minimum.reduceat((flat ^ MIX) * (MIX + np.uint64(2 * i)), starts) for i in range(LEADERS)], axis=1).view(np.int64)


def _describe(batches):
    """``doc_id``, set size, set id and smallest shingles per document, and the commonest shingles of each slice on its first row."""
    for part in slices(batches, max_bytes=SIGNED_BYTES):
        sets = shingle_sets(part.column("text"))
        sizes = np.array([len(s) for s in sets], np.int64)
        ids, least = np.zeros(len(sets), np.int64), np.zeros((len(sets), LEADERS), np.int64)
        filled = [s for s in sets if len(s)]
        ids[sizes > 0], least[sizes > 0] = set_ids(filled), smallest_shingles(filled)
        found, docs = np.unique(np.concatenate(sets), return_counts=True)
        often = np.argsort(-docs, kind="stable")[:COMMON_PER_SLICE]
        often = often[docs[often] > 1]
        common = [{"shingle": s, "docs": d} for s, d in zip(found[often].view(np.int64).tolist(), docs[often].tolist())]
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array(sizes), pa.array(ids, mask=sizes == 0), *[pa.array(c) for c in least.T],
            pa.array([common] + [None] * (len(sets) - 1),
                     pa.list_(pa.struct([("shingle", pa.int64()), ("docs", pa.int64())]))),
        ], ["doc_id", "n_shingles", "set_id", *LEAST, "common"])


def _links_to_leaders(batches):
    """Links between leaders and their followers, given the texts of each leader before those of its followers."""
    leader, led = None, None
    for part in slices(batches, max_bytes=SIGNED_BYTES):
        rows = [(s, *ids) for s, *ids in zip(shingle_sets(part.column("text")), part.column("set_id").to_pylist(),
                                             part.column("lead").to_pylist()) if len(s)]
        found = []
        for known, (s, set_id, lead) in zip(set_ids([r[0] for r in rows]).tolist(), rows):
            if known != set_id:  # another text with the same doc_id
                continue
            if set_id == lead:
                leader, led = lead, s
            elif lead == leader and 7 * len(np.intersect1d(s, led, assume_unique=True)) >= 3 * (len(s) + len(led)):
                found.append((lead, set_id))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _keys_of(common: np.ndarray):
    """Function for the join keys of each text: the first quarter of its shingles, common ones last, and their places."""

    def keys(batches):
        for part in slices(batches, max_bytes=SIGNED_BYTES):
            sets = shingle_sets(part.column("text"))
            full = np.flatnonzero([len(s) > 0 for s in sets])
            sets, found = [sets[i] for i in full], []
            for s in sets:
                take = len(s) - math.ceil(0.75 * len(s)) + 1
                if len(common):
                    at = np.minimum(np.searchsorted(common["shingle"], s), len(common) - 1)
                    place = np.where(common["shingle"][at] == s, common["place"][at], 0)
                    found.append(s[np.argsort(place, kind="stable")[:take]])
                else:
                    found.append(s[:take])
            counts = [len(f) for f in found]
            group = part.column("group").to_numpy(zero_copy_only=False)[full]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64()),
                pa.array(np.repeat(set_ids(sets), counts)),
                pa.array(np.repeat(group, counts), pa.int64()),
                pa.array(np.repeat(np.array([len(s) for s in sets], np.int32), counts)),
                pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in counts]) if found else [], pa.int32()),
            ], ["key", "set_id", "group", "size", "place"])

    return keys


def _signatures(batches):
    """Set id, size, sorted shingles and parity bitmaps per text; the short bitmap is the wide one folded."""
    short = 64 * len(SIGNATURE)
    for part in slices(batches, max_bytes=SIGNED_BYTES):
        sets = [s for s in shingle_sets(part.column("text")) if len(s)]
        bits = np.zeros((len(sets), WIDE * short), np.uint8)
        for row, s in zip(bits, sets):
            row[:] = np.bincount((s % np.uint64(len(row))).astype(np.int64), minlength=len(row)) & 1
        folded = np.packbits(np.bitwise_xor.reduce(bits.reshape(len(sets), WIDE, short), axis=1), axis=1).view(np.int64)
        wide = np.packbits(bits, axis=1).view(np.int64)
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(set_ids(sets)), pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(ends, flat),
            pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * wide.shape[1], wide.ravel()),
            *[pa.array(folded[:, i]) for i in range(len(SIGNATURE))],
        ], ["set_id", "size", "shingles", "wide", *SIGNATURE])


# Each band of set sizes is a third wider than the last, so similar sets are at most one band apart.
def size_band(size: str) -> Column:
    return F.floor(F.log(size) / math.log(4 / 3)).cast("int")


@F.arrow_udf(T.LongType())
def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of two sorted arrays, pair by pair."""
    a, b = (x.flatten().to_numpy(zero_copy_only=False) for x in (left, right))
    cut_a, cut_b = (np.concatenate([[0], np.cumsum(np.diff(np.asarray(x.offsets)))]) for x in (left, right))
    return pa.array([len(np.intersect1d(a[cut_a[i]:cut_a[i + 1]], b[cut_b[i]:cut_b[i + 1]], assume_unique=True))
                     for i in range(len(left))], pa.int64())


def _may_overlap(a: str, b: str) -> Column:
    """Whether the bitmaps leave room for a similarity of 0.75.

    Different bits are different shingles, so at most (sizes - different bits) / 2 are
    shared, and 7 * shared >= 3 * sizes is the similarity condition.
    """
    different = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SIGNATURE), F.lit(0))
    return different * 7 <= F.col(f"{a}.size") + F.col(f"{b}.size")


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to and read from the shared folder, which takes less room than a checkpoint."""
    path = scratch_dir(rows.sparkSession, "shingle-join")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _sizes_fit(a: Column, b: Column) -> Column:
    return (F.least(a, b) * 4 >= F.greatest(a, b) * 3)


def _linked(pairs: DataFrame, sets: DataFrame, shingles_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Of candidate pairs (``a``, ``b``), those whose sets are similar enough.

    Only sets that pass the wide bitmaps have their shingles made again, by ``shingles_of``.
    """
    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("set_id"))

    def both(pairs: DataFrame, used: DataFrame) -> DataFrame:
        return (pairs.join(used.alias("x"), F.col("a") == F.col("x.set_id"))
                .join(used.alias("y"), F.col("b") == F.col("y.set_id")))

    pairs = materialize(pairs)
    different = F.aggregate(F.zip_with("x.wide", "y.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    near = materialize(both(pairs, sets.select("set_id", "size", "wide").join(counted(ends(pairs)), "set_id", "left_semi"))
                       .where(different * 7 <= F.col("x.size") + F.col("y.size")).select("a", "b"))
    exact = both(near, shingles_of(ends(near))).select(
        "a", "b", (F.col("x.size") + F.col("y.size")).alias("sizes"), shared_shingles("x.shingles", "y.shingles").alias("shared"))
    return exact.where(F.col("shared") * 7 >= F.col("sizes") * 3).select("a", "b")


def _typical(sets: DataFrame) -> DataFrame:
    """``sets`` with ``typical``: how many sets share their smallest shingles, summed over the rounds.

    Of near copies, those with the fewest changes of their own have the highest sum and are similar to most others.
    """
    drawn = sets.select("set_id", size_band("size").alias("band"), F.posexplode(F.array(*LEAST)).alias("round", "least"))
    crowds = drawn.groupBy("round", "least", "band").count().where("count > 1")
    totals = drawn.join(crowds, ["round", "least", "band"]).groupBy("set_id").agg(F.sum("count").alias("typical"))
    return sets.join(totals, "set_id", "left")


def _follow_leaders(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the groups that comparisons with leaders find."""
    roots = None
    # Sets that share no smallest shingle with another have no leader.
    crowded = _stored(_typical(sets).where("typical is not null"))
    for least in LEAST:
        known = crowded.select("set_id", "doc_id", "typical", F.col(least).alias("least"), size_band("size").alias("band"))
        known = (known.withColumn("group", F.col("set_id")) if roots is None else
                 known.join(roots, F.col("set_id") == F.col("node"), "left")
                 .withColumn("group", F.coalesce("root", "set_id")).drop("node", "root"))
        leads = known.groupBy("least", "band").agg(
            F.max_by(F.struct(F.col("set_id").alias("lead"), F.col("doc_id").alias("lead_doc"), F.col("group").alias("lead_group")),
                     F.struct("typical", F.xxhash64("set_id", F.lit(least)))).alias("first"), F.count("*").alias("crowd")).where("crowd > 1")
        pairs = materialize(known.join(leads, ["least", "band"]).select("set_id", "doc_id", "group", "first.*", "crowd")
                            .where(F.col("group") != F.col("lead_group"))
                            .select("set_id", "doc_id", "lead", "lead_doc",
                                    F.pmod(F.hash("set_id"), F.ceil(F.col("crowd") / FOLLOWERS)).cast("int").alias("part")))
        wanted = (pairs.select("doc_id", "set_id", "lead", "part", F.lit(True).alias("follows"))
                  .union(pairs.select("lead_doc", "lead", "lead", "part", F.lit(False)).distinct()))
        links = (texts.join(counted(wanted, BROADCAST_IDS // 2), "doc_id").repartition("lead", "part")
                 .sortWithinPartitions("lead", "part", "follows").select("text", "set_id", "lead")
                 .mapInArrow(_links_to_leaders, "a long, b long"))
        roots = connected_components(links if roots is None else links.union(roots))
    return roots


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id of the linked group) per document."""
    texts = docs.select("doc_id", "text")
    described = _stored(texts.mapInArrow(_describe, T.StructType(
        [texts.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("n_shingles", "set_id", *LEAST)],
         T.StructField("common", T.ArrayType(T.StructType([
             T.StructField("shingle", T.LongType()), T.StructField("docs", T.LongType())])))])))
    often = (described.where(F.col("common").isNotNull()).select(F.inline("common"))
             .groupBy("shingle").agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "shingle")
             .limit(COMMON_SHINGLES).collect())
    common = np.array([(r["shingle"], len(often) - i) for i, r in enumerate(often)],
                      [("shingle", np.int64), ("place", np.int64)])
    common = common.astype([("shingle", np.uint64), ("place", np.int64)])
    common.sort(order="shingle")

    # One document stands for all with the same set.
    sets = _stored(described.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"), *[F.min(c).alias(c) for c in LEAST]))
    roots = _follow_leaders(texts, sets)

    def signed_sets(wanted: DataFrame) -> DataFrame:
        """Sorted shingles and bitmaps of one document for each wanted set."""
        ids = sets.join(wanted.distinct(), "set_id", "left_semi").select("doc_id")
        columns = ", ".join(f"{c} long" for c in SIGNATURE)
        return texts.join(counted(ids), "doc_id", "left_semi").select("text").mapInArrow(
            _signatures, f"set_id long, size long, shingles array<long>, wide array<long>, {columns}").dropDuplicates(["set_id"])

    def shingles_of(wanted: DataFrame) -> DataFrame:
        return _stored(signed_sets(wanted).select("set_id", "size", "shingles"))

    tiles = _tiles(texts, sets, roots, common)
    signed = _stored(signed_sets(tiles.select("set_id")).drop("shingles"))
    links = _linked(_unsettled(tiles, signed), signed, shingles_of)
    roots = connected_components(links.union(roots))

    grouped = (described.select("doc_id", "n_shingles", "set_id")
               .join(roots, F.col("set_id") == F.col("node"), "left")
               .withColumn("group", F.coalesce("root", "set_id")))
    least = grouped.where(F.col("group").isNotNull()).groupBy(F.col("group").alias("of_group")).agg(
        F.min("doc_id").alias("component_id"))
    return (grouped.join(least, F.col("group") == F.col("of_group"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _tiles(texts: DataFrame, sets: DataFrame, roots: DataFrame, common: np.ndarray) -> DataFrame:
    """``key``, ``set_id``, ``group``, ``size``, ``place`` and ``band`` under the keys that sets of different groups share."""
    groups = sets.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("root", "set_id").alias("group"))
    keyed = texts.join(counted(groups, BROADCAST_IDS // 2), "doc_id").select("text", "group").mapInArrow(
        _keys_of(common), "key long, set_id long, group long, size int, place int")
    shared = (keyed.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("greatest"))
              .where("least != greatest").select("key"))
    return _stored(keyed.join(counted(shared), "key", "left_semi").withColumn("band", size_band("size")))


def _unsettled(tiles: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs of sets in different groups under one key whose places and bitmaps leave room for a link.

    A tile is one key and one band of sizes, and partners are in the same band or the next.
    From the first key that two similar sets share on, both still hold all that they share.
    """
    known = tiles.join(signed.select("set_id", *SIGNATURE), "set_id")
    # The smaller set of a pair shares one of the first seventh of its shingles.
    x, y = known.where("place * 7 <= size").alias("x"), known.alias("y")
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("y.band") - F.col("x.band")).between(0, 1)
                   & (F.col("x.group") != F.col("y.group"))
                   & ((F.col("x.size") < F.col("y.size")) | ((F.col("x.size") == F.col("y.size")) & (F.col("x.set_id") < F.col("y.set_id"))))
                   & _sizes_fit(F.col("x.size"), F.col("y.size"))
                   & (left * 7 >= (F.col("x.size") + F.col("y.size")) * 3) & _may_overlap("x", "y"))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())


def join_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without those that a similar document with a smaller id stands for.

    Documents without an id are kept.
    """
    extra = similar_groups(docs).where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(counted(extra), "doc_id", "left_anti").select(docs.columns)

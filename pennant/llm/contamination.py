"""Benchmark decontamination by template canonicalisation, in DataFrame functions only.

Numbers, names and units are replaced with typed placeholders, so a benchmark question
that returns with other numbers or names has the same template.  Hashed windows of
template words are joined between documents and benchmark items.  Where they match, the
words that stand in the placeholders are compared: within the matching windows of one
alignment an item's value should always be replaced by the same document value.  One
contradiction, or a few in an item with many values, is an edit; more are an accident.

A document is contaminated by an item when consistent alignments cover at least
``MIN_COVERAGE`` of the item's windows.  Items shorter than a window are one window of their own
length and must stand word for word in the document; items of fewer than ``SHORTEST`` words are common
phrases and never reported.  Null and empty texts match nothing.  Repeated rows of one document or
item count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.joins import counted
from pennant.session import materialize

# Template words per window, a power of two.
WINDOW = 8
# Items with fewer words are never reported.
SHORTEST = 4
# Share of an item's windows that must be found in a document.
MIN_COVERAGE = 0.5
# Share of an item's values that may contradict each other in one alignment; one always may.
CONTRADICTIONS = 0.25
# Benchmark windows (about 40 bytes each) that are sent to every executor; more are joined by shuffle.
BROADCAST_WINDOWS = 1_000_000
# What separates words: white space and punctuation, ASCII and general, but for the name mark.
NO_WORD = r"[\x00-/:-?\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u3002]+"
# Words that name a unit of measure, time or money.
UNITS = [
    "mm", "cm", "km", "metre", "metres", "meter", "meters", "mile", "miles", "inch", "inches", "feet", "ft",
    "mg", "kg", "gram", "grams", "ton", "tons", "tonnes", "pound", "pounds", "lb", "lbs", "ounce", "ounces",
    "ml", "litre", "litres", "liter", "liters", "gallon", "gallons", "percent", "degrees", "mph", "kmh",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "usd", "eur",
]


def slot_words(text: Column) -> Column:
    """Words in lower case; a capitalised word, taken as a name, starts with ``@``.

    The first word of a sentence is one too: it may be a name, and if not, it is the same word in every copy.
    """
    named = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(?=\p{Lu}\p{Ll})", " @")
    apart = F.regexp_replace(F.lower(named), r"([0-9])(?=\p{L})", "$1 ")
    return F.array_remove(F.split(apart, NO_WORD), "")


def placeholder(word: Column) -> Column:
    """The word itself, or the typed placeholder of a number, name or unit."""
    return (F.when(word < ":", "#number").when(word.startswith("@"), "#name")
            .when(word.isin(UNITS), "#unit").otherwise(word))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(hashes: Column, apart: int) -> Column:
    """Each hash combined with the one ``apart`` places further."""
    return _bound(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + apart))))


def _windows(words: Column) -> Column:
    """Hash of every run of ``WINDOW`` template words; none for shorter texts.

    Hashes of runs of 1, 2 and 4 words are joined pairwise, so a run of 8 costs three steps.
    """
    hashes, reach = F.transform(words, lambda w: F.xxhash64(placeholder(w))), 1
    while reach < WINDOW:
        hashes, reach = _joined(hashes, reach), 2 * reach
    return _bound(hashes, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))


def _exploded(rows: DataFrame, ident: str, key: str, position: str) -> DataFrame:
    return rows.select(F.col(ident), F.posexplode(_windows(F.col("words"))).alias(position, key))


def _value_pairs(item_words: Column, doc_words: Column, found: Column, shift: Column) -> Column:
    """(item value, document value) for every placeholder in the windows found at these item positions."""
    places = F.array_distinct(F.flatten(F.transform(found, lambda i: F.sequence(i, i + (WINDOW - 1)))))
    pairs = F.transform(places, lambda i: F.struct(
        F.get(item_words, i).alias("item"), F.get(doc_words, i + shift).alias("doc")))
    return F.array_distinct(F.filter(pairs, lambda p: placeholder(p["item"]) != p["item"]))


def find_contamination(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per contaminated document (``doc_id``) and benchmark item (``item_id``).

    ``coverage`` is the share of the item's windows found, ``start_word`` and ``end_word``
    bound the passage in the document's words, and ``reworded`` tells whether any
    placeholder holds another value than in the item.
    """
    doc_words = docs.select("doc_id", slot_words(F.col("text")).alias("words"))
    item_words = materialize(items.select("item_id", slot_words(F.col("text")).alias("words")).distinct())
    index = materialize(_exploded(item_words, "item_id", "window", "item_at").distinct())
    if index.count() <= BROADCAST_WINDOWS:
        index = F.broadcast(index)
    matches = materialize(
        _exploded(doc_words, "doc_id", "window", "doc_at").join(index, "window")
        .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("found")))
    # Only documents with a match are read again for the words in their placeholders, once for all alignments with an item.
    touched = docs.join(counted(matches.select("doc_id")), "doc_id", "left_semi")
    aligned = (matches.groupBy("doc_id", "item_id").agg(F.collect_list(F.struct("shift", "found")).alias("alignments"))
               .join(touched.select("doc_id", slot_words(F.col("text")).alias("doc_words")), "doc_id")
               .join(item_words.withColumnRenamed("words", "item_words"), "item_id"))
    compared = F.transform("alignments", lambda a: F.struct(
        a["shift"].alias("shift"), a["found"].alias("found"),
        _value_pairs(F.col("item_words"), F.col("doc_words"), a["found"], a["shift"]).alias("pairs")))
    consistent = aligned.withColumn("compared", compared).withColumn("kept", F.filter("compared", _is_consistent))
    covered = F.size(F.array_distinct(F.flatten(F.col("kept.found"))))
    found = consistent.select(
        "doc_id", "item_id", (covered / (F.size("item_words") - WINDOW + 1)).alias("coverage"),
        F.array_min(F.transform("kept", lambda a: a["shift"] + F.array_min(a["found"]))).cast("long").alias("start_word"),
        (F.array_max(F.transform("kept", lambda a: a["shift"] + F.array_max(a["found"]))) + WINDOW).cast("long").alias("end_word"),
        F.exists("kept", lambda a: F.exists(a["pairs"], lambda p: p["item"] != p["doc"])).alias("reworded"))
    return (found.where(F.col("coverage") >= min_coverage).unionByName(_short_items(doc_words, item_words))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "start_word", "end_word", "reworded")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def _is_consistent(alignment: Column) -> Column:
    """Whether few enough item values stand for several document values."""
    values = F.size(F.array_distinct(F.transform(alignment["pairs"], lambda p: p["item"])))
    return F.size(alignment["pairs"]) - values <= F.greatest(F.lit(1), CONTRADICTIONS * values)


def _short_items(doc_words: DataFrame, item_words: DataFrame) -> DataFrame:
    """Documents that hold an item shorter than a window word for word, capitals aside."""
    unmarked = F.transform("words", lambda w: F.ltrim(w, F.lit("@")))
    short = item_words.where(F.size("words").between(SHORTEST, WINDOW - 1)).withColumn("words", unmarked)
    lengths = sorted(r["n"] for r in short.select(F.size("words").alias("n")).distinct().collect())

    def runs(words: Column, n: int) -> Column:
        """Every run of ``n`` words with its length and place."""
        return F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.struct(
            F.lit(n).alias("n"), F.xxhash64(F.slice(words, i + 1, n)).alias("run"), i.cast("long").alias("start_word")))

    none = F.array().cast("array<struct<n:int,run:bigint,start_word:bigint>>")
    every = F.concat(none, *[F.when(F.size("words") >= n, runs(F.col("words"), n)).otherwise(none) for n in lengths])
    wanted = counted(short.select("item_id", F.size("words").alias("n"), F.xxhash64("words").alias("run")))
    held = doc_words.withColumn("words", unmarked) if lengths else doc_words.where("false")
    held = held.select("doc_id", F.inline(every))
    return held.join(wanted, ["n", "run"]).select(
        "doc_id", "item_id", F.lit(1.0).alias("coverage"), "start_word", (F.col("start_word") + F.col("n")).alias("end_word"),
        F.lit(False).alias("reworded"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the passage's place and coverage."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without those that hold a benchmark item; documents without an id are kept."""
    found = counted(find_contamination(docs, items).select("doc_id"))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)

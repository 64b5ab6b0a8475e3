"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Every text becomes twelve transformed statistics (length, vocabulary, repetition,
symbols, capitals).  Each class of labelled documents gets a mean and a covariance
matrix shrunk towards the pooled one; the score is the logistic function of the
difference of the two Gaussian log densities plus the log prior odds.  Densities use
Mahalanobis distances from Cholesky factors that are computed once per fit.

Null and empty texts have the statistics of a text without words and are scored like
any other.  Labels other than 0 and 1 are ignored.  Without labelled documents of both
classes there is no evidence against any document, and every score is 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.llm.batches import MIX, Words, mixed, slices, window_hashes
from pennant.session import materialize

# Share of words (or characters) that ordinary prose is expected to show; a text is
# treated as if PRIOR_WEIGHT more words of such prose belonged to it, so that a
# sentence of four words is not judged by its accidents.
USUAL_SHARES = {
    "long_words": 0.25,
    "next_repeats": 0.003,
    "phrase_repeats": 0.02,
    "top_word": 0.06,
    "capital_words": 0.004,
    "symbols": 0.02,
    "marked_words": 0.003,
    "digits": 0.002,
    "bare_symbols": 0.002,
}
STATISTICS = ["words", "word_length", "variety", *USUAL_SHARES]
PRIOR_WEIGHT = 20.0
KEEP_SCORE = 0.7
# Text bytes measured at once; every word takes some dozens of numbers of 8 bytes meanwhile.
MEASURED_BYTES = 1 << 20
# The filter learns from at most this many labelled documents, drawn by a hash of their ids (16 bytes each are sent to every executor).
LEARNING_DOCUMENTS = 200_000


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    words = Words(texts)
    docs, codes, owner = len(texts), words.codes, words.owner
    n = words.counts.astype(float)

    def of_word(values) -> np.ndarray:
        return np.asarray(values.to_numpy(zero_copy_only=False), float)[codes]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, docs)

    bare = pc.replace_substring_regex(words.distinct, r"[^\pL\pN]", "")
    chars, letters = of_word(pc.utf8_length(words.distinct)), of_word(pc.utf8_length(bare))
    symbols = chars - letters
    same_doc = owner[1:] == owner[:-1]
    repeats = np.zeros(len(codes))
    repeats[1:] = same_doc & (codes[1:] == codes[:-1])

    # Different words of each text, and how often its commonest word occurs.
    keys, times = np.unique(owner * np.int64(len(words.distinct) + 1) + codes, return_counts=True)
    holder = keys // (len(words.distinct) + 1)
    top = np.zeros(docs)
    np.maximum.at(top, holder, times)
    different = np.bincount(holder, minlength=docs)

    phrases = window_hashes(words.hashes(), 3)
    inside = owner[2:] == owner[:len(phrases)]
    phrase_owner = owner[:len(phrases)][inside]
    first = np.unique(mixed(phrases[inside] ^ (phrase_owner.astype(np.uint64) * MIX)), return_index=True)[1]
    n_phrases = np.bincount(phrase_owner, minlength=docs)
    repeated = n_phrases - np.bincount(phrase_owner[first], minlength=docs)

    def log_odds(name: str, count: np.ndarray, of: np.ndarray) -> np.ndarray:
        usual = USUAL_SHARES[name] * PRIOR_WEIGHT
        return np.log((count + usual) / (of - count + PRIOR_WEIGHT - usual))

    n_chars = total(chars)
    return np.column_stack([
        np.log(n + PRIOR_WEIGHT),
        np.log((total(letters) + 5 * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)),
        np.log(different + PRIOR_WEIGHT) / np.log(n + PRIOR_WEIGHT),
        log_odds("long_words", total(letters > 6), n),
        log_odds("next_repeats", total(repeats), n),
        log_odds("phrase_repeats", repeated, n_phrases),
        log_odds("top_word", top, n),
        log_odds("capital_words", total(of_word(pc.utf8_is_upper(words.distinct)) * (letters > 1)), n),
        log_odds("symbols", total(symbols), n_chars),
        log_odds("marked_words", total((symbols > 1) & (letters > 0)), n),
        log_odds("digits", total(of_word(pc.count_substring_regex(words.distinct, "[0-9]"))), n_chars),
        log_odds("bare_symbols", total(letters == 0), n),
    ])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    parts = [document_statistics(s.column(0)) for s in
             slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", MEASURED_BYTES)]
    flat = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(STATISTICS), flat.ravel())


@dataclass
class QuadraticDiscriminant:
    """Two Gaussian classes over standardised statistics; ``classes`` is None without evidence."""

    centre: np.ndarray
    scale: np.ndarray
    classes: list[tuple[np.ndarray, np.ndarray, float]] | None

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.ones(len(rows))
        z = (rows - self.centre) / self.scale
        density = []
        for mean, factor, weight in self.classes:
            distance = np.sum(np.linalg.solve(factor, (z - mean).T) ** 2, axis=0)
            density.append(weight - np.log(np.diag(factor)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _moments(batches):
    """Sums of products of the statistics (with a leading 1) per label, cell by cell."""
    width = len(STATISTICS) + 1
    sums = np.zeros((2, width, width))
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        rows = batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(len(label), -1)
        rows = np.column_stack([np.ones(len(label)), rows])
        for k in (0, 1):
            sums[k] += rows[label == k].T @ rows[label == k]
    yield pa.RecordBatch.from_pydict({
        "label": np.repeat([0, 1], width * width), "cell": np.tile(np.arange(width * width), 2), "total": sums.ravel()})


def fit(labelled: DataFrame, shrinkage: float = 0.1, floor: float = 0.05) -> QuadraticDiscriminant:
    """Fit on rows of ``stats`` (array) and ``label`` (0 or 1).

    All labelled rows count.  Tasks send sums of products, which Spark adds up, so the
    driver sees one small matrix per class.  ``shrinkage`` is the weight of the pooled
    covariance and ``floor`` a variance added to every statistic.
    """
    d = len(STATISTICS)
    sums = np.zeros((2, (d + 1) ** 2))
    known = labelled.where(F.col("label").isin(0, 1)).select("stats", "label")
    for r in (known.mapInArrow(_moments, "label long, cell long, total double")
              .groupBy("label", "cell").agg(F.sum("total").alias("total")).collect()):
        sums[r["label"], r["cell"]] = r["total"]
    sums = sums.reshape(2, d + 1, d + 1)
    n = sums[:, 0, 0]
    if n.min() < 1:
        return QuadraticDiscriminant(np.zeros(d), np.ones(d), None)
    share = n / n.sum()
    means = sums[:, 0, 1:] / n[:, None]
    covs = sums[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    centre = share @ means
    pooled = np.tensordot(share, covs, 1)
    scale = np.sqrt(np.maximum(np.diag(pooled), 0) + share @ (means - centre) ** 2) + 1e-6
    classes = []
    for k in (0, 1):
        cov = ((1 - shrinkage) * covs[k] + shrinkage * pooled) / np.outer(scale, scale) + floor * np.eye(d)
        classes.append(((means[k] - centre) / scale, np.linalg.cholesky(cov), float(np.log(share[k]))))
    return QuadraticDiscriminant(centre, scale, classes)


def score_of(model: QuadraticDiscriminant, stats: Column) -> Column:
    """The probability-like score of a ``text_statistics`` column."""

    @F.arrow_udf(T.DoubleType())
    def score(values: pa.Array) -> pa.Array:
        rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(STATISTICS))
        return pa.array(model.scores(rows))

    return score(stats)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no fit learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learning_labels(labels: DataFrame) -> DataFrame:
    """Labels of documents outside the held-out quarter."""
    return labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label")).where(~held_out(F.col("labelled_id")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision of every document, learnt from the labels of the other quarters."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stats = materialize(docs.select("doc_id", text_statistics("text").alias("stats")))
    known = learning_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    model = fit(stats.join(known, F.col("doc_id") == F.col("labelled_id")))
    scored = stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                          score_of(model, F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score at least ``KEEP_SCORE``, unchanged."""
    drawn = learning_labels(labels).orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(LEARNING_DOCUMENTS)
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))
    model = fit(known.select(text_statistics("text").alias("stats"), "label"))
    return docs.where(score_of(model, text_statistics("text")) >= KEEP_SCORE)

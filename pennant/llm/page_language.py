"""Language of web pages by Bayesian fusion of text, markup, address and host.

Four kinds of evidence are combined per page:

- the likelihood of its visible text under a byte trigram model of each language, learnt
  from documents of known language;
- the language declared in the markup, and the country or other suffix of the address,
  each as likely as pages of a language were found to carry it;
- how much of its host is in each language.  Host shares are smoothed towards those of the
  registered domain, and these towards all pages, so a host of few pages leans on its
  surroundings.  A page's own text does not count towards its host.

The shares are sums of text probabilities per group, computed by grouped aggregation.
Pages without text, markup or address are judged by what they have.  Without documents
of known language nothing can be told, and the language is null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.llm.batches import slices
from pennant.session import materialize

TRIGRAMS = 1 << 14
# Neighbouring trigrams overlap, so a text counts as if it had this share of them, up to a limit.
INDEPENDENT, MOST_EVIDENCE = 0.1, 30.0
# Pages by which a group's shares are pulled towards those of the group above it.
SMOOTHING = 5.0
# Weight of host shares; the pages of a host are no more alike than this.
HOST_WEIGHT = 0.5


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of lower-case texts, and the text each belongs to."""
    rows = [np.frombuffer(t.encode(), np.uint8).astype(np.int64) for t in pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()]
    found = [(r[:-2] * 31 * 31 + r[1:-1] * 31 + r[2:]) * 40503 % 1000003 % TRIGRAMS if len(r) > 2 else r[:0] for r in rows]
    return np.concatenate([*found, np.zeros(0, np.int64)]), np.repeat(np.arange(len(rows)), [len(f) for f in found])


def fit_text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``lang`` and their log trigram probabilities, from all rows of ``text``."""
    known = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())

    def counts(batches):
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches):
            grams, owner = _trigrams(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            of = langs.indices.to_numpy()[owner]
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                totals[lang] = totals.get(lang, 0) + np.bincount(grams[of == i], minlength=TRIGRAMS)
        for lang, found in totals.items():
            gram = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": gram, "n": found[gram].astype(np.int64)})

    # At most languages x TRIGRAMS rows, whatever the size of the corpus.
    rows = known.mapInArrow(counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()
    langs = sorted({r["lang"] for r in rows})
    table = np.full((len(langs), TRIGRAMS), 0.5)
    for r in rows:
        table[langs.index(r["lang"]), r["gram"]] += r["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def visible_text(html: Column) -> Column:
    """Page text without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """Primary language of the html tag, in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))


def host_of(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def identify(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """``page_id``, ``lang``, its ``probability``, ``text_lang`` and ``declared`` for every page."""
    langs, model = fit_text_model(documents)
    if not langs:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"),
                            none.alias("text_lang"), declared_language(F.col("html")).alias("declared"))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def text_evidence(texts: pa.Array) -> pa.Array:
        """Log likelihood of each language, less that of the likeliest."""
        parts = []
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            grams, owner = _trigrams(part.column(0))
            n = np.bincount(owner, minlength=len(part))
            weight = np.minimum(INDEPENDENT * n, MOST_EVIDENCE) / np.maximum(n, 1)
            logs = np.column_stack([np.bincount(owner, m[grams], len(part)) for m in model]) * weight[:, None]
            parts.append(logs - logs.max(axis=1, keepdims=True))
        flat = np.concatenate(parts) if parts else np.zeros((0, len(langs)))
        return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(langs), flat.ravel())

    host = host_of(F.col("url"))
    labels = F.split(host, r"\.")
    seen = materialize(pages.select(
        "page_id", declared_language(F.col("html")).alias("declared"), host.alias("host"),
        F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
        F.element_at(labels, -1).alias("suffix"), text_evidence(visible_text(F.col("html"))).alias("logs")))
    each = range(len(langs))
    total = sum((F.exp(F.col("logs")[i]) for i in each), F.lit(0.0))
    # Probabilities by text alone; pages of a group are summed up from them.
    rows = seen.withColumns({f"text{i}": F.exp(F.col("logs")[i]) / total for i in each})

    def sums(group: str) -> DataFrame:
        return (rows.groupBy(F.col(group).alias(f"of_{group}"))
                .agg(*[F.sum(f"text{i}").alias(f"{group}{i}") for i in each]))

    overall = rows.agg(*[F.sum(f"text{i}") for i in each]).first()
    pages_seen = sum(x or 0 for x in overall)
    share = [((x or 0) + 1) / (pages_seen + len(langs)) for x in overall]
    joined = rows
    for group in ("host", "domain", "suffix", "declared"):
        joined = joined.join(sums(group), F.col(group).eqNullSafe(F.col(f"of_{group}")), "left").drop(f"of_{group}")

    def others(group: str, i: int) -> Column:
        """Pages of the group in language ``i`` without the page itself."""
        return F.greatest(F.col(f"{group}{i}") - F.col(f"text{i}"), F.lit(0.0))

    def smoothed(group: str, i: int, above: Column) -> Column:
        return (others(group, i) + SMOOTHING * above) / (sum((others(group, j) for j in each), F.lit(0.0)) + SMOOTHING)

    score = []
    for i in each:
        prior = smoothed("host", i, smoothed("domain", i, F.lit(share[i])))
        # How often pages of the language carry the suffix and the declaration, against pages of any language.
        marks = sum((F.when(F.col(g).isNull(), 0.0).otherwise(F.log(smoothed(g, i, F.lit(share[i])) / share[i]))
                     for g in ("suffix", "declared")), F.lit(0.0))
        score.append(F.col("logs")[i] + F.log(F.lit(share[i])) + HOST_WEIGHT * F.log(prior / share[i]) + marks)
    names = F.array(*[F.lit(x) for x in langs])

    def likeliest(column: str) -> Column:
        return names[F.array_position(column, F.array_max(column)).cast("int") - 1]

    sum_all = F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("scores")))
    return joined.withColumn("scores", F.array(*score)).select(
        "page_id", likeliest("scores").alias("lang"), (1 / sum_all).alias("probability"),
        likeliest("logs").alias("text_lang"), "declared")


def identify_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page, with a text model learnt from the documents."""
    return identify(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.read.parquet(f"{sf_dir}/documents.parquet"))

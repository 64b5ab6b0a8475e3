"""From raw documents to token ids: the stages of preparing a training corpus.

Every stage takes (spark, docs, sf_dir) and returns the documents it keeps, with the same
columns; the last returns their token ids.  Stages are stored as Parquet in the session's
shared checkpoint folder, so each starts from files and none repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.boilerplate import drop_boilerplate
from pennant.llm.byte_pairs import encode_documents
from pennant.llm.contamination import drop_contaminated
from pennant.llm.quality import keep_good_documents
from pennant.llm.shingle_join import keep_one_of_each_group
from pennant.session import scratch_dir


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that look like junk."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that are boilerplate of their source."""
    return drop_boilerplate(docs, keep_copies=True).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("line dedup", dedupe_lines),
    ("n-gram Jaccard join", dedupe_documents),
    ("benchmark decontamination", decontaminate),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

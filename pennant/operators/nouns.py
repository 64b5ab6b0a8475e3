"""Nouns of Korean titles, learnt from how their words continue.

A Korean noun takes endings ("team", "team-of", "team-to" are single written words), so plain word
counts spread one noun over many forms.  Endings and nouns are learnt together from the titles:

- an ending is a last part of at most three syllables that follows many different beginnings;
- a noun is a beginning of at least two syllables that occurs with several different endings, where
  standing alone counts as one.

Each word is given the noun among its beginnings that takes most endings, or stays as it is.  All steps
are grouped aggregations over distinct words, so their size is that of the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.config import NEWS_STOP_WORDS
from pennant.sources.pages import title_words

LONGEST_ENDING = 3
SHORTEST_NOUN = 2


def noun_lexicon(words: DataFrame, min_beginnings: int = 5, min_endings: int = 3) -> DataFrame:
    """The noun of each distinct Hangul word in column ``token``.

    Columns: token, noun.  An ending must follow ``min_beginnings`` different beginnings, a noun must take
    ``min_endings`` different endings.  Among nouns with equally many endings the longer one counts.
    """
    hangul = words.select("token").where(F.col("token").rlike("^[가-힣]{2,}$")).distinct()
    length = F.length("token")
    cuts = hangul.select("token", F.explode(F.sequence(
        F.greatest(F.lit(SHORTEST_NOUN), length - LONGEST_ENDING), length)).alias("cut"))
    cuts = cuts.select("token", F.col("token").substr(F.lit(1), F.col("cut")).alias("noun"),
                       F.col("token").substr(F.col("cut") + 1, length).alias("ending"))
    # Words are distinct, so the words with an ending are as many as its beginnings.
    endings = cuts.where("ending <> ''").groupBy("ending").agg(F.count(F.lit(1)).alias("beginnings"))
    endings = endings.where(F.col("beginnings") >= min_beginnings).select("ending")
    usual = cuts.where("ending <> ''").join(endings, "ending", "left_semi").unionByName(cuts.where("ending = ''"))
    nouns = usual.groupBy("noun").agg(F.count(F.lit(1)).alias("endings")).where(F.col("endings") >= min_endings)
    best = usual.join(nouns, "noun").groupBy("token").agg(
        F.max_by("noun", F.struct("endings", F.length("noun"))).alias("noun"))
    return hangul.join(best, "token", "left").select("token", F.coalesce("noun", "token").alias("noun"))


def noun_counts(titles: DataFrame, stop_words: list[str] = NEWS_STOP_WORDS, min_beginnings: int = 5,
                min_endings: int = 3) -> DataFrame:
    """How often each noun occurs in the titles, whatever its ending, and in how many written forms.

    Latin words count as they are, in lower case.  Stop words are left out, with endings too.  Null and
    empty titles hold no words.
    """
    counts = title_words(titles).groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    lexicon = noun_lexicon(counts, min_beginnings, min_endings)
    nouns = counts.join(lexicon, "token", "left").withColumn("noun", F.coalesce("noun", "token"))
    return (nouns.where(~F.col("noun").isin(stop_words)).groupBy("noun")
            .agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("forms")))

"""Line deduplication by site-relative frequency.

A line that stands on a large share of a site's pages is navigation, a footer or a
notice, not content.  Pages holding each line are counted per site, divided by the
site's page total, and lines above the boilerplate ratio are dropped from that site's
pages.  The same line survives on sites where it is rare.

Lines are compared without surrounding white space; blank lines are never dropped.
Near copies of one page also share most of their lines.  Where document deduplication follows, it should see
them whole: ``keep_copies`` leaves a page as it is if most of its text would go.
A null site forms a site of its own, a null text stays null, and an empty text stays
empty.  A page counts once per line however often it repeats it, and repeated rows are
pages of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.session import materialize

# A line is boilerplate when it stands on more than this share of its site's pages ...
BOILERPLATE_RATIO = 0.02
# ... and on at least this many of them, so that a site of a few pages keeps its text.
MIN_PAGES = 3
# With ``keep_copies``, a page with a smaller share of its characters in other lines stays whole.
OWN_SHARE = 0.5
# Boilerplate lines (8 bytes each) that are sent to every executor; more are joined by shuffle.
BROADCAST_LINES = 1_000_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _characters(lines: Column) -> Column:
    return F.char_length(F.array_join(F.transform(lines, F.trim), ""))


def boilerplate_lines(pages: DataFrame, text: str, site: str, ratio: float = BOILERPLATE_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and the hashes of its boilerplate lines, for sites that have any.

    Lines are hashed before the shuffle and counted partly in each task first, so a
    line on every page of a huge site costs one row per task.  A site can have at most
    (average lines per page / ratio) such lines, which bounds each array.
    """
    totals = pages.groupBy(F.col(site).alias("total_site")).agg(F.count("*").alias("site_pages"))
    held = (pages.select(F.col(site).alias("site"),
                         F.explode(F.array_distinct(F.transform(_lines(F.col(text)), _key))).alias("line"))
            .groupBy("site", "line").agg(F.count("*").alias("line_pages"))
            .where(F.col("line_pages") >= min_pages))
    return (held.join(totals, F.col("site").eqNullSafe(F.col("total_site")))
            .where(F.col("line_pages") > ratio * F.col("site_pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, text: str = "text", site: str = "source", dropped: str | None = None,
                     ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES, keep_copies: bool = False) -> DataFrame:
    """The same pages with boilerplate lines removed from ``text``.

    ``dropped`` names an optional new column with the number of lines removed.
    """
    known = materialize(boilerplate_lines(pages, text, site, ratio, min_pages))
    size = known.agg(F.sum(F.size("lines"))).first()[0] or 0
    known = known.select(F.struct("site", "lines").alias("boilerplate of site"))
    found = F.col("boilerplate of site")
    joined = pages.join(F.broadcast(known) if size <= BROADCAST_LINES else known,
                        F.col(site).eqNullSafe(found["site"]), "left")
    lines = _lines(F.col(text))
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(found["lines"], _key(x)))
    cleaned = found.isNotNull()
    if keep_copies:
        cleaned &= _characters(kept) >= OWN_SHARE * _characters(lines)
    columns = {text: F.when(cleaned, F.array_join(kept, "\n")).otherwise(F.col(text))}
    if dropped:
        columns[dropped] = F.when(cleaned, F.size(lines) - F.size(kept)).otherwise(0)
    return joined.withColumns(columns).drop("boilerplate of site")


def dedupe_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that are boilerplate of their source, and how many went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_boilerplate(docs, dropped="dropped_lines").withColumn("n_chars", F.char_length("text"))

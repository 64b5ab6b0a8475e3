"""Page, roster and delivery jobs: extraction, movement events, page merges and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.config import POWER_EVENT_TYPES
from pennant.operators import nouns as NO
from pennant.operators import records as REC
from pennant.operators import sets as SETS
from pennant.sources import pages as PG
from pennant.sources import roster as RO
from pennant.session import materialize, scratch_dir
from pennant.sources.sinks import write_and_read
from pennant.sources.tables import RAW_TABLES, read_raw


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "stored_pages")


def extract_stat_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main record table rows of every stored page."""
    return PG.extract_stat_tables(_pages(spark, base_dir))


def assemble_record_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batting and pitching tables of each league-season from the stored record lists.

    Each is written by season under ``out_dir``; returns both.
    """
    lists = _pages(spark, base_dir).where(REC.list_kind("url").isNotNull())
    records = materialize(REC.assemble_records(PG.extract_record_rows(lists)))
    out_dir = out_dir or scratch_dir(spark, "record-tables")
    batting, pitching = (write_and_read(records.where(F.col("kind") == kind), f"{out_dir}/{kind}") for kind in REC.LIST_PATHS)
    return batting.unionByName(pitching)


def extract_profile_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sectioned profile tables in long form."""
    return PG.extract_profile_sections(_pages(spark, base_dir))


def extract_player_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team and label-value map of each player profile page."""
    return PG.extract_player_profiles(_pages(spark, base_dir))


def extract_player_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player id to name directory from player links on all pages."""
    return PG.extract_player_directory(_pages(spark, base_dir))


def extract_news_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """News results, first item per exact title."""
    return PG.extract_news_items(_pages(spark, base_dir))


def keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent words of the news titles."""
    return PG.keyword_counts(extract_news_items(spark, base_dir))


def noun_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nouns of the news titles with their occurrences, counted over all endings."""
    return NO.noun_counts(extract_news_items(spark, base_dir))


def scan_roster_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement events of the delivered roster files."""
    return RO.scan_roster_files(read_raw(spark, base_dir, "roster_files"))


def store_roster_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movement events written by season."""
    return write_and_read(scan_roster_files(spark, base_dir), out_dir or scratch_dir(spark, "roster-events"))


def movement_summary(events: DataFrame, top: int = 10) -> DataFrame:
    """Most frequent event types, total, signing and trade count and latest date per league-season."""
    ev = events.withColumn("event_type", F.coalesce(F.col("event_type"), F.lit("-")))
    totals = ev.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("event_type").isin(POWER_EVENT_TYPES)).alias("power_events"),
        F.max("event_date").alias("latest_date"))
    counts = ev.groupBy("league", "season", "event_type").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("league", "season").orderBy(F.col("events").desc(), F.col("event_type"))
    counts = counts.withColumn("type_rank", F.row_number().over(w).cast("int"))
    modal = counts.where("type_rank = 1").select("league", "season", F.col("event_type").alias("modal_type"))
    out = counts.where(F.col("type_rank") <= top).join(modal, ["league", "season"]).join(
        totals, ["league", "season"])
    return out.select("league", "season", "event_type", "events", "type_rank", "modal_type", "total",
                      "power_events", "latest_date")


def movement_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster movement summary per league-season from the delivered files."""
    return movement_summary(scan_roster_files(spark, base_dir))


def movement_timeline(events: DataFrame) -> DataFrame:
    """Roster movements per month, team and event type; month is NULL where the date cannot be read."""
    return events.groupBy("league", "season", F.coalesce("team", F.lit("-")).alias("team"),
                          F.coalesce("event_type", F.lit("-")).alias("event_type"),
                          F.month("event_date").alias("month")).agg(F.count(F.lit(1)).alias("events"))


def movement_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table behind the movement chart, from the delivered files."""
    return movement_timeline(scan_roster_files(spark, base_dir))


MERGE_LEFT = ["league", "season", "list_pos", "player_id", "player_name", "team", "avg", "pa", "hr", "ops"]


def merge_extra_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basic batting page with the detail page's extra columns."""
    left = read_raw(spark, base_dir, "player_batting").select(*MERGE_LEFT)
    right = read_raw(spark, base_dir, "player_batting_detail")
    return SETS.merge_extra_columns(left, right, "xbh")


ALIGN_COLUMNS = ["league", "season", "player_id", "player_name", "team", "list_pos"]


def align_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basic and detail batting pages cut to their shared keys per season."""
    b, d = SETS.align_pair(read_raw(spark, base_dir, "player_batting"),
                           read_raw(spark, base_dir, "player_batting_detail"))
    return (b.select(F.lit("basic").alias("side"), *ALIGN_COLUMNS)
            .unionByName(d.select(F.lit("detail").alias("side"), *ALIGN_COLUMNS)))


def append_unseen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basic batting rows plus detail rows of keys the basic page lacks."""
    out = SETS.append_unseen(read_raw(spark, base_dir, "player_batting"),
                             read_raw(spark, base_dir, "player_batting_detail"))
    return out.select("source", "league", "season", "list_pos", "player_id", "player_name", "team", "avg")


def canonical_text(df: DataFrame) -> F.Column:
    """A row as text: columns in schema order, NULL as \\N, joined by U+0001.

    Binary is lowercase hex and timestamps are written in UTC with
    microseconds, so the text does not depend on the session.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType.typeName()
        if t == "binary":
            s = F.lower(F.hex(c))
        elif t in ("timestamp", "timestamp_ntz"):
            utc = F.to_utc_timestamp(c, F.current_timezone()) if t == "timestamp" else c
            s = F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            s = c.cast("string")
        parts.append(F.coalesce(s, F.lit("\\N")))
    return F.concat_ws("\u0001", *parts)


def table_digest(df: DataFrame, name: str) -> DataFrame:
    """Row count and order-independent digest of one table."""
    h = F.conv(F.substring(F.sha2(canonical_text(df), 256), 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest"))


def dataset_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and digest of every raw table."""
    parts = [table_digest(read_raw(spark, base_dir, n), n) for n in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

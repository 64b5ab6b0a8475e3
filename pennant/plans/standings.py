"""Standings jobs: from the raw standings tables to features, scores and the outlook.

Every job takes a SparkSession and the folder holding the raw tables and
returns a DataFrame; writing is left to :mod:`pennant.sources.sinks` so the
same plan can feed a report, a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.config import LEAGUE_DAY, QUALIFYING_SLOTS, TEAM_SEASON
from pennant.operators import daily as D
from pennant.operators import scores as S
from pennant.operators import standings as ST
from pennant.session import scratch_dir, tasks_for
from pennant.sources.sinks import write_and_read
from pennant.sources.tables import read_raw

SCORE_COLUMNS = ["league", "season", "date", "team", "games", "games_played_ratio", "rank",
                 "win_rate", "standing_score"]

OUTLOOK_COLUMNS = ["league", "season", "team", "date", "rank", "win_rate", "recent20_win_rate",
                   "games_behind_5th", "wins_to_5th", "standing_score", "prob_norm", "pred_rank",
                   "prob_pct", "pick"]


def clean_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned daily standings (newest delivery per team-day, every cell decoded)."""
    raw = read_raw(spark, base_dir, "standings_daily")
    return ST.clean_daily_standings(raw, tasks=tasks_for(raw))


def with_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned daily standings with their daily features."""
    raw = read_raw(spark, base_dir, "standings_daily")
    tasks = tasks_for(raw)
    return D.daily_panel(ST.clean_daily_standings(raw, tasks=tasks), tasks=tasks)


def labels(spark: SparkSession, base_dir: str, slots: int = QUALIFYING_SLOTS) -> DataFrame:
    """Qualification labels of closed seasons."""
    return ST.clean_final_standings(read_raw(spark, base_dir, "standings_final"), slots)


def daily_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw daily rows whose posted date cannot be read."""
    return ST.quarantine_daily(read_raw(spark, base_dir, "standings_daily"))


def daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned standings with their daily features and standing score."""
    return S.with_standing_score(with_daily_features(spark, base_dir))


def ingest_daily_standings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned daily standings, one row per (league, season, date, team), written by season.

    Rows with an unreadable posted date are written to ``quarantine`` beside
    the cleaned table.  Returns the stored cleaned table.
    """
    out_dir = out_dir or scratch_dir(spark, "daily-standings")
    daily_quarantine(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return write_and_read(clean_daily(spark, base_dir).select(*ST.DAILY_COLUMNS), f"{out_dir}/clean")


def ingest_final_standings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Qualification labels, one row per (league, season, team), written by season."""
    out_dir = out_dir or scratch_dir(spark, "labels")
    return write_and_read(labels(spark, base_dir), out_dir)


def build_daily_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Point-in-time lookback and cutline features of every cleaned standings row, written by season."""
    out_dir = out_dir or scratch_dir(spark, "daily-features")
    return write_and_read(with_daily_features(spark, base_dir).select(*LEAGUE_DAY, "team", *D.DAILY_FEATURE_COLUMNS), out_dir)


def standing_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 0-1 standing score of every team-day."""
    return S.with_standing_score(clean_daily(spark, base_dir)).select(*SCORE_COLUMNS)


def standings_logit_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed logistic standings probability of every team-day."""
    return S.with_standings_logit(clean_daily(spark, base_dir)).select(
        "league", "season", "date", "team", "standings_prob")


def scored_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standing scores of closed seasons with their labels.

    Columns: the score columns plus ``label`` (postseason) and ``score``
    (the standing score).  Evaluation jobs take any panel of this shape.
    """
    all_labels = labels(spark, base_dir)
    # Only labelled league-seasons can join a label, so the rest is dropped before any cleaning work.
    raw = read_raw(spark, base_dir, "standings_daily")
    # One row per league-season: a small table.
    closed = raw.join(F.broadcast(all_labels.select("league", "season").distinct()), ["league", "season"], "left_semi")
    scores = S.with_standing_score(ST.clean_daily_standings(closed, tasks=tasks_for(raw))).select(*SCORE_COLUMNS)
    lab = all_labels.select(*TEAM_SEASON, F.col("postseason").alias("label"))
    return scores.join(lab, TEAM_SEASON, "inner").withColumn("score", F.col("standing_score"))


def running_daily_outlook(spark: SparkSession, base_dir: str, slots: int = QUALIFYING_SLOTS) -> DataFrame:
    """Daily slot-normalised standing scores of the running seasons.

    One row per team-day of each running league-season with its features,
    ``prob_norm`` and ``pred_rank``.
    """
    raw = read_raw(spark, base_dir, "standings_daily")
    running = ST.running_seasons(raw, labels(spark, base_dir))
    # Keep only running league-seasons before any cleaning work; features never cross seasons.
    rows = ST.clean_daily_standings(raw.join(running, ["league", "season"], "left_semi"))
    panel = S.with_standing_score(D.daily_panel(rows, slots))
    return S.forecast_rank(S.normalize_slots(panel, "standing_score", slots))


def standings_outlook(spark: SparkSession, base_dir: str, slots: int = QUALIFYING_SLOTS) -> DataFrame:
    """Who is on course to qualify in each running season, on its latest day.

    Per team: the latest non-null value of each column, the cutline gap, the
    normalised probability, its percentage and the five picks.
    """
    daily = running_daily_outlook(spark, base_dir, slots)
    value_cols = ["rank", "win_rate", "recent20_win_rate", "games_behind_5th", "wins_to_5th",
                  "standing_score", "prob_norm", "pred_rank"]
    latest = S.latest_values(daily, TEAM_SEASON, value_cols)
    picked = S.pick_top(latest, "prob_norm", slots)
    return picked.withColumn("prob_pct", S.percent(F.col("prob_norm"))).select(*OUTLOOK_COLUMNS)

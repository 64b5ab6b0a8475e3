"""Cleaning of daily and final standings.

Daily standings arrive as text, sometimes twice, sometimes corrected days
later, sometimes late.  Cleaning keeps the newest delivery of each team-day,
decodes every cell and sets rows with an unreadable date aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.config import QUALIFYING_SLOTS, SEASON_GAMES, TEAM_SEASON
from pennant.functions import cleaning as C
from pennant.session import spread

DAILY_COLUMNS = [
    "league", "season", "date", "team", "rank", "games", "wins", "losses", "draws",
    "win_rate", "games_behind", "recent10_wins", "recent10_draws", "recent10_losses",
    "recent10_win_rate", "streak_type", "streak_count", "home_wins", "home_draws",
    "home_losses", "home_win_rate", "away_wins", "away_draws", "away_losses",
    "away_win_rate", "home_away_win_diff", "month", "games_played_ratio", "remaining_games",
]


def with_posted_date(raw: DataFrame) -> DataFrame:
    """Add ``date`` parsed from the posted text and the trimmed ``team``."""
    return raw.withColumns({"date": C.to_date_lenient("posted"), "team": C.trim_name("team")})


def quarantine_daily(raw: DataFrame) -> DataFrame:
    """Raw standings rows whose posted date does not parse, kept as delivered."""
    return raw.where(C.to_date_lenient("posted").isNull())


def newest_delivery(dated: DataFrame, group: list[str], day: str = "date",
                    order_col: str = "fetched_at") -> DataFrame:
    """Keep the row with the latest ``order_col`` per (``group``, ``day``).

    The window is partitioned by ``group`` alone (the team-season) and keeps
    the last delivery of each day, so this step shares its shuffle with the
    team-season lookback windows that follow: the raw table is shuffled once
    by team.  Exact repeats share their timestamp and collapse to one row.
    """
    w = Window.partitionBy(*group).orderBy(F.col(day), F.col(order_col))
    nxt = F.lead(F.col(day)).over(w)
    return dated.withColumn("_next", nxt).where(
        F.col("_next").isNull() | (F.col("_next") != F.col(day))).drop("_next")


def decode_daily(dated: DataFrame, season_games: int = SEASON_GAMES) -> DataFrame:
    """Decode every published cell of deduplicated, dated standings rows."""
    recent = C.record_counts("recent_10", "recent")
    home = C.record_counts("home_record", "split")
    away = C.record_counts("away_record", "split")
    streak_type, streak_count = C.streak_parts("streak")
    games = C.to_int("games")
    return dated.select(
        "league",
        "season",
        "date",
        "team",
        C.to_int("rank").alias("rank"),
        games.alias("games"),
        C.to_int("wins").alias("wins"),
        C.to_int("losses").alias("losses"),
        C.to_int("draws").alias("draws"),
        C.to_double("win_rate").alias("win_rate"),
        C.to_double("games_behind").alias("games_behind"),
        recent["wins"].alias("recent10_wins"),
        recent["draws"].alias("recent10_draws"),
        recent["losses"].alias("recent10_losses"),
        recent["win_rate"].alias("recent10_win_rate"),
        streak_type.alias("streak_type"),
        streak_count.alias("streak_count"),
        home["wins"].alias("home_wins"),
        home["draws"].alias("home_draws"),
        home["losses"].alias("home_losses"),
        home["win_rate"].alias("home_win_rate"),
        away["wins"].alias("away_wins"),
        away["draws"].alias("away_draws"),
        away["losses"].alias("away_losses"),
        away["win_rate"].alias("away_win_rate"),
        (home["win_rate"] - away["win_rate"]).alias("home_away_win_diff"),
        F.month("date").alias("month"),
        (games / F.lit(float(season_games))).alias("games_played_ratio"),
        (F.lit(season_games) - games).alias("remaining_games"),
    )


def clean_daily_standings(raw: DataFrame, season_games: int = SEASON_GAMES, tasks: int | None = None) -> DataFrame:
    """Cleaned daily standings: one row per (league, season, date, team).

    The newest delivery of each team-day wins; rows with an unreadable posted
    date are left out (see :func:`quarantine_daily`).  Teams are dealt over
    ``tasks`` tasks (see :func:`pennant.session.tasks_for`).
    """
    dated = with_posted_date(raw).where(F.col("date").isNotNull())
    newest = newest_delivery(spread(dated, TEAM_SEASON, tasks), TEAM_SEASON)
    return decode_daily(newest, season_games)


def clean_final_standings(raw_final: DataFrame, slots: int = QUALIFYING_SLOTS) -> DataFrame:
    """Qualification labels of closed seasons.

    ``final_rank`` is the published rank read as an integer (NULL when blank
    or not a number); ``postseason`` is 1 when the rank is within ``slots``,
    shared ranks included, and 0 otherwise or without a rank.
    """
    rank = F.trim(F.col("rank")).try_cast("int")
    return raw_final.select(
        "league",
        "season",
        C.trim_name("team").alias("team"),
        rank.alias("final_rank"),
        F.when(rank <= slots, 1).otherwise(0).alias("postseason"),
    )


def running_seasons(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """(league, season) pairs of ``daily`` after each league's last labelled season.

    ``daily`` may be raw or cleaned standings; only its key columns are read.
    Leagues with no label at all count every season as running.
    """
    last = labels.groupBy("league").agg(F.max("season").alias("_last"))
    pairs = daily.select("league", "season").distinct()
    return (
        pairs.join(last, "league", "left")
        .where(F.col("_last").isNull() | (F.col("season") > F.col("_last")))
        .select("league", "season")
    )

"""Season statistics jobs: team and player tables, season and history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.config import TEAM_SEASON
from pennant.functions import cleaning as C
from pennant.operators import identity as ID
from pennant.operators import season as SE
from pennant.operators import stats as STT
from pennant.plans import standings as PS
from pennant.session import scratch_dir
from pennant.sources.sinks import write_and_read
from pennant.sources.tables import read_raw


def ingest_player_batting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned batting lines with the detail page's columns."""
    return STT.clean_player_batting(read_raw(spark, base_dir, "player_batting"),
                                    read_raw(spark, base_dir, "player_batting_detail"))


def ingest_player_pitching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned pitching lines."""
    return STT.clean_player_pitching(read_raw(spark, base_dir, "player_pitching"))


def ingest_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team statistics: batting (or batting rebuilt from players) joined to the other tables."""
    return STT.team_statistics(
        read_raw(spark, base_dir, "team_batting"),
        read_raw(spark, base_dir, "team_pitching"),
        read_raw(spark, base_dir, "team_fielding"),
        read_raw(spark, base_dir, "team_running"),
        ingest_player_batting(spark, base_dir),
    )


def build_season_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide feature row per team-season."""
    return SE.season_features(ingest_team_stats(spark, base_dir),
                              ingest_player_batting(spark, base_dir),
                              ingest_player_pitching(spark, base_dir))


def build_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """prev_, avg3yr_ and trend_ features under the season they feed."""
    return SE.history_features(build_season_features(spark, base_dir))


def deviation_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """dev_ = prev_ - avg3yr_ for each history metric."""
    return SE.deviation_features(build_history_features(spark, base_dir))


def team_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games played per team-season, from the team pitching table."""
    p = read_raw(spark, base_dir, "team_pitching").withColumn("team", C.trim_name("team"))
    p = STT.one_per_key(p, TEAM_SEASON, [C.to_int("list_pos").asc_nulls_last(), F.col("list_pos")])
    return p.select(*TEAM_SEASON, C.to_int("g").alias("g"))


def exposure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team totals per game and per nine innings."""
    return SE.exposure_rates(ingest_team_stats(spark, base_dir), team_games(spark, base_dir))


def top_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading hitters by PA and XR and leading pitchers by IP, summarised per team-season."""
    return SE.top_contributors(ingest_player_batting(spark, base_dir),
                               ingest_player_pitching(spark, base_dir))


def team_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stable id for every team-season, which follows a team through a change of display name."""
    players = [read_raw(spark, base_dir, t).select("league", "season", C.trim_name("team").alias("team"), "player_id")
               for t in ("player_batting", "player_pitching")]
    return ID.team_identity(PS.ingest_daily_standings(spark, base_dir), players[0].union(players[1]))


PRIOR_PROFILE_COLUMNS = (
    ["prev_final_rank", "prev_postseason"]
    + ["prev_" + c for c in ("runs_per_game", "hr_per_game", "rbi_per_game", "runs_allowed_per_game",
                             "errors_per_game", "sb_per_game", "so_per9", "bb_per9")]
    + ["prev_" + c for c in SE.TOP_CONTRIBUTOR_COLUMNS]
)


def prior_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's previous season from every source it appears in.

    The spine is every trimmed team present in season t-1 in any team table
    or the final standings, for each season t after the league's first.
    """
    teams = None
    for name in ("team_batting", "team_pitching", "team_fielding", "team_running", "standings_final"):
        t = read_raw(spark, base_dir, name).select("league", "season", C.trim_name("team").alias("team"))
        teams = t if teams is None else teams.unionByName(t)
    teams = teams.distinct()
    # Seasons t of each league: all seasons after its first one, across sources.
    seasons = None
    for name in ("standings_daily", "standings_final", "team_batting", "team_pitching",
                 "team_fielding", "team_running"):
        s = read_raw(spark, base_dir, name).select("league", "season")
        seasons = s if seasons is None else seasons.unionByName(s)
    seasons = seasons.distinct()
    spine = (
        teams.withColumn("season", F.col("season") + 1)
        .join(seasons, ["league", "season"], "left_semi")
    )
    lab = PS.labels(spark, base_dir).select(
        "league", (F.col("season") + 1).alias("season"), "team",
        F.col("final_rank").alias("prev_final_rank"), F.col("postseason").alias("prev_postseason"))
    exp = exposure_rates(spark, base_dir)
    exp = exp.select("league", (F.col("season") + 1).alias("season"), "team",
                     *[F.col(c).alias("prev_" + c) for c in exp.columns if c not in TEAM_SEASON])
    top = top_contributors(spark, base_dir)
    top = top.select("league", (F.col("season") + 1).alias("season"), "team",
                     *[F.col(c).alias("prev_" + c) for c in SE.TOP_CONTRIBUTOR_COLUMNS])
    out = spine.join(lab, TEAM_SEASON, "left").join(exp, TEAM_SEASON, "left").join(top, TEAM_SEASON, "left")
    return out.select(*TEAM_SEASON, *PRIOR_PROFILE_COLUMNS)


# Jobs that store their table by season and return the stored table.

def store_player_batting(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned batting lines written by season."""
    return write_and_read(ingest_player_batting(spark, base_dir), out_dir or scratch_dir(spark, "player-batting"))


def store_player_pitching(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned pitching lines written by season."""
    return write_and_read(ingest_player_pitching(spark, base_dir), out_dir or scratch_dir(spark, "player-pitching"))


def store_team_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team statistics written by season."""
    return write_and_read(ingest_team_stats(spark, base_dir), out_dir or scratch_dir(spark, "team-stats"))


def store_season_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Season features written by season."""
    return write_and_read(build_season_features(spark, base_dir), out_dir or scratch_dir(spark, "season-features"))


def store_history_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """History features written under the season they feed."""
    return write_and_read(build_history_features(spark, base_dir),
                          out_dir or scratch_dir(spark, "history-features"))

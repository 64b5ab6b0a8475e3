"""Stable team identities across changes of display name.

A team is known by its display name within a league-season.  A name that was there in the league's
season before goes on; a name that is new may be an old team renamed, which its players give away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.config import TEAM_SEASON
from pennant.operators.chains import last_of_chain
from pennant.session import materialize


def _sole_best(pairs: DataFrame, side: str) -> DataFrame:
    """Per league, season and name of one side, the partner with the most shared players unless several have as many."""
    by = ["league", "season", side]
    most = F.max("shared").over(Window.partitionBy(*by))
    return (pairs.withColumn("most", most).where(F.col("shared") == F.col("most"))
            .groupBy(*by).agg(F.count("*").alias("partners"), F.first("prev_team" if side == "team" else "team").alias("partner"))
            .where("partners = 1").drop("partners"))


def renamed_teams(teams: DataFrame, before: DataFrame, players: DataFrame) -> DataFrame:
    """``league``, ``season``, ``team`` and ``prev_team`` of teams that go on under a new name.

    ``teams`` has the names per league-season and ``before`` the names of the season before, filed under the season they
    precede (with that season's number as ``prev_season``).  Of the names without a namesake on the other side, two are one
    team if each shares more players with the other than with any other; ties and teams without shared players are not.
    """
    new = teams.join(before, TEAM_SEASON, "left_anti")
    old = before.join(teams, TEAM_SEASON, "left_anti")
    new_players = new.join(players, TEAM_SEASON).select("league", "season", "player_id", "team")
    old_players = old.join(players.withColumnRenamed("season", "prev_season"), ["league", "prev_season", "team"]).select(
        "league", "season", "player_id", F.col("team").alias("prev_team"))
    shared = materialize(new_players.join(old_players, ["league", "season", "player_id"])
                         .groupBy("league", "season", "team", "prev_team").agg(F.count("*").alias("shared")))
    of_new = _sole_best(shared, "team").withColumnRenamed("partner", "prev_team")
    of_old = _sole_best(shared, "prev_team").withColumnRenamed("partner", "team")
    return of_new.join(of_old, ["league", "season", "team", "prev_team"])


def team_identity(teams: DataFrame, players: DataFrame) -> DataFrame:
    """``team_id`` (league|first season|first name), ``prev_team`` and ``renamed`` for every team-season.

    ``teams`` has league, season and team, ``players`` the player_id of each team-season as well; repeated rows count once.
    Each season is compared with the league's nearest earlier one, so later seasons never change earlier ids.
    """
    teams = materialize(teams.select(*TEAM_SEASON).distinct())
    players = players.select(*TEAM_SEASON, "player_id").where(F.col("player_id").isNotNull()).distinct()
    seasons = teams.select("league", "season").distinct().withColumn(
        "next_season", F.lead("season").over(Window.partitionBy("league").orderBy("season")))
    before = (teams.join(seasons, ["league", "season"]).where(F.col("next_season").isNotNull())
              .select("league", F.col("next_season").alias("season"), "team", F.col("season").alias("prev_season")))
    same = before.select(*TEAM_SEASON, F.col("team").alias("namesake"))
    previous = before.select("league", "season", "prev_season").distinct()
    linked = materialize(
        teams.join(same, TEAM_SEASON, "left").join(renamed_teams(teams, before, players), TEAM_SEASON, "left")
        .join(previous, ["league", "season"], "left")
        .select(*TEAM_SEASON, "prev_season", F.coalesce("namesake", "prev_team").alias("prev_team")))

    def node(season: str, team: str) -> F.Column:
        return F.struct("league", F.col(season).alias("season"), F.col(team).alias("team"))

    first = last_of_chain(linked.where(F.col("prev_team").isNotNull()).select(
        node("season", "team").alias("node"), node("prev_season", "prev_team").alias("next")))
    start = F.coalesce(F.col("last"), F.col("node"))
    return linked.withColumn("node", node("season", "team")).join(first, "node", "left").select(
        *TEAM_SEASON, F.concat_ws("|", start["league"], start["season"], start["team"]).alias("team_id"), "prev_team",
        F.coalesce(F.col("prev_team") != F.col("team"), F.lit(False)).alias("renamed"))

"""Season-level features: strength metrics, top-player summaries and history.

Everything here is keyed by team-season (or league-season) and built from
aggregations, top-n windows and season-shifted windows; no step looks at a
later season than the one it feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.config import (
    ACE_MIN_INNINGS,
    MIN_PLATE_APPEARANCES,
    MULTI_YEAR_KEYS,
    TEAM_SEASON,
)
from pennant.operators.stats import TEAM_STATS_COLUMNS


def strength_metrics(team_stats: DataFrame) -> DataFrame:
    """Add run differential, Pythagorean rate, K/BB, ISO and walk rate (zero divisors: NULL)."""
    r = F.col("team_runs")
    ra = F.col("team_runs_allowed")
    r2 = r.cast("double") * r
    ra2 = ra.cast("double") * ra
    return team_stats.withColumns({
        "run_differential": r - ra,
        "pythagorean_win_rate": F.try_divide(r2, r2 + ra2),
        "k_bb_ratio": F.try_divide(F.col("team_so_pitcher").cast("double"), F.col("team_bb_allowed")),
        "iso": F.col("team_slg") - F.col("team_avg"),
        "bb_rate": F.try_divide(F.col("team_bb").cast("double"), F.col("team_pa")),
    })


def top_n(df: DataFrame, order: list[Column], n: int, key: list[str] = TEAM_SEASON,
          rank_col: str = "_rn") -> DataFrame:
    """Rows ranked 1..n per key by ``order`` (planned as a per-group limit)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def _sum0(c: str) -> Column:
    """A sum where only NULLs (or no rows) give 0."""
    return F.coalesce(F.sum(c), F.lit(0))


def hitter_summary(batting: DataFrame, min_pa: int = MIN_PLATE_APPEARANCES) -> DataFrame:
    """Top-5 hitters by plate appearances (PA >= ``min_pa``) per team-season."""
    top = top_n(batting.where(F.col("pa") >= min_pa),
                [F.col("pa").desc_nulls_last(), F.col("player_id")], 5)
    top3_ops = F.avg(F.when(F.col("_rn") <= 3, F.col("ops")))
    top5_ops = F.avg("ops")
    return top.groupBy(*TEAM_SEASON).agg(
        F.avg("avg").alias("top5_hitter_avg"),
        _sum0("hr").cast("bigint").alias("top5_hitter_hr_sum"),
        _sum0("rbi").cast("bigint").alias("top5_hitter_rbi_sum"),
        top5_ops.alias("top5_hitter_ops_avg"),
        F.avg("obp").alias("top5_hitter_obp_avg"),
        F.avg("slg").alias("top5_hitter_slg_avg"),
        top3_ops.alias("top3_hitter_ops_avg"),
        F.when(top5_ops > 0, top3_ops / top5_ops).alias("ops_concentration"),
    )


def pitcher_summary(pitching: DataFrame, ace_min_ip: float = ACE_MIN_INNINGS) -> DataFrame:
    """Top-5 pitchers by innings per team-season, with the ace ERA.

    ``ace_era`` is the lowest ERA among all the team's pitchers with at least
    ``ace_min_ip`` innings, else the innings leader's ERA.
    """
    w = Window.partitionBy(*TEAM_SEASON).orderBy(F.col("ip").desc_nulls_last(), F.col("player_id"))
    ranked = pitching.withColumn("_rn", F.row_number().over(w))
    in5 = F.col("_rn") <= 5
    top5_era = F.avg(F.when(in5, F.col("era")))
    ace = F.coalesce(
        F.min(F.when(F.col("ip") >= ace_min_ip, F.col("era"))),
        F.max(F.when(F.col("_rn") == 1, F.col("era"))),
    )
    return ranked.groupBy(*TEAM_SEASON).agg(
        top5_era.alias("top5_pitcher_era_avg"),
        F.avg(F.when(in5, F.col("whip"))).alias("top5_pitcher_whip_avg"),
        F.coalesce(F.sum(F.when(in5, F.col("ip"))), F.lit(0.0)).alias("top5_pitcher_ip_sum"),
        F.coalesce(F.sum(F.when(in5, F.col("so"))), F.lit(0)).cast("bigint").alias("top5_pitcher_so_sum"),
        ace.alias("ace_era"),
        (top5_era - ace).alias("ace_era_gap"),
    )


SEASON_FEATURE_COLUMNS = TEAM_STATS_COLUMNS + [
    "run_differential", "pythagorean_win_rate", "k_bb_ratio", "iso", "bb_rate",
    "top5_hitter_avg", "top5_hitter_hr_sum", "top5_hitter_rbi_sum", "top5_hitter_ops_avg",
    "top5_hitter_obp_avg", "top5_hitter_slg_avg", "top3_hitter_ops_avg", "ops_concentration",
    "top5_pitcher_era_avg", "top5_pitcher_whip_avg", "top5_pitcher_ip_sum", "top5_pitcher_so_sum",
    "ace_era", "ace_era_gap",
]


def season_features(team_stats: DataFrame, batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """One wide row per team statistics row: strength metrics and player summaries."""
    out = (
        strength_metrics(team_stats)
        .join(hitter_summary(batting), TEAM_SEASON, "left")
        .join(pitcher_summary(pitching), TEAM_SEASON, "left")
    )
    return out.select(*SEASON_FEATURE_COLUMNS)


def history_features(features: DataFrame, keys: list[str] = MULTI_YEAR_KEYS) -> DataFrame:
    """Prior-season values, three-year averages and one-year trends, by the season they feed.

    A row of season t exists when the team (by exact display name) has a row
    in t-1.  ``avg3yr_x`` needs non-null x in each of t-1, t-2 and t-3;
    ``trend_x`` = x(t-1) - x(t-2).  Seasons are never bridged: the windows
    range over season numbers, so a gap year is simply missing.
    """
    by_team = Window.partitionBy("league", "team").orderBy("season")
    last3 = by_team.rangeBetween(-2, 0)
    before = by_team.rangeBetween(-1, -1)
    cols = {}
    for k in keys:
        x = F.col(k).cast("double")
        cols["prev_" + k] = x
        cols["avg3yr_" + k] = F.when(F.count(x).over(last3) == 3, F.avg(x).over(last3))
        cols["trend_" + k] = x - F.max(x).over(before)
    out = features.select("league", "season", "team", *[F.col(k) for k in keys]).withColumns(cols)
    names = ["prev_" + k for k in keys] + ["avg3yr_" + k for k in keys] + ["trend_" + k for k in keys]
    return out.select("league", (F.col("season") + 1).alias("season"), "team", *names)


def deviation_features(history: DataFrame, keys: list[str] = MULTI_YEAR_KEYS) -> DataFrame:
    """dev_x = prev_x - avg3yr_x per history metric."""
    return history.select(
        *TEAM_SEASON, *[(F.col("prev_" + k) - F.col("avg3yr_" + k)).alias("dev_" + k) for k in keys])


def exposure_rates(team_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Team totals per game (``games.g``) and per nine innings.

    ``games`` holds (league, season, team, g).  A NULL or zero divisor, or a
    NULL numerator, gives NULL.
    """
    t = team_stats.join(games, TEAM_SEASON, "left")
    g = F.col("g").cast("double")
    ip = F.col("team_ip")

    def per_game(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), g)

    def per9(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double") * 9, ip)

    return t.select(
        *TEAM_SEASON,
        per_game("team_runs").alias("runs_per_game"),
        per_game("team_hr").alias("hr_per_game"),
        per_game("team_rbi").alias("rbi_per_game"),
        per_game("team_runs_allowed").alias("runs_allowed_per_game"),
        per_game("team_errors").alias("errors_per_game"),
        per_game("team_sb").alias("sb_per_game"),
        per9("team_so_pitcher").alias("so_per9"),
        per9("team_bb_allowed").alias("bb_per9"),
    )


TOP_CONTRIBUTOR_COLUMNS = [
    "pa_top5_hr_sum", "pa_top5_rbi_sum", "pa_top5_h_sum", "pa_top5_tb_sum", "pa_top5_pa_sum",
    "xr_top5_xr_sum", "xr_top5_gpa_avg", "xr_top5_isop_avg", "ip_top5_ip_sum", "ip_top5_so_sum",
    "ip_top5_bb_sum", "ip_top5_hr_sum", "ip_top5_era_avg", "ip_top5_whip_avg",
]


def top_contributors(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Five leading hitters by PA and by XR, and five leading pitchers by IP, per team-season."""
    by_pa = top_n(batting, [F.col("pa").desc_nulls_last(), F.col("player_id")], 5).groupBy(*TEAM_SEASON).agg(
        *[_sum0(c).cast("bigint").alias(f"pa_top5_{c}_sum") for c in ("hr", "rbi", "h", "tb", "pa")])
    by_xr = top_n(batting, [F.col("xr").desc_nulls_last(), F.col("player_id")], 5).groupBy(*TEAM_SEASON).agg(
        F.coalesce(F.sum("xr"), F.lit(0.0)).alias("xr_top5_xr_sum"),
        F.avg("gpa").alias("xr_top5_gpa_avg"),
        F.avg("isop").alias("xr_top5_isop_avg"))
    by_ip = top_n(pitching, [F.col("ip").desc_nulls_last(), F.col("player_id")], 5).groupBy(*TEAM_SEASON).agg(
        F.coalesce(F.sum("ip"), F.lit(0.0)).alias("ip_top5_ip_sum"),
        *[_sum0(c).cast("bigint").alias(f"ip_top5_{c}_sum") for c in ("so", "bb", "hr")],
        F.avg("era").alias("ip_top5_era_avg"),
        F.avg("whip").alias("ip_top5_whip_avg"))
    hitters = by_pa.join(by_xr, TEAM_SEASON, "full")
    return hitters.join(by_ip, TEAM_SEASON, "full").select(*TEAM_SEASON, *TOP_CONTRIBUTOR_COLUMNS)

"""Point-in-time daily features: lookbacks and the qualification cutline.

Lookbacks are as-of lookups written as growing range frames over one team's
season, so each team-season is sorted once and scanned once.  The cutline
compares every team with the day's rank-``k`` team through a window over the
league day, in place of a self-join.  The panel is shuffled twice: once by
team-season and once by league day; both keys spread a huge league over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.config import LEAGUE_DAY, QUALIFYING_SLOTS, TEAM_SEASON
from pennant.session import spread

DAILY_FEATURE_COLUMNS = [
    "win_rate_delta_30d", "rank_delta_30d", "recent20_win_rate", "recent30_win_rate",
    "games_behind_5th", "wins_to_5th",
]


def add_lookbacks(clean: DataFrame, days: int = 30, form_windows: tuple[int, ...] = (20, 30)) -> DataFrame:
    """Add the 30-day deltas and the recent-n win rates to cleaned standings.

    ``win_rate_delta_<days>d`` compares with the latest row dated at least
    ``days`` earlier (no maximum age); ``rank_delta_<days>d`` is then-rank minus
    now-rank.  ``recent<n>_win_rate`` takes the latest row whose games count is
    at most ``games - n`` and returns the decided-game win rate since then.
    """
    day = F.unix_date("date")
    by_day = (
        Window.partitionBy(*TEAM_SEASON).orderBy(day)
        .rangeBetween(Window.unboundedPreceding, -days)
    )
    then = F.max(F.struct(F.col("date").alias("d"), F.col("win_rate").alias("wr"),
                          F.col("rank").alias("rk"))).over(by_day)
    cols = {
        f"win_rate_delta_{days}d": F.col("win_rate") - then["wr"],
        f"rank_delta_{days}d": then["rk"] - F.col("rank"),
    }
    by_games = Window.partitionBy(*TEAM_SEASON).orderBy("games")
    for n in form_windows:
        w = by_games.rangeBetween(Window.unboundedPreceding, -n)
        prior = F.max(
            F.when(F.col("games").isNotNull(),
                   F.struct(F.col("date").alias("d"), F.col("wins").alias("w"),
                            F.col("losses").alias("l")))
        ).over(w)
        dw = F.col("wins") - prior["w"]
        dl = F.col("losses") - prior["l"]
        decided = dw + dl
        cols[f"recent{n}_win_rate"] = F.when(
            F.col("games").isNotNull() & (decided != 0), dw / decided
        )
    return clean.withColumns(cols)


def add_cutline(df: DataFrame, slots: int = QUALIFYING_SLOTS) -> DataFrame:
    """Add games behind and wins needed to reach the day's rank-``slots`` team.

    With several teams sharing that rank the smallest team name (binary
    order) is the cutline; with none both columns are NULL.
    """
    day = Window.partitionBy(*LEAGUE_DAY)
    cut = F.min(
        F.when(F.col("rank") == slots,
               F.struct(F.col("team").alias("t"), F.col("wins").alias("w"),
                        F.col("losses").alias("l")))
    ).over(day)
    gap_w = cut["w"] - F.col("wins")
    return df.withColumns({
        "games_behind_5th": (gap_w + (F.col("losses") - cut["l"])) / F.lit(2.0),
        "wins_to_5th": F.when(gap_w > 0, gap_w).when(gap_w.isNotNull(), F.lit(0)),
    })


def daily_panel(clean: DataFrame, slots: int = QUALIFYING_SLOTS, tasks: int | None = None) -> DataFrame:
    """Cleaned standings with all daily features, one row per team-day.

    Team-season windows run before the league-day window, so the panel is
    shuffled once per key; league days are dealt over ``tasks`` tasks.
    """
    return add_cutline(spread(add_lookbacks(clean), LEAGUE_DAY, tasks), slots)


def build_daily_features(clean: DataFrame, slots: int = QUALIFYING_SLOTS, tasks: int | None = None) -> DataFrame:
    """The daily feature table: key plus the six point-in-time features."""
    return daily_panel(clean, slots, tasks).select(*LEAGUE_DAY, "team", *DAILY_FEATURE_COLUMNS)

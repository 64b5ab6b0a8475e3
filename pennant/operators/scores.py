"""Fixed-formula standings scores and the slot normalisation of any score.

Both scores need one value per league day (the largest games behind, or the
mean win rate), computed with a window over the day.  Clips are written with
``when`` so that a NULL never turns into a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.config import LEAGUE_DAY, LEAGUE_SEASON, QUALIFYING_SLOTS, TEAM_SEASON


def clip01(c: Column) -> Column:
    """Clip to [0, 1], keeping NULL."""
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def with_standing_score(df: DataFrame, teams_minus_one: float = 9.0) -> DataFrame:
    """Add ``standing_score``: a 0-1 blend of rank, win rate, games behind and form.

    0.42 x rank term + 0.28 x win rate + 0.20 x games-behind term + 0.10 x
    last-ten decided-game rate (falling back to the win-rate term), each term
    and the total clipped to [0, 1].
    """
    max_gb = F.max("games_behind").over(Window.partitionBy(*LEAGUE_DAY))
    a = F.when(F.col("rank").isNull(), F.lit(0.0)).otherwise(
        clip01(1 - (F.col("rank") - 1) / F.lit(teams_minus_one)))
    b = clip01(F.coalesce(F.col("win_rate"), F.lit(0.0)))
    c = (
        F.when(max_gb.isNull() | (max_gb <= 0), F.lit(1.0))
        .when(F.col("games_behind").isNull(), F.lit(0.0))
        .otherwise(clip01(1 - F.col("games_behind") / max_gb))
    )
    decided = F.col("recent10_wins") + F.col("recent10_losses")
    d = clip01(F.when(decided != 0, F.col("recent10_wins") / decided).otherwise(b))
    total = 0.42 * a + 0.28 * b + 0.20 * c + 0.10 * d
    return df.withColumn("standing_score", clip01(total))


def with_standings_logit(df: DataFrame) -> DataFrame:
    """Add ``standings_prob``: a fixed logistic formula of the day's standing.

    Missing rank and games behind count as 10, a missing win rate as 0.5 and
    missing last-ten form as the day's mean win rate.
    """
    day_mean = F.avg("win_rate").over(Window.partitionBy(*LEAGUE_DAY))
    rank = F.coalesce(F.col("rank").cast("double"), F.lit(10.0))
    gb = F.coalesce(F.col("games_behind"), F.lit(10.0))
    wr = F.coalesce(F.col("win_rate"), F.lit(0.5))
    r10 = F.coalesce(F.col("recent10_win_rate"), day_mean)
    z = (5.5 - rank) + 4 * (wr - 0.5) + 1.6 * (r10 - 0.5) - 0.16 * gb
    z = F.when(z < -40, F.lit(-40.0)).when(z > 40, F.lit(40.0)).otherwise(z)
    return df.withColumn("standings_prob", 1 / (1 + F.exp(-z)))


def normalize_slots(df: DataFrame, score_col: str, slots: int = QUALIFYING_SLOTS,
                    out_col: str = "prob_norm") -> DataFrame:
    """prob_norm = min(1, slots x score / day's score sum); NULL when the sum is 0.

    Clipped mass is not handed to other teams, so a day may sum below ``slots``.
    """
    total = F.sum(score_col).over(Window.partitionBy(*LEAGUE_DAY))
    raw = F.when(total != 0, slots * F.col(score_col) / total)
    return df.withColumn(out_col, F.when(raw > 1, F.lit(1.0)).otherwise(raw))


def forecast_rank(df: DataFrame, prob_col: str = "prob_norm", out_col: str = "pred_rank") -> DataFrame:
    """Number each day's teams 1..n by ``prob_col`` descending, NULLs last, ties by team."""
    w = Window.partitionBy(*LEAGUE_DAY).orderBy(F.col(prob_col).desc_nulls_last(), F.col("team"))
    return df.withColumn(out_col, F.row_number().over(w))


def forecast_movers(series: DataFrame) -> DataFrame:
    """Change of each team's probability and forecast rank since its forecast day before."""
    w = Window.partitionBy(*TEAM_SEASON).orderBy("date")
    return series.select(
        *LEAGUE_SEASON, "date", "team", F.lag("date").over(w).alias("prev_date"), "prob_norm",
        (F.col("prob_norm") - F.lag("prob_norm").over(w)).alias("prob_change"), "pred_rank",
        (F.lag("pred_rank").over(w) - F.col("pred_rank")).cast("int").alias("rank_change"))


def latest_values(df: DataFrame, key: list[str], value_cols: list[str], date_col: str = "date") -> DataFrame:
    """Per key, each column's value on the latest date where it is non-null.

    One result row may mix dates; ``date_col`` itself becomes the key's latest
    date.  A plain aggregation, so it combines partially before the shuffle.
    """
    aggs = [F.max(date_col).alias(date_col)]
    aggs += [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(date_col))).alias(c)
        for c in value_cols
    ]
    return df.groupBy(*key).agg(*aggs)


def first_values(df: DataFrame, key: list[str], value_cols: list[str], date_col: str = "date",
                 first_col: str = "first_date") -> DataFrame:
    """Per key, each column's first non-null value by date, plus the earliest date."""
    aggs = [F.min(date_col).alias(first_col)]
    aggs += [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(date_col))).alias(c)
        for c in value_cols
    ]
    return df.groupBy(*key).agg(*aggs)


def pick_top(df: DataFrame, score_col: str, k: int = QUALIFYING_SLOTS, group: list[str] = LEAGUE_SEASON,
             out_col: str = "pick", rank_col: str | None = None) -> DataFrame:
    """Flag the ``k`` highest ``score_col`` rows per group (NULLs last, ties by team)."""
    w = Window.partitionBy(*group).orderBy(F.col(score_col).desc_nulls_last(), F.col("team"))
    rn = F.row_number().over(w)
    out = df.withColumn("_rn", rn)
    if rank_col:
        out = out.withColumn(rank_col, F.col("_rn"))
    return out.withColumn(out_col, F.when(F.col("_rn") <= k, 1).otherwise(0)).drop("_rn")


def percent(c: Column, digits: int = 1) -> Column:
    """A probability as a percentage, rounded half to even."""
    return F.bround(c * 100, digits)


def first_row_at_max_games(df: DataFrame, key: list[str], games_col: str = "games",
                           date_col: str = "date") -> DataFrame:
    """Per key, the earliest row among those with the key's largest games count."""
    w = Window.partitionBy(*key).orderBy(F.col(games_col).desc_nulls_last(), F.col(date_col))
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")

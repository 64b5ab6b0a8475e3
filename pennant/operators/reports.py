"""Report tables: league environments, cohorts, leaderboards, highlights and profiles.

These are small outputs computed from large inputs, so each is a plain
aggregation (partial aggregation before the shuffle) or a window over one
league-season's teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.config import LEAGUE_SEASON, QUALIFYING_SLOTS, TEAM_SEASON
from pennant.operators import metrics as M


def long_form(df: DataFrame, key: list[str | Column], columns: list[str], name: str = "feature",
              value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (key..., name, value) rows, NULL values kept."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns
    ])).alias("_kv")
    long = df.select(*key, pairs)
    return long.select(*long.columns[:-1], f"_kv.{name}", f"_kv.{value}")


def league_environment(features: DataFrame) -> DataFrame:
    """Per league-season: team count, unweighted team means and pooled strikeouts per nine."""
    both = F.col("team_so_pitcher").isNotNull() & F.col("team_ip").isNotNull()
    so = F.sum(F.when(both, F.col("team_so_pitcher")))
    ip = F.sum(F.when(both, F.col("team_ip")))
    return features.groupBy(*LEAGUE_SEASON).agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg("team_avg").alias("avg_avg"),
        F.avg("team_ops").alias("avg_ops"),
        F.avg("team_hr").alias("avg_hr"),
        F.avg("team_era").alias("avg_era"),
        F.avg("team_whip").alias("avg_whip"),
        F.when(ip != 0, 9 * so / ip).alias("k_per9"),
    )


def cohort_profile(features: DataFrame, labels: DataFrame,
                   metrics: tuple[str, ...] = ("team_era", "team_ops", "run_differential")) -> DataFrame:
    """Qualifiers against the other teams of closed seasons, per metric."""
    rows = features.join(labels.select(*TEAM_SEASON, "postseason"), TEAM_SEASON, "inner")
    long = long_form(rows, ["postseason"], list(metrics), "metric").where(F.col("value").isNotNull())
    agg = long.groupBy("metric").agg(
        F.avg(F.when(F.col("postseason") == 1, F.col("value"))).alias("qualifier_mean"),
        F.avg(F.when(F.col("postseason") == 0, F.col("value"))).alias("other_mean"),
        F.avg("value").alias("overall_mean"),
        F.stddev_pop("value").alias("overall_std"),
    )
    diff = F.col("qualifier_mean") - F.col("other_mean")
    other = F.col("other_mean")
    return agg.select(
        "metric", "qualifier_mean", "other_mean", "overall_mean", "overall_std", diff.alias("diff"),
        F.when(other.isNotNull() & (other != 0), 100 * diff / F.abs(other)).alias("pct_diff"))


def qualification_history(labels: DataFrame) -> DataFrame:
    """Per team: labelled seasons, qualifications, rate and the seasons it qualified."""
    return labels.groupBy("league", "team").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.sum("postseason").cast("bigint").alias("qualifications"),
        (F.sum("postseason") / F.count(F.lit(1))).alias("rate"),
        F.sort_array(F.collect_list(F.when(F.col("postseason") == 1, F.col("season")))).alias(
            "qualified_seasons"),
    )


def qualification_by_rank(labels: DataFrame) -> DataFrame:
    """Per league and final rank: rows, qualifications, rate and seasons where it occurs."""
    return labels.where(F.col("final_rank").isNotNull()).groupBy("league", "final_rank").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("postseason").cast("bigint").alias("qualifications"),
        (F.sum("postseason") / F.count(F.lit(1))).alias("rate"),
        F.countDistinct("season").alias("seasons"),
    )


def season_extremes(features: DataFrame, higher_better: tuple[str, ...] = ("team_ops", "pythagorean_win_rate"),
                    lower_better: tuple[str, ...] = ("team_era",)) -> DataFrame:
    """Per league-season and metric: team mean, best and worst team (ties: smallest name)."""
    metrics = list(higher_better) + list(lower_better)
    long = long_form(features, TEAM_SEASON, metrics, "metric").where(F.col("value").isNotNull())
    hb = F.col("metric").isin(list(higher_better))
    up = F.struct(F.when(hb, -F.col("value")).otherwise(F.col("value")).alias("k"), F.col("team").alias("t"),
                  F.col("value").alias("v"))
    down = F.struct(F.when(hb, F.col("value")).otherwise(-F.col("value")).alias("k"), F.col("team").alias("t"),
                    F.col("value").alias("v"))
    agg = long.groupBy(*LEAGUE_SEASON, "metric").agg(
        F.avg("value").alias("mean"), F.min(up).alias("_best"), F.min(down).alias("_worst"))
    return agg.select(*LEAGUE_SEASON, "metric", "mean",
                      F.col("_best.t").alias("best_team"), F.col("_best.v").alias("best_value"),
                      F.col("_worst.t").alias("worst_team"), F.col("_worst.v").alias("worst_value"))


def leaderboards(batting: DataFrame, pitching: DataFrame, size: int = 10) -> DataFrame:
    """Ten highest-OPS hitters and ten lowest-ERA pitchers per league-season."""
    def board(df: DataFrame, name: str, col: str, ascending: bool) -> DataFrame:
        order = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
        w = Window.partitionBy(*LEAGUE_SEASON).orderBy(order, F.col("player_id"), F.col("team"))
        ranked = df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= size)
        return ranked.select(*LEAGUE_SEASON, F.lit(name).alias("board"),
                             F.col("position").cast("int").alias("position"), "player_id",
                             "player_name", "team", F.col(col).cast("double").alias("value"))
    return board(batting, "ops", "ops", False).unionByName(board(pitching, "era", "era", True))


def rank_pivot(labels: DataFrame, first: int = 2016, last: int = 2030) -> DataFrame:
    """Team-by-season matrix of final ranks with fixed season columns."""
    return labels.groupBy("league", "team").agg(*[
        F.min(F.when(F.col("season") == s, F.col("final_rank"))).alias(f"r{s}")
        for s in range(first, last + 1)
    ])


def trend_direction(environment: DataFrame,
                    higher_better: tuple[str, ...] = ("avg_avg", "k_per9"),
                    lower_better: tuple[str, ...] = ("avg_era", "avg_whip"),
                    flat: float = 1e-9) -> DataFrame:
    """Whether each league's environment improved against the season before.

    ``previous`` is the value of the table's season before the league's last
    season, or the latest value when there is none.
    """
    metrics = list(higher_better) + list(lower_better)
    w = Window.partitionBy("league").orderBy(F.col("season").desc())
    ranked = environment.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    long = long_form(ranked, ["league", "season", "_n"], metrics, "metric")
    agg = long.groupBy("league", "metric").agg(
        F.max(F.when(F.col("_n") == 1, F.col("season"))).alias("season"),
        F.max(F.when(F.col("_n") == 1, F.col("value"))).alias("latest"),
        F.max(F.when(F.col("_n") == 2, F.col("value"))).alias("_prev"),
        F.max(F.when(F.col("_n") == 2, F.lit(1)).otherwise(F.lit(0))).alias("_has_prev"),
    )
    prev = F.when(F.col("_has_prev") == 1, F.col("_prev")).otherwise(F.col("latest"))
    delta = F.col("latest") - F.col("previous")
    better = F.when(F.col("metric").isin(list(lower_better)), delta < 0).otherwise(delta > 0)
    direction = (F.when(delta.isNull(), F.lit(None).cast("string"))
                 .when(F.abs(delta) < flat, "flat").when(better, "improved").otherwise("worsened"))
    return agg.withColumn("previous", prev).select(
        "league", "metric", "season", "latest", "previous", delta.alias("delta"), direction.alias("direction"))


def trajectory_class(labels: DataFrame, outlook: DataFrame, history: int = 4) -> DataFrame:
    """Five-season course of each running-season team by a first-match rule list."""
    seasons = labels.select("league", "season").distinct()
    w = Window.partitionBy("league").orderBy(F.col("season").desc())
    recent = seasons.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= history).drop("_n")
    past = labels.join(recent, LEAGUE_SEASON, "left_semi").where(F.col("final_rank").isNotNull())
    hist = past.groupBy("league", "team").agg(
        F.sort_array(F.collect_list(F.struct("season", "final_rank"))).alias("_h"))
    hist = hist.where(F.size("_h") == history)
    cur = outlook.where(F.col("rank").isNotNull()).select("league", "season", "team", "rank")
    rows = cur.join(hist, ["league", "team"], "inner")
    ranks = F.concat(F.transform("_h", lambda x: x["final_rank"]), F.array(F.col("rank")))
    rows = rows.withColumn("ranks", ranks)
    top5 = F.size(F.filter("ranks", lambda r: r <= QUALIFYING_SLOTS))
    current = F.element_at("ranks", -1)
    previous = F.element_at("ranks", -2)
    worst = F.array_max("ranks")
    best = F.array_min("ranks")
    label = (
        F.when(F.col("top5_seasons") == history + 1, "steady_top")
        .when(current == 1, "new_leader")
        .when((current <= 5) & (previous > 5), "rebound")
        .when((current <= 5) & (F.col("top5_seasons") >= 3), "top_return")
        .when(current <= 5, "early_top5")
        .when((current >= 9) & (worst >= 9), "stuck_bottom")
        .when(worst - best >= 5, "volatile")
        .otherwise("middle")
    )
    rows = rows.withColumn("top5_seasons", top5.cast("int"))
    return rows.select("league", "season", "team", "ranks", "top5_seasons", label.alias("trajectory"))


def forecast_kpis(outlook: DataFrame, k: int = QUALIFYING_SLOTS) -> DataFrame:
    """Headline numbers per running league-season from the outlook rows."""
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(F.col("prob_norm").desc_nulls_last(), F.col("team"))
    rows = outlook.withColumn("_n", F.row_number().over(w))
    agg = rows.groupBy(*LEAGUE_SEASON).agg(
        F.max("date").alias("as_of_date"),
        F.max(F.when(F.col("_n") == 1, F.col("team"))).alias("leader"),
        F.avg("games_played_ratio").alias("mean_progress"),
        F.floor(F.avg("games")).cast("int").alias("mean_games"),
        F.avg(F.when(F.col("_n") <= k, F.col("prob_norm"))).alias("top5_mean_prob"),
        F.max(F.when(F.col("_n") == k, F.col("prob_norm"))).alias("_pk"),
        F.max(F.when(F.col("_n") == k + 1, F.col("prob_norm"))).alias("_pk1"),
        F.count(F.lit(1)).alias("_teams"),
    )
    gap = F.when(F.col("_teams") > k, F.col("_pk") - F.col("_pk1"))
    return agg.select(*LEAGUE_SEASON, "as_of_date", "leader", "mean_progress", "mean_games",
                      "top5_mean_prob", gap.alias("cutline_gap"))


def _first_team(order: list[Column]) -> Column:
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(*order, F.col("team"))
    return F.row_number().over(w)


def standings_highlights(master: DataFrame, outlook: DataFrame, k: int = QUALIFYING_SLOTS) -> DataFrame:
    """Leader, last place, best and worst pitching, top four, bubble and likeliest upset."""
    o = outlook.select(*TEAM_SEASON, "prob_norm", "pick", F.col("rank").alias("o_rank"))
    rows = master.select(*TEAM_SEASON, "rank", "win_rate", "team_era").join(o, TEAM_SEASON, "inner")
    rows = rows.withColumns({
        "_lead": _first_team([F.col("rank").asc_nulls_last(), F.col("win_rate").desc_nulls_last()]),
        "_last": _first_team([F.col("rank").desc_nulls_last(), F.col("win_rate").asc_nulls_last()]),
        "_best": _first_team([F.col("team_era").asc_nulls_last()]),
        "_worst": _first_team([F.col("team_era").desc_nulls_last()]),
        "_p": _first_team([F.col("prob_norm").desc_nulls_last()]),
    })
    upset_ok = (F.col("o_rank") <= k) & (F.col("pick") == 0)
    agg = rows.groupBy(*LEAGUE_SEASON).agg(
        F.max(F.when(F.col("_lead") == 1, F.col("team"))).alias("leader"),
        F.max(F.when(F.col("_last") == 1, F.col("team"))).alias("last_place"),
        F.max(F.when(F.col("_best") == 1, F.col("team"))).alias("best_era_team"),
        F.max(F.when(F.col("_worst") == 1, F.col("team"))).alias("worst_era_team"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("_p") <= 4, F.struct("_p", "team")))),
                    lambda x: x["team"]).alias("top_four"),
        F.max(F.when(F.col("_p") == k, F.col("team"))).alias("_fifth"),
        F.max_by(F.col("team"), F.col("_p")).alias("_lastp"),
        F.min_by(F.col("team"), F.when(upset_ok, F.col("_p"))).alias("_upset"),
    )
    bubble = F.coalesce(F.col("_fifth"), F.col("_lastp"))
    return agg.select(*LEAGUE_SEASON, "leader", "last_place", "best_era_team", "worst_era_team",
                      "top_four", bubble.alias("bubble"), F.coalesce(F.col("_upset"), bubble).alias("upset"))


def minmax_profile(history: DataFrame, outlook: DataFrame,
                   higher_better: tuple[str, ...] = ("prev_pythagorean_win_rate", "prev_run_differential",
                                                     "prev_top5_hitter_ops_avg", "prev_iso"),
                   lower_better: tuple[str, ...] = ("prev_team_era", "prev_ace_era")) -> DataFrame:
    """Scale six prior-season metrics to [0, 1] per running league-season; mark each pick's strongest."""
    metrics = ["prev_pythagorean_win_rate", "prev_run_differential", "prev_team_era", "prev_ace_era",
               "prev_top5_hitter_ops_avg", "prev_iso"]
    metrics = [m for m in metrics if m in higher_better or m in lower_better]
    pairs = outlook.select(*LEAGUE_SEASON).distinct()
    rows = history.join(pairs, LEAGUE_SEASON, "left_semi")
    long = long_form(rows, TEAM_SEASON, metrics, "metric")
    w = Window.partitionBy(*LEAGUE_SEASON, "metric")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    scaled = F.when(F.col("value").isNotNull() & (hi != lo), (F.col("value") - lo) / (hi - lo))
    scaled = F.when(F.col("metric").isin(list(lower_better)), 1 - scaled).otherwise(scaled)
    long = long.withColumn("scaled", scaled)
    picks = outlook.where(F.col("pick") == 1).select(*TEAM_SEASON, F.lit(1).alias("_pick"))
    long = long.join(picks, TEAM_SEASON, "left")
    wt = Window.partitionBy(*TEAM_SEASON).orderBy(F.col("scaled").desc_nulls_last(), F.col("metric"))
    strongest = (F.col("_pick") == 1) & F.col("scaled").isNotNull() & (F.row_number().over(wt) == 1)
    return long.select(*TEAM_SEASON, "metric", "value", "scaled",
                       F.coalesce(strongest, F.lit(False)).alias("strongest"))


def null_profile(table: DataFrame, features: list[str]) -> DataFrame:
    """Missing count and rate per feature, and the share of rows with any missing feature."""
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
    agg = table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("_incomplete"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in features],
    )
    long = agg.select("rows", "_incomplete", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("nulls")) for c in features
    ])).alias("_kv"))
    return long.select(
        "_kv.feature", "rows", "_kv.nulls",
        F.when(F.col("rows") > 0, F.col("_kv.nulls") / F.col("rows")).alias("null_rate"),
        F.when(F.col("rows") > 0, F.col("_incomplete") / F.col("rows")).alias("incomplete_share"),
    )


def label_correlation(final_rows: DataFrame, features: list[str], label: str = "postseason") -> DataFrame:
    """Pearson correlation of each feature with the label; NULL under two rows or a constant side."""
    long = long_form(final_rows.withColumn("_y", F.col(label).cast("double")), ["_y"], features)
    long = long.where(F.col("value").isNotNull())
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), M.pearson(F.col("value"), F.col("_y")).alias("corr"))
    names = final_rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(agg, "feature", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "corr")


def progress_profile(table: DataFrame, features: list[str]) -> DataFrame:
    """Mean of each feature in early, middle and late bands of season progress."""
    g = F.col("games_played_ratio")
    band = F.when(g <= 0.10, "early").when((g >= 0.25) & (g <= 0.50), "mid").when(g >= 0.90, "late")
    rows = table.withColumn("band", band).where(F.col("band").isNotNull())
    long = long_form(rows, ["band"], features)
    return long.groupBy("feature", "band").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"))

"""Season-level evaluation of a score: snapshots, checkpoints, top-k hits and slices.

Every operator takes a panel with the columns (league, season, date, team,
games, games_played_ratio, rank, label, score) or cleaned standings, so any
score column (the standing score, a model probability) can be evaluated the
same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.config import LEAGUE_SEASON, QUALIFYING_SLOTS, TEAM_SEASON
from pennant.operators import metrics as M

CHECKPOINTS = [0.50, 0.75, 0.90, 1.01]
MILESTONES = [36, 72, 108, 144]


def _april_30(season: Column) -> Column:
    return F.make_date(season, F.lit(4), F.lit(30))


def snapshot_dates(df: DataFrame) -> DataFrame:
    """Per league-season the dates of the three snapshots, one row per (mode, date).

    overall: the latest date; april_within: the latest date in April of the
    season's year; april_cutoff: the latest date on or before 30 April.
    """
    d = F.col("date")
    in_april = (F.month(d) == 4) & (F.year(d) == F.col("season"))
    agg = df.groupBy(*LEAGUE_SEASON).agg(
        F.max(d).alias("overall"),
        F.max(F.when(in_april, d)).alias("april_within"),
        F.max(F.when(d <= _april_30(F.col("season")), d)).alias("april_cutoff"),
    )
    modes = F.explode(F.array(*[
        F.struct(F.lit(m).alias("mode"), F.col(m).alias("date"))
        for m in ("overall", "april_within", "april_cutoff")
    ]))
    return agg.select(*LEAGUE_SEASON, modes.alias("m")).select(
        *LEAGUE_SEASON, "m.mode", "m.date").where(F.col("date").isNotNull())


def snapshot_rows(df: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` on each league-season's snapshot dates, tagged by ``mode``."""
    dates = snapshot_dates(df)
    if modes:
        dates = dates.where(F.col("mode").isin(modes))
    return df.join(dates, [*LEAGUE_SEASON, "date"], "inner")


def latest_row_per_team(panel: DataFrame, extra_key: list[str] | None = None) -> DataFrame:
    """Each team-season's row at its latest date (optionally per extra key)."""
    key = TEAM_SEASON + (extra_key or [])
    w = Window.partitionBy(*key).orderBy(F.col("date").desc())
    return panel.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def top_k_flags(df: DataFrame, group: list[str], score: str = "score", k: int = QUALIFYING_SLOTS,
                ascending: bool = False, out: str = "predicted") -> DataFrame:
    """Flag the k best rows per group by ``score`` (NULLs last, ties by team)."""
    order = F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()
    w = Window.partitionBy(*group).orderBy(order, F.col("team"))
    return df.withColumn(out, F.when(F.row_number().over(w) <= k, 1).otherwise(0))


def topk_overlap(panel: DataFrame, k: int = QUALIFYING_SLOTS) -> DataFrame:
    """Hits of the score's top k among actual qualifiers, per league-season, zero hits kept."""
    last = top_k_flags(latest_row_per_team(panel), LEAGUE_SEASON, k=k)
    return last.groupBy(*LEAGUE_SEASON).agg(
        F.count_if(F.col("label") == 1).cast("int").alias("qualifiers"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).cast("int").alias("hits"),
    ).withColumn("hit_rate", F.col("hits") / F.lit(float(k)))


def error_analysis(panel: DataFrame, k: int = QUALIFYING_SLOTS) -> DataFrame:
    """TP/FP/FN/TN per closed team-season by final top-k membership of the score."""
    last = top_k_flags(latest_row_per_team(panel), LEAGUE_SEASON, k=k)
    actual = F.col("label") == 1
    pred = F.col("predicted") == 1
    outcome = (F.when(pred & actual, "TP").when(pred, "FP").when(actual, "FN").otherwise("TN"))
    return last.select(*TEAM_SEASON, "date", "score", F.col("label").cast("int").alias("label"),
                       F.col("predicted").cast("int").alias("predicted"), outcome.alias("outcome"))


def error_totals(outcomes: DataFrame) -> DataFrame:
    """False alarms and misses of ``error_analysis`` rows, per season and per team."""
    def totals(scope: str, *group: str) -> DataFrame:
        rows = outcomes.groupBy(*group).agg(
            F.count(F.lit(1)).alias("team_seasons"), F.count_if(F.col("outcome") == "FP").alias("false_alarms"),
            F.count_if(F.col("outcome") == "FN").alias("misses"))
        keys = [F.col(k) if k in group else F.lit(None).cast(outcomes.schema[k].dataType).alias(k)
                for k in ("season", "league", "team")]
        return rows.select(F.lit(scope).alias("scope"), *keys, "team_seasons", "false_alarms", "misses",
                           (F.col("false_alarms") + F.col("misses")).alias("errors"))

    return totals("season", "season").unionByName(totals("team", "league", "team"))


def checkpoint_hits(panel: DataFrame, checkpoints: list[float] = CHECKPOINTS,
                    k: int = QUALIFYING_SLOTS) -> DataFrame:
    """At each point of season progress, hits of the score's top k among actual qualifiers.

    For checkpoint c each team contributes its latest row with
    games_played_ratio <= c; teams without one are left out.
    """
    cps = F.explode(F.array(*[F.lit(c) for c in checkpoints])).alias("checkpoint")
    rows = panel.select("*", cps).where(F.col("games_played_ratio") <= F.col("checkpoint"))
    last = latest_row_per_team(rows, ["checkpoint"])
    flagged = top_k_flags(last, [*LEAGUE_SEASON, "checkpoint"], k=k)
    return flagged.groupBy(*LEAGUE_SEASON, "checkpoint").agg(
        F.count(F.lit(1)).alias("teams"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).cast("int").alias("hits"),
    ).withColumn("hit_rate", F.col("hits") / F.lit(float(k))).select(
        *LEAGUE_SEASON, F.col("checkpoint").cast("double").alias("checkpoint"), "teams", "hits", "hit_rate")


def checkpoint_summary(hits: DataFrame) -> DataFrame:
    """Mean and population spread of hits per checkpoint."""
    return hits.groupBy("checkpoint").agg(
        F.count(F.lit(1)).alias("league_seasons"),
        F.avg("hits").alias("mean_hits"),
        F.stddev_pop("hits").alias("std_hits"),
        F.avg("hit_rate").alias("mean_hit_rate"),
    )


def milestone_rows(clean: DataFrame, milestones: list[int] = MILESTONES) -> DataFrame:
    """Each team-season's first row reaching each games milestone, else its first row at max games."""
    max_games = F.max("games").over(Window.partitionBy(*TEAM_SEASON))
    ms = F.explode(F.array(*[F.lit(m) for m in milestones])).alias("milestone")
    rows = clean.select(*TEAM_SEASON, "date", "games", "rank", "win_rate", max_games.alias("_maxg"), ms)
    target = F.least(F.col("milestone"), F.col("_maxg"))
    rows = rows.where(F.col("games") >= target)
    picked = rows.groupBy(*TEAM_SEASON, "milestone").agg(
        F.min_by(F.struct("date", "games", "rank", "win_rate"), F.col("date")).alias("r"))
    return picked.select(*TEAM_SEASON, F.col("milestone").cast("int").alias("milestone"),
                         "r.date", "r.games", "r.rank", "r.win_rate")


def milestone_metrics(milestone: DataFrame, panel: DataFrame) -> DataFrame:
    """Threshold metrics and AUC of the score at each milestone, rounded to 4 decimals."""
    rows = milestone.select(*TEAM_SEASON, "date", "milestone").join(
        panel, [*TEAM_SEASON, "date"], "inner")
    bm = M.binary_metrics(rows, ["milestone"])
    auc = M.roc_auc(rows, ["milestone"]).select("milestone", "auc")
    out = bm.join(auc, "milestone", "left")
    return out.select(
        "milestone", "rows",
        *[F.bround(F.col(c), 4).alias(c) for c in ("accuracy", "precision", "recall", "f1", "brier", "auc")])


def fold_scorecard(per_season: DataFrame) -> DataFrame:
    """Scale each season's auc, brier, f1 and accuracy to [0, 1], better always higher.

    ``per_season`` has (season, auc, brier, f1, accuracy); seasons with a NULL
    auc are left out.  A constant metric scales to 0.5; brier is flipped.
    """
    rows = per_season.where(F.col("auc").isNotNull())
    metrics = ["auc", "brier", "f1", "accuracy"]
    long = rows.select("season", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("m")).select("season", "m.metric", "m.value")
    w = Window.partitionBy("metric")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    scaled = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("value") - lo) / (hi - lo))
    scaled = F.when(F.col("metric") == "brier", 1 - scaled).otherwise(scaled)
    return long.select("season", "metric", "value", scaled.alias("scaled"),
                       F.avg("value").over(w).alias("metric_mean"))


def mid_rank(value: str, group: list[str]) -> Column:
    """Rank of ``value`` within ``group``, tied values sharing the mean of their positions."""
    first = F.rank().over(Window.partitionBy(*group).orderBy(F.col(value)))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
    return first + (ties - 1) / 2.0


def early_rank_signal(clean: DataFrame, labels: DataFrame, k: int = QUALIFYING_SLOTS) -> DataFrame:
    """End-of-April standings against the final table, per labelled league-season.

    Top-k overlap of the two rankings over the matched teams, and the
    Spearman correlation (Pearson of mid-ranks); NULL under two pairs or for
    a constant side.
    """
    labelled = labels.select(*LEAGUE_SEASON).distinct()
    rows = clean.join(labelled, LEAGUE_SEASON, "left_semi")
    april = snapshot_rows(rows, ["april_cutoff"]).select(
        *TEAM_SEASON, F.col("date").alias("april_date"), F.col("rank").alias("april_rank"))
    pairs = april.join(labels.select(*TEAM_SEASON, "final_rank"), TEAM_SEASON, "inner").where(
        F.col("april_rank").isNotNull() & F.col("final_rank").isNotNull())
    pairs = top_k_flags(pairs, LEAGUE_SEASON, "april_rank", k, ascending=True, out="_top_a")
    pairs = top_k_flags(pairs, LEAGUE_SEASON, "final_rank", k, ascending=True, out="_top_f")
    pairs = pairs.withColumns({
        "_ra": mid_rank("april_rank", LEAGUE_SEASON),
        "_rf": mid_rank("final_rank", LEAGUE_SEASON),
    })
    return pairs.groupBy(*LEAGUE_SEASON).agg(
        F.max("april_date").alias("april_date"),
        F.count(F.lit(1)).cast("int").alias("pairs"),
        F.count_if((F.col("_top_a") == 1) & (F.col("_top_f") == 1)).cast("int").alias("top5_overlap"),
        M.pearson(F.col("_ra"), F.col("_rf")).alias("spearman"),
    )


def slice_vs_baseline(panel: DataFrame, k: int = QUALIFYING_SLOTS, threshold: float = 0.5) -> DataFrame:
    """Accuracy on three slices, and top-k hits of the score and of the plain ranks on two snapshots."""
    games10 = panel.where(F.col("games") >= 10).withColumn("slice", F.lit("games10"))
    snaps = snapshot_rows(panel, ["april_cutoff", "overall"]).withColumn(
        "slice", F.when(F.col("mode") == "overall", "final").otherwise("april")).drop("mode")
    rows = games10.unionByName(snaps)
    acc = M.binary_metrics(rows, ["season", "slice"], threshold=threshold).select(
        "season", "slice", "rows", "accuracy")
    snaps = top_k_flags(snaps, [*LEAGUE_SEASON, "slice"], "score", k, out="_pm")
    snaps = top_k_flags(snaps, [*LEAGUE_SEASON, "slice"], "rank", k, ascending=True, out="_pb")
    hits = snaps.groupBy("season", "slice").agg(
        F.count_if((F.col("_pm") == 1) & (F.col("label") == 1)).cast("int").alias("model_hits"),
        F.count_if((F.col("_pb") == 1) & (F.col("label") == 1)).cast("int").alias("baseline_hits"),
    )
    return acc.join(hits, ["season", "slice"], "left").select(
        "season", "slice", "rows", "accuracy", "model_hits", "baseline_hits")


def mean_roc(panel: DataFrame, grid_points: int = 100) -> DataFrame:
    """Per-season ROC curves averaged on a common false-positive grid.

    A season's curve is read as the polyline through its points; at a grid
    value where the polyline is vertical the largest tpr counts, and tpr is 0
    at fpr 0.  Seasons with one class are skipped.  The mean is pinned to 1
    at fpr 1; the area is the trapezoid area of the mean curve.
    """
    pts = M.roc_points(panel, ["season"]).where((F.col("P") > 0) & (F.col("N") > 0))
    steps = grid_points - 1
    # Each segment from the previous point to this one covers the grid values in between.
    lo = F.ceil(F.col("prev_fpr") * steps - 1e-9).cast("int")
    hi = F.floor(F.col("fpr") * steps + 1e-9).cast("int")
    seg = pts.select("season", "prev_fpr", "prev_tpr", "fpr", "tpr",
                     F.explode(F.sequence(F.greatest(lo, F.lit(0)), F.least(hi, F.lit(steps)))).alias("g"))
    x = F.col("g") / F.lit(float(steps))
    # Candidate tpr values at x: exact hits of either end, or interpolation strictly inside.
    on_end = F.when(F.col("fpr") == x, F.col("tpr")).when(F.col("prev_fpr") == x, F.col("prev_tpr"))
    inside = F.when(
        (F.col("prev_fpr") < x) & (x < F.col("fpr")),
        F.col("prev_tpr") + (F.col("tpr") - F.col("prev_tpr")) * (x - F.col("prev_fpr"))
        / (F.col("fpr") - F.col("prev_fpr")))
    per = seg.groupBy("season", "g").agg(F.max(F.coalesce(on_end, inside)).alias("tpr"))
    per = per.withColumn("tpr", F.when(F.col("g") == 0, F.lit(0.0)).otherwise(F.col("tpr")))
    grid = per.groupBy("g").agg(
        F.avg("tpr").alias("mean_tpr"), F.stddev_pop("tpr").alias("std_tpr"),
        F.countDistinct("season").cast("int").alias("seasons"))
    grid = grid.withColumn("fpr", F.col("g") / F.lit(float(steps))).withColumn(
        "mean_tpr", F.when(F.col("g") == steps, F.lit(1.0)).otherwise(F.col("mean_tpr")))
    # The grid has a fixed, small size, so one ordered window over it is cheap.
    w = Window.orderBy("g")
    area = (F.col("fpr") - F.lag("fpr").over(w)) * (F.col("mean_tpr") + F.lag("mean_tpr").over(w)) / 2.0
    grid = grid.withColumn("_seg", area)
    total = F.sum("_seg").over(Window.partitionBy())
    return grid.select(F.col("g").cast("int").alias("grid_point"), "fpr", "mean_tpr", "std_tpr",
                       total.alias("auc"), F.max("seasons").over(Window.partitionBy()).alias("seasons"))

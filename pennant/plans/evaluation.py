"""Evaluation jobs of the standing score on closed seasons.

Each job scores the cleaned standings with the fixed standing score, joins
the qualification labels and evaluates the score.  The operators accept any
panel with ``label`` and ``score`` columns, so a model's out-of-fold
probabilities are evaluated by the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.operators import evaluation as EV
from pennant.operators import metrics as M
from pennant.plans import standings as PS
from pennant.session import materialize

BINARY_COLUMNS = ["season", "rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall",
                  "f1", "brier", "log_loss"]


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold metrics of the standing score per season."""
    return M.binary_metrics(PS.scored_panel(spark, base_dir), ["season"]).select(*BINARY_COLUMNS)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of the standing score per season."""
    return M.roc_auc(PS.scored_panel(spark, base_dir), ["season"])


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled ROC curve of the standing score."""
    return M.roc_curve(PS.scored_panel(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled precision-recall curve of the standing score."""
    return M.pr_curve(PS.scored_panel(spark, base_dir))


def mean_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-season ROC curves averaged on a 100-point false-positive grid."""
    return EV.mean_roc(PS.scored_panel(spark, base_dir))


def calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reliability of the standing score in ten quantile bins."""
    return M.calibration(PS.scored_panel(spark, base_dir)).select(
        "bin", "rows", "mean_score", "observed_rate", "gap_flag")


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standing-score distribution per label in 20 bins."""
    return M.score_histogram(PS.scored_panel(spark, base_dir))


def checkpoint_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-five hits of the standing score at four points of season progress."""
    return EV.checkpoint_hits(PS.scored_panel(spark, base_dir))


def checkpoint_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of checkpoint hits across league-seasons."""
    return EV.checkpoint_summary(checkpoint_hits(spark, base_dir))


def topk_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-five hits of the standing score on each league-season's last day."""
    return EV.topk_overlap(PS.scored_panel(spark, base_dir))


def error_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit, false alarm, miss or correct rejection for every closed team-season."""
    return EV.error_analysis(PS.scored_panel(spark, base_dir))


def error_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the final top-five picks err: false alarms and misses by season and by team."""
    return EV.error_totals(materialize(error_analysis(spark, base_dir)))


def milestone_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standing rows at 36, 72, 108 and 144 games."""
    return EV.milestone_rows(PS.clean_daily(spark, base_dir))


def milestone_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the standing score at each games milestone."""
    return EV.milestone_metrics(EV.milestone_rows(PS.clean_daily(spark, base_dir)),
                                PS.scored_panel(spark, base_dir))


def season_metrics(panel: DataFrame) -> DataFrame:
    """auc, brier, f1 and accuracy per season of a scored panel."""
    bm = M.binary_metrics(panel, ["season"])
    auc = M.roc_auc(panel, ["season"]).select("season", "auc")
    return bm.join(auc, "season", "left")


def fold_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-season metrics of the standing score on a common 0-1 scale."""
    return EV.fold_scorecard(season_metrics(PS.scored_panel(spark, base_dir)))


def early_rank_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well end-of-April standings foretell the final table."""
    return EV.early_rank_signal(PS.clean_daily(spark, base_dir), PS.labels(spark, base_dir))


def slice_vs_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standing score on three slices and against the plain ranks."""
    return EV.slice_vs_baseline(PS.scored_panel(spark, base_dir))


SNAPSHOT_COLUMNS = ["mode", "league", "season", "date", "team", "rank", "games", "wins", "losses",
                    "draws", "win_rate"]


def snapshot_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standings snapshots: latest date, latest April date, end of April."""
    return EV.snapshot_rows(PS.clean_daily(spark, base_dir)).select(*SNAPSHOT_COLUMNS)


def form_vs_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running-season teams by current form against forecast."""
    o = PS.standings_outlook(spark, base_dir)
    wr, pn = F.col("win_rate"), F.col("prob_norm")
    both = wr.isNotNull() & pn.isNotNull()
    quadrant = (
        F.when(~both, F.lit(None).cast("string"))
        .when((wr >= 0.5) & (pn >= 0.5), "form_up_forecast_up")
        .when(wr >= 0.5, "form_up_forecast_down")
        .when(pn >= 0.5, "form_down_forecast_up")
        .otherwise("form_down_forecast_down")
    )
    diagonal = (F.when(~both, F.lit(None).cast("string")).when(pn > wr, "above")
                .when(pn < wr, "below").otherwise("on"))
    return o.select("league", "season", "team", "win_rate", "prob_norm",
                    quadrant.alias("quadrant"), diagonal.alias("diagonal"))


def probability_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense team-by-date grid of daily normalised probabilities of the running seasons."""
    daily = PS.running_daily_outlook(spark, base_dir).select(
        "league", "season", "team", "date", "prob_norm")
    teams = daily.select("league", "season", "team").distinct()
    dates = daily.select("league", "season", "date").distinct()
    # Each team meets each date of its own league-season only (equi-join on the league-season).
    grid = teams.join(dates, ["league", "season"], "inner")
    cells = grid.join(daily, ["league", "season", "team", "date"], "left")
    last = EV.latest_row_per_team(daily)
    w = Window.partitionBy("league", "season").orderBy(F.col("prob_norm").desc_nulls_last(), F.col("team"))
    order = last.select("league", "season", "team", F.row_number().over(w).cast("int").alias("team_order"))
    return cells.join(order, ["league", "season", "team"], "left").select(
        "league", "season", "team", "date", "prob_norm", "team_order")

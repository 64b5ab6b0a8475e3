"""Model inputs: sample weights, fills and standardisation learned on training rows.

All statistics are learned with distributed aggregations.  Those of seasons
are attached by equi-joins on small keyed tables; those of features, a few
numbers each, become part of the fitted model.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pennant.config import CANDIDATE_FEATURES, DYN_FEATURES, PREV_FEATURES
from pennant.operators.reports import long_form

KEY = ["league", "season", "date", "team"]
# Parts of a feature's range in which values are ranked on their own.
MEDIAN_BUCKETS = 1024


WEIGHTS = ["recency_weight", "stage_weight", "positive_weight", "balanced_weight", "forest_weight", "booster_weight", "logistic_weight"]


def sample_weights(train: DataFrame, label: str = "postseason") -> DataFrame:
    """Recency, stage, class-balance and positive-class weights of each labelled row."""
    return with_sample_weights(train, label).select(*KEY, *WEIGHTS)


def with_sample_weights(train: DataFrame, label: str = "postseason") -> DataFrame:
    """The labelled rows with their weights.

    Totals (row counts per label, first and last season) are aggregated per
    season, combined by a window over the small per-season table and joined
    back on season.
    """
    rows = train.where(F.col(label).isNotNull())
    y = F.col(label)
    per = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(y == 0).alias("_n0"), F.count_if(y == 1).alias("_n1"))
    # One row per season: a small table.
    w = Window.partitionBy()
    tot = per.select("season", F.sum("_n").over(w).alias("n"), F.sum("_n0").over(w).alias("n0"),
                     F.sum("_n1").over(w).alias("n1"), F.min("season").over(w).alias("smin"),
                     F.max("season").over(w).alias("smax"))
    # Sent to all tasks: a shuffle by season would put a whole season into one of them.
    r = rows.join(F.broadcast(tot), "season")
    span = F.when(F.col("smax") - F.col("smin") > 1, F.col("smax") - F.col("smin")).otherwise(F.lit(1))
    recency = 0.3 + 0.7 * (F.col("season") - F.col("smin")) / span
    stage = 0.4 + 0.6 * F.col("games_played_ratio")
    n1 = F.when(F.col("n1") > 1, F.col("n1")).otherwise(F.lit(1))
    positive = F.when(y == 1, F.col("n0") / n1).otherwise(F.lit(1.0))
    balanced = F.col("n") / (2.0 * F.when(y == 1, F.col("n1")).otherwise(F.col("n0")))
    out = r.select(*train.columns, recency.alias("recency_weight"), stage.alias("stage_weight"),
                   positive.cast("double").alias("positive_weight"), balanced.alias("balanced_weight"))
    return out.withColumns({
        "forest_weight": F.col("balanced_weight") * F.col("recency_weight"),
        "booster_weight": F.col("positive_weight") * F.col("recency_weight"),
        "logistic_weight": F.col("balanced_weight"),
    })


def feature_medians(train: DataFrame, features: list[str]) -> DataFrame:
    """Exact median of each feature over its non-null training values.

    The median of an even count is the mean of the two middle values.
    """
    long = long_form(train, [F.lit(0).alias("_part")], features)
    medians = _fold_medians(long, _part_moments(long), features, {0: [0]})
    return train.sparkSession.createDataFrame([(f, m) for (_, f), m in medians.items()], "feature string, median double")


def fit_standardizer(train: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: training median, and mean and population deviation after filling with it.

    A deviation of 0 is replaced by 1; a feature without any training value
    fills with 0.
    """
    stats = _fit_parts(train, F.lit(0), features, {0: [0]})[0]
    return train.sparkSession.createDataFrame([(r["feature"], r["median"], r["mean"], r["std"]) for r in stats],
                                              "feature string, median double, mean double, std double")


def fit_fold_standardizers(table: DataFrame, features: list[str], folds: dict[int, list[int]]) -> dict[int, list[dict]]:
    """The statistics of :func:`fit_standardizer` for many sets of training seasons in one go.

    ``folds`` names the training seasons of each fold, which adds up what is known of its own seasons and never sees
    a value from outside them.
    """
    seasons = sorted({s for of_fold in folds.values() for s in of_fold})
    return _fit_parts(table.where(F.col("season").isin(seasons)), F.col("season").cast("int"), features, folds)


def _fit_parts(table: DataFrame, part: Column, features: list[str], folds: dict[int, list[int]]) -> dict[int, list[dict]]:
    """Statistics of every fold from counts and moments of the parts that it is made of.

    Rows are read three times: for the moments, for a histogram that tells where the medians lie, and for the few
    values around them.  None are stored.
    """
    long = long_form(table, [part.alias("_part")], features)
    moments = _part_moments(long)
    medians = _fold_medians(long, moments, features, folds)
    out: dict[int, list[dict]] = {fold: [] for fold in folds}
    for fold, parts in folds.items():
        for f in features:
            of_fold = [moments[p, f] for p in parts if (p, f) in moments]
            if not of_fold:
                continue
            median = medians.get((fold, f), 0.0)
            # Filled values are one more group, all alike.
            groups = [(r["known"], r["mean"], r["var"]) for r in of_fold if r["known"]]
            missing = sum(r["n"] - r["known"] for r in of_fold)
            groups += [(missing, median, 0.0)] if missing else []
            bounds = {r[c] for r in of_fold if r["known"] for c in ("least", "most")} | ({median} if missing else set())
            n = sum(g[0] for g in groups)
            mean = median if len(bounds) == 1 else sum(k * m for k, m, _ in groups) / n
            std = 0.0 if len(bounds) == 1 else math.sqrt(sum(k * (v + (m - mean) ** 2) for k, m, v in groups) / n)
            out[fold].append({"feature": f, "median": median, "mean": mean, "std": std or 1.0})
    return out


def _part_moments(long: DataFrame) -> dict[tuple[int, str], Row]:
    """Row count, known values, their range, mean and variance by part and feature."""
    value = F.col("value")
    found = long.groupBy("_part", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.count(value).alias("known"), F.min(value).alias("least"), F.max(value).alias("most"),
        F.avg(value).alias("mean"), F.var_pop(value).alias("var")).collect()
    return {(r["_part"], r["feature"]): r for r in found}


def _fold_medians(long: DataFrame, moments: dict[tuple[int, str], Row], features: list[str],
                  folds: dict[int, list[int]]) -> dict[tuple[int, str], float]:
    """Exact median by fold and feature, for features with known values.

    Values are counted in buckets of each feature's range; only those that share a bucket with a fold's median are
    then ranked one by one.
    """
    spark = long.sparkSession
    known = {f: [r for (_, g), r in moments.items() if g == f and r["known"]] for f in features}
    ranges = [(f, min(r["least"] for r in rows), max(r["most"] for r in rows)) for f, rows in known.items() if rows]
    if not ranges:
        return {}
    width = F.col("_hi") - F.col("_lo")
    place = F.when(width > 0, (F.col("value") - F.col("_lo")) / width).otherwise(F.lit(0.0))
    placed = long.where(F.col("value").isNotNull()).join(
        F.broadcast(spark.createDataFrame(ranges, "feature string, _lo double, _hi double")), "feature").select(
        "_part", "feature", "value", F.least(F.floor(place * MEDIAN_BUCKETS), F.lit(MEDIAN_BUCKETS - 1)).cast("int").alias("_b"))
    histograms = {key: np.zeros(MEDIAN_BUCKETS, int) for key in moments}
    for r in placed.groupBy("_part", "feature", "_b").count().collect():
        histograms[r["_part"], r["feature"]][r["_b"]] = r["count"]
    wanted = []
    for fold, parts in folds.items():
        for f, *_ in ranges:
            up_to = np.cumsum(sum(histograms[p, f] for p in parts if (p, f) in histograms))
            n = int(up_to[-1]) if up_to.ndim and len(up_to) else 0
            for rank in {(n - 1) // 2, n // 2} if n else ():
                b = int(np.searchsorted(up_to, rank, side="right"))
                wanted.append((fold, f, b, rank - int(up_to[b - 1] if b else 0)))
    sought = spark.createDataFrame(wanted, "fold int, feature string, _b int, _rank long")
    pairs = spark.createDataFrame([(fold, p) for fold, parts in folds.items() for p in parts], "fold int, _part int")
    near = placed.join(F.broadcast(sought.select("feature", "_b").distinct()), ["feature", "_b"]).groupBy(
        "_part", "feature", "_b", "value").count()
    bucket = ["fold", "feature", "_b"]
    ranked = near.join(F.broadcast(pairs), "_part").join(F.broadcast(sought.select(*bucket).distinct()), bucket).groupBy(
        *bucket, "value").agg(F.sum("count").alias("count"))
    end = F.sum("count").over(Window.partitionBy(*bucket).orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    middle = ranked.withColumn("_end", end).join(F.broadcast(sought), bucket).where(
        (F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("count")))
    found = middle.groupBy("fold", "feature").agg(F.min("value").alias("lower"), F.max("value").alias("upper")).collect()
    return {(r["fold"], r["feature"]): r["lower"] + (r["upper"] - r["lower"]) * 0.5 for r in found}


def apply_standardizer(df: DataFrame, stats_rows: list, features: list[str]) -> DataFrame:
    """Fill and z-score ``features`` with fitted (feature, median, mean, std) rows.

    The fitted statistics are a handful of numbers per feature (model
    parameters), so they are applied as literals in one projection.
    """
    by = {r["feature"]: r for r in stats_rows}
    return df.withColumns({f: F.expr(
        f"(coalesce(double(`{f}`), {literal(by[f]['median'])}) - {literal(by[f]['mean'])}) / {literal(by[f]['std'])}") for f in features})


def literal(value: float) -> str:
    """A number as SQL.

    Formulas over many features are written as SQL text: building them from column objects takes longer than
    scoring a small table.
    """
    return f"double('{float(value)!r}')"


def stack_sides(train: DataFrame, score: DataFrame) -> DataFrame:
    """Training and scoring rows in one frame, tagged ``side`` = train or score."""
    return (train.withColumn("side", F.lit("train"))
            .unionByName(score.withColumn("side", F.lit("score")), allowMissingColumns=True))


def fill_prev_with_season_means(both: DataFrame, columns: list[str] = PREV_FEATURES) -> DataFrame:
    """Fill NULL prev_ values of stacked rows from the training rows' season means.

    The fill table has one row per season of either side; seasons without
    training rows take the mean of the training seasons' means (NULLs
    skipped).  Non-null values never change.
    """
    train = both.where(F.col("side") == "train")
    season_means = train.groupBy("season").agg(
        F.lit(True).alias("_in_train"), *[F.avg(c).alias("_m_" + c) for c in columns])
    seasons = both.select("season").distinct()
    fill = seasons.join(season_means, "season", "left")
    # One row per season: a small table, so a window over all of it is cheap.
    w = Window.partitionBy()
    fill = fill.select("season", *[
        F.when(F.col("_in_train"), F.col("_m_" + c)).otherwise(F.avg("_m_" + c).over(w)).alias("_f_" + c)
        for c in columns])
    # Sent to all tasks: a shuffle by season would put a whole season into one of them.
    out = both.join(F.broadcast(fill), "season", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col("_f_" + c)) for c in columns}).drop(
        *["_f_" + c for c in columns])


def impute_group_mean(train: DataFrame, score: DataFrame, columns: list[str] = PREV_FEATURES) -> DataFrame:
    """Fill NULL prev_ values with their season's training mean, else the mean of season means."""
    return fill_prev_with_season_means(stack_sides(train, score), columns).select("side", *KEY, *columns)


def impute_rule_columns(rows: DataFrame) -> list:
    """The 36 candidate features after the ordered fill rules, as doubles."""
    zero_first = DYN_FEATURES + ["win_rate_delta_30d", "rank_delta_30d", "games_behind_5th", "wins_to_5th"]
    cols = []
    for c in CANDIDATE_FEATURES:
        x = F.col(c).cast("double")
        if c in zero_first:
            x = F.coalesce(x, F.lit(0.0))
        elif c in ("recent20_win_rate", "recent30_win_rate"):
            x = F.coalesce(x, F.col("win_rate").cast("double"), F.lit(0.5))
        cols.append(F.coalesce(x, F.lit(0.0)).alias(c))
    return cols


def impute_rules(train: DataFrame, score: DataFrame) -> DataFrame:
    """Ordered fill rules that leave no NULL in the 36 candidate features."""
    rows = fill_prev_with_season_means(stack_sides(train, score))
    return rows.select("side", *KEY, *impute_rule_columns(rows))

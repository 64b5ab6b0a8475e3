"""Model jobs: fills, weights, the four-model vote, its backtests and the forecast."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.config import CANDIDATE_FEATURES, FINAL_FEATURES, QUALIFYING_SLOTS
from pennant.ml import prep
from pennant.ml import search as SE
from pennant.ml import sparse as SP
from pennant.ml import stopping as ST
from pennant.ml import vote as V
from pennant.operators import evaluation as EV
from pennant.operators import metrics as M
from pennant.operators import scores as S
from pennant.plans import model_tables as MT
from pennant.session import materialize, scratch_dir

FIRST_FOLD = 2018


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and scoring rows computed once and stored for repeated reads.

    Jobs read these rows many times and few of their columns, so they are stored by column: a checkpoint would take
    several times the space and every reader would go through all of it.
    """
    path = scratch_dir(spark, "model-rows")
    MT.model_rows(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def training_table(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """The training table; pass ``rows`` from :func:`model_rows` to share one computation."""
    return MT.training_part(rows if rows is not None else model_rows(spark, base_dir))


def scoring_table(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """The scoring table; pass ``rows`` from :func:`model_rows` to share one computation."""
    return MT.scoring_part(rows if rows is not None else model_rows(spark, base_dir))


def both_tables(spark: SparkSession, base_dir: str):
    rows = model_rows(spark, base_dir)
    return training_table(spark, base_dir, rows), scoring_table(spark, base_dir, rows)


def sample_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, stage, class-balance and positive-class weights of every labelled training row."""
    return prep.sample_weights(training_table(spark, base_dir))


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 final features filled and z-scored with training statistics, for both tables."""
    train, score = both_tables(spark, base_dir)
    feats = [f for f in FINAL_FEATURES if f in train.columns and f in score.columns]
    stats = [r.asDict() for r in prep.fit_standardizer(train, feats).collect()]
    both = prep.stack_sides(train, score)
    out = prep.apply_standardizer(both, stats, feats)
    return out.select("side", *prep.KEY, *[F.col(f).cast("double").alias(f) for f in feats])


def impute_group_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """prev_ features filled with season means of the training rows."""
    return prep.impute_group_mean(*both_tables(spark, base_dir))


def impute_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 36 candidate features with no NULL left."""
    return prep.impute_rules(*both_tables(spark, base_dir))


def backtest_leave_season_out(spark: SparkSession, base_dir: str, cfg: V.VoteConfig | None = None,
                              first_fold: int = FIRST_FOLD, out_dir: str | None = None) -> DataFrame:
    """Hold out each labelled season from ``first_fold`` on; fold metrics of the vote.

    With ``out_dir`` the out-of-fold scores and the fold metrics are written there.
    """
    table = training_table(spark, base_dir)
    folds = V.labelled_seasons(table, first_fold)
    metrics, oof = V.backtest(table, folds, cfg)
    out_dir = out_dir or scratch_dir(spark, "backtest")
    oof.write.mode("overwrite").partitionBy("season").parquet(f"{out_dir}/oof_scores")
    metrics.write.mode("overwrite").parquet(f"{out_dir}/fold_metrics")
    return spark.read.parquet(f"{out_dir}/fold_metrics").select(*V.FOLD_COLUMNS)


def walk_forward(spark: SparkSession, base_dir: str, cfg: V.VoteConfig | None = None) -> DataFrame:
    """Train on earlier seasons only and test on the next, for every season with a past."""
    table = training_table(spark, base_dir)
    seasons = V.labelled_seasons(table)
    metrics, _ = V.backtest(table, seasons[1:], cfg, earlier_only=True)
    return metrics.select(*V.FOLD_COLUMNS)


def backtest_early_stopping(spark: SparkSession, base_dir: str, first_fold: int = FIRST_FOLD) -> DataFrame:
    """Held-out metrics of the three tree models with all candidate features and boosting stopped in time."""
    return ST.backtest_with_stopping(training_table(spark, base_dir), ST.StoppingConfig(), first_fold)


FORECAST_COLUMNS = ["league", "season", "date", "team", "games_played_ratio", "prob_raw", "prob_norm",
                    "pred_rank"]


def forecast(train: DataFrame, score: DataFrame, cfg: V.VoteConfig | None = None,
             model_dir: str | None = None, slots: int = QUALIFYING_SLOTS):
    """Fit the vote on all labelled rows and forecast every scoring row.

    Returns (forecast rows, fitted model); with ``model_dir`` the model is saved there.
    """
    model = V.fit_vote(train, cfg)
    if model_dir:
        model.save(model_dir)
    scored = model.transform(score, "prob_raw")
    ranked = S.forecast_rank(S.normalize_slots(scored, "prob_raw", slots))
    return ranked.select(*FORECAST_COLUMNS), model


def forecast_running_season(spark: SparkSession, base_dir: str, cfg: V.VoteConfig | None = None) -> DataFrame:
    """Daily forecast of every running season, normalised to five slots and ranked."""
    train, score = both_tables(spark, base_dir)
    out, _ = forecast(train, score, cfg, model_dir=scratch_dir(spark, "forecast-model"))
    return out


def forecast_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who moved: day-over-day change of every running-season forecast."""
    return S.forecast_movers(forecast_running_season(spark, base_dir))


def family(name: str) -> F.Column:
    c = F.col(name)
    return (F.when(c.startswith("prev_"), "prev").when(c.startswith("dyn_"), "dyn")
            .when(c.startswith("avg3yr_"), "avg3yr").when(c.startswith("trend_"), "trend").otherwise("current"))


def mean_importance(model: V.VoteModel) -> list[tuple[str, float]]:
    """Each feature's share of importance, averaged over the vote's tree models; largest first, ties by name."""
    trees = [m for m in ("rf", "gbt_a", "gbt_b") if m in model.cfg.models()]
    shares = dict.fromkeys(model.cfg.features, 0.0)
    for m in trees:
        importance = model.models[m].importance()
        total = float(importance.sum())
        for f, v in zip(model.cfg.features, importance):
            shares[f] += (float(v) / total if total > 0 else 1.0 / len(shares)) / len(trees)
    return sorted(shares.items(), key=lambda p: (-p[1], p[0]))


def tree_importance(model: V.VoteModel, spark: SparkSession) -> DataFrame:
    """Averaged, normalised importances of the vote's tree models, ranked."""
    rows = [(f, v, i) for i, (f, v) in enumerate(mean_importance(model), 1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int").withColumn("family", family("feature"))


def ensemble_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of the 20 final features in the vote's three tree models."""
    cfg = V.VoteConfig(weights={"rf": 1.0, "gbt_a": 1.0, "gbt_b": 1.0})
    model = V.fit_vote(training_table(spark, base_dir), cfg)
    return tree_importance(model, spark)


# ---------------------------------------------------------------- sparse logistic family

def sparse_split(spark: SparkSession, base_dir: str):
    """Rows of the sparse model: fill-ruled candidates of labelled seasons, split before the last season."""
    # Training rows fill from their own seasons' means, so the scoring side is not needed here.
    rows = prep.fill_prev_with_season_means(training_table(spark, base_dir).withColumn("side", F.lit("train")))
    rows = rows.where(F.col("postseason").isNotNull())
    rows = rows.select(*prep.KEY, F.col("postseason").cast("int").alias("postseason"),
                       *prep.impute_rule_columns(rows))
    rows = materialize(rows)
    last = rows.agg(F.max("season")).collect()[0][0]
    return rows.where(F.col("season") < last), rows.where(F.col("season") == last), CANDIDATE_FEATURES


def sparse_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation-season probabilities of the sparse logistic model fitted on earlier seasons."""
    train, val, feats = sparse_split(spark, base_dir)
    model = SP.fit_sparse_logistic(train, feats)
    return model.score(val).select(*prep.KEY, "postseason", "prob")


def shapley_importance(spark: SparkSession, base_dir: str, background: int = 100, explained: int = 500,
                       permutations: int = 8, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Permutation Shapley values of the sparse model on sampled validation rows.

    Background rows are a seeded sample of ``background`` training rows and
    explained rows a seeded sample of at most ``explained`` validation rows;
    both samples are bounded, so the pairing cost is bounded too.  The
    per-feature mean absolute value table is written under ``out_dir``.
    """
    train, val, feats = sparse_split(spark, base_dir)
    model = SP.fit_sparse_logistic(train, feats)
    bg = _seeded_sample(train, background, seed)
    ex = _seeded_sample(val, explained, seed)
    values = SP.shapley_values(model, bg, ex, prep.KEY, permutations, seed)
    out_dir = out_dir or scratch_dir(spark, "shapley")
    values = materialize(values)
    values.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap")).write.mode(
        "overwrite").parquet(f"{out_dir}/mean_abs_shap")
    return values


def _seeded_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows chosen by a seeded hash of the key (all rows when fewer): a top-n, not a scan cap."""
    h = F.xxhash64(*[F.col(c) for c in prep.KEY], F.lit(seed))
    return df.withColumn("_h", h).orderBy("_h", *prep.KEY).limit(n).drop("_h")


def learning_curve(spark: SparkSession, base_dir: str, steps: int = 15, min_rows: int = 200) -> DataFrame:
    """Refit the sparse model on growing ordered prefixes of its training rows."""
    from pennant.sources.pages import nested_ordinal
    train, val, feats = sparse_split(spark, base_dir)
    ordered = materialize(nested_ordinal(train, ["season", "team"], ["date", "league"], "_ord"))
    n = ordered.count()
    from concurrent.futures import ThreadPoolExecutor

    def step(i: int):
        f = 0.1 + 0.9 * (i - 1) / (steps - 1)
        k = min(n, max(min_rows, int(n * f)))
        part = ordered.where(F.col("_ord") <= k).drop("_ord")
        model = SP.fit_sparse_logistic(part, feats)
        tl = model.score(part).agg(SP.log_loss()).collect()[0][0]
        vl = model.score(val).agg(SP.log_loss()).collect()[0][0]
        return (i, k, tl, vl, vl - tl)

    # The refits are independent Spark jobs; a few run at once.
    with ThreadPoolExecutor(max_workers=4) as pool:
        out = list(pool.map(step, range(1, steps + 1)))
    return spark.createDataFrame(out, "step int, train_rows bigint, train_logloss double, val_logloss double, "
                                      "gap double")


def boosting_loss_curve(spark: SparkSession, base_dir: str, cfg: V.VoteConfig | None = None) -> DataFrame:
    """Training and validation log loss of one boosted model, round by round."""
    cfg = cfg or V.VoteConfig()
    table = training_table(spark, base_dir).where(F.col("postseason").isNotNull())
    last = table.agg(F.max("season")).collect()[0][0]
    one = V.VoteConfig(features=cfg.features, weights={"gbt_a": 1.0}, gbt_rounds=cfg.gbt_rounds,
                       gbt_depth=cfg.gbt_depth, gbt_rate=cfg.gbt_rate, seed=cfg.seed)
    train = table.where(F.col("season") < last)
    model = V.fit_vote(train, one)
    tr = model.losses("gbt_a", train)
    va = model.losses("gbt_a", table.where(F.col("season") == last))
    best = min(range(len(va)), key=lambda i: (va[i], i))
    rows = [(i + 1, tr[i], va[i], va[i] - tr[i], i == best) for i in range(len(va))]
    return spark.createDataFrame(rows, "round int, train_logloss double, val_logloss double, gap double, "
                                       "is_best boolean")


# ---------------------------------------------------------------- PCA, preseason, selection, comparison

PCA_METRICS = ["team_avg", "team_era", "team_whip", "team_hr", "run_differential", "team_fpct"]


def team_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed team-seasons on the first two principal components of six strength metrics."""
    from pyspark.ml.feature import PCA, VectorAssembler
    from pennant.plans import season as PSE, standings as PS
    feats = PSE.build_season_features(spark, base_dir)
    lab = PS.labels(spark, base_dir).select("league", "season", "team", "final_rank")
    rows = feats.join(lab, ["league", "season", "team"], "inner").na.drop(subset=PCA_METRICS)
    rows = materialize(rows.select("league", "season", "team", "final_rank",
                                   *[F.col(m).cast("double").alias(m) for m in PCA_METRICS]))
    mom = rows.agg(*[F.avg(m).alias("m_" + m) for m in PCA_METRICS],
                   *[F.stddev_pop(m).alias("s_" + m) for m in PCA_METRICS]).collect()[0]
    z = rows.select("league", "season", "team", "final_rank", *[
        ((F.col(m) - F.lit(mom["m_" + m])) / F.lit(mom["s_" + m] or 1.0)).alias(m) for m in PCA_METRICS])
    vec = VectorAssembler(inputCols=PCA_METRICS, outputCol="_z").transform(z)
    pc = PCA(k=2, inputCol="_z", outputCol="_pc").fit(vec).pc.toArray()
    cols = []
    for j in range(2):
        load = list(pc[:, j])
        big = max(range(len(load)), key=lambda i: abs(load[i]))
        sign = 1.0 if load[big] >= 0 else -1.0
        cols.append(sum(F.col(m) * F.lit(sign * load[i]) for i, m in enumerate(PCA_METRICS)).alias(f"pc{j + 1}"))
    tier = F.when(F.col("final_rank") <= 3, "top").when(F.col("final_rank") <= 6, "middle").otherwise("bottom")
    return z.select("league", "season", "team", *cols, tier.alias("tier"))


def preseason_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold preseason probabilities from prior-season history alone."""
    cfg = V.preseason_config()
    table = training_table(spark, base_dir).where(F.col("postseason").isNotNull())
    first = S.first_values(table, ["league", "season", "team"], cfg.features + ["postseason"])
    rows = first.na.drop(subset=cfg.features)
    rows = rows.withColumns({"date": F.col("first_date"), "games_played_ratio": F.lit(0.0)})
    rows = materialize(rows)
    seasons = V.labelled_seasons(rows)
    _, oof = V.backtest(rows, seasons, cfg)
    return oof.select("league", "season", "team", F.col("postseason").cast("int").alias("postseason"), "prob")


def select_features(spark: SparkSession, base_dir: str, keep: int = 20, first_fold: int = FIRST_FOLD) -> DataFrame:
    """Per fold, the most important candidates chosen on the fold's training rows, then revalidated."""
    return choose_features(training_table(spark, base_dir), keep, first_fold)


def choose_features(table: DataFrame, keep: int = 20, first_fold: int = FIRST_FOLD,
                    candidates: list[str] = CANDIDATE_FEATURES, cfg: V.VoteConfig | None = None) -> DataFrame:
    """``season``, ``feature``, ``rank`` and ``test_auc`` of the ``keep`` features chosen in each fold."""
    spark, cfg = table.sparkSession, cfg or V.VoteConfig()
    rows = V.model_inputs(table, candidates)
    training = V.training_seasons(V.labelled_seasons(rows), V.labelled_seasons(rows, first_fold))
    stats = prep.fit_fold_standardizers(rows, candidates, training)
    trees = replace(cfg, features=list(candidates), weights={m: 1.0 for m in ("rf", "gbt_a", "gbt_b")})
    judges = V.fit_folds(rows, training, lambda _: trees, stats)
    chosen = {f: [name for name, _ in mean_importance(m)[:keep]] for f, m in judges.items()}
    models = V.fit_folds(rows, training, lambda f: replace(cfg, features=chosen[f]), stats)
    held_out = {f: [] for f in training}
    scored = V.score_folds(rows, held_out, lambda f, part: models[f].transform(part).select("season", "postseason", "prob"))
    auc = M.roc_auc(scored, ["season"], "postseason", "prob").select("season", F.col("auc").alias("test_auc"))
    ranks = spark.createDataFrame([(f, name, i) for f, names in chosen.items() for i, name in enumerate(names, 1)],
                                  "season int, feature string, rank int")
    return ranks.join(auc, "season", "left")


COMPARE_CONFIGS = {
    "baseline": {"lr": 0.25, "rf": 0.25, "gbt_a": 0.25, "gbt_b": 0.25},
    "all36": {"lr": 0.25, "rf": 0.25, "gbt_a": 0.25, "gbt_b": 0.25},
    "trees3": {"rf": 1 / 3, "gbt_a": 1 / 3, "gbt_b": 1 / 3},
    "lr_rf": {"lr": 0.4, "rf": 0.6},
    "lr_only": {"lr": 1.0},
}


def compare_configs(spark: SparkSession, base_dir: str, first_fold: int = FIRST_FOLD) -> DataFrame:
    """Feature sets and model presets on the same season folds, against the baseline."""
    return config_comparison(training_table(spark, base_dir), first_fold)


def config_comparison(table: DataFrame, first_fold: int = FIRST_FOLD, candidates: list[str] = CANDIDATE_FEATURES,
                      cfg: V.VoteConfig | None = None) -> DataFrame:
    """Mean fold metrics of every preset in ``COMPARE_CONFIGS`` and their difference from the baseline.

    Presets that re-weight the same four models share one fit per fold; only the full feature set needs
    fits of its own.
    """
    cfg = cfg or V.VoteConfig()
    features = list(dict.fromkeys([*candidates, *cfg.features]))
    rows = V.model_inputs(table, features)
    training = V.training_seasons(V.labelled_seasons(rows), V.labelled_seasons(rows, first_fold))
    stats = prep.fit_fold_standardizers(rows, features, training)

    def scores(configs: list[str], preset: V.VoteConfig) -> DataFrame:
        models = V.fit_folds(rows, training, lambda _: preset, stats)

        def combined(weights: dict) -> F.Column:
            return sum(F.lit(w) * F.col("prob_" + m) for m, w in weights.items()) / F.lit(sum(weights.values()))

        per_config = F.inline(F.array(*[F.struct(F.lit(n).alias("config"), combined(COMPARE_CONFIGS[n]).alias("prob"))
                                        for n in configs]))
        keys = ["league", "season", "date", "team", "games_played_ratio", "postseason"]
        return V.score_folds(rows, training, lambda f, part: models[f].model_probs(part).select(*keys, per_config))

    scored = scores([n for n in COMPARE_CONFIGS if n != "all36"], cfg).unionByName(
        scores(["all36"], replace(cfg, features=list(candidates))))
    per = V.fold_metrics(scored, ["config", "fold"])
    panel = scored.where("held_out").select("league", "season", "date", "team", "games_played_ratio", "config",
                                            F.col("prob").alias("score"), F.col("postseason").alias("label"))
    hits = reduce(DataFrame.unionByName, [
        EV.checkpoint_hits(panel.where(F.col("config") == n), [1.01]).groupBy("season").agg(F.avg("hits").alias("hits"))
        .select(F.lit(n).alias("config"), F.col("season").alias("fold"), "hits") for n in COMPARE_CONFIGS])
    agg = per.join(hits, ["config", "fold"], "left").groupBy("config").agg(
        F.avg("test_auc").alias("mean_test_auc"), F.avg("brier").alias("mean_brier"),
        F.avg("gap").alias("mean_gap"), F.avg("hits").alias("mean_hits"))
    # One row per config: a small table, so a window over all of it is cheap.
    everything = Window.partitionBy()
    out = materialize(agg).withColumns({
        "_ba": F.max(F.when(F.col("config") == "baseline", F.col("mean_test_auc"))).over(everything),
        "_bb": F.max(F.when(F.col("config") == "baseline", F.col("mean_brier"))).over(everything),
    })
    return out.select("config", "mean_test_auc", "mean_brier", "mean_gap", "mean_hits",
                      (F.col("mean_test_auc") - F.col("_ba")).alias("delta_auc"),
                      (F.col("mean_brier") - F.col("_bb")).alias("delta_brier"),
                      (F.col("mean_gap") < 0.10).alias("gap_ok"))


def model_search(spark: SparkSession, base_dir: str, splits: int = 5, out_dir: str | None = None) -> DataFrame:
    """Search the model candidates by AUC on held-out seasons and keep the winner.

    Up to ``splits`` labelled seasons are held out, the newest first, and each is judged by models of the
    seasons before it.  Returns the leaderboard; ``folds`` is the number of seasons a candidate was judged
    on before better ones displaced it.  The winner is refitted on all rows and saved under ``out_dir``.
    """
    train, last, features = sparse_split(spark, base_dir)
    rows = train.unionByName(last)
    # A split needs earlier seasons to train on.
    held_out = V.labelled_seasons(rows)[1:][-splits:][::-1]
    # Fitted many times on few rows: partitions as the vote's fits use them.
    rows = materialize(rows.repartition(max(1, -(-rows.count() // V.VoteConfig().partition_rows)), *prep.KEY)
                       .sortWithinPartitions(*prep.KEY))
    board = SE.search(rows, features, held_out, SE.SEARCH_SPACE)
    ranked = [(c + 1, SE.SEARCH_SPACE[c][0], json.dumps(SE.SEARCH_SPACE[c][1], sort_keys=True), folds, auc, place, place == 1)
              for place, (c, folds, auc) in enumerate(board, 1)]
    winner = SE.fit_candidate(*SE.SEARCH_SPACE[board[0][0]], rows, features)
    path = f"{out_dir or scratch_dir(spark, 'model-search')}/winner"
    if isinstance(winner, SP.SparseLogistic):
        winner.save(path)
    else:
        winner.write().overwrite().save(path)
    return spark.createDataFrame(ranked, "candidate int, model string, params string, folds int, mean_auc double, "
                                         "rank int, winner boolean")

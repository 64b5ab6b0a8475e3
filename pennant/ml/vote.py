"""The four-model qualification vote and its backtests.

One fit standardises the features with training statistics, weights the
rows, fits a ridge logistic regression, a random forest and two boosted-tree
models, and scores rows with the mean class-1 probability of the four.
Backtests repeat the fit per held-out season.  The trees of all folds grow
together, level by level in the same Spark jobs; the logistic regressions
are jobs of their own, so several run at once from a small thread pool.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.config import FINAL_FEATURES
from pennant.ml import prep
from pennant.ml import trees as T
from pennant.ml.logistic import Logistic, fit_logistic
from pennant.operators import metrics as M
from pennant.session import ensure_checkpoint_dir, materialize

LABEL = "postseason"
# Independent Spark jobs at the same time.
FOLDS_AT_ONCE = 8
# Rows that the folds fitted at the same time may hold together, as every fit keeps its rows in memory or on disk.
ROWS_AT_ONCE = 25_000_000
KEY = prep.KEY


@dataclass
class VoteConfig:
    """Model presets of the vote; the defaults are the shipped settings."""

    features: list[str] = field(default_factory=lambda: list(FINAL_FEATURES))
    weights: dict[str, float] = field(default_factory=lambda: {"lr": 0.25, "rf": 0.25, "gbt_a": 0.25,
                                                               "gbt_b": 0.25})
    lr_c: float = 0.1
    lr_scaled: bool = True
    rf_trees: int = 300
    rf_depth: int = 4
    rf_min_leaf: int = 20
    gbt_rounds: int = 40
    gbt_depth: int = 2
    gbt_rate: float = 0.1
    gbt_subsample: float = 0.6
    gbt_columns: float = 0.5
    gbt_a_min_leaf: int = 30
    gbt_b_min_leaf: int = 50
    seed: int = 42
    # Bagging and subsampling draw per partition, so the rows of a partition are part of the model.  A boosting
    # round is a few Spark jobs of one task per partition, so many small partitions cost more than they save.
    partition_rows: int = 50_000
    # From this many partitions on they grow instead, up to ``most_partition_rows``.
    partitions: int = 24
    most_partition_rows: int = 1_000_000

    def models(self) -> list[str]:
        return [m for m, w in self.weights.items() if w > 0]


def preseason_config() -> VoteConfig:
    """The preseason vote: boosters of 100 rounds at depth 2, forest depth 3, unscaled logistic, C = 0.5."""
    return VoteConfig(features=[f for f in FINAL_FEATURES if f.startswith("prev_")], lr_c=0.5,
                      lr_scaled=False, rf_depth=3, gbt_rounds=100)


@dataclass
class VoteModel:
    """A fitted vote: standardiser statistics, the models by name and the preset."""

    stats: list
    models: dict[str, Logistic | T.Ensemble]
    cfg: VoteConfig

    def _probs(self, df: DataFrame) -> DataFrame:
        """``df`` with the class-1 probabilities of the models as the struct ``_probs``."""
        feats = self.cfg.features
        columns = df.columns
        x = prep.apply_standardizer(df.selectExpr(*[f"`{c}` AS `_in_{c}`" for c in columns], *[f"`{f}`" for f in feats]), self.stats, feats)
        trees = [m for m in self.cfg.models() if m != "lr"]
        if trees:
            x = x.withColumn("_trees", T.probabilities([self.models[m] for m in trees], feats))
        probs = [(self.models[m].prob() if m == "lr" else F.col("_trees")[trees.index(m)]).alias(m) for m in self.cfg.models()]
        return x.withColumn("_probs", F.struct(*probs)).selectExpr(*[f"`_in_{c}` AS `{c}`" for c in columns], "_probs")

    def transform(self, df: DataFrame, out: str = "prob") -> DataFrame:
        """Add the vote's class-1 probability ``out`` to ``df``."""
        weights = self.cfg.weights
        total = sum(weights[m] for m in self.cfg.models())
        prob = sum(F.lit(weights[m]) * F.col("_probs")[m] for m in self.cfg.models())
        return self._probs(df).select(*df.columns, (prob / F.lit(total)).alias(out))

    def model_probs(self, df: DataFrame) -> DataFrame:
        """Add each model's class-1 probability as ``prob_<model>`` (for re-weighting the vote)."""
        return self._probs(df).select(*df.columns, *[F.col("_probs")[m].alias("prob_" + m) for m in self.cfg.models()])

    def losses(self, name: str, df: DataFrame) -> list[float]:
        """Mean log loss of labelled rows after each round of one of the boosted models."""
        x = prep.apply_standardizer(df, self.stats, self.cfg.features)
        return T.staged_losses(self.models[name], x, self.cfg.features, LABEL)

    def save(self, path: str) -> None:
        """Save the models and the standardiser statistics under ``path``."""
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        models = [(m, json.dumps(vars(f) if m == "lr" else f.to_dict())) for m, f in self.models.items()]
        spark.createDataFrame(models, "name string, model string").coalesce(1).write.mode("overwrite").parquet(f"{path}/models")
        spark.createDataFrame(self.stats, "feature string, median double, mean double, std double").write.mode(
            "overwrite").parquet(f"{path}/stats")


def load_vote(path: str, cfg: VoteConfig | None = None) -> VoteModel:
    """Reload a saved vote; it scores exactly as the fitted one did."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    stats = [r.asDict() for r in spark.read.parquet(f"{path}/stats").collect()]
    saved = {r["name"]: json.loads(r["model"]) for r in spark.read.parquet(f"{path}/models").collect()}
    models = {m: Logistic(**d) if m == "lr" else T.Ensemble.from_dict(d) for m, d in saved.items()}
    return VoteModel(stats, models, cfg or VoteConfig())


def model_inputs(table: DataFrame, features: list[str]) -> DataFrame:
    """The labelled rows with what fits and scores read: plans over fewer columns are made faster."""
    return table.where(F.col(LABEL).isNotNull()).select(*dict.fromkeys([*KEY, LABEL, "games_played_ratio", *features]))


def weighted_rows(train: DataFrame) -> DataFrame:
    """Labelled training rows with the forest, booster and logistic weights."""
    return prep.with_sample_weights(train).na.drop(subset=KEY)


def exact_weight(name: str) -> Column:
    """A weight rounded to a multiple of 2^-20.

    Sums of such weights are exact in any order up to billions of rows.  Sums of others differ in their
    last digits with the order in which tasks finish, which decides near ties between a forest's splits.
    """
    return F.round(F.col(name) * 2**20) / 2**20


def fit_vote(train: DataFrame, cfg: VoteConfig | None = None, stats: list[dict] | None = None) -> VoteModel:
    """Fit the vote on labelled training rows; pass their feature statistics if they are known."""
    return fit_votes([(train, cfg or VoteConfig(), stats)])[0]


def fit_votes(tasks: list[tuple[DataFrame, VoteConfig, list[dict] | None]]) -> list[VoteModel]:
    """Fit one vote per task of training rows, preset and statistics.

    The presets may differ in their features, but not in the number of them nor in their other settings.
    """
    cfg = tasks[0][1]
    ensure_checkpoint_dir(tasks[0][0].sparkSession)
    logistic, trees = "lr" in cfg.models(), set(cfg.models()) - {"lr"}

    def prepare(task: tuple[int, tuple]):
        i, (train, own, stats) = task
        stats, x, n = _fit_rows(train, own, stats)
        edges = T.bin_edges(x, own.features, KEY, n) if trees else None
        return stats, x, n, edges, _tree_rows(x, own, n, edges, i) if trees else None

    with ThreadPoolExecutor(max_workers=FOLDS_AT_ONCE) as pool, ThreadPoolExecutor(max_workers=2) as tree_pool:
        stats, rows, counts, edges, blocks = zip(*pool.map(prepare, enumerate(tasks)))
        # The kinds of models are independent, so their fits run as concurrent Spark jobs.
        fits = {}
        together = T.gather(list(blocks)) if trees else None
        try:
            if trees:
                fits = {names: tree_pool.submit(fit) for names, fit in _tree_fits(together, list(edges), cfg).items()}
            if logistic:
                fits["lr",] = pool.map(lambda x, n, task: [fit_logistic(
                    x, task[1].features, LABEL, "logistic_weight", ridge=1.0 / (cfg.lr_c * max(n, 1)))], rows, counts, tasks)
            fitted = {names: list(fit if names == ("lr",) else fit.result()) for names, fit in fits.items()}
        finally:
            if trees:
                together.unpersist()
    return [VoteModel(stats[i], {m: model for names, found in fitted.items() for m, model in zip(names, found[i])}, own)
            for i, (_, own, _) in enumerate(tasks)]


def _fit_rows(train: DataFrame, cfg: VoteConfig, stats: list[dict] | None) -> tuple[list[dict], DataFrame, int]:
    """The feature statistics, the standardised and weighted rows, and their number."""
    train = model_inputs(train, cfg.features)
    rows, labelled = weighted_rows(train), train.na.drop(subset=KEY)
    if stats is None:
        stats = [r.asDict() for r in prep.fit_standardizer(labelled, cfg.features).collect()]
    # Sums depend on the order of rows in their last digits, which could move a value across a tree's
    # split; statistics and weights are rounded above that.
    stats = [{k: float(f"{v:.9g}") if isinstance(v, float) else v for k, v in s.items()}
             for s in stats if s["feature"] in cfg.features]
    if not cfg.lr_scaled:
        # Unscaled presets only fill NULLs with the training medians.
        stats = [dict(r, mean=0.0, std=1.0) for r in stats]
    x = prep.apply_standardizer(rows, stats, cfg.features)
    x = x.select(*KEY, F.col(LABEL).cast("double").alias(LABEL),
                 *[exact_weight(w).alias(w) for w in ("forest_weight", "booster_weight", "logistic_weight")],
                 *cfg.features)
    return stats, x, labelled.count()


def _tree_rows(x: DataFrame, cfg: VoteConfig, n: int, edges: list, fit: int) -> RDD:
    """The rows as the tree models read them.

    Tree bagging and subsampling draw per partition, so rows are placed and ordered by their key: the same input
    and seed then give the same models whatever the upstream partitioning.
    """
    parts = max(1, min(-(-n // cfg.partition_rows), max(cfg.partitions, -(-n // cfg.most_partition_rows))))
    return T.to_blocks(x.repartition(parts, *KEY).sortWithinPartitions(*KEY), cfg.features, edges, LABEL, fit)


def _tree_fits(blocks: RDD, edges: list[list], cfg: VoteConfig) -> dict[tuple[str, ...], Callable[[], list[list[T.Ensemble]]]]:
    """The fits of the forests and of the boosters, which share their rounds, by the models they give."""
    fits: dict[tuple[str, ...], Callable] = {}
    width = len(cfg.features)
    if "rf" in cfg.models():
        fits["rf",] = lambda: [[forest] for forest in T.fit_forests(
            blocks, edges, cfg.rf_trees, cfg.rf_depth, cfg.rf_min_leaf, math.ceil(math.sqrt(width)), cfg.seed)]
    leaves = {m: leaf for m, leaf in (("gbt_a", cfg.gbt_a_min_leaf), ("gbt_b", cfg.gbt_b_min_leaf)) if m in cfg.models()}
    if leaves:
        fits[tuple(leaves)] = lambda: T.fit_boosters(
            blocks, edges, cfg.gbt_rounds, cfg.gbt_depth, cfg.gbt_rate, cfg.gbt_subsample, math.ceil(cfg.gbt_columns * width),
            list(leaves.values()), cfg.seed)
    return fits


FOLD_COLUMNS = ["season", "rows", "test_auc", "train_auc", "gap", "brier", "f1", "precision", "recall",
                "accuracy"]


def training_seasons(seasons: list[int], folds: list[int], earlier_only: bool = False) -> dict[int, list[int]]:
    """The seasons each held-out season's fit trains on: all others, or only the earlier ones."""
    return {f: [s for s in seasons if s < f or (s > f and not earlier_only)] for f in folds}


def folds_at_once(rows: DataFrame) -> int:
    """How many folds of ``rows`` to fit at the same time: fewer, the more rows there are."""
    return max(1, min(FOLDS_AT_ONCE, ROWS_AT_ONCE // max(1, rows.count())))


def fit_folds(table: DataFrame, training: dict[int, list[int]], cfg_of: Callable[[int], VoteConfig],
              stats: dict[int, list[dict]]) -> dict[int, VoteModel]:
    """One vote per held-out season, as many at the same time as ``ROWS_AT_ONCE`` allows."""
    folds, together = list(training), max(1, ROWS_AT_ONCE // max(1, table.count()))
    models: list[VoteModel] = []
    for i in range(0, len(folds), together):
        models += fit_votes([(table.where(F.col("season").isin(training[f])), cfg_of(f), stats[f]) for f in folds[i:i + together]])
    return dict(zip(folds, models))


def score_folds(rows: DataFrame, training: dict[int, list[int]],
                score: Callable[[int, DataFrame], DataFrame]) -> DataFrame:
    """Every fold's scores of its training and held-out rows, stacked; ``held_out`` tells them apart.

    ``score`` scores rows with a fold's model.  Metrics can then be taken of all folds in one job.
    """
    parts = [score(f, rows.where(F.col("season").isin(*seasons, f))).withColumns(
        {"fold": F.lit(f), "held_out": F.col("season") == f}) for f, seasons in training.items()]
    return materialize(reduce(DataFrame.unionByName, parts))


def fold_metrics(scored: DataFrame, by: list[str], score: str = "prob") -> DataFrame:
    """Test metrics, training AUC and their gap for each group of stacked fold scores."""
    test, train = scored.where("held_out"), scored.where("NOT held_out")
    kept = ["rows", "brier", "f1", "precision", "recall", "accuracy"]
    return (M.binary_metrics(test, by, LABEL, score).select(*by, *kept)
            .join(M.roc_auc(test, by, LABEL, score).select(*by, F.col("auc").alias("test_auc")), by, "left")
            .join(M.roc_auc(train, by, LABEL, score).select(*by, F.col("auc").alias("train_auc")), by, "left")
            .withColumn("gap", F.col("train_auc") - F.col("test_auc")))


def out_of_fold(scored: DataFrame) -> DataFrame:
    """The out-of-fold score columns of scored held-out rows."""
    return scored.select("season", "date", "league", "team", LABEL, "games_played_ratio", "prob")


def backtest(table: DataFrame, folds: list[int], cfg: VoteConfig | None = None, earlier_only: bool = False):
    """Fit and score one vote per fold; returns (fold metrics, out-of-fold scores).

    ``earlier_only`` trains each fold on earlier seasons only (walk-forward);
    otherwise on every other labelled season.
    """
    cfg = cfg or VoteConfig()
    rows = model_inputs(table, cfg.features)
    training = training_seasons(labelled_seasons(rows), folds, earlier_only)
    stats = prep.fit_fold_standardizers(rows, cfg.features, training)
    models = fit_folds(rows, training, lambda _: cfg, stats)
    scored = score_folds(rows, training, lambda f, part: models[f].transform(part).select(*KEY, LABEL, "games_played_ratio", "prob"))
    metrics = fold_metrics(scored, ["fold"]).withColumnRenamed("fold", "season").select(*FOLD_COLUMNS)
    return metrics, out_of_fold(scored.where("held_out"))


def labelled_seasons(table: DataFrame, first: int | None = None) -> list[int]:
    """Distinct labelled seasons (bounded metadata), optionally from ``first`` on."""
    rows = table.where(F.col(LABEL).isNotNull()).select("season").distinct().collect()
    seasons = sorted(r[0] for r in rows)
    return [s for s in seasons if first is None or s >= first]

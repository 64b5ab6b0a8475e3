"""Model preparation and the vote on a small table with a planted signal."""

import datetime as dt
import pathlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pennant.config import FINAL_FEATURES
from pennant.ml import prep
from pennant.ml import vote as V
from pennant.operators import metrics as M
from pennant.plans import models
from pennant.session import ensure_checkpoint_dir, local_path


def planted(spark, seasons=(2026, 2027, 2028, 2029), teams=10, days=12, seed=3):
    """A made-up training table whose label follows win_rate and rank."""
    rng = random.Random(seed)
    rows = []
    for s in seasons:
        strength = {f"t{i}": rng.random() for i in range(teams)}
        order = sorted(strength, key=lambda t: -strength[t])
        label = {t: int(order.index(t) < 5) for t in strength}
        for d in range(days):
            for t in strength:
                wr = min(1.0, max(0.0, strength[t] + rng.gauss(0, 0.15)))
                row = {f: rng.gauss(0, 1) for f in FINAL_FEATURES}
                row.update(league="L", season=s, date=dt.date(s, 4, 1) + dt.timedelta(days=d), team=t,
                           win_rate=wr, rank=float(order.index(t) + 1 + rng.choice([-1, 0, 1])),
                           games_played_ratio=(d + 1) / days, postseason=label[t])
                if rng.random() < 0.05:
                    row["win_rate"] = None  # odd row: a missing feature value
                rows.append(row)
    cols = ["league", "season", "date", "team", "games_played_ratio", "postseason"] + FINAL_FEATURES
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 "league string, season int, date date, team string, games_played_ratio double, "
                                 "postseason int, " + ", ".join(f"{f} double" for f in FINAL_FEATURES))


def test_medians_are_exact(spark):
    vals = [3.0, 1.0, 2.0, None, 4.0, 10.0, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = prep.feature_medians(df, ["x"]).first()["median"]
    assert got == float(np.median([v for v in vals if v is not None]))
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert prep.feature_medians(even, ["x"]).first()["median"] == 2.5


def test_sample_weights(spark):
    table = planted(spark)
    w = prep.sample_weights(table).collect()
    n = len(w)
    first = [r for r in w if r.season == 2026][0]
    last = [r for r in w if r.season == 2029][0]
    assert abs(first.recency_weight - 0.3) < 1e-12 and abs(last.recency_weight - 1.0) < 1e-12
    assert abs(sum(r.balanced_weight for r in w) - n) < 1e-6


def test_vote_recovers_planted_signal(spark):
    table = planted(spark)
    train = table.where(F.col("season") < 2029)
    test = table.where(F.col("season") == 2029)
    model = V.fit_vote(train)
    scored = model.transform(test).withColumnRenamed("postseason", "label").withColumnRenamed("prob", "score")
    probs = [r.score for r in scored.select("score").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    auc = M.roc_auc(scored, []).first().auc
    assert auc > 0.8


def test_backtest_folds_are_disjoint(spark):
    table = planted(spark, seasons=(2026, 2027, 2028))
    metrics, oof = V.backtest(table, [2027, 2028], earlier_only=True)
    rows = metrics.collect()
    assert sorted(r.season for r in rows) == [2027, 2028]
    assert {r.season for r in oof.select("season").distinct().collect()} == {2027, 2028}
    for r in rows:
        assert 0.0 <= r.test_auc <= 1.0 and abs(r.gap - (r.train_auc - r.test_auc)) < 1e-12


def test_same_rows_and_seed_give_same_scores_in_any_layout(spark):
    table = planted(spark, seasons=(2026, 2027))
    a = V.fit_vote(table.repartition(3)).transform(table).select("league", "season", "date", "team", "prob")
    b = V.fit_vote(table.repartition(7, "team")).transform(table).select("league", "season", "date", "team", "prob")
    got = {tuple(r[:4]): r[4] for r in a.collect()}
    for r in b.collect():
        assert abs(got[tuple(r[:4])] - r[4]) < 1e-9


def test_saved_vote_reloads_and_scores_identically(spark, tmp_path):
    table = planted(spark, seasons=(2026, 2027))
    model = V.fit_vote(table)
    model.save(str(tmp_path / "vote"))
    again = V.load_vote(str(tmp_path / "vote"))
    a = {tuple(r[:4]): r[4] for r in model.transform(table).select("league", "season", "date", "team", "prob").collect()}
    for r in again.transform(table).select("league", "season", "date", "team", "prob").collect():
        assert a[tuple(r[:4])] == r[4]


def test_team_pca_components_are_centred_and_uncorrelated(spark, sf01):
    from pennant.plans import models
    rows = models.team_pca(spark, sf01).toPandas()
    assert abs(rows.pc1.mean()) < 1e-9 and abs(rows.pc2.mean()) < 1e-9
    assert abs(np.corrcoef(rows.pc1, rows.pc2)[0, 1]) < 1e-6
    assert set(rows.tier) <= {"top", "middle", "bottom"}


def test_importance_laws(spark):
    from pennant.plans import models
    table = planted(spark, seasons=(2026, 2027))
    trees = V.VoteConfig(weights={"rf": 1.0, "gbt_a": 1.0, "gbt_b": 1.0})
    imp = models.tree_importance(V.fit_vote(table, trees), spark).collect()
    assert sorted(r.feature for r in imp) == sorted(FINAL_FEATURES)
    assert all(r.importance >= 0 for r in imp) and abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert sorted(r.rank for r in imp) == list(range(1, len(FINAL_FEATURES) + 1))
    for r in imp:
        want = next((p for p in ("prev", "dyn", "avg3yr", "trend") if r.feature.startswith(p + "_")), "current")
        assert r.family == want


def test_forecast_normalises_and_ranks_each_day(spark):
    from pennant.plans import models
    table = planted(spark, seasons=(2026, 2027, 2028))
    train = table.where(F.col("season") < 2028)
    score = table.where(F.col("season") == 2028).drop("postseason")
    out, _ = models.forecast(train, score)
    rows = out.toPandas()
    assert rows.prob_raw.between(0, 1).all()
    for _, day in rows.groupby(["league", "season", "date"]):
        expected = np.minimum(1.0, 5 * day.prob_raw / day.prob_raw.sum())
        assert np.allclose(day.prob_norm.values, expected.values, atol=1e-12)
        order = day.sort_values(["prob_norm", "team"], ascending=[False, True])
        assert list(order.pred_rank) == list(range(1, len(day) + 1))


def test_boosting_loss_curve_laws(spark, sf001):
    from pennant.plans import models
    rows = models.boosting_loss_curve(spark, sf001).collect()
    assert [r["round"] for r in rows] == list(range(1, 41))
    assert sum(r.is_best for r in rows) == 1
    assert all(r.train_logloss > 0 and r.val_logloss > 0 for r in rows)
    assert all(abs(r.gap - (r.val_logloss - r.train_logloss)) < 1e-12 for r in rows)


def test_learning_curve_laws(spark, sf001):
    from pennant.plans import models
    rows = sorted(models.learning_curve(spark, sf001).collect(), key=lambda r: r.step)
    train, _, _ = models.sparse_split(spark, sf001)
    sizes = [r.train_rows for r in rows]
    assert [r.step for r in rows] == list(range(1, 16))
    assert all(a <= b for a, b in zip(sizes, sizes[1:])) and sizes[-1] == train.count()
    assert all(r.train_logloss > 0 and r.val_logloss > 0 for r in rows)


def test_regression_reaches_the_minimum_in_few_passes(spark, monkeypatch):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pennant.ml import logistic
    passes = []
    one_pass = logistic._derivatives
    monkeypatch.setattr(logistic, "_derivatives", lambda *a: passes.append(1) or one_pass(*a))
    feats = ["win_rate", "rank", "games_behind"]
    table = planted(spark, seasons=(2026, 2027)).na.fill(0.5, ["win_rate"]).withColumn("w", 1 + F.col("games_played_ratio"))
    for penalty in ({"ridge": 0.05}, {"lasso": 0.02}):
        got = logistic.fit_logistic(table, feats, "postseason", "w", **penalty)
        want = LogisticRegression(labelCol="postseason", weightCol="w", regParam=sum(penalty.values()), standardization=False, tol=1e-12,
                                  elasticNetParam=float("lasso" in penalty), maxIter=1000).fit(VectorAssembler(inputCols=feats, outputCol="features").transform(table))
        assert np.allclose([got.intercept, *got.coefficients], [want.intercept, *want.coefficients], atol=1e-4)
    assert len(passes) < 40


def test_feature_statistics_store_no_rows(spark):
    folder = pathlib.Path(local_path(ensure_checkpoint_dir(spark)))
    before = set(folder.rglob("*"))
    df = spark.range(1, 1002).select((F.col("id") ** 3).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    x, y = sorted(prep.fit_standardizer(df, ["x", "y"]).collect())
    assert x["median"] == 501.0**3 and x["std"] == pytest.approx(df.agg(F.stddev_pop("x")).first()[0])
    assert (y["median"], y["mean"], y["std"]) == (0.0, 0.0, 1.0)
    assert set(folder.rglob("*")) == before


def test_model_rows_are_stored_by_column(spark, monkeypatch):
    rows = planted(spark, seasons=(2026,))
    monkeypatch.setattr(models.MT, "model_rows", lambda *_: rows)
    stored = models.model_rows(spark, "")
    assert stored.schema == rows.schema and sorted(stored.collect()) == sorted(rows.collect())
    assert all(f.endswith(".parquet") for f in stored.inputFiles()) and stored.inputFiles()

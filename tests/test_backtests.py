"""Backtests that compare models, features and stopping rules, on small made-up tables."""

import pytest
from pyspark.sql import functions as F
from test_models import planted

from pennant.config import FINAL_FEATURES, QUALIFYING_SLOTS
from pennant.ml import prep
from pennant.ml import vote as V
from pennant.operators import metrics as M
from pennant.plans import models

SMALL = V.VoteConfig(rf_trees=20, gbt_rounds=5)


@pytest.fixture(scope="module")
def table(spark):
    return planted(spark, seasons=(2026, 2027, 2028)).persist()


def test_fold_statistics_equal_those_of_each_fold(table):
    folds = V.training_seasons([2026, 2027, 2028], [2026, 2028])
    got = prep.fit_fold_standardizers(table, FINAL_FEATURES, folds)
    for fold, seasons in folds.items():
        want = {r["feature"]: r for r in prep.fit_standardizer(table.where(F.col("season").isin(seasons)), FINAL_FEATURES).collect()}
        assert len(got[fold]) == len(want)
        for s in got[fold]:
            for k in ("median", "mean", "std"):
                assert s[k] == pytest.approx(want[s["feature"]][k], abs=1e-12)


def test_chosen_features_are_informative_and_complete(table):
    rows = models.choose_features(table, keep=6, first_fold=2027, candidates=FINAL_FEATURES, cfg=SMALL).collect()
    for fold in (2027, 2028):
        chosen = {r["rank"]: r.feature for r in rows if r.season == fold}
        assert sorted(chosen) == list(range(1, 7)) and set(chosen.values()) <= set(FINAL_FEATURES)
        assert {chosen[1], chosen[2]} == {"rank", "win_rate"}  # the planted signal
        assert all(r.test_auc > 0.8 for r in rows if r.season == fold)


def test_baseline_of_compared_configs_equals_a_plain_backtest(table):
    rows = {r.config: r for r in models.config_comparison(table, 2027, FINAL_FEATURES[:8], SMALL).collect()}
    assert set(rows) == set(models.COMPARE_CONFIGS)
    base = rows["baseline"]
    assert base.delta_auc == 0 and base.delta_brier == 0
    plain = V.backtest(table, [2027, 2028], SMALL)[0].agg(F.avg("test_auc"), F.avg("brier"), F.avg("gap")).first()
    assert (base.mean_test_auc, base.mean_brier, base.mean_gap) == pytest.approx(tuple(plain), abs=1e-9)
    for r in rows.values():
        assert r.delta_auc == pytest.approx(r.mean_test_auc - base.mean_test_auc)
        assert r.gap_ok == (r.mean_gap < 0.1) and 0 <= r.mean_hits <= QUALIFYING_SLOTS

"""Ranking and threshold metrics on small panels, against brute-force definitions."""

import random

import numpy as np

from pennant.operators import evaluation as EV
from pennant.operators import metrics as M

EXAMPLE = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]


def panel(spark, pairs, season=2030):
    rows = [(season, y, s) for y, s in pairs]
    return spark.createDataFrame(rows, "season int, label int, score double")


def test_threshold_metrics_example(spark):
    r = M.binary_metrics(panel(spark, EXAMPLE), ["season"]).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 0, 1)
    assert r.accuracy == 0.75 and abs(r.precision - 2 / 3) < 1e-12 and r.recall == 1.0
    assert abs(r.f1 - 0.8) < 1e-12 and abs(r.brier - 0.13) < 1e-12


def test_auc_and_average_precision_examples(spark):
    assert abs(M.roc_auc(panel(spark, EXAMPLE), ["season"]).first().auc - 0.875) < 1e-12
    pr = M.pr_curve(panel(spark, EXAMPLE)).collect()
    assert abs(pr[0].average_precision - 0.8333333333333334) < 1e-12
    roc = {r.point: r for r in M.roc_curve(panel(spark, EXAMPLE)).collect()}
    assert roc[0].fpr == 0.0 and roc[0].tpr == 0.0 and abs(roc[0].auc - 0.875) < 1e-12
    assert sum(1 for r in roc.values() if r.op_point) == 1 and roc[2].op_point


def pairwise_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_with_many_ties(spark):
    rng = random.Random(1)
    pairs = [(int(rng.random() < 0.4), round(rng.random(), 2)) for _ in range(600)]
    pairs += [(1, 1.0), (0, 1.0), (0, 0.0)]  # odd rows at both ends of the score range
    got = M.roc_auc(panel(spark, pairs), ["season"]).first().auc
    assert abs(got - pairwise_auc(pairs)) < 1e-12
    curve_auc = M.roc_curve(panel(spark, pairs)).first().auc
    assert abs(curve_auc - pairwise_auc(pairs)) < 1e-12


def test_one_class_gives_null_auc(spark):
    assert M.roc_auc(panel(spark, [(1, 0.2), (1, 0.7)]), ["season"]).first().auc is None


def test_quantile_calibration_edges_match_numpy(spark):
    rng = random.Random(2)
    pairs = [(int(rng.random() < 0.5), rng.random()) for _ in range(997)]
    got = {r.bin: r for r in M.calibration(panel(spark, pairs)).collect()}
    scores = np.array([s for _, s in pairs])
    edges = np.percentile(scores, [10 * i for i in range(1, 10)])
    bins = (scores[:, None] > edges[None, :]).sum(axis=1)
    for b in range(10):
        sel = bins == b
        if sel.any():
            assert got[b].rows == int(sel.sum())
            assert abs(got[b].mean_score - scores[sel].mean()) < 1e-12


def test_histogram_closes_last_bin(spark):
    rows = M.score_histogram(panel(spark, [(0, 0.0), (0, 1.0), (1, 0.05), (1, 0.5)])).collect()
    got = {(r.label, r.bin): r.rows for r in rows}
    assert got == {(0, 0): 1, (0, 19): 1, (1, 1): 1, (1, 10): 1}


def test_mean_roc_grid(spark):
    rng = random.Random(4)
    rows = []
    for season in (2028, 2029):
        for _ in range(80):
            y = int(rng.random() < 0.5)
            rows.append((season, y, min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * y, 0.2)))))
    df = spark.createDataFrame(rows, "season int, label int, score double")
    grid = sorted(EV.mean_roc(df).collect(), key=lambda r: r.grid_point)
    assert len(grid) == 100 and grid[0].mean_tpr == 0.0 and grid[-1].mean_tpr == 1.0
    tprs = [r.mean_tpr for r in grid]
    assert all(a <= b + 1e-12 for a, b in zip(tprs, tprs[1:]))
    expected = []
    for season in (2028, 2029):
        pts = [(y, s) for se, y, s in rows if se == season]
        thr = sorted({s for _, s in pts}, reverse=True)
        P = sum(y for y, _ in pts)
        N = len(pts) - P
        fpr = [0.0] + [sum(1 for y, s in pts if y == 0 and s >= t) / N for t in thr]
        tpr = [0.0] + [sum(1 for y, s in pts if y == 1 and s >= t) / P for t in thr]
        expected.append(np.interp(np.linspace(0, 1, 100), fpr, tpr))
    mean = np.mean(expected, axis=0)
    for r in grid[1:-1]:
        assert abs(r.mean_tpr - mean[r.grid_point]) < 1e-6

"""Lookback and cutline features against a brute-force reading on small built panels."""

import datetime as dt
import random

from pennant.operators import daily as D
from pennant.operators import scores as S

SCHEMA = ("league string, season int, date date, team string, rank int, games int, wins int, losses int, "
          "win_rate double, games_behind double, recent10_wins int, recent10_losses int")


def brute(rows, days=30, n=20):
    out = {}
    for r in rows:
        lg, se, d, t, rk, g, w, l, wr = r[:9]
        same = [x for x in rows if x[0] == lg and x[1] == se and x[3] == t]
        old = [x for x in same if x[2] <= d - dt.timedelta(days=days)]
        then = max(old, key=lambda x: x[2]) if old else None
        delta = None if then is None or wr is None or then[8] is None else wr - then[8]
        rdelta = None if then is None or rk is None or then[4] is None else then[4] - rk
        prior = [x for x in same if g is not None and x[5] is not None and x[5] <= g - n]
        p = max(prior, key=lambda x: x[2]) if prior else None
        form = None
        if p is not None:
            dw, dl = w - p[6], l - p[7]
            form = dw / (dw + dl) if dw + dl != 0 else None
        day = [x for x in rows if x[0] == lg and x[1] == se and x[2] == d and x[4] == 5]
        cut = min(day, key=lambda x: x[3]) if day else None
        gb5 = None if cut is None else ((cut[6] - w) + (l - cut[7])) / 2
        w5 = None if cut is None else max(cut[6] - w, 0)
        out[(lg, se, d, t)] = (delta, rdelta, form, gb5, w5)
    return out


def make_rows(seed=7):
    rng = random.Random(seed)
    rows = []
    start = dt.date(2030, 3, 28)
    for lg in ("A", "B"):
        teams = [f"t{i}" for i in range(7)]
        rec = {t: [0, 0] for t in teams}
        day = start
        for _ in range(40):
            day += dt.timedelta(days=rng.choice([1, 1, 2, 3]))
            for t in teams:
                if rng.random() < 0.8:
                    rec[t][rng.random() < 0.5] += 1
            table = sorted(teams, key=lambda t: -(rec[t][0] / max(1, sum(rec[t]))))
            for pos, t in enumerate(table):
                w, l = rec[t]
                if rng.random() < 0.05:
                    continue  # odd row: a team missing from one day's table
                rank = None if rng.random() < 0.03 else min(pos + 1, 5 if pos in (4, 5) else pos + 1)
                wr = None if w + l == 0 else w / (w + l)
                rows.append((lg, 2030, day, t, rank, w + l, w, l, wr, 0.0, 0, 0))
    return rows


def test_lookbacks_and_cutline_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.league, r.season, r.date, r.team): (r.win_rate_delta_30d, r.rank_delta_30d, r.recent20_win_rate,
                                                   r.games_behind_5th, r.wins_to_5th)
           for r in D.build_daily_features(df).collect()}
    want = brute(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        g = got[k]
        for a, b in zip(g, v):
            assert (a is None and b is None) or abs(a - b) < 1e-12, (k, g, v)


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = make_rows(11)
    a = D.build_daily_features(spark.createDataFrame(rows, SCHEMA).repartition(1))
    shuffled = list(rows)
    random.Random(3).shuffle(shuffled)
    b = D.build_daily_features(spark.createDataFrame(shuffled, SCHEMA).repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_later_dates_never_change_earlier_rows(spark):
    rows = make_rows(5)
    cut = dt.date(2030, 5, 1)
    early = [r for r in rows if r[2] <= cut]
    full = D.build_daily_features(spark.createDataFrame(rows, SCHEMA)).where(f"date <= '{cut}'")
    part = D.build_daily_features(spark.createDataFrame(early, SCHEMA))
    assert full.exceptAll(part).count() == 0 and part.exceptAll(full).count() == 0


def test_standing_score_terms(spark):
    rows = [("A", 2030, dt.date(2030, 5, 1), "x", 1, 10, 7, 3, 0.7, 0.0, 6, 4),
            ("A", 2030, dt.date(2030, 5, 1), "y", None, 10, 3, 7, None, 4.0, 0, 0),
            ("A", 2030, dt.date(2030, 5, 1), "z", 10, 10, 0, 10, 0.0, None, 0, 10)]
    got = {r.team: r.standing_score for r in S.with_standing_score(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert abs(got["x"] - (0.42 * 1 + 0.28 * 0.7 + 0.20 * 1 + 0.10 * 0.6)) < 1e-12
    # rank NULL -> 0; win rate NULL -> 0; games behind at the day's max -> 0; no decided recent game -> b
    assert abs(got["y"] - 0.0) < 1e-12
    assert abs(got["z"] - 0.0) < 1e-12

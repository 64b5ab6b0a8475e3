"""Cell cleaning rules on small hand-made rows, odd cells included."""

import datetime as dt

from pyspark.sql import functions as F

from pennant.functions import cleaning as C


def one(spark, value, fn):
    return spark.createDataFrame([(value,)], "v string").select(fn(F.col("v")).alias("x")).first()["x"]


def test_numbers(spark):
    assert one(spark, " 5,432 ", C.to_int) == 5432
    assert one(spark, "56.7%", C.to_double) == 56.7
    assert one(spark, "-", C.to_double) is None
    assert one(spark, "", C.to_int) is None
    assert one(spark, "abc", C.to_int) is None
    assert one(spark, None, C.to_double) is None
    assert one(spark, "NaN", C.to_double) is None
    assert one(spark, "-2.5", C.to_double) == -2.5


def test_innings(spark):
    assert abs(one(spark, "123 1/3", C.innings) - 123.3333333333) < 1e-9
    assert abs(one(spark, "2/3", C.innings) - 0.6666666667) < 1e-9
    assert one(spark, "5.1", C.innings) == 5.1
    assert one(spark, "1,234 2/3", C.innings) > 1234.66
    assert one(spark, "-", C.innings) is None
    assert one(spark, "1/0", C.innings) is None


def test_dates(spark):
    assert one(spark, "20300415", C.to_date_lenient) == dt.date(2030, 4, 15)
    assert one(spark, "2030-04-15", C.to_date_lenient) == dt.date(2030, 4, 15)
    assert one(spark, "2030.04.15", C.to_date_lenient) == dt.date(2030, 4, 15)
    assert one(spark, "미정", C.to_date_lenient) is None
    assert one(spark, "2030-02-30", C.to_date_lenient) is None


def test_records(spark):
    df = spark.createDataFrame(
        [("6승1무3패", "5-1-2"), (None, "n/a"), ("3승", "0-0-0"), ("x", " 10-2-5 ")], "r string, h string")
    rec = C.record_counts("r", "recent")
    home = C.record_counts("h", "split")
    rows = df.select(*[v.alias("r_" + k) for k, v in rec.items()],
                     *[v.alias("h_" + k) for k, v in home.items()]).collect()
    assert (rows[0]["r_wins"], rows[0]["r_draws"], rows[0]["r_losses"]) == (6, 1, 3)
    assert rows[0]["r_win_rate"] == 0.6
    assert (rows[0]["h_wins"], rows[0]["h_draws"], rows[0]["h_losses"], rows[0]["h_win_rate"]) == (5, 1, 2, 0.625)
    assert (rows[1]["r_wins"], rows[1]["r_win_rate"], rows[1]["h_wins"], rows[1]["h_win_rate"]) == (0, 0.0, 0, 0.0)
    assert (rows[2]["r_wins"], rows[2]["r_losses"], rows[2]["r_win_rate"]) == (3, 0, 1.0)
    assert rows[2]["h_win_rate"] == 0.0
    assert (rows[3]["h_wins"], rows[3]["h_draws"], rows[3]["h_losses"]) == (10, 2, 5)


def test_streaks(spark):
    df = spark.createDataFrame([("2승",), ("1패",), ("1무",), (None,), ("3연승",)], "s string")
    kind, count = C.streak_parts("s")
    got = [(r[0], r[1]) for r in df.select(kind, count).collect()]
    assert got == [(1, 2), (-1, 1), (0, 1), (0, 0), (1, 3)]


def test_names_are_trimmed_and_composed(spark):
    decomposed = "\u1100\u1161"  # made up for the test: the syllable written as two jamo
    assert one(spark, "  " + decomposed + " ", C.clean_name) == "\uac00"


def test_alternative_readings(spark):
    assert abs(one(spark, "5.2", lambda c: C.innings(c, thirds_after_point=True)) - (5 + 2 / 3)) < 1e-12
    assert one(spark, "5.5", lambda c: C.innings(c, thirds_after_point=True)) == 5.5
    df = spark.createDataFrame([("5-1-2",), ("0-3-0",), ("n/a",)], "h string")
    rate = C.record_counts("h", "split", decided_only=True)["win_rate"]
    assert [r[0] for r in df.select(rate).collect()] == [5 / 7, None, None]

"""Nouns learnt from made-up titles."""

from pennant.operators.nouns import noun_counts

ENDINGS = ["", "은", "이", "에서", "에게"]


def test_a_noun_with_varied_endings_is_one_word(spark):
    nouns = ["선수", "감독", "구단", "야구장", "관중", "이번"]
    titles = [(f"{noun}{ending} Rockets",) for noun in nouns for ending in ENDINGS]
    titles += [("선수에서 다온",), ("소나기 은",), (None,), ("",), ("... 12",)]
    got = {r.noun: (r["count"], r.forms) for r in noun_counts(spark.createDataFrame(titles, "title string")).collect()}
    expected = {noun: (5, 5) for noun in nouns if noun != "이번"}
    assert got == expected | {"선수": (6, 5), "rockets": (30, 1), "다온": (1, 1), "소나기": (1, 1)}


def test_no_titles_give_no_nouns(spark):
    assert noun_counts(spark.createDataFrame([], "title string")).count() == 0

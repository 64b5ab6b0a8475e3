"""Column expressions that clean published text cells.

All functions but :func:`clean_name` return native Spark expressions, so
cleaning stays inside whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Date layouts of the posted standings date, tried in order.
POSTED_DATE_FORMATS = ["yyyyMMdd", "yyyy-MM-dd", "yyyy.MM.dd"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c) -> Column:
    """Drop thousands commas and percent signs, then outer spaces."""
    return F.trim(F.translate(_col(c), ",%", ""))


def to_double(c) -> Column:
    """A published number as a double; blank, '-' and junk give NULL.

    ``56.7%`` stays 56.7 (the percent keeps its scale).  NaN and infinity
    spellings are junk too, so no NaN ever enters a table.
    """
    v = number_text(c).try_cast("double")
    return F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(None).cast("double")).otherwise(v)


def to_int(c) -> Column:
    """A published count as an int; blank, '-' and junk give NULL."""
    return number_text(c).try_cast("int")


def to_date_lenient(c, formats=POSTED_DATE_FORMATS) -> Column:
    """Parse a date written in any of ``formats``; NULL when none fits."""
    s = F.trim(_col(c))
    parsed = [F.try_to_date(s, f) for f in formats]
    return F.coalesce(*parsed)


def innings(c, thirds_after_point: bool = False) -> Column:
    """Fractional innings as a double.

    ``'123 1/3'`` is 123.333..., ``'2/3'`` is 0.666..., any other text reads as
    a plain decimal (so ``'5.1'`` is 5.1) and ``'-'``, blank or junk is NULL.
    With ``thirds_after_point`` the box-score spelling ``'5.1'`` / ``'5.2'``
    means 5 1/3 and 5 2/3 innings.
    """
    s = F.trim(F.translate(_col(c), ",", ""))
    if thirds_after_point:
        pat = r"^(\d+)\.([012])$"
        thirds = F.regexp_extract(s, pat, 1).try_cast("double") + F.regexp_extract(s, pat, 2).try_cast("double") / 3
        return F.when(F.regexp_extract(s, pat, 0) != "", thirds).otherwise(innings(c))
    mixed = F.regexp_extract(s, r"^(\d+)\s+(\d+)/(\d+)$", 0) != ""
    frac = F.regexp_extract(s, r"^(\d+)/(\d+)$", 0) != ""
    whole = F.regexp_extract(s, r"^(\d+)\s+(\d+)/(\d+)$", 1).try_cast("double")
    num_m = F.regexp_extract(s, r"^(\d+)\s+(\d+)/(\d+)$", 2).try_cast("double")
    den_m = F.regexp_extract(s, r"^(\d+)\s+(\d+)/(\d+)$", 3).try_cast("double")
    num_f = F.regexp_extract(s, r"^(\d+)/(\d+)$", 1).try_cast("double")
    den_f = F.regexp_extract(s, r"^(\d+)/(\d+)$", 2).try_cast("double")
    return (
        F.when(mixed, whole + F.try_divide(num_m, den_m))
        .when(frac, F.try_divide(num_f, den_f))
        .otherwise(to_double(s))
    )


def record_counts(c, kind: str, decided_only: bool = False) -> dict[str, Column]:
    """Decode a win-draw-loss record into counts and a rate.

    ``kind='recent'`` reads ``'6승1무3패'`` (each count found on its own);
    ``kind='split'`` reads ``'5-1-2'`` (wins-draws-losses).  A NULL,
    unparseable or 0-0-0 record gives zeros and rate 0.  The rate counts
    draws: wins / (wins + draws + losses).  With ``decided_only`` the rate is
    wins / (wins + losses) and a record without a decided game (or one that
    cannot be read) gives a NULL rate, as the alternative blended model reads
    records.
    """
    s = F.coalesce(_col(c), F.lit(""))
    if kind == "recent":
        parts = [F.regexp_extract(s, rf"(\d+){mark}", 1) for mark in ("승", "무", "패")]
        w, d, l = [F.coalesce(p.try_cast("int"), F.lit(0)) for p in parts]
    elif kind == "split":
        t = F.trim(s)
        pat = r"^(\d+)-(\d+)-(\d+)$"
        ok = F.regexp_extract(t, pat, 0) != ""
        w, d, l = [
            F.when(ok, F.regexp_extract(t, pat, i).try_cast("int")).otherwise(F.lit(0))
            for i in (1, 2, 3)
        ]
        # A count too large for an int makes the whole record unparseable.
        bad = w.isNull() | d.isNull() | l.isNull()
        w, d, l = [F.when(bad, F.lit(0)).otherwise(x) for x in (w, d, l)]
    else:
        raise ValueError(f"unknown record kind {kind!r}")
    if decided_only:
        decided = w + l
        return {"wins": w, "draws": d, "losses": l, "win_rate": F.when(decided > 0, w / decided)}
    total = w + d + l
    rate = F.when(total > 0, w / total).otherwise(F.lit(0.0))
    return {"wins": w, "draws": d, "losses": l, "win_rate": rate}


def streak_parts(c) -> tuple[Column, Column]:
    """Streak direction (+1 win, -1 loss, 0 other) and its first integer (else 0)."""
    s = F.coalesce(_col(c), F.lit(""))
    kind = F.when(s.contains("승"), 1).when(s.contains("패"), -1).otherwise(0)
    count = F.coalesce(F.regexp_extract(s, r"(\d+)", 1).try_cast("int"), F.lit(0))
    return kind, count


def trim_name(c) -> Column:
    """Trim a display name (team names are otherwise kept byte for byte)."""
    return F.trim(_col(c))


@F.pandas_udf(StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")


def clean_name(c) -> Column:
    """Trim a person's name and bring it to Unicode NFC.

    Spark has no built-in Unicode normalisation, so this one step is an
    Arrow-batched pandas UDF; it runs only on the small player tables.
    """
    return F.trim(_nfc(_col(c)))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))

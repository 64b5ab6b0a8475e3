"""Combining two deliveries of the same page: extra columns, shared keys, unseen rows.

All three work on raw text, keys compared byte for byte within a
league-season, and are written as joins (left, semi, anti) so they spread
over the cluster like any other join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCOPE = ["league", "season"]


def choose_key(left: DataFrame, right: DataFrame) -> list[str]:
    """The best key both tables share: team alone for team tables, else (id, team), id, (name, team)."""
    both = set(left.columns) & set(right.columns)
    if "player_id" not in both and "player_name" not in both and "team" in both:
        return ["team"]
    for key in (["player_id", "team"], ["player_id"], ["player_name", "team"]):
        if set(key) <= both:
            return key
    raise ValueError("no shared key")


def merge_extra_columns(left: DataFrame, right: DataFrame, from_col: str,
                        scope: list[str] = SCOPE) -> DataFrame:
    """Add the right side's columns from ``from_col`` on that the left lacks, by the best key.

    Every left row is kept (once per match, with NULLs when unmatched).
    """
    key = scope + choose_key(left, right)
    rcols = right.columns
    extra = [c for c in rcols[rcols.index(from_col):] if c not in left.columns]
    return left.join(right.select(*key, *extra), key, "left").select(*left.columns, *extra)


def _null_safe(a: DataFrame, b: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return cond


def align_pair(basic: DataFrame, detail: DataFrame, key: list[str] | None = None,
               scope: list[str] = SCOPE) -> tuple[DataFrame, DataFrame]:
    """Cut both sides of each league-season to their shared keys, unless they share none.

    A NULL key part matches a NULL part.  Repeats are kept.
    """
    key = key or ["player_id", "team"]
    cols = scope + key
    kb = basic.select(*cols).distinct().alias("kb")
    kd = detail.select(*cols).distinct().alias("kd")
    shared = kb.join(kd, _null_safe(kb, kd, cols), "inner").select(*[F.col("kb." + c).alias(c) for c in cols])
    shared_scopes = shared.select(*scope).distinct()

    def cut(side: DataFrame) -> DataFrame:
        s = side.alias("s")
        sh = shared.alias("sh")
        kept = s.join(sh, _null_safe(s, sh, cols), "left_semi")
        untouched = side.join(shared_scopes, scope, "left_anti")
        return kept.unionByName(untouched)

    return cut(basic), cut(detail)


def append_unseen(base: DataFrame, supplement: DataFrame, key: list[str] | None = None,
                  scope: list[str] = SCOPE, order: list | None = None) -> DataFrame:
    """Every base row, plus the first supplement row of each key the base lacks.

    Rows are tagged by ``source``; the columns are those both tables share.
    """
    key = key or ["player_id", "team"]
    order = order or [F.col("list_pos").try_cast("int").asc_nulls_last(), F.col("player_name")]
    shared_cols = [c for c in base.columns if c in supplement.columns]
    unseen = supplement.join(base.select(*scope, *key).distinct(), scope + key, "left_anti")
    w = Window.partitionBy(*scope, *key).orderBy(*order)
    first = unseen.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
    return (base.select(F.lit("base").alias("source"), *shared_cols)
            .unionByName(first.select(F.lit("supplement").alias("source"), *shared_cols)))

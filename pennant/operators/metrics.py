"""Exact classification metrics over (group..., label, score) panels.

Threshold metrics are single aggregations.  Ranking metrics (AUC, ROC and
precision-recall curves, quantile edges) need running counts over the score
order.  A window over a whole group would put a group into one task, so the
running counts are built in two levels instead: rows collapse to one row per
distinct score, scores fall into fixed-width buckets, bucket totals get
running offsets (a small table, ``buckets`` rows per group), and running
counts inside a bucket are added to the bucket's offset.  The result is
exact and every step is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.session import materialize

# Fixed-width score buckets used to spread running counts over tasks.
SCORE_BUCKETS = 4096
LOG_LOSS_EPS = 1e-15


def _label(label: str) -> Column:
    return F.col(label).cast("long")


def binary_metrics(panel: DataFrame, group: list[str], label: str = "label", score: str = "score",
                   threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1, Brier and log loss per group.

    A row is predicted positive when score >= threshold.  Precision, recall
    and F1 are 0 when their divisor is 0.  Rows with a NULL label or score are
    left out.
    """
    rows = panel.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    y = _label(label)
    s = F.col(score).cast("double")
    pos = s >= threshold
    p = F.when(s < LOG_LOSS_EPS, F.lit(LOG_LOSS_EPS)).when(s > 1 - LOG_LOSS_EPS, F.lit(1 - LOG_LOSS_EPS)).otherwise(s)
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pos & (y == 1)).alias("tp"),
        F.count_if(pos & (y == 0)).alias("fp"),
        F.count_if(~pos & (y == 1)).alias("fn"),
        F.count_if(~pos & (y == 0)).alias("tn"),
        F.avg((s - y) * (s - y)).alias("brier"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    return agg.select(
        *group, "rows", "tp", "fp", "fn", "tn",
        ((tp + tn) / F.col("rows")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "brier", "log_loss",
    )


def score_counts(panel: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """One row per (group, distinct score ``s``) with its positive and negative counts."""
    rows = panel.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    y = _label(label)
    counts = rows.groupBy(*group, F.col(score).cast("double").alias("s")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(y == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    # The distinct-score table feeds several branches; compute it once.
    return materialize(counts)


def _bucket(s: Column, buckets: int, descending: bool) -> Column:
    b = F.floor(F.when(s < 0, 0.0).when(s > 1, 1.0).otherwise(s) * buckets)
    b = F.when(b >= buckets, buckets - 1).otherwise(b).cast("int")
    return (F.lit(buckets - 1) - b) if descending else b


def _over_group(group: list[str]) -> Window:
    # Used only on bucket tables, at most ``buckets`` rows per group.
    return Window.partitionBy(*group) if group else Window.partitionBy()


def running_counts(counts: DataFrame, group: list[str], value_cols: list[str], descending: bool,
                   buckets: int = SCORE_BUCKETS, bucket_col: str | None = None) -> DataFrame:
    """Running sums over the score order, exact and spread over tasks.

    Adds ``<c>_before`` (sum of ``c`` over scores strictly before ``s`` in
    the order), ``<c>_total`` (the group's sum of ``c``), ``order_no`` (1 +
    number of distinct scores before ``s``) and the bucket ``_b``.  The order
    is ascending or descending score.  Scores are expected in [0, 1]; for
    other ranges pass ``bucket_col``, a precomputed bucket that is
    non-decreasing in the order.
    """
    if bucket_col:
        df = counts.withColumnRenamed(bucket_col, "_b") if bucket_col != "_b" else counts
    else:
        df = counts.withColumn("_b", _bucket(F.col("s"), buckets, descending))
    sums = [F.sum(c).alias("_t_" + c) for c in value_cols] + [F.count(F.lit(1)).alias("_t_n")]
    tot = df.groupBy(*group, "_b").agg(*sums)
    wb = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    wall = _over_group(group)
    offsets = tot.select(
        *group, "_b",
        *[F.coalesce(F.sum("_t_" + c).over(wb), F.lit(0)).alias("_o_" + c) for c in value_cols],
        F.coalesce(F.sum("_t_n").over(wb), F.lit(0)).alias("_o_n"),
        *[F.sum("_t_" + c).over(wall).alias(c + "_total") for c in value_cols],
    )
    order = F.col("s").desc() if descending else F.col("s").asc()
    wi = Window.partitionBy(*group, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.select(
        "*",
        *[F.coalesce(F.sum(c).over(wi), F.lit(0)).alias("_i_" + c) for c in value_cols],
        F.coalesce(F.count(F.lit(1)).over(wi), F.lit(0)).alias("_i_n"),
    )
    out = inner.join(offsets, [*group, "_b"], "inner")
    return out.select(
        *[c for c in counts.columns if c not in ("_b", bucket_col)], "_b",
        *[(F.col("_o_" + c) + F.col("_i_" + c)).alias(c + "_before") for c in value_cols],
        *[F.col(c + "_total") for c in value_cols],
        (F.col("_o_n") + F.col("_i_n") + 1).alias("order_no"),
    )


def attach_group_values(df: DataFrame, group: list[str], values: dict[str, tuple[Column, str]]) -> DataFrame:
    """Attach group-wide aggregates to every row of a bucketed table.

    ``values`` maps an output name to (partial expression, "sum" | "max" |
    "min").  Aggregates are taken per (group, bucket) first, combined over the
    group's bucket rows by a window, and joined back on (group, bucket), so
    no row is ever paired with a whole group.
    """
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    part = df.groupBy(*group, "_b").agg(
        *[fns[how](expr).alias("_p_" + name) for name, (expr, how) in values.items()])
    w = _over_group(group)
    tot = part.select(*group, "_b", *[
        fns[how]("_p_" + name).over(w).alias(name) for name, (_, how) in values.items()])
    return df.join(tot, [*group, "_b"], "inner")


def attach_group_value(df: DataFrame, group: list[str], name: str, partial: Column,
                       how: str = "sum") -> DataFrame:
    """Attach one group-wide aggregate; see :func:`attach_group_values`."""
    return attach_group_values(df, group, {name: (partial, how)})


def roc_auc(panel: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group by mid-ranks: (sum of positive ranks - P(P+1)/2) / (P x N).

    NULL when a group has only one class.
    """
    counts = score_counts(panel, group, label, score)
    ranked = running_counts(counts, group, ["pos", "neg"], descending=False)
    below = F.col("pos_before") + F.col("neg_before")
    n_s = F.col("pos") + F.col("neg")
    mid = below.cast("double") + (n_s + 1) / 2.0
    agg = ranked.groupBy(*group).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * mid).alias("_rank_sum"),
    )
    p, n = F.col("positives"), F.col("negatives")
    pd = p.cast("double")
    auc = F.when((p > 0) & (n > 0), (F.col("_rank_sum") - pd * (pd + 1) / 2.0) / (pd * n))
    return agg.select(*group, "positives", "negatives", auc.alias("auc"))


def roc_points(panel: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """ROC points per group, one per distinct score in descending order (point 1, 2, ...).

    Columns: group, point, threshold, fpr, tpr, prev_fpr and prev_tpr (the
    point before in order, (0, 0) before point 1), ``_b`` and the group's P
    and N.  Point 0 is added by :func:`roc_curve`.
    """
    counts = score_counts(panel, group, label, score)
    run = running_counts(counts, group, ["pos", "neg"], descending=True)
    P, N = F.col("pos_total").cast("double"), F.col("neg_total").cast("double")
    return run.select(
        *group, "_b",
        F.col("order_no").cast("int").alias("point"),
        F.col("s").alias("threshold"),
        F.try_divide(F.col("neg_before") + F.col("neg"), N).alias("fpr"),
        F.try_divide(F.col("pos_before") + F.col("pos"), P).alias("tpr"),
        F.try_divide(F.col("neg_before").cast("double"), N).alias("prev_fpr"),
        F.try_divide(F.col("pos_before").cast("double"), P).alias("prev_tpr"),
        F.col("pos_total").alias("P"), F.col("neg_total").alias("N"),
    )


def roc_curve(panel: DataFrame, group: list[str] | None = None, label: str = "label",
              score: str = "score", op_threshold: float = 0.5) -> DataFrame:
    """ROC curve with trapezoid area and the operating point.

    The operating point is the row with the smallest threshold >= ``op_threshold``.
    """
    group = group or []
    pts = roc_points(panel, group, label, score)
    seg = (F.col("fpr") - F.col("prev_fpr")) * (F.col("tpr") + F.col("prev_tpr")) / 2.0
    pts = attach_group_values(pts, group, {
        "auc": (seg, "sum"),
        "_op": (F.when(F.col("threshold") >= op_threshold, F.col("threshold")), "min"),
    })
    curve = pts.select(
        *group, "point", "threshold", "fpr", "tpr", "auc",
        F.coalesce(F.col("threshold") == F.col("_op"), F.lit(False)).alias("op_point"),
    )
    origin = pts.groupBy(*group).agg(F.max("auc").alias("auc"), F.max("P").alias("P"),
                                     F.max("N").alias("N"))
    origin = origin.select(
        *group, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
        "auc", F.lit(False).alias("op_point"),
    )
    return curve.unionByName(origin)


def pr_curve(panel: DataFrame, group: list[str] | None = None, label: str = "label",
             score: str = "score") -> DataFrame:
    """Precision-recall curve with prevalence and average precision (sum of dR x P)."""
    group = group or []
    counts = score_counts(panel, group, label, score)
    run = running_counts(counts, group, ["pos", "neg"], descending=True)
    tp = F.col("pos_before") + F.col("pos")
    fp = F.col("neg_before") + F.col("neg")
    P = F.col("pos_total").cast("double")
    pts = run.select(
        *group, "_b",
        F.col("order_no").cast("int").alias("point"),
        F.col("s").alias("threshold"),
        (tp / (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), P).alias("recall"),
        F.try_divide(P, F.col("pos_total") + F.col("neg_total")).alias("prevalence"),
        F.try_divide(F.col("pos").cast("double"), P).alias("_dr"),
    )
    pts = attach_group_value(pts, group, "average_precision", F.col("_dr") * F.col("precision"), "sum")
    return pts.select(*group, "point", "threshold", "precision", "recall", "prevalence",
                      "average_precision")


def quantile_edges(counts: DataFrame, group: list[str], probs: list[float],
                   bucket_col: str | None = None) -> DataFrame:
    """Attach exact quantiles ``q0..`` of the score to every distinct-score row.

    ``counts`` has (group, s, cnt).  Quantiles interpolate linearly between
    neighbouring order statistics, as the usual percentile definition does.
    """
    run = running_counts(counts, group, ["cnt"], descending=False, bucket_col=bucket_col)
    start = F.col("cnt_before")
    end = F.col("cnt_before") + F.col("cnt")
    n = F.col("cnt_total")
    parts = {}
    for i, p in enumerate(probs):
        pos = F.lit(p) * (n - 1)
        for tag, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            parts[f"_{tag}{i}"] = (F.when((start <= k) & (k < end), F.col("s")), "max")
    run = attach_group_values(run, group, parts)
    for i, p in enumerate(probs):
        pos = F.lit(p) * (n - 1)
        run = run.withColumn(f"q{i}", F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (pos - F.floor(pos)))
    return run.drop(*parts)


def calibration(panel: DataFrame, bins: int = 10, strategy: str = "quantile", label: str = "label",
                score: str = "score", gap: float = 0.05) -> DataFrame:
    """Mean score against observed rate per score bin, flagging gaps of ``gap`` or more.

    A score's bin is the number of inner edges strictly below it, so bins
    close on the right and the minimum falls in bin 0.  Empty bins are
    omitted.  ``strategy`` is ``quantile`` (edges at score quantiles) or
    ``uniform`` (evenly spaced edges on [0, 1]).
    """
    counts = score_counts(panel, [], label, score).withColumn("cnt", F.col("pos") + F.col("neg"))
    s = F.col("s")
    inner = range(1, bins)
    if strategy == "quantile":
        counts = quantile_edges(counts, [], [i / bins for i in inner])
        edges = [F.col(f"q{i}") for i in range(len(inner))]
    elif strategy == "uniform":
        edges = [F.lit(i / bins) for i in inner]
    else:
        raise ValueError(strategy)
    b = sum((F.when(e < s, 1).otherwise(0) for e in edges), F.lit(0))
    agg = counts.withColumn("bin", b.cast("int")).groupBy("bin").agg(
        F.sum("cnt").alias("rows"),
        (F.sum(s * F.col("cnt")) / F.sum("cnt")).alias("mean_score"),
        (F.sum("pos") / F.sum("cnt")).alias("observed_rate"),
    )
    return agg.withColumn("gap_flag", F.abs(F.col("mean_score") - F.col("observed_rate")) >= gap)


def score_histogram(panel: DataFrame, bins: int = 20, density: bool = False, label: str = "label",
                    score: str = "score") -> DataFrame:
    """Score distribution on [0, 1] per label: bins closed on the left, the last also on the right."""
    rows = panel.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    s = F.col(score).cast("double")
    b = F.floor(s * bins)
    b = F.when(b >= bins, bins - 1).otherwise(b).cast("int")
    counts = rows.groupBy(F.col(label).cast("int").alias("label"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    per_label = counts.groupBy("label").agg(F.sum("rows").alias("_n"))
    share = F.col("rows") / F.col("_n")
    if density:
        share = share * bins
    return counts.join(per_label, "label").select("label", "bin", "rows", share.alias("share"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; NULL for fewer than two rows or a constant side."""
    den = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when((F.count(F.lit(1)) >= 2) & (den > 0), F.covar_pop(x, y) / den)

"""Following links from row to row to the end of their chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.session import materialize


def last_of_chain(links: DataFrame) -> DataFrame:
    """``node`` and the ``last`` node reached by following ``next`` from it.

    ``links`` has one row per ``node`` that has a ``next`` one, and no cycles.  Every round doubles the
    number of steps taken, so a chain of n links takes about log2(n) joins.
    """
    steps = materialize(links.select("node", F.col("next").alias("last")))
    while True:
        further = steps.select(F.col("node").alias("last"), F.col("last").alias("beyond"))
        moved = materialize(steps.join(further, "last", "left"))
        if moved.where(F.col("beyond").isNotNull()).isEmpty():
            return steps
        steps = moved.select("node", F.coalesce("beyond", "last").alias("last"))

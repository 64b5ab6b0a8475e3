"""Joins against lists of ids that are usually short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.session import materialize

# Rows of 8 to 16 bytes that are sent to every executor; longer lists are joined by shuffle.
BROADCAST_IDS = 2_000_000


def counted(ids: DataFrame, few: int = BROADCAST_IDS) -> DataFrame:
    """Distinct ids, marked for broadcast if at most ``few``; either way a join has the same result."""
    ids = materialize(ids.distinct())
    return F.broadcast(ids) if ids.count() <= few else ids

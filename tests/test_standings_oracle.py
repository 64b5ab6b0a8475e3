"""The standings jobs against reference SQL run in DuckDB on the sf0.01 tables."""

import pytest

from pennant.plans import  standings
from pennant.plans import standings_sql as Q

from frames import duck


def test_quarantine_matches_reference_sql(spark, sf01):
    got = standings.daily_quarantine(spark, sf01).toPandas()
    expected = duck(sf01).execute(Q.DAILY_QUARANTINE_SQL).df()
    assert len(got) == len(expected) and sorted(got.posted) == sorted(expected.posted)

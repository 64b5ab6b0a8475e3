"""Season tables of player records, assembled from stored record list pages.

A league's record list is spread over numbered pages, and every page may have been fetched
several times, sometimes as an error page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions import cleaning as C
from pennant.operators.stats import clean_cell

# Part of the url path by kind of list.
LIST_PATHS = {"batting": "/Record/Hitter/", "pitching": "/Record/Pitcher/"}
NAME_HEADER, TEAM_HEADER = "선수명", "팀명"
# Numbers are found under their names in capitals.
RECORD_NUMBERS = [("g", "int"), ("avg", "double"), ("pa", "int"), ("hr", "int"), ("ops", "double"), ("era", "double"),
                  ("ip", "ip"), ("so", "int"), ("whip", "double")]
RECORD_COLUMNS = ["league", "season", "kind", "player_id", "team", "player_name", "page_id", *[c for c, _ in RECORD_NUMBERS]]


def list_kind(url: str) -> Column:
    """The kind of record list a url names, NULL for other pages."""
    path = F.try_parse_url(F.col(url), F.lit("PATH"))
    return F.coalesce(*[F.when(path.contains(part), kind) for kind, part in LIST_PATHS.items()])


def cell_under(header: str) -> Column:
    """The row's cell under a header; NULL where the page has no such header or the row no such cell."""
    return F.get("cells", F.nullif(F.array_position("headers", F.lit(header)), F.lit(0)).cast("int") - 1)


def assemble_records(rows: DataFrame) -> DataFrame:
    """One row per player line of each league-season's batting and pitching lists.

    ``rows`` has the table rows of record list pages with their ``url``, ``page_id`` and ``fetched_at``.  The newest
    fetch of a url that yielded rows counts (then the larger page_id).  Pages follow each other by page number, then url; a player
    listed again for the same team is kept once, where first listed.  Rows without a player name are dropped.
    """
    def parameter(name: str) -> Column:
        return F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit(name))

    newest = F.max(F.struct("fetched_at", "page_id")).over(Window.partitionBy("url"))
    lists = (rows.withColumns({"kind": list_kind("url"), "league": parameter("league"), "season": parameter("season").try_cast("int"),
                               "page": parameter("page").try_cast("int"), "newest": newest})
             .where(F.struct("fetched_at", "page_id").eqNullSafe(F.col("newest")))
             .where(F.col("kind").isNotNull() & (F.col("league") != "") & F.col("season").isNotNull() & F.col("page").isNotNull()))
    cells = lists.select("league", "season", "kind", "player_id", C.trim_name(cell_under(TEAM_HEADER)).alias("team"),
                         cell_under(NAME_HEADER).alias("player_name"), "page_id", "page", "url", "row_no", "cells",
                         *[cell_under(c.upper()).alias(c) for c, _ in RECORD_NUMBERS])
    named = cells.withColumn("player_name", C.clean_name("player_name")).where(F.col("player_name") != "")
    player = ["league", "season", "kind", "player_id", F.when(F.col("player_id").isNull(), F.col("player_name")), "team"]
    place = F.row_number().over(Window.partitionBy(*player).orderBy("page", "url", "row_no", "cells"))
    return named.withColumn("place", place).where("place = 1").select(
        *RECORD_COLUMNS[:7], *[clean_cell(c, kind).alias(c) for c, kind in RECORD_NUMBERS])

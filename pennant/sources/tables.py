"""Readers for the raw tables, each with a declared schema.

Raw cells are read as text exactly as published; cleaning happens in the
ingest operators.  A table lives at ``<base_dir>/<name>.parquet`` (a file or a
folder of part files).  Declaring the schema keeps every run on the same types
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _text(*names: str) -> list[tuple[str, object]]:
    return [(n, StringType()) for n in names]


_STANDINGS_CELLS = _text(
    "rank", "team", "games", "wins", "losses", "draws", "win_rate", "games_behind",
    "recent_10", "streak", "home_record", "away_record",
)

SCHEMAS: dict[str, StructType] = {
    "standings_daily": _schema(
        ("league", StringType()), ("season", IntegerType()), ("posted", StringType()),
        *_STANDINGS_CELLS, ("fetched_at", TimestampType()),
    ),
    "standings_final": _schema(
        ("league", StringType()), ("season", IntegerType()), *_STANDINGS_CELLS,
    ),
    "team_batting": _schema(
        ("league", StringType()), ("season", IntegerType()),
        *_text("list_pos", "team", "avg", "g", "pa", "ab", "r", "h", "doubles", "triples", "hr",
               "tb", "rbi", "sac", "sf", "bb", "ibb", "hbp", "so", "gdp", "slg", "obp", "ops",
               "mh", "risp", "ph_ba"),
    ),
    "team_pitching": _schema(
        ("league", StringType()), ("season", IntegerType()),
        *_text("list_pos", "team", "era", "g", "w", "l", "sv", "hld", "wpct", "ip", "h", "hr",
               "bb", "hbp", "so", "r", "er", "whip"),
    ),
    "team_fielding": _schema(
        ("league", StringType()), ("season", IntegerType()),
        *_text("list_pos", "team", "g", "e", "pko", "po", "a", "dp", "fpct", "pb", "sb", "cs",
               "cs_pct"),
    ),
    "team_running": _schema(
        ("league", StringType()), ("season", IntegerType()),
        *_text("list_pos", "team", "g", "sba", "sb", "cs", "sb_pct", "oob", "pko"),
    ),
    "player_batting": _schema(
        ("league", StringType()), ("season", IntegerType()),
        *_text("list_pos", "player_id", "player_name", "team", "avg", "g", "pa", "ab", "r", "h",
               "doubles", "triples", "hr", "tb", "rbi", "sac", "sf", "bb", "hbp", "so", "obp",
               "slg", "ops"),
    ),
    "player_batting_detail": _schema(
        ("league", StringType()), ("season", IntegerType()),
        *_text("list_pos", "player_id", "player_name", "team", "avg", "xbh", "go", "ao", "go_ao",
               "gw_rbi", "bb_k", "p_pa", "isop", "xr", "gpa"),
    ),
    "player_pitching": _schema(
        ("league", StringType()), ("season", IntegerType()),
        *_text("list_pos", "player_id", "player_name", "team", "era", "g", "w", "l", "sv", "hld",
               "wpct", "ip", "h", "hr", "bb", "hbp", "so", "r", "er", "whip"),
    ),
    "roster_files": _schema(("file_id", LongType()), ("path", StringType()), ("body", BinaryType())),
    "roster_feed": _schema(
        ("fetch_id", LongType()), ("league", StringType()), ("season", IntegerType()),
        ("fetched_at", TimestampType()), ("payload", StringType()),
    ),
    "stored_pages": _schema(
        ("page_id", LongType()), ("url", StringType()), ("fetched_at", TimestampType()),
        ("html", StringType()),
    ),
}

RAW_TABLES = list(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, columns in declared order."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return df.select(*schema.fieldNames())


def read_any(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table as stored (used for inventories of tables without a declared schema)."""
    if name in SCHEMAS:
        return read_raw(spark, base_dir, name)
    return spark.read.parquet(table_path(base_dir, name))

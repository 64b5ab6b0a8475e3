"""One table delivered as CSV files in season folders.

Deliveries lie in several folder layouts, encodings and column orders.  One pass over the files finds each
file's encoding and header; the first layout that holds a league-season gives all of its files, and one
scan per encoding and header reads them.  Seasons without files are absent from the result.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.sources.roster import decode_text


def season_files(spark: SparkSession, root: str, file_names: str = "*.csv") -> DataFrame:
    """``path``, ``header`` and ``encoding`` of every file below ``root`` whose name fits the glob ``file_names``."""
    # Spark 4 knows the Korean MS949 code page only with the legacy Java charsets enabled.
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", file_names).text(root).select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
        (F.col("_metadata.file_block_start") == 0).alias("first_block"), F.monotonically_increasing_id().alias("line"), "value")
    # Lines are numbered in file order within a block, so the header is the first line of the first block.
    return lines.groupBy("path").agg(
        F.min_by(decode_text(F.col("value").cast("binary")), F.when(F.col("first_block"), F.col("line"))).alias("header"),
        F.when(F.every(F.is_valid_utf8("value")), "UTF-8").otherwise("MS949").alias("encoding"))


def scan_seasons(spark: SparkSession, root: str, layouts: list[str], file_names: str = "*.csv") -> DataFrame:
    """Rows of all league-seasons below ``root``, with ``league`` and ``season`` from the file's path.

    ``layouts`` are regular expressions, in order of precedence, that find a path's league (group 1) and
    season (group 2).  All values are text; a column that a file lacks is null in its rows.  A folder in
    which no file fits gives an error.
    """
    # One row per file: as many as there are delivered seasons.
    files = season_files(spark, root, file_names).collect()
    chosen: dict[tuple[str, str], tuple[int, list]] = {}
    for file in files:
        for place, layout in enumerate(layouts):
            found = re.search(layout, file.path)
            if found:
                best, held = chosen.get(found.groups(), (len(layouts), []))
                if place <= best:
                    chosen[found.groups()] = (place, [*(held if place == best else []), (layout, file)])
                break
    scans = defaultdict(list)
    for _, held in chosen.values():
        for layout, file in held:
            scans[layout, file.encoding, file.header].append(file.path)
    if not scans:
        raise FileNotFoundError(f"no season files below {root}")

    def scan(layout: str, encoding: str, header: str, paths: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(name.strip(), T.StringType()) for name in next(csv.reader([header]))])
        rows = spark.read.schema(schema).option("header", "true").option("encoding", encoding).csv(sorted(paths))
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        return rows.select(F.regexp_extract(path, layout, 1).alias("league"),
                           F.regexp_extract(path, layout, 2).cast("int").alias("season"), *schema.fieldNames())

    parts = [scan(*key, paths) for key, paths in sorted(scans.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

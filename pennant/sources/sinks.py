"""Sinks: season-partitioned tables, missing-partition backfill and keyed upserts.

Tables are written as Parquet partitioned by season (and league where whole
league-seasons are replaced), with dynamic partition overwrite so a job
replaces only the partitions it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.session import materialize


def write_by_season(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("season",)) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions present."""
    # Rebalance on the partition columns: few files per partition, and adaptive
    # execution splits a partition that holds far more rows than the others.
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder or file exists at ``path``."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table of part files) rather than a single file."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def backfill_missing(cleaned: DataFrame, store_path: str, key: tuple[str, ...] = ("league", "season")) -> DataFrame:
    """Append the ``key`` partitions of ``cleaned`` that the store lacks; return rows appended per key.

    Stored partitions are neither re-read beyond their keys nor changed.  A
    second run finds nothing missing and appends nothing.
    """
    spark = cleaned.sparkSession
    key = list(key)
    if table_exists(spark, store_path):
        stored = spark.read.parquet(store_path).select(*key).distinct()
        missing = cleaned.join(stored, key, "left_anti")
    else:
        missing = cleaned
    missing = materialize(missing)
    counts = materialize(missing.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")))
    # One file for each key, not one from every task.
    missing.hint("rebalance", *key).write.mode("append").partitionBy(*key).parquet(store_path)
    return counts


def upsert(store: DataFrame, delivery: DataFrame, key: list[str], digits: int = 4) -> DataFrame:
    """Merge a partial delivery into stored rows by ``key``.

    Delivered columns overwrite stored values of delivered keys, even with
    NULL, rounded half to even to ``digits``; other columns keep stored
    values (NULL for new keys); stored keys not delivered stay unchanged.
    Applying the same delivery twice gives the same table.
    """
    supplied = [c for c in delivery.columns if c not in key]
    d = delivery.select(*key, *[F.bround(F.col(c).cast("double"), digits).alias("_d_" + c) for c in supplied],
                        F.lit(True).alias("_delivered"))
    merged = store.join(d, key, "full")
    cols = []
    for f in store.schema.fields:
        c = f.name
        if c in key:
            cols.append(F.col(c))
        elif c in supplied:
            cols.append(F.when(F.col("_delivered"), F.col("_d_" + c)).otherwise(F.col(c)).cast(f.dataType).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def _versions(spark: SparkSession, store_path: str) -> list[int]:
    """Numbers of the complete versions of a store, oldest first."""
    fs, folder = _fs_path(spark, f"{store_path}/_versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n) for n in names if table_exists(spark, f"{store_path}/_versions/{n}/_SUCCESS"))


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The newest complete version of a store that :func:`upsert_table` maintains, or the table it began with."""
    versions = _versions(spark, store_path)
    return spark.read.parquet(f"{store_path}/_versions/{versions[-1]}" if versions else store_path)


def upsert_table(spark: SparkSession, store_path: str, delivery: DataFrame, key: list[str],
                 digits: int = 4) -> DataFrame:
    """Merge the delivery into the stored table at ``store_path``; return the new table.

    The merged table becomes a new version beside the earlier ones, which stay as they are, so a run that
    stops midway changes nothing for readers.  Read the store with :func:`read_store`.
    """
    number = max(_versions(spark, store_path), default=0) + 1
    merged = upsert(read_store(spark, store_path), delivery, key, digits)
    merged.write.mode("overwrite").parquet(f"{store_path}/_versions/{number}")
    return read_store(spark, store_path)


def write_and_read(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("season",)) -> DataFrame:
    """Write ``df`` as a season-partitioned table and return the stored table, columns in ``df``'s order."""
    cols = df.columns
    write_by_season(df, path, partition_cols)
    return df.sparkSession.read.parquet(path).select(*cols)

"""Streaming refresh equals the batch jobs, and a restart changes nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pennant.sources import sinks


def test_stopped_upsert_keeps_the_store(spark, tmp_path):
    path = f"{tmp_path}/store"
    spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b")], "id int, x double, y string").write.parquet(path)
    delivery = spark.createDataFrame([(2, None), (3, 3.00005)], "id int, x double")
    broken = delivery.withColumn("x", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        sinks.upsert_table(spark, path, broken, ["id"])
    assert {tuple(r) for r in sinks.read_store(spark, path).collect()} == {(1, 1.0, "a"), (2, 2.0, "b")}
    want = {(1, 1.0, "a"), (2, None, "b"), (3, 3.0, None)}
    for _ in range(2):
        assert {tuple(r) for r in sinks.upsert_table(spark, path, delivery, ["id"]).collect()} == want

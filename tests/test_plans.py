"""Plan shape of the feature pipeline: native expressions, no Cartesian products, no single-task exchanges."""

import re

from pennant.plans import model_tables, standings


def plan_text(df) -> str:
    df._jdf.queryExecution().executedPlan()
    return df._jdf.queryExecution().simpleString()


def test_training_table_plan_is_native_and_partitioned(spark, sf001):
    plan = plan_text(model_tables.build_training_table(spark, sf001))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|PythonUDF", plan)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert "SinglePartition" not in plan


def test_daily_features_shuffle_twice_and_prune_columns(spark, sf001):
    plan = plan_text(standings.D.build_daily_features(standings.clean_daily(spark, sf001)))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2
    assert any("team" in e for e in exchanges) and any("date" in e for e in exchanges)
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "recent_10" not in scan and "home_record" not in scan

"""Physical plans stay on the JVM and never pair every row with every row."""

from pyspark.sql import functions as F

from questline import jobs
from questline.operators.checks import orphans_by_child

JOB_NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == "questline.jobs"]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_no_python_evaluation_or_all_pairs_joins(spark, small_dir):
    for name in JOB_NAMES:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert not [f for f in FORBIDDEN if f in plan], name


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = jobs.metric_net_revenue(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("local_amount" not in line and "payment_method" not in line for line in scan)


def test_small_calendars_are_broadcast(spark, small_dir):
    plan = jobs.sessions_enriched(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2


def test_references_are_counted_before_they_are_looked_up(spark):
    child = spark.createDataFrame([("1",), ("1",), ("x",), ("x",), (None,)], "title_id string")
    parent = spark.range(3).select(F.col("id").cast("string").alias("title_id"))  # small enough to be broadcast
    found = orphans_by_child(child, "child", [("title_id", parent, "titles", "title_id")])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join ") < plan.index("count(1) AS violating_rows")
    assert [(r.orphan_value, r.violating_rows) for r in found.collect()] == [("x", 2)]

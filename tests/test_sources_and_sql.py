"""Typed CSV reading, schema drift, SQL views over the tables and the metric service."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from questline import jobs
from questline.plans import metrics
from questline.plans.warehouse import Warehouse
from questline.schemas import RAW_DDL
from questline.session import INPUT_PER_PARTITION, spread_shuffles
from questline.sources import SchemaDriftError, check_schema, read_typed_csv


def test_typed_csv_keeps_padding_and_reads_empty_as_null(spark):
    # Made-up rows in the loaders' CSV layout: header, CRLF line ends, True/False, quoted commas.
    text = ("release_id,title_id,app_version,released_at,release_type,release_notes,dev_days_estimated,"
            "dev_days_actual,qa_bug_count,is_rollback,_loaded_at\r\n"
            'R1,T1,1.0,2026-01-02 03:04:05,major,"  fixes, and more  ",10,,3,True,2026-01-03 00:00:00\r\n'
            "R2,T1,1.1,2026-02-02 03:04:05,hotfix,,0,2,,False,2026-02-03 00:00:00\r\n")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "releases.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    rows = read_typed_csv(spark, path, RAW_DDL["releases"]).orderBy("release_id").collect()
    assert rows[0].release_notes == "  fixes, and more  " and rows[0].dev_days_actual is None
    assert rows[0].is_rollback is True and rows[1].is_rollback is False
    assert rows[1].release_notes is None and rows[1].qa_bug_count is None
    assert str(rows[0].released_at) == "2026-01-02 03:04:05"
    # A header that names other columns fails the read.
    bad = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bad.csv")
    with open(bad, "w", newline="") as f:
        f.write(text.replace("qa_bug_count", "bug_count"))
    with pytest.raises(Exception):
        read_typed_csv(spark, bad, RAW_DDL["releases"]).collect()


def test_schema_drift_is_rejected(spark):
    from pyspark.sql.types import StructType
    declared = StructType.fromDDL(RAW_DDL["platforms"])
    with pytest.raises(SchemaDriftError):
        check_schema(StructType.fromDDL("platform string, platform_family string"), declared, "platforms")
    with pytest.raises(SchemaDriftError):
        check_schema(StructType.fromDDL("platform string, platform_family string, storefront_fee_rate double"),
                     declared, "platforms")
    with pytest.raises(SchemaDriftError):
        check_schema(StructType.fromDDL(RAW_DDL["platforms"] + ", extra int"), declared, "platforms")


def test_published_views_answer_sql(spark, small_dir):
    w = Warehouse(spark, small_dir)
    w.publish()
    got = spark.sql("SELECT title_id, count(*) AS n FROM session_fact GROUP BY title_id").orderBy("title_id").collect()
    want = w.session_fact.groupBy("title_id").count().orderBy("title_id").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_metric_service_filters_and_grains(spark, small_dir):
    w = Warehouse(spark, small_dir)
    facts = {metrics.SESSIONS: w.session_fact, metrics.TRANSACTIONS: w.transaction_fact}
    got = metrics.query_metrics(facts, ["net_revenue", "paying_players"], ["title_id"], "quarter",
                                where={"transaction_type": ["iap", "refund"]})
    tx = w.transaction_fact.where(F.col("transaction_type").isin("iap", "refund"))
    want = tx.groupBy("title_id", F.trunc("transaction_date", "quarter").alias("metric_time__quarter")).agg(
        F.sum("net_amount_usd").alias("net_revenue"),
        F.countDistinct(F.when(F.col("net_amount_usd") > 0, F.col("player_id"))).alias("paying_players"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    with pytest.raises(ValueError):
        metrics.query_metrics(facts, ["no_such_metric"])
    with pytest.raises(ValueError):
        metrics.query_metrics(facts, ["payer_conversion_rate"], ["network_type"])
    by_network = metrics.query_metrics(facts, ["session_count", "play_minutes"], ["network_type"], "month")
    assert by_network.count() == w.session_fact.select("network_type", F.trunc("session_date", "month")).distinct().count()


def test_cross_fact_metric_keeps_groups_of_either_fact(spark, small_dir):
    df = jobs.metric_payer_conversion_rate(spark, small_dir)
    tx_keys = jobs.metric_net_revenue(spark, small_dir).select("title_id", "metric_time__month")
    se_keys = jobs.metric_session_count(spark, small_dir).select("title_id", "metric_time__month")
    assert df.count() == tx_keys.union(se_keys).distinct().count()
    assert all(r.payer_conversion_rate is None or r.payer_conversion_rate >= 0 for r in df.collect())


def test_contract_report_names_missing_extra_and_null_keys(spark):
    from questline.operators.checks import ContractViolation, contract_report, enforce_contract
    ddl = "id string, amount decimal(12,2), day date"
    df = spark.createDataFrame([("a", 1.5, "x"), (None, 2.0, "y")], "id string, amount double, note string")
    row = contract_report(df, "t", ddl, "id").first()
    assert (row.missing_columns, row.extra_columns, row.null_key_rows, row.passed) == ("amount,day", "note", 1, False)
    good = spark.createDataFrame([("a", Decimal("1.00"), None)], ddl)
    assert contract_report(good, "t", ddl, "id").first().passed is True
    with pytest.raises(ContractViolation):
        enforce_contract(df, "t", ddl, "id")
    enforce_contract(good, "t", ddl, "id")


def test_larger_inputs_start_with_more_shuffle_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    try:
        found = []
        for size in (1 << 20, 100 * INPUT_PER_PARTITION, 50 * INPUT_PER_PARTITION):
            spread_shuffles(spark, size)
            found.append(spark.conf.get(name, None))
        assert found == [None, "100", "100"]
    finally:
        spark.conf.unset(name)


def test_typed_csv_takes_times_as_declared_and_nothing_near(spark, tmp_path):
    def read(text):
        (tmp_path / "times.csv").write_text(f"id,at\na,{text}\n")
        return read_typed_csv(spark, str(tmp_path / "times.csv"), "id string, at timestamp_ntz")

    assert [str(read(t).first().at) for t in ("2026-01-02 03:04:05", "2026-01-02 03:04:05.25", '""')] == [
        "2026-01-02 03:04:05", "2026-01-02 03:04:05.250000", "None"]
    for text in ("2026-01-02", "2026-01-02T03:04:05", "2026-02-30 03:04:05", "2026-01-02 03:04:05.1234567", " 2026-01-02 03:04:05"):
        with pytest.raises(Exception, match="not a time"):
            read(text).collect()

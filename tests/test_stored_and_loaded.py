"""Versioned tables, CSV loading, published checks and forecasts on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from questline.config import Config
from questline.plans.churn import churn_forecast
from questline.plans.concurrency import peak_concurrent_players
from questline.plans.published import CATEGORIES, PUBLISHED_KEYS, REFERENCES, published_table_checks, required_columns
from questline.sources.csv_tables import CsvLoadError, column_profile, load_csv_tables
from questline.sources.versions import latest_path, store_version

AS_OF = Config().as_of_date


def test_a_failed_write_or_check_leaves_the_old_version(spark, tmp_path):
    root = str(tmp_path / "table")
    store_version(spark.range(3), root)

    def refuse(staged):
        raise ValueError(f"{staged.count()} rows refused")

    with pytest.raises(ValueError, match="5 rows refused"):
        store_version(spark.range(5), root, check=refuse)
    with pytest.raises(Exception):
        store_version(spark.range(5).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), root)
    assert spark.read.parquet(latest_path(spark, root)).count() == 3 and os.listdir(root) == ["v000001"]
    assert store_version(spark.range(5), root).count() == 5
    assert latest_path(spark, root).endswith("v000002")


def test_csv_text_survives_and_a_bad_table_stores_nothing(spark, tmp_path):
    name = '" padded, ""quoted""\nÜber\ttwo lines "'
    good = f"sku_id,title_id,sku_name,sku_category,price_usd,is_active,first_available_date\nS1,T1,{name},cosmetic,1.25,True,2025-01-31\nS2,,,,,False,\n"
    (tmp_path / "skus.csv").write_text(good)
    (tmp_path / "platforms.csv").write_text("platform,platform_family,storefront_fee_rate\nsteam,pc,0.300\n")
    root = str(tmp_path / "out")
    rows = {(r.table_name, r.column_name): r for r in load_csv_tables(spark, str(tmp_path), root, ("skus", "platforms")).collect()}
    assert tuple(rows["skus", "price_usd"])[2:] == ("decimal(10,2)", 2, 1, 1)
    stored = spark.read.parquet(latest_path(spark, os.path.join(root, "skus"))).orderBy("sku_id").collect()
    assert stored[0].sku_name == ' padded, "quoted"\nÜber\ttwo lines ' and stored[1].sku_name is None
    for bad in ("platform,platform_family\nsteam,pc\n", "platform,platform_family,storefront_fee_rate\nsteam,pc,much\n",
                "platform,platform_family,storefront_fee_rate,more\nsteam,pc,0.300,1\n"):
        (tmp_path / "platforms.csv").write_text(bad)
        with pytest.raises(CsvLoadError, match="platforms"):
            load_csv_tables(spark, str(tmp_path), root, ("platforms", "skus"))
    assert latest_path(spark, os.path.join(root, "platforms")).endswith("v000001")
    assert latest_path(spark, os.path.join(root, "skus")).endswith("v000004")


def test_columns_are_profiled_without_copying_rows(spark, capsys):
    rows = spark.createDataFrame([("a", 1), ("a", None), (None, 2)], "word string, number int")
    profile = column_profile("made_up", rows)
    assert sorted(map(tuple, profile.collect())) == [("made_up", "number", "int", 3, 2, 2), ("made_up", "word", "string", 3, 2, 1)]
    profile.explain()
    assert "Expand" not in capsys.readouterr().out


def test_facts_are_stored_by_month_without_moving_them(spark, tmp_path):
    rows = spark.range(0, 90, 1, 3).selectExpr("id", "id % 2 as month")
    files = {}
    for gather in (True, False):
        stored = store_version(rows, str(tmp_path / str(gather)), ["month"], gather=gather)
        assert sorted(stored.collect()) == sorted(rows.collect())
        files[gather] = len(stored.inputFiles())
    assert files == {True: 2, False: 6}


def test_published_checks_find_planted_violations(spark):
    good = {"lifecycle_stage": "mature", "payer_segment": "whale", "revenue_stream_group": "catalog",
            "purchase_category": "other", "sku_category": "cosmetic", "monetization_model": "f2p",
            "acquisition_channel": "organic", "account_status": "active", "release_type": "major", "transaction_type": "iap"}
    tables = {}
    for table, key in PUBLISHED_KEYS.items():
        columns = list(dict.fromkeys([*key, *required_columns(table), *REFERENCES.get(table, []), *CATEGORIES.get(table, [])]))
        rows = [tuple(good.get(c, "x") for c in columns)]
        if table == "high_score_fact":  # a repeated key, an unknown player and a missing title
            rows += [tuple({"player_id": "nobody", "title_id": None}.get(c, "x") for c in columns)]
        if table == "title_dim":
            rows += [tuple({"title_id": "y", "lifecycle_stage": "odd"}.get(c, good.get(c, "x")) for c in columns)]
        tables[table] = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = {tuple(r)[:3]: r.violations for r in published_table_checks(tables).collect()}
    assert len(found) == 75
    assert {k: n for k, n in found.items() if n} == {
        ("unique", "high_score_fact", "score_id"): 2, ("relationships", "high_score_fact", "player_id"): 1,
        ("not_null", "high_score_fact", "title_id"): 1, ("accepted_values", "title_dim", "lifecycle_stage"): 1}


def sessions(spark, rows):
    return spark.createDataFrame([(t, p, s, n, n is not None and n > 0, s.date()) for t, p, s, n in rows],
                                 "title_id string, player_id string, session_start_at timestamp_ntz, duration_seconds int, "
                                 "is_valid_session boolean, session_date date")


@pytest.mark.parametrize("slice_micros", [10_000_000, 3_600_000_000])
def test_peaks_count_players_once_and_carry_over_the_week(spark, slice_micros):
    monday = dt.datetime(2026, 3, 2)
    at = lambda seconds: monday + dt.timedelta(seconds=seconds)
    rows = [("T", "a", at(-20), 30), ("T", "a", at(-15), 10), ("T", "b", at(-5), 10), ("T", "c", at(5), 10),
            ("T", "c", at(5), 10), ("T", "d", at(9), 0), ("T", "d", at(9), None)]
    found = {r.week_start_date: (r.peak_players, r.peak_at)
             for r in peak_concurrent_players(sessions(spark, rows), slice_micros).collect()}
    assert found == {dt.date(2026, 2, 23): (2, at(-5)), monday.date(): (2, monday)}


def test_slices_that_would_cross_a_week_are_refused(spark):
    with pytest.raises(ValueError, match="whole number of slices"):
        peak_concurrent_players(sessions(spark, [("T", "a", dt.datetime(2026, 3, 2), 5)]), 7_000_000)


def test_churn_chances_see_nothing_from_the_scoring_date_on(spark):
    rows = [("T", f"p{p}", dt.datetime(2026, 8, 4) - dt.timedelta(days=d), 60)
            for p in range(60) for d in range(p % 5, 300, 2 + p) if p % 3 or d > 40]
    before = sessions(spark, rows)
    later = before.union(sessions(spark, [("T", f"p{p}", dt.datetime(2026, 8, 5, 1), 60) for p in range(60)]))
    one, other = ({(r.scoring_date, r.player_id): r for r in churn_forecast(s).collect()} for s in (before, later))
    assert one.keys() == other.keys() and all(0 <= r.churn_probability <= 1 for r in one.values())
    assert all(abs(r.churn_probability - other[k].churn_probability) < 1e-9 for k, r in one.items())
    assert {r.churned for (day, _), r in one.items() if day == AS_OF} == {None}
    assert any(r.churned for (day, _), r in one.items() if day < AS_OF)
    assert not any(r.churned for (day, _), r in other.items() if day < AS_OF)

"""Boundary cases of the dimensions, reports and checks, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from questline.config import Config
from questline.plans import quality
from questline.plans.core import lifecycle_stage
from questline.plans.warehouse import Warehouse

from rows import D, T, player, raw_tables, session, title, transaction


def _wh(spark, **rows):
    return Warehouse(spark, "unused", Config(), raw=raw_tables(spark, **rows))


def test_lifecycle_thresholds(spark):
    cases = [(90, 500, 0, "launch_window"), (91, 1, 10, "growth"), (365, 9999, 0, "growth"),
             (366, 61, 10, "sunset_candidate"), (366, 60, 5, "mature"), (366, 60, 4, "declining"),
             (366, None, 10, "sunset_candidate"), (400, 10, None, "declining")]
    df = spark.createDataFrame([c[:3] for c in cases], "age int, idle int, actives int")
    got = [r[0] for r in df.select(lifecycle_stage(F.col("age"), F.col("idle"), F.col("actives"), Config())).collect()]
    assert got == [c[3] for c in cases]


def test_churn_and_missing_activity(spark):
    w = _wh(spark, players=[player("P30", T(2025, 8, 1)), player("P31", T(2025, 8, 1)), player("P0", T(2025, 8, 1))],
            play_sessions=[session("S1", "P30", "T1", T(2026, 7, 6, 23)), session("S2", "P31", "T1", T(2026, 7, 5, 1))])
    got = {r.player_id: (r.days_since_last_session, r.is_churned, r.payer_segment, r.lifetime_sessions,
                         r.live_service_net_usd) for r in w.player_dim.collect()}
    assert got == {"P30": (30, False, "non_payer", 1, Decimal("0.00")), "P31": (31, True, "non_payer", 1, Decimal("0.00")),
                   "P0": (None, True, "non_payer", 0, Decimal("0.00"))}


def test_retention_null_channel_and_observability(spark):
    players = [player("A", T(2026, 7, 1, 12), channel="Paid Social"), player("B", T(2026, 7, 2), channel=None)]
    sessions = [session("S1", "A", "T1", T(2026, 7, 8, 9)), session("S2", "B", "T1", T(2026, 7, 9))]
    w = _wh(spark, players=players, play_sessions=sessions)
    rows = {(r.acquisition_channel, r.week_offset): r for r in w.player_retention_mart.collect()}
    assert rows[("paid_social", 1)].retained_players == 1
    assert rows[("paid_social", 1)].retention_rate == Decimal("1.0000")
    assert rows[(None, 1)].retained_players == 0 and rows[(None, 1)].cohort_size == 1
    assert rows[("paid_social", 5)].is_observable is True      # 2026-07-01 + 35 days = 2026-08-05
    assert rows[("paid_social", 6)].is_observable is False
    assert rows[("paid_social", 6)].retention_rate is None


def test_monetization_legacy_ids_refund_only_cells_and_no_actives(spark):
    tx = [transaction("X1", "P1", "T1", T(2026, 3, 10, 12), "iap", "10.00", "3.00", sku="SK-0001"),
          transaction("X2", "P1", "T1", T(2026, 4, 10, 12), "refund", "5.00", "1.00", sku="SKU0001"),
          transaction("X3", "P1", "T1", T(2026, 3, 11, 12), "premium_purchase", "20.00", "6.00", sku="SKU0001")]
    w = _wh(spark, transactions=tx, play_sessions=[session("S1", "P1", "T1", T(2026, 3, 1, 12))])
    plain = {(r.purchase_category, r.activity_month): r for r in w.monetization_mart.collect()}
    assert set(plain) == {("other", D(2026, 3, 1)), ("cosmetic", D(2026, 4, 1)), ("premium_base", D(2026, 3, 1))}
    refund_only = plain[("cosmetic", D(2026, 4, 1))]
    assert (refund_only.gross_revenue_usd, refund_only.refund_gross_usd, refund_only.refund_rate) == (
        Decimal("0.00"), Decimal("5.00"), None)
    assert refund_only.monthly_active_players == 0 and refund_only.attach_rate is None
    assert plain[("other", D(2026, 3, 1))].attach_rate == Decimal("1.0000")
    legacy = {(r.purchase_category, r.activity_month) for r in w.monetization_legacy_sku_match.collect()}
    assert ("cosmetic", D(2026, 3, 1)) in legacy and ("other", D(2026, 3, 1)) not in legacy


def test_title_grid_starts_at_launch_month_and_fills_gaps(spark):
    titles = [title("T1", D(2020, 1, 1)), title("T2", D(2026, 6, 21))]
    sessions = [session("S1", "P1", "T2", T(2026, 6, 22)), session("S2", "P1", "T2", T(2026, 8, 2)),
                session("S0", "P1", "T2", T(2026, 5, 30))]  # before launch month: outside the grid
    w = _wh(spark, titles=titles, play_sessions=sessions)
    t2 = {r.activity_month: r for r in w.title_performance_mart.where("title_id = 'T2'").collect()}
    assert sorted(t2) == [D(2026, 6, 1), D(2026, 7, 1), D(2026, 8, 1)]
    assert t2[D(2026, 6, 1)].map_mom_delta is None
    assert (t2[D(2026, 7, 1)].sessions, t2[D(2026, 7, 1)].map_mom_delta) == (0, -1)
    assert t2[D(2026, 7, 1)].arpu_usd is None
    assert w.title_performance_mart.where("title_id = 'T1'").count() == 13


def test_checks_find_planted_violations(spark):
    w = _wh(spark,
            title_platforms=[("T1", "pc", D(2020, 1, 1), None), ("T1", "pc", D(2020, 1, 1), "x")],
            play_sessions=[session("S1", "P1", "T9", T(2026, 1, 1)), session("S2", "P1", "T1", T(2026, 1, 1),
                                                                               platform="mobile")],
            transactions=[transaction("X1", "P1", "T1", T(2026, 1, 1), "gift")])
    tables = {t: getattr(w, t) for t in quality.CLEAN_TABLES}
    dup = quality.duplicate_key_violations(tables).collect()
    assert [(r.table_name, r.key_value, r.occurrences) for r in dup] == [("clean_title_platforms", "T1|pc", 2)]
    orphans = {(r.child_table, r.child_column, r.orphan_value) for r in quality.orphan_reference_violations(tables).collect()}
    assert ("dedupe_play_sessions", "title_id", "T9") in orphans
    assert ("dedupe_play_sessions", "platform_id", "mobile") in orphans
    bad = {(r.table_name, r.column_name, r.bad_value) for r in quality.accepted_value_violations(tables).collect()}
    assert ("clean_transactions", "transaction_type", "gift") in bad
    unreleased = w.session_fact.join(w.clean_title_platforms, ["title_id", "platform_id"], "left_anti")
    assert {r.session_id for r in unreleased.collect()} == {"S1", "S2"}

"""Signed amounts and lifetime spend on hand-made transactions, and a merge that was stopped half way."""

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from questline.plans import build
from questline.plans.warehouse import Warehouse
from rows import D, T, player, raw_tables, session, title, transaction

NOON = T(2026, 3, 2, 12)


def _warehouse(spark):
    # Made up for the test: one player with every type, one who only bought a game, one who was refunded.
    rows = [
        transaction("x1", "P1", "T1", NOON, "iap", "40.00", "12.00", first=True),
        transaction("x2", "P1", "T1", NOON + dt.timedelta(days=1), "season_pass", "15.00", "4.50"),
        transaction("x3", "P1", "T1", NOON, "refund", "5.00", "1.50"),
        transaction("x4", "P1", "T1", NOON, "dlc", "20.00", "6.00"),
        transaction("x5", "P2", "T1", NOON, "premium_purchase", "60.00", "18.00", first=True),
        transaction("x6", "P3", "T1", NOON, "chargeback", "9.99", "3.00"),
    ]
    return Warehouse(spark, "", raw=raw_tables(spark, transactions=rows))


def test_amounts_take_the_sign_of_their_type(spark):
    got = {r.transaction_id: (str(r.net_amount_usd), str(r.studio_net_revenue_usd), r.revenue_stream_group,
                              r.is_live_service_revenue) for r in _warehouse(spark).transactions_enriched.collect()}
    assert got == {
        "x1": ("40.00", "28.00", "live_service", True),
        "x2": ("15.00", "10.50", "live_service", True),
        "x3": ("-5.00", "-3.50", "reversal", True),
        "x4": ("20.00", "14.00", "catalog", False),
        "x5": ("60.00", "42.00", "catalog", False),
        "x6": ("-9.99", "-6.99", "reversal", True),
    }


def test_lifetime_spend_and_segment(spark):
    got = {r.player_id: r for r in _warehouse(spark).player_spend.collect()}
    a, b, c = got["P1"], got["P2"], got["P3"]
    assert (a.live_service_net_usd, a.lifetime_net_revenue_usd, a.lifetime_studio_net_usd) == (
        Decimal("50.00"), Decimal("70.00"), Decimal("49.00"))
    assert (a.iap_net_usd, a.season_pass_net_usd, a.dlc_net_usd, a.premium_net_usd, a.refunded_gross_usd) == (
        Decimal(40), Decimal(15), Decimal(20), Decimal(0), Decimal(5))
    assert (a.payer_segment, a.is_payer, a.lifetime_transactions) == ("dolphin", True, 4)
    assert a.first_purchase_at == T(2026, 3, 2, 17)  # noon in New York
    assert (b.payer_segment, b.is_payer, b.premium_net_usd) == ("non_payer", False, Decimal(60))
    assert (c.payer_segment, c.is_payer, c.first_purchase_at) == ("non_payer", False, None)


def test_merge_completes_after_a_stop(spark, tmp_path):
    """Files of a batch that were lost in a stop come back when the batch runs again."""
    early = [session(f"s{k}", "P1", "T1", T(2026, 3, 1 + k)) for k in range(5)]
    late = [session(f"s{k}", "P1", "T1", T(2026, 3 + k % 3, 9), loaded=T(2026, 9, 1)) for k in range(3, 12)]
    w = Warehouse(spark, "", raw=raw_tables(
        spark, titles=[title("T1", D(2020, 1, 1))], players=[player("P1", T(2026, 1, 1))], play_sessions=early + late))
    rows, target = w.raw("play_sessions"), str(tmp_path / "fact")
    new = F.col("_loaded_at") >= F.lit(T(2026, 9, 1))
    # Nothing is stored at first: the table has a schema but no files.
    build.write_table(build._enrich_sessions(rows.where("false"), w), target, ["session_month"])
    build.merge_session_batch(spark, target, rows.where(~new), w)
    before = set(glob.glob(f"{target}/*/*.parquet"))
    build.merge_session_batch(spark, target, rows.where(new), w)
    full = sorted(spark.read.parquet(target).select("session_id", "session_start_at").collect())
    assert len(full) == 12
    os.remove(min(set(glob.glob(f"{target}/*/*.parquet")) - before))
    build.merge_session_batch(spark, target, rows.where(new), w)
    assert sorted(spark.read.parquet(target).select("session_id", "session_start_at").collect()) == full

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from questline.functions import (
    blank_to_null, clean_country_code, exact, iso_weekday, legacy_sku_id, normalize_label, ratio,
    revision_stamp, signed_amount, to_utc, week_offset, whole_days_elapsed,
)


def test_country_channel_campaign_email(spark):
    df = spark.createDataFrame([(" us ", "Paid Social", " CMP1 ", " A@B.COM "), ("", " paid social", "", None),
                                ("De", " organic ", None, "x@y.z"), (None, None, "  ", None)],
                               "c string, ch string, camp string, email string")
    rows = df.select(clean_country_code("c"), normalize_label("ch"), blank_to_null("camp"),
                     F.lower(F.trim("email"))).collect()
    assert [tuple(r) for r in rows] == [
        ("US", "paid_social", "CMP1", "a@b.com"), (None, "paid_social", None, None),
        ("DE", "organic", None, "x@y.z"), (None, None, None, None)]


def test_signed_amounts(spark):
    df = spark.createDataFrame([("iap", Decimal("10.00")), ("refund", Decimal("10.00")), ("chargeback", Decimal("8.00")),
                                (None, Decimal("5.00"))], "t string, a decimal(12,2)")
    got = [r[0] for r in df.select(signed_amount("t", "a")).collect()]
    assert got == [Decimal("10.00"), Decimal("-10.00"), Decimal("-8.00"), Decimal("5.00")]


def test_new_york_to_utc_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 11, 2, 1, 30),), (dt.datetime(2026, 3, 8, 2, 30),),
                                (dt.datetime(2026, 1, 31, 20, 0),), (dt.datetime(2026, 7, 1, 12, 0),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(to_utc("ts", "America/New_York")).collect()]
    assert got == [dt.datetime(2025, 11, 2, 5, 30), dt.datetime(2026, 3, 8, 7, 30),
                   dt.datetime(2026, 2, 1, 1, 0), dt.datetime(2026, 7, 1, 16, 0)]


def test_ratio_rounds_exactly_half_away_from_zero(spark):
    df = spark.createDataFrame([(57, 800), (-57, 800), (1, 0), (1, None), (1, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio(exact("n"), exact("d"), 4)).collect()]
    assert got == [Decimal("0.0713"), Decimal("-0.0713"), None, None, Decimal("0.3333")]


def test_week_offset_floors_negative_and_uses_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 0), dt.datetime(2026, 1, 8, 1, 0)),
                                (dt.datetime(2026, 1, 8, 0, 0), dt.datetime(2026, 1, 7, 23, 0)),
                                (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 14, 23, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(week_offset("a", "b")).collect()] == [1, -1, 1]


def test_whole_days_elapsed_floors(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 8, 4, 6, 0, 1),), (dt.datetime(2026, 8, 5, 7, 0),)], "a timestamp_ntz")
    got = [r[0] for r in df.select(whole_days_elapsed("a", F.lit(dt.datetime(2026, 8, 5, 6)).cast("timestamp_ntz"))).collect()]
    assert got == [0, -1]


def test_iso_weekday_and_legacy_id(spark):
    df = spark.createDataFrame([(dt.date(2026, 8, 3), "SKU0012"), (dt.date(2026, 8, 9), "XSKUSKU")], "d date, s string")
    assert [tuple(r) for r in df.select(iso_weekday("d"), legacy_sku_id("s")).collect()] == [(1, "SK-0012"), (7, "XSK-SK-")]


def test_revision_stamp_checks_arguments(spark):
    assert spark.range(1).select(revision_stamp(3)).first()[0] == Decimal(3)
    assert spark.range(1).select(revision_stamp(3, 5)).first()[0] == Decimal(5)
    with pytest.raises(ValueError):
        revision_stamp(0)
    with pytest.raises(ValueError):
        revision_stamp(3, 2)

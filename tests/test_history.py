import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from questline.operators import scd2_apply
from questline.plans import history

T = dt.datetime
DDL = "k string, tracked decimal(10,2), carried string"


def _key(r):
    return tuple((x is None, x if x is not None else 0) for x in r)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_scd2_rules(spark):
    run1 = spark.createDataFrame([("a", Decimal(1), "x"), ("b", Decimal(2), "y"), ("c", None, "z"),
                                  ("d", Decimal(4), "w")], DDL)
    h1 = scd2_apply(None, run1, "k", ["tracked"], ["carried"], T(2026, 1, 1))
    # a unchanged, b changed, c NULL to value, d vanished, e new; carried-only change on a.
    run2 = spark.createDataFrame([("a", Decimal(1), "CHANGED"), ("b", Decimal(3), "y"), ("c", Decimal(5), "z"),
                                  ("e", Decimal(6), "v")], DDL)
    h2 = scd2_apply(h1, run2, "k", ["tracked"], ["carried"], T(2026, 2, 1))
    assert _rows(h2) == sorted([
        ("a", Decimal("1.00"), "x", T(2026, 1, 1), None),
        ("b", Decimal("2.00"), "y", T(2026, 1, 1), T(2026, 2, 1)),
        ("b", Decimal("3.00"), "y", T(2026, 2, 1), None),
        ("c", None, "z", T(2026, 1, 1), T(2026, 2, 1)),
        ("c", Decimal("5.00"), "z", T(2026, 2, 1), None),
        ("d", Decimal("4.00"), "w", T(2026, 1, 1), None),
        ("e", Decimal("6.00"), "v", T(2026, 2, 1), None),
    ], key=_key)
    # Running the same state again changes nothing.
    h3 = scd2_apply(h2, run2, "k", ["tracked"], ["carried"], T(2026, 2, 1))
    assert _rows(h3) == _rows(h2)


def test_one_pass_status_history_equals_run_by_run(spark):
    import random
    rng = random.Random(3)
    statuses = ["active", "dormant", " dormant", "Active", None]
    rows = []
    for week in range(6):
        at = T(2026, 1, 5) + dt.timedelta(weeks=week)
        for p in range(12):
            if rng.random() < 0.6:
                rows.append((f"P{p}", rng.choice(statuses), T(2026, 1, 1) + dt.timedelta(days=rng.randint(0, 40)), at))
    rows += rows[:5]  # repeated rows count once
    extracts = spark.createDataFrame(
        rows, "player_id string, account_status string, last_login_at timestamp_ntz, extracted_at timestamp_ntz")
    one_pass = history.account_status_history_all(extracts)
    hist = None
    for at in sorted({r[3] for r in rows}):
        state = extracts.where(F.col("extracted_at") == F.lit(at)).select("player_id", "account_status", "last_login_at")
        hist = history.snapshot_status_run(hist, state, at)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert _rows(one_pass.select(*hist.columns)) == _rows(hist)


def test_history_versions_skip_an_interrupted_write(spark):
    import os
    import tempfile
    root = tempfile.mkdtemp(prefix="hist-")
    first = spark.createDataFrame([("a", Decimal(1), "x", T(2026, 1, 1), None)],
                                  DDL + ", valid_from timestamp_ntz, valid_to timestamp_ntz")
    p1 = history.store_history(first, root)
    os.makedirs(os.path.join(root, "v000002"))  # a version whose write never committed
    assert history.latest_history(spark, root).count() == 1
    p3 = history.store_history(first, root)
    assert os.path.basename(p1) == "v000001" and os.path.basename(p3) == "v000003"

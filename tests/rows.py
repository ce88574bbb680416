"""Small raw tables built in the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from questline.schemas import RAW_DDL

T = dt.datetime
D = dt.date
LOADED = T(2026, 8, 1)


def title(tid, launch, price="0", model="f2p", name=None):
    return (tid, name or f" {tid} name ", "RPG", None, model, launch, Decimal(price), " Team ", "Unity", "E", True,
            None, LOADED)


def player(pid, registered, channel="organic", status="active", birth=1990, country=" us "):
    return (pid, registered, country, "pc", channel, None, birth, " A@B.C ", True, status, None, LOADED)


def session(sid, pid, tid, start, duration=600, platform="pc", crashed=False, loaded=None):
    return (sid, pid, tid, platform, start, None, duration, "dev", "1.0", "US", 1, crashed, "wifi", loaded or start)


def transaction(xid, pid, tid, at, ttype="iap", gross="10.00", fee="3.00", sku=None, first=False):
    return (xid, pid, tid, "pc", at, ttype, sku, Decimal(gross), Decimal(fee), "USD", None, "card", first, LOADED)


def release(rid, tid, at, est=10, act=12):
    return (rid, tid, "1.0", at, "minor", "notes", est, act, 1, False, LOADED)


def raw_tables(spark, **rows) -> dict:
    """All twelve raw tables; any table not given is built with a minimal valid row set."""
    defaults = {
        "platforms": [("pc", "pc", Decimal("0.300"))],
        "titles": [title("T1", D(2020, 1, 1))],
        "title_platforms": [("T1", "pc", D(2020, 1, 1), None)],
        "skus": [("SKU0001", "T1", " Pack ", "cosmetic", Decimal("4.99"), True, D(2020, 1, 1))],
        "players": [player("P1", T(2025, 8, 1))],
        "releases": [],
        "play_sessions": [],
        "transactions": [],
        "high_scores": [],
        "reviews": [],
        "marketing_spend": [],
        "account_extracts": [],
    }
    defaults.update(rows)
    return {name: spark.createDataFrame(data, RAW_DDL[name]) for name, data in defaults.items()}

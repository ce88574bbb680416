"""Behaviour of the cleaning, intermediate, fact and report plans on rows built here."""

import datetime as dt
from decimal import Decimal
from questline.plans import cleaning, core, marts
from questline.schemas import RAW_DDL

T = dt.datetime


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_DDL[table])


def _session(sid, player, title, start, loaded, duration=600, crashed=False, platform="pc", country=" us "):
    return (sid, player, title, platform, start, None, duration, "dev", "1.0", country, 1, crashed, "wifi", loaded)


def test_dedupe_keeps_earliest_load(spark):
    rows = [_session("S1", "P1", "T1", T(2026, 1, 1, 10), T(2026, 1, 3)),
            _session("S1", "P1", "T1", T(2026, 1, 1, 10), T(2026, 1, 2), country="De"),
            _session("S2", "P1", "T1", T(2026, 1, 2, 10), T(2026, 1, 2))]
    out = cleaning.dedupe_play_sessions(_raw(spark, "play_sessions", rows)).orderBy("session_id").collect()
    assert [(r.session_id, r.loaded_at, r.country_code) for r in out] == [
        ("S1", T(2026, 1, 2), "DE"), ("S2", T(2026, 1, 2), "US")]


def _players(spark, ids, registered=T(2025, 8, 1)):
    rows = [(p, registered, "us", "pc", "organic", None, 1990, None, True, "active", None, T(2025, 8, 1)) for p in ids]
    return cleaning.clean_players(_raw(spark, "players", rows))


def _releases(spark, rows):
    full = [(rid, title, ver, at, "minor", " notes ", 10, 12, 3, False, T(2025, 1, 1)) for rid, title, ver, at in rows]
    return cleaning.clean_releases(_raw(spark, "releases", full))


def test_high_score_ranks_example(spark):
    rows = [("H1", "P1", "T", "B", Decimal(100), T(2026, 1, 1), True, False, T(2026, 1, 1)),
            ("H2", "P2", "T", "B", Decimal(90), T(2026, 1, 1), True, False, T(2026, 1, 1)),
            ("H3", "P3", "T", "B", Decimal(200), T(2026, 1, 1), True, True, T(2026, 1, 1)),
            ("H4", "P4", "T", "B", Decimal(80), T(2026, 1, 1), False, False, T(2026, 1, 1)),
            ("H5", "P5", "T", "B", Decimal(10) ** 30, T(2026, 1, 1), False, None, T(2026, 1, 1)),
            ("H6", "P6", "T", "C", Decimal(5), T(2026, 1, 1), False, False, T(2026, 1, 1))]
    fact = core.high_score_fact(cleaning.clean_high_scores(_raw(spark, "high_scores", rows)))
    got = {r.score_id: (r.leaderboard_rank, r.score_percentile) for r in fact.collect()}
    assert got == {"H1": (1, Decimal("1.0000")), "H2": (2, Decimal("0.5000")), "H3": (None, None),
                   "H4": (3, Decimal("0.0000")), "H5": (None, None), "H6": (1, Decimal("0.0000"))}


def test_leaderboard_mart_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(400):
        flag = rng.choice([False, False, False, True, None])
        rows.append((f"H{i}", f"P{rng.randint(0, 60)}", "T", f"B{rng.randint(0, 3)}", Decimal(rng.randint(0, 40)),
                     T(2026, 1, 1), True, flag, T(2026, 1, 1)))
    mart = marts.player_leaderboard_mart(cleaning.clean_high_scores(_raw(spark, "high_scores", rows))).collect()
    best = {}
    flagged = {}
    for r in rows:
        key = (r[1], r[2], r[3])
        if r[7] is False:
            best[key] = max(best.get(key, Decimal(-1)), r[4])
        if r[7] is True:
            flagged[key] = flagged.get(key, 0) + 1
    assert len(mart) == len(best)
    allv = list(best.values())
    for m in mart:
        key = (m.player_id, m.title_id, m.leaderboard_id)
        board = [v for k, v in best.items() if k[2] == m.leaderboard_id]
        assert m.best_score == best[key]
        assert m.rank_in_leaderboard == 1 + sum(v > best[key] for v in board)
        assert m.leaderboard_player_count == len(board)
        assert m.flagged_submissions == flagged.get(key, 0)
        exp = 0.0 if len(board) == 1 else round(sum(v < best[key] for v in board) / (len(board) - 1), 4)
        assert abs(m.percentile_in_leaderboard - exp) < 1e-9
        expg = round(sum(v < best[key] for v in allv) / (len(allv) - 1), 4)
        assert abs(m.percentile_global - expg) < 1e-9


def test_skew_safe_join_equals_plain_join(spark):
    from questline.operators.joins import skew_safe_join
    # One key holds most rows; a NULL key and a key missing from the small side are included.
    big = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(50)]
                                + [(None, 1), ("missing", 2)], "k string, v int")
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(50)], "k string, name string")
    for how in ("inner", "left"):
        got = sorted(skew_safe_join(big, small, "k", how, max_hot_keys=10).collect(), key=str)
        want = sorted(big.join(small, "k", how).collect(), key=str)
        assert got == want

"""Stored daily sketches, extended by session files made up for the tests."""

import datetime as dt

from rows import raw_tables, session

from questline import jobs
from questline.plans.analyses import sketch_rollup
from questline.plans.sketches import update_daily_sketches


def counted(sketches):
    return {(r.title_id, r.metric_time__month): r.approx_active_players for r in sketch_rollup(sketches).collect()}


def test_only_new_session_files_are_read(spark, tmp_path):
    path, root = str(tmp_path / "sessions"), str(tmp_path / "sketches")
    players = spark.createDataFrame([("P1",), ("P2",), ("P3",), ("P9",)], "player_id string")
    may, june = dt.datetime(2026, 5, 3, 12), dt.datetime(2026, 6, 3, 12)

    def load(mode, *rows):
        raw_tables(spark, play_sessions=list(rows))["play_sessions"].coalesce(1).write.mode(mode).parquet(path)

    load("append", session("S1", "P1", "T1", may), session("S2", "P2", "T1", may),
         session("S5", "P5", "T1", may))
    assert counted(update_daily_sketches(players, path, root)) == {("T1", may.date().replace(day=1)): 2}
    again = update_daily_sketches(players, path, root)
    assert all("/v000001/" in file for file in again.inputFiles())

    # A late row of an old day, a reload and a new month.
    load("append", session("S3", "P3", "T1", may), session("S1", "P1", "T1", may), session("S4", "P1", "T1", june))
    both = {("T1", may.date().replace(day=1)): 3, ("T1", june.date().replace(day=1)): 1}
    assert counted(update_daily_sketches(players, path, root)) == both

    # A player who registers later brings in the earlier sessions.
    players = players.union(spark.createDataFrame([("P5",)], "player_id string"))
    both["T1", may.date().replace(day=1)] = 4
    assert counted(update_daily_sketches(players, path, root)) == both

    # Files that were replaced take their players with them.
    load("overwrite", session("S9", "P9", "T2", june))
    assert counted(update_daily_sketches(players, path, root)) == {("T2", june.date().replace(day=1)): 1}


def test_stored_sketches_have_the_groups_of_the_session_fact(spark, medium_dir):
    got = {(r.title_id, r.metric_time__month): r.approx_active_players
           for r in jobs.title_day_sketch_rollup(spark, medium_dir).collect()}
    exact = {(r.title_id, r.m): r.n for r in jobs.session_fact(spark, medium_dir)
             .selectExpr("title_id", "trunc(session_date, 'month') as m", "player_id").distinct()
             .groupBy("title_id", "m").count().withColumnRenamed("count", "n").collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= (0 if n <= 100 else 0.05 * n) for k, n in exact.items())

"""Every job over the smallest sample, plus laws that tie the outputs together."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from questline import jobs
from questline.plans import build
from questline.schemas import CORE_DDL
from questline.sources.raw import read_raw
from questline.streaming import ingest

JOB_NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == "questline.jobs"]


def test_every_job_runs(spark, small_dir):
    for name in JOB_NAMES:
        df = getattr(jobs, name)(spark, small_dir)
        assert df.count() >= 0, name


def test_core_tables_keep_declared_schema(spark, small_dir):
    from pyspark.sql.types import StructType
    for name, ddl in CORE_DDL.items():
        got = [(f.name, f.dataType) for f in getattr(jobs, name)(spark, small_dir).schema.fields]
        assert got == [(f.name, f.dataType) for f in StructType.fromDDL(ddl).fields], name
    assert jobs.contract_enforcement(spark, small_dir).where(~F.col("passed")).count() == 0


def test_revenue_reconciles(spark, small_dir):
    assert jobs.revenue_reconciliation(spark, small_dir).where(~F.col("agrees")).count() == 0


def test_approx_active_players_within_bounds(spark, medium_dir):
    approx = jobs.approx_monthly_active_players(spark, medium_dir)
    exact = jobs.metric_monthly_active_players(spark, medium_dir)
    rows = approx.join(exact, ["title_id", "metric_time__month"], "full_outer").collect()
    for r in rows:
        n, a = r.monthly_active_players, r.approx_active_players
        assert n is not None and a is not None
        assert (a == n) if n <= 100 else abs(a - n) <= 0.05 * n


def test_quantiles_meet_rank_bounds(spark, medium_dir):
    from questline.plans.marts import leaderboard_best_scores
    best = leaderboard_best_scores(jobs.clean_high_scores(spark, medium_dir))
    values = {}
    for r in best.select("leaderboard_id", "best_score").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_leaderboard_quantiles(spark, medium_dir).collect():
        vs = sorted(values[r.leaderboard_id])
        n = len(vs)
        assert r.players == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = next(x for x in vs if sum(y <= x for y in vs) >= q * n)
            assert v == exact


def test_incremental_merge_equals_full_rebuild(spark, small_dir):
    root = tempfile.mkdtemp(prefix="merge-")
    merged = build.session_fact_incremental_merge(spark, small_dir, root=root)
    full = jobs.session_fact(spark, small_dir)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    # Merging the same later rows again changes nothing.
    from questline.plans.warehouse import Warehouse
    w = Warehouse(spark, small_dir)
    later = w.raw("play_sessions").where(F.col("_loaded_at") > F.lit(w.config.as_of_time))
    build.merge_session_batch(spark, os.path.join(root, "session_fact"), later, w)
    again = spark.read.parquet(os.path.join(root, "session_fact")).select(*full.columns)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def _landing_parts(spark, raw_dir, table, parts):
    # Arriving files are made here from the sample table, split by load time.
    df = read_raw(spark, raw_dir, table)
    micros = F.unix_micros(F.col("_loaded_at").cast("timestamp"))
    bounds = df.select(F.percentile_approx(micros, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None] + list(bounds) + [None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (micros > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (micros <= edges[i + 1])
        out.append((f"b{i:03d}", df.where(cond)))
    return out


def _land(root, parts):
    for name, df in parts:
        df.coalesce(1).write.parquet(os.path.join(root, name))


def _landing(spark, raw_dir, table, parts):
    root = tempfile.mkdtemp(prefix="landing-")
    _land(root, _landing_parts(spark, raw_dir, table, parts))
    return root


def test_session_stream_with_restart_equals_batch(spark, small_dir):
    parts = _landing_parts(spark, small_dir, "play_sessions", 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    target, ckpt = os.path.join(out, "t"), os.path.join(out, "c")
    # First run sees half of the files; the restart over the same checkpoint
    # picks up only the files that landed since.
    _land(landing, parts[:2])
    ingest.start_session_ingest(spark, landing + "/*", target, ckpt).awaitTermination()
    _land(landing, parts[2:])
    ingest.start_session_ingest(spark, landing + "/*", target, ckpt).awaitTermination()
    got = ingest.read_session_table(spark, target)
    ref = jobs.dedupe_play_sessions(spark, small_dir)
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_stream_shuffles_spread_with_what_has_landed(spark, small_dir, monkeypatch):
    landing = _landing(spark, small_dir, "play_sessions", 2)
    monkeypatch.setattr("questline.session.INPUT_PER_PARTITION", 1 << 10)
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before, used, store = spark.conf.get(name, None), [], ingest.append_first_loads

    def seen(batch, *rest):
        used.append(int(batch.sparkSession.conf.get(name, None) or 0))
        return store(batch, *rest)

    monkeypatch.setattr(ingest, "append_first_loads", seen)
    out = tempfile.mkdtemp(prefix="stream-")
    ingest.start_session_ingest(spark, landing + "/*", f"{out}/t", f"{out}/c", files_per_batch=None).awaitTermination()
    landed = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(landing) for f in files
                 if f.endswith(".parquet"))
    assert used and min(used) >= landed >> 10
    assert spark.conf.get(name, None) == before  # the caller's own session keeps its setting


def test_title_day_stream_with_restart(spark, small_dir):
    parts = _landing_parts(spark, small_dir, "play_sessions", 3)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    target, ckpt = os.path.join(out, "t"), os.path.join(out, "c")
    _land(landing, parts[:1])
    ingest.start_title_day_activity(spark, landing + "/*", target, ckpt).awaitTermination()
    _land(landing, parts[1:])
    ingest.start_title_day_activity(spark, landing + "/*", target, ckpt).awaitTermination()
    got = ingest.read_title_day_activity(spark, target)
    sessions = jobs.dedupe_play_sessions(spark, small_dir)
    ref = sessions.groupBy("title_id", F.col("session_start_at").cast("date").alias("session_date")).agg(
        F.countDistinct("session_id").alias("sessions"), F.countDistinct("player_id").alias("active_players"),
        F.count_if(F.coalesce("crashed_flag", F.lit(False))).alias("crashed_sessions"))
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_transaction_stream_equals_fact(spark, small_dir):
    landing = _landing(spark, small_dir, "transactions", 3)
    out = tempfile.mkdtemp(prefix="stream-")
    ingest.start_transaction_ingest(spark, landing + "/*", os.path.join(out, "t"), os.path.join(out, "c")).awaitTermination()
    got = ingest.read_transaction_table(spark, os.path.join(out, "t"))
    ref = jobs.transaction_fact(spark, small_dir)
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_full_build_counts_match_jobs(spark, small_dir):
    counts = {r.table_name: r.row_count for r in build.full_build(
        spark, small_dir, root=tempfile.mkdtemp(prefix="build-")).collect()}
    for name in ("clean_players", "dedupe_play_sessions", "session_fact", "player_dim", "monetization_mart",
                 "player_leaderboard_mart", "date_calendar"):
        assert counts[name] == getattr(jobs, name)(spark, small_dir).count(), name


def test_ranks_do_not_depend_on_exchange_reuse(spark, medium_dir):
    scores = read_raw(spark, medium_dir, "high_scores").where("not flagged_for_cheating and score_value is not null")
    best_first = Window.partitionBy("leaderboard_id").orderBy(F.desc("score_value"))
    expected = scores.select("score_id", F.rank().over(best_first).alias("place"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = jobs.high_score_fact(spark, medium_dir).join(expected, "score_id")
        assert got.count() > 0
        assert got.where("not (leaderboard_rank <=> place)").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_large_side_fallbacks_give_the_same_tables(spark, small_dir):
    """With no side small enough to broadcast, the day-bucket and hot-key joins take over."""
    from questline.config import Config
    from questline.plans.warehouse import Warehouse
    normal = Warehouse(spark, small_dir, Config())
    spread = Warehouse(spark, small_dir, Config(broadcast_row_limit=0))
    for name in ("session_fact", "release_fact", "live_ops_health_mart", "monetization_legacy_sku_match"):
        a, b = getattr(normal, name), getattr(spread, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_replayed_micro_batch_is_written_once(spark, small_dir, capsys):
    """A batch replayed after a failure rewrites its own partitions instead of adding rows."""
    from questline.plans import cleaning
    from questline.functions import month_start
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "s")
    rows = cleaning.clean_session_rows(read_raw(spark, small_dir, "play_sessions")).withColumn(
        "session_month", month_start("session_start_at"))
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    order = cleaning.first_load_order(cleaning.SESSION_COLUMNS)
    ingest.append_first_loads(first, 0, store, "session_id", order, "session_month")
    ingest.append_first_loads(second, 1, store, "session_id", order, "session_month")
    once = spark.read.parquet(store).count()
    again = ingest.append_first_loads(second, 1, store, "session_id", order, "session_month")
    # What comes back is read from the store, not found a second time.
    again.explain()
    assert "Window" not in capsys.readouterr().out
    assert [r[0] for r in again.select("_batch_id").distinct().collect()] == [1]
    assert spark.read.parquet(store).count() == once
    assert spark.read.parquet(store).select("session_id").distinct().count() == once


def test_sketch_rollup_within_bounds_at_every_grain(spark, medium_dir):
    from questline.plans import analyses
    facts = jobs.session_fact(spark, medium_dir)
    daily = analyses.daily_player_sketches(facts)
    for grain in ("week", "month", "quarter"):
        approx = analyses.sketch_rollup(daily, grain)
        exact = facts.groupBy("title_id", F.trunc("session_date", grain).alias(f"metric_time__{grain}")).agg(
            F.countDistinct("player_id").alias("n"))
        rows = approx.join(exact, ["title_id", f"metric_time__{grain}"], "full_outer").collect()
        for r in rows:
            assert (r.approx_active_players == r.n) if r.n <= 100 else abs(r.approx_active_players - r.n) <= 0.05 * r.n

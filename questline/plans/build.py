"""Stored builds: typed raw copies, the full warehouse, and the incremental session merge.

Tables are stored as Parquet under one root folder. Every downstream table is
computed from the stored copies of its inputs, which cuts the lineage between
stages: a lost executor recomputes from the last stored table, not from the
raw files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questline.config import Config
from questline.operators.checks import enforce_contract
from questline.plans import cleaning, core, history, published, quality
from questline.plans.warehouse import Warehouse
from questline.schemas import CORE_DDL, CORE_KEYS, RAW_TABLES
from questline.session import work_dir
from questline.sources.raw import append_table, read_raw, write_table
from questline.sources.versions import latest_path, store_version

COUNTS_DDL = "table_name string, row_count bigint"


def default_root(spark: SparkSession, raw_dir: str, kind: str) -> str:
    """A stable folder under the shared checkpoint root for one raw folder."""
    place = raw_dir if "://" in raw_dir else os.path.abspath(raw_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return work_dir(spark, "questline", tag, kind)


def _in_parallel(tasks, workers: int) -> list:
    """Run independent Spark actions from a few threads of the Spark driver; results in task order.

    Spark schedules jobs from several threads concurrently, so small tables
    that do not depend on each other are written side by side instead of one
    after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def ingest_raw_tables(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                      workers: int = 4) -> DataFrame:
    """Read each raw table with its declared schema and store a typed copy.

    A table whose columns drift from the declaration raises before anything of
    it is written. Rerunning replaces the stored copies with identical ones.
    """
    out_dir = out_dir or default_root(spark, raw_dir, "raw")
    # Check every table's schema first, so drift stops the load before any write.
    frames = {name: read_raw(spark, raw_dir, name, check=True) for name in RAW_TABLES}

    def store(name):
        return name, store_version(frames[name], os.path.join(out_dir, name)).count()

    rows = _in_parallel([lambda n=n: store(n) for n in RAW_TABLES], workers)
    return spark.createDataFrame(rows, COUNTS_DDL)


class _Store:
    def __init__(self, spark: SparkSession, root: str, workers: int):
        self.spark = spark
        self.root = root
        self.workers = workers
        self.counts: dict[str, int] = {}

    def _put(self, w: Warehouse, name: str, df: DataFrame, partition_by: list[str] | None, core_table: bool):
        def contract(staged: DataFrame) -> None:
            enforce_contract(staged, name, CORE_DDL[name], CORE_KEYS[name])

        # The contract is checked on the staged files, so the table is computed once and never cached.
        # Facts are by far the widest rows of the build: their months are written where the rows are, not gathered.
        stored = store_version(df, os.path.join(self.root, "tables", name), partition_by,
                               contract if core_table else None, gather=False)
        return name, stored, stored.count()

    def level(self, w: Warehouse, specs: list[tuple[str, list[str] | None, bool]]) -> None:
        """Store a set of tables that do not depend on each other, then read them back.

        Each spec is (table name, partition columns, is a contracted core table).
        Contracted tables are checked before they are published; where one
        fails, its earlier version stays.
        """
        frames = [(name, getattr(w, name), parts, core_table) for name, parts, core_table in specs]
        results = _in_parallel([lambda f=f: self._put(w, *f) for f in frames], self.workers)
        for name, stored, count in results:
            w.__dict__[name] = stored
            self.counts[name] = count


STORED_TABLES = (
    *quality.CLEAN_TABLES, "date_calendar", "platform_dim", "sku_dim", "session_fact", "transaction_fact",
    "title_dim", "player_dim", "high_score_fact", "release_fact", "monetization_mart", "title_performance_mart",
    "studio_kpis_mart", "live_ops_health_mart", "player_retention_mart", "player_leaderboard_mart",
)


def full_build(spark: SparkSession, raw_dir: str, root: str | None = None,
               config: Config = Config(), workers: int = 4) -> DataFrame:
    """Rebuild every cleaned, core and report table in dependency order.

    Facts are stored split by month; the eight contracted core tables are
    checked before they are written; the two history tables are extended; the
    quality report is published whatever the checks find. Returns one row per
    stored table with its row count.
    """
    root = root or default_root(spark, raw_dir, "warehouse")
    raw_root = os.path.join(root, "raw")
    ingest_raw_tables(spark, raw_dir, raw_root, workers)
    raw = {n: spark.read.parquet(latest_path(spark, os.path.join(raw_root, n))) for n in RAW_TABLES}
    w = Warehouse(spark, raw_dir, config, raw=raw)
    s = _Store(spark, root, workers)
    s.level(w, [(name, None, False) for name in quality.CLEAN_TABLES])
    s.level(w, [("date_calendar", None, True), ("platform_dim", None, False), ("sku_dim", None, True),
                ("session_fact", ["session_month"], True), ("transaction_fact", ["transaction_month"], True),
                ("high_score_fact", None, True)])
    s.level(w, [("title_dim", None, True), ("player_dim", None, True), ("release_fact", None, True)])
    # The reports, the two history tables and the quality report depend only on
    # what is stored by now, so they are built side by side.
    titles_root = os.path.join(root, "history", "snapshot_titles")
    status_root = os.path.join(root, "history", "snapshot_account_status")

    def title_history():
        prev = history.latest_history(spark, titles_root)
        history.store_history(history.snapshot_titles_run(prev, w.clean_titles, config.as_of_time), titles_root)

    def status_history():
        history.account_status_history(spark, raw["account_extracts"], status_root)

    def report():
        # Published even when checks find violations.
        rules = quality.business_rules(w.sessions_enriched, w.session_fact, w.clean_title_platforms,
                                       w.transaction_fact, w.row_count("title_platforms"), config.broadcast_row_limit)
        table = quality.quality_report({t: getattr(w, t) for t in quality.CLEAN_TABLES}, rules)
        store_version(table, os.path.join(root, "tables", "quality_report"))

    marts = [(name, getattr(w, name), None, False) for name in (
        "monetization_mart", "title_performance_mart", "studio_kpis_mart", "live_ops_health_mart",
        "player_retention_mart", "player_leaderboard_mart")]
    results = _in_parallel([lambda m=m: s._put(w, *m) for m in marts] + [title_history, status_history, report],
                           workers)
    for name, stored, count in results[:len(marts)]:
        w.__dict__[name] = stored
        s.counts[name] = count
    counts = [(name, s.counts[name]) for name in STORED_TABLES]
    return spark.createDataFrame(counts, COUNTS_DDL)


def published_table_checks(spark: SparkSession, raw_dir: str, root: str | None = None,
                           config: Config = Config(), workers: int = 4) -> DataFrame:
    """Build and store the warehouse, then count the violations of every check on the tables people read."""
    root = root or default_root(spark, raw_dir, "warehouse")
    full_build(spark, raw_dir, root, config, workers)
    return published.published_table_checks({
        name: spark.read.parquet(latest_path(spark, os.path.join(root, "tables", name)))
        for name in published.PUBLISHED_KEYS})


# ---- incremental session fact ---------------------------------------------------------

def _enrich_sessions(raw_sessions: DataFrame, w: Warehouse) -> DataFrame:
    from questline.plans import intermediate
    deduped = cleaning.dedupe_play_sessions(raw_sessions)
    enriched = intermediate.sessions_enriched(
        deduped, w.clean_players, w.clean_releases, w.config,
        players_rows=w.row_count("players"), releases_rows=w.row_count("releases"))
    return core.session_fact(enriched)


def merge_session_batch(spark: SparkSession, target: str, batch_raw: DataFrame, w: Warehouse) -> None:
    """Add the sessions of one batch of raw rows that the stored session fact at ``target`` lacks.

    Reloads of stored ids change nothing, since the stored row is the earlier
    load, so no stored file is ever rewritten. After a stop at any point,
    running the batch again adds what is missing and nothing twice.
    """
    new_rows = _enrich_sessions(batch_raw, w)
    # Known ids are looked up across all months (only the id column is read),
    # since a reload may carry a different start time than the stored row.
    known = spark.read.schema(new_rows.schema).parquet(target).select("session_id")
    append_table(new_rows.join(known, "session_id", "left_anti"), target, ["session_month"])


def session_fact_incremental_merge(spark: SparkSession, raw_dir: str, root: str | None = None,
                                   cutoff: dt.datetime | None = None, config: Config = Config()) -> DataFrame:
    """Build the session fact from rows loaded up to ``cutoff``, then merge all later loads."""
    root = root or default_root(spark, raw_dir, "incremental")
    cutoff = cutoff or config.as_of_time
    w = Warehouse(spark, raw_dir, config)
    raw = w.raw("play_sessions")
    target = os.path.join(root, "session_fact")
    write_table(_enrich_sessions(raw.where(F.col("_loaded_at") <= F.lit(cutoff)), w), target, ["session_month"])
    merge_session_batch(spark, target, raw.where(F.col("_loaded_at") > F.lit(cutoff)), w)
    schema = StructType.fromDDL(CORE_DDL["session_fact"])
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


# ---- reference SQL ----------------------------------------------------------------
INGEST_RAW_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_TABLES)


def _full_build_sql() -> str:
    from questline.plans import marts
    stored = {
        "clean_platforms": cleaning.CLEAN_PLATFORMS_SQL,
        "clean_titles": cleaning.CLEAN_TITLES_SQL,
        "clean_title_platforms": cleaning.CLEAN_TITLE_PLATFORMS_SQL,
        "clean_skus": cleaning.CLEAN_SKUS_SQL,
        "clean_players": cleaning.CLEAN_PLAYERS_SQL,
        "clean_releases": cleaning.CLEAN_RELEASES_SQL,
        "dedupe_play_sessions": cleaning.DEDUPE_PLAY_SESSIONS_SQL,
        "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
        "clean_high_scores": cleaning.CLEAN_HIGH_SCORES_SQL,
        "clean_reviews": cleaning.CLEAN_REVIEWS_SQL,
        "clean_marketing_spend": cleaning.CLEAN_MARKETING_SPEND_SQL,
        "date_calendar": core.DATE_CALENDAR_SQL,
        "platform_dim": cleaning.CLEAN_PLATFORMS_SQL,
        "sku_dim": core.SKU_DIM_SQL,
        "session_fact": core.SESSION_FACT_SQL,
        "transaction_fact": core.TRANSACTION_FACT_SQL,
        "title_dim": core.TITLE_DIM_SQL,
        "player_dim": core.PLAYER_DIM_SQL,
        "high_score_fact": core.HIGH_SCORE_FACT_SQL,
        "release_fact": core.RELEASE_FACT_SQL,
        "monetization_mart": marts.MONETIZATION_MART_SQL,
        "title_performance_mart": marts.TITLE_PERFORMANCE_MART_SQL,
        "studio_kpis_mart": marts.STUDIO_KPIS_MART_SQL,
        "live_ops_health_mart": marts.LIVE_OPS_HEALTH_MART_SQL,
        "player_retention_mart": marts.PLAYER_RETENTION_MART_SQL,
        "player_leaderboard_mart": marts.PLAYER_LEADERBOARD_MART_SQL,
    }
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
                               for name, sql in stored.items())


FULL_BUILD_ROW_COUNTS_SQL = _full_build_sql()

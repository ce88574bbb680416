"""Type-2 history tables and their storage.

Every run writes the new history to a fresh numbered folder and never
over the version it read, so a failed run leaves the previous version
intact and readers always see a complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from questline.functions import calendar_days, exact, month_start, ratio
from questline.operators import scd2_apply
from questline.plans.core import conform
from questline.sources.versions import latest_path, store_version
from questline.sql_text import exact_ratio

TITLE_TRACKED = ["list_price_usd", "sunset_date"]
TITLE_CARRIED = ["title_name", "monetization_model"]
STATUS_TRACKED = ["account_status"]
STATUS_CARRIED = ["last_login_at"]

SNAPSHOT_TITLES_DDL = (
    "title_id string, title_name string, monetization_model string, list_price_usd decimal(10,2), "
    "sunset_date date, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
SNAPSHOT_STATUS_DDL = (
    "player_id string, account_status string, last_login_at timestamp_ntz, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz"
)


def latest_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete history version under ``root``, or None."""
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else None


def store_history(history: DataFrame, root: str) -> str:
    """Write ``history`` as the next version under ``root`` and return its path."""
    store_version(history, root)
    return latest_path(history.sparkSession, root)


def snapshot_titles_run(history: DataFrame | None, clean_titles: DataFrame, at) -> DataFrame:
    """Apply one snapshot run of the cleaned titles at ``at``."""
    nxt = scd2_apply(history, clean_titles, "title_id", TITLE_TRACKED, TITLE_CARRIED, at)
    return nxt.select("title_id", "title_name", "monetization_model", "list_price_usd", "sunset_date",
                      "valid_from", "valid_to")


def snapshot_status_run(history: DataFrame | None, state: DataFrame, at) -> DataFrame:
    """Apply one account-status run: ``state`` holds each player's status and last login."""
    nxt = scd2_apply(history, state, "player_id", STATUS_TRACKED, STATUS_CARRIED, at)
    return nxt.select("player_id", "account_status", "last_login_at", "valid_from", "valid_to")


def account_status_history(spark: SparkSession, account_extracts: DataFrame, root: str) -> DataFrame:
    """The stored status history brought up to date with all extracts, as a new stored version.

    Versions stored before count as extracts at the time they opened, so the
    history keeps what it knew from extracts that are gone by now, and an
    extract that arrives late takes its place in time instead of being skipped.
    """
    columns = ["player_id", "extracted_at", "account_status", "last_login_at"]
    known, history = account_extracts.select(columns), latest_history(spark, root)
    if history is not None:
        known = known.unionByName(history.withColumnRenamed("valid_from", "extracted_at").select(columns))
    return spark.read.parquet(store_history(account_status_history_all(known), root))


def account_status_history_all(account_extracts: DataFrame) -> DataFrame:
    """The full history from every extract in one pass.

    Equivalent to applying the extracts one run at a time: a player's open
    version always carries the status of the player's latest extract, so a
    version opens exactly where the status differs from the player's previous
    extract (NULL-safe), and closes where the next one opens.
    """
    rows = account_extracts.select("player_id", "extracted_at", "account_status", "last_login_at").distinct()
    w = Window.partitionBy("player_id").orderBy("extracted_at")
    opens = rows.withColumn("_prev_at", F.lag("extracted_at").over(w)) \
        .withColumn("_prev_status", F.lag("account_status").over(w)) \
        .where(F.col("_prev_at").isNull() | ~F.col("account_status").eqNullSafe(F.col("_prev_status")))
    wv = Window.partitionBy("player_id").orderBy("extracted_at")
    return opens.select(
        "player_id", "account_status", "last_login_at",
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(wv).alias("valid_to"),
    )


# ---- reference SQL ----------------------------------------------------------------
SNAPSHOT_TITLES_SQL = """
SELECT title_id, trim(title_name) AS title_name, monetization_model, list_price_usd, sunset_date,
       TIMESTAMP '2026-08-05 06:00:00' AS valid_from, NULL::TIMESTAMP AS valid_to
FROM titles"""

SNAPSHOT_ACCOUNT_STATUS_SQL = """
WITH runs AS (SELECT DISTINCT player_id, extracted_at, account_status, last_login_at FROM account_extracts),
opened AS (
  SELECT r.* FROM runs r
  WHERE NOT EXISTS (SELECT 1 FROM runs e WHERE e.player_id = r.player_id AND e.extracted_at < r.extracted_at)
     OR (SELECT e.account_status FROM runs e WHERE e.player_id = r.player_id AND e.extracted_at < r.extracted_at
         ORDER BY e.extracted_at DESC LIMIT 1) IS DISTINCT FROM r.account_status)
SELECT player_id, account_status, last_login_at, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY player_id ORDER BY extracted_at) AS valid_to
FROM opened"""


def account_status_transitions(status_history: DataFrame) -> DataFrame:
    """Account state changes by month: how many, of how many players, and after how long in the state left.

    Statuses are compared without case and outer spaces, and a player's
    successive versions with the same status count as one period.
    """
    own = Window.partitionBy("player_id").orderBy("valid_from")
    named = status_history.select("player_id", "valid_from", F.lower(F.trim("account_status")).alias("to_status"))
    periods = named.withColumn("from_status", F.lag("to_status").over(own)).where(
        ~F.col("to_status").eqNullSafe(F.col("from_status")))
    moves = periods.withColumn("_since", F.lag("valid_from").over(own)).where(F.col("_since").isNotNull())
    days = calendar_days("_since", "valid_from")
    return conform(
        moves.groupBy(month_start("valid_from").alias("transition_month"), "from_status", "to_status").agg(
            F.count("*").alias("transitions"), F.countDistinct("player_id").alias("players"),
            ratio(exact(F.sum(days)), exact(F.count("*")), 2).alias("avg_days_in_from_status")),
        "transition_month date, from_status string, to_status string, transitions bigint, players bigint, "
        "avg_days_in_from_status decimal(12,2)")


ACCOUNT_STATUS_TRANSITIONS_SQL = f"""
WITH states AS (SELECT DISTINCT player_id, extracted_at, lower(trim(account_status)) AS status FROM account_extracts),
starts AS (
  SELECT s.player_id, s.extracted_at, s.status FROM states s
  WHERE (SELECT arg_max(e.status, e.extracted_at) FROM states e
         WHERE e.player_id = s.player_id AND e.extracted_at < s.extracted_at) IS DISTINCT FROM s.status),
moves AS (
  SELECT player_id, extracted_at, status AS to_status,
         lag(status) OVER w AS from_status, extracted_at::DATE - (lag(extracted_at) OVER w)::DATE AS days
  FROM starts WINDOW w AS (PARTITION BY player_id ORDER BY extracted_at))
SELECT date_trunc('month', extracted_at)::DATE AS transition_month, from_status, to_status, count(*) AS transitions,
       count(DISTINCT player_id) AS players, {exact_ratio('sum(days)', 'count(*)', 2)} AS avg_days_in_from_status
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL"""

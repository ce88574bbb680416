"""Cleaning: one function per raw table, raw frame in, cleaned frame out.

Only :func:`dedupe_play_sessions` changes the row count; the others type,
trim, normalize and rename.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.config import Config
from questline.functions import (
    blank_to_null,
    clean_country_code,
    normalize_label,
    revision_stamp,
    to_utc,
)
from questline.operators import keep_first
from questline.sql_text import new_york_to_utc, with_ctes


def clean_platforms(platforms: DataFrame, revision: int = 3) -> DataFrame:
    return platforms.select(
        F.col("platform").alias("platform_id"),
        "platform_family",
        "storefront_fee_rate",
        revision_stamp(revision).alias("additional_fee"),
    )


def clean_titles(titles: DataFrame) -> DataFrame:
    return titles.select(
        "title_id",
        F.trim("title_name").alias("title_name"),
        F.trim("genre").alias("genre"),
        F.trim("sub_genre").alias("sub_genre"),
        "monetization_model",
        "launch_date",
        "list_price_usd",
        F.trim("internal_team").alias("internal_team"),
        F.trim("engine").alias("engine"),
        "esrb_rating",
        "is_live_service",
        "sunset_date",
        F.col("_loaded_at").alias("loaded_at"),
    )


def clean_title_platforms(title_platforms: DataFrame) -> DataFrame:
    return title_platforms.select(
        "title_id",
        F.col("platform").alias("platform_id"),
        "platform_launch_date",
        "store_page_url",
    )


def clean_skus(skus: DataFrame) -> DataFrame:
    return skus.select(
        "sku_id", "title_id", F.trim("sku_name").alias("sku_name"), "sku_category",
        "price_usd", "is_active", "first_available_date",
    )


def clean_players(players: DataFrame) -> DataFrame:
    return players.select(
        "player_id",
        "registered_at",
        F.col("platform_registered_on").alias("platform_registered_on_id"),
        "birth_year",
        "marketing_opt_in",
        "account_status",
        "last_login_at",
        F.col("_loaded_at").alias("loaded_at"),
        clean_country_code("country_code").alias("country_code"),
        normalize_label("acquisition_channel").alias("acquisition_channel"),
        blank_to_null("acquisition_campaign_id").alias("acquisition_campaign_id"),
        F.lower(F.trim("email")).alias("email_address"),
    )


def clean_releases(releases: DataFrame) -> DataFrame:
    return releases.select(
        "release_id", "title_id", "app_version", "released_at", "release_type",
        F.trim("release_notes").alias("release_notes"),
        "dev_days_estimated", "dev_days_actual", "qa_bug_count", "is_rollback",
        F.col("_loaded_at").alias("loaded_at"),
    )


SESSION_COLUMNS = [
    "session_id", "player_id", "title_id", "platform_id", "session_start_at", "session_end_at",
    "duration_seconds", "device_model", "app_version", "levels_completed", "crashed_flag",
    "network_type", "loaded_at", "country_code",
]


def clean_session_rows(play_sessions: DataFrame) -> DataFrame:
    """Per-row cleaning of session rows (no deduplication)."""
    return play_sessions.select(
        "session_id", "player_id", "title_id",
        F.col("platform").alias("platform_id"),
        "session_start_at", "session_end_at", "duration_seconds", "device_model", "app_version",
        "levels_completed", "crashed_flag", "network_type",
        F.col("_loaded_at").alias("loaded_at"),
        clean_country_code("country_code").alias("country_code"),
    )


def first_load_order(columns: list[str]) -> list:
    """Sort order that picks a session id's kept row.

    Earliest load, then earliest start. Rows still tied are copies; the
    remaining columns (non-NULL values first) break the tie so the choice is
    the same on every run.
    """
    head = ["loaded_at", "session_start_at"]
    rest = [c for c in columns if c not in head and c != "session_id"]
    return [F.col(c).asc() for c in head] + [F.col(c).asc_nulls_last() for c in rest]


def dedupe_play_sessions(play_sessions: DataFrame) -> DataFrame:
    """One row per session id: its earliest load, then earliest start.

    Reloads carry the same values with a later load time, so keeping the
    earliest load makes the result independent of later reloads.
    """
    cleaned = clean_session_rows(play_sessions)
    return keep_first(cleaned, ["session_id"], first_load_order(SESSION_COLUMNS)).select(*SESSION_COLUMNS)


def clean_transactions(transactions: DataFrame, config: Config = Config()) -> DataFrame:
    return transactions.select(
        "transaction_id", "player_id", "title_id", "transaction_type", "currency_code",
        "payment_method",
        F.col("platform").alias("platform_id"),
        F.col("transaction_at").alias("transaction_at_local"),
        "gross_amount_usd", "platform_fee_usd", "local_amount", "is_first_purchase",
        F.col("_loaded_at").alias("loaded_at"),
        to_utc("transaction_at", config.source_time_zone).alias("transaction_at"),
        (-F.col("gross_amount_usd")).alias("gross_amount_usd_signed"),
        blank_to_null("sku_id").alias("sku_id"),
    )


def clean_high_scores(high_scores: DataFrame) -> DataFrame:
    return high_scores.select(
        "score_id", "player_id", "title_id", "leaderboard_id", "score_value", "submitted_at",
        "is_verified", "flagged_for_cheating", F.col("_loaded_at").alias("loaded_at"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", "player_id", "title_id", F.col("platform").alias("platform_id"), "rating",
        "review_text_length", "reviewed_at", "is_recommended", "playtime_at_review_hours",
    )


def clean_marketing_spend(marketing_spend: DataFrame) -> DataFrame:
    return marketing_spend.select(
        "campaign_id", "title_id", normalize_label("channel").alias("channel"), "week_start_date",
        "spend_usd", "impressions", "clicks", "installs",
    )


# ---- reference SQL ----------------------------------------------------------------

CLEAN_PLATFORMS_SQL = """
SELECT platform AS platform_id, platform_family, storefront_fee_rate, 3::DECIMAL(9,0) AS additional_fee
FROM platforms"""

CLEAN_TITLES_SQL = """
SELECT title_id, trim(title_name) AS title_name, trim(genre) AS genre, trim(sub_genre) AS sub_genre,
       monetization_model, launch_date, list_price_usd, trim(internal_team) AS internal_team,
       trim(engine) AS engine, esrb_rating, is_live_service, sunset_date, _loaded_at AS loaded_at
FROM titles"""

CLEAN_PLAYERS_SQL = """
SELECT player_id, registered_at, platform_registered_on AS platform_registered_on_id, birth_year,
       marketing_opt_in, account_status, last_login_at, _loaded_at AS loaded_at,
       nullif(upper(trim(country_code)), '') AS country_code,
       lower(replace(trim(acquisition_channel), ' ', '_')) AS acquisition_channel,
       nullif(trim(acquisition_campaign_id), '') AS acquisition_campaign_id,
       lower(trim(email)) AS email_address
FROM players"""

CLEAN_MARKETING_SPEND_SQL = """
SELECT campaign_id, title_id, lower(replace(trim(channel), ' ', '_')) AS channel, week_start_date,
       spend_usd, impressions, clicks, installs
FROM marketing_spend"""

DEDUPE_PLAY_SESSIONS_CTE = """
dedupe_play_sessions AS (
  SELECT session_id, player_id, title_id, platform AS platform_id, session_start_at, session_end_at,
         duration_seconds, device_model, app_version, levels_completed, crashed_flag, network_type,
         _loaded_at AS loaded_at, nullif(upper(trim(country_code)), '') AS country_code
  FROM play_sessions
  QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY _loaded_at, session_start_at, player_id NULLS LAST, title_id NULLS LAST, platform NULLS LAST,
             session_end_at NULLS LAST, duration_seconds NULLS LAST, device_model NULLS LAST, app_version NULLS LAST,
             levels_completed NULLS LAST, crashed_flag NULLS LAST, network_type NULLS LAST,
             nullif(upper(trim(country_code)), '') NULLS LAST) = 1
)"""

DEDUPE_PLAY_SESSIONS_SQL = with_ctes(DEDUPE_PLAY_SESSIONS_CTE, select="SELECT * FROM dedupe_play_sessions")

CLEAN_TRANSACTIONS_CTE = f"""
clean_transactions AS (
  SELECT transaction_id, player_id, title_id, transaction_type, currency_code, payment_method,
         platform AS platform_id, transaction_at AS transaction_at_local, gross_amount_usd, platform_fee_usd,
         local_amount, is_first_purchase, _loaded_at AS loaded_at,
         {new_york_to_utc('transaction_at')} AS transaction_at,
         -gross_amount_usd AS gross_amount_usd_signed,
         nullif(trim(sku_id), '') AS sku_id
  FROM transactions
)"""

CLEAN_TRANSACTIONS_SQL = with_ctes(CLEAN_TRANSACTIONS_CTE, select="SELECT * FROM clean_transactions")

CLEAN_TITLE_PLATFORMS_SQL = """
SELECT title_id, platform AS platform_id, platform_launch_date, store_page_url FROM title_platforms"""

CLEAN_SKUS_SQL = """
SELECT sku_id, title_id, trim(sku_name) AS sku_name, sku_category, price_usd, is_active, first_available_date
FROM skus"""

CLEAN_RELEASES_SQL = """
SELECT release_id, title_id, app_version, released_at, release_type, trim(release_notes) AS release_notes,
       dev_days_estimated, dev_days_actual, qa_bug_count, is_rollback, _loaded_at AS loaded_at
FROM releases"""

CLEAN_HIGH_SCORES_SQL = """
SELECT score_id, player_id, title_id, leaderboard_id, score_value, submitted_at, is_verified, flagged_for_cheating,
       _loaded_at AS loaded_at
FROM high_scores"""

CLEAN_REVIEWS_SQL = """
SELECT review_id, player_id, title_id, platform AS platform_id, rating, review_text_length, reviewed_at,
       is_recommended, playtime_at_review_hours
FROM reviews"""

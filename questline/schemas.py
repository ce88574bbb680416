"""Declared schemas of the raw inputs and of the contracted core tables.

Raw tables are always read with these schemas, never inferred. The core
tables are checked against theirs before they are stored.
"""

from __future__ import annotations

# Raw tables as the loaders deliver them, in file column order.
RAW_DDL = {
    "platforms": "platform string, platform_family string, storefront_fee_rate decimal(4,3)",
    "titles": (
        "title_id string, title_name string, genre string, sub_genre string, "
        "monetization_model string, launch_date date, list_price_usd decimal(10,2), "
        "internal_team string, engine string, esrb_rating string, is_live_service boolean, "
        "sunset_date date, _loaded_at timestamp_ntz"
    ),
    "title_platforms": (
        "title_id string, platform string, platform_launch_date date, store_page_url string"
    ),
    "skus": (
        "sku_id string, title_id string, sku_name string, sku_category string, "
        "price_usd decimal(10,2), is_active boolean, first_available_date date"
    ),
    "players": (
        "player_id string, registered_at timestamp_ntz, country_code string, "
        "platform_registered_on string, acquisition_channel string, "
        "acquisition_campaign_id string, birth_year bigint, email string, "
        "marketing_opt_in boolean, account_status string, last_login_at timestamp_ntz, "
        "_loaded_at timestamp_ntz"
    ),
    "releases": (
        "release_id string, title_id string, app_version string, released_at timestamp_ntz, "
        "release_type string, release_notes string, dev_days_estimated bigint, "
        "dev_days_actual bigint, qa_bug_count bigint, is_rollback boolean, "
        "_loaded_at timestamp_ntz"
    ),
    "play_sessions": (
        "session_id string, player_id string, title_id string, platform string, "
        "session_start_at timestamp_ntz, session_end_at timestamp_ntz, duration_seconds bigint, "
        "device_model string, app_version string, country_code string, "
        "levels_completed bigint, crashed_flag boolean, network_type string, "
        "_loaded_at timestamp_ntz"
    ),
    "transactions": (
        "transaction_id string, player_id string, title_id string, platform string, "
        "transaction_at timestamp_ntz, transaction_type string, sku_id string, "
        "gross_amount_usd decimal(12,2), platform_fee_usd decimal(12,2), "
        "currency_code string, local_amount decimal(14,2), payment_method string, "
        "is_first_purchase boolean, _loaded_at timestamp_ntz"
    ),
    "high_scores": (
        "score_id string, player_id string, title_id string, leaderboard_id string, "
        "score_value decimal(38,0), submitted_at timestamp_ntz, is_verified boolean, "
        "flagged_for_cheating boolean, _loaded_at timestamp_ntz"
    ),
    "reviews": (
        "review_id string, player_id string, title_id string, platform string, "
        "rating bigint, review_text_length bigint, reviewed_at timestamp_ntz, "
        "is_recommended boolean, playtime_at_review_hours decimal(6,1)"
    ),
    "marketing_spend": (
        "campaign_id string, title_id string, channel string, week_start_date date, "
        "spend_usd decimal(12,2), impressions bigint, clicks bigint, installs bigint"
    ),
    "account_extracts": (
        "player_id string, account_status string, last_login_at timestamp_ntz, "
        "extracted_at timestamp_ntz"
    ),
}

RAW_TABLES = tuple(RAW_DDL)

# Contracted core tables: exact column names and types, plus the key that may
# never be NULL.
CORE_DDL = {
    "sku_dim": (
        "sku_id string, title_id string, title_name string, sku_name string, "
        "sku_category string, price_usd decimal(12,2), is_active boolean, "
        "first_available_date date, legacy_sku_id string"
    ),
    "date_calendar": (
        "date_day date, year_number int, quarter_number int, month_number int, "
        "month_name string, day_of_month int, day_of_week_iso int, day_name string, "
        "is_weekend boolean, week_start_date date, month_start_date date, "
        "quarter_start_date date, is_within_history_window boolean"
    ),
    "title_dim": (
        "title_id string, title_name string, genre string, sub_genre string, "
        "monetization_model string, is_live_service boolean, launch_date date, "
        "list_price_usd decimal(12,2), internal_team string, engine string, "
        "esrb_rating string, sunset_date date, days_since_launch int, "
        "earliest_platform_launch_date date, first_session_at timestamp_ntz, "
        "last_session_at timestamp_ntz, days_since_last_session int, platform_count int, "
        "lifecycle_stage string, lifetime_sessions int, lifetime_players int, "
        "sessions_last_60d int, active_players_last_90d int, "
        "avg_review_rating decimal(4,2), review_count int, recommend_rate decimal(5,4)"
    ),
    "player_dim": (
        "player_id string, registered_at timestamp_ntz, registration_cohort_month date, "
        "country_code string, platform_registered_on_id string, acquisition_channel string, "
        "acquisition_campaign_id string, birth_year int, age_years int, "
        "marketing_opt_in boolean, account_status string, last_login_at timestamp_ntz, "
        "lifetime_sessions int, lifetime_valid_sessions int, "
        "lifetime_play_minutes decimal(12,2), distinct_titles_played int, "
        "first_session_at timestamp_ntz, last_session_at timestamp_ntz, "
        "days_since_last_session int, favorite_title_id string, favorite_title_name string, "
        "primary_platform_id string, live_service_net_usd decimal(12,2), "
        "lifetime_net_revenue_usd decimal(12,2), lifetime_studio_net_usd decimal(12,2), "
        "payer_segment string, is_payer boolean, first_purchase_at timestamp_ntz, "
        "is_churned boolean"
    ),
    "session_fact": (
        "session_id string, player_id string, title_id string, platform_id string, "
        "release_id_in_effect string, session_start_at timestamp_ntz, "
        "session_end_at timestamp_ntz, session_date date, session_month date, "
        "session_week date, duration_seconds int, session_duration_minutes decimal(12,2), "
        "is_valid_session boolean, levels_completed int, crashed_flag boolean, "
        "network_type string, device_model string, app_version string, "
        "release_version_in_effect string, country_code string, "
        "registration_cohort_month date, week_offset_from_registration int, "
        "is_weekend_session boolean"
    ),
    "transaction_fact": (
        "transaction_id string, player_id string, title_id string, platform_id string, "
        "sku_id string, transaction_at timestamp_ntz, transaction_at_local timestamp_ntz, "
        "transaction_date date, transaction_month date, transaction_type string, "
        "revenue_stream_group string, is_live_service_revenue boolean, "
        "is_first_purchase boolean, currency_code string, payment_method string, "
        "gross_amount_usd decimal(12,2), platform_fee_usd decimal(12,2), "
        "net_amount_usd decimal(12,2), studio_net_revenue_usd decimal(12,2)"
    ),
    "high_score_fact": (
        "score_id string, player_id string, title_id string, leaderboard_id string, "
        "score_value decimal(38,0), submitted_at timestamp_ntz, submitted_date date, "
        "is_verified boolean, flagged_for_cheating boolean, leaderboard_rank int, "
        "score_percentile decimal(6,4)"
    ),
    "release_fact": (
        "release_id string, title_id string, app_version string, released_at timestamp_ntz, "
        "released_date date, release_type string, is_rollback boolean, "
        "dev_days_estimated int, dev_days_actual int, dev_days_variance int, "
        "dev_days_variance_pct decimal(9,4), is_over_budget boolean, qa_bug_count int, "
        "sessions_10d_before int, sessions_10d_after int, session_count_delta int, "
        "active_players_10d_before int, active_players_10d_after int, "
        "crash_rate_10d_before decimal(6,4), crash_rate_10d_after decimal(6,4), "
        "avg_minutes_10d_before decimal(12,2), avg_minutes_10d_after decimal(12,2), "
        "made_engagement_worse boolean"
    ),
}

CORE_KEYS = {
    "sku_dim": "sku_id",
    "date_calendar": "date_day",
    "title_dim": "title_id",
    "player_dim": "player_id",
    "session_fact": "session_id",
    "transaction_fact": "transaction_id",
    "high_score_fact": "score_id",
    "release_fact": "release_id",
}


"""Dimensions and facts: the conformed tables every report reads."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questline.config import Config
from questline.functions import (
    calendar_days,
    day_name,
    exact,
    iso_weekday,
    legacy_sku_id,
    month_name,
    month_start,
    quarter_start,
    ratio,
    week_start,
)
from questline.operators import with_rank_stats, window_join
from questline.schemas import CORE_DDL
from questline.plans.cleaning import CLEAN_TRANSACTIONS_CTE, DEDUPE_PLAY_SESSIONS_CTE
from questline.plans.intermediate import (
    PLAYER_ACTIVITY_CTE,
    SESSIONS_ENRICHED_CTE,
    TITLE_ACTIVITY_CTE,
    TRANSACTIONS_ENRICHED_CTE,
)
from questline.sql_text import exact_ratio, with_ctes


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    schema = StructType.fromDDL(ddl)
    current = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        F.col(f.name) if current.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def date_calendar(spark: SparkSession, config: Config = Config()) -> DataFrame:
    """One row per day from the window start up to (not including) the calendar end."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(config.window_start_date),
                             F.date_sub(F.lit(config.date_spine_end_date), 1))).alias("date_day")
    )
    d = F.col("date_day")
    return conform(days.select(
        d.alias("date_day"),
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_weekday(d).alias("day_of_week_iso"),
        day_name(d).alias("day_name"),
        iso_weekday(d).isin(6, 7).alias("is_weekend"),
        week_start(d).alias("week_start_date"),
        month_start(d).alias("month_start_date"),
        quarter_start(d).alias("quarter_start_date"),
        d.between(F.lit(config.window_start_date), F.lit(config.window_end_date)).alias("is_within_history_window"),
    ), CORE_DDL["date_calendar"])


def platform_dim(clean_platforms: DataFrame) -> DataFrame:
    return clean_platforms.select("platform_id", "platform_family", "storefront_fee_rate", "additional_fee")


def sku_dim(clean_skus: DataFrame, clean_titles: DataFrame) -> DataFrame:
    names = clean_titles.select("title_id", "title_name")
    return conform(
        clean_skus.join(names, "title_id", "left").withColumn("legacy_sku_id", legacy_sku_id("sku_id")),
        CORE_DDL["sku_dim"],
    )


def lifecycle_stage(age: Column, idle: Column, actives_90d: Column, config: Config) -> Column:
    """First matching stage: launch window, sunset candidate, growth, mature, declining."""
    return (
        F.when(age <= config.launch_window_days, "launch_window")
        .when((F.coalesce(idle, F.lit(config.never_played_idle_days)) > config.sunset_idle_days)
              & (age > config.growth_max_age_days), "sunset_candidate")
        .when(age <= config.growth_max_age_days, "growth")
        .when(F.coalesce(actives_90d, F.lit(0)) >= config.min_active_players_threshold, "mature")
        .otherwise("declining")
    )


def title_dim(clean_titles: DataFrame, activity_full: DataFrame, clean_title_platforms: DataFrame,
              config: Config = Config()) -> DataFrame:
    """Titles with platform reach, activity, reviews and lifecycle stage at the as-of date."""
    reach = clean_title_platforms.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("platform_count"),
        F.min("platform_launch_date").alias("earliest_platform_launch_date"),
    )
    j = clean_titles.join(activity_full, "title_id", "left").join(reach, "title_id", "left")
    age = calendar_days("launch_date", F.lit(config.as_of_date))
    zero = F.lit(0)
    out = j.select(
        "title_id", "title_name", "genre", "sub_genre", "monetization_model", "is_live_service",
        "launch_date", "list_price_usd", "internal_team", "engine", "esrb_rating", "sunset_date",
        age.alias("days_since_launch"),
        "earliest_platform_launch_date", "first_session_at", "last_session_at",
        "days_since_last_session",
        F.coalesce("platform_count", zero).alias("platform_count"),
        lifecycle_stage(age, F.col("days_since_last_session"), F.col("active_players_last_90d"), config)
        .alias("lifecycle_stage"),
        F.coalesce("lifetime_sessions", zero).alias("lifetime_sessions"),
        F.coalesce("lifetime_players", zero).alias("lifetime_players"),
        F.coalesce("sessions_last_60d", zero).alias("sessions_last_60d"),
        F.coalesce("active_players_last_90d", zero).alias("active_players_last_90d"),
        ratio(exact("_rating_sum"), exact("review_count"), 2).alias("avg_review_rating"),
        F.coalesce("review_count", zero).alias("review_count"),
        ratio(exact("_recommended"), exact("review_count"), 4).alias("recommend_rate"),
    )
    return conform(out, CORE_DDL["title_dim"])


def player_dim(clean_players: DataFrame, activity: DataFrame, spend: DataFrame,
               clean_titles: DataFrame, config: Config = Config()) -> DataFrame:
    """Every player with engagement, spend, payer segment and churn flag at the as-of date."""
    names = clean_titles.select(F.col("title_id").alias("favorite_title_id"),
                                F.col("title_name").alias("favorite_title_name"))
    j = (
        clean_players.join(activity, "player_id", "left")
        .join(spend.select("player_id", "live_service_net_usd", "lifetime_net_revenue_usd",
                           "lifetime_studio_net_usd", "payer_segment", "is_payer", "first_purchase_at"),
              "player_id", "left")
        .join(names, "favorite_title_id", "left")
    )
    zero = F.lit(0)
    money0 = F.lit(0).cast("decimal(12,2)")
    idle = calendar_days("last_session_at", F.lit(config.as_of_date))
    out = j.select(
        "player_id", "registered_at",
        month_start("registered_at").alias("registration_cohort_month"),
        "country_code", "platform_registered_on_id", "acquisition_channel", "acquisition_campaign_id",
        "birth_year",
        (F.lit(config.as_of_date.year) - F.col("birth_year")).alias("age_years"),
        "marketing_opt_in", "account_status", "last_login_at",
        F.coalesce("lifetime_sessions", zero).alias("lifetime_sessions"),
        F.coalesce("lifetime_valid_sessions", zero).alias("lifetime_valid_sessions"),
        F.coalesce("lifetime_play_minutes", money0).alias("lifetime_play_minutes"),
        F.coalesce("distinct_titles_played", zero).alias("distinct_titles_played"),
        "first_session_at", "last_session_at",
        idle.alias("days_since_last_session"),
        "favorite_title_id", "favorite_title_name", "primary_platform_id",
        F.round(F.coalesce("live_service_net_usd", money0), 2).alias("live_service_net_usd"),
        F.round(F.coalesce("lifetime_net_revenue_usd", money0), 2).alias("lifetime_net_revenue_usd"),
        F.round(F.coalesce("lifetime_studio_net_usd", money0), 2).alias("lifetime_studio_net_usd"),
        F.coalesce("payer_segment", F.lit("non_payer")).alias("payer_segment"),
        F.coalesce("is_payer", F.lit(False)).alias("is_payer"),
        "first_purchase_at",
        F.coalesce(idle > config.churn_days_threshold, F.lit(True)).alias("is_churned"),
    )
    return conform(out, CORE_DDL["player_dim"])


def registrations(clean_players: DataFrame) -> DataFrame:
    """Cohort month and acquisition channel of every player."""
    return clean_players.select("player_id", month_start("registered_at").alias("registration_cohort_month"),
                                "acquisition_channel")


def session_fact(enriched: DataFrame) -> DataFrame:
    out = enriched.withColumn("session_date", F.col("session_start_at").cast("date")) \
        .withColumnRenamed("duration_minutes", "session_duration_minutes")
    return conform(out, CORE_DDL["session_fact"])


def transaction_fact(tx_enriched: DataFrame) -> DataFrame:
    out = tx_enriched.withColumn("transaction_date", F.col("transaction_at").cast("date")) \
        .withColumn("transaction_month", month_start("transaction_at"))
    return conform(out, CORE_DDL["transaction_fact"])


def high_score_fact(clean_scores: DataFrame) -> DataFrame:
    """Submissions ranked within their board; flagged (or unknown-flag) rows get NULL ranks.

    Rank and percentile come from exact counts per distinct score, so a very
    large board is never ranked inside a single task.
    """
    eligible = F.col("flagged_for_cheating") == F.lit(False)
    ranked = with_rank_stats(clean_scores, ["leaderboard_id"], "score_value", eligible=eligible)
    higher = F.col("n_total") - F.col("n_lower") - F.col("n_equal")
    pct = F.when(F.col("n_total") == 1, F.lit(0)).otherwise(
        ratio(exact("n_lower"), exact(F.col("n_total") - 1), 4))
    out = ranked.select(
        "*",
        F.col("submitted_at").cast("date").alias("submitted_date"),
        (higher + 1).alias("leaderboard_rank"),
        F.when(F.col("n_total").isNotNull(), pct).alias("score_percentile"),
    )
    return conform(out, CORE_DDL["high_score_fact"])


def _exceeds(num_a: Column, den_a: Column, num_b: Column, den_b: Column, margin: str) -> Column:
    """Exact test of ``num_a/den_a > num_b/den_b + margin``; a zero denominator means a rate of 0."""
    m = Fraction(margin)
    a_n = F.when(den_a > 0, num_a).otherwise(0).cast("decimal(38,0)")
    a_d = F.when(den_a > 0, den_a).otherwise(1).cast("decimal(38,0)")
    b_n = F.when(den_b > 0, num_b).otherwise(0).cast("decimal(38,0)")
    b_d = F.when(den_b > 0, den_b).otherwise(1).cast("decimal(38,0)")
    lhs = a_n * b_d * F.lit(m.denominator)
    rhs = b_n * a_d * F.lit(m.denominator) + a_d * b_d * F.lit(m.numerator)
    return lhs > rhs


def release_measures(clean_releases: DataFrame, enriched: DataFrame, config: Config = Config(),
                     releases_rows: int | None = None) -> DataFrame:
    """Engagement counts in the windows before and after each release (one row per release with sessions)."""
    events = enriched.select("title_id", "player_id", "session_start_at", "crashed_flag",
                             "is_valid_session", "duration_minutes")
    paired = window_join(
        clean_releases, events, key="title_id", anchor_id="release_id", anchor_time="released_at",
        event_time="session_start_at", before_days=config.release_window_days,
        after_days=config.release_window_days, anchor_rows=releases_rows,
        broadcast_limit=config.broadcast_row_limit,
    )
    pre = F.col("_is_before")
    post = ~F.col("_is_before")
    crashed = F.coalesce(F.col("crashed_flag"), F.lit(False))
    valid = F.col("is_valid_session")
    mins = F.col("duration_minutes")
    # Two levels: per (release, player) first, then per release; the distinct
    # player counts become counts of pre-aggregated rows.
    per_player = paired.groupBy("_anchor_id", "player_id").agg(
        F.count_if(pre).alias("_sb"),
        F.count_if(post).alias("_sa"),
        F.count_if(pre & crashed).alias("_cb"),
        F.count_if(post & crashed).alias("_ca"),
        F.sum(F.when(pre & valid, mins)).alias("_mb"),
        F.count_if(pre & valid).alias("_vb"),
        F.sum(F.when(post & valid, mins)).alias("_ma"),
        F.count_if(post & valid).alias("_va"),
    )
    known = F.col("player_id").isNotNull()
    return per_player.groupBy(F.col("_anchor_id").alias("release_id")).agg(
        F.sum("_sb").alias("sessions_10d_before"),
        F.sum("_sa").alias("sessions_10d_after"),
        F.count_if(known & (F.col("_sb") > 0)).alias("active_players_10d_before"),
        F.count_if(known & (F.col("_sa") > 0)).alias("active_players_10d_after"),
        F.sum("_cb").alias("crashes_10d_before"),
        F.sum("_ca").alias("crashes_10d_after"),
        F.sum("_mb").alias("_min_sum_before"),
        F.sum("_vb").alias("_valid_before"),
        F.sum("_ma").alias("_min_sum_after"),
        F.sum("_va").alias("_valid_after"),
    )


def release_fact(clean_releases: DataFrame, measures: DataFrame, config: Config = Config()) -> DataFrame:
    """Per release: schedule variance and engagement ten days before versus after."""
    j = clean_releases.join(measures, "release_id", "left")
    z = F.lit(0)
    sb = F.coalesce("sessions_10d_before", z)
    sa = F.coalesce("sessions_10d_after", z)
    cb = F.coalesce("crashes_10d_before", z)
    ca = F.coalesce("crashes_10d_after", z)
    est = F.col("dev_days_estimated")
    act = F.col("dev_days_actual")
    variance = act - est
    out = j.select(
        "release_id", "title_id", "app_version", "released_at",
        F.col("released_at").cast("date").alias("released_date"),
        "release_type", "is_rollback", "dev_days_estimated", "dev_days_actual",
        variance.alias("dev_days_variance"),
        ratio(exact(variance), exact(est), 4).alias("dev_days_variance_pct"),
        (act > est).alias("is_over_budget"),
        "qa_bug_count",
        sb.alias("sessions_10d_before"),
        sa.alias("sessions_10d_after"),
        (sa - sb).alias("session_count_delta"),
        F.coalesce("active_players_10d_before", z).alias("active_players_10d_before"),
        F.coalesce("active_players_10d_after", z).alias("active_players_10d_after"),
        ratio(exact(cb), exact(sb), 4).alias("crash_rate_10d_before"),
        ratio(exact(ca), exact(sa), 4).alias("crash_rate_10d_after"),
        ratio(F.col("_min_sum_before").cast("decimal(22,2)"), exact("_valid_before"), 2).alias("avg_minutes_10d_before"),
        ratio(F.col("_min_sum_after").cast("decimal(22,2)"), exact("_valid_after"), 2).alias("avg_minutes_10d_after"),
        ((sa - sb < 0) | _exceeds(ca, sa, cb, sb, config.crash_rise_threshold)).alias("made_engagement_worse"),
    )
    return conform(out, CORE_DDL["release_fact"])


# ---- reference SQL ----------------------------------------------------------------

TRANSACTION_FACT_CTE = """
transaction_fact AS (
  SELECT transaction_id, player_id, title_id, platform_id, sku_id, transaction_at, transaction_at_local,
         transaction_at::DATE AS transaction_date, date_trunc('month', transaction_at)::DATE AS transaction_month,
         transaction_type, revenue_stream_group, is_live_service_revenue, is_first_purchase, currency_code,
         payment_method, gross_amount_usd, platform_fee_usd, net_amount_usd,
         studio_net_revenue_usd::DECIMAL(12,2) AS studio_net_revenue_usd
  FROM transactions_enriched
)"""

SESSION_FACT_CTE = """
session_fact AS (
  SELECT session_id, player_id, title_id, platform_id, release_id_in_effect, session_start_at, session_end_at,
         session_start_at::DATE AS session_date, session_month, session_week, duration_seconds::INTEGER AS duration_seconds,
         duration_minutes AS session_duration_minutes, is_valid_session, levels_completed::INTEGER AS levels_completed,
         crashed_flag, network_type, device_model, app_version, release_version_in_effect, country_code,
         registration_cohort_month, week_offset_from_registration::INTEGER AS week_offset_from_registration,
         is_weekend_session
  FROM sessions_enriched
)"""

# Every transaction-side reference query starts from these.
TRANSACTION_CTES = (CLEAN_TRANSACTIONS_CTE, TRANSACTIONS_ENRICHED_CTE, TRANSACTION_FACT_CTE)
# Every session-side reference query starts from these.
SESSION_CTES = (DEDUPE_PLAY_SESSIONS_CTE, SESSIONS_ENRICHED_CTE, SESSION_FACT_CTE)

TRANSACTION_FACT_SQL = with_ctes(*TRANSACTION_CTES, select="SELECT * FROM transaction_fact")
SESSION_FACT_SQL = with_ctes(*SESSION_CTES, select="SELECT * FROM session_fact")

DATE_CALENDAR_SQL = """
SELECT d::DATE AS date_day, year(d) AS year_number, quarter(d) AS quarter_number, month(d) AS month_number,
       strftime(d, '%b') AS month_name, day(d) AS day_of_month, isodow(d) AS day_of_week_iso,
       strftime(d, '%a') AS day_name, isodow(d) IN (6, 7) AS is_weekend,
       date_trunc('week', d)::DATE AS week_start_date, date_trunc('month', d)::DATE AS month_start_date,
       date_trunc('quarter', d)::DATE AS quarter_start_date,
       d::DATE BETWEEN DATE '2025-08-01' AND DATE '2026-08-05' AS is_within_history_window
FROM generate_series(DATE '2025-08-01', DATE '2026-11-02', INTERVAL 1 DAY) AS g(d)"""

SKU_DIM_SQL = """
SELECT s.sku_id, s.title_id, trim(t.title_name) AS title_name, trim(s.sku_name) AS sku_name, s.sku_category,
       s.price_usd, s.is_active, s.first_available_date, replace(s.sku_id, 'SKU', 'SK-') AS legacy_sku_id
FROM skus s LEFT JOIN titles t ON t.title_id = s.title_id"""

TITLE_DIM_CTE = f"""
title_reach AS (SELECT title_id, count(*) AS platform_count, min(platform_launch_date) AS earliest_platform_launch_date
                FROM title_platforms GROUP BY title_id),
title_dim AS (
  SELECT t.title_id, trim(t.title_name) AS title_name, trim(t.genre) AS genre, trim(t.sub_genre) AS sub_genre,
         t.monetization_model, t.is_live_service, t.launch_date, t.list_price_usd, trim(t.internal_team) AS internal_team,
         trim(t.engine) AS engine, t.esrb_rating, t.sunset_date,
         (DATE '2026-08-05' - t.launch_date) AS days_since_launch,
         r.earliest_platform_launch_date, a.first_session_at, a.last_session_at, a.days_since_last_session,
         coalesce(r.platform_count, 0) AS platform_count,
         CASE WHEN (DATE '2026-08-05' - t.launch_date) <= 90 THEN 'launch_window'
              WHEN coalesce(a.days_since_last_session, 9999) > 60 AND (DATE '2026-08-05' - t.launch_date) > 365
                THEN 'sunset_candidate'
              WHEN (DATE '2026-08-05' - t.launch_date) <= 365 THEN 'growth'
              WHEN coalesce(a.active_players_last_90d, 0) >= 5 THEN 'mature'
              ELSE 'declining' END AS lifecycle_stage,
         coalesce(a.lifetime_sessions, 0) AS lifetime_sessions, coalesce(a.lifetime_players, 0) AS lifetime_players,
         coalesce(a.sessions_last_60d, 0) AS sessions_last_60d,
         coalesce(a.active_players_last_90d, 0) AS active_players_last_90d,
         {exact_ratio('a.rating_sum', 'a.review_count', 2)} AS avg_review_rating,
         coalesce(a.review_count, 0) AS review_count,
         {exact_ratio('a.recommended', 'a.review_count', 4)} AS recommend_rate
  FROM titles t LEFT JOIN title_activity a ON a.title_id = t.title_id LEFT JOIN title_reach r ON r.title_id = t.title_id
)"""

TITLE_DIM_SQL = with_ctes(DEDUPE_PLAY_SESSIONS_CTE, SESSIONS_ENRICHED_CTE, TITLE_ACTIVITY_CTE, TITLE_DIM_CTE,
                          select="SELECT * FROM title_dim")

PLAYER_SPEND_CTE = """
player_spend AS (
  SELECT player_id,
         coalesce(sum(net_amount_usd) FILTER (is_live_service_revenue), 0) AS live_service_net_usd,
         sum(net_amount_usd) AS lifetime_net_revenue_usd, sum(studio_net_revenue_usd) AS lifetime_studio_net_usd,
         min(transaction_at) FILTER (is_first_purchase) AS first_purchase_at
  FROM transactions_enriched GROUP BY player_id
)"""

PLAYER_DIM_CTE = """
player_dim AS (
  SELECT p.player_id, p.registered_at, date_trunc('month', p.registered_at)::DATE AS registration_cohort_month,
         nullif(upper(trim(p.country_code)), '') AS country_code, p.platform_registered_on AS platform_registered_on_id,
         lower(replace(trim(p.acquisition_channel), ' ', '_')) AS acquisition_channel,
         nullif(trim(p.acquisition_campaign_id), '') AS acquisition_campaign_id,
         p.birth_year, 2026 - p.birth_year AS age_years, p.marketing_opt_in, p.account_status, p.last_login_at,
         coalesce(a.lifetime_sessions, 0) AS lifetime_sessions,
         coalesce(a.lifetime_valid_sessions, 0) AS lifetime_valid_sessions,
         coalesce(a.lifetime_play_minutes, 0) AS lifetime_play_minutes,
         coalesce(a.distinct_titles_played, 0) AS distinct_titles_played,
         a.first_session_at, a.last_session_at,
         (DATE '2026-08-05' - a.last_session_at::DATE) AS days_since_last_session,
         a.favorite_title_id, trim(t.title_name) AS favorite_title_name, a.primary_platform_id,
         coalesce(sp.live_service_net_usd, 0) AS live_service_net_usd,
         coalesce(sp.lifetime_net_revenue_usd, 0) AS lifetime_net_revenue_usd,
         coalesce(sp.lifetime_studio_net_usd, 0) AS lifetime_studio_net_usd,
         CASE WHEN sp.live_service_net_usd >= 300 THEN 'whale' WHEN sp.live_service_net_usd >= 50 THEN 'dolphin'
              WHEN sp.live_service_net_usd >= 0.01 THEN 'minnow' ELSE 'non_payer' END AS payer_segment,
         coalesce(sp.live_service_net_usd >= 0.01, false) AS is_payer,
         sp.first_purchase_at,
         coalesce((DATE '2026-08-05' - a.last_session_at::DATE) > 30, true) AS is_churned
  FROM players p
  LEFT JOIN player_activity a ON a.player_id = p.player_id
  LEFT JOIN player_spend sp ON sp.player_id = p.player_id
  LEFT JOIN titles t ON t.title_id = a.favorite_title_id
)"""

PLAYER_DIM_CTES = (DEDUPE_PLAY_SESSIONS_CTE, SESSIONS_ENRICHED_CTE, PLAYER_ACTIVITY_CTE, CLEAN_TRANSACTIONS_CTE,
                   TRANSACTIONS_ENRICHED_CTE, PLAYER_SPEND_CTE, PLAYER_DIM_CTE)

PLAYER_DIM_SQL = with_ctes(*PLAYER_DIM_CTES, select="SELECT * FROM player_dim")

HIGH_SCORE_FACT_SQL = f"""
WITH eligible AS (
  SELECT score_id,
         rank() OVER (PARTITION BY leaderboard_id ORDER BY score_value DESC) AS leaderboard_rank,
         rank() OVER (PARTITION BY leaderboard_id ORDER BY score_value) - 1 AS n_lower,
         count(*) OVER (PARTITION BY leaderboard_id) AS n_board
  FROM high_scores WHERE flagged_for_cheating = false)
SELECT h.score_id, h.player_id, h.title_id, h.leaderboard_id, h.score_value, h.submitted_at,
       h.submitted_at::DATE AS submitted_date, h.is_verified, h.flagged_for_cheating, e.leaderboard_rank,
       CASE WHEN e.n_board = 1 THEN 0 ELSE {exact_ratio('e.n_lower', 'e.n_board - 1', 4)} END AS score_percentile
FROM high_scores h LEFT JOIN eligible e ON e.score_id = h.score_id"""

RELEASE_MEASURES_CTE = """
release_sessions AS (
  SELECT r.release_id, s.player_id, s.crashed_flag, s.is_valid_session, s.duration_minutes,
         s.session_start_at < r.released_at AS is_pre
  FROM releases r JOIN sessions_enriched s
    ON s.title_id = r.title_id AND s.session_start_at >= r.released_at - INTERVAL 10 DAY
   AND s.session_start_at < r.released_at + INTERVAL 10 DAY),
release_measures AS (
  SELECT release_id,
         count(*) FILTER (WHERE is_pre) AS sb, count(*) FILTER (WHERE NOT is_pre) AS sa,
         count(DISTINCT player_id) FILTER (WHERE is_pre) AS pb, count(DISTINCT player_id) FILTER (WHERE NOT is_pre) AS pa,
         count(*) FILTER (WHERE is_pre AND crashed_flag) AS cb, count(*) FILTER (WHERE NOT is_pre AND crashed_flag) AS ca,
         sum(duration_minutes) FILTER (WHERE is_pre AND is_valid_session) AS mb,
         count(*) FILTER (WHERE is_pre AND is_valid_session) AS vb,
         sum(duration_minutes) FILTER (WHERE NOT is_pre AND is_valid_session) AS ma,
         count(*) FILTER (WHERE NOT is_pre AND is_valid_session) AS va
  FROM release_sessions GROUP BY release_id)"""

RELEASE_FACT_CTE = f"""
release_fact AS (
  SELECT r.release_id, r.title_id, r.app_version, r.released_at, r.released_at::DATE AS released_date, r.release_type,
         r.is_rollback, r.dev_days_estimated, r.dev_days_actual, r.dev_days_actual - r.dev_days_estimated AS dev_days_variance,
         {exact_ratio('r.dev_days_actual - r.dev_days_estimated', 'r.dev_days_estimated', 4)} AS dev_days_variance_pct,
         r.dev_days_actual > r.dev_days_estimated AS is_over_budget, r.qa_bug_count,
         coalesce(m.sb, 0) AS sessions_10d_before, coalesce(m.sa, 0) AS sessions_10d_after,
         coalesce(m.sa, 0) - coalesce(m.sb, 0) AS session_count_delta,
         coalesce(m.pb, 0) AS active_players_10d_before, coalesce(m.pa, 0) AS active_players_10d_after,
         {exact_ratio('m.cb', 'm.sb', 4)} AS crash_rate_10d_before,
         {exact_ratio('m.ca', 'm.sa', 4)} AS crash_rate_10d_after,
         {exact_ratio('m.mb * 100', 'm.vb * 100', 2)} AS avg_minutes_10d_before,
         {exact_ratio('m.ma * 100', 'm.va * 100', 2)} AS avg_minutes_10d_after,
         (coalesce(m.sa, 0) < coalesce(m.sb, 0))
         OR (20 * coalesce(m.ca, 0)::HUGEINT * greatest(coalesce(m.sb, 0), 1)
             > 20 * CASE WHEN coalesce(m.sb, 0) > 0 THEN m.cb ELSE 0 END::HUGEINT * greatest(coalesce(m.sa, 0), 1)
               + greatest(coalesce(m.sa, 0), 1)::HUGEINT * greatest(coalesce(m.sb, 0), 1))
           AS made_engagement_worse
  FROM releases r LEFT JOIN release_measures m ON m.release_id = r.release_id)"""

RELEASE_FACT_SQL = with_ctes(DEDUPE_PLAY_SESSIONS_CTE, SESSIONS_ENRICHED_CTE, RELEASE_MEASURES_CTE, RELEASE_FACT_CTE,
                             select="SELECT * FROM release_fact")

"""Engagement reports: weekly actives by platform, stickiness, the weekend lift and device crash rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.config import Config
from questline.functions import exact, ratio
from questline.operators import window_join
from questline.plans.core import SESSION_CTES, conform
from questline.sql_text import exact_ratio, with_ctes


def weekly_active_players_by_platform(session_fact: DataFrame) -> DataFrame:
    """Distinct players and sessions per platform and ISO week (Monday start)."""
    out = session_fact.groupBy("platform_id", F.col("session_week").alias("week_start_date")).agg(
        F.countDistinct("player_id").alias("active_players"),
        F.count(F.lit(1)).alias("sessions"))
    return conform(out, "platform_id string, week_start_date date, active_players bigint, sessions bigint")


def dau_mau_stickiness(session_fact: DataFrame, config: Config = Config()) -> DataFrame:
    """Average daily actives over monthly actives per title and month.

    Daily actives are counted per (title, day) first and summed to player-days,
    so no player list is held per month. Only sessions dated on or before the
    as-of date count, and a month is measured over its days up to that date.
    """
    as_of = F.lit(config.as_of_date)
    measured = session_fact.where(F.col("session_date") <= as_of)
    daily = measured.groupBy("title_id", "session_month", "session_date").agg(
        F.countDistinct("player_id").alias("_dau"))
    player_days = daily.groupBy("title_id", "session_month").agg(F.sum("_dau").alias("player_days"))
    monthly = measured.groupBy("title_id", "session_month").agg(
        F.countDistinct("player_id").alias("monthly_active_players"))
    month_end = F.last_day("session_month")
    days = F.greatest(F.datediff(F.least(month_end, as_of), F.col("session_month")) + 1, F.lit(0))
    j = monthly.join(player_days, ["title_id", "session_month"])
    out = j.select(
        "title_id", F.col("session_month").alias("activity_month"), "monthly_active_players", "player_days",
        days.alias("days_in_scope"),
        ratio(exact("player_days"), exact(days), 2).alias("avg_daily_active_players"),
        ratio(exact("player_days"), exact(days * F.col("monthly_active_players")), 4).alias("stickiness"),
    )
    return conform(out, "title_id string, activity_month date, monthly_active_players bigint, player_days bigint, "
                        "days_in_scope int, avg_daily_active_players decimal(24,2), stickiness decimal(24,4)")


def weekend_engagement_lift(session_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions per weekend day against sessions per weekday, per title, inside the history window."""
    window_days = calendar.where(F.col("is_within_history_window"))
    day_counts = window_days.agg(F.struct(
        F.count_if(F.col("is_weekend")).alias("weekend"),
        F.count_if(~F.col("is_weekend")).alias("weekday"))).scalar()
    lo = window_days.agg(F.min("date_day")).scalar()
    hi = window_days.agg(F.max("date_day")).scalar()
    in_window = session_fact.where(F.col("session_date").between(lo, hi))
    per = in_window.groupBy("title_id").agg(
        F.count_if(F.col("is_weekend_session")).alias("weekend_sessions"),
        F.count_if(~F.col("is_weekend_session")).alias("weekday_sessions"))
    we_days = day_counts.getField("weekend")
    wd_days = day_counts.getField("weekday")
    out = per.select(
        "title_id", "weekend_sessions", "weekday_sessions",
        ratio(exact("weekend_sessions"), exact(we_days), 2).alias("sessions_per_weekend_day"),
        ratio(exact("weekday_sessions"), exact(wd_days), 2).alias("sessions_per_weekday"),
        ratio(exact(F.col("weekend_sessions") * wd_days), exact(F.col("weekday_sessions") * we_days), 4)
        .alias("weekend_lift"),
    )
    return conform(out, "title_id string, weekend_sessions bigint, weekday_sessions bigint, "
                        "sessions_per_weekend_day decimal(24,2), sessions_per_weekday decimal(24,2), "
                        "weekend_lift decimal(24,4)")


def _days_in_scope_sql(as_of: dt.date) -> str:
    return (f"greatest(least(last_day(session_month), DATE '{as_of.isoformat()}') - session_month + 1, 0)")


WEEKLY_ACTIVE_PLAYERS_BY_PLATFORM_SQL = with_ctes(*SESSION_CTES, select="""
SELECT platform_id, session_week AS week_start_date, count(DISTINCT player_id) AS active_players, count(*) AS sessions
FROM session_fact GROUP BY ALL""")

DAU_MAU_STICKINESS_SQL = with_ctes(*SESSION_CTES, """
measured AS (SELECT * FROM session_fact WHERE session_date <= DATE '2026-08-05'),
daily AS (SELECT title_id, session_month, session_date, count(DISTINCT player_id) AS dau FROM measured GROUP BY ALL)""",
    f"""
monthly AS (
  SELECT s.title_id, s.session_month, count(DISTINCT s.player_id) AS monthly_active_players,
         (SELECT sum(d.dau) FROM daily d WHERE d.title_id = s.title_id AND d.session_month = s.session_month)
           AS player_days,
         {_days_in_scope_sql(Config().as_of_date)} AS days_in_scope
  FROM measured s GROUP BY s.title_id, s.session_month)""", select=f"""
SELECT title_id, session_month AS activity_month, monthly_active_players, player_days, days_in_scope,
       {exact_ratio('player_days', 'days_in_scope', 2)} AS avg_daily_active_players,
       {exact_ratio('player_days', 'days_in_scope * monthly_active_players', 4)} AS stickiness
FROM monthly""")

WEEKEND_ENGAGEMENT_LIFT_SQL = with_ctes(*SESSION_CTES, """
days AS (SELECT count(*) FILTER (WHERE isodow(d) IN (6, 7)) AS we, count(*) FILTER (WHERE isodow(d) NOT IN (6, 7)) AS wd
         FROM generate_series(DATE '2025-08-01', DATE '2026-08-05', INTERVAL 1 DAY) AS g(d))""", """
per AS (SELECT title_id, count(*) FILTER (WHERE is_weekend_session) AS weekend_sessions,
               count(*) FILTER (WHERE NOT is_weekend_session) AS weekday_sessions
        FROM session_fact WHERE session_date BETWEEN DATE '2025-08-01' AND DATE '2026-08-05' GROUP BY title_id)""",
    select=f"""
SELECT title_id, weekend_sessions, weekday_sessions,
       {exact_ratio('weekend_sessions', 'we', 2)} AS sessions_per_weekend_day,
       {exact_ratio('weekday_sessions', 'wd', 2)} AS sessions_per_weekday,
       {exact_ratio('weekend_sessions * wd', 'weekday_sessions * we', 4)} AS weekend_lift
FROM per, days""")


def device_crash_rates(clean_releases: DataFrame, session_fact: DataFrame, config: Config = Config(),
                       releases_rows: int | None = None) -> DataFrame:
    """Crash rates per release, device model and client version, ten days before versus after.

    Sessions of the release's title in ``[t - 10 days, t)`` count as before and
    in ``[t, t + 10 days)`` as after; a NULL device or version forms its own
    group and a NULL crash flag counts as not crashed.
    """
    events = session_fact.select("title_id", "session_start_at", "device_model", "app_version", "crashed_flag")
    paired = window_join(
        clean_releases, events, key="title_id", anchor_id="release_id", anchor_time="released_at",
        event_time="session_start_at", before_days=config.release_window_days,
        after_days=config.release_window_days, anchor_rows=releases_rows,
        broadcast_limit=config.broadcast_row_limit,
    )
    pre = F.col("_is_before")
    crashed = F.coalesce(F.col("crashed_flag"), F.lit(False))
    per = paired.groupBy(F.col("_anchor_id").alias("release_id"), "device_model", "app_version").agg(
        F.count_if(pre).alias("sessions_before"),
        F.count_if(pre & crashed).alias("crashes_before"),
        F.count_if(~pre).alias("sessions_after"),
        F.count_if(~pre & crashed).alias("crashes_after"),
    )
    titles = clean_releases.select("release_id", "title_id")
    out = per.join(titles, "release_id", "inner").select(
        "release_id", "title_id", "device_model", "app_version", "sessions_before", "crashes_before",
        ratio(exact("crashes_before"), exact("sessions_before"), 4).alias("crash_rate_before"),
        "sessions_after", "crashes_after",
        ratio(exact("crashes_after"), exact("sessions_after"), 4).alias("crash_rate_after"),
    )
    return conform(out, "release_id string, title_id string, device_model string, app_version string, "
                        "sessions_before bigint, crashes_before bigint, crash_rate_before decimal(24,4), "
                        "sessions_after bigint, crashes_after bigint, crash_rate_after decimal(24,4)")


DEVICE_CRASH_RATES_SQL = with_ctes(*SESSION_CTES, """
paired AS (
  SELECT r.release_id, r.title_id, s.device_model, s.app_version, coalesce(s.crashed_flag, false) AS crashed,
         s.session_start_at < r.released_at AS is_pre
  FROM releases r JOIN session_fact s
    ON s.title_id = r.title_id AND s.session_start_at >= r.released_at - INTERVAL 10 DAY
   AND s.session_start_at < r.released_at + INTERVAL 10 DAY)""", """
per AS (
  SELECT release_id, title_id, device_model, app_version,
         count(*) FILTER (WHERE is_pre) AS sessions_before, count(*) FILTER (WHERE is_pre AND crashed) AS crashes_before,
         count(*) FILTER (WHERE NOT is_pre) AS sessions_after,
         count(*) FILTER (WHERE NOT is_pre AND crashed) AS crashes_after
  FROM paired GROUP BY ALL)""", select=f"""
SELECT release_id, title_id, device_model, app_version, sessions_before, crashes_before,
       {exact_ratio('crashes_before', 'sessions_before', 4)} AS crash_rate_before,
       sessions_after, crashes_after,
       {exact_ratio('crashes_after', 'sessions_after', 4)} AS crash_rate_after
FROM per""")

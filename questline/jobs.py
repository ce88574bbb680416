"""One entry point per report or table: ``job(spark, raw_dir) -> DataFrame``.

``raw_dir`` is a folder holding the raw tables as ``<name>.parquet``. Each
job builds a :class:`~questline.plans.warehouse.Warehouse` over it and returns
the planned result. Planning may run small jobs that count a side of a join
or rank values; the rest runs when the caller acts on the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from questline.config import Config
from questline.plans import analyses, churn, concurrency, engagement, finance, history, metrics, quality, reception, sketches, sunset
from questline.plans.marts import leaderboard_best_scores
from questline.plans.warehouse import Warehouse


_WAREHOUSES: dict[tuple, Warehouse] = {}


def _local_signature(raw_dir: str) -> tuple | None:
    """Names, sizes and modification times of a local raw folder's files; None if not local."""
    if "://" in raw_dir and not raw_dir.startswith("file://"):
        return None
    root = raw_dir[len("file://"):] if raw_dir.startswith("file://") else raw_dir
    if not os.path.isdir(root):
        return None
    sig = []
    for dirpath, _, files in os.walk(root):
        for f in sorted(files):
            st = os.stat(os.path.join(dirpath, f))
            sig.append((os.path.relpath(os.path.join(dirpath, f), root), st.st_size, st.st_mtime_ns))
    return tuple(sorted(sig))


def _wh(spark: SparkSession, raw_dir: str, config: Config | None = None) -> Warehouse:
    """The warehouse over ``raw_dir``, shared by jobs of one session while the files are unchanged.

    Sharing keeps the typed reads, row-count bounds and composed plans of one
    folder from being rebuilt by every job.
    """
    config = config or Config()
    sig = _local_signature(raw_dir)
    if sig is None:
        return Warehouse(spark, raw_dir, config)
    key = (id(spark), os.path.abspath(raw_dir), config)
    cached = _WAREHOUSES.get(key)
    if cached is None or cached.signature != sig or cached.spark is not spark:
        cached = Warehouse(spark, raw_dir, config)
        cached.signature = sig
        _WAREHOUSES[key] = cached
    return cached


# ---- cleaning -----------------------------------------------------------------------
def clean_platforms(spark, raw_dir):
    """Platforms with the key renamed and the constant revision marker."""
    return _wh(spark, raw_dir).clean_platforms


def clean_titles(spark, raw_dir):
    """Titles with padded names, genres, teams and engines trimmed."""
    return _wh(spark, raw_dir).clean_titles


def clean_title_platforms(spark, raw_dir):
    """Title-platform release pairs with the platform key renamed."""
    return _wh(spark, raw_dir).clean_title_platforms


def clean_skus(spark, raw_dir):
    """SKU catalogue with trimmed names."""
    return _wh(spark, raw_dir).clean_skus


def clean_players(spark, raw_dir):
    """Players with country, acquisition channel, campaign and email normalized."""
    return _wh(spark, raw_dir).clean_players


def clean_releases(spark, raw_dir):
    """Releases with trimmed notes."""
    return _wh(spark, raw_dir).clean_releases


def dedupe_play_sessions(spark, raw_dir):
    """One row per session id: its earliest load, with cleaned country codes."""
    return _wh(spark, raw_dir).dedupe_play_sessions


def clean_transactions(spark, raw_dir):
    """Transactions with New York wall time converted to UTC and blank SKUs nulled."""
    return _wh(spark, raw_dir).clean_transactions


def clean_high_scores(spark, raw_dir):
    """Typed score submissions."""
    return _wh(spark, raw_dir).clean_high_scores


def clean_reviews(spark, raw_dir):
    """Typed player reviews with the platform key renamed."""
    return _wh(spark, raw_dir).clean_reviews


def clean_marketing_spend(spark, raw_dir):
    """Weekly campaign spend with the channel label normalized."""
    return _wh(spark, raw_dir).clean_marketing_spend


# ---- intermediate -------------------------------------------------------------------
def transactions_enriched(spark, raw_dir):
    """Transactions with signed net, signed fee, studio revenue and revenue stream."""
    return _wh(spark, raw_dir).transactions_enriched


def sessions_enriched(spark, raw_dir):
    """Sessions of known players with validity, release in effect, cohort and week offset."""
    return _wh(spark, raw_dir).sessions_enriched


def player_spend(spark, raw_dir):
    """Lifetime spend per player by type, refunds, first purchase and payer segment."""
    return _wh(spark, raw_dir).player_spend


def player_activity(spark, raw_dir):
    """Engagement per player: sessions, minutes, titles, favourite title and platform."""
    return _wh(spark, raw_dir).player_activity


def title_activity(spark, raw_dir):
    """Per title: session recency, recent activity and review summary at the as-of date."""
    return _wh(spark, raw_dir).title_activity


# ---- dimensions and facts ----------------------------------------------------------
def date_calendar(spark, raw_dir):
    """Day calendar over the history window and the forward span."""
    return _wh(spark, raw_dir).date_calendar


def platform_dim(spark, raw_dir):
    """Platform dimension."""
    return _wh(spark, raw_dir).platform_dim


def sku_dim(spark, raw_dir):
    """SKU dimension with the owning title's name and the legacy id form."""
    return _wh(spark, raw_dir).sku_dim


def title_dim(spark, raw_dir):
    """Title dimension with platform reach, activity, reviews and lifecycle stage."""
    return _wh(spark, raw_dir).title_dim


def player_dim(spark, raw_dir):
    """Player dimension with engagement, spend, payer segment and churn flag."""
    return _wh(spark, raw_dir).player_dim


def session_fact(spark, raw_dir):
    """Session fact: one row per enriched session with date parts and validity."""
    return _wh(spark, raw_dir).session_fact


def transaction_fact(spark, raw_dir):
    """Transaction fact with UTC date and month and signed revenue."""
    return _wh(spark, raw_dir).transaction_fact


def high_score_fact(spark, raw_dir):
    """Score submissions ranked within their leaderboard, flagged rows unranked."""
    return _wh(spark, raw_dir).high_score_fact


def release_fact(spark, raw_dir):
    """Per release: schedule variance and engagement ten days before versus after."""
    return _wh(spark, raw_dir).release_fact


# ---- reports ---------------------------------------------------------------------------
def monetization_mart(spark, raw_dir):
    """Revenue, purchases, refunds, payers and attach rates per title, category and month."""
    return _wh(spark, raw_dir).monetization_mart


def monetization_legacy_sku_match(spark, raw_dir):
    """The monetization report with legacy SK- ids resolved to their SKU's category."""
    return _wh(spark, raw_dir).monetization_legacy_sku_match


def title_performance_mart(spark, raw_dir):
    """Monthly title scorecard on a zero-filled grid from launch, with month-over-month deltas."""
    return _wh(spark, raw_dir).title_performance_mart


def studio_kpis_mart(spark, raw_dir):
    """Monthly studio summary: actives, registrations, revenue mix, concentration, spend and CAC."""
    return _wh(spark, raw_dir).studio_kpis_mart


def live_ops_health_mart(spark, raw_dir):
    """Release health: engagement and revenue before versus after, with a regression flag."""
    return _wh(spark, raw_dir).live_ops_health_mart


def player_retention_mart(spark, raw_dir):
    """Retention triangle by registration month and channel for weeks 0 to 8."""
    return _wh(spark, raw_dir).player_retention_mart


def player_leaderboard_mart(spark, raw_dir):
    """Best legitimate score per player and board with ranks and percentiles."""
    return _wh(spark, raw_dir).player_leaderboard_mart


# ---- metrics ----------------------------------------------------------------------------
def _facts(w: Warehouse) -> dict[str, DataFrame]:
    return {metrics.SESSIONS: w.session_fact, metrics.TRANSACTIONS: w.transaction_fact}


def metric_query(spark, raw_dir, names=("net_revenue", "paying_players", "monthly_active_players",
                                        "session_count", "payer_conversion_rate", "arppu"),
                 group_by=("platform_id",), grain="month", where=None):
    """Any metrics by shared entities and a time grain; defaults to a platform-by-month view."""
    return metrics.query_metrics(_facts(_wh(spark, raw_dir)), list(names), list(group_by), grain, where)


def _by_title_month(spark, raw_dir, name):
    return metrics.query_metrics(_facts(_wh(spark, raw_dir)), [name], ["title_id"], "month")


def _by_cohort(spark, raw_dir, name):
    return metrics.query_metrics(_facts(_wh(spark, raw_dir)), [name], ["registration_cohort_month"], None)


def metric_monthly_active_players(spark, raw_dir):
    """Distinct playing players per title and month."""
    return _by_title_month(spark, raw_dir, "monthly_active_players")


def metric_cohort_players(spark, raw_dir):
    """Distinct players with sessions per registration cohort month."""
    return _by_cohort(spark, raw_dir, "cohort_players")


def metric_week4_returned_players(spark, raw_dir):
    """Distinct players playing in week 4 after registration, per cohort month."""
    return _by_cohort(spark, raw_dir, "week4_returned_players")


def metric_week_4_retention(spark, raw_dir):
    """Week-4 returned players over cohort players, per cohort month."""
    return _by_cohort(spark, raw_dir, "week_4_retention")


def metric_session_count(spark, raw_dir):
    """Sessions per title and month."""
    return _by_title_month(spark, raw_dir, "session_count")


def metric_valid_session_count(spark, raw_dir):
    """Valid sessions per title and month."""
    return _by_title_month(spark, raw_dir, "valid_session_count")


def metric_play_minutes(spark, raw_dir):
    """Session minutes per title and month, every session included."""
    return _by_title_month(spark, raw_dir, "play_minutes")


def metric_net_revenue(spark, raw_dir):
    """Signed net revenue per title and month."""
    return _by_title_month(spark, raw_dir, "net_revenue")


def metric_paying_players(spark, raw_dir):
    """Distinct players with a positive row per title and month."""
    return _by_title_month(spark, raw_dir, "paying_players")


def metric_studio_net_revenue(spark, raw_dir):
    """Revenue after platform fees per title and month."""
    return _by_title_month(spark, raw_dir, "studio_net_revenue")


def metric_gross_revenue(spark, raw_dir):
    """Gross over every transaction per title and month."""
    return _by_title_month(spark, raw_dir, "gross_revenue")


def metric_arppu(spark, raw_dir):
    """Net revenue per paying player by title and month."""
    return _by_title_month(spark, raw_dir, "arppu")


def metric_payer_conversion_rate(spark, raw_dir):
    """Paying over active players per title and month, across both facts."""
    return _by_title_month(spark, raw_dir, "payer_conversion_rate")


def monthly_studio_performance(spark, raw_dir):
    """Saved query: net revenue, actives and payer conversion by month."""
    return metrics.monthly_studio_performance(_facts(_wh(spark, raw_dir)))


def revenue_by_title_month(spark, raw_dir):
    """Saved query: net revenue and revenue per paying player by title and month."""
    return metrics.revenue_by_title_month(_facts(_wh(spark, raw_dir)))


# ---- analyses -------------------------------------------------------------------------
def retention_by_channel(spark, raw_dir):
    """Week 1, 2 and 4 retention per acquisition channel over observable cohorts."""
    return analyses.retention_by_channel(_wh(spark, raw_dir).player_retention_mart)


def top_spenders(spark, raw_dir):
    """The ten players with the highest live-service net spend."""
    return analyses.top_spenders(_wh(spark, raw_dir).player_dim)


def title_drought(spark, raw_dir):
    """Titles with lifetime sessions, stage and days since last played."""
    return analyses.title_drought(_wh(spark, raw_dir).title_dim)


def revenue_by_transaction_type(spark, raw_dir):
    """Net revenue, rows and share of net by transaction type."""
    return analyses.revenue_by_transaction_type(_wh(spark, raw_dir).transactions_enriched)


def revenue_by_payer_segment(spark, raw_dir):
    """Players, live-service net and its share by payer segment."""
    return analyses.revenue_by_payer_segment(_wh(spark, raw_dir).player_dim)


def session_share_by_title(spark, raw_dir):
    """Sessions, share of all sessions, last session and recent sessions per title."""
    w = _wh(spark, raw_dir)
    return analyses.session_share_by_title(w.session_fact, w.config)


def flag_first_purchase(spark, raw_dir):
    """Each player's earliest non-reversal transaction, beside the recorded flag."""
    return analyses.flag_first_purchase(_wh(spark, raw_dir).clean_transactions)


def status_from_recency(spark, raw_dir):
    """Account status derived from days idle, compared with the recorded status."""
    w = _wh(spark, raw_dir)
    return analyses.status_from_recency(w.clean_players, w.dedupe_play_sessions, w.config)


def channel_acquisition_cost(spark, raw_dir):
    """Spend, installs, registrations and unit costs per acquisition channel."""
    w = _wh(spark, raw_dir)
    return analyses.channel_acquisition_cost(w.clean_marketing_spend, w.clean_players)


def approx_monthly_active_players(spark, raw_dir):
    """Sketch-based distinct players per title and month for fast dashboards."""
    return analyses.approx_monthly_active_players(_wh(spark, raw_dir).session_fact)


def approx_leaderboard_quantiles(spark, raw_dir):
    """Best-score quantiles (p50, p90, p99) per leaderboard."""
    best = leaderboard_best_scores(_wh(spark, raw_dir).clean_high_scores)
    return analyses.best_score_quantiles(best)


def revenue_reconciliation(spark, raw_dir):
    """Monthly net revenue from the fact and three reports, with an agreement flag."""
    w = _wh(spark, raw_dir)
    return analyses.revenue_reconciliation(spark, w.transaction_fact, w.monetization_mart,
                                           w.title_performance_mart, w.studio_kpis_mart, w.config)


# ---- checks ----------------------------------------------------------------------------
def _clean_tables(w: Warehouse) -> dict[str, DataFrame]:
    return {t: getattr(w, t) for t in quality.CLEAN_TABLES}


def _rules(w: Warehouse) -> dict[str, DataFrame]:
    return quality.business_rules(w.sessions_enriched, w.session_fact, w.clean_title_platforms, w.transaction_fact,
                                  w.row_count("title_platforms"), w.config.broadcast_row_limit)


def not_null_violations(spark, raw_dir):
    """NULL counts for every column the cleaned tables declare as required."""
    return quality.not_null_violations(_clean_tables(_wh(spark, raw_dir)))


def duplicate_key_violations(spark, raw_dir):
    """Key values occurring more than once where uniqueness is declared."""
    return quality.duplicate_key_violations(_clean_tables(_wh(spark, raw_dir)))


def accepted_value_violations(spark, raw_dir):
    """Values outside the accepted sets of categorical columns."""
    return quality.accepted_value_violations(_clean_tables(_wh(spark, raw_dir)))


def orphan_reference_violations(spark, raw_dir):
    """Child values with no parent across the declared relationships."""
    return quality.orphan_reference_violations(_clean_tables(_wh(spark, raw_dir)))


def contract_enforcement(spark, raw_dir):
    """Whether the eight contracted core tables match their declared columns and keys."""
    w = _wh(spark, raw_dir)
    return quality.contract_enforcement({t: getattr(w, t) for t in quality.CORE_DDL})


def sessions_before_registration(spark, raw_dir):
    """Rule check: sessions starting before their player's registration."""
    return _rules(_wh(spark, raw_dir))["sessions_before_registration"]


def sessions_before_platform_launch(spark, raw_dir):
    """Rule check: sessions dated before the title launched on that platform."""
    return _rules(_wh(spark, raw_dir))["sessions_before_platform_launch"]


def sessions_on_unreleased_platform(spark, raw_dir):
    """Rule check: sessions on a title-platform pair that never shipped."""
    return _rules(_wh(spark, raw_dir))["sessions_on_unreleased_platform"]


def refunds_exceeding_gross(spark, raw_dir):
    """Rule check: titles whose reversed gross exceeds their sold gross."""
    return _rules(_wh(spark, raw_dir))["refunds_exceeding_gross"]


def negative_net_revenue_months(spark, raw_dir):
    """Rule check: months whose studio-wide net revenue is negative."""
    return _rules(_wh(spark, raw_dir))["negative_net_revenue_months"]


def utc_conversion_violations(spark, raw_dir):
    """Rule check: transactions whose UTC time is not later than local time."""
    return _rules(_wh(spark, raw_dir))["utc_conversion_violations"]


def quality_report(spark, raw_dir):
    """Violation count of every check and rule, plus cleaned table row counts."""
    w = _wh(spark, raw_dir)
    return quality.quality_report(_clean_tables(w), _rules(w))


# ---- history ---------------------------------------------------------------------------
def snapshot_titles(spark, raw_dir):
    """First snapshot run over the cleaned titles, at the configured run time."""
    w = _wh(spark, raw_dir)
    return history.snapshot_titles_run(None, w.clean_titles, w.config.as_of_time)


def snapshot_account_status(spark, raw_dir):
    """Account status history from every weekly extract, applied in time order."""
    return history.account_status_history_all(_wh(spark, raw_dir).raw("account_extracts"))


def account_status_transitions(spark, raw_dir):
    """Account state changes by month, with the time spent in the state left."""
    return history.account_status_transitions(snapshot_account_status(spark, raw_dir))


# ---- planning and finance ------------------------------------------------------------------
def peak_concurrent_players(spark, raw_dir):
    """Most players in a title at the same moment, per week, and when."""
    return concurrency.peak_concurrent_players(_wh(spark, raw_dir).session_fact)


def churn_forecast(spark, raw_dir):
    """Each active player's risk of staying away for thirty days, with a backtest."""
    w = _wh(spark, raw_dir)
    return churn.churn_forecast(w.session_fact, w.config)


def campaign_payback(spark, raw_dir):
    """What each campaign's players earned against its spend, and the day it had paid back."""
    w = _wh(spark, raw_dir)
    return finance.campaign_payback(w.clean_marketing_spend, w.clean_players, w.transaction_fact)


def finance_revenue_book(spark, raw_dir):
    """Revenue by month, title and platform with streams, reversals and studio net."""
    w = _wh(spark, raw_dir)
    return finance.finance_revenue_book(w.transaction_fact, w.clean_titles)


def review_sentiment_by_release(spark, raw_dir):
    """Ratings and recommendations before and after each release, beside its engagement."""
    w = _wh(spark, raw_dir)
    return reception.review_sentiment_by_release(w.clean_releases, w.clean_reviews, w.release_fact, w.clean_titles,
                                                 w.config, releases_rows=w.row_count("releases"))


def sunset_exposure(spark, raw_dir):
    """Players who play nothing but a title, their revenue, and where its other players are."""
    w = _wh(spark, raw_dir)
    return sunset.sunset_exposure(w.clean_titles, w.session_fact, w.transaction_fact, w.config)


# ---- engagement --------------------------------------------------------------------------
def weekly_active_players_by_platform(spark, raw_dir):
    """Distinct players and sessions per platform and ISO week."""
    return engagement.weekly_active_players_by_platform(_wh(spark, raw_dir).session_fact)


def dau_mau_stickiness(spark, raw_dir):
    """Average daily actives over monthly actives per title and month."""
    w = _wh(spark, raw_dir)
    return engagement.dau_mau_stickiness(w.session_fact, w.config)


def weekend_engagement_lift(spark, raw_dir):
    """Sessions per weekend day against per weekday, per title."""
    w = _wh(spark, raw_dir)
    return engagement.weekend_engagement_lift(w.session_fact, w.date_calendar)


def payer_migration(spark, raw_dir):
    """Players changing payer segment in a month, by from and to segment."""
    w = _wh(spark, raw_dir)
    return analyses.payer_migration(w.transaction_fact, w.config)


def title_day_sketch_rollup(spark, raw_dir):
    """Approximate monthly actives per title merged from stored per-day player sketches."""
    return sketches.title_day_sketch_rollup(_wh(spark, raw_dir).clean_players, raw_dir)


def cohort_ltv_curve(spark, raw_dir):
    """Cumulative net revenue per player of each registration cohort by months since registration."""
    w = _wh(spark, raw_dir)
    return analyses.cohort_ltv_curve(w.clean_players, w.transaction_fact, w.config)


def device_crash_rates(spark, raw_dir):
    """Crash rates per release, device model and client version, ten days before versus after."""
    w = _wh(spark, raw_dir)
    return engagement.device_crash_rates(w.clean_releases, w.session_fact, w.config,
                                         releases_rows=w.row_count("releases"))


def platform_fee_reconciliation(spark, raw_dir):
    """Recorded platform fees against fees expected from each storefront's rate, per platform and month."""
    w = _wh(spark, raw_dir)
    return analyses.platform_fee_reconciliation(w.transaction_fact, w.clean_platforms,
                                                w.row_count("platforms"), w.config)

"""Report tables: monetization, title performance, studio KPIs, release health,
retention and leaderboards.

Each report aggregates its facts at the report grain first and only then
joins the small aggregates together, so facts are never joined to each other
row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from questline.config import Config
from questline.functions import REVERSAL_TYPES, exact, month_start, ratio
from questline.operators import bounded_broadcast, rank_stats, top_share, window_join
from questline.operators.ranking import attach_stats
from questline.plans.cleaning import DEDUPE_PLAY_SESSIONS_CTE
from questline.plans.core import (
    RELEASE_FACT_CTE,
    RELEASE_MEASURES_CTE,
    SESSION_CTES,
    SESSION_FACT_CTE,
    TITLE_DIM_CTE,
    TRANSACTION_CTES,
    conform,
)
from questline.plans.intermediate import SESSIONS_ENRICHED_CTE, TITLE_ACTIVITY_CTE
from questline.session import checkpoint_root
from questline.sql_text import exact_ratio, with_ctes

MONETIZATION_DDL = (
    "title_id string, title_name string, purchase_category string, activity_month date, "
    "purchase_count bigint, refund_count bigint, paying_players bigint, first_purchases bigint, "
    "gross_revenue_usd decimal(22,2), net_revenue_usd decimal(22,2), "
    "studio_net_revenue_usd decimal(22,2), refund_gross_usd decimal(22,2), "
    "monthly_active_players bigint, attach_rate decimal(24,4), "
    "first_purchase_conversion_rate decimal(24,4), refund_rate decimal(28,4)"
)


def monthly_actives_by_title(session_fact: DataFrame) -> DataFrame:
    """Distinct playing players per title and session month."""
    return session_fact.groupBy("title_id", F.col("session_month").alias("activity_month")).agg(
        F.countDistinct("player_id").alias("monthly_active_players"))


def _sku_categories(sku_dim: DataFrame, match_legacy: bool) -> DataFrame:
    """Lookup from a transaction's SKU id to the SKU category.

    With ``match_legacy`` the legacy id form also resolves; an id that is some
    SKU's current id wins over another SKU's legacy id, so each lookup key maps
    to exactly one category and no transaction is counted twice.
    """
    current = sku_dim.select(F.col("sku_id").alias("_sku_key"), F.col("sku_category").alias("_cat"),
                             F.lit(0).alias("_pref"))
    if match_legacy:
        legacy = sku_dim.select(F.col("legacy_sku_id").alias("_sku_key"), F.col("sku_category").alias("_cat"),
                                F.lit(1).alias("_pref"))
        current = current.unionByName(legacy)
    return current.where(F.col("_sku_key").isNotNull()).groupBy("_sku_key").agg(
        F.min(F.struct("_pref", "_cat")).getField("_cat").alias("_sku_category"))


def monetization_mart(transaction_fact: DataFrame, sku_dim: DataFrame, title_dim: DataFrame,
                      session_fact: DataFrame, match_legacy: bool = False,
                      sku_rows: int | None = None, config: Config = Config()) -> DataFrame:
    """Revenue, purchases, refunds, payers and attach rates per title, category and UTC month."""
    lookup = bounded_broadcast(_sku_categories(sku_dim, match_legacy),
                               None if sku_rows is None else 2 * sku_rows, config.broadcast_row_limit)
    t = F.col("transaction_type")
    tx = transaction_fact.join(lookup, F.col("sku_id") == F.col("_sku_key"), "left").withColumn(
        "purchase_category",
        F.when(t == "premium_purchase", F.lit("premium_base"))
        .otherwise(F.coalesce(F.col("_sku_category"), F.lit("other"))),
    )
    rev = t.isin(*REVERSAL_TYPES)
    zero = F.lit(0).cast("decimal(12,2)")
    agg = tx.groupBy("title_id", "purchase_category", F.col("transaction_month").alias("activity_month")).agg(
        F.count_if(~rev).alias("purchase_count"),
        F.count_if(rev).alias("refund_count"),
        F.countDistinct(F.when(F.col("net_amount_usd") > 0, F.col("player_id"))).alias("paying_players"),
        F.count_if(F.col("is_first_purchase")).alias("first_purchases"),
        F.sum(F.when(~rev, F.col("gross_amount_usd")).otherwise(zero)).alias("gross_revenue_usd"),
        F.sum("net_amount_usd").alias("net_revenue_usd"),
        F.sum("studio_net_revenue_usd").alias("studio_net_revenue_usd"),
        F.sum(F.when(rev, F.col("gross_amount_usd")).otherwise(zero)).alias("refund_gross_usd"),
    )
    names = title_dim.select("title_id", "title_name")
    actives = monthly_actives_by_title(session_fact)
    j = agg.join(names, "title_id", "left").join(actives, ["title_id", "activity_month"], "left")
    mau = F.coalesce(F.col("monthly_active_players"), F.lit(0))
    out = j.select(
        "*",
        mau.alias("_mau"),
    ).select(
        "title_id", "title_name", "purchase_category", "activity_month", "purchase_count",
        "refund_count", "paying_players", "first_purchases", "gross_revenue_usd", "net_revenue_usd",
        "studio_net_revenue_usd", "refund_gross_usd",
        F.col("_mau").alias("monthly_active_players"),
        ratio(exact("paying_players"), exact("_mau"), 4).alias("attach_rate"),
        ratio(exact("first_purchases"), exact("_mau"), 4).alias("first_purchase_conversion_rate"),
        ratio(F.col("refund_gross_usd"), F.col("gross_revenue_usd"), 4).alias("refund_rate"),
    )
    return conform(out, MONETIZATION_DDL)


def history_months(spark: SparkSession, config: Config) -> DataFrame:
    """One row per month of the history window."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(config.window_start_date.replace(day=1)), F.lit(config.history_last_month),
        F.expr("INTERVAL 1 MONTH"))).alias("activity_month"))


TITLE_PERFORMANCE_DDL = (
    "title_id string, title_name string, monetization_model string, lifecycle_stage string, "
    "activity_month date, monthly_active_players bigint, sessions bigint, valid_sessions bigint, "
    "paying_players bigint, review_count bigint, sessions_per_active_player decimal(24,2), "
    "avg_session_minutes decimal(16,2), net_revenue_usd decimal(22,2), "
    "studio_net_revenue_usd decimal(22,2), arpu_usd decimal(24,2), arppu_usd decimal(24,2), "
    "payer_conversion_rate decimal(24,4), avg_review_rating decimal(24,2), map_mom_delta bigint, "
    "net_revenue_mom_delta decimal(23,2), has_sufficient_volume boolean"
)


def title_performance_mart(title_dim: DataFrame, session_fact: DataFrame, transaction_fact: DataFrame,
                           clean_reviews: DataFrame, config: Config = Config()) -> DataFrame:
    """Monthly title scorecard over a zero-filled grid from each title's launch month."""
    first = F.lit(config.window_start_date.replace(day=1))
    last = F.lit(config.history_last_month)
    start = F.greatest(month_start("launch_date"), first)
    # The grid is generated per title, so no cross product is formed.
    grid = title_dim.select(
        "title_id", "title_name", "monetization_model", "lifecycle_stage",
        F.explode(F.sequence(start, F.greatest(start, last), F.expr("INTERVAL 1 MONTH"))).alias("activity_month"),
    ).where(F.col("activity_month") <= last)
    valid = F.col("is_valid_session")
    sess = session_fact.groupBy("title_id", F.col("session_month").alias("activity_month")).agg(
        F.countDistinct("player_id").alias("monthly_active_players"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(valid).alias("valid_sessions"),
        F.sum(F.when(valid, F.col("session_duration_minutes"))).alias("_valid_minutes"),
    )
    tx = transaction_fact.groupBy("title_id", F.col("transaction_month").alias("activity_month")).agg(
        F.countDistinct(F.when(F.col("net_amount_usd") > 0, F.col("player_id"))).alias("paying_players"),
        F.sum("net_amount_usd").alias("net_revenue_usd"),
        F.sum("studio_net_revenue_usd").alias("studio_net_revenue_usd"),
    )
    rv = clean_reviews.groupBy("title_id", month_start("reviewed_at").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").alias("_rating_sum"),
    )
    keys = ["title_id", "activity_month"]
    j = grid.join(sess, keys, "left").join(tx, keys, "left").join(rv, keys, "left")
    z = F.lit(0)
    m0 = F.lit(0).cast("decimal(22,2)")
    filled = j.select(
        "title_id", "title_name", "monetization_model", "lifecycle_stage", "activity_month",
        F.coalesce("monthly_active_players", z).alias("monthly_active_players"),
        F.coalesce("sessions", z).alias("sessions"),
        F.coalesce("valid_sessions", z).alias("valid_sessions"),
        F.coalesce("paying_players", z).alias("paying_players"),
        F.coalesce("review_count", z).alias("review_count"),
        F.coalesce("net_revenue_usd", m0).alias("net_revenue_usd"),
        F.coalesce("studio_net_revenue_usd", m0).alias("studio_net_revenue_usd"),
        "_valid_minutes", "_rating_sum",
    )
    w = Window.partitionBy("title_id").orderBy("activity_month")
    mau = F.col("monthly_active_players")
    out = filled.select(
        "title_id", "title_name", "monetization_model", "lifecycle_stage", "activity_month",
        "monthly_active_players", "sessions", "valid_sessions", "paying_players", "review_count",
        ratio(exact("valid_sessions"), exact(mau), 2).alias("sessions_per_active_player"),
        ratio(F.col("_valid_minutes"), exact("valid_sessions"), 2).alias("avg_session_minutes"),
        "net_revenue_usd", "studio_net_revenue_usd",
        ratio(F.col("net_revenue_usd"), exact(mau), 2).alias("arpu_usd"),
        ratio(F.col("net_revenue_usd"), exact("paying_players"), 2).alias("arppu_usd"),
        ratio(exact("paying_players"), exact(mau), 4).alias("payer_conversion_rate"),
        ratio(exact("_rating_sum"), exact("review_count"), 2).alias("avg_review_rating"),
        (mau - F.lag(mau).over(w)).alias("map_mom_delta"),
        (F.col("net_revenue_usd") - F.lag("net_revenue_usd").over(w)).alias("net_revenue_mom_delta"),
        (mau >= config.min_active_players_threshold).alias("has_sufficient_volume"),
    )
    return conform(out, TITLE_PERFORMANCE_DDL)


STUDIO_KPIS_DDL = (
    "activity_month date, titles_total bigint, titles_in_launch bigint, titles_declining bigint, "
    "titles_sunset_candidate bigint, monthly_active_players bigint, sessions bigint, "
    "new_registrations bigint, net_revenue_usd decimal(22,2), studio_net_revenue_usd decimal(22,2), "
    "net_revenue_premium_usd decimal(22,2), net_revenue_iap_usd decimal(22,2), "
    "net_revenue_season_pass_usd decimal(22,2), net_revenue_dlc_usd decimal(22,2), "
    "refunds_chargebacks_usd decimal(22,2), paying_players bigint, payer_conversion_rate decimal(24,4), "
    "arpu_usd decimal(24,2), top_title_revenue_share decimal(28,4), "
    "top_player_revenue_share decimal(28,4), marketing_spend_usd decimal(22,2), "
    "marketing_installs bigint, blended_cac_usd decimal(24,2)"
)


def studio_kpis_mart(spark: SparkSession, title_dim: DataFrame, registrations: DataFrame,
                     session_fact: DataFrame, transaction_fact: DataFrame,
                     clean_marketing_spend: DataFrame, config: Config = Config()) -> DataFrame:
    """Monthly studio summary over the history window."""
    months = history_months(spark, config)
    sess = session_fact.groupBy(F.col("session_month").alias("activity_month")).agg(
        F.countDistinct("player_id").alias("monthly_active_players"),
        F.count(F.lit(1)).alias("sessions"),
    )
    regs = registrations.groupBy(F.col("registration_cohort_month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("new_registrations"))
    t = F.col("transaction_type")
    net = F.col("net_amount_usd")
    zero = F.lit(0).cast("decimal(12,2)")

    def net_of(*types):
        return F.sum(F.when(t.isin(*types), net).otherwise(zero))

    tx = transaction_fact.groupBy(F.col("transaction_month").alias("activity_month")).agg(
        F.sum(net).alias("net_revenue_usd"),
        F.sum("studio_net_revenue_usd").alias("studio_net_revenue_usd"),
        net_of("premium_purchase").alias("net_revenue_premium_usd"),
        net_of("iap").alias("net_revenue_iap_usd"),
        net_of("season_pass").alias("net_revenue_season_pass_usd"),
        net_of("dlc").alias("net_revenue_dlc_usd"),
        net_of(*REVERSAL_TYPES).alias("refunds_chargebacks_usd"),
        F.countDistinct(F.when(net > 0, F.col("player_id"))).alias("paying_players"),
    )
    tx_month = transaction_fact.select(F.col("transaction_month").alias("activity_month"), "title_id",
                                       "player_id", "net_amount_usd")
    top_title = top_share(tx_month, "activity_month", "title_id", "net_amount_usd", "top_title_revenue_share")
    top_player = top_share(tx_month, "activity_month", "player_id", "net_amount_usd", "top_player_revenue_share")
    mkt = clean_marketing_spend.groupBy(month_start("week_start_date").alias("activity_month")).agg(
        F.sum("spend_usd").alias("marketing_spend_usd"),
        F.sum("installs").alias("marketing_installs"),
    )
    stage = F.col("lifecycle_stage")
    portfolio = title_dim.agg(F.struct(
        F.count(F.lit(1)).alias("total"),
        F.count_if(stage == "launch_window").alias("launch"),
        F.count_if(stage == "declining").alias("declining"),
        F.count_if(stage == "sunset_candidate").alias("sunset"),
    )).scalar()
    k = ["activity_month"]
    j = (months.join(sess, k, "left").join(regs, k, "left").join(tx, k, "left")
         .join(top_title, k, "left").join(top_player, k, "left").join(mkt, k, "left"))
    z = F.lit(0)
    m0 = F.lit(0).cast("decimal(22,2)")
    mau = F.coalesce("monthly_active_players", z)
    payers = F.coalesce("paying_players", z)
    netc = F.coalesce("net_revenue_usd", m0)
    spend = F.coalesce("marketing_spend_usd", m0)
    regs_c = F.coalesce("new_registrations", z)
    out = j.select(
        "activity_month",
        portfolio.getField("total").alias("titles_total"),
        portfolio.getField("launch").alias("titles_in_launch"),
        portfolio.getField("declining").alias("titles_declining"),
        portfolio.getField("sunset").alias("titles_sunset_candidate"),
        mau.alias("monthly_active_players"),
        F.coalesce("sessions", z).alias("sessions"),
        regs_c.alias("new_registrations"),
        netc.alias("net_revenue_usd"),
        F.coalesce("studio_net_revenue_usd", m0).alias("studio_net_revenue_usd"),
        F.coalesce("net_revenue_premium_usd", m0).alias("net_revenue_premium_usd"),
        F.coalesce("net_revenue_iap_usd", m0).alias("net_revenue_iap_usd"),
        F.coalesce("net_revenue_season_pass_usd", m0).alias("net_revenue_season_pass_usd"),
        F.coalesce("net_revenue_dlc_usd", m0).alias("net_revenue_dlc_usd"),
        F.coalesce("refunds_chargebacks_usd", m0).alias("refunds_chargebacks_usd"),
        payers.alias("paying_players"),
        ratio(exact(payers), exact(mau), 4).alias("payer_conversion_rate"),
        ratio(netc, exact(mau), 2).alias("arpu_usd"),
        "top_title_revenue_share", "top_player_revenue_share",
        spend.alias("marketing_spend_usd"),
        F.coalesce("marketing_installs", z).alias("marketing_installs"),
        ratio(spend, exact(regs_c), 2).alias("blended_cac_usd"),
    )
    return conform(out, STUDIO_KPIS_DDL)


LIVE_OPS_DDL = (
    "release_id string, title_id string, title_name string, lifecycle_stage string, "
    "app_version string, released_date date, release_type string, is_rollback boolean, "
    "dev_days_estimated int, dev_days_actual int, dev_days_variance int, "
    "dev_days_variance_pct decimal(9,4), is_over_budget boolean, qa_bug_count int, "
    "sessions_10d_before int, sessions_10d_after int, session_count_delta int, "
    "active_players_10d_before int, active_players_10d_after int, "
    "avg_minutes_10d_before decimal(12,2), avg_minutes_10d_after decimal(12,2), "
    "crash_rate_10d_before decimal(6,4), crash_rate_10d_after decimal(6,4), "
    "made_engagement_worse boolean, active_players_delta int, avg_minutes_delta decimal(13,2), "
    "crash_rate_delta decimal(7,4), net_revenue_10d_before decimal(22,2), "
    "net_revenue_10d_after decimal(22,2), net_rev_per_active_before decimal(24,2), "
    "net_rev_per_active_after decimal(24,2), regressed_release boolean"
)


def live_ops_health_mart(release_fact: DataFrame, title_dim: DataFrame, transaction_fact: DataFrame,
                         config: Config = Config(), releases_rows: int | None = None) -> DataFrame:
    """Release health: engagement and revenue before versus after each release."""
    paired = window_join(
        release_fact, transaction_fact.select("title_id", "transaction_at", "net_amount_usd"),
        key="title_id", anchor_id="release_id", anchor_time="released_at", event_time="transaction_at",
        before_days=config.release_window_days, after_days=config.release_window_days,
        anchor_rows=releases_rows, broadcast_limit=config.broadcast_row_limit,
    )
    zero = F.lit(0).cast("decimal(12,2)")
    revenue = paired.groupBy(F.col("_anchor_id").alias("release_id")).agg(
        F.sum(F.when(F.col("_is_before"), F.col("net_amount_usd")).otherwise(zero)).alias("_rev_before"),
        F.sum(F.when(~F.col("_is_before"), F.col("net_amount_usd")).otherwise(zero)).alias("_rev_after"),
    )
    names = title_dim.select("title_id", "title_name", "lifecycle_stage")
    j = release_fact.join(names, "title_id", "left").join(revenue, "release_id", "left")
    m0 = F.lit(0).cast("decimal(22,2)")
    rb = F.coalesce("_rev_before", m0)
    ra = F.coalesce("_rev_after", m0)
    out = j.select(
        "*",
        (F.col("active_players_10d_after") - F.col("active_players_10d_before")).alias("active_players_delta"),
        (F.col("avg_minutes_10d_after") - F.col("avg_minutes_10d_before")).alias("avg_minutes_delta"),
        (F.col("crash_rate_10d_after") - F.col("crash_rate_10d_before")).alias("crash_rate_delta"),
        rb.alias("net_revenue_10d_before"),
        ra.alias("net_revenue_10d_after"),
        ratio(rb, exact("active_players_10d_before"), 2).alias("net_rev_per_active_before"),
        ratio(ra, exact("active_players_10d_after"), 2).alias("net_rev_per_active_after"),
        (F.col("made_engagement_worse")
         | (F.col("crash_rate_10d_after") > F.lit(config.crash_rate_ceiling).cast("decimal(6,4)"))
         | (F.col("is_over_budget")
            & (F.col("dev_days_variance_pct") > F.lit(config.overrun_pct_threshold).cast("decimal(9,4)"))))
        .alias("regressed_release"),
    )
    return conform(out, LIVE_OPS_DDL)


RETENTION_DDL = (
    "registration_cohort_month date, acquisition_channel string, week_offset bigint, "
    "cohort_size bigint, retained_players bigint, is_observable boolean, retention_rate decimal(24,4)"
)


def player_retention_mart(registrations: DataFrame, session_fact: DataFrame,
                          config: Config = Config()) -> DataFrame:
    """Share of each registration-month and channel cohort playing in weeks 0..N after registration."""
    cohort_keys = ["registration_cohort_month", "acquisition_channel"]
    cohorts = registrations.groupBy(*cohort_keys).agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                    F.lit(config.retention_max_week).cast("bigint")))
                          .alias("week_offset"))
    # One row per (player, week) before joining players: a heavy player
    # contributes at most N + 1 rows here, however many sessions it has.
    weeks = session_fact.where(F.col("week_offset_from_registration").between(0, config.retention_max_week)) \
        .select("player_id", F.col("week_offset_from_registration").cast("bigint").alias("week_offset")) \
        .distinct()
    members = registrations.where(F.col("acquisition_channel").isNotNull()).select("player_id", *cohort_keys)
    retained = weeks.join(members, "player_id", "inner").groupBy(*cohort_keys, "week_offset").agg(
        F.count(F.lit(1)).alias("retained_players"))
    j = grid.join(retained, [*cohort_keys, "week_offset"], "left")
    observable = F.date_add(F.col("registration_cohort_month"), (F.col("week_offset") * 7).cast("int")) \
        <= F.lit(config.as_of_date)
    retained_c = F.coalesce("retained_players", F.lit(0))
    out = j.select(
        *cohort_keys, "week_offset", "cohort_size",
        retained_c.alias("retained_players"),
        observable.alias("is_observable"),
        F.when(observable, ratio(exact(retained_c), exact("cohort_size"), 4)).alias("retention_rate"),
    )
    return conform(out, RETENTION_DDL)


LEADERBOARD_DDL = (
    "player_id string, title_id string, leaderboard_id string, best_score decimal(38,0), "
    "legit_submissions bigint, rank_in_leaderboard int, leaderboard_player_count bigint, "
    "flagged_submissions bigint, percentile_in_leaderboard double, percentile_global double"
)


def leaderboard_best_scores(clean_scores: DataFrame) -> DataFrame:
    """Best legitimate score per player and board, with flagged submission counts."""
    keys = ["player_id", "title_id", "leaderboard_id"]
    legit = F.col("flagged_for_cheating") == F.lit(False)
    # Submissions without a full key belong to no known player and board.
    flagged = F.col("flagged_for_cheating") & F.concat(*keys).isNotNull()
    return clean_scores.groupBy(*keys).agg(
        F.max(F.when(legit, F.col("score_value"))).alias("best_score"),
        F.count_if(legit).alias("legit_submissions"),
        F.count_if(flagged).alias("flagged_submissions"),
    ).where("legit_submissions > 0")


def _percentile(prefix: str) -> F.Column:
    lower = F.col(f"{prefix}n_lower")
    total = F.col(f"{prefix}n_total")
    return F.when(total == 1, F.lit(0.0)).otherwise(
        ratio(exact(lower), exact(total - 1), 4).cast("double"))


def player_leaderboard_mart(clean_scores: DataFrame) -> DataFrame:
    """Standings by best legitimate score: board rank, board and global percentiles."""
    checkpoint_root(clean_scores.sparkSession)  # sets a folder where a local session has none
    best = leaderboard_best_scores(clean_scores).checkpoint()
    board = rank_stats(best, ["leaderboard_id"], "best_score").select(
        "leaderboard_id", "best_score", F.col("n_lower").alias("b_n_lower"),
        F.col("n_equal").alias("b_n_equal"), F.col("n_total").alias("b_n_total"))
    overall = rank_stats(best, [], "best_score").select(
        "best_score", F.col("n_lower").alias("g_n_lower"), F.col("n_equal").alias("g_n_equal"),
        F.col("n_total").alias("g_n_total"))
    rows = best.agg(F.count(F.lit(1))).scalar()
    with_board = attach_stats(best, board, ["leaderboard_id", "best_score"], count_col="b_n_equal", total=rows)
    j = attach_stats(with_board, overall, ["best_score"], count_col="g_n_equal", total=rows)
    out = j.select(
        "player_id", "title_id", "leaderboard_id", "best_score", "legit_submissions",
        (F.col("b_n_total") - F.col("b_n_lower") - F.col("b_n_equal") + 1).alias("rank_in_leaderboard"),
        F.col("b_n_total").alias("leaderboard_player_count"),
        "flagged_submissions",
        _percentile("b_").alias("percentile_in_leaderboard"),
        _percentile("g_").alias("percentile_global"),
    )
    return conform(out, LEADERBOARD_DDL)


# ---- reference SQL ----------------------------------------------------------------
_SALES_CTES = (*TRANSACTION_CTES, *SESSION_CTES)


def _monetization_sql(match_legacy: bool) -> str:
    if match_legacy:
        lookup = """
sku_lookup AS (
  SELECT k, arg_min(cat, pref) AS cat FROM (
    SELECT sku_id AS k, sku_category AS cat, 0 AS pref FROM skus
    UNION ALL SELECT replace(sku_id, 'SKU', 'SK-'), sku_category, 1 FROM skus) GROUP BY k)"""
    else:
        lookup = "sku_lookup AS (SELECT sku_id AS k, sku_category AS cat FROM skus)"
    return with_ctes(*_SALES_CTES, lookup, """
categorized AS (
  SELECT t.*, CASE WHEN t.transaction_type = 'premium_purchase' THEN 'premium_base' ELSE coalesce(l.cat, 'other') END
                AS purchase_category
  FROM transaction_fact t LEFT JOIN sku_lookup l ON l.k = t.sku_id)""", """
cells AS (
  SELECT title_id, purchase_category, transaction_month AS activity_month,
         count(*) FILTER (WHERE transaction_type NOT IN ('refund', 'chargeback')) AS purchase_count,
         count(*) FILTER (WHERE transaction_type IN ('refund', 'chargeback')) AS refund_count,
         count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END) AS paying_players,
         count(*) FILTER (WHERE is_first_purchase) AS first_purchases,
         coalesce(sum(gross_amount_usd) FILTER (WHERE transaction_type NOT IN ('refund', 'chargeback')), 0)
           AS gross_revenue_usd,
         sum(net_amount_usd) AS net_revenue_usd, sum(studio_net_revenue_usd) AS studio_net_revenue_usd,
         coalesce(sum(gross_amount_usd) FILTER (WHERE transaction_type IN ('refund', 'chargeback')), 0)
           AS refund_gross_usd
  FROM categorized GROUP BY ALL)""", """
actives AS (SELECT title_id, session_month AS activity_month, count(DISTINCT player_id) AS mau
            FROM session_fact GROUP BY ALL)""", select=f"""
SELECT c.title_id, trim(t.title_name) AS title_name, c.purchase_category, c.activity_month, c.purchase_count,
       c.refund_count, c.paying_players, c.first_purchases, c.gross_revenue_usd, c.net_revenue_usd,
       c.studio_net_revenue_usd, c.refund_gross_usd, coalesce(a.mau, 0) AS monthly_active_players,
       {exact_ratio('c.paying_players', 'coalesce(a.mau, 0)', 4)} AS attach_rate,
       {exact_ratio('c.first_purchases', 'coalesce(a.mau, 0)', 4)} AS first_purchase_conversion_rate,
       {exact_ratio('c.refund_gross_usd * 100', 'c.gross_revenue_usd * 100', 4)} AS refund_rate
FROM cells c LEFT JOIN titles t ON t.title_id = c.title_id
LEFT JOIN actives a ON a.title_id = c.title_id AND a.activity_month = c.activity_month""")


MONETIZATION_MART_SQL = _monetization_sql(False)
MONETIZATION_LEGACY_SKU_MATCH_SQL = _monetization_sql(True)

_DIM_CTES = (*TRANSACTION_CTES, DEDUPE_PLAY_SESSIONS_CTE, SESSIONS_ENRICHED_CTE, SESSION_FACT_CTE,
             TITLE_ACTIVITY_CTE, TITLE_DIM_CTE)

TITLE_PERFORMANCE_MART_SQL = with_ctes(*_DIM_CTES, """
grid AS (
  SELECT title_id, title_name, monetization_model, lifecycle_stage,
         unnest(generate_series(greatest(date_trunc('month', launch_date)::DATE, DATE '2025-08-01'),
                                DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS activity_month
  FROM title_dim)""", """
sess AS (SELECT title_id, session_month AS activity_month, count(DISTINCT player_id) AS mau, count(*) AS sessions,
                count(*) FILTER (WHERE is_valid_session) AS valid_sessions,
                sum(session_duration_minutes) FILTER (WHERE is_valid_session) AS valid_minutes
         FROM session_fact GROUP BY ALL)""", """
tx AS (SELECT title_id, transaction_month AS activity_month,
              count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END) AS payers,
              sum(net_amount_usd) AS net, sum(studio_net_revenue_usd) AS studio
       FROM transaction_fact GROUP BY ALL)""", """
rv AS (SELECT title_id, date_trunc('month', reviewed_at)::DATE AS activity_month, count(*) AS review_count,
              sum(rating) AS rating_sum
       FROM reviews GROUP BY ALL)""", """
filled AS (
  SELECT g.*, coalesce(s.mau, 0) AS monthly_active_players, coalesce(s.sessions, 0) AS sessions,
         coalesce(s.valid_sessions, 0) AS valid_sessions, coalesce(x.payers, 0) AS paying_players,
         coalesce(r.review_count, 0) AS review_count, coalesce(x.net, 0) AS net_revenue_usd,
         coalesce(x.studio, 0) AS studio_net_revenue_usd, s.valid_minutes, r.rating_sum
  FROM grid g
  LEFT JOIN sess s ON s.title_id = g.title_id AND s.activity_month = g.activity_month
  LEFT JOIN tx x ON x.title_id = g.title_id AND x.activity_month = g.activity_month
  LEFT JOIN rv r ON r.title_id = g.title_id AND r.activity_month = g.activity_month)""", select=f"""
SELECT title_id, title_name, monetization_model, lifecycle_stage, activity_month, monthly_active_players, sessions,
       valid_sessions, paying_players, review_count,
       {exact_ratio('valid_sessions', 'monthly_active_players', 2)} AS sessions_per_active_player,
       {exact_ratio('valid_minutes * 100', 'valid_sessions * 100', 2)} AS avg_session_minutes,
       net_revenue_usd, studio_net_revenue_usd,
       {exact_ratio('net_revenue_usd * 100', 'monthly_active_players * 100', 2)} AS arpu_usd,
       {exact_ratio('net_revenue_usd * 100', 'paying_players * 100', 2)} AS arppu_usd,
       {exact_ratio('paying_players', 'monthly_active_players', 4)} AS payer_conversion_rate,
       {exact_ratio('rating_sum', 'review_count', 2)} AS avg_review_rating,
       monthly_active_players - lag(monthly_active_players) OVER w AS map_mom_delta,
       net_revenue_usd - lag(net_revenue_usd) OVER w AS net_revenue_mom_delta,
       monthly_active_players >= 5 AS has_sufficient_volume
FROM filled WINDOW w AS (PARTITION BY title_id ORDER BY activity_month)""")

STUDIO_KPIS_MART_SQL = with_ctes(*_DIM_CTES, """
months AS (SELECT unnest(generate_series(DATE '2025-08-01', DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS activity_month)""",
    """
portfolio AS (SELECT count(*) AS titles_total, count(*) FILTER (WHERE lifecycle_stage = 'launch_window') AS titles_in_launch,
                     count(*) FILTER (WHERE lifecycle_stage = 'declining') AS titles_declining,
                     count(*) FILTER (WHERE lifecycle_stage = 'sunset_candidate') AS titles_sunset_candidate
              FROM title_dim)""", """
sess AS (SELECT session_month AS activity_month, count(DISTINCT player_id) AS mau, count(*) AS sessions
         FROM session_fact GROUP BY ALL)""", """
regs AS (SELECT date_trunc('month', registered_at)::DATE AS activity_month, count(*) AS regs FROM players GROUP BY ALL)""",
    """
tx AS (SELECT transaction_month AS activity_month, sum(net_amount_usd) AS net, sum(studio_net_revenue_usd) AS studio,
              coalesce(sum(net_amount_usd) FILTER (WHERE transaction_type = 'premium_purchase'), 0) AS premium,
              coalesce(sum(net_amount_usd) FILTER (WHERE transaction_type = 'iap'), 0) AS iap,
              coalesce(sum(net_amount_usd) FILTER (WHERE transaction_type = 'season_pass'), 0) AS season_pass,
              coalesce(sum(net_amount_usd) FILTER (WHERE transaction_type = 'dlc'), 0) AS dlc,
              coalesce(sum(net_amount_usd) FILTER (WHERE transaction_type IN ('refund', 'chargeback')), 0) AS reversals,
              count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END) AS payers
       FROM transaction_fact GROUP BY ALL)""", """
by_title AS (SELECT transaction_month AS activity_month, title_id, sum(net_amount_usd) AS t FROM transaction_fact GROUP BY ALL)""",
    """
by_player AS (SELECT transaction_month AS activity_month, player_id, sum(net_amount_usd) AS t FROM transaction_fact GROUP BY ALL)""",
    f"""
top_title AS (SELECT activity_month, {exact_ratio('max(t) * 100', 'sum(t) * 100', 4)} AS share FROM by_title GROUP BY ALL)""",
    f"""
top_player AS (SELECT activity_month, {exact_ratio('max(t) * 100', 'sum(t) * 100', 4)} AS share FROM by_player GROUP BY ALL)""",
    """
mkt AS (SELECT date_trunc('month', week_start_date)::DATE AS activity_month, sum(spend_usd) AS spend,
               sum(installs) AS installs FROM marketing_spend GROUP BY ALL)""", select=f"""
SELECT m.activity_month, p.titles_total, p.titles_in_launch, p.titles_declining, p.titles_sunset_candidate,
       coalesce(s.mau, 0) AS monthly_active_players, coalesce(s.sessions, 0) AS sessions,
       coalesce(r.regs, 0) AS new_registrations, coalesce(x.net, 0) AS net_revenue_usd,
       coalesce(x.studio, 0) AS studio_net_revenue_usd, coalesce(x.premium, 0) AS net_revenue_premium_usd,
       coalesce(x.iap, 0) AS net_revenue_iap_usd, coalesce(x.season_pass, 0) AS net_revenue_season_pass_usd,
       coalesce(x.dlc, 0) AS net_revenue_dlc_usd, coalesce(x.reversals, 0) AS refunds_chargebacks_usd,
       coalesce(x.payers, 0) AS paying_players,
       {exact_ratio('coalesce(x.payers, 0)', 'coalesce(s.mau, 0)', 4)} AS payer_conversion_rate,
       {exact_ratio('coalesce(x.net, 0) * 100', 'coalesce(s.mau, 0) * 100', 2)} AS arpu_usd,
       tt.share AS top_title_revenue_share, tp.share AS top_player_revenue_share,
       coalesce(k.spend, 0) AS marketing_spend_usd, coalesce(k.installs, 0) AS marketing_installs,
       {exact_ratio('coalesce(k.spend, 0) * 100', 'coalesce(r.regs, 0) * 100', 2)} AS blended_cac_usd
FROM months m CROSS JOIN portfolio p
LEFT JOIN sess s ON s.activity_month = m.activity_month LEFT JOIN regs r ON r.activity_month = m.activity_month
LEFT JOIN tx x ON x.activity_month = m.activity_month LEFT JOIN top_title tt ON tt.activity_month = m.activity_month
LEFT JOIN top_player tp ON tp.activity_month = m.activity_month LEFT JOIN mkt k ON k.activity_month = m.activity_month""")

LIVE_OPS_HEALTH_MART_SQL = with_ctes(*_DIM_CTES, RELEASE_MEASURES_CTE, RELEASE_FACT_CTE, """
revenue AS (
  SELECT r.release_id,
         coalesce(sum(t.net_amount_usd) FILTER (WHERE t.transaction_at < r.released_at), 0) AS rb,
         coalesce(sum(t.net_amount_usd) FILTER (WHERE t.transaction_at >= r.released_at), 0) AS ra
  FROM releases r JOIN transaction_fact t ON t.title_id = r.title_id
   AND t.transaction_at >= r.released_at - INTERVAL 10 DAY AND t.transaction_at < r.released_at + INTERVAL 10 DAY
  GROUP BY r.release_id)""", select=f"""
SELECT f.release_id, f.title_id, d.title_name, d.lifecycle_stage, f.app_version, f.released_date, f.release_type,
       f.is_rollback, f.dev_days_estimated, f.dev_days_actual, f.dev_days_variance, f.dev_days_variance_pct,
       f.is_over_budget, f.qa_bug_count, f.sessions_10d_before, f.sessions_10d_after, f.session_count_delta,
       f.active_players_10d_before, f.active_players_10d_after, f.avg_minutes_10d_before, f.avg_minutes_10d_after,
       f.crash_rate_10d_before, f.crash_rate_10d_after, f.made_engagement_worse,
       f.active_players_10d_after - f.active_players_10d_before AS active_players_delta,
       f.avg_minutes_10d_after - f.avg_minutes_10d_before AS avg_minutes_delta,
       f.crash_rate_10d_after - f.crash_rate_10d_before AS crash_rate_delta,
       coalesce(v.rb, 0) AS net_revenue_10d_before, coalesce(v.ra, 0) AS net_revenue_10d_after,
       {exact_ratio('coalesce(v.rb, 0) * 100', 'f.active_players_10d_before * 100', 2)} AS net_rev_per_active_before,
       {exact_ratio('coalesce(v.ra, 0) * 100', 'f.active_players_10d_after * 100', 2)} AS net_rev_per_active_after,
       f.made_engagement_worse OR f.crash_rate_10d_after > 0.15
         OR (f.is_over_budget AND f.dev_days_variance_pct > 0.30) AS regressed_release
FROM release_fact f LEFT JOIN title_dim d ON d.title_id = f.title_id LEFT JOIN revenue v ON v.release_id = f.release_id""")

PLAYER_RETENTION_CTE = f"""
cohort_players AS (
  SELECT player_id, date_trunc('month', registered_at)::DATE AS registration_cohort_month,
         lower(replace(trim(acquisition_channel), ' ', '_')) AS acquisition_channel
  FROM players),
cohorts AS (SELECT registration_cohort_month, acquisition_channel, count(*) AS cohort_size
            FROM cohort_players GROUP BY ALL),
retention_grid AS (SELECT *, unnest(generate_series(0, 8))::BIGINT AS week_offset FROM cohorts),
played_weeks AS (SELECT DISTINCT player_id, week_offset_from_registration AS week_offset FROM session_fact
                 WHERE week_offset_from_registration BETWEEN 0 AND 8),
retained AS (SELECT c.registration_cohort_month, c.acquisition_channel, w.week_offset, count(*) AS retained_players
             FROM played_weeks w JOIN cohort_players c ON c.player_id = w.player_id GROUP BY ALL),
player_retention AS (
  SELECT g.registration_cohort_month, g.acquisition_channel, g.week_offset, g.cohort_size,
         coalesce(r.retained_players, 0) AS retained_players,
         g.registration_cohort_month + (7 * g.week_offset)::INTEGER <= DATE '2026-08-05' AS is_observable,
         CASE WHEN g.registration_cohort_month + (7 * g.week_offset)::INTEGER <= DATE '2026-08-05'
              THEN {exact_ratio('coalesce(r.retained_players, 0)', 'g.cohort_size', 4)} END AS retention_rate
  FROM retention_grid g LEFT JOIN retained r
    ON r.registration_cohort_month = g.registration_cohort_month AND r.acquisition_channel = g.acquisition_channel
   AND r.week_offset = g.week_offset)"""

PLAYER_RETENTION_MART_SQL = with_ctes(*SESSION_CTES, PLAYER_RETENTION_CTE, select="SELECT * FROM player_retention")

PLAYER_LEADERBOARD_MART_SQL = f"""
WITH best AS (
  SELECT player_id, title_id, leaderboard_id, max(score_value) AS best_score, count(*) AS legit_submissions
  FROM high_scores WHERE flagged_for_cheating = false GROUP BY ALL),
flagged AS (
  SELECT player_id, title_id, leaderboard_id, count(*) AS n FROM high_scores WHERE flagged_for_cheating = true
  GROUP BY ALL),
ranked AS (
  SELECT b.*, rank() OVER (PARTITION BY leaderboard_id ORDER BY best_score DESC) AS rank_in_leaderboard,
         count(*) OVER (PARTITION BY leaderboard_id) AS leaderboard_player_count,
         rank() OVER (PARTITION BY leaderboard_id ORDER BY best_score) - 1 AS board_lower,
         rank() OVER (ORDER BY best_score) - 1 AS global_lower, count(*) OVER () AS global_count
  FROM best b)
SELECT r.player_id, r.title_id, r.leaderboard_id, r.best_score, r.legit_submissions, r.rank_in_leaderboard,
       r.leaderboard_player_count, coalesce(f.n, 0) AS flagged_submissions,
       CASE WHEN r.leaderboard_player_count = 1 THEN 0
            ELSE {exact_ratio('r.board_lower', 'r.leaderboard_player_count - 1', 4)} END AS percentile_in_leaderboard,
       CASE WHEN r.global_count = 1 THEN 0
            ELSE {exact_ratio('r.global_lower', 'r.global_count - 1', 4)} END AS percentile_global
FROM ranked r LEFT JOIN flagged f
  ON f.player_id = r.player_id AND f.title_id = r.title_id AND f.leaderboard_id = r.leaderboard_id"""

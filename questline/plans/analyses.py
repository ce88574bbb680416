"""Portfolio analyses and derived checks built on the dimensions, facts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from questline.config import Config
from questline.functions import REVERSAL_TYPES, exact, ratio, whole_days_elapsed
from questline.operators import bounded_broadcast, rank_stats
from questline.plans.cleaning import DEDUPE_PLAY_SESSIONS_CTE
from questline.plans.core import PLAYER_DIM_CTES, SESSION_CTES, TITLE_DIM_CTE, TRANSACTION_CTES, conform
from questline.plans.marts import PLAYER_RETENTION_CTE, history_months
from questline.plans.intermediate import (
    CATALOG_TYPES,
    LIVE_SERVICE_TYPES,
    SESSIONS_ENRICHED_CTE,
    TITLE_ACTIVITY_CTE,
)
from questline.sql_text import exact_ratio, with_ctes


def retention_by_channel(retention: DataFrame, weeks=(1, 2, 4)) -> DataFrame:
    """Observable retention for selected weeks, pooled over cohorts per channel."""
    pooled = retention.where(F.col("week_offset").isin(*weeks) & F.col("is_observable")) \
        .groupBy("acquisition_channel", "week_offset").agg(
            F.sum("retained_players").alias("retained_players"),
            F.sum("cohort_size").alias("cohort_players"))
    return conform(pooled.withColumn(
        "retention_rate", ratio(exact("retained_players"), exact("cohort_players"), 3)),
        "acquisition_channel string, week_offset bigint, retained_players bigint, cohort_players bigint, "
        "retention_rate decimal(24,3)")


def top_spenders(player_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with the highest live-service net spend (ties by player id)."""
    order = [F.col("live_service_net_usd").desc(), F.col("player_id").asc()]
    top = player_dim.select("player_id", "payer_segment", "live_service_net_usd", "lifetime_net_revenue_usd") \
        .orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("spend_rank"), "*")


def title_drought(title_dim: DataFrame) -> DataFrame:
    """Titles with lifetime sessions, stage and days since last played."""
    return title_dim.select("title_id", "title_name", "lifecycle_stage", "lifetime_sessions",
                            "days_since_last_session")


def revenue_by_transaction_type(tx_enriched: DataFrame) -> DataFrame:
    """Signed net revenue, row count and share of total net by transaction type."""
    total = tx_enriched.agg(F.sum("net_amount_usd")).scalar()
    by_type = tx_enriched.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("net_amount_usd").alias("net_revenue_usd"))
    return conform(by_type.withColumn("share_of_net", ratio(F.col("net_revenue_usd"), total, 4)),
                   "transaction_type string, transactions bigint, net_revenue_usd decimal(22,2), "
                   "share_of_net decimal(28,4)")


def revenue_by_payer_segment(player_dim: DataFrame) -> DataFrame:
    """Players, live-service net and share of it by payer segment."""
    total = player_dim.agg(F.sum("live_service_net_usd")).scalar()
    seg = player_dim.groupBy("payer_segment").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("live_service_net_usd").alias("live_service_net_usd"))
    return conform(seg.withColumn("share_of_live_service_net", ratio(F.col("live_service_net_usd"), total, 4)),
                   "payer_segment string, players bigint, live_service_net_usd decimal(22,2), "
                   "share_of_live_service_net decimal(28,4)")


def session_share_by_title(session_fact: DataFrame, config: Config = Config()) -> DataFrame:
    """Sessions per title, share of all sessions, last session and sessions since a cut-off."""
    total = session_fact.agg(F.count(F.lit(1))).scalar()
    per = session_fact.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("session_start_at").alias("last_session_at"),
        F.count_if(F.col("session_date") >= F.lit(config.session_share_since)).alias("sessions_since"))
    return conform(per.withColumn("session_share", ratio(exact("sessions"), exact(total), 4)),
                   "title_id string, sessions bigint, session_share decimal(24,4), "
                   "last_session_at timestamp_ntz, sessions_since bigint")


def flag_first_purchase(clean_tx: DataFrame) -> DataFrame:
    """Mark each player's earliest purchase (non-reversal), ties by smallest transaction id.

    The first purchase per player is found with a partial aggregation, then
    matched back by transaction id, so a very active player is never gathered
    into one task.
    """
    purchases = clean_tx.where(F.col("transaction_type").isin(*LIVE_SERVICE_TYPES, *CATALOG_TYPES))
    firsts = purchases.groupBy("player_id").agg(
        F.min(F.struct("transaction_at", "transaction_id")).getField("transaction_id").alias("_first_id"))
    flagged = clean_tx.join(firsts.select("_first_id"), F.col("transaction_id") == F.col("_first_id"), "left")
    return flagged.select("transaction_id", "player_id", "transaction_at", "is_first_purchase",
                          F.col("_first_id").isNotNull().alias("derived_first_purchase"))


def status_from_recency(clean_players: DataFrame, sessions: DataFrame, config: Config = Config()) -> DataFrame:
    """Account status derived from days since last activity, compared with the recorded one."""
    last = sessions.groupBy("player_id").agg(F.max("session_start_at").alias("_last_session"))
    ref = F.lit(config.as_of_time).cast("timestamp_ntz")
    j = clean_players.join(last, "player_id", "left")
    activity = F.coalesce("_last_session", "registered_at")
    idle = whole_days_elapsed(activity, ref)
    derived = F.when(idle <= 30, "active").when(idle <= 90, "dormant").otherwise("churned")
    return j.select(
        "player_id",
        activity.alias("last_activity_at"),
        idle.alias("days_idle"),
        derived.alias("derived_status"),
        F.col("account_status").alias("recorded_status"),
        F.coalesce(derived == F.col("account_status"), F.lit(False)).alias("status_matches"),
    )


def channel_acquisition_cost(clean_marketing_spend: DataFrame, clean_players: DataFrame) -> DataFrame:
    """Spend, installs, registrations and unit costs per acquisition channel."""
    spend = clean_marketing_spend.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.sum("spend_usd").alias("spend_usd"), F.sum("installs").alias("installs"))
    regs = clean_players.where(F.col("acquisition_channel").isNotNull()) \
        .groupBy(F.col("acquisition_channel").alias("channel")).agg(F.count(F.lit(1)).alias("registered_players"))
    j = spend.join(regs, "channel", "full_outer")
    m0 = F.lit(0).cast("decimal(22,2)")
    s = F.coalesce("spend_usd", m0)
    inst = F.coalesce("installs", F.lit(0))
    reg = F.coalesce("registered_players", F.lit(0))
    return conform(j.select(
        "channel", s.alias("spend_usd"), inst.alias("installs"), reg.alias("registered_players"),
        ratio(s, exact(inst), 2).alias("cost_per_install_usd"),
        ratio(s, exact(reg), 2).alias("cost_per_registration_usd")),
        "channel string, spend_usd decimal(22,2), installs bigint, registered_players bigint, "
        "cost_per_install_usd decimal(24,2), cost_per_registration_usd decimal(24,2)")


def approx_monthly_active_players(session_fact: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct players per title and month from mergeable HLL sketches.

    A sketch per (title, day) could be stored and unioned to any coarser
    grain; here the month sketch is built directly. With ``lg_config_k=16``
    the relative standard error is about 0.4%, and small counts are held as
    exact coupon lists.
    """
    month = F.trunc(F.col("session_date"), "month")
    return session_fact.groupBy("title_id", month.alias("metric_time__month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k)).alias("approx_active_players"))


def best_score_quantiles(best_scores: DataFrame, quantiles=(0.50, 0.90, 0.99)) -> DataFrame:
    """Per board, the smallest best score whose share of rows at or below it reaches each quantile.

    Computed from distributed rank counts, so it is exact (and therefore
    within any rank-error bound) for boards of any size, without gathering a
    board into one task and without converting 38-digit scores to doubles.
    """
    stats = rank_stats(best_scores, ["leaderboard_id"], "best_score")
    at_or_below = F.col("n_lower") + F.col("n_equal")
    aggs = []
    for q in quantiles:
        pct = round(q * 100)
        reached = at_or_below * F.lit(100) >= F.col("n_total") * F.lit(pct)
        aggs.append(F.min(F.when(reached, F.col("best_score"))).alias(f"p{pct}"))
    return stats.groupBy("leaderboard_id").agg(F.max("n_total").alias("players"), *aggs)


def revenue_reconciliation(spark, transaction_fact: DataFrame, monetization: DataFrame,
                           title_performance: DataFrame, studio_kpis: DataFrame,
                           config: Config = Config()) -> DataFrame:
    """Monthly net revenue from the fact and three reports, with an agreement flag."""
    months = history_months(spark, config)
    k = ["activity_month"]
    fact = transaction_fact.groupBy(F.col("transaction_month").alias("activity_month")).agg(
        F.sum("net_amount_usd").alias("fact_net_usd"))
    mon = monetization.groupBy("activity_month").agg(F.sum("net_revenue_usd").alias("monetization_net_usd"))
    tp = title_performance.groupBy("activity_month").agg(F.sum("net_revenue_usd").alias("title_performance_net_usd"))
    sk = studio_kpis.select("activity_month", F.col("net_revenue_usd").alias("studio_kpis_net_usd"))
    j = months.join(fact, k, "left").join(mon, k, "left").join(tp, k, "left").join(sk, k, "left")
    m0 = F.lit(0).cast("decimal(22,2)")
    cols = ["fact_net_usd", "monetization_net_usd", "title_performance_net_usd", "studio_kpis_net_usd"]
    filled = j.select("activity_month", *[F.coalesce(c, m0).cast("decimal(22,2)").alias(c) for c in cols])
    agrees = (F.col(cols[0]) == F.col(cols[1])) & (F.col(cols[0]) == F.col(cols[2])) & (F.col(cols[0]) == F.col(cols[3]))
    return filled.withColumn("agrees", agrees)


__all__ = [
    "retention_by_channel", "top_spenders", "title_drought", "revenue_by_transaction_type",
    "revenue_by_payer_segment", "session_share_by_title", "flag_first_purchase",
    "status_from_recency", "channel_acquisition_cost", "approx_monthly_active_players",
    "best_score_quantiles", "revenue_reconciliation",
]


# ---- reference SQL ----------------------------------------------------------------
REVENUE_BY_TRANSACTION_TYPE_SQL = with_ctes(*TRANSACTION_CTES[:2], """
by_type AS (SELECT transaction_type, count(*) AS transactions, sum(net_amount_usd) AS net_revenue_usd
            FROM transactions_enriched GROUP BY transaction_type)""", """
total AS (SELECT sum(net_amount_usd) AS t FROM transactions_enriched)""", select=f"""
SELECT transaction_type, transactions, net_revenue_usd,
       {exact_ratio('net_revenue_usd * 100', 't * 100', 4)} AS share_of_net
FROM by_type, total""")

SESSION_SHARE_BY_TITLE_SQL = with_ctes(*SESSION_CTES, """
per_title AS (SELECT title_id, count(*) AS sessions, max(session_start_at) AS last_session_at,
                     count(*) FILTER (WHERE session_date >= DATE '2026-06-06') AS sessions_since
              FROM session_fact GROUP BY title_id)""", """
total AS (SELECT count(*) AS t FROM session_fact)""", select=f"""
SELECT title_id, sessions, {exact_ratio('sessions', 't', 4)} AS session_share, last_session_at, sessions_since
FROM per_title, total""")

FLAG_FIRST_PURCHASE_SQL = with_ctes(TRANSACTION_CTES[0], """
ranked AS (SELECT transaction_id,
                  row_number() OVER (PARTITION BY player_id ORDER BY transaction_at, transaction_id) AS rn
           FROM clean_transactions WHERE transaction_type IN ('premium_purchase', 'iap', 'season_pass', 'dlc'))""",
    select="""
SELECT t.transaction_id, t.player_id, t.transaction_at, t.is_first_purchase, coalesce(r.rn = 1, false) AS derived_first_purchase
FROM clean_transactions t LEFT JOIN ranked r ON r.transaction_id = t.transaction_id""")

STATUS_FROM_RECENCY_SQL = with_ctes(SESSION_CTES[0], """
last_play AS (SELECT player_id, max(session_start_at) AS last_session FROM dedupe_play_sessions GROUP BY player_id)""",
    """
activity AS (SELECT p.player_id, coalesce(l.last_session, p.registered_at) AS last_activity_at, p.account_status
             FROM players p LEFT JOIN last_play l ON l.player_id = p.player_id)""", """
idle AS (SELECT *, floor((epoch_us(TIMESTAMP '2026-08-05 06:00:00') - epoch_us(last_activity_at)) / 86400000000.0)::BIGINT
                   AS days_idle FROM activity)""", select="""
SELECT player_id, last_activity_at, days_idle,
       CASE WHEN days_idle <= 30 THEN 'active' WHEN days_idle <= 90 THEN 'dormant' ELSE 'churned' END AS derived_status,
       account_status AS recorded_status,
       coalesce((CASE WHEN days_idle <= 30 THEN 'active' WHEN days_idle <= 90 THEN 'dormant' ELSE 'churned' END)
                = account_status, false) AS status_matches
FROM idle""")

CHANNEL_ACQUISITION_COST_SQL = with_ctes("""
spend AS (SELECT lower(replace(trim(channel), ' ', '_')) AS channel, sum(spend_usd) AS spend_usd, sum(installs) AS installs
          FROM marketing_spend WHERE channel IS NOT NULL GROUP BY 1)""", """
regs AS (SELECT lower(replace(trim(acquisition_channel), ' ', '_')) AS channel, count(*) AS registered_players
         FROM players WHERE acquisition_channel IS NOT NULL GROUP BY 1)""", """
joined AS (SELECT coalesce(s.channel, r.channel) AS channel, coalesce(s.spend_usd, 0) AS spend_usd,
                  coalesce(s.installs, 0) AS installs, coalesce(r.registered_players, 0) AS registered_players
           FROM spend s FULL OUTER JOIN regs r ON s.channel = r.channel)""", select=f"""
SELECT channel, spend_usd, installs, registered_players,
       {exact_ratio('spend_usd * 100', 'installs * 100', 2)} AS cost_per_install_usd,
       {exact_ratio('spend_usd * 100', 'registered_players * 100', 2)} AS cost_per_registration_usd
FROM joined""")

RETENTION_BY_CHANNEL_SQL = with_ctes(*SESSION_CTES, PLAYER_RETENTION_CTE, select=f"""
SELECT acquisition_channel, week_offset, sum(retained_players) AS retained_players, sum(cohort_size) AS cohort_players,
       {exact_ratio('sum(retained_players)', 'sum(cohort_size)', 3)} AS retention_rate
FROM player_retention WHERE week_offset IN (1, 2, 4) AND is_observable GROUP BY ALL""")

TOP_SPENDERS_SQL = with_ctes(*PLAYER_DIM_CTES, select="""
SELECT row_number() OVER (ORDER BY live_service_net_usd DESC, player_id) AS spend_rank, player_id, payer_segment,
       live_service_net_usd, lifetime_net_revenue_usd
FROM player_dim ORDER BY live_service_net_usd DESC, player_id LIMIT 10""")

TITLE_DROUGHT_SQL = with_ctes(DEDUPE_PLAY_SESSIONS_CTE, SESSIONS_ENRICHED_CTE, TITLE_ACTIVITY_CTE, TITLE_DIM_CTE,
                              select="""
SELECT title_id, title_name, lifecycle_stage, lifetime_sessions, days_since_last_session FROM title_dim""")

REVENUE_BY_PAYER_SEGMENT_SQL = with_ctes(*PLAYER_DIM_CTES, """
seg AS (SELECT payer_segment, count(*) AS players, sum(live_service_net_usd) AS live_service_net_usd
        FROM player_dim GROUP BY ALL)""", """
total AS (SELECT sum(live_service_net_usd) AS t FROM player_dim)""", select=f"""
SELECT payer_segment, players, live_service_net_usd,
       {exact_ratio('live_service_net_usd * 100', 't * 100', 4)} AS share_of_live_service_net
FROM seg, total""")

BEST_SCORE_QUANTILES_SQL = """
WITH best AS (SELECT player_id, title_id, leaderboard_id, max(score_value) AS best_score
              FROM high_scores WHERE flagged_for_cheating = false GROUP BY ALL),
cum AS (SELECT leaderboard_id, best_score, count(*) OVER (PARTITION BY leaderboard_id) AS n,
               count(*) OVER (PARTITION BY leaderboard_id ORDER BY best_score
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below
        FROM best)
SELECT leaderboard_id, max(n) AS players,
       min(best_score) FILTER (WHERE at_or_below * 100 >= n * 50) AS p50,
       min(best_score) FILTER (WHERE at_or_below * 100 >= n * 90) AS p90,
       min(best_score) FILTER (WHERE at_or_below * 100 >= n * 99) AS p99
FROM cum GROUP BY leaderboard_id"""


def _revenue_reconciliation_sql() -> str:
    from questline.plans.core import TRANSACTION_FACT_SQL
    from questline.plans.marts import MONETIZATION_MART_SQL, STUDIO_KPIS_MART_SQL, TITLE_PERFORMANCE_MART_SQL
    return f"""
WITH months AS (SELECT unnest(generate_series(DATE '2025-08-01', DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS m),
fact AS ({TRANSACTION_FACT_SQL}),
mon AS ({MONETIZATION_MART_SQL}),
tp AS ({TITLE_PERFORMANCE_MART_SQL}),
sk AS ({STUDIO_KPIS_MART_SQL}),
sums AS (
  SELECT months.m AS activity_month,
         coalesce((SELECT sum(net_amount_usd) FROM fact WHERE transaction_month = months.m), 0) AS fact_net_usd,
         coalesce((SELECT sum(net_revenue_usd) FROM mon WHERE activity_month = months.m), 0) AS monetization_net_usd,
         coalesce((SELECT sum(net_revenue_usd) FROM tp WHERE activity_month = months.m), 0) AS title_performance_net_usd,
         coalesce((SELECT sum(net_revenue_usd) FROM sk WHERE activity_month = months.m), 0) AS studio_kpis_net_usd
  FROM months)
SELECT *, fact_net_usd = monetization_net_usd AND fact_net_usd = title_performance_net_usd
          AND fact_net_usd = studio_kpis_net_usd AS agrees
FROM sums"""


REVENUE_RECONCILIATION_SQL = _revenue_reconciliation_sql()


def payer_migration(transaction_fact: DataFrame, config: Config = Config()) -> DataFrame:
    """Players whose payer segment changes in a month, by month and (from, to) segment.

    A player's segment at a month's end is set by cumulative live-service net
    (iap, season pass and every reversal) up to that month, with the payer
    thresholds. Only months in which a player transacts can change the segment,
    so spend is first summed per (player, month); the running total per player
    then runs over at most one row per month.
    """
    t = F.col("transaction_type")
    live = t.isin(*LIVE_SERVICE_TYPES, "refund", "chargeback")
    monthly = transaction_fact.groupBy("player_id", F.col("transaction_month").alias("activity_month")).agg(
        F.sum(F.when(live, F.col("net_amount_usd")).otherwise(F.lit(0).cast("decimal(12,2)"))).alias("_net"))
    running = Window.partitionBy("player_id").orderBy("activity_month").rowsBetween(Window.unboundedPreceding, 0)
    cum = monthly.withColumn("_after", F.sum("_net").over(running)).withColumn("_before", F.col("_after") - F.col("_net"))

    def segment(c):
        return (F.when(c >= F.lit(config.payer_whale_min_usd).cast("decimal(12,2)"), "whale")
                .when(c >= F.lit(config.payer_dolphin_min_usd).cast("decimal(12,2)"), "dolphin")
                .when(c >= F.lit(config.payer_minnow_min_usd).cast("decimal(12,2)"), "minnow")
                .otherwise("non_payer"))

    moves = cum.select("activity_month", segment(F.col("_before")).alias("from_segment"),
                       segment(F.col("_after")).alias("to_segment")).where(F.col("from_segment") != F.col("to_segment"))
    return conform(moves.groupBy("activity_month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("players")),
                   "activity_month date, from_segment string, to_segment string, players bigint")


PAYER_MIGRATION_SQL = with_ctes(*TRANSACTION_CTES, """
monthly AS (
  SELECT player_id, transaction_month AS activity_month,
         sum(CASE WHEN transaction_type IN ('iap', 'season_pass', 'refund', 'chargeback') THEN net_amount_usd ELSE 0 END)
           AS net
  FROM transaction_fact GROUP BY ALL)""", """
cum AS (SELECT *, sum(net) OVER (PARTITION BY player_id ORDER BY activity_month) AS after_net FROM monthly)""", """
segs AS (
  SELECT activity_month,
         CASE WHEN after_net - net >= 300 THEN 'whale' WHEN after_net - net >= 50 THEN 'dolphin'
              WHEN after_net - net >= 0.01 THEN 'minnow' ELSE 'non_payer' END AS from_segment,
         CASE WHEN after_net >= 300 THEN 'whale' WHEN after_net >= 50 THEN 'dolphin'
              WHEN after_net >= 0.01 THEN 'minnow' ELSE 'non_payer' END AS to_segment
  FROM cum)""", select="""
SELECT activity_month, from_segment, to_segment, count(*) AS players FROM segs
WHERE from_segment <> to_segment GROUP BY ALL""")


def daily_player_sketches(session_fact: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One mergeable distinct-player sketch per title and day, to be stored once."""
    return session_fact.groupBy("title_id", "session_date").agg(
        F.hll_sketch_agg("player_id", lg_config_k).alias("player_sketch"))


def sketch_rollup(daily: DataFrame, grain: str = "month") -> DataFrame:
    """Approximate distinct players per title at a coarser grain, merging stored daily sketches.

    Only the small sketch table is read: sessions are not scanned again, and
    any grain (week, month, quarter, year) comes from the same sketches.
    """
    period = F.trunc("session_date", grain)
    return daily.groupBy("title_id", period.alias(f"metric_time__{grain}")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("player_sketch")).alias("approx_active_players"))


def cohort_ltv_curve(clean_players: DataFrame, transaction_fact: DataFrame, config: Config = Config()) -> DataFrame:
    """Cumulative net revenue per player of each registration-month cohort, by months since registration.

    One row per cohort and month offset from 0 up to the as-of month, zero-filled.
    Spend is summed per (player, month) before meeting the players, so a heavy
    spender reaches the join as one row per month; transactions of unknown
    players or outside the cohort's offsets are not counted.
    """
    players = clean_players.select("player_id", F.trunc(F.col("registered_at").cast("date"), "month")
                                   .alias("registration_cohort_month"))
    sizes = players.groupBy("registration_cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = F.lit(config.history_last_month)
    grid = sizes.where(F.col("registration_cohort_month") <= last).select("*", F.explode(F.sequence(
        F.lit(0), F.months_between(last, F.col("registration_cohort_month")).cast("int"))).alias("months_since_registration"))
    spend = transaction_fact.groupBy("player_id", "transaction_month").agg(F.sum("net_amount_usd").alias("_net"))
    offset = F.months_between(F.col("transaction_month"), F.col("registration_cohort_month")).cast("int")
    by_offset = spend.join(players, "player_id", "inner").groupBy(
        "registration_cohort_month", offset.alias("months_since_registration")).agg(F.sum("_net").alias("_net"))
    j = grid.join(by_offset, ["registration_cohort_month", "months_since_registration"], "left")
    net = F.coalesce(F.col("_net"), F.lit(0).cast("decimal(22,2)"))
    w = Window.partitionBy("registration_cohort_month").orderBy("months_since_registration") \
        .rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(net).over(w)
    out = j.select("registration_cohort_month", "months_since_registration", "cohort_size",
                   net.alias("net_revenue_usd"), cum.alias("cumulative_net_usd"),
                   ratio(cum.cast("decimal(22,2)"), exact("cohort_size"), 2).alias("cumulative_net_per_player_usd"))
    return conform(out, "registration_cohort_month date, months_since_registration int, cohort_size bigint, "
                        "net_revenue_usd decimal(22,2), cumulative_net_usd decimal(22,2), "
                        "cumulative_net_per_player_usd decimal(24,2)")


COHORT_LTV_CURVE_SQL = with_ctes(*TRANSACTION_CTES, """
cohort_players AS (SELECT player_id, date_trunc('month', registered_at)::DATE AS registration_cohort_month FROM players)""",
    """
sizes AS (SELECT registration_cohort_month, count(*) AS cohort_size FROM cohort_players GROUP BY ALL)""", """
grid AS (SELECT *, unnest(generate_series(0, date_diff('month', registration_cohort_month, DATE '2026-08-01')))
                  AS months_since_registration FROM sizes
         WHERE registration_cohort_month <= DATE '2026-08-01')""", """
by_offset AS (
  SELECT c.registration_cohort_month,
         date_diff('month', c.registration_cohort_month, t.transaction_month) AS months_since_registration,
         sum(t.net_amount_usd) AS net
  FROM transaction_fact t JOIN cohort_players c ON c.player_id = t.player_id GROUP BY ALL)""", select=f"""
SELECT g.registration_cohort_month, g.months_since_registration, g.cohort_size,
       coalesce(b.net, 0) AS net_revenue_usd,
       sum(coalesce(b.net, 0)) OVER (PARTITION BY g.registration_cohort_month ORDER BY g.months_since_registration)
         AS cumulative_net_usd,
       {exact_ratio('sum(coalesce(b.net, 0)) OVER (PARTITION BY g.registration_cohort_month ORDER BY g.months_since_registration) * 100', 'g.cohort_size * 100', 2)}
         AS cumulative_net_per_player_usd
FROM grid g LEFT JOIN by_offset b ON b.registration_cohort_month = g.registration_cohort_month
 AND b.months_since_registration = g.months_since_registration""")


def platform_fee_reconciliation(transaction_fact: DataFrame, clean_platforms: DataFrame,
                                platform_rows: int | None = None, config: Config = Config()) -> DataFrame:
    """Recorded platform fees against fees expected from each storefront's rate, per platform and month.

    Over sales (reversals excluded): expected fee = gross x the platform's
    storefront fee rate, rounded to cents per month; recorded fee sums the
    stored fees, skipping rows without one, which are counted separately.
    """
    rates = bounded_broadcast(clean_platforms.select("platform_id", "storefront_fee_rate"), platform_rows,
                              config.broadcast_row_limit)
    sales = transaction_fact.where(~F.col("transaction_type").isin(*REVERSAL_TYPES)).join(rates, "platform_id", "left")
    per = sales.groupBy("platform_id", F.col("transaction_month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("gross_amount_usd").alias("gross_usd"),
        F.sum("platform_fee_usd").alias("recorded_fee_usd"),
        F.round(F.sum(F.col("gross_amount_usd") * F.col("storefront_fee_rate")), 2).alias("expected_fee_usd"),
        F.count_if(F.col("platform_fee_usd").isNull()).alias("sales_without_fee"),
    )
    out = per.withColumn("fee_gap_usd", F.col("recorded_fee_usd") - F.col("expected_fee_usd"))
    return conform(out, "platform_id string, activity_month date, sales bigint, gross_usd decimal(22,2), "
                        "recorded_fee_usd decimal(22,2), expected_fee_usd decimal(28,2), sales_without_fee bigint, "
                        "fee_gap_usd decimal(29,2)")


PLATFORM_FEE_RECONCILIATION_SQL = with_ctes(*TRANSACTION_CTES, select="""
SELECT t.platform_id, t.transaction_month AS activity_month, count(*) AS sales, sum(t.gross_amount_usd) AS gross_usd,
       sum(t.platform_fee_usd) AS recorded_fee_usd,
       round(sum(t.gross_amount_usd * p.storefront_fee_rate), 2) AS expected_fee_usd,
       count(*) FILTER (WHERE t.platform_fee_usd IS NULL) AS sales_without_fee,
       sum(t.platform_fee_usd) - round(sum(t.gross_amount_usd * p.storefront_fee_rate), 2) AS fee_gap_usd
FROM transaction_fact t LEFT JOIN platforms p ON p.platform = t.platform_id
WHERE t.transaction_type NOT IN ('refund', 'chargeback')
GROUP BY t.platform_id, t.transaction_month""")

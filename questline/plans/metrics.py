"""Named metrics over the session and transaction facts.

A metric is a named aggregate over one fact, or a ratio of two metrics. A
request names metrics, group-by columns, a time grain and optional filters;
:func:`query_metrics` aggregates each fact involved at the requested grain
(distinct counts are always recomputed at that grain, never summed from finer
ones) and joins the per-fact results on the group keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.plans.core import SESSION_CTES, TRANSACTION_CTES
from questline.sql_text import with_ctes

SESSIONS = "sessions"
TRANSACTIONS = "transactions"

# The date each fact is placed in time by.
TIME_COLUMNS = {SESSIONS: "session_date", TRANSACTIONS: "transaction_date"}

GRAINS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class Measure:
    fact: str
    expr: Callable[[], Column]


@dataclass(frozen=True)
class Ratio:
    numerator: str
    denominator: str


def _positive_payer() -> Column:
    return F.countDistinct(F.when(F.col("net_amount_usd") > 0, F.col("player_id")))


MEASURES: dict[str, Measure] = {
    "monthly_active_players": Measure(SESSIONS, lambda: F.countDistinct("player_id")),
    "cohort_players": Measure(SESSIONS, lambda: F.countDistinct("player_id")),
    "week4_returned_players": Measure(
        SESSIONS, lambda: F.countDistinct(F.when(F.col("week_offset_from_registration") == 4, F.col("player_id")))),
    "session_count": Measure(SESSIONS, lambda: F.count("session_id")),
    "valid_session_count": Measure(SESSIONS, lambda: F.count_if(F.col("is_valid_session"))),
    "play_minutes": Measure(SESSIONS, lambda: F.sum("session_duration_minutes")),
    "net_revenue": Measure(TRANSACTIONS, lambda: F.sum("net_amount_usd")),
    "paying_players": Measure(TRANSACTIONS, _positive_payer),
    "studio_net_revenue": Measure(TRANSACTIONS, lambda: F.sum("studio_net_revenue_usd")),
    "gross_revenue": Measure(TRANSACTIONS, lambda: F.sum("gross_amount_usd")),
}

RATIOS: dict[str, Ratio] = {
    "week_4_retention": Ratio("week4_returned_players", "cohort_players"),
    "arppu": Ratio("net_revenue", "paying_players"),
    "payer_conversion_rate": Ratio("paying_players", "monthly_active_players"),
}

METRICS = tuple(MEASURES) + tuple(RATIOS)


def _time_key(fact: str, grain: str) -> Column:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    col = F.col(TIME_COLUMNS[fact])
    if grain == "day":
        return col
    return F.trunc(col, grain)


def query_metrics(facts: Mapping[str, DataFrame], metrics: Sequence[str],
                  group_by: Sequence[str] = (), grain: str | None = "month",
                  where: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Compute ``metrics`` by ``group_by`` columns and a time grain.

    ``facts`` maps ``"sessions"`` and ``"transactions"`` to the session and
    transaction facts. ``where`` maps a column to its allowed values; it is
    applied to every fact that has the column. The time key is named
    ``metric_time__<grain>``. A group present in only one fact gets NULL for
    the other fact's metrics, and so for ratios across the two.
    """
    unknown = [m for m in metrics if m not in MEASURES and m not in RATIOS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; known: {METRICS}")
    needed: list[str] = []
    for m in metrics:
        parts = [RATIOS[m].numerator, RATIOS[m].denominator] if m in RATIOS else [m]
        for p in parts:
            if p not in needed:
                needed.append(p)
    keys = list(group_by)
    time_name = f"metric_time__{grain}" if grain else None
    per_fact: list[DataFrame] = []
    for fact in (SESSIONS, TRANSACTIONS):
        measures = [n for n in needed if MEASURES[n].fact == fact]
        if not measures:
            continue
        df = facts[fact]
        absent = [k for k in keys if k not in df.columns]
        if absent:
            raise ValueError(f"group-by columns {absent} are not on the {fact} fact, "
                             f"which the metrics {measures} are computed from")
        unfiltered = [c for c in where or {} if c not in df.columns]
        if unfiltered:
            raise ValueError(f"filter columns {unfiltered} are not on the {fact} fact, "
                             f"which the metrics {measures} are computed from")
        for col, values in (where or {}).items():
            df = df.where(F.col(col).isin(list(values)))
        group_cols = [F.col(k) for k in keys]
        if time_name:
            group_cols.append(_time_key(fact, grain).alias(time_name))
        per_fact.append(df.groupBy(*group_cols).agg(*[MEASURES[n].expr().alias(n) for n in measures]))
    all_keys = keys + ([time_name] if time_name else [])
    if len(per_fact) == 1:
        joined = per_fact[0]
    else:
        left, right = per_fact
        r = right.select(*[F.col(k).alias(f"_r_{k}") for k in all_keys],
                         *[c for c in right.columns if c not in all_keys])
        if all_keys:
            cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in all_keys])
            joined = left.join(r, cond, "full_outer").select(
                *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in all_keys],
                *[c for c in left.columns if c not in all_keys],
                *[c for c in right.columns if c not in all_keys],
            )
        else:
            # Both sides are single-row totals.
            joined = left.join(r, how="inner")
    outputs = []
    for m in metrics:
        if m in RATIOS:
            spec = RATIOS[m]
            outputs.append(F.try_divide(F.col(spec.numerator), F.col(spec.denominator)).cast("double").alias(m))
        else:
            outputs.append(F.col(m))
    return joined.select(*all_keys, *outputs)


def monthly_studio_performance(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Saved query: net revenue, monthly active players and payer conversion by month."""
    return query_metrics(facts, ["net_revenue", "monthly_active_players", "payer_conversion_rate"],
                         group_by=(), grain="month")


def revenue_by_title_month(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Saved query: net revenue and revenue per paying player by title and month."""
    return query_metrics(facts, ["net_revenue", "arppu"], group_by=["title_id"], grain="month")


# ---- reference SQL ----------------------------------------------------------------
def _tx_sql(select: str) -> str:
    return with_ctes(*TRANSACTION_CTES, select=select)


def _session_sql(select: str) -> str:
    return with_ctes(*SESSION_CTES, select=select)


_TX_MONTH = "date_trunc('month', transaction_date)::DATE AS metric_time__month"
_SESSION_MONTH = "date_trunc('month', session_date)::DATE AS metric_time__month"

METRIC_NET_REVENUE_SQL = _tx_sql(f"""
SELECT title_id, {_TX_MONTH}, sum(net_amount_usd) AS net_revenue FROM transaction_fact GROUP BY ALL""")

METRIC_GROSS_REVENUE_SQL = _tx_sql(f"""
SELECT title_id, {_TX_MONTH}, sum(gross_amount_usd) AS gross_revenue FROM transaction_fact GROUP BY ALL""")

METRIC_STUDIO_NET_REVENUE_SQL = _tx_sql(f"""
SELECT title_id, {_TX_MONTH}, sum(studio_net_revenue_usd) AS studio_net_revenue FROM transaction_fact GROUP BY ALL""")

METRIC_PAYING_PLAYERS_SQL = _tx_sql(f"""
SELECT title_id, {_TX_MONTH}, count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END) AS paying_players
FROM transaction_fact GROUP BY ALL""")

METRIC_ARPPU_SQL = _tx_sql(f"""
SELECT title_id, {_TX_MONTH},
       sum(net_amount_usd)::DOUBLE / nullif(count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END), 0) AS arppu
FROM transaction_fact GROUP BY ALL""")

REVENUE_BY_TITLE_MONTH_SQL = _tx_sql(f"""
SELECT title_id, {_TX_MONTH}, sum(net_amount_usd) AS net_revenue,
       sum(net_amount_usd)::DOUBLE / nullif(count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END), 0) AS arppu
FROM transaction_fact GROUP BY ALL""")

METRIC_MONTHLY_ACTIVE_PLAYERS_SQL = _session_sql(f"""
SELECT title_id, {_SESSION_MONTH}, count(DISTINCT player_id) AS monthly_active_players FROM session_fact GROUP BY ALL""")

METRIC_SESSION_COUNT_SQL = _session_sql(f"""
SELECT title_id, {_SESSION_MONTH}, count(session_id) AS session_count FROM session_fact GROUP BY ALL""")

METRIC_VALID_SESSION_COUNT_SQL = _session_sql(f"""
SELECT title_id, {_SESSION_MONTH}, count(*) FILTER (WHERE is_valid_session) AS valid_session_count
FROM session_fact GROUP BY ALL""")

METRIC_PLAY_MINUTES_SQL = _session_sql(f"""
SELECT title_id, {_SESSION_MONTH}, sum(session_duration_minutes) AS play_minutes FROM session_fact GROUP BY ALL""")

METRIC_COHORT_PLAYERS_SQL = _session_sql("""
SELECT registration_cohort_month, count(DISTINCT player_id) AS cohort_players FROM session_fact GROUP BY ALL""")

METRIC_WEEK4_RETURNED_PLAYERS_SQL = _session_sql("""
SELECT registration_cohort_month,
       count(DISTINCT CASE WHEN week_offset_from_registration = 4 THEN player_id END) AS week4_returned_players
FROM session_fact GROUP BY ALL""")

METRIC_WEEK_4_RETENTION_SQL = _session_sql("""
SELECT registration_cohort_month,
       count(DISTINCT CASE WHEN week_offset_from_registration = 4 THEN player_id END)::DOUBLE
         / nullif(count(DISTINCT player_id), 0) AS week_4_retention
FROM session_fact GROUP BY ALL""")

METRIC_PAYER_CONVERSION_RATE_SQL = with_ctes(*TRANSACTION_CTES, *SESSION_CTES, f"""
payers AS (SELECT title_id, {_TX_MONTH},
                  count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END) AS paying
           FROM transaction_fact GROUP BY ALL)""", f"""
actives AS (SELECT title_id, {_SESSION_MONTH}, count(DISTINCT player_id) AS active FROM session_fact GROUP BY ALL)""",
    select="""
SELECT coalesce(p.title_id, a.title_id) AS title_id, coalesce(p.metric_time__month, a.metric_time__month) AS metric_time__month,
       p.paying::DOUBLE / nullif(a.active, 0) AS payer_conversion_rate
FROM payers p FULL OUTER JOIN actives a ON p.title_id = a.title_id AND p.metric_time__month = a.metric_time__month""")

MONTHLY_STUDIO_PERFORMANCE_SQL = with_ctes(*TRANSACTION_CTES, *SESSION_CTES, """
tx AS (SELECT date_trunc('month', transaction_date)::DATE AS m, sum(net_amount_usd) AS net_revenue,
              count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END) AS paying
       FROM transaction_fact GROUP BY ALL)""", """
se AS (SELECT date_trunc('month', session_date)::DATE AS m, count(DISTINCT player_id) AS monthly_active_players
       FROM session_fact GROUP BY ALL)""", select="""
SELECT coalesce(tx.m, se.m) AS metric_time__month, tx.net_revenue, se.monthly_active_players,
       tx.paying::DOUBLE / nullif(se.monthly_active_players, 0) AS payer_conversion_rate
FROM tx FULL OUTER JOIN se ON tx.m = se.m""")

PLATFORM_MONTH_METRICS_SQL = with_ctes(*TRANSACTION_CTES, *SESSION_CTES, f"""
tx AS (SELECT platform_id, {_TX_MONTH}, sum(net_amount_usd) AS net_revenue,
              count(DISTINCT CASE WHEN net_amount_usd > 0 THEN player_id END) AS paying_players
       FROM transaction_fact GROUP BY ALL)""", f"""
se AS (SELECT platform_id, {_SESSION_MONTH}, count(DISTINCT player_id) AS monthly_active_players,
              count(session_id) AS session_count
       FROM session_fact GROUP BY ALL)""", select="""
SELECT coalesce(tx.platform_id, se.platform_id) AS platform_id,
       coalesce(tx.metric_time__month, se.metric_time__month) AS metric_time__month,
       tx.net_revenue, tx.paying_players, se.monthly_active_players, se.session_count,
       tx.paying_players::DOUBLE / nullif(se.monthly_active_players, 0) AS payer_conversion_rate,
       tx.net_revenue::DOUBLE / nullif(tx.paying_players, 0) AS arppu
FROM tx FULL OUTER JOIN se ON tx.platform_id IS NOT DISTINCT FROM se.platform_id
 AND tx.metric_time__month = se.metric_time__month""")

"""Declared data checks over the cleaned tables, business rules and the quality report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.functions import REVERSAL_TYPES
from questline.operators import bounded_broadcast
from questline.operators.checks import (
    contract_report,
    duplicate_keys,
    null_counts,
    orphans_by_child,
    values_outside,
)
from questline.plans import cleaning
from questline.plans.core import SESSION_CTES, TRANSACTION_CTES
from questline.schemas import CORE_DDL, CORE_KEYS
from questline.sql_text import with_ctes

CLEAN_TABLES = (
    "clean_platforms", "clean_titles", "clean_title_platforms", "clean_skus", "clean_players",
    "clean_releases", "dedupe_play_sessions", "clean_transactions", "clean_high_scores",
    "clean_reviews", "clean_marketing_spend",
)

# Columns each cleaned table declares as required.
NOT_NULL_CHECKS = {
    "clean_platforms": ["platform_id", "platform_family", "storefront_fee_rate"],
    "clean_titles": ["title_id", "title_name", "launch_date", "is_live_service"],
    "clean_title_platforms": ["title_id", "platform_id", "platform_launch_date"],
    "clean_skus": ["sku_id", "title_id", "price_usd"],
    "clean_players": ["player_id", "registered_at"],
    "clean_releases": ["release_id", "title_id", "released_at"],
    "dedupe_play_sessions": ["session_id", "player_id", "title_id", "platform_id", "session_start_at"],
    "clean_transactions": ["transaction_id", "player_id", "title_id", "transaction_type", "gross_amount_usd"],
    "clean_high_scores": ["player_id", "title_id"],
    "clean_reviews": ["player_id", "title_id", "rating"],
    "clean_marketing_spend": ["title_id"],
}

# Declared unique keys (single or combined columns).
UNIQUE_CHECKS = [
    ("clean_platforms", ["platform_id"]),
    ("clean_titles", ["title_id"]),
    ("clean_skus", ["sku_id"]),
    ("clean_players", ["player_id"]),
    ("clean_releases", ["release_id"]),
    ("dedupe_play_sessions", ["session_id"]),
    ("clean_transactions", ["transaction_id"]),
    ("clean_title_platforms", ["title_id", "platform_id"]),
    ("clean_marketing_spend", ["campaign_id", "week_start_date"]),
]

# Accepted values of categorical columns (exact, case-sensitive).
ACCEPTED_VALUES = [
    ("clean_platforms", "platform_family", ["pc", "console", "mobile"]),
    ("clean_titles", "monetization_model", ["premium", "f2p", "premium_plus_dlc"]),
    ("clean_skus", "sku_category", ["cosmetic", "currency_pack", "expansion", "battle_pass"]),
    ("clean_players", "acquisition_channel", ["organic", "paid_social", "influencer", "store_featured", "cross_promo"]),
    ("clean_players", "account_status", ["active", "dormant", "churned", "banned"]),
    ("clean_releases", "release_type", ["major", "minor", "hotfix", "content_drop", "event"]),
    ("dedupe_play_sessions", "network_type", ["wifi", "cellular", "ethernet"]),
    ("clean_transactions", "transaction_type", ["premium_purchase", "iap", "season_pass", "dlc", "refund", "chargeback"]),
    ("clean_transactions", "payment_method", ["card", "paypal", "apple_pay", "google_play", "platform_wallet"]),
    ("clean_reviews", "rating", [1, 2, 3, 4, 5]),
    ("clean_marketing_spend", "channel", ["paid_social", "influencer", "store_featured", "cross_promo"]),
]

# Declared relationships: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("clean_title_platforms", "title_id", "clean_titles", "title_id"),
    ("clean_skus", "title_id", "clean_titles", "title_id"),
    ("clean_releases", "title_id", "clean_titles", "title_id"),
    ("dedupe_play_sessions", "title_id", "clean_titles", "title_id"),
    ("clean_transactions", "title_id", "clean_titles", "title_id"),
    ("clean_high_scores", "title_id", "clean_titles", "title_id"),
    ("clean_reviews", "title_id", "clean_titles", "title_id"),
    ("clean_marketing_spend", "title_id", "clean_titles", "title_id"),
    ("clean_title_platforms", "platform_id", "clean_platforms", "platform_id"),
    ("dedupe_play_sessions", "platform_id", "clean_platforms", "platform_id"),
    ("dedupe_play_sessions", "player_id", "clean_players", "player_id"),
    ("clean_transactions", "player_id", "clean_players", "player_id"),
    ("clean_high_scores", "player_id", "clean_players", "player_id"),
    ("clean_reviews", "player_id", "clean_players", "player_id"),
    ("clean_transactions", "sku_id", "clean_skus", "sku_id"),
    ("clean_players", "acquisition_campaign_id", "clean_marketing_spend", "campaign_id"),
]

BUSINESS_RULES = (
    "sessions_before_registration", "sessions_before_platform_launch", "sessions_on_unreleased_platform",
    "refunds_exceeding_gross", "negative_net_revenue_months", "utc_conversion_violations",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_counts(tables[t], t, cols) for t, cols in NOT_NULL_CHECKS.items()])


def duplicate_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(tables[t], t, keys) for t, keys in UNIQUE_CHECKS])


def accepted_value_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([values_outside(tables[t], t, c, vals) for t, c, vals in ACCEPTED_VALUES])


def _relationships_by_child() -> dict[str, list[tuple[str, str, str]]]:
    grouped: dict[str, list[tuple[str, str, str]]] = {}
    for c, cc, p, pc in RELATIONSHIPS:
        grouped.setdefault(c, []).append((cc, p, pc))
    return grouped


def orphan_reference_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans of every declared relationship; each child table is read once for all its checks."""
    return _union([
        orphans_by_child(tables[c], c, [(cc, tables[p], p, pc) for cc, p, pc in checks])
        for c, checks in _relationships_by_child().items()])


def contract_enforcement(core_tables: dict[str, DataFrame]) -> DataFrame:
    return _union([contract_report(core_tables[t], t, CORE_DDL[t], CORE_KEYS[t]) for t in CORE_DDL])


# ---- business rules ----------------------------------------------------------------

def sessions_before_registration(sessions_enriched: DataFrame) -> DataFrame:
    """Sessions starting before their player's registration time.

    The enriched sessions already carry the player's registration time, so no
    second join with the players is needed.
    """
    return sessions_enriched.where(F.col("session_start_at") < F.col("registered_at")).select(
        "session_id", "player_id", "session_start_at", "registered_at")


def sessions_before_platform_launch(session_fact: DataFrame, clean_title_platforms: DataFrame,
                                    pairs_rows: int | None, limit: int) -> DataFrame:
    pairs = bounded_broadcast(clean_title_platforms.select("title_id", "platform_id", "platform_launch_date"),
                              pairs_rows, limit)
    return session_fact.join(pairs, ["title_id", "platform_id"], "inner").where(
        F.col("session_date") < F.col("platform_launch_date")).select(
        "session_id", "title_id", "platform_id", "session_date", "platform_launch_date")


def sessions_on_unreleased_platform(session_fact: DataFrame, clean_title_platforms: DataFrame,
                                    pairs_rows: int | None, limit: int) -> DataFrame:
    pairs = bounded_broadcast(clean_title_platforms.select("title_id", "platform_id"), pairs_rows, limit)
    return session_fact.join(pairs, ["title_id", "platform_id"], "left_anti").select(
        "session_id", "title_id", "platform_id", "session_date")


def refunds_exceeding_gross(transaction_fact: DataFrame) -> DataFrame:
    rev = F.col("transaction_type").isin(*REVERSAL_TYPES)
    zero = F.lit(0).cast("decimal(12,2)")
    per = transaction_fact.groupBy("title_id").agg(
        F.sum(F.when(~rev, F.col("gross_amount_usd")).otherwise(zero)).alias("sold_gross_usd"),
        F.sum(F.when(rev, F.col("gross_amount_usd")).otherwise(zero)).alias("reversed_gross_usd"))
    return per.where(F.col("reversed_gross_usd") > F.col("sold_gross_usd"))


def negative_net_revenue_months(transaction_fact: DataFrame) -> DataFrame:
    per = transaction_fact.groupBy("transaction_month").agg(F.sum("net_amount_usd").alias("net_revenue_usd"))
    return per.where(F.col("net_revenue_usd") < 0)


def utc_conversion_violations(transaction_fact: DataFrame) -> DataFrame:
    return transaction_fact.where(F.col("transaction_at") <= F.col("transaction_at_local")).select(
        "transaction_id", "transaction_at", "transaction_at_local")


def business_rules(sessions_enriched: DataFrame, session_fact: DataFrame, clean_title_platforms: DataFrame,
                   transaction_fact: DataFrame, pairs_rows: int | None, limit: int) -> dict[str, DataFrame]:
    """The six business-rule checks by name; each returns its violating rows."""
    return {
        "sessions_before_registration": sessions_before_registration(sessions_enriched),
        "sessions_before_platform_launch": sessions_before_platform_launch(
            session_fact, clean_title_platforms, pairs_rows, limit),
        "sessions_on_unreleased_platform": sessions_on_unreleased_platform(
            session_fact, clean_title_platforms, pairs_rows, limit),
        "refunds_exceeding_gross": refunds_exceeding_gross(transaction_fact),
        "negative_net_revenue_months": negative_net_revenue_months(transaction_fact),
        "utc_conversion_violations": utc_conversion_violations(transaction_fact),
    }


# ---- report -------------------------------------------------------------------------

def quality_report(tables: dict[str, DataFrame], rules: dict[str, DataFrame]) -> DataFrame:
    """Violation count for every declared check and business rule, plus cleaned row counts.

    Every check appears, passing ones with 0. The not-null, accepted-value and
    row-count figures of a table come from one aggregation over that table.
    """
    rows: list[DataFrame] = []
    for t in CLEAN_TABLES:
        df = tables[t]
        specs = [("row_count", "", F.count(F.lit(1)))]
        specs += [("not_null", c, F.count_if(F.col(c).isNull())) for c in NOT_NULL_CHECKS.get(t, [])]
        specs += [("accepted_values", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(vals)))
                  for tt, c, vals in ACCEPTED_VALUES if tt == t]
        one = df.agg(*[e.alias(f"_v{i}") for i, (_, _, e) in enumerate(specs)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(kind).alias("check_type"), F.lit(col).alias("column_name"),
                     F.col(f"_v{i}").cast("bigint").alias("violations"))
            for i, (kind, col, _) in enumerate(specs)]))
        rows.append(one.select(stacked.alias("_s")).select(
            "_s.check_type", F.lit(t).alias("table_name"), "_s.column_name", "_s.violations"))
    for t, keys in UNIQUE_CHECKS:
        present = tables[t]
        for k in keys:
            present = present.where(F.col(k).isNotNull())
        repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"))
        rows.append(repeated.select(F.lit("unique").alias("check_type"), F.lit(t).alias("table_name"),
                                    F.lit(",".join(keys)).alias("column_name"), "violations"))
    found = orphan_reference_violations(tables).groupBy("child_table", "child_column").agg(
        F.sum("violating_rows").alias("_orphans"))
    declared = tables["clean_platforms"].sparkSession.createDataFrame(
        [(c, cc) for c, cc, _, _ in RELATIONSHIPS], "child_table string, child_column string")
    rows.append(declared.join(found, ["child_table", "child_column"], "left").select(
        F.lit("relationships").alias("check_type"), F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"),
        F.coalesce(F.col("_orphans"), F.lit(0)).cast("bigint").alias("violations")))
    for name in BUSINESS_RULES:
        rows.append(rules[name].agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit("rule").alias("check_type"), F.lit(name).alias("table_name"), F.lit("").alias("column_name"),
            "violations"))
    return _union(rows)


# ---- reference SQL ----------------------------------------------------------------
SESSIONS_BEFORE_REGISTRATION_SQL = with_ctes(*SESSION_CTES, select="""
SELECT s.session_id, s.player_id, s.session_start_at, p.registered_at
FROM session_fact s JOIN players p ON p.player_id = s.player_id
WHERE s.session_start_at < p.registered_at""")

SESSIONS_BEFORE_PLATFORM_LAUNCH_SQL = with_ctes(*SESSION_CTES, select="""
SELECT s.session_id, s.title_id, s.platform_id, s.session_date, tp.platform_launch_date
FROM session_fact s JOIN title_platforms tp ON tp.title_id = s.title_id AND tp.platform = s.platform_id
WHERE s.session_date < tp.platform_launch_date""")

SESSIONS_ON_UNRELEASED_PLATFORM_SQL = with_ctes(*SESSION_CTES, select="""
SELECT s.session_id, s.title_id, s.platform_id, s.session_date
FROM session_fact s
WHERE NOT EXISTS (SELECT 1 FROM title_platforms tp WHERE tp.title_id = s.title_id AND tp.platform = s.platform_id)""")

REFUNDS_EXCEEDING_GROSS_SQL = with_ctes(*TRANSACTION_CTES, """
per_title AS (
  SELECT title_id,
         sum(CASE WHEN transaction_type NOT IN ('refund', 'chargeback') THEN gross_amount_usd ELSE 0 END) AS sold_gross_usd,
         sum(CASE WHEN transaction_type IN ('refund', 'chargeback') THEN gross_amount_usd ELSE 0 END) AS reversed_gross_usd
  FROM transaction_fact GROUP BY title_id)""", select="""
SELECT * FROM per_title WHERE reversed_gross_usd > sold_gross_usd""")

NEGATIVE_NET_REVENUE_MONTHS_SQL = with_ctes(*TRANSACTION_CTES, select="""
SELECT transaction_month, sum(net_amount_usd) AS net_revenue_usd FROM transaction_fact
GROUP BY transaction_month HAVING sum(net_amount_usd) < 0""")

UTC_CONVERSION_VIOLATIONS_SQL = with_ctes(*TRANSACTION_CTES, select="""
SELECT transaction_id, transaction_at, transaction_at_local FROM transaction_fact
WHERE transaction_at <= transaction_at_local""")

CLEAN_TABLE_CTES = (
    f"clean_platforms AS ({cleaning.CLEAN_PLATFORMS_SQL})",
    f"clean_titles AS ({cleaning.CLEAN_TITLES_SQL})",
    f"clean_title_platforms AS ({cleaning.CLEAN_TITLE_PLATFORMS_SQL})",
    f"clean_skus AS ({cleaning.CLEAN_SKUS_SQL})",
    f"clean_players AS ({cleaning.CLEAN_PLAYERS_SQL})",
    f"clean_releases AS ({cleaning.CLEAN_RELEASES_SQL})",
    cleaning.DEDUPE_PLAY_SESSIONS_CTE,
    cleaning.CLEAN_TRANSACTIONS_CTE,
    f"clean_high_scores AS ({cleaning.CLEAN_HIGH_SCORES_SQL})",
    f"clean_reviews AS ({cleaning.CLEAN_REVIEWS_SQL})",
    f"clean_marketing_spend AS ({cleaning.CLEAN_MARKETING_SPEND_SQL})",
)


def _literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def _not_null_selects() -> list[str]:
    return [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
            for t, cols in NOT_NULL_CHECKS.items() for c in cols]


def _duplicate_selects() -> list[str]:
    out = []
    for t, keys in UNIQUE_CHECKS:
        present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        value = "concat_ws('|', " + ", ".join(f"{k}::VARCHAR" for k in keys) + ")"
        out.append(f"SELECT '{t}' AS table_name, '{','.join(keys)}' AS key_columns, {value} AS key_value, "
                   f"count(*) AS occurrences FROM {t} WHERE {present} GROUP BY {', '.join(keys)} HAVING count(*) > 1")
    return out


def _accepted_selects() -> list[str]:
    return [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS bad_value, count(*) AS violating_rows "
            f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(_literal(v) for v in vals)}) GROUP BY {c}"
            for t, c, vals in ACCEPTED_VALUES]


def _orphan_selects() -> list[str]:
    return [f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, {cc}::VARCHAR AS orphan_value, "
            f"count(*) AS violating_rows FROM {c} WHERE {cc} IS NOT NULL "
            f"AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
            for c, cc, p, pc in RELATIONSHIPS]


NOT_NULL_VIOLATIONS_SQL = with_ctes(*CLEAN_TABLE_CTES, select="\nUNION ALL ".join(_not_null_selects()))
DUPLICATE_KEY_VIOLATIONS_SQL = with_ctes(*CLEAN_TABLE_CTES, select="\nUNION ALL ".join(_duplicate_selects()))
ACCEPTED_VALUE_VIOLATIONS_SQL = with_ctes(*CLEAN_TABLE_CTES, select="\nUNION ALL ".join(_accepted_selects()))
ORPHAN_REFERENCE_VIOLATIONS_SQL = with_ctes(*CLEAN_TABLE_CTES, select="\nUNION ALL ".join(_orphan_selects()))

_RULE_SQL = {
    "sessions_before_registration": SESSIONS_BEFORE_REGISTRATION_SQL,
    "sessions_before_platform_launch": SESSIONS_BEFORE_PLATFORM_LAUNCH_SQL,
    "sessions_on_unreleased_platform": SESSIONS_ON_UNRELEASED_PLATFORM_SQL,
    "refunds_exceeding_gross": REFUNDS_EXCEEDING_GROSS_SQL,
    "negative_net_revenue_months": NEGATIVE_NET_REVENUE_MONTHS_SQL,
    "utc_conversion_violations": UTC_CONVERSION_VIOLATIONS_SQL,
}


def _report_selects() -> list[str]:
    out = [f"SELECT 'row_count' AS check_type, '{t}' AS table_name, '' AS column_name, count(*) AS violations FROM {t}"
           for t in CLEAN_TABLES]
    out += [f"SELECT 'not_null', table_name, column_name, null_rows FROM ({q})" for q in _not_null_selects()]
    for t, c, vals in ACCEPTED_VALUES:
        out.append(f"SELECT 'accepted_values', '{t}', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
                   f"({', '.join(_literal(v) for v in vals)})) FROM {t}")
    for (t, keys), q in zip(UNIQUE_CHECKS, _duplicate_selects()):
        out.append(f"SELECT 'unique', '{t}', '{','.join(keys)}', coalesce(sum(occurrences), 0) FROM ({q})")
    for (c, cc, _, _), q in zip(RELATIONSHIPS, _orphan_selects()):
        out.append(f"SELECT 'relationships', '{c}', '{cc}', coalesce(sum(violating_rows), 0) FROM ({q})")
    out += [f"SELECT 'rule', '{name}', '', count(*) FROM ({sql})" for name, sql in _RULE_SQL.items()]
    return out


QUALITY_REPORT_SQL = with_ctes(*CLEAN_TABLE_CTES, select="\nUNION ALL ".join(_report_selects()))

"""Declared checks on the tables that people read: dimensions, facts and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.operators.checks import duplicate_keys, orphans_by_child
from questline.plans.quality import ACCEPTED_VALUES

# The key that identifies a row of each published table.
PUBLISHED_KEYS = {
    "date_calendar": ["date_day"],
    "platform_dim": ["platform_id"],
    "sku_dim": ["sku_id"],
    "title_dim": ["title_id"],
    "player_dim": ["player_id"],
    "session_fact": ["session_id"],
    "transaction_fact": ["transaction_id"],
    "high_score_fact": ["score_id"],
    "release_fact": ["release_id"],
    "monetization_mart": ["title_id", "purchase_category", "activity_month"],
    "title_performance_mart": ["title_id", "activity_month"],
    "studio_kpis_mart": ["activity_month"],
    "live_ops_health_mart": ["release_id"],
    "player_retention_mart": ["registration_cohort_month", "acquisition_channel", "week_offset"],
    "player_leaderboard_mart": ["player_id", "leaderboard_id"],
}

# Parts of keys that may be missing, and required columns besides the keys.
OPTIONAL_KEY_PARTS = ("purchase_category", "acquisition_channel")
REQUIRED = {
    "title_dim": ["title_name"],
    "player_dim": ["registered_at"],
    "session_fact": ["title_id", "player_id", "platform_id", "session_start_at"],
    "transaction_fact": ["title_id", "player_id", "platform_id", "transaction_at"],
    "high_score_fact": ["title_id", "player_id"],
    "release_fact": ["title_id"],
}

# Columns that refer to a row of another published table: (parent table, its key), and the tables that have them.
PARENTS = {
    "title_id": ("title_dim", "title_id"),
    "favorite_title_id": ("title_dim", "title_id"),
    "player_id": ("player_dim", "player_id"),
    "release_id": ("release_fact", "release_id"),
    "release_id_in_effect": ("release_fact", "release_id"),
    "sku_id": ("sku_dim", "sku_id"),
}
REFERENCES = {
    "sku_dim": ["title_id"],
    "player_dim": ["favorite_title_id"],
    "session_fact": ["title_id", "player_id", "release_id_in_effect"],
    "transaction_fact": ["title_id", "player_id", "sku_id"],
    "high_score_fact": ["title_id", "player_id"],
    "release_fact": ["title_id"],
    "monetization_mart": ["title_id"],
    "title_performance_mart": ["title_id"],
    "live_ops_health_mart": ["title_id", "release_id"],
    "player_leaderboard_mart": ["title_id", "player_id"],
}

# Columns with a fixed set of values: those of the cleaned tables, and those that the models derive.
_CLEANED = {column: values for _, column, values in ACCEPTED_VALUES}
DERIVED_VALUES = {
    "lifecycle_stage": ["launch_window", "sunset_candidate", "growth", "mature", "declining"],
    "payer_segment": ["whale", "dolphin", "minnow", "non_payer"],
    "revenue_stream_group": ["live_service", "catalog", "reversal"],
    "purchase_category": ["premium_base", "other", *_CLEANED["sku_category"]],
}
CATEGORIES = {
    "sku_dim": ["sku_category"],
    "title_dim": ["monetization_model", "lifecycle_stage"],
    "player_dim": ["acquisition_channel", "account_status", "payer_segment"],
    "release_fact": ["release_type"],
    "transaction_fact": ["transaction_type", "revenue_stream_group"],
    "player_retention_mart": ["acquisition_channel"],
    "monetization_mart": ["purchase_category"],
}


def required_columns(table: str) -> list[str]:
    return [c for c in PUBLISHED_KEYS[table] if c not in OPTIONAL_KEY_PARTS] + REQUIRED.get(table, [])


def declared_checks() -> list[tuple[str, str, str]]:
    """``(check type, table, column)`` of every check; the columns of a key are joined by commas."""
    return [check for table, key in PUBLISHED_KEYS.items() for check in (
        ("unique", table, ",".join(key)), *(("not_null", table, c) for c in required_columns(table)),
        *(("relationships", table, c) for c in REFERENCES.get(table, [])),
        *(("accepted_values", table, c) for c in CATEGORIES.get(table, [])))]


def _column_violations(df: DataFrame, table: str) -> DataFrame:
    """Missing and unexpected values of a table's columns, counted in one pass."""
    counts = {("not_null", c): F.count_if(F.col(c).isNull()) for c in required_columns(table)}
    for c in CATEGORIES.get(table, []):
        values = (DERIVED_VALUES | _CLEANED)[c]
        counts["accepted_values", c] = F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(values))
    one = df.agg(*[e.alias(f"_v{k}") for k, e in enumerate(counts.values())])
    rows = F.array(*[F.struct(F.lit(kind).alias("check_type"), F.lit(c).alias("column_name"),
                              F.col(f"_v{k}").alias("violations")) for k, (kind, c) in enumerate(counts)])
    return one.select(F.explode(rows).alias("r")).select(
        "r.check_type", F.lit(table).alias("table_name"), "r.column_name", "r.violations")


def published_table_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The number of offending rows of every declared check, also where it is 0.

    A missing value offends only where one is required; all rows of a repeated
    key offend. ``tables`` should be stored ones, as each is read a few times.
    """
    spark = tables["title_dim"].sparkSession
    found = [spark.createDataFrame([(*check, 0) for check in declared_checks()],
                                   "check_type string, table_name string, column_name string, violations bigint")]
    for table, key in PUBLISHED_KEYS.items():
        found.append(_column_violations(tables[table], table))
        found.append(duplicate_keys(tables[table], table, key).select(
            F.lit("unique").alias("check_type"), "table_name", F.col("key_columns").alias("column_name"),
            F.col("occurrences").alias("violations")))
        if table in REFERENCES:
            checks = [(c, tables[PARENTS[c][0]], *PARENTS[c]) for c in REFERENCES[table]]
            found.append(orphans_by_child(tables[table], table, checks).select(
                F.lit("relationships").alias("check_type"), F.col("child_table").alias("table_name"),
                F.col("child_column").alias("column_name"), F.col("violating_rows").alias("violations")))
    return reduce(DataFrame.unionByName, found).groupBy("check_type", "table_name", "column_name").agg(
        F.sum("violations").alias("violations"))

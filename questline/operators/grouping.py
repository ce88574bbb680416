"""Grouping operators built from partial (map-side) aggregations.

Each one first aggregates at a finer grain, so a hot key arrives at the final
reducer as a handful of pre-combined rows rather than all of its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from questline.functions import ratio


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep one row per key: the first by ``order`` (ascending columns or Column sort orders).

    Expressed as ``row_number() = 1`` so Spark plans a per-partition group
    limit before the shuffle: copies of one key are reduced on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def most_frequent(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per ``key``, the non-NULL ``value`` with the most rows; ties go to the smallest value."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
    return counts.groupBy(key).agg(best.getField("_v").alias(alias))


def top_share(df: DataFrame, period: str, entity: str, amount: str, alias: str,
              scale: int = 4) -> DataFrame:
    """Per period: the largest entity total over the period total.

    Can exceed 1 (or be negative) when some totals are negative; NULL when the
    period total is 0.
    """
    per_entity = df.groupBy(period, entity).agg(F.sum(amount).alias("_t"))
    return per_entity.groupBy(period).agg(
        ratio(F.max("_t"), F.sum("_t"), scale).alias(alias)
    )

"""Exact rank statistics without sending a whole group to one task.

``rank()`` and ``percent_rank()`` over ``Window.partitionBy(board)`` place a
whole board in one task, and with no partition at all the entire table. Here
the same numbers come from counts instead:

1. count rows per distinct (group, value) - a partial aggregation, so ties
   and hot values collapse on the map side;
2. range-partition those distinct pairs into ordered buckets of similar size
   and take running counts inside each bucket;
3. add each bucket's offset, the total of the earlier buckets of the group
   (a table of at most groups + buckets rows).

The bucketed counts are checkpointed between steps 2 and 3, so both read the
same bucket of every value, whatever is recomputed or reused.

For every distinct value this yields the rows of its group strictly below
it, equal to it, and in total; rank and percentile follow by arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from questline.operators.joins import skew_safe_join
from questline.session import checkpoint_root


def rank_stats(df: DataFrame, groups: Sequence[str], value: str,
               buckets: int | None = None) -> DataFrame:
    """Per distinct non-NULL (groups..., value): ``n_lower``, ``n_equal``, ``n_total``.

    ``n_lower`` counts rows of the group with a strictly smaller value,
    ``n_equal`` rows with this value and ``n_total`` all rows of the group.
    """
    groups = list(groups)
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("n_equal"))
    )
    ranged = counts.repartitionByRange(buckets, *[F.col(g) for g in groups], F.col(value)) \
        .withColumn("_bucket", F.spark_partition_id())
    checkpoint_root(spark)  # sets a folder where a local session has none
    ranged = ranged.checkpoint()
    within = Window.partitionBy("_bucket", *groups).orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_below_in_bucket", F.coalesce(F.sum("n_equal").over(within), F.lit(0)))
    per_bucket = ranged.groupBy("_bucket", *groups).agg(F.sum("n_equal").alias("_bucket_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        "_bucket", *groups,
        F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(whole).alias("n_total"),
    )
    return ranged.join(offsets, ["_bucket", *groups], "inner").select(
        *groups, value,
        (F.col("_offset") + F.col("_below_in_bucket")).cast("bigint").alias("n_lower"),
        F.col("n_equal").cast("bigint").alias("n_equal"),
        F.col("n_total").cast("bigint").alias("n_total"),
    )


def attach_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str], count_col: str = "n_equal",
                 max_hot_values: int = 1000, total=None) -> DataFrame:
    """Left-join per-value statistics back onto the rows they were counted from.

    A value shared by very many rows (a tie) would send all of them to one
    task. Values holding at least 1/``max_hot_values`` of all counted rows are
    known from their row count (``count_col``) already, so they are split off
    and joined against a broadcast of those few statistics rows.
    """
    # Counting the rows of ``df`` is cheaper than summing the statistics and
    # never smaller, so at most ``max_hot_values`` values qualify. A caller may
    # pass that count (``total``) when it already has it.
    if total is None:
        total = df.agg(F.count(F.lit(1))).scalar()
    hot = stats.where(F.col(count_col) * F.lit(max_hot_values) >= total).select(*keys)
    return skew_safe_join(df, stats, list(keys), "left", max_hot_keys=max_hot_values, hot=hot)


def with_rank_stats(df: DataFrame, groups: Sequence[str], value: str, eligible=None,
                    buckets: int | None = None) -> DataFrame:
    """``df`` with ``n_lower``, ``n_equal``, ``n_total`` of each eligible row's value.

    Ineligible rows (``eligible`` false or NULL) are kept with NULL statistics.
    """
    base = df if eligible is None else df.where(eligible)
    stats = rank_stats(base, groups, value, buckets)
    keys = list(groups) + [value]
    if eligible is None:
        return attach_stats(df, stats, keys)
    flag = "_eligible_row"
    tagged = df.withColumn(flag, F.coalesce(eligible, F.lit(False)))
    s = stats.withColumn(flag, F.lit(True))
    return attach_stats(tagged, s, keys + [flag]).drop(flag)

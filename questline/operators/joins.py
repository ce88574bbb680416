"""Join operators Spark's DataFrame API has no single call for.

Both operators take a side that is usually small (a release calendar). They
broadcast it only when the caller has proven its row count is under the
limit; past the limit they fall back to an equi-join on the key plus a day
bucket, which spreads a hot key over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from questline.functions import shift_days


def bounded_broadcast(df: DataFrame, row_bound: int | None, limit: int) -> DataFrame:
    """Broadcast ``df`` only when its proven row bound is within ``limit``."""
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(df)
    return df


def asof_join(events: DataFrame, history: DataFrame, key: str, event_time: str,
              history_time: str, history_tiebreak: str, carry: dict[str, str],
              history_rows: int | None, broadcast_limit: int) -> DataFrame:
    """Attach to each event the latest history row of its key at or before the event.

    ``history`` rows at the same instant are resolved to the greatest
    ``history_tiebreak``. Events with no earlier history row keep NULLs. The
    output has exactly one row per input event: history is first turned into
    non-overlapping ``[valid_from, valid_to)`` intervals per key, so at most one
    interval matches.

    ``carry`` maps history columns to output names.
    """
    cols = [history_tiebreak] + [c for c in carry if c != history_tiebreak]
    latest = (
        history.where(F.col(key).isNotNull() & F.col(history_time).isNotNull())
        .groupBy(key, history_time)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(history_tiebreak)).alias("_h"))
    )
    w = Window.partitionBy(key).orderBy(history_time)
    intervals = latest.select(
        F.col(key).alias("_asof_key"),
        F.col(history_time).alias("_valid_from"),
        F.lead(history_time).over(w).alias("_valid_to"),
        *[F.col(f"_h.{c}").alias(out) for c, out in carry.items()],
    )
    t = F.col(event_time)
    in_interval = (t >= F.col("_valid_from")) & (F.col("_valid_to").isNull() | (t < F.col("_valid_to")))
    if history_rows is not None and history_rows <= broadcast_limit:
        cond = (F.col(key) == F.col("_asof_key")) & in_interval
        joined = events.join(F.broadcast(intervals), cond, "left")
    else:
        # Large history: bucket intervals by day so the join key is (key, day).
        # The open-ended last interval is cut at the latest event day.
        horizon = events.agg(F.max(F.col(event_time)).cast("date")).scalar()
        bucketed = intervals.select(
            "*",
            F.explode(F.sequence(
                F.col("_valid_from").cast("date"),
                F.coalesce(F.col("_valid_to").cast("date"), F.greatest(horizon, F.col("_valid_from").cast("date"))),
            )).alias("_asof_day"),
        )
        ev = events.withColumn("_event_day", t.cast("date"))
        cond = (
            (F.col(key) == F.col("_asof_key"))
            & (F.col("_event_day") == F.col("_asof_day"))
            & in_interval
        )
        joined = ev.join(bucketed, cond, "left").drop("_event_day", "_asof_day")
    return joined.drop("_asof_key", "_valid_from", "_valid_to")


def window_join(anchors: DataFrame, events: DataFrame, key: str, anchor_id: str,
                anchor_time: str, event_time: str, before_days: int, after_days: int,
                anchor_rows: int | None, broadcast_limit: int) -> DataFrame:
    """Pair each anchor with the events of its key in ``[t - before, t + after)``.

    Returns ``anchor_id``, the event columns and ``_is_before`` (event earlier
    than the anchor instant; the instant itself counts as after). An event may
    pair with several anchors. Anchors with no events are absent; callers left
    join their aggregates back onto the anchors.
    """
    a = anchors.select(
        F.col(anchor_id).alias("_anchor_id"),
        F.col(key).alias("_anchor_key"),
        F.col(anchor_time).alias("_anchor_t"),
        shift_days(anchor_time, -before_days).alias("_lo"),
        shift_days(anchor_time, after_days).alias("_hi"),
    ).where(F.col("_anchor_t").isNotNull())
    t = F.col(event_time)
    in_range = (t >= F.col("_lo")) & (t < F.col("_hi"))
    if anchor_rows is not None and anchor_rows <= broadcast_limit:
        joined = events.join(F.broadcast(a), (F.col(key) == F.col("_anchor_key")) & in_range, "inner")
    else:
        ab = a.withColumn("_day", F.explode(F.sequence(F.col("_lo").cast("date"), F.col("_hi").cast("date"))))
        ev = events.withColumn("_event_day", t.cast("date"))
        cond = (F.col(key) == F.col("_anchor_key")) & (F.col("_event_day") == F.col("_day")) & in_range
        joined = ev.join(ab, cond, "inner").drop("_event_day", "_day")
    return joined.withColumn("_is_before", t < F.col("_anchor_t")).drop("_anchor_key", "_lo", "_hi", "_anchor_t")


def skew_safe_join(big: DataFrame, small: DataFrame, key, how: str = "inner",
                   max_hot_keys: int = 1000, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join a large table to a keyed table too big to broadcast, with hot keys split off.

    Keys holding at least 1/``max_hot_keys`` of ``big``'s rows are hot: there
    are at most ``max_hot_keys`` of them, so their rows of ``small`` (one per
    key when ``small``'s key is unique) form a proven-small side that is
    broadcast, and the hot rows of ``big`` never enter a shuffle. The remaining
    rows take an ordinary shuffle join that no single key can dominate.
    ``key`` is a column name or a list of them; ``how`` is ``inner`` or
    ``left`` (``big`` on the left). A caller that already knows the hot keys
    (at most ``max_hot_keys`` rows of the key columns) passes them as ``hot``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if hot is None:
        per_key = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        total = per_key.agg(F.sum("_rows")).scalar()
        hot = per_key.where(F.col("_rows") * F.lit(max_hot_keys) >= total).select(*keys)
    hot_b = F.broadcast(hot.select(*keys))
    small_hot = small.join(hot_b, keys, "left_semi")
    hot_part = big.join(hot_b, keys, "left_semi").join(F.broadcast(small_hot), keys, how)
    rest_part = big.join(hot_b, keys, "left_anti").join(small.join(hot_b, keys, "left_anti"), keys, how)
    return hot_part.unionByName(rest_part)

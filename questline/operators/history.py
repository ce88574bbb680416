"""Type-2 history: one row per version of a keyed record.

A run compares the open versions with the current state of each key:

* a key without an open version opens one at the run time;
* a change in any tracked column (to or from NULL included) closes the open
  version at the run time and opens a new one;
* a change only in carried columns, or a key missing from the run, changes
  nothing;
* running again with the same state changes nothing.

The result is a new frame; callers store it at a new location, never over
the history it was computed from.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scd2_apply(history: DataFrame | None, current: DataFrame, key: str,
               tracked: Sequence[str], carried: Sequence[str], at) -> DataFrame:
    """Next history frame after applying ``current`` at run time ``at``."""
    value_cols = list(tracked) + list(carried)
    at_col = F.lit(at).cast("timestamp_ntz")
    state = current.select(key, *value_cols).distinct()
    out_cols = [key, *value_cols, "valid_from", "valid_to"]
    if history is None:
        return state.select(key, *value_cols, at_col.alias("valid_from"),
                            F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull()).select(*out_cols)
    open_ = history.where(F.col("valid_to").isNull()).select(*out_cols)

    o = open_.alias("o")
    c = state.alias("c")
    joined = o.join(c, F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")
    has_open = F.col(f"o.{key}").isNotNull()
    has_cur = F.col(f"c.{key}").isNotNull()
    same = reduce(lambda a, b: a & b,
                  [F.col(f"o.{t}").eqNullSafe(F.col(f"c.{t}")) for t in tracked])
    changed = has_open & has_cur & ~same

    # Open versions: kept as they are unless a tracked column changed.
    kept_open = joined.where(has_open).select(
        F.col(f"o.{key}").alias(key),
        *[F.col(f"o.{v}").alias(v) for v in value_cols],
        F.col("o.valid_from").alias("valid_from"),
        F.when(changed, at_col).otherwise(F.lit(None).cast("timestamp_ntz")).alias("valid_to"),
    )
    # New versions: new keys and changed keys open at the run time.
    opened = joined.where(has_cur & (~has_open | changed)).select(
        F.col(f"c.{key}").alias(key),
        *[F.col(f"c.{v}").alias(v) for v in value_cols],
        at_col.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed.unionByName(kept_open).unionByName(opened)

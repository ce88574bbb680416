"""Positions in a global order, numbered without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.llm.tables import stored

ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in this many low bits


def numbered(df: DataFrame, order: list[Column], position: str, within: str | None = None,
             size: str | None = None) -> DataFrame:
    """``df`` with each row's place in ``order``, counted from 0, in the column ``position``.

    With ``within`` rows are counted anew for each value of that column, which
    must not be null, and ``size`` names a column for the rows of that value.
    Spark sorts the rows by range; only row counts per partition and value meet.
    """
    first = [F.col(within)] if within else []
    sorted_rows = stored(df.orderBy(*first, *order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part, keys = F.shiftright("_at", ROW_BITS).alias("_part"), [within] if within else []
    # The rows of a value within a partition follow each other, so their least id is where they start.
    counts = sorted_rows.groupBy(part, *keys).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    every = Window.partitionBy(*keys)
    before = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.withColumns({"_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
                                 "_size": F.sum("_rows").over(every)}).drop("_rows")
    out = sorted_rows.withColumn("_part", part).join(places, ["_part", *keys])
    return out.withColumns({position: F.col("_before") + F.col("_at") - F.col("_first"),
                            **({size: F.col("_size")} if size else {})}) \
        .drop("_part", "_at", "_first", "_before", "_size")

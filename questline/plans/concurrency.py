"""Players in a title at the same moment, for planning server capacity.

Sessions are cut at fixed slices of time. Within a slice a player's overlapping
sessions are merged, arrivals and departures are summed by instant, and a
running total gives the players present. As every session is cut at the slice's
start, the total begins at zero in each slice: no title, week or player is ever
swept as a whole, and cuts cancel out, a departure meeting an arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from questline.functions import week_start
from questline.plans.core import SESSION_CTES, conform
from questline.sql_text import with_ctes

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def presence_changes(sessions: DataFrame, slice_micros: int = HOUR_MICROS) -> DataFrame:
    """``(title_id, slice, at, change)``: net arrivals of distinct players at each instant of a slice.

    Times are microseconds; a session ends before the instant of its end. A day
    must hold a whole number of slices, so that weeks begin with one.
    """
    if slice_micros <= 0 or DAY_MICROS % slice_micros:
        raise ValueError(f"a day is no whole number of slices of {slice_micros} microseconds")
    start = F.unix_micros(F.col("session_start_at").cast("timestamp"))
    timed = sessions.select("title_id", "player_id", start.alias("start"),
                            (start + F.col("duration_seconds").cast("bigint") * 1_000_000).alias("end"))
    width = F.lit(slice_micros)
    cut = timed.select("*", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width)))
                       .alias("slice"))
    low = F.col("slice") * width
    cut = cut.select("title_id", "player_id", "slice", F.greatest("start", low).alias("start"),
                     F.least("end", low + width).alias("end"))
    own = Window.partitionBy("title_id", "player_id", "slice").orderBy("start", "end")
    seen = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = cut.select("title_id", "slice", "start", F.max("end").over(seen).alias("until"),
                        F.lead("start").over(own).alias("next"),
                        F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    arrives = F.col("before").isNull() | (F.col("before") <= F.col("start"))
    leaves = F.col("next").isNull() | (F.col("until") <= F.col("next"))
    changes = F.array(F.struct(F.col("start").alias("at"), F.when(arrives, 1).otherwise(0).alias("change")),
                      F.struct(F.col("until").alias("at"), F.when(leaves, -1).otherwise(0).alias("change")))
    return (merged.select("title_id", "slice", F.explode(changes).alias("c")).where("c.change <> 0")
            .groupBy("title_id", "slice", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change")))


def peak_concurrent_players(session_fact: DataFrame, slice_micros: int = HOUR_MICROS) -> DataFrame:
    """Per title and week the most distinct players present at one moment, and the first such moment."""
    changes = presence_changes(session_fact.where("is_valid_session"), slice_micros)
    so_far = Window.partitionBy("title_id", "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = changes.select("title_id", "slice", "at", F.sum("change").over(so_far).alias("players")).where("players > 0")
    at = F.timestamp_micros("at").cast("timestamp_ntz")
    # Most players first, then the earliest moment.
    best = F.max(F.struct("players", (-F.col("at")).alias("minus_at")))
    weekly = present.groupBy("title_id", week_start(at).alias("week_start_date")).agg(best.alias("best"))
    return conform(weekly.select("title_id", "week_start_date", F.col("best.players").alias("peak_players"),
                                 F.timestamp_micros(-F.col("best.minus_at")).cast("timestamp_ntz").alias("peak_at")),
                   "title_id string, week_start_date date, peak_players bigint, peak_at timestamp_ntz")


# ---- reference SQL ----------------------------------------------------------------
# Presence only rises where a session starts, so it is counted at those moments and at the start of each week.
PEAK_CONCURRENT_PLAYERS_SQL = with_ctes(*SESSION_CTES, """
played AS (SELECT title_id, player_id, session_start_at AS s, session_start_at + to_seconds(duration_seconds) AS e
           FROM session_fact WHERE is_valid_session)""", """
moments AS (SELECT title_id, s AS m FROM played UNION
            SELECT title_id, date_trunc('week', e)::TIMESTAMP FROM played
            WHERE date_trunc('week', e) > s AND date_trunc('week', e) < e)""", """
present AS (SELECT m.title_id, m.m, count(DISTINCT p.player_id) AS n
            FROM moments m JOIN played p ON p.title_id = m.title_id AND p.s <= m.m AND p.e > m.m GROUP BY ALL)""",
    select="""
SELECT title_id, date_trunc('week', m)::DATE AS week_start_date, max(n) AS peak_players, arg_max(m, (n, -epoch_us(m))) AS peak_at
FROM present GROUP BY ALL""")

"""What retiring a title would cost, and where its players already are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.config import Config
from questline.functions import exact, ratio
from questline.plans.cleaning import DEDUPE_PLAY_SESSIONS_CTE
from questline.plans.core import TRANSACTION_CTES, conform
from questline.plans.intermediate import SESSIONS_ENRICHED_CTE
from questline.sql_text import exact_ratio, with_ctes

SUNSET_DDL = ("title_id string, title_name string, active_players bigint, exclusive_players bigint, "
              "exclusive_rate decimal(5,4), net_revenue_usd decimal(22,2), exclusive_net_revenue_usd decimal(22,2), "
              "next_title_id string, next_title_players bigint")


def sunset_exposure(clean_titles: DataFrame, session_fact: DataFrame, transaction_fact: DataFrame,
                    config: Config = Config()) -> DataFrame:
    """One row per title: recent players who play nothing else, their revenue, and the others' most played title.

    Players are first counted by the set of titles they play. All counts per
    title or pair of titles come from these sets, of which there are far fewer
    than players.
    """
    since = F.lit(config.as_of_date - dt.timedelta(days=config.recent_players_days))
    played = (session_fact.where((F.col("session_date") >= since) & F.col("player_id").isNotNull())
              .groupBy("player_id").agg(F.array_sort(F.collect_set("title_id")).alias("titles")))
    sets = played.groupBy("titles").agg(F.count(F.lit(1)).alias("n")).select("titles", "n", F.explode("titles").alias("title_id"))
    players = sets.groupBy("title_id").agg(
        F.sum("n").alias("active_players"),
        F.sum(F.when(F.size("titles") == 1, F.col("n")).otherwise(0)).alias("exclusive_players"))
    shared = (sets.select("title_id", "n", F.explode("titles").alias("other")).where("other <> title_id")
              .groupBy("title_id", "other").agg(F.sum("n").alias("n")))
    # The least of (-players, title) is the most played other title, the smallest id among ties.
    nearest = shared.groupBy("title_id").agg(F.min(F.struct((-F.col("n")).alias("rank"), "other")).alias("next")).select(
        "title_id", F.col("next.other").alias("next_title_id"), (-F.col("next.rank")).alias("next_title_players"))
    paid = (transaction_fact.where(F.col("transaction_date") >= since)
            .groupBy("player_id", "title_id").agg(F.sum("net_amount_usd").alias("net")))
    exclusive = played.where(F.size("titles") == 1).select("player_id", F.col("titles")[0].alias("title_id"), F.lit(True).alias("only"))
    revenue = paid.join(exclusive, ["player_id", "title_id"], "left").groupBy("title_id").agg(
        F.sum("net").alias("net_revenue_usd"), F.sum(F.when(F.col("only"), F.col("net"))).alias("exclusive_net_revenue_usd"))
    joined = clean_titles.select("title_id", "title_name")
    for part in (players, nearest, revenue):
        joined = joined.join(part, "title_id", "left")
    joined = joined.fillna(0, ["active_players", "exclusive_players", "next_title_players"]).withColumns({
        c: F.coalesce(c, F.lit(0).cast("decimal(22,2)")) for c in ("net_revenue_usd", "exclusive_net_revenue_usd")})
    return conform(joined.withColumn("exclusive_rate", ratio(exact("exclusive_players"), exact("active_players"), 4)), SUNSET_DDL)


# ---- reference SQL ----------------------------------------------------------------
SUNSET_EXPOSURE_SQL = with_ctes(DEDUPE_PLAY_SESSIONS_CTE, SESSIONS_ENRICHED_CTE, *TRANSACTION_CTES, """
recent AS (SELECT DISTINCT player_id, title_id FROM sessions_enriched
           WHERE session_start_at >= DATE '2026-05-07' AND player_id IS NOT NULL AND title_id IS NOT NULL)""", """
sole AS (SELECT player_id, min(title_id) AS title_id FROM recent GROUP BY player_id HAVING count(*) = 1)""", """
shared AS (SELECT a.title_id, b.title_id AS other, count(*) AS n
           FROM recent a JOIN recent b ON a.player_id = b.player_id AND a.title_id <> b.title_id GROUP BY ALL)""", """
nearest AS (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY n DESC, other) AS place FROM shared)""", """
figures AS (
  SELECT t.title_id, trim(t.title_name) AS title_name,
         (SELECT count(*) FROM recent r WHERE r.title_id = t.title_id) AS active_players,
         (SELECT count(*) FROM sole s WHERE s.title_id = t.title_id) AS exclusive_players,
         coalesce((SELECT sum(net_amount_usd) FROM transaction_fact f
                   WHERE f.title_id = t.title_id AND f.transaction_date >= DATE '2026-05-07'), 0) AS net_revenue_usd,
         coalesce((SELECT sum(net_amount_usd) FROM transaction_fact f JOIN sole s USING (player_id, title_id)
                   WHERE f.title_id = t.title_id AND f.transaction_date >= DATE '2026-05-07'), 0)
           AS exclusive_net_revenue_usd
  FROM titles t)""", select=f"""
SELECT f.*, {exact_ratio('exclusive_players', 'active_players', 4)} AS exclusive_rate,
       n.other AS next_title_id, coalesce(n.n, 0) AS next_title_players
FROM figures f LEFT JOIN nearest n ON n.title_id = f.title_id AND n.place = 1""")

"""Revenue for the monthly close, and what marketing campaigns have earned back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from questline.functions import REVERSAL_TYPES, ratio
from questline.plans.core import TRANSACTION_CTES, conform
from questline.sql_text import exact_ratio, with_ctes


def no_money() -> Column:
    return F.lit(0).cast("decimal(22,2)")


def finance_revenue_book(transaction_fact: DataFrame, clean_titles: DataFrame) -> DataFrame:
    """Revenue by month, title and platform with its streams, reversals and what the studio keeps."""
    t, stream = F.col("transaction_type"), F.col("revenue_stream_group")
    gross, net = F.col("gross_amount_usd"), F.col("net_amount_usd")

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), no_money()).cast("decimal(22,2)")

    book = transaction_fact.groupBy("transaction_month", "title_id", "platform_id").agg(
        total(F.when(~t.isin(*REVERSAL_TYPES), gross)).alias("gross_sales_usd"),
        total(F.when(stream == "live_service", net)).alias("live_service_net_usd"),
        total(F.when(stream == "catalog", net)).alias("catalog_net_usd"),
        total(F.when(t == "refund", gross)).alias("refund_usd"),
        total(F.when(t == "chargeback", gross)).alias("chargeback_usd"),
        total(net).alias("net_revenue_usd"), total(F.col("studio_net_revenue_usd")).alias("studio_net_revenue_usd"))
    reversed_gross = (F.col("refund_usd") + F.col("chargeback_usd")).cast("decimal(22,2)")
    return conform(
        book.join(clean_titles.select("title_id", "title_name"), "title_id", "left")
        .withColumn("reversal_rate", ratio(reversed_gross, F.col("gross_sales_usd"), 4)),
        "transaction_month date, title_id string, platform_id string, title_name string, gross_sales_usd decimal(22,2), "
        "live_service_net_usd decimal(22,2), catalog_net_usd decimal(22,2), refund_usd decimal(22,2), "
        "chargeback_usd decimal(22,2), net_revenue_usd decimal(22,2), studio_net_revenue_usd decimal(22,2), "
        "reversal_rate decimal(28,4)")


def campaign_payback(clean_marketing_spend: DataFrame, clean_players: DataFrame, transaction_fact: DataFrame) -> DataFrame:
    """Spend, players, studio revenue and return of every campaign, and the day it had earned its spend.

    Revenue is summed by player and day before players meet their campaigns,
    and by campaign and day before the running total, which so has one row per
    campaign and day however many players a campaign brought.
    """
    spend = clean_marketing_spend.groupBy("campaign_id").agg(
        F.min("week_start_date").alias("first_week"), F.max("week_start_date").alias("last_week"),
        F.coalesce(F.sum("spend_usd"), no_money()).cast("decimal(22,2)").alias("spend_usd"),
        F.coalesce(F.sum("installs"), F.lit(0)).alias("installs"))
    players = clean_players.where("acquisition_campaign_id is not null").select(
        "player_id", F.col("acquisition_campaign_id").alias("campaign_id"))
    acquired = players.groupBy("campaign_id").agg(F.count("*").alias("acquired_players"))
    earned = (transaction_fact.groupBy("player_id", "transaction_date").agg(F.sum("studio_net_revenue_usd").alias("_net"))
              .join(players, "player_id").groupBy("campaign_id", "transaction_date").agg(F.sum("_net").alias("_net")))
    so_far = Window.partitionBy("campaign_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    running = earned.withColumn("_total", F.sum("_net").over(so_far)).join(spend.select("campaign_id", "spend_usd"), "campaign_id")
    paid = running.groupBy("campaign_id").agg(
        F.sum("_net").cast("decimal(22,2)").alias("studio_net_revenue_usd"),
        F.min(F.when(F.col("_total") >= F.col("spend_usd"), F.col("transaction_date"))).alias("payback_date"))
    revenue, spent = F.coalesce("studio_net_revenue_usd", no_money()), F.col("spend_usd") > 0
    return conform(
        spend.join(acquired, "campaign_id", "left").join(paid, "campaign_id", "left").select(
            "campaign_id", "first_week", "last_week", "spend_usd", "installs",
            F.coalesce("acquired_players", F.lit(0)).alias("acquired_players"), revenue.alias("studio_net_revenue_usd"),
            F.when(spent, ratio(revenue, F.col("spend_usd"), 4)).alias("return_on_spend"),
            F.when(spent, F.col("payback_date")).alias("payback_date")),
        "campaign_id string, first_week date, last_week date, spend_usd decimal(22,2), installs bigint, "
        "acquired_players bigint, studio_net_revenue_usd decimal(22,2), return_on_spend decimal(28,4), payback_date date")


# ---- reference SQL ----------------------------------------------------------------
FINANCE_REVENUE_BOOK_SQL = with_ctes(*TRANSACTION_CTES, """
book AS (
  SELECT transaction_month, title_id, platform_id,
         coalesce(sum(gross_amount_usd) FILTER (transaction_type NOT IN ('refund', 'chargeback')), 0) AS gross_sales_usd,
         coalesce(sum(net_amount_usd) FILTER (revenue_stream_group = 'live_service'), 0) AS live_service_net_usd,
         coalesce(sum(net_amount_usd) FILTER (revenue_stream_group = 'catalog'), 0) AS catalog_net_usd,
         coalesce(sum(gross_amount_usd) FILTER (transaction_type = 'refund'), 0) AS refund_usd,
         coalesce(sum(gross_amount_usd) FILTER (transaction_type = 'chargeback'), 0) AS chargeback_usd,
         sum(net_amount_usd) AS net_revenue_usd, coalesce(sum(studio_net_revenue_usd), 0) AS studio_net_revenue_usd
  FROM transaction_fact GROUP BY ALL)""", select=f"""
SELECT b.*, trim(t.title_name) AS title_name,
       {exact_ratio('(refund_usd + chargeback_usd) * 100', 'gross_sales_usd * 100', 4)} AS reversal_rate
FROM book b LEFT JOIN titles t ON t.title_id = b.title_id""")

CAMPAIGN_PAYBACK_SQL = with_ctes(*TRANSACTION_CTES, """
spend AS (SELECT campaign_id, min(week_start_date) AS first_week, max(week_start_date) AS last_week,
                 coalesce(sum(spend_usd), 0) AS spend_usd, coalesce(sum(installs), 0) AS installs
          FROM marketing_spend GROUP BY campaign_id)""", """
brought AS (SELECT player_id, nullif(trim(acquisition_campaign_id), '') AS campaign_id FROM players)""", """
earned AS (SELECT campaign_id, transaction_date, studio_net_revenue_usd AS net
           FROM transaction_fact JOIN brought USING (player_id) WHERE campaign_id IS NOT NULL)""", """
days AS (SELECT DISTINCT campaign_id, transaction_date AS d FROM earned)""", """
reached AS (SELECT d.campaign_id, d.d, (SELECT sum(net) FROM earned e WHERE e.campaign_id = d.campaign_id
                                        AND e.transaction_date <= d.d) AS total FROM days d)""", """
figures AS (
  SELECT s.*, (SELECT count(*) FROM brought b WHERE b.campaign_id = s.campaign_id) AS acquired_players,
         coalesce((SELECT sum(net) FROM earned e WHERE e.campaign_id = s.campaign_id), 0) AS studio_net_revenue_usd,
         (SELECT min(d) FROM reached r WHERE r.campaign_id = s.campaign_id AND r.total >= s.spend_usd AND s.spend_usd > 0)
           AS payback_date
  FROM spend s)""", select=f"""
SELECT *, CASE WHEN spend_usd > 0 THEN {exact_ratio('studio_net_revenue_usd * 100', 'spend_usd * 100', 4)} END
          AS return_on_spend FROM figures""")

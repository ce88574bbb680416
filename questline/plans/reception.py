"""How players received each release: reviews before and after it beside its engagement figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.config import Config
from questline.functions import exact, ratio
from questline.operators import window_join
from questline.plans.core import RELEASE_FACT_CTE, RELEASE_MEASURES_CTE, conform
from questline.plans.cleaning import DEDUPE_PLAY_SESSIONS_CTE
from questline.plans.intermediate import SESSIONS_ENRICHED_CTE
from questline.sql_text import exact_ratio, with_ctes

RECEPTION_DDL = (
    "release_id string, title_id string, title_name string, app_version string, released_at timestamp_ntz, "
    "release_type string, is_rollback boolean, reviews_10d_before bigint, reviews_10d_after bigint, "
    "avg_rating_10d_before decimal(24,2), avg_rating_10d_after decimal(24,2), avg_rating_delta decimal(25,2), "
    "recommend_rate_10d_before decimal(5,4), recommend_rate_10d_after decimal(5,4), recommend_rate_delta decimal(6,4), "
    "sessions_10d_before int, sessions_10d_after int, session_count_delta int, active_players_10d_before int, "
    "active_players_10d_after int, crash_rate_10d_before decimal(6,4), crash_rate_10d_after decimal(6,4), "
    "avg_minutes_10d_before decimal(12,2), avg_minutes_10d_after decimal(12,2), made_engagement_worse boolean")


def review_sentiment_by_release(clean_releases: DataFrame, clean_reviews: DataFrame, release_fact: DataFrame,
                                clean_titles: DataFrame, config: Config = Config(),
                                releases_rows: int | None = None) -> DataFrame:
    """One row per release: ratings and recommendations in the windows that its engagement is measured in.

    A review counts for every release whose window it falls into. A missing
    recommendation counts as none.
    """
    paired = window_join(
        clean_releases, clean_reviews.select("title_id", "reviewed_at", "rating", "is_recommended"), key="title_id",
        anchor_id="release_id", anchor_time="released_at", event_time="reviewed_at",
        before_days=config.release_window_days, after_days=config.release_window_days, anchor_rows=releases_rows,
        broadcast_limit=config.broadcast_row_limit)
    sides = {"before": F.col("_is_before"), "after": ~F.col("_is_before")}
    counts = paired.groupBy(F.col("_anchor_id").alias("release_id")).agg(*[
        column for side, inside in sides.items() for column in (
            F.count_if(inside).alias(f"_reviews_{side}"), F.sum(F.when(inside, F.col("rating"))).alias(f"_rating_{side}"),
            F.count_if(inside & F.col("is_recommended")).alias(f"_recommended_{side}"))])
    joined = (release_fact.join(counts, "release_id", "left")
              .join(clean_titles.select("title_id", "title_name"), "title_id", "left"))
    for side in sides:
        reviews = exact(f"_reviews_{side}")
        joined = joined.withColumns({
            f"reviews_10d_{side}": F.coalesce(f"_reviews_{side}", F.lit(0)),
            f"avg_rating_10d_{side}": ratio(exact(f"_rating_{side}"), reviews, 2),
            f"recommend_rate_10d_{side}": ratio(exact(f"_recommended_{side}"), reviews, 4)})
    return conform(joined.withColumns({
        "avg_rating_delta": F.col("avg_rating_10d_after") - F.col("avg_rating_10d_before"),
        "recommend_rate_delta": F.col("recommend_rate_10d_after") - F.col("recommend_rate_10d_before")}), RECEPTION_DDL)


# ---- reference SQL ----------------------------------------------------------------
REVIEW_SENTIMENT_BY_RELEASE_SQL = with_ctes(
    DEDUPE_PLAY_SESSIONS_CTE, SESSIONS_ENRICHED_CTE, RELEASE_MEASURES_CTE, RELEASE_FACT_CTE, """
nearby AS (SELECT r.release_id, v.reviewed_at < r.released_at AS earlier, v.rating, coalesce(v.is_recommended, false) AS liked
           FROM releases r JOIN reviews v ON v.title_id = r.title_id AND v.reviewed_at >= r.released_at - INTERVAL 10 DAY
            AND v.reviewed_at < r.released_at + INTERVAL 10 DAY)""", """
sums AS (SELECT release_id, count(*) FILTER (earlier) AS nb, count(*) FILTER (NOT earlier) AS na,
                sum(rating) FILTER (earlier) AS rb, sum(rating) FILTER (NOT earlier) AS ra,
                count(*) FILTER (earlier AND liked) AS lb, count(*) FILTER (NOT earlier AND liked) AS la
         FROM nearby GROUP BY release_id)""", f"""
rated AS (SELECT release_id, nb, na, {exact_ratio('rb', 'nb', 2)} AS avg_b, {exact_ratio('ra', 'na', 2)} AS avg_a,
                 {exact_ratio('lb', 'nb', 4)} AS rec_b, {exact_ratio('la', 'na', 4)} AS rec_a FROM sums)""", select="""
SELECT f.release_id, f.title_id, trim(t.title_name) AS title_name, f.app_version, f.released_at, f.release_type, f.is_rollback,
       coalesce(nb, 0) AS reviews_10d_before, coalesce(na, 0) AS reviews_10d_after, avg_b AS avg_rating_10d_before,
       avg_a AS avg_rating_10d_after, avg_a - avg_b AS avg_rating_delta, rec_b AS recommend_rate_10d_before,
       rec_a AS recommend_rate_10d_after, rec_a - rec_b AS recommend_rate_delta, f.sessions_10d_before,
       f.sessions_10d_after, f.session_count_delta, f.active_players_10d_before, f.active_players_10d_after,
       f.crash_rate_10d_before, f.crash_rate_10d_after, f.avg_minutes_10d_before, f.avg_minutes_10d_after,
       f.made_engagement_worse
FROM release_fact f LEFT JOIN rated s ON s.release_id = f.release_id LEFT JOIN titles t ON t.title_id = f.title_id""")

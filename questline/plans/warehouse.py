"""Wires the plans together over one set of raw tables.

A :class:`Warehouse` reads the raw tables of one folder with their declared
schemas and exposes every derived table as a DataFrame. Each property composes
a plan, which may count a small table first or checkpoint ranked values. Frames
used by several reports are built once per ``Warehouse`` so Spark can reuse
their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from questline.config import Config
from questline.plans import cleaning, core, intermediate, marts
from questline.schemas import RAW_TABLES
from questline.sources import fs
from questline.sources.raw import read_raw, table_path
from questline.session import apply_runtime_conf, spread_shuffles


class Warehouse:
    def __init__(self, spark: SparkSession, raw_dir: str, config: Config = Config(),
                 raw: dict[str, DataFrame] | None = None):
        apply_runtime_conf(spark)
        self.spark = spark
        self.raw_dir = raw_dir
        self.config = config
        self._raw = dict(raw or {})
        self._counts: dict[str, int] = {}
        if raw_dir:
            spread_shuffles(spark, sum(fs.size(spark, table_path(raw_dir, name)) for name in RAW_TABLES))

    # ---- raw inputs -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.raw_dir, name)
        return self._raw[name]

    def row_count(self, name: str) -> int:
        """Row count of a raw table, used as a proven bound before broadcasting it."""
        if name not in self._counts:
            self._counts[name] = self.raw(name).count()
        return self._counts[name]

    def publish(self, names: list[str] | None = None) -> list[str]:
        """Expose tables to SQL as temporary views named after them, without storing them.

        Defaults to the cleaned tables, the dimensions and the facts. Returns
        the view names.
        """
        from questline.plans.quality import CLEAN_TABLES
        from questline.schemas import CORE_DDL
        names = list(names) if names is not None else [*CLEAN_TABLES, "platform_dim", *CORE_DDL]
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
        return names

    # ---- cleaning -----------------------------------------------------------
    @cached_property
    def clean_platforms(self) -> DataFrame:
        return cleaning.clean_platforms(self.raw("platforms"))

    @cached_property
    def clean_titles(self) -> DataFrame:
        return cleaning.clean_titles(self.raw("titles"))

    @cached_property
    def clean_title_platforms(self) -> DataFrame:
        return cleaning.clean_title_platforms(self.raw("title_platforms"))

    @cached_property
    def clean_skus(self) -> DataFrame:
        return cleaning.clean_skus(self.raw("skus"))

    @cached_property
    def clean_players(self) -> DataFrame:
        return cleaning.clean_players(self.raw("players"))

    @cached_property
    def clean_releases(self) -> DataFrame:
        return cleaning.clean_releases(self.raw("releases"))

    @cached_property
    def dedupe_play_sessions(self) -> DataFrame:
        return cleaning.dedupe_play_sessions(self.raw("play_sessions"))

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw("transactions"), self.config)

    @cached_property
    def clean_high_scores(self) -> DataFrame:
        return cleaning.clean_high_scores(self.raw("high_scores"))

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("reviews"))

    @cached_property
    def clean_marketing_spend(self) -> DataFrame:
        return cleaning.clean_marketing_spend(self.raw("marketing_spend"))

    # ---- intermediate -------------------------------------------------------
    @cached_property
    def transactions_enriched(self) -> DataFrame:
        return intermediate.transactions_enriched(self.clean_transactions)

    @cached_property
    def sessions_enriched(self) -> DataFrame:
        return intermediate.sessions_enriched(
            self.dedupe_play_sessions, self.clean_players, self.clean_releases, self.config,
            players_rows=self.row_count("players"), releases_rows=self.row_count("releases"),
        )

    @cached_property
    def session_rows(self) -> DataFrame:
        """Enriched sessions as read back from the session fact.

        The fact holds the same rows and values as the enriched sessions, so
        per-player, per-title and per-release rollups read it; once the fact is
        stored they start from the stored copy instead of repeating the
        deduplication and the release lookup.
        """
        return self.session_fact.withColumnRenamed("session_duration_minutes", "duration_minutes")

    @cached_property
    def player_spend(self) -> DataFrame:
        return intermediate.player_spend(self.transactions_enriched, self.config)

    @cached_property
    def player_activity(self) -> DataFrame:
        return intermediate.player_activity(self.session_rows)

    @cached_property
    def title_activity_full(self) -> DataFrame:
        return intermediate.title_activity_full(self.session_rows, self.clean_reviews, self.config)

    @cached_property
    def title_activity(self) -> DataFrame:
        return self.title_activity_full.select(*intermediate.TITLE_ACTIVITY_COLUMNS)

    # ---- dimensions and facts -----------------------------------------------
    @cached_property
    def date_calendar(self) -> DataFrame:
        return core.date_calendar(self.spark, self.config)

    @cached_property
    def platform_dim(self) -> DataFrame:
        return core.platform_dim(self.clean_platforms)

    @cached_property
    def sku_dim(self) -> DataFrame:
        return core.sku_dim(self.clean_skus, self.clean_titles)

    @cached_property
    def title_dim(self) -> DataFrame:
        return core.title_dim(self.clean_titles, self.title_activity_full,
                              self.clean_title_platforms, self.config)

    @cached_property
    def player_dim(self) -> DataFrame:
        return core.player_dim(self.clean_players, self.player_activity, self.player_spend,
                               self.clean_titles, self.config)

    @cached_property
    def registrations(self) -> DataFrame:
        return core.registrations(self.clean_players)

    @cached_property
    def session_fact(self) -> DataFrame:
        return core.session_fact(self.sessions_enriched)

    @cached_property
    def transaction_fact(self) -> DataFrame:
        return core.transaction_fact(self.transactions_enriched)

    @cached_property
    def high_score_fact(self) -> DataFrame:
        return core.high_score_fact(self.clean_high_scores)

    @cached_property
    def release_measures(self) -> DataFrame:
        return core.release_measures(self.clean_releases, self.session_rows, self.config,
                                     releases_rows=self.row_count("releases"))

    @cached_property
    def release_fact(self) -> DataFrame:
        return core.release_fact(self.clean_releases, self.release_measures, self.config)

    # ---- reports ------------------------------------------------------------
    def monetization(self, match_legacy: bool = False) -> DataFrame:
        return marts.monetization_mart(self.transaction_fact, self.sku_dim, self.title_dim,
                                       self.session_fact, match_legacy=match_legacy,
                                       sku_rows=self.row_count("skus"), config=self.config)

    @cached_property
    def monetization_mart(self) -> DataFrame:
        return self.monetization(False)

    @cached_property
    def monetization_legacy_sku_match(self) -> DataFrame:
        return self.monetization(True)

    @cached_property
    def title_performance_mart(self) -> DataFrame:
        return marts.title_performance_mart(self.title_dim, self.session_fact, self.transaction_fact,
                                            self.clean_reviews, self.config)

    @cached_property
    def studio_kpis_mart(self) -> DataFrame:
        return marts.studio_kpis_mart(self.spark, self.title_dim, self.registrations, self.session_fact,
                                      self.transaction_fact, self.clean_marketing_spend, self.config)

    @cached_property
    def live_ops_health_mart(self) -> DataFrame:
        return marts.live_ops_health_mart(self.release_fact, self.title_dim, self.transaction_fact,
                                          self.config, releases_rows=self.row_count("releases"))

    @cached_property
    def player_retention_mart(self) -> DataFrame:
        return marts.player_retention_mart(self.registrations, self.session_fact, self.config)

    @cached_property
    def player_leaderboard_mart(self) -> DataFrame:
        return marts.player_leaderboard_mart(self.clean_high_scores)

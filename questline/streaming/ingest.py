"""Structured Streaming jobs over a landing folder of raw Parquet files.

Each job reads arriving files with the declared raw schema and records its
progress in a checkpoint folder, so a restart resumes where it stopped.

Session rows can be reloaded weeks after their first load. Instead of keeping
every session id in streaming state, the stored table is the memory: each
micro-batch keeps the earliest load per id within the batch and drops ids the
table already holds from earlier batches. Output partitions are tagged with
the batch id and replaced as a whole, so replaying a batch after a failure
rewrites the same rows instead of adding them twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from questline.config import Config
from questline.functions import month_start
from questline.operators import keep_first
from questline.plans import cleaning, core, intermediate
from questline.schemas import RAW_DDL
from questline.session import spread_shuffles
from questline.sources import fs
from questline.sources.raw import write_table
from questline.sql_text import with_ctes

BATCH_COLUMN = "_batch_id"


def _raw_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(StructType.fromDDL(RAW_DDL[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _start_batches(spark: SparkSession, landing: str, table: str, process, checkpoint: str, available_now: bool,
                   files_per_batch: int | None) -> StreamingQuery:
    """Run ``process`` on each micro-batch of ``table``.

    Its shuffles start with more partitions as more has landed: both a batch
    and the stored ids it is compared with can be as large as all that arrived.
    """
    def spread(batch: DataFrame, batch_id: int) -> None:
        spread_shuffles(batch.sparkSession, fs.matched_size(spark, landing))
        process(batch, batch_id)

    return _start(_raw_stream(spark, landing, table, files_per_batch).writeStream.foreachBatch(spread),
                  checkpoint, available_now)


def append_first_loads(batch: DataFrame, batch_id: int, store: str, key: str, order: list,
                       partition_col: str) -> DataFrame:
    """Store the rows of ``batch`` whose ``key`` is new, keeping the first by ``order``.

    Returns the newly stored rows as read back from the store. Rows stored by
    this same batch id before a restart are not treated as known, and their
    partitions are replaced.
    """
    spark = batch.sparkSession
    first = keep_first(batch, [key], order)
    if fs.exists(spark, store):
        # Ids are looked up across all partitions (only the key column is read):
        # a reload may carry a different partition value than the stored row.
        stored_as = first.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).schema
        known = spark.read.schema(stored_as).parquet(store).where(F.col(BATCH_COLUMN) < batch_id).select(key)
        first = first.join(known, key, "left_anti")
    tagged = first.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    write_table(tagged, store, [partition_col, BATCH_COLUMN], replace_touched_partitions_only=True)
    return spark.read.schema(tagged.schema).parquet(store).where(F.col(BATCH_COLUMN) == batch_id)


def start_session_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Cleaned, deduplicated sessions appended to ``target`` (split by session month)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_session_rows(batch).withColumn(
            "session_month", month_start("session_start_at"))
        append_first_loads(cleaned, batch_id, target, "session_id",
                           cleaning.first_load_order(cleaning.SESSION_COLUMNS), "session_month")

    return _start_batches(spark, landing, "play_sessions", process, checkpoint, available_now, files_per_batch)


def read_session_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*cleaning.SESSION_COLUMNS)


def start_transaction_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                             config: Config = Config(), available_now: bool = True,
                             files_per_batch: int | None = 1) -> StreamingQuery:
    """Transactions converted to UTC and signed, appended to the fact split by month.

    Each row maps to one fact row on its own, so the plain file sink with its
    commit log gives exactly-once output.
    """
    raw = _raw_stream(spark, landing, "transactions", files_per_batch)
    fact = core.transaction_fact(intermediate.transactions_enriched(cleaning.clean_transactions(raw, config)))
    writer = fact.writeStream.format("parquet").option("path", target).partitionBy("transaction_month") \
        .outputMode("append")
    return _start(writer, checkpoint, available_now)


def read_transaction_table(spark: SparkSession, target: str) -> DataFrame:
    cols = StructType.fromDDL(core.CORE_DDL["transaction_fact"]).fieldNames()
    return spark.read.parquet(target).select(*cols)


TITLE_DAY_COLUMNS = ["title_id", "session_date", "sessions", "active_players", "crashed_sessions"]


def start_title_day_activity(spark: SparkSession, landing: str, target: str, checkpoint: str,
                             available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Running per-title, per-day sessions, distinct players and crashes.

    New first loads are stored by month; then the figures of every month the
    batch touched are recomputed from the stored rows of that month and replace
    that month's partition, so late rows update their own day exactly.
    """
    sessions_store = os.path.join(target, "sessions")
    result = os.path.join(target, "by_day")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "session_id", "player_id", "title_id", "crashed_flag",
            F.col("_loaded_at").alias("loaded_at"), "session_start_at",
            F.col("session_start_at").cast("date").alias("session_date"),
            month_start("session_start_at").alias("session_month"))
        fresh = append_first_loads(rows, batch_id, sessions_store, "session_id",
                                   cleaning.first_load_order(rows.columns), "session_month")
        months = [r[0] for r in fresh.select("session_month").distinct().collect()]
        if not months:
            return
        month_rows = spark.read.parquet(sessions_store).where(F.col("session_month").isin(months))
        figures = month_rows.groupBy("session_month", "title_id", "session_date").agg(
            F.count("session_id").alias("sessions"),  # ids are unique in the store
            F.countDistinct("player_id").alias("active_players"),
            F.count_if(F.coalesce(F.col("crashed_flag"), F.lit(False))).alias("crashed_sessions"))
        write_table(figures, result, ["session_month"], replace_touched_partitions_only=True)

    return _start_batches(spark, landing, "play_sessions", process, checkpoint, available_now, files_per_batch)


def read_title_day_activity(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "by_day")).select(*TITLE_DAY_COLUMNS)


# ---- reference SQL ----------------------------------------------------------------
TITLE_DAY_ACTIVITY_SQL = with_ctes(cleaning.DEDUPE_PLAY_SESSIONS_CTE, select="""
SELECT title_id, session_start_at::DATE AS session_date, count(DISTINCT session_id) AS sessions,
       count(DISTINCT player_id) AS active_players, count(*) FILTER (WHERE crashed_flag) AS crashed_sessions
FROM dedupe_play_sessions GROUP BY ALL""")

"""Daily player sketches kept on disk and extended by new session files.

A sketch answers how many distinct players a title had; sketches of several
days merge into one for any longer period. Adding a session twice changes
nothing, so a file can be added again after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questline.plans.analyses import daily_player_sketches, sketch_rollup
from questline.plans.build import default_root
from questline.schemas import RAW_DDL
from questline.session import checkpoint_root
from questline.sources.raw import table_path
from questline.sources.versions import latest_path, store_version

# Rows are a sketch, a session file whose players are held, or a player who is not known yet and waits to be counted.
# They are one table, so that all change in one step.
STORED_DDL = "title_id string, session_date date, player_sketch binary, player_id string, file string, modified timestamp"
FILE = ["file", "modified"]
SEEN = ["title_id", "session_date", "player_id"]


def update_daily_sketches(players: DataFrame, sessions_path: str, root: str) -> DataFrame:
    """The players of every title and day, ``(title_id, session_date, player_sketch)``, as stored under ``root``.

    Only session files that the stored sketches lack are read; without any, no
    session is. If a file they hold was changed or removed, all are read again,
    since players cannot be taken out of a sketch. A session counts once its
    player is among ``players``. A reload of a session is expected to name the
    same player, title and day as its first load.
    """
    spark = players.sparkSession
    players = players.select("player_id").distinct()
    checkpoint_root(spark)  # sets a folder where a local session has none
    # The content column is not selected, so this lists the files without reading them. The list is kept as it is before
    # any is read: a file that changes meanwhile differs from it the next time.
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(sessions_path)
             .select(F.col("path").alias("file"), F.col("modificationTime").alias("modified")).checkpoint())
    held = spark.createDataFrame([], STORED_DDL)
    last = latest_path(spark, root)
    if last:
        stored = spark.read.schema(STORED_DDL).parquet(last)
        if stored.where("file is not null").select(*FILE).join(files, FILE, "left_anti").isEmpty():
            held = stored
    known_files, waiting = held.where("file is not null").select(*FILE), held.where("player_id is not null").select(*SEEN)
    # As many paths as any scan of these files lists on the Spark driver.
    paths = [r.file for r in files.join(known_files, FILE, "left_anti").select("file").collect()]
    if paths or not last or not waiting.join(players, "player_id", "left_semi").isEmpty():
        if paths:
            sessions = spark.read.schema(StructType.fromDDL(RAW_DDL["play_sessions"])).parquet(*paths)
            waiting = waiting.unionByName(
                sessions.withColumn("session_date", F.col("session_start_at").cast("date")).select(*SEEN))
        # One row per player, title and day, however many sessions a heavy player has.
        seen = (waiting.where("player_id is not null").distinct()
                .join(players.withColumn("known", F.lit(True)), "player_id", "left").checkpoint())
        sketches = (daily_player_sketches(seen.where("known"))
                    .unionByName(held.where("player_sketch is not null").select("title_id", "session_date", "player_sketch"))
                    .groupBy("title_id", "session_date").agg(F.hll_union_agg("player_sketch").alias("player_sketch")))
        rows = sketches
        for part in (seen.where("known is null").select(*SEEN), files):
            rows = rows.unionByName(part, allowMissingColumns=True)
        held = store_version(rows, root)
    return held.where("player_sketch is not null").select("title_id", "session_date", "player_sketch")


def title_day_sketch_rollup(players: DataFrame, raw_dir: str, root: str | None = None, grain: str = "month") -> DataFrame:
    """Approximate active players per title and period, from stored sketches brought up to date first."""
    root = root or default_root(players.sparkSession, raw_dir, "player_sketches")
    return sketch_rollup(update_daily_sketches(players, table_path(raw_dir, "play_sessions"), root), grain)

"""Loading the raw tables from CSV files, typed and all or nothing for each table."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.schemas import RAW_DDL, RAW_TABLES
from questline.sources.raw import read_typed_csv
from questline.sources.versions import store_version

CSV_TABLES = tuple(name for name in RAW_TABLES if name != "account_extracts")


PROFILE_DDL = ("table_name string, column_name string, column_type string, row_count bigint, "
               "filled_values bigint, distinct_values bigint")


class CsvLoadError(ValueError):
    """Some tables had other columns than declared, or values not of their type."""


def column_profile(table: str, df: DataFrame) -> DataFrame:
    """One row per column: its type, the table's rows, the column's values and its different values."""
    # Each column is read and counted by itself: counting all at once would copy every row for every column.
    return reduce(DataFrame.unionByName, [df.agg(
        F.count(F.lit(1)).alias("row_count"), F.count(f.name).alias("filled_values"),
        F.countDistinct(f.name).alias("distinct_values")).select(
        F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("column_type"), "row_count", "filled_values", "distinct_values")
        for f in df.schema.fields])


def load_csv_tables(spark: SparkSession, csv_dir: str, root: str, tables: tuple[str, ...] = CSV_TABLES,
                    workers: int = 4) -> DataFrame:
    """Store ``<table>.csv`` (a file or a folder of files) of each table under ``root`` and profile the stored columns.

    A table that fails stores nothing and keeps its earlier contents; the others
    are loaded all the same before the failures are raised together.
    """
    def load(name: str) -> list | str:
        try:
            df = read_typed_csv(spark, os.path.join(csv_dir, f"{name}.csv"), RAW_DDL[name])
            return column_profile(name, store_version(df, os.path.join(root, name))).collect()
        except Exception as error:
            return str(error).splitlines()[0]

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        loaded = dict(zip(tables, pool.map(load, tables)))
    failed = [f"{name}: {reason}" for name, reason in loaded.items() if isinstance(reason, str)]
    if failed:
        raise CsvLoadError("; ".join(failed))
    return spark.createDataFrame([row for rows in loaded.values() for row in rows], PROFILE_DDL)

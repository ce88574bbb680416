"""Typed readers and table writers.

Raw tables are read with their declared schema. A file whose columns differ
in name or type from the declaration is rejected instead of being silently
padded with NULLs or cast.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from questline.schemas import RAW_DDL


class SchemaDriftError(ValueError):
    """A table's stored columns differ from its declaration."""


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: StructType, declared: StructType, table: str) -> None:
    """Raise :class:`SchemaDriftError` on a missing, extra or mistyped column."""
    got = dict(_describe(actual))
    want = dict(_describe(declared))
    missing = [c for c in want if c not in got]
    extra = [c for c in got if c not in want]
    mistyped = [f"{c}: {got[c]} != {want[c]}" for c in want if c in got and got[c] != want[c]]
    if missing or extra or mistyped:
        raise SchemaDriftError(
            f"{table}: missing={missing} extra={extra} mistyped={mistyped}"
        )


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema.

    With ``check`` the file's own schema (its footer) is compared first, so
    drift fails loudly.
    """
    declared = StructType.fromDDL(RAW_DDL[name])
    path = table_path(base_dir, name)
    if check:
        df = spark.read.parquet(path)
        check_schema(df.schema, declared, name)
        return df.select(*declared.fieldNames())
    return spark.read.schema(declared).parquet(path)


def _time(text: Column, name: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with up to six digits of a fraction as a time; any other text is an error."""
    spelled = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z")
    wrong = F.raise_error(F.concat(F.lit(f"{name} is not a time: "), text)).cast("timestamp_ntz")
    return F.when(text.isNotNull(), F.coalesce(F.when(spelled, text.try_cast("timestamp_ntz")), wrong))


def read_typed_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a headed CSV with declared types; an empty field is NULL, padding and line breaks in quotes are kept.

    The header must name the declared columns in order and every value must
    parse as its declared type; otherwise the read fails instead of guessing.
    """
    schema = StructType.fromDDL(ddl)
    # Times are read as text and cast, which is several times faster than parsing them by a pattern.
    as_text = StructType([StructField(f.name, StringType() if isinstance(f.dataType, TimestampNTZType) else f.dataType)
                          for f in schema.fields])
    rows = (
        spark.read.schema(as_text)
        .options(header=True, mode="FAILFAST", enforceSchema=False, multiLine=True, escape='"',
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )

    def typed(f: StructField) -> Column:
        if not isinstance(as_text[f.name].dataType, StringType):
            return F.col(f.name)
        text = F.nullif(F.col(f.name), F.lit(""))
        return _time(text, f.name) if isinstance(f.dataType, TimestampNTZType) else text

    return rows.select(*[typed(f).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_touched_partitions_only: bool = False, gather: bool = True) -> None:
    """Store ``df`` as Parquet at ``path``.

    By default the whole table is replaced. With
    ``replace_touched_partitions_only`` only the partitions present in ``df``
    are replaced and the others are left as they are. ``gather`` brings the rows
    of a partition together first, which moves the whole table once; without it
    every task writes a file for each partition it meets.
    """
    mode = "dynamic" if replace_touched_partitions_only else "static"
    if partition_by and gather:
        # Rebalance on the partition columns: adaptive execution then splits a
        # very large month across several writers and merges small ones, so
        # each partition gets a few well-sized files instead of one per task.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Add the rows of ``df`` to the stored table at ``path`` as new files."""
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)

"""Stored tables that are replaced as a whole: each write is a new numbered version.

A version is written and checked under a name of its own and gets its number
last, by a rename. Readers take the newest complete one, so a write that fails
at any point, or whose rows do not pass, leaves them the table they had.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from questline.sources import fs
from questline.sources.raw import write_table

_VERSION = re.compile(r"^v(\d{6})$")


def versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    """Version numbers under ``root``; a version counts as complete once its write committed."""
    found = []
    for name in fs.child_dirs(spark, root):
        m = _VERSION.match(name)
        if m and (not complete_only or fs.exists(spark, os.path.join(root, name, "_SUCCESS"))):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version under ``root``, or None."""
    found = versions(spark, root)
    return os.path.join(root, f"v{found[-1]:06d}") if found else None


def store_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  check: Callable[[DataFrame], None] | None = None, gather: bool = True) -> DataFrame:
    """Store ``df`` as the next version of the table at ``root`` and return it as stored.

    ``check`` gets the staged rows and raises to keep them from being published.
    ``gather`` is that of :func:`~questline.sources.raw.write_table`.
    """
    spark = df.sparkSession
    staged = os.path.join(root, f"staged-{uuid.uuid4().hex}")

    def read(path: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    try:
        write_table(df, staged, partition_by, gather=gather)
        if check:
            check(read(staged))
    except Exception:
        fs.remove_own(spark, staged)
        raise
    taken = versions(spark, root, complete_only=False)
    path = os.path.join(root, f"v{(taken[-1] + 1) if taken else 1:06d}")
    fs.rename(spark, staged, path)
    return read(path)

"""Reading the corpus tables and handing batches of rows to Python in bounded pieces."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.session import work_dir
from questline.sources.fs import remove_own


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, by whatever path Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """The strings of an Arrow column one at a time, null as the empty string."""
    for value in column:
        yield value.as_py() or ""


def text_batches(column: pa.Array, characters: int = 4_000_000) -> Iterator[list[str]]:
    """The strings of an Arrow column in lists of bounded total length, longer ones alone."""
    held, size = [], 0
    for text in texts(column):
        if held and size + len(text) > characters:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


_remembered: dict = {}


def remembered(key, make: Callable):
    """The object that ``make`` builds, kept in this Python process until another one is asked for.

    Spark hands its Python processes on from job to job, so what one operator
    remembers must not stay when the next has begun.
    """
    if key not in _remembered:
        _remembered.clear()
        give_back()
        _remembered[key] = make()
    return _remembered[key]


def give_back() -> None:
    """Return memory that this Python process has freed to the system, for waiting processes to be small."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_key(text: Column) -> Column:
    """A stable 64-bit key of a text, so that rows sharing an id but not a text stay apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to a fresh folder under the cluster's shared work folder and read back.

    Cuts the lineage: a lost executor repeats reads of this table, not the work behind it.
    """
    path = work_dir(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """A ``stored`` whose tables are deleted at the end of the block.

    What is needed later must be stored by other means within the block.
    """
    folder = work_dir(spark, "llm", f"scratch-{uuid.uuid4().hex}")

    def keep(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
        path = f"{folder}/{label}-{uuid.uuid4().hex}"
        df.write.parquet(path, compression=compression)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        remove_own(spark, folder)

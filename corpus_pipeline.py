"""The corpus pipeline: from raw documents to encoded training text in five stages.

Each stage takes what the one before kept. ``run`` stores every stage's rows
under the shared work folder and hands the stored copy to the next, so a lost
executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.benchmark_overlap import drop_contaminated
from questline.llm.near_duplicates import drop_near_duplicates
from questline.llm.repetition import drop_repetitive
from questline.llm.sentence_pieces import encode_documents, read_model
from questline.llm.site_lines import without_boilerplate
from questline.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules on length, symbols and repetition."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without the boilerplate lines of their source."""
    return without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages of note."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, with begin and end."""
    return encode_documents(docs, read_model()).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

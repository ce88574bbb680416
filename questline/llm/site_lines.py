"""Boilerplate lines by site-relative frequency: lines that too many pages of one host carry.

Menus, notices and slogans repeat over the pages of a host, prose does not. For
each host the pages holding a line are divided by all pages of the host, and a
line above the boilerplate ratio is dropped from every page of that host. Exact
copies of a page count once, and so does a group of near copies, pages that
share two thirds of their wording: a much-copied page does not make boilerplate
of its own prose. Short pages that share a menu and a footer but say different
things are no copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.components import connected_components
from questline.llm.tables import free_name, read_table, stored


PHRASE_END = r"(?<=[es0-4.,;:!?])[ \t]+|\s*\n\s*"
PHRASES = 64


@dataclass(frozen=True)
class BoilerplateRules:
    """A line is boilerplate on more than ``ratio`` of a host's pages, and on ``min_pages`` at least.

    Near copies are looked for in ``buckets`` buckets per page, and share at
    least ``alike`` of the phrases of both pages.
    """

    ratio: float = 0.02
    min_pages: int = 3
    buckets: int = 8
    alike: float = 2 / 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _phrases(text: Column) -> Column:
    """Keys of the phrases of a text, a few words each: the smallest ``PHRASES`` of them, which stand for all.

    Phrases end where a word ends in certain characters, so an edit changes only the phrase around it.
    """
    keys = F.transform(F.split(F.trim(text), PHRASE_END), lambda phrase: F.xxhash64(phrase))
    return F.slice(F.array_sort(F.array_distinct(keys)), 1, PHRASES)


def near_copies(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """``(id, component)`` of the pages ``(id, host, phrases)`` that have a near copy on their host.

    Pages with the same smallest phrase under one of several hashes meet in a
    bucket, where each is compared with one page only, so a large group of
    copies costs no more than its pages.
    """
    def bucket(k: int) -> Column:
        return F.xxhash64("host", F.lit(k), F.array_min(F.transform("phrases", lambda key: F.xxhash64(key, F.lit(k)))))

    entries = pages.select("id", F.explode(F.array(*map(bucket, range(rules.buckets)))).alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    pairs = entries.join(hubs, "bucket").where("id <> hub").select("id", "hub").distinct()
    phrases = pages.select("id", "phrases")
    smallest = F.slice(F.array_sort(F.array_union("phrases", "hub_phrases")), 1, PHRASES)
    shared = F.array_intersect(smallest, F.array_intersect("phrases", "hub_phrases"))
    links = (pairs.join(phrases, "id").join(phrases.toDF("hub", "hub_phrases"), "hub")
             .where(F.size(shared) >= rules.alike * F.size(smallest)))
    return connected_components(links.select(F.col("id").alias("a"), F.col("hub").alias("b")))


def boilerplate_lines(pages: DataFrame, host: str, text: str, rules: BoilerplateRules) -> DataFrame:
    """``(host, line keys)``: the boilerplate lines of each host that has any.

    Every line of a host's pages is counted. A host keeps at most its mean number
    of lines per page divided by the ratio, so the list per host is bounded.
    """
    site, whole = F.col(f"`{host}`"), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    worded = F.filter(_lines(whole), lambda line: line.rlike(r"[^\x00-\x20]"))
    keyed = pages.select(F.xxhash64(site.isNull(), site, whole).alias("id"), site.alias("host"),
                         F.array_distinct(F.transform(worded, lambda line: F.xxhash64(line))).alias("lines"),
                       _phrases(whole).alias("phrases"))
    single = stored(keyed.where(F.size("lines") > 0).dropDuplicates(["id"]), "site-pages")
    grouped = stored(single.drop("phrases").join(near_copies(single, rules), "id", "left"), "site-groups")
    alone, copied = grouped.where("component is null"), grouped.where("component is not null")
    totals = (alone.select("host").union(copied.select("host", "component").distinct().select("host"))
              .groupBy("host").agg(F.count("*").alias("pages")))
    of_copies = copied.select("host", "component", F.explode("lines").alias("line")).distinct()
    counts = (alone.select("host", F.explode("lines").alias("line")).union(of_copies.select("host", "line"))
              .groupBy("host", "line").agg(F.count("*").alias("found"))
              .where(F.col("found") >= rules.min_pages))
    same_host = F.col("c.host").eqNullSafe(F.col("t.host"))
    return (counts.alias("c").join(totals.alias("t"), same_host)
            .where(F.col("found") > rules.ratio * F.col("pages"))
            .groupBy("c.host").agg(F.collect_set("line").alias("lines")))


def without_boilerplate(pages: DataFrame, host: str = "source", text: str = "text",
                        rules: BoilerplateRules = BoilerplateRules()) -> DataFrame:
    """All rows and columns of ``pages`` with boilerplate lines taken out of ``text``.

    Rows without a host form one host of their own. Null texts stay null, empty
    texts empty, and lines without a visible character are never boilerplate.
    Repeated rows are treated alike and all come back.
    """
    on, listed, found = (free_name(pages, name) for name in ("listed_host", "listed_lines", "found_lines"))
    common = boilerplate_lines(pages, host, text, rules).toDF(on, listed)
    column = F.col(f"`{text}`")
    kept = F.array_join(F.filter(_lines(column), lambda line: ~F.array_contains(found, F.xxhash64(line))), "\n")
    own = F.array_intersect(F.transform(_lines(column), lambda line: F.xxhash64(line)), listed)
    return (pages.join(common, F.col(f"`{host}`").eqNullSafe(F.col(on)), "left")
            .withColumn(found, own)
            .withColumn(text, F.when(F.size(found) > 0, kept).otherwise(column))
            .drop(on, listed, found))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and its length before and after."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text", F.length("text").alias("chars_before"))
    return without_boilerplate(docs).withColumn("chars_after", F.length("text"))

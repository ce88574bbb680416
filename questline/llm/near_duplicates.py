"""Near-duplicate groups: banded MinHash candidates, Bayesian pruning, exact confirmation.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least the threshold. Signature bands propose candidates. The
signatures of a candidate pair are then compared a batch of values at a time,
and the pair is dropped as soon as the posterior probability that it reaches
the threshold falls under the allowed miss probability. Pairs that survive all
batches are confirmed on the full shingle sets of both texts.

Groups of copies can hold a large share of the corpus, so pairs within a group
are never listed:

* texts with the same words are one node from the start;
* the first pass compares each member of a band bucket only with the bucket's
  most central member, the one that shares buckets with most others;
* the second pass takes the texts of buckets that still hold several components.
  A text can only be linked if enough of its shingles occur in another one,
  which rules out most leftovers without comparing them. Of the rest, only pairs
  across components that meet at a rare enough shingle are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.llm.components import connected_components
from questline.llm.shingles import (
    SHINGLE_WORDS, distinct_counts, shingle_codes, signatures, text_slices, word_codes)
from questline.llm.tables import free_name, give_back, read_table, remembered, stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class SimilarityRules:
    """Threshold in percent, signature layout and the miss probability of each pruning step."""

    threshold_pct: int = 75
    bands: int = 32
    rows: int = 4
    batch: int = 32
    miss_probability: float = 1e-6

    @property
    def size(self) -> int:
        return self.bands * self.rows


def words_of(text: str) -> list[bytes]:
    """Words between white space, with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(LOWER).split()


def shingle_set(text: str) -> frozenset[tuple[bytes, ...]]:
    """All distinct five-word runs; a shorter text is one run, a text without words has none."""
    words = words_of(text)
    if not words:
        return frozenset()
    return frozenset(zip(*(words[k:] for k in range(SHINGLE_WORDS)))) or frozenset([tuple(words)])


@lru_cache(maxsize=4)
def recent_shingle_set(text: str) -> frozenset[tuple[bytes, ...]]:
    """The shingle set, remembered for central texts that many pairs in a row share."""
    return shingle_set(text)


def fewest_matches(seen: int, threshold: float, miss: float) -> int:
    """Fewest equal values among ``seen`` that keep a pair in play.

    With a uniform prior the similarity after ``m`` matches follows a beta
    distribution, whose upper tail at the threshold is a binomial sum.
    """
    tail = 0.0
    for m in range(seen + 1):
        tail += math.comb(seen + 1, m) * threshold ** m * (1 - threshold) ** (seen + 1 - m)
        if tail >= miss:
            return m
    return seen


def _sketch_batches(rules: SimilarityRules):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("near duplicates", dict)
        for batch in batches:
            ids, column, done = batch.column(0), batch.column(1), 0
            for data, offsets in text_slices(column):
                codes, per_text = word_codes(data, offsets)
                shingles, counts = shingle_codes(codes, per_text)
                signed = signatures(shingles, counts, rules.size)
                raw = data.tobytes().translate(LOWER)
                keys = [hashlib.md5(b" ".join(raw[a:b].split())).digest()
                        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                n = len(per_text)
                yield pa.record_batch([
                    ids.slice(done, n), pa.array(keys, pa.binary()),
                    pa.array(distinct_counts(shingles, counts), pa.int64()),
                    pa.array([row.tobytes() for row in signed], pa.binary()),
                ], names=["id", "words_key", "n_shingles", "signature"])
                done += n
                del data, codes, shingles, signed, raw, keys
            del batch, ids, column
        give_back()

    return sketch


def sketches(docs: DataFrame, id_col: str, text: str, rules: SimilarityRules) -> DataFrame:
    """Word key, shingle count and MinHash signature of every whole text."""
    return docs.select(F.col(id_col).cast("long"), F.col(text)).mapInArrow(
        _sketch_batches(rules), "id long, words_key binary, n_shingles long, signature binary")


def _still_possible(rules: SimilarityRules):
    """UDF on two signature columns: does the pair survive every batch?"""
    steps = [(k, fewest_matches(k, rules.threshold_pct / 100, rules.miss_probability))
             for k in range(rules.batch, rules.size + 1, rules.batch)]

    @F.arrow_udf("boolean")
    def survives(a: pa.Array, b: pa.Array) -> pa.Array:
        remembered("near duplicates", dict)
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, rules.size) for x in (a, b))
        alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
        for seen, least in steps:
            matches[alive] += (left[alive, done:seen] == right[alive, done:seen]).sum(axis=1)
            alive, done = alive[matches[alive] >= least], seen
        out = np.zeros(len(left), bool)
        out[alive] = True
        return pa.array(out)

    return survives


def _linked(rules: SimilarityRules):
    """UDF on two text columns: is the exact similarity of the full sets high enough?"""
    @F.arrow_udf("boolean")
    def linked(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        remembered("near duplicates", dict)
        for a, b in pairs:
            out = []
            for x, y in zip(a, b):
                left, right = shingle_set(x.as_py() or ""), recent_shingle_set(y.as_py() or "")
                both = len(left & right)
                out.append(both > 0 and 100 * both >= rules.threshold_pct * (len(left) + len(right) - both))
                del left, right
            yield pa.array(out, pa.bool_())
            del a, b
        recent_shingle_set.cache_clear()
        give_back()

    return linked


def confirmed_links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, rules: SimilarityRules) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets reach the threshold.

    ``nodes`` has the signatures by id, ``texts`` the texts by id.
    """
    signed = nodes.select("id", "signature")
    maybe = (pairs.join(signed.toDF("a", "sign_a"), "a").join(signed.toDF("b", "sign_b"), "b")
             .where(_still_possible(rules)("sign_a", "sign_b")).select("a", "b"))
    return (maybe.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .where(_linked(rules)("text_a", "text_b")).select("a", "b"))


def _shingles_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``(id, shingle)`` for every distinct shingle of the texts named in ``ids``."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("near duplicates", dict)
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                shingles, counts = shingle_codes(*word_codes(data, offsets))
                own = np.repeat(batch.column(0).slice(done, len(counts)).to_numpy(), counts)
                order = np.lexsort((shingles, own))
                own, shingles = own[order], shingles[order]
                fresh = np.ones(len(own), bool)
                fresh[1:] = (own[1:] != own[:-1]) | (shingles[1:] != shingles[:-1])
                yield pa.record_batch([pa.array(own[fresh]), pa.array(shingles[fresh].view(np.int64))],
                                      names=["id", "shingle"])
                done += len(counts)
                del data, shingles, own, order, fresh
            del batch
        give_back()

    return texts.join(ids, "id").select("id", "text").mapInArrow(explode, "id long, shingle long")


def _shared_counts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """For each id, how many of its shingles occur in no other text of ``ids``."""
    alone = (_shingles_of(ids, texts).groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("other"))
             .where("id = other").groupBy("id").agg(F.count("*").alias("alone")))
    return ids.join(alone, "id", "left").select("id", F.coalesce("alone", F.lit(0)).alias("alone"))


def _pairs_by_rarest(members: DataFrame, texts: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Pairs of ``members`` in different components whose first common shingle comes early enough.

    ``members`` has ``(id, n, component)``. The shingles of every text are put
    in one order, rarest first. If the first common shingle of two texts has
    ``r`` shingles from there to the end of the shorter rest, they share ``r``
    at most, so a later first meeting rules the pair out. Members of two large
    families differ in shingles that are rarer than those both families have,
    so they never meet in time and are not listed.
    """
    t = rules.threshold_pct
    held = stored(_shingles_of(members.select("id"), texts), "open-shingles")
    often = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    of_text = Window.partitionBy("id")
    placed = (held.join(often, "shingle").join(members, "id")
              .withColumn("rest", F.count("*").over(of_text) + 1
                          - F.row_number().over(of_text.orderBy("holders", "shingle")))
              .where(F.col("rest") * 100 >= t * F.col("n"))
              .select("shingle", "id", "n", "component", "rest"))
    placed = stored(placed, "rare-shingles")
    largest = (placed.groupBy("shingle", "component").agg(F.count("*").alias("size"), F.min("n").alias("least_n"))
               .groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"),
                                       F.min("least_n").alias("least_n"))
               .where("parts > 1").select("shingle", F.col("top.component").alias("largest"), "least_n"))
    able = stored(placed.join(largest, "shingle")
                  .where(F.col("rest") * (100 + t) >= t * (F.col("n") + F.col("least_n"))), "open-members")
    # Of two texts in different components, one at least is outside the shingle's largest component.
    a, b = able.where("component <> largest").alias("a"), able.alias("b")
    fits = F.least("a.rest", "b.rest") * (100 + t) >= t * (F.col("a.n") + F.col("b.n"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & fits)
            .select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct())


def _pairs_left_over(entries: DataFrame, nodes: DataFrame, texts: DataFrame, groups: DataFrame,
                     tested: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Pairs of texts from buckets with several components that could still be linked.

    Similarity ``s`` needs ``s / (1 + s)`` of the two set sizes as common
    shingles, and only shingles found in some other text can be common.
    """
    t = rules.threshold_pct
    placed = (entries.select("bucket", "id").join(groups, "id", "left")
              .join(nodes.select("id", F.col("n_shingles").alias("n")), "id")
              .select("bucket", "id", "n", F.coalesce("component", "id").alias("component")))
    several = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                           F.min("n").alias("least_n")).where("lo < hi")
    placed = stored(placed.join(several.select("bucket", "least_n"), "bucket")
                    .groupBy("id", "n", "component").agg(F.min("least_n").alias("least_n")), "open-texts")
    able = (placed.join(_shared_counts(placed.select("id"), texts), "id")
            .where((F.col("n") - F.col("alone")) * (100 + t) >= t * (F.col("n") + F.col("least_n"))))
    able = stored(able.select("id", "n", "component"), "able-texts")
    return _pairs_by_rarest(able, texts, rules).join(tested, ["a", "b"], "left_anti")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          rules: SimilarityRules = SimilarityRules()) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every document.

    The component is the smallest id reachable over links, the document's own
    included, and ``kept`` marks the document that bears it. Null and empty
    texts have no shingles and stay alone. Ids should be unique; repeated rows
    come back as often as they came, rows with a null id are kept, unlinked.
    """
    known = stored(sketches(docs, id_col, text, rules), "sketches")
    worded = known.where("n_shingles > 0 and id is not null")
    # One node for all texts with the same words: the smallest id among them.
    firsts = worded.groupBy("words_key").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(worded.join(firsts.select(F.col("node").alias("id"), F.col("words_key").alias("of")),
                               "id").where("words_key = of").drop("of").dropDuplicates(["id"]), "nodes")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))

    width = 4 * rules.rows
    bands = nodes.select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(rules.bands - 1)),
        lambda k: F.xxhash64(k, F.substring("signature", k * width + 1, F.lit(width))))).alias("bucket"))
    filled = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    entries = stored(bands.join(filled, "bucket"), "buckets")
    company = entries.groupBy("id").agg(F.sum("members").alias("company"))
    central = (entries.join(company, "id").groupBy("bucket")
               .agg(F.max(F.struct("company", (-F.col("id")).alias("minus_id"))).alias("top"))
               .select("bucket", (-F.col("top.minus_id")).alias("hub")))
    to_hub = stored(entries.join(central, "bucket").where("id <> hub")
                    .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), "hub-pairs")
    links = stored(confirmed_links(to_hub, nodes, texts, rules), "links")
    groups = connected_components(links)
    tested = to_hub.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(_pairs_left_over(entries, nodes, texts, groups, tested, rules), "pairs")
    more = stored(confirmed_links(pairs, nodes, texts, rules), "links")
    groups = connected_components(groups.toDF("a", "b").union(more))

    owners = (firsts.join(groups, firsts.node == groups.id, "left")
              .where("copies > 1 or component is not null")
              .select("words_key", F.coalesce("component", "node").alias("component")))
    return (known.select("id", "words_key", "n_shingles").join(owners, "words_key", "left")
            .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).alias("found"))
            .select("id", "n_shingles", F.coalesce("found", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                         rules: SimilarityRules = SimilarityRules()) -> DataFrame:
    """One document of each near-duplicate group, with the columns it came with."""
    groups = near_duplicate_groups(docs, id_col, text, rules)
    gone = free_name(docs, "gone_id")
    dropped = groups.where(~F.col("kept")).select(F.col("id").alias(gone)).distinct()
    return docs.join(dropped, F.col(id_col) == F.col(gone), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, and which document of it stays."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")

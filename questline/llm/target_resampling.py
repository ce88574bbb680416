"""Importance resampling: documents drawn so that their words resemble a target collection's.

An untrained split of the tokenizers library gives the words of a text with
their offsets. Every run of one to three words, cut out by a pair of offsets, is
a feature, and its CRC-32 names the bucket that counts it. A bucket's gain is
the log ratio of its share in the target and in the documents; a document weighs
as much as the gains of its features add up to. Gumbel noise on the weights
turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from questline.llm.order import numbered
from questline.llm.tables import read_table, stored, texts

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PIECE_CHARACTERS = 1_000_000
HASHED = pa.struct([("n_words", pa.int64()), ("buckets", pa.binary())])


@dataclass(frozen=True)
class ResamplingRules:
    """Buckets (65,536 at most), longest run of words, and who is drawn: share, least words and seed."""

    buckets: int = 10_000
    longest_run: int = 3
    draw_pct: int = 5
    min_words: int = 20
    seed: int = 42


def word_parts(text: str) -> Iterator[str]:
    """The text in pieces cut at spaces, so that a very long text is not split as a whole."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + PIECE_CHARACTERS)
        yield text[start:end if end >= 0 else len(text)]
        start = end if end >= 0 else len(text)


class RunHasher:
    """Buckets of all word runs of a text."""

    def __init__(self, rules: ResamplingRules):
        self.rules = rules
        self.split = pre_tokenizers.Split(Regex(SEPARATORS), "removed")

    def words(self, text: str) -> list[bytes]:
        """Lower-case words, cut out of the text's bytes at the offsets that the split returns."""
        out: list[bytes] = []
        for part in word_parts(text):
            data = part.encode("utf-8", "replace").translate(LOWER)
            held = PreTokenizedString(data.decode())
            self.split.pre_tokenize(held)
            out += [data[a:b] for _, (a, b), _ in held.get_splits("original", "byte") if a < b]
        return out

    def buckets(self, text: str) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every run of words."""
        words = self.words(text)
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]).tolist() if words else []
        ends = ends.tolist()
        codes = [crc32(line[a:b]) for run in range(self.rules.longest_run) for a, b in zip(starts, ends[run:])]
        return len(words), (np.array(codes, np.uint32) % self.rules.buckets).astype("<u2")


def hashed_runs(text: Column, rules: ResamplingRules) -> Column:
    """A struct column: the words of each text and the buckets of its runs as little-endian 16-bit integers."""

    @F.arrow_udf("n_words long, buckets binary")
    def hashed(column: pa.Array) -> pa.Array:
        hasher, out = RunHasher(rules), []
        for value in texts(column):
            n_words, buckets = hasher.buckets(value)
            out.append({"n_words": n_words, "buckets": buckets.tobytes()})
        return pa.array(out, type=HASHED)

    return hashed.asNondeterministic()(text)


def bucket_counts(hashed: DataFrame, rules: ResamplingRules) -> np.ndarray:
    """How often each bucket occurs in all rows: one row per bucket leaves each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(rules.buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                held += np.bincount(np.frombuffer(value.as_py(), "<u2"), minlength=rules.buckets)
        yield pa.record_batch([pa.array(np.arange(rules.buckets)), pa.array(held)], names=["bucket", "n"])

    out = np.zeros(rules.buckets, np.int64)
    for bucket, n in (hashed.select("buckets").mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the source, add-one smoothed, in whole thousandths."""
    all_source, all_target, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weights(gains: np.ndarray):
    @F.arrow_udf("long")
    def weight(column: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(v.as_py(), "<u2")].sum()) for v in column], pa.int64())

    return weight


def drawing_noise(id_col: Column, seed: int) -> Column:
    """Gumbel noise of each id in whole thousandths, the same whenever it is drawn."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text: str = "text",
              target_text: str = "text", rules: ResamplingRules = ResamplingRules()) -> DataFrame:
    """``(id, n_words, n_features, weight, score, rank)`` for every row of ``docs``; only drawn rows have a rank.

    Of the rows with enough words the given share is drawn, rounded down, by
    falling score, ties to the smaller id. Null and empty texts have no features
    and weigh 0. Repeated rows are rows of their own, which may all be drawn. An
    empty target favours what is rare in the documents. Other columns are ignored.
    """
    hashed = stored(docs.select(F.col(id_col).alias("id"), hashed_runs(F.col(text), rules).alias("h"))
                    .select("id", "h.n_words", "h.buckets"), "word-runs")
    wanted = target.select(hashed_runs(F.col(target_text), rules).alias("h")).select("h.buckets")
    gains = bucket_gains(bucket_counts(hashed, rules), bucket_counts(wanted, rules))
    weighed = hashed.select("id", "n_words", (F.octet_length("buckets") / 2).cast("long").alias("n_features"),
                            _weights(gains)("buckets").alias("weight"))
    weighed = weighed.withColumn("score", F.col("weight") + drawing_noise(F.col("id"), rules.seed))
    enough = F.col("n_words") >= rules.min_words
    drawn = hashed.where(enough).count() * rules.draw_pct // 100
    placed = numbered(weighed, [enough.desc(), F.desc("score"), F.asc_nulls_last("id")], "place")
    return placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text: str = "text",
                   rules: ResamplingRules = ResamplingRules()) -> DataFrame:
    """The drawn documents with the columns they came with."""
    ranks = resampled(docs, target, id_col, text, rules=rules).where("rank is not null")
    return docs.join(ranks.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi")


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark, its score, and its rank where it is drawn."""
    found = resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")

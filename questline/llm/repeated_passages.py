"""Repeated passages, found by longest-previous-factor arrays over pieces of all texts.

A passage is repeated where as many bytes as ``length`` also start elsewhere, in
the same text or another. To find such places across the cluster, every window
of that many bytes is named by the smallest hash among its short substrings, its
anchor. Equal windows have equal anchors, so each anchor's windows can be
searched apart. Neighbouring windows mostly share an anchor and form one piece.

* Pieces that are equal as a whole repeat all their windows; only one of them is
  compared further, so a text copied a million times costs no more than once.
* The pieces of an anchor that differ are put in suffix order. The previous and
  next smaller positions in that order are where the longest earlier match of a
  window starts, if it has one.
* An anchor whose pieces are too much for one task has its windows counted by
  digest over the cluster instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.shingles import BASE, scrambled, text_slices
from questline.llm.tables import read_table, scratch, stored

CHUNK = 1 << 18  # windows worked on at a time, however long their text is
PLACE = np.uint64((1 << 20) - 1)  # the bits of a hash that give way to its place in the chunk
BYTE_CODES = scrambled((np.arange(256, dtype=np.uint64) + np.uint64(1)) * BASE)
POWERS = np.cumprod(np.full(CHUNK + 4096, BASE, np.uint64))
INVERSES = np.cumprod(np.full(CHUNK + 4096, pow(int(BASE), -1, 1 << 64), np.uint64))


@dataclass(frozen=True)
class PassageRules:
    """Bytes of a passage (4,000 at most) and of an anchor, and what one task puts in suffix order at a time.

    With ``keep_first`` the first copy of every passage stays, otherwise all copies go.
    """

    length: int = 200
    anchor: int = 48
    keep_first: bool = False
    bytes_in_order: int = 500_000
    bytes_per_anchor: int = 2_000_000


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, the same wherever the run stands; at most a chunk of data."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * POWERS[:len(data)], out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * INVERSES[starts] + (ends - starts).astype(np.uint64))


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, from minima that run forward and backward in blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def pieces_of(data: np.ndarray, offsets: np.ndarray, rules: PassageRules) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: number of the text, first window in it, windows, anchor, digest, and
    whether the anchor is found in several places, as it is where the run repeats itself."""
    for low in range(0, len(data) - rules.length + 1, CHUNK):
        part = data[low:low + CHUNK + rules.length - 1]
        every = np.arange(len(part) - rules.anchor + 1)
        hashes = run_hashes(part, every, every + rules.anchor)
        place = least_ahead(hashes & ~PLACE | every.astype(np.uint64), rules.length - rules.anchor + 1) & PLACE
        anchors = hashes[place]
        begins = low + np.arange(len(anchors))
        text = np.searchsorted(offsets, begins, "right") - 1
        inside = begins + rules.length <= offsets[text + 1]
        fresh = np.ones(len(anchors), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(fresh)
        windows = np.add.reduceat(inside, heads, dtype=np.int64)
        heads, windows = heads[windows > 0], windows[windows > 0]
        digests = run_hashes(part, heads, heads + windows + rules.length - 1)
        moves = place[heads] != place[heads + windows - 1]
        yield text[heads], begins[heads] - offsets[text[heads]], windows, anchors[heads], digests, moves


def _cut(rules: PassageRules):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                rows = batch.column(0).slice(done, len(offsets) - 1).to_numpy()
                done += len(offsets) - 1
                for text, start, windows, anchors, digests, moves in pieces_of(data, offsets, rules):
                    yield pa.record_batch(
                        [pa.array(rows[text]), pa.array(start), pa.array(windows), pa.array(anchors.view(np.int64)),
                         pa.array(digests.view(np.int64)), pa.array(moves)],
                        names=["row", "start", "windows", "anchor", "digest", "moves"])
    return cut


def suffix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """For each place the rank of its next ``length`` bytes in suffix order; equal bytes have equal ranks.

    Ranks of two stretches in a row give the rank of both together, so the depth doubles each time.
    """
    def ranks(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        ordered, out = keys[order], np.empty(len(keys), np.int64)
        out[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        return out

    wide = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    depth, held = min(length, 8), np.zeros(len(data), np.uint64)
    for k in range(depth):
        held = held << np.uint64(8) | wide[k:k + len(data)]
    held = ranks(held)
    while depth < length:
        step = min(depth, length - depth)
        later = np.zeros(len(held), np.int64)
        later[:-step] = held[step:] + 1
        held, depth = ranks(held * (len(held) + 1) + later), depth + step
    return held


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, -1 if none; all places jump at once."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_):
        open_ = open_[found[open_] >= 0]
        open_ = open_[values[found[open_]] >= values[open_]]
        found[open_] = found[found[open_]]
    return found


def has_earlier_match(classes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each window's longest previous factor is a whole window.

    The longest match that starts at an earlier place starts at the previous or
    the next smaller place in suffix order.
    """
    order = np.lexsort((places, classes))
    in_order, own = places[order], classes[order]
    before = previous_smaller(in_order)
    after = len(order) - 1 - previous_smaller(in_order[::-1])[::-1]
    out = np.zeros(len(order), bool)
    out[order] = (((before >= 0) & (own[before] == own))
                  | ((after < len(order)) & (own[np.minimum(after, len(order) - 1)] == own)))
    return out


def _repeats_in(rules: PassageRules):
    """Ranges of repeated windows in pieces of a few anchors that fit in memory together."""

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("row", "ascending"), ("start", "ascending")])
        windows = table["windows"].to_numpy()
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        sizes = windows + rules.length - 1
        piece = np.repeat(np.arange(len(windows)), windows)
        inner = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        places = (np.cumsum(sizes) - sizes)[piece] + inner
        classes = suffix_classes(data, rules.length)[places]
        again = has_earlier_match(classes, places)
        if not rules.keep_first:
            again |= has_earlier_match(classes, -places)
        return marked(table["row"].to_numpy()[piece], table["start"].to_numpy()[piece] + inner, again)

    return search


def marked(rows: np.ndarray, starts: np.ndarray, again: np.ndarray) -> pa.Table:
    """Neighbouring repeated windows as ranges ``(row, first, last)``."""
    rows, starts = rows[again], starts[again]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(rows)) - 1 if len(heads) else heads
    return pa.table({"row": rows[heads], "first": starts[heads], "last": starts[tails]})


MARKS = "row long, first long, last long"


def _windows_of(rules: PassageRules):
    """Every window of the pieces by two digests, for anchors with too many pieces for one task."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, windows, piece in zip(*(batch.column(k).to_pylist() for k in range(4))):
                data, every = np.frombuffer(piece, np.uint8), np.arange(windows)
                yield pa.record_batch([
                    pa.array(np.full(windows, row)), pa.array(start + every),
                    pa.array(run_hashes(data, every, every + rules.length).view(np.int64)),
                    pa.array(run_hashes(data, every, every + rules.length // 2).view(np.int64))],
                    names=["row", "at", "whole", "half"])
    return spread


def _counted_windows(pieces: DataFrame, rules: PassageRules, keep: Callable[..., DataFrame]) -> DataFrame:
    """Ranges of repeated windows of hot anchors, by counting digests."""
    spread = keep(pieces.select("row", "start", "windows", "bytes")
                  .mapInArrow(_windows_of(rules), "row long, at long, whole long, half long"), "hot-windows")
    several = (spread.groupBy("whole", "half").agg(F.min(F.struct("row", "at")).alias("least"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    again = spread.join(several, ["whole", "half"])
    if rules.keep_first:
        again = again.where(F.struct("row", "at") != F.col("least"))
    return again.select("row", F.col("at").alias("first"), F.col("at").alias("last"))


def _with_bytes(pieces: DataFrame, texts: DataFrame, rules: PassageRules) -> DataFrame:
    """The pieces with their bytes, cut from the texts in one join."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data, wanted = text.as_py().encode(), wanted.as_py()
                yield pa.record_batch([
                    pa.array([row] * len(wanted), pa.int64()), pa.array([w["start"] for w in wanted], pa.int64()),
                    pa.array([w["windows"] for w in wanted], pa.int64()),
                    pa.array([w["anchor"] for w in wanted], pa.int64()),
                    pa.array([data[w["start"]:w["start"] + w["windows"] + rules.length - 1] for w in wanted],
                             pa.binary())], names=["row", "start", "windows", "anchor", "bytes"])

    wanted = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("wanted"))
    return texts.join(wanted, "row").select("row", "text", "wanted").mapInArrow(
        cut, "row long, start long, windows long, anchor long, bytes binary")


def repeated_windows(texts: DataFrame, rules: PassageRules = PassageRules(),
                     keep: Callable[..., DataFrame] = stored) -> DataFrame:
    """Ranges ``(row, first, last)`` of places where a repeated passage starts in ``texts``, given as ``(row, text)``.

    ``keep`` stores what the search finds on its way and must last until the result has been read.
    """
    pieces = keep(texts.mapInArrow(_cut(rules), "row long, start long, windows long, anchor long, digest long, "
                                                "moves boolean"), "pieces", "zstd")
    kinds = keep(pieces.groupBy("anchor", "digest", "windows").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("first"), F.max("moves").alias("moves")),
        "kinds")

    copied = pieces.join(kinds.where("copies > 1"), ["anchor", "digest", "windows"])
    if rules.keep_first:
        copied = copied.where(F.struct("row", "start") != F.col("first"))
    whole = copied.select("row", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last"))

    # Anchors whose windows may repeat beyond that: several kinds of pieces, or one that repeats itself.
    open_ = kinds.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.min("copies").alias("fewest"), F.max("moves").alias("moves"),
        F.sum(F.col("windows") + rules.length - 1).alias("size")).where("kinds > 1 or moves")
    if not rules.keep_first:
        open_ = open_.where("fewest = 1")
    open_ = keep(open_.select("anchor", "size"), "open-anchors")
    firsts = kinds.join(open_.select("anchor"), "anchor").select("first.row", "first.start", "windows", "anchor")
    cut = keep(_with_bytes(firsts, texts, rules), "open-pieces")
    hot = open_.where(F.col("size") > rules.bytes_per_anchor).select("anchor")
    total = open_.where(F.col("size") <= rules.bytes_per_anchor).agg(F.sum("size")).first()[0] or 0
    groups = total // rules.bytes_in_order + 1
    found = (cut.join(hot, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
             .applyInArrow(_repeats_in(rules), MARKS))
    return whole.union(found).union(_counted_windows(cut.join(hot, "anchor"), rules, keep))


def covered(ranges: list[dict], length: int, size: int) -> list[tuple[int, int]]:
    """The bytes that the windows of all ranges cover, as separate spans ``(start, end)``."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + length))
        else:
            out.append((first, last + length))
    return out


TRIMMED = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()),
                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
TRIMMED_TYPE = "struct<kept: binary, n_bytes: long, spans: array<struct<start: long, end: long>>>"


def _trimmed(text: Column, ranges: Column, rules: PassageRules) -> Column:
    @F.arrow_udf(TRIMMED_TYPE)
    def trim(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts, marks):
            data = (value.as_py() or "").encode()
            spans = covered(found.as_py() or [], rules.length, len(data))
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            out.append({"kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), "n_bytes": len(data),
                        "spans": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(out, type=TRIMMED)

    return trim.asNondeterministic()(text, ranges)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    rules: PassageRules = PassageRules()) -> DataFrame:
    """``(id, n_bytes, kept, spans)`` for every row of ``docs``: the UTF-8 bytes left, and the spans taken out.

    Null texts are empty. Repeated rows are texts of their own, so each is a copy
    of the other; "first" means first in the stored order. Texts shorter than a
    passage, and empty tables, have nothing repeated. Other columns are ignored.
    """
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                               F.coalesce(F.col(text), F.lit("")).alias("text")), "texts", "zstd")
    with scratch(docs.sparkSession) as keep:
        marks = stored(repeated_windows(texts.select("row", "text"), rules, keep)
                       .groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "repeats")
    return (texts.join(marks, "row", "left").select("id", _trimmed(F.col("text"), F.col("ranges"), rules).alias("t"))
            .select("id", "t.n_bytes", "t.kept", "t.spans"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur anywhere else, as sizes and a digest."""
    docs = read_table(spark, folder, "documents")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(docs).select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                                        F.size("spans").cast("long").alias("n_spans"),
                                        F.sha2("kept", 256).alias("kept_sha256"))

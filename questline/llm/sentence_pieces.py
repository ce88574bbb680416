"""SentencePiece encoding for merge-type vocabularies, with its decoding.

A text is normalised, its spaces become a visible mark, and its characters are
merged pair by pair: an agenda holds every adjacent pair that forms a piece of
the vocabulary, and the pair with the best score, leftmost first, is merged
until none is left. Characters outside the vocabulary are spelled in bytes.

Where no piece crosses the start of a run of space marks, a text falls into
chunks that merge on their own. Each distinct chunk is merged once per Python
process, and the new chunks of every Arrow batch are checked against the
sentencepiece library before their ids are used.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questline.llm.tables import give_back, read_table, remembered, text_batches

MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_CHUNKS = 1_000_000
SHORT_CHUNK = 60
LATER_MARKS = re.compile(f"{MARK}({MARK}*[^{MARK}]*)")

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Vocabulary, encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        library = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in every]
        special = {i for i in every if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
                   or library.is_unused(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.costs = {p: -library.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = {int(self.pieces[i][3:-1], 16): i for i in every if library.is_byte(i)}
        self.surfaces = np.array([
            b"" if library.is_control(i) else UNKNOWN_SURFACE.encode() if library.is_unknown(i)
            else bytes([int(p[3:-1], 16)]) if library.is_byte(i) else p.replace(MARK, " ").encode()
            for i, p in enumerate(self.pieces)], dtype=object)
        self.in_chunks = not any(re.search(f"[^{MARK}]{MARK}", p) for p in self.ids)
        lone = library.encode("x ")[len(library.encode("x")):]
        self.known: dict[str, bytes] = {"": np.array(lone, "<u4").tobytes()}

        self._index_pairs()

    def _index_pairs(self) -> None:
        """Sorted keys of all pairs of pieces that form a piece, with the piece and its cost."""
        pairs = sorted((self.ids[p[:k]] << 32 | self.ids[p[k:]], i) for p, i in self.ids.items()
                       for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        keys, wholes = zip(*pairs) if pairs else ((), ())
        self.pair_keys = np.array(keys + (np.iinfo(np.int64).max,), np.int64)
        self.pair_wholes = np.array(wholes + (0,), np.int64)
        self.pair_costs = np.array([self.costs[self.pieces[i]] for i in wholes] + [np.inf])

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair of pieces in the index; pairs that form no piece get the last, of endless cost."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, at, len(self.pair_keys) - 1)

    def merge_together(self, chunks: list[str]) -> list[bytes]:
        """Ids of marked chunks of equal length whose characters are all pieces.

        Each chunk has its agenda in one row, and every step merges the best pair of every row.
        """
        out: list[bytes] = [b""] * len(chunks)
        rows = np.arange(len(chunks))
        parts = np.array([[self.ids[c] for c in chunk] for chunk in chunks], np.int64)
        agenda = self._pair(parts[:, :-1], parts[:, 1:])
        while len(rows):
            costs = self.pair_costs[agenda]
            best = costs.argmin(axis=1) if agenda.shape[1] else np.zeros(len(rows), np.int64)
            done = (costs[np.arange(len(rows)), best] == np.inf) if agenda.shape[1] else np.ones(len(rows), bool)
            for row, ids in zip(rows[done].tolist(), parts[done].astype("<u4")):
                out[row] = ids.tobytes()
            rows, parts, agenda, best = rows[~done], parts[~done], agenda[~done], best[~done]
            if not len(rows):
                break
            each = np.arange(len(rows))
            parts[each, best] = self.pair_wholes[agenda[each, best]]
            columns = np.arange(parts.shape[1])
            parts = parts[columns != best[:, None] + 1].reshape(len(rows), -1)
            agenda = agenda[columns[:-1] != best[:, None]].reshape(len(rows), -1)
            inner = each[best > 0], best[best > 0]
            agenda[inner[0], inner[1] - 1] = self._pair(parts[inner[0], inner[1] - 1], parts[inner])
            inner = each[best < agenda.shape[1]], best[best < agenda.shape[1]]
            agenda[inner] = self._pair(parts[inner], parts[inner[0], inner[1] + 1])
        return out

    def merge_alone(self, symbols: str) -> bytes:
        """Ids of any marked string."""
        ids: list[int] = []
        for part in self._merge_by_heap(symbols):
            if part in self.ids:
                ids.append(self.ids[part])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in part.encode()]
            else:
                ids.append(self.library.unk_id())
        return array("I", ids).tobytes()

    def _merge_by_heap(self, symbols: str) -> list[str]:
        """The agenda as a heap, for runs without a space that may be as long as the text."""
        parts: list[str] = list(symbols)
        before = list(range(-1, len(parts) - 1))
        after = list(range(1, len(parts) + 1))
        agenda: list[tuple[float, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (pair := parts[left] + parts[right]) in self.costs:
                heapq.heappush(agenda, (self.costs[pair], left, pair))

        for k in range(len(parts) - 1):
            propose(k, k + 1)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != pair:
                continue  # one of the two has been merged since
            parts[left], parts[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [p for p in parts if p]

    def learn(self, chunks: set[str]) -> None:
        """Merge new chunks and hold each against the library's own encoding.

        A chunk is named by what follows its first mark, the mark that the
        library puts before any text it is given.
        """
        by_length: dict[int, list[str]] = defaultdict(list)
        merged: dict[str, bytes] = {}
        for name in chunks:
            if len(name) < SHORT_CHUNK and self.ids.keys() >= set(name):
                by_length[len(name)].append(name)
            else:
                merged[name] = self.merge_alone(MARK + name)
        for names in by_length.values():
            merged.update(zip(names, self.merge_together([MARK + n for n in names])))
        theirs = self.library.encode([n.replace(MARK, " ") for n in merged], num_threads=1)
        for (name, ids), expected in zip(merged.items(), theirs):
            if ids != array("I", expected).tobytes():
                raise ValueError(f"encoding of {name[:80]!r} differs from the library's")
        self.known |= merged

    def chunks(self, text: str) -> list[str]:
        """The parts of a text that merge on their own, without their first marks."""
        marked = self.library.normalize(text)
        if not self.in_chunks:
            return [marked[1:]] if marked else []
        if MARK + MARK in marked:
            return LATER_MARKS.findall(marked)
        return marked.split(MARK)[1:]

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of every text, begin and end included, as little-endian 32-bit integers."""
        begin, end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {"": self.known[""]}
        chunked = [self.chunks(text) for text in batch]
        fresh = set().union(*(filterfalse(self.known.__contains__, c) for c in chunked))
        if fresh:
            self.learn(fresh)
        return [begin + b"".join(map(self.known.__getitem__, c)) + end for c in chunked]

    def decode(self, ids: bytes) -> str:
        """The text of an id sequence; bytes that form no character become replacement marks."""
        joined = b"".join(self.surfaces[np.frombuffer(ids, "<u4")])
        return joined.removeprefix(b" ").decode("utf-8", "each-byte")


def piece_model(model: bytes) -> PieceModel:
    """The model, kept by a Python process until another operator's turn."""
    return remembered(("pieces", model), lambda: PieceModel(model))


def read_model(path: str | None = None) -> bytes:
    """A model file as the driver sees it; it travels to the executors with the job."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


NEW_COLUMNS = "ids binary, n_tokens long, decoded string"


def _encode_batches(model: bytes, at: int, kept: list[int]):
    """Rows with their new columns, handed on a few texts at a time so that no batch is held in full."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            done = 0
            for part in text_batches(batch.column(at)):
                rows, ids = batch.slice(done, len(part)), pieces.encode(part)
                done += len(part)
                new = {"ids": pa.array(ids, pa.binary()), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                       "decoded": pa.array(map(pieces.decode, ids), pa.string())}
                yield pa.record_batch([*(rows.column(k) for k in kept), *new.values()],
                                      names=[*(batch.schema.names[k] for k in kept), *new])
                del part, rows, ids, new
        give_back()

    return encode


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Length and digests of every document's piece ids and of the text decoded from them.

    A null text encodes as an empty one: the begin and end ids alone.
    """
    docs = read_table(spark, folder, "documents")
    return encode_documents(docs.select("doc_id", "text"), read_model(model_path)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``n_tokens`` and ``decoded`` beside its columns, one row for each row.

    The ids are little-endian 32-bit integers in a row. Null texts count as
    empty. A column of ``docs`` that has one of these names is replaced.
    """
    new = StructType.fromDDL(NEW_COLUMNS)
    kept = [k for k, c in enumerate(docs.columns) if c.lower() not in new.names]
    schema = StructType([docs.schema.fields[k] for k in kept] + new.fields)
    return docs.mapInArrow(_encode_batches(model, docs.columns.index(text), kept), schema)

"""Quality rules on repetition: how much of a text lies inside repeated word runs and repeated lines.

Each text gets rolling hashes of its word n-grams for several lengths. A run of
words that occurs twice or more marks all of its words, and the characters in
marked words, over the characters in all words, are the coverage of that
length. Repeated lines are measured the same way. Natural prose stays far
below the limits; templates, loops of a generator and keyword stuffing do not.
Markup and table debris repeats its symbols instead, which has a limit per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.tables import free_name, give_back, read_table, remembered, texts

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

MEASURES = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("kept", pa.bool_()), ("dup_line_chars", pa.int64()), ("dup_ngram_chars", pa.list_(pa.int64())),
])
MEASURES_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, dup_line_chars long, dup_ngram_chars array<long>")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the filter.

    ``ngram_limits`` gives, for each n-gram length in words, the largest share
    of word characters that may lie inside repeated n-grams of that length.
    """

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_symbols_per_word: float = 0.10
    max_dup_line_share: float = 0.30
    ngram_limits: tuple[tuple[int, float], ...] = ((5, 0.50), (8, 0.45), (12, 0.45))


def _scrambled(ids: np.ndarray) -> np.ndarray:
    """Word numbers spread over 64 bits, so that sums of products do not collide by structure."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * HASH_BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_words(hashes: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie inside a window of ``length`` words whose hash occurs twice or more."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    starts = np.zeros(len(hashes), dtype=bool)
    starts[order[1:][same]] = True
    starts[order[:-1][same]] = True
    edge = np.zeros(n_words + 1, dtype=np.int64)
    at = np.flatnonzero(starts)
    edge[at] += 1
    edge[at + length] -= 1
    return np.cumsum(edge[:-1]) > 0


def _word_lengths(raw: bytes) -> np.ndarray:
    """Code points of each whitespace-separated word of a UTF-8 text."""
    data = np.frombuffer(raw, dtype=np.uint8)
    inside = ~IS_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    return np.add.reduceat((inside & ((data & 0xC0) != 0x80)).astype(np.int64), starts)


def measure(text: str, rules: RepetitionRules) -> dict:
    """All measures of one whole text and the verdict of the rules."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    lengths = _word_lengths(raw)
    word_chars = int(lengths.sum())

    seen: set[bytes] = set()
    n_dup_lines = dup_line_chars = 0
    for line in raw.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += int(_word_lengths(line).sum())
        elif line.strip():
            seen.add(line)

    numbers: dict[bytes, int] = {}
    codes = _scrambled(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n))
    limits = dict(rules.ngram_limits)
    n_repeat, covered = 0, dict.fromkeys(limits, 0)
    rolling = codes
    for length in range(2, min(n, max(3, *limits)) + 1):
        rolling = rolling[:-1] * HASH_BASE + codes[length - 1:]
        if length == 3 or length in limits:
            inside = repeated_words(rolling, length, n)
            if length == 3:
                n_repeat = int(inside.sum())
            if length in limits:
                covered[length] = int(lengths[inside].sum())

    failed = n < rules.min_words or 100 * n_repeat > rules.max_repeat_word_pct * n
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    kept = (not failed and n_symbols <= rules.max_symbols_per_word * n
            and dup_line_chars <= rules.max_dup_line_share * word_chars
            and all(covered[k] <= share * word_chars for k, share in limits.items()))
    return {"n_words": n, "word_chars": word_chars, "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat, "base_failed": failed, "kept": kept,
            "dup_line_chars": dup_line_chars, "dup_ngram_chars": [covered[k] for k in limits]}


def repetition_measures(text_col, rules: RepetitionRules = RepetitionRules()):
    """A struct column with every measure of a text column and the verdict ``kept``.

    A null text counts as an empty one: no words, so it fails the word minimum.
    """

    @F.arrow_udf(MEASURES_DDL)
    def measured(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        remembered("repetition", dict)
        for column in columns:
            yield pa.array([measure(t, rules) for t in texts(column)], type=MEASURES)
            del column
        give_back()

    return measured.asNondeterministic()(text_col)


def drop_repetitive(docs: DataFrame, text: str = "text", rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows whose text passes the rules, with the columns they came with.

    Every row is judged alone: repeated rows and ties get the same verdict, and
    an empty table gives an empty result.
    """
    verdict = free_name(docs, "verdict")
    return (docs.withColumn(verdict, repetition_measures(F.col(text), rules))
            .where(F.col(verdict)["kept"]).drop(verdict))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the keep verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", repetition_measures(F.col("text")).alias("m")).select("doc_id", "m.*")

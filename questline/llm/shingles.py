"""Word shingles of many texts at once, as 64-bit codes in numpy, and MinHash signatures over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\r\x0b\x0c"
SHINGLE_WORDS = 5
SLICE_BYTES = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value mixed so that all of its bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking value per byte: capital letters count as small ones, white space as nothing."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    values = scrambled((codes + np.uint64(1)) * BASE)
    values[list(SPACES)] = 0
    return values


BYTE_VALUES = _byte_values()


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets of consecutive rows, about ``limit`` bytes at a time.

    A text is never split, however long; a null row is an empty text.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code per word, and the number of words in each text."""
    n_texts = len(offsets) - 1
    values = BYTE_VALUES[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(n_texts, np.int64)
    spans = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(spans.max()), BASE, np.uint64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    codes = np.add.reduceat(values[starts[0]:] * powers[place], starts - starts[0])
    per_text = np.diff(np.searchsorted(starts, offsets))
    return scrambled(codes), per_text


def shingle_codes(codes: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of five words, and how many each text has.

    A text of one to four words is a single shingle; a text without words has none.
    """
    counts = np.where(per_text >= SHINGLE_WORDS, per_text - SHINGLE_WORDS + 1, np.minimum(per_text, 1))
    first_word = np.repeat(np.cumsum(per_text) - per_text, counts)
    inner = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    at, words = first_word + inner, np.repeat(np.minimum(per_text, SHINGLE_WORDS), counts)
    mixed = words.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        there = words > k
        mixed = mixed * BASE + np.where(there, codes[np.where(there, at + k, 0)], np.uint64(0))
    return scrambled(mixed), counts


def distinct_counts(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Number of distinct shingles of each text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((shingles, owner))
    s, o = shingles[order], owner[order]
    fresh = np.ones(len(s), bool)
    fresh[1:] = (s[1:] != s[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[fresh], minlength=len(counts))


def signatures(shingles: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """MinHash signatures, one row of ``size`` 32-bit values per text; texts without shingles get zeros."""
    out = np.zeros((len(counts), size), np.uint32)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        factors = scrambled(np.arange(1, size + 1, dtype=np.uint64) * BASE) | np.uint64(1)
        for k, factor in enumerate(factors):
            out[full, k] = np.minimum.reduceat(shingles * factor, starts) >> np.uint64(32)
    return out

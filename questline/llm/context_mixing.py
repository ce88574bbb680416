"""Text scores by logistic context mixing: the bits a strong compressor would need.

A text is read as symbols: each common word is one, a rarer word is spelled in
bytes between two marks, and an end follows the last word. White space only
parts words. Each symbol is a path of yes-or-no decisions through a code tree
that gives frequent symbols short paths. Several predictors guess every
decision: one knows only how often each branch is taken, the others count it
under hashed contexts, the last symbol and the last three. Their guesses are
combined in the logistic domain with weights picked by a gate, how many of the
contexts have an opinion, and refined block by block as the text is read on.

The counts cover every training document and are summed by slot across the
cluster. The gated weights are fitted on every training document too: guesses
are rounded to levels, one pass counts how often each combination of levels
occurs, and the fit runs on these counts. Both the number of slots and of words
with a symbol grow with the square root of the training words. Beside the model
the module gives the plain unigram score of the same text.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.shingles import BASE, SPACES, scrambled, text_slices
from questline.llm.tables import free_name, read_table, stored

# Symbols: the 256 bytes, then the end of a text, the marks around a spelled word, and the common words.
END, SPELL, SPELLED, WORDS = 256, 257, 258, 259
END_WORD = b""
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n of eight bytes
LONG_WORD = 64
LOOKUP_BITS = 16
ORDERS = (1, 3)
GUESSES = len(ORDERS) + 1
PIECE_SYMBOLS = 2048
SIDE_BY_SIDE = 32
SPREAD = np.uint32(0x9E3779B1)
HELD_IN_TASK = 500_000
CELLS = 1 << 14
LEAN = 50.0  # how firmly the fitted weights hold to equal shares
LEVELS = 121  # odd, so that the middle one stands for no opinion
LEVEL_ODDS = (0.1 * np.sinh(np.linspace(-5.7, 5.7, LEVELS))).round(6)
SURE = np.float32(40)


@dataclass(frozen=True)
class MixingRules:
    """Sizes and rates of the model.

    ``slots_per_root`` and ``words_per_root`` are how many slots each hashed
    context has, and how many words have a symbol of their own, for every unit
    of the square root of the training words; ``block`` is the number of
    decisions after which the weights are refined, at ``rate``, and
    ``common_words`` how many words travel to the executors with their counts.
    """

    slots_per_root: float = 50.0
    words_per_root: float = 6.0
    block: int = 512
    rate: float = 0.002
    common_words: int = 100_000

    def slot_bits(self, words: int) -> int:
        return max(10, round(np.log2(self.slots_per_root * max(1, words) ** 0.5)))


def code_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Paths of a Huffman tree: lengths and starts by symbol, then of all paths in a row the steps, levels and log odds."""
    size = len(counts)
    heap = [(int(n) + 1, s) for s, n in enumerate(counts)]
    heapq.heapify(heap)
    uses, parent, side = np.zeros(2 * size - 1), np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, np.uint32)
    for node in range(size, 2 * size - 1):
        pair = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (n, child) in enumerate(pair):
            uses[child], parent[child], side[child] = n, node, bit
        heapq.heappush(heap, (pair[0][0] + pair[1][0], node))
    symbols, at, steps = np.arange(size), np.arange(size), []
    while len(at):
        steps.append((symbols, at))
        on = parent[at] < 2 * size - 2
        symbols, at = symbols[on], parent[at[on]]
    owner = np.concatenate([s for s, _ in steps])
    taken = np.concatenate([a for _, a in steps])[np.argsort(owner, kind="stable")]
    lengths = np.bincount(owner, minlength=size)
    other = np.zeros(2 * size - 1)
    np.add.at(other, parent, uses)
    odds = np.log(uses[taken] / (other[parent[taken]] - uses[taken])).astype(np.float32)
    nodes = scrambled((parent[taken].astype(np.uint64) + np.uint64(1)) * BASE) >> np.uint64(32)
    path = np.empty(len(taken), [("node", np.uint32), ("bit", np.uint32)])  # side by side, to be fetched at once
    path["node"], path["bit"] = nodes, side[taken]
    return lengths, np.cumsum(lengths) - lengths, path, nearest_levels(odds), odds


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z as small letters."""
    return data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))


class Words:
    """The words of consecutive texts with small letters: starts and lengths in bytes, 64-bit codes, and how many each text has."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = lowered(data)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = (data != 32) & (data - np.uint8(9) > 4)
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = inside[heads]
        last = inside[:-1] & ~inside[1:]
        last[heads[1:] - 1] = inside[heads[1:] - 1]
        self.inside = inside[:-1]
        self.starts = np.flatnonzero(begins)
        self.sizes = np.flatnonzero(last) + 1 - self.starts
        self.per_text = np.diff(np.searchsorted(self.starts, offsets))
        self.codes = self._codes()

    def _codes(self) -> np.ndarray:
        """Words are read eight bytes at a time; the few very long ones get a digest."""
        eights = np.ndarray(len(self.data) + 1, "<u8", np.append(self.data, np.zeros(8, np.uint8)), strides=(1,))
        codes = self.sizes.astype(np.uint64)
        left, done = np.arange(len(codes)), 0
        while len(left) and done < LONG_WORD:
            part = eights[self.starts[left] + done] & FIRST_BYTES[np.minimum(self.sizes[left] - done, 8)]
            codes[left] = scrambled(codes[left] * BASE + part)
            done += 8
            left = left[self.sizes[left] > done]
        for k in left.tolist():
            word = self.data[self.starts[k]:self.starts[k] + self.sizes[k]]
            codes[k] = int.from_bytes(blake2b(word, digest_size=8).digest())
        return codes

    def tokens(self) -> pa.Array:
        """The words themselves, each text followed by an empty one for its end."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts] = 1
        edges[self.starts + self.sizes] -= 1
        letters = self.data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
        sizes = np.insert(self.sizes, np.cumsum(self.per_text), 0)
        ends = np.cumsum(np.concatenate([[0], sizes])).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(letters)])


class Alphabet:
    """The words with symbols of their own, found by their codes; any other word is spelled."""

    def __init__(self, words: list[bytes]):
        codes = Words(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])).codes
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        # Where to look for a code by its first bits: most words are told apart at the first look.
        self.first = np.searchsorted(self.codes, np.arange(1 << LOOKUP_BITS, dtype=np.uint64) << np.uint64(64 - LOOKUP_BITS))
        self.scrambled = scrambled((np.arange(WORDS + len(words), dtype=np.uint64) + np.uint64(1)) * BASE)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """The symbol of each word, 0 for words without one."""
        found = np.zeros(len(codes), np.uint32)
        if not len(self.codes):
            return found
        at, left = self.first.take((codes >> np.uint64(64 - LOOKUP_BITS)).astype(np.int64)), np.arange(len(codes))
        while len(left):
            there = self.codes.take(at, mode="clip")
            same = there == codes[left]
            found[left[same]] = WORDS + self.order.take(at[same])
            on = (there < codes[left]) & (at < len(self.codes) - 1)
            at, left = at[on] + 1, left[on]
        return found


def symbols_of(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet,
               words: Words | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of consecutive texts, each closed by an end, and the place of each symbol in its text."""
    words = words or Words(data, offsets)
    known = alphabet.symbols(words.codes)
    spelled = known == 0
    lengths = np.where(spelled, words.sizes + 2, 1)
    ends = np.cumsum(lengths)
    # An end follows the last word of each text, so every earlier text moves a word by one.
    texts = np.arange(len(words.per_text))
    text_ends = np.concatenate([[0], ends])[np.cumsum(words.per_text)] + texts
    places = ends - lengths + np.repeat(texts, words.per_text)
    size = int(text_ends[-1]) + 1 if len(text_ends) else 0
    symbols, letters = np.empty(size, np.uint32), np.ones(size, bool)
    known[spelled] = SPELL
    closed = places[spelled] + words.sizes[spelled] + 1
    for at, symbol in ((text_ends, END), (places, known), (closed, SPELLED)):
        symbols[at], letters[at] = symbol, False
    # Letters of spelled words stand in the same order in the texts and among the symbols.
    spans = np.diff(words.starts, append=len(data))
    within = np.zeros(len(data), bool)
    within[len(data) - int(spans.sum()):] = np.repeat(spelled, spans)
    symbols[letters] = words.data[within & words.inside]
    per_text_symbols = np.diff(text_ends, prepend=-1)
    return symbols, np.arange(size) - np.repeat(text_ends + 1 - per_text_symbols, per_text_symbols)


def context_hashes(symbols: np.ndarray, place: np.ndarray, alphabet: Alphabet) -> list[np.ndarray]:
    """For every symbol a hash of each context before it; none reaches into the text before."""
    codes, heads = alphabet.scrambled.take(symbols), np.flatnonzero(place == 0)
    rolling, out = np.zeros(len(symbols), np.uint64), []
    for back, factor in enumerate(np.cumprod(np.full(max(ORDERS), BASE, np.uint64)), 1):
        before = np.zeros(len(symbols), np.uint64)
        np.multiply(codes[:-back], factor, out=before[back:])
        for k in range(back):
            before[heads[heads < len(before) - k] + k] = 0
        rolling += before
        if back in ORDERS:
            out.append((rolling >> np.uint64(32)).astype(np.uint32))
    return out


class Decisions:
    """All decisions of consecutive texts, worked out a piece at a time so that the pieces stay in cache."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet, tree: tuple, slot_bits: int,
                 words: Words | None = None):
        self.lengths, self.starts, self.steps, _, _ = tree
        self.slot_bits = slot_bits
        self.symbols, place = symbols_of(data, offsets, alphabet, words)
        self.contexts = context_hashes(self.symbols, place, alphabet)
        steps = self.lengths.take(self.symbols)
        self.ends = np.cumsum(steps)
        self.per_text = np.add.reduceat(steps, np.flatnonzero(place == 0)) if len(steps) else steps

    def __len__(self) -> int:
        return int(self.ends[-1]) if len(self.ends) else 0

    def _cells(self, symbols: np.ndarray, contexts: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Path lengths of symbols, the steps taken in the tree, and under each numbered context the cells of the answers."""
        shift = np.uint32(31 - self.slot_bits)
        steps = self.lengths.take(symbols)
        at = np.repeat(self.starts.take(symbols) - (np.cumsum(steps) - steps), steps)
        at += np.arange(len(at))
        taken = self.steps.take(at, mode="clip")
        node, bits = taken["node"], taken["bit"]
        cells = []
        for k, context in contexts.items():
            cell = np.repeat(context, steps)
            cell ^= node
            cell *= SPREAD
            cell >>= shift
            cell ^= bits
            cell |= np.uint32(k << self.slot_bits + 1)
            cells.append(cell.astype(np.int64))
        return steps, at, cells

    def pieces(self) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """Place of the piece, the steps taken in the tree, and under each context the cell of the answer given.

        The two answers to one question have neighbouring cells, which differ in the last bit.
        """
        for low in range(0, len(self.symbols), PIECE_SYMBOLS):
            part = slice(low, low + PIECE_SYMBOLS)
            steps, at, cells = self._cells(self.symbols[part], {k: c[part] for k, c in enumerate(self.contexts)})
            yield int(self.ends[low] - steps[0]), at, cells

    def counted(self, *orders: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """How often decisions are met, their steps and cells under the numbered contexts, in no order.

        A symbol that follows the same context many times is worked out once.
        """
        keys = self.symbols.astype(np.uint64) << np.uint64(32) | self.contexts[orders[-1]]
        if len(orders) == 1:
            keys.sort()
            others = {}
        else:
            order = np.argsort(keys)
            keys, others = keys[order], {k: self.contexts[k][order] for k in orders[:-1]}
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        for other in others.values():
            fresh[1:] |= other[1:] != other[:-1]
        first = np.flatnonzero(fresh)
        times, keys = np.diff(first, append=len(keys)).astype(np.uint32), keys[first]
        contexts = {k: c[first] for k, c in others.items()} | {orders[-1]: keys.astype(np.uint32)}
        symbols = (keys >> np.uint64(32)).astype(np.uint32)
        for low in range(0, len(symbols), PIECE_SYMBOLS):
            part = slice(low, low + PIECE_SYMBOLS)
            steps, at, cells = self._cells(symbols[part], {k: c[part] for k, c in contexts.items()})
            yield np.repeat(times[part], steps), at, cells


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and ends, and of symbols as rows without a word."""
    words: Counter = Counter()
    symbols = np.zeros(END + 1, np.int64)

    def rows(keys: list, numbers: list, counts: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(keys, pa.binary()), pa.array(numbers, pa.int64()),
                                pa.array(counts, pa.int64())], names=["word", "symbol", "n"])

    for batch in batches:
        for data, offsets in text_slices(batch.column(0)):
            small = lowered(data)
            symbols[:END] += np.bincount(small, minlength=END)
            symbols[END] += len(offsets) - 1
            words[END_WORD] += len(offsets) - 1
            raw = small.tobytes()
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                words.update(raw[a:b].split())
            if len(words) > HELD_IN_TASK:
                yield rows(list(words), [None] * len(words), list(words.values()))
                words.clear()
    yield rows(list(words), [None] * len(words), list(words.values()))
    yield rows([None] * len(symbols), list(range(len(symbols))), symbols.tolist())


def _count_contexts(words: list[bytes], tree: tuple, slot_bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, alphabet = np.zeros(len(ORDERS) << slot_bits + 1, np.uint32), Alphabet(words)
        for batch in batches:
            for data, offsets in text_slices(batch.column(0), 1_000_000):
                found = Decisions(data, offsets, alphabet, tree, slot_bits)
                for k in range(len(ORDERS)):
                    for times, _, (own,) in found.counted(k):
                        np.add.at(held, own, times)
        yield from _used(held)
    return count


def _used(held: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The blocks of neighbouring cells that hold anything, each as packed counts."""
    for k in range(0, len(held), CELLS):
        part = held[k:k + CELLS]
        if part.any():
            yield pa.record_batch([pa.array([k]), pa.array([part.tobytes()], pa.binary())], names=["cell", "counts"])


def _added(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the blocks that begin at the same cell, of all that reach a task."""
    sums: dict[int, np.ndarray] = {}
    for batch in blocks:
        for cell, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_buffer(), np.uint32)
            sums[cell] = sums[cell] + part if cell in sums else part.astype(np.int64)
    for cell, part in sums.items():
        yield pa.record_batch([pa.array([cell]), pa.array([part.astype(np.float32).tobytes()], pa.binary())], names=["cell", "counts"])


def _summed(docs: DataFrame, text: str, count, size: int) -> np.ndarray:
    """Counts by cell over all texts; the driver gets one packed number for each of the ``size`` cells."""
    found = (docs.select(text).mapInArrow(count, "cell long, counts binary").repartition("cell")
             .mapInArrow(_added, "cell long, counts binary").toArrow())
    out = np.zeros(size, np.float32)
    for cell, counts in zip(found["cell"].to_pylist(), found["counts"]):
        part = np.frombuffer(counts.as_buffer(), np.float32)
        out[cell:cell + len(part)] = part
    return out


def guesses(counts: np.ndarray, own: int = 0) -> np.ndarray:
    """Log odds for the answer of each cell against its neighbour's; 0 where nothing speaks for either.

    ``own`` is taken out of the answer's count, for decisions that were counted themselves.
    """
    against = counts.reshape(-1, 2)[:, ::-1].ravel()
    return np.log((np.maximum(counts - np.float32(own), 0) + np.float32(0.4)) / (against + np.float32(0.4)))


def nearest_levels(odds: np.ndarray) -> np.ndarray:
    return np.searchsorted((LEVEL_ODDS[1:] + LEVEL_ODDS[:-1]) / 2, odds).astype(np.int32)


def opinions(odds: np.ndarray) -> np.ndarray:
    """The nearest level of each guess, where only a guess of exactly 0 gets the middle one: the gate counts the others."""
    found = nearest_levels(odds)
    return np.where(found == LEVELS // 2, found + np.sign(odds).astype(np.int32), found)


@dataclass(frozen=True)
class MixingModel:
    """Words with symbols, code tree, the guess of every cell, and the mixing weights of each gate."""

    words: list[bytes]
    tree: tuple
    slot_bits: int
    odds: np.ndarray
    weights: np.ndarray
    rules: MixingRules


def _count_levels(words: list[bytes], tree: tuple, slot_bits: int, by_cell: np.ndarray):
    """How often each combination of guesses, as levels, is met in a partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, alphabet = np.zeros(LEVELS ** GUESSES, np.uint32), Alphabet(words)
        by_step, small = tree[3], by_cell.astype(np.uint8)  # small enough to stay in cache
        for batch in batches:
            for data, offsets in text_slices(batch.column(0), 1_000_000):
                for times, at, cells in Decisions(data, offsets, alphabet, tree, slot_bits).counted(*range(len(ORDERS))):
                    code = by_step.take(at)
                    for own in cells:
                        code *= LEVELS
                        code += small.take(own, mode="clip")
                    np.add.at(held, code, times)
        yield from _used(held)

    return count


def fitted_weights(counts: np.ndarray, first_odds: np.ndarray = LEVEL_ODDS) -> np.ndarray:
    """Mixing weights by gate, from logistic regression on counted combinations of levels.

    Guesses are log odds for the answer that was given, so every row is a success.
    ``first_odds`` has the mean guess without context at each level, as its guesses are few and often met.
    """
    used = np.flatnonzero(counts)
    level = np.stack(np.unravel_index(used, (LEVELS,) * GUESSES), axis=1)
    x, n = LEVEL_ODDS[level], counts[used].astype(np.float64)
    x[:, 0] = first_odds[level[:, 0]]
    gate = np.count_nonzero(level[:, 1:] != LEVELS // 2, axis=1)
    weights = np.full((GUESSES, GUESSES), 1 / GUESSES)
    for g in range(GUESSES):
        rows, times, w = x[gate == g], n[gate == g], weights[g]

        def loss(w: np.ndarray) -> float:
            return times @ np.logaddexp(0, -rows @ w) + LEAN / 2 * np.sum((w - 1 / GUESSES) ** 2)

        moved = True
        while moved:
            miss = 1 / (1 + np.exp(np.clip(rows @ w, -500, 500)))
            slope = rows.T @ (times * miss) - LEAN * (w - 1 / GUESSES)
            step = np.linalg.solve(rows.T @ (rows * (times * miss * (1 - miss))[:, None]) + LEAN * np.eye(GUESSES), slope)
            while loss(w + step) > loss(w) and np.abs(step).max() > 1e-7:
                step /= 2
            moved = np.abs(step).max() > 1e-7
            w = w + step if moved else w
        weights[g] = w
    return weights.round(6)  # the order of summing shows in later digits


class Scorer:
    """Reads texts with a model."""

    def __init__(self, model: MixingModel):
        self.model = model
        self.odds = model.odds.astype(np.float32)
        self.weights = model.weights.astype(np.float32)
        self.alphabet = Alphabet(model.words)

    def log10_probabilities(self, data: np.ndarray, offsets: np.ndarray, words: Words | None = None) -> np.ndarray:
        """The log10 probability of each of consecutive texts, its end included."""
        block, rate = self.model.rules.block, np.float32(self.model.rules.rate)
        found = Decisions(data, offsets, self.alphabet, self.model.tree, self.model.slot_bits, words)
        rows = np.zeros((GUESSES + 1, len(found) + block), np.float32)  # guesses for the answer given, their gated mix
        for begin, at, cells in found.pieces():
            part = rows[:, begin:begin + len(at)]
            self.model.tree[4].take(at, out=part[0], mode="clip")
            for k, own in enumerate(cells, 1):
                self.odds.take(own, out=part[k], mode="clip")
            # Nearly always every context has an opinion; the other gates are then put right.
            np.dot(self.weights[-1], part[:GUESSES], out=part[GUESSES])
            silent = np.flatnonzero(np.multiply.reduce(part[1:GUESSES], axis=0) == 0)
            if len(silent):
                x = part[:GUESSES, silent]
                part[GUESSES, silent] = np.einsum("ji,ij->j", self.weights[np.count_nonzero(x[1:], axis=0)], x)

        # Texts of like length are read side by side, a block of each at a time, few enough to stay in cache.
        order = np.argsort(-found.per_text, kind="stable")
        begins, lengths = (np.cumsum(found.per_text) - found.per_text)[order], found.per_text[order]
        blocks = np.lib.stride_tricks.sliding_window_view(rows, block, axis=1)
        total = np.zeros(len(order))
        for first in range(0, len(order), SIDE_BY_SIDE):
            part = slice(first, first + SIDE_BY_SIDE)
            self._read(blocks, begins[part], lengths[part], block, rate, total[part])
        out = np.empty(len(order))
        out[order] = total / np.log(10)
        return out

    @staticmethod
    def _read(blocks: np.ndarray, at: np.ndarray, left: np.ndarray, block: int, rate: np.float32, total: np.ndarray) -> None:
        """Add to ``total`` the log probability of texts, the longest first, refining each one's weights block by block."""
        refined = np.zeros((len(at), 1, GUESSES), np.float32)
        while len(at):
            now = blocks[:, at]
            x, odds = now[:GUESSES], now[GUESSES]
            for row in np.flatnonzero(left < block).tolist():
                x[:, row, left[row]:], odds[row, left[row]:] = 0, SURE
            own = refined[:len(at)]
            odds += np.matmul(own, x.swapaxes(0, 1))[:, 0]
            np.clip(odds, -SURE, SURE, out=odds)
            against = np.exp(np.negative(odds, out=odds), out=odds)
            chance = 1 / (1 + against)
            against *= chance
            own[:, 0] += rate * np.vecdot(against, x).T
            total[:len(at)] += np.log(chance, out=chance).sum(axis=1, dtype=np.float64)
            going = int(np.count_nonzero(left > block))
            at, left = at[:going] + block, left[:going] - block


def train(docs: DataFrame, text: str = "text", rules: MixingRules = MixingRules()) -> tuple[MixingModel, DataFrame]:
    """The model of all texts of ``docs``, and the stored counts ``(word, n)`` of their words."""
    counted = stored(docs.select(text).mapInArrow(_count_words, "word binary, symbol long, n long")
                     .groupBy("word", "symbol").agg(F.sum("n").alias("n")), "words")
    worded = counted.where("word is not null").select("word", "n")
    total = worded.agg(F.sum("n")).first()[0] or 0
    common = (worded.where(F.length("word") > 0).orderBy(F.desc("n"), "word")
              .limit(int(rules.words_per_root * total ** 0.5)).collect())
    words = [bytes(w) for w, _ in common]
    histogram = np.zeros(WORDS + len(words))
    for symbol, n in counted.where("symbol is not null").select("symbol", "n").collect():
        histogram[symbol] = n
    for word, n in common:  # what is left are the bytes of spelled words
        np.subtract.at(histogram, np.frombuffer(word, np.uint8), n)
    histogram[list(SPACES)] = 0
    histogram[WORDS:] = [n for _, n in common]
    histogram[[SPELL, SPELLED]] = total - histogram[END] - histogram[WORDS:].sum()
    tree, bits = code_tree(histogram), rules.slot_bits(total)
    counts = _summed(docs, text, _count_contexts(words, tree, bits), len(ORDERS) << bits + 1)
    met = _summed(docs, text, _count_levels(words, tree, bits, opinions(guesses(counts, own=1))), LEVELS ** GUESSES)
    level, met_steps = tree[3], np.repeat(histogram + 1, tree[0])
    uses = np.bincount(level, met_steps, minlength=LEVELS)
    first_odds = np.bincount(level, met_steps * tree[4], minlength=LEVELS) / np.maximum(uses, 1)
    return MixingModel(words, tree, bits, guesses(counts).astype(np.float16), fitted_weights(met, first_odds), rules), worded


SCORED_TYPE = ("struct<score: double, n_bytes: long, n_tokens: long, n_common: long, common_logs: double, "
               "rare: array<binary>>")


def _score_udf(model: MixingModel, common: dict[bytes, float]):
    """Model score of each text, its words, the log counts of common words, and its rarer words."""

    @F.arrow_udf(SCORED_TYPE)
    def score(column: pa.Array) -> pa.Array:
        scorer, listed = Scorer(model), pa.array(common, pa.binary())
        log_counts = np.array([*common.values(), 0.0])  # the last for words that are not listed

        def scored(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
            words = Words(data, offsets)
            tokens, n_tokens = words.tokens(), words.per_text + 1
            found = pc.index_in(tokens, value_set=listed).fill_null(len(listed)).to_numpy()
            owner, rare = np.repeat(np.arange(len(n_tokens)), n_tokens), found == len(listed)
            n_rare = np.bincount(owner[rare], minlength=len(n_tokens))
            return pa.StructArray.from_arrays(
                [pa.array(scorer.log10_probabilities(data, offsets, words)), pa.array(np.diff(offsets)), pa.array(n_tokens),
                 pa.array(n_tokens - n_rare), pa.array(np.bincount(owner, log_counts[found], len(n_tokens)), pa.float64()),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32()),
                                          tokens.filter(pa.array(rare)))],
                names=["score", "n_bytes", "n_tokens", "n_common", "common_logs", "rare"])

        parts = [scored(*part) for part in text_slices(column, 1_000_000)]
        return pa.concat_arrays(parts or [scored(np.zeros(0, np.uint8), np.zeros(1, np.int64))])

    return score.asNondeterministic()


def score_texts(docs: DataFrame, model: MixingModel, words: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the model's score, the unigram score and their counts.

    Null and empty texts are scored as an end alone. Repeated rows get the same
    scores and all come back. A column that has the name of a result is replaced by it. Words common enough to be listed are looked up in
    place; the others meet their counts in a join, so no word's share of the
    corpus weighs on one task.
    """
    n, v = words.agg(F.sum("n"), F.count("*")).first()
    common = {bytes(w): float(np.log10(c + 1)) for w, c in
              words.orderBy(F.desc("n"), "word").limit(model.rules.common_words).collect()}
    row, m = free_name(docs, "scored_row"), free_name(docs, "scored_text")
    scored = stored(docs.withColumn(m, _score_udf(model, common)(F.col(text))).drop(text)
                    .withColumn(row, F.monotonically_increasing_id()), "scores")
    rare = (scored.select(F.col(row).alias("rare_row"), F.explode(f"{m}.rare").alias("word"))
            .join(words, "word", "left").groupBy("rare_row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs"), F.count("n").alias("known"))
            .select("rare_row", F.struct("logs", "known").alias("of_rare")))
    rare_row, of_rare = free_name(scored, "rare_row"), free_name(scored, "of_rare")
    tokens = F.col(f"{m}.n_tokens")
    base: Column = (F.col(f"{m}.common_logs") + F.coalesce(f"{of_rare}.logs", F.lit(0.0))
                    - tokens * F.log10(F.lit(float((n or 0) + v + 1))))
    own = {"n_tokens": tokens, "n_known": F.col(f"{m}.n_common") + F.coalesce(f"{of_rare}.known", F.lit(0)),
           "train_tokens": F.lit(n or 0).cast("long"), "base_score": base, "score": F.col(f"{m}.score"),
           "bits_per_byte": -F.col(f"{m}.score") * float(np.log2(10)) / F.greatest(F.col(f"{m}.n_bytes"), F.lit(1))}
    return scored.join(rare.toDF(rare_row, of_rare), F.col(row) == F.col(rare_row), "left").select(
        *(F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in own),
        *(value.alias(name) for name, value in own.items()))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document under models of the documents not held out, about a seventh of them."""
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    docs = docs.select("doc_id", (fold == 2).alias("held_out"), "text")
    model, words = train(docs.where(~F.col("held_out")))
    return score_texts(docs, model, words)

"""Documents that contain benchmark questions or answers, found in one scan with an Aho-Corasick automaton.

Documents and benchmark items are reduced to lower-case words. Every run of 13
item words (a shorter item as a whole) is one pattern, and the automaton over
all patterns reads each document once. Runs may overlap; a document word inside
any of them is hit, and the passages are reported in offsets of the original text.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from dataclasses import dataclass
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.tables import free_name, read_table, stored, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# One byte of UTF-8 to another: capitals to small letters, ASCII that belongs to no word to a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

FOUND = pa.struct([
    ("n_words", pa.int64()), ("items", pa.list_(pa.int64())),
    ("passages", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()),
                                     ("start", pa.int64()), ("end", pa.int64())]))),
])
FOUND_TYPE = ("struct<n_words: long, items: array<long>, "
              "passages: array<struct<first: long, last: long, start: long, end: long>>>")


@dataclass(frozen=True)
class OverlapRules:
    """Words per pattern, the share of hit words that contaminates, and benchmark words per automaton."""

    window: int = 13
    min_hit_share_pct: int = 5
    words_per_automaton: int = 500_000


def normal_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(NORMAL).split()


class Patterns:
    """The automaton over all windows of some benchmark items, built on first use in each Python process."""

    _built: tuple[str, object] = ("", None)

    def __init__(self, key: str, items: list[tuple[int | None, str]], window: int):
        self.key, self.items, self.window = key, items, window

    def automaton(self) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
        if Patterns._built[0] != self.key:
            numbers: dict[bytes, int] = {}
            owners = defaultdict(set)
            for item, text in self.items:
                codes = tuple(numbers.setdefault(w, len(numbers) + 1) for w in normal_words(text))
                for k in range(max(1, len(codes) - self.window + 1) if codes else 0):
                    owners[codes[k:k + self.window]].add(item)
            machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for pattern, found in owners.items():
                machine.add_word(pattern, (len(pattern), found))
            machine.make_automaton()
            Patterns._built = (self.key, (numbers, machine if owners else None))
        return Patterns._built[1]

    def search(self, text: str) -> tuple[int, set, list[tuple[int, int]]]:
        """Words in the text, items found, and merged runs of hit words (last word included)."""
        numbers, machine = self.automaton()
        words = normal_words(text)
        items: set = set()
        runs: list[tuple[int, int]] = []
        if machine is not None and words:
            for last, (length, found) in machine.iter(tuple(map(numbers.get, words, repeat(0)))):
                items |= found
                runs.append((last - length + 1, last))
        return len(words), items, merged(runs)


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining runs as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _search_udf(patterns: Patterns):
    @F.arrow_udf(FOUND_TYPE)
    def search(column: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, earlier in zip(texts(column), before):
            n_words, items, runs = patterns.search(text)
            earlier = earlier.as_py()
            if earlier:
                items |= set(earlier["items"])
                runs = merged(runs + [(p["first"], p["last"]) for p in earlier["passages"]])
            places = [m.span() for m in WORD.finditer(text)] if runs else []
            out.append({"n_words": n_words, "items": sorted(items - {None}),
                        "passages": [{"first": a, "last": b, "start": places[a][0], "end": places[b][1]}
                                     for a, b in runs]})
        return pa.array(out, type=FOUND)

    return search.asNondeterministic()


def _parts(benchmark: DataFrame, item_id: str, text: str, rules: OverlapRules) -> list[Patterns]:
    """The benchmark's items in parts that one automaton can hold; mostly a single part."""
    parts, held, size = [], [], 0
    for item, words in benchmark.select(F.col(item_id).cast("long"), F.col(text)).dropDuplicates().toLocalIterator():
        if words:
            held.append((item, words))
            size += len(words.split())
        if size >= rules.words_per_automaton:
            parts, held, size = parts + [held], [], 0
    return [Patterns(uuid.uuid4().hex, part, rules.window) for part in parts + [held] * bool(held or not parts)]


def with_overlap(docs: DataFrame, benchmark: DataFrame, found: str, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", rules: OverlapRules = OverlapRules()) -> DataFrame:
    """``docs`` with a struct column ``found``: word count, items and passages found, and the verdict.

    Null and empty texts have no words and no hits. Repeated items count as one,
    an item without words is never found, and an item without an id marks words
    but is not listed. A benchmark too large for one automaton is searched part
    by part, with the result so far stored in between.
    """
    parts = _parts(benchmark, item_id, item_text, rules)
    out = docs.withColumn(found, F.lit(None).cast(FOUND_TYPE))
    for k, part in enumerate(parts):
        out = out.withColumn(found, _search_udf(part)(F.col(text), F.col(found)))
        if k + 1 < len(parts):
            out = stored(out, "overlap")
    hit = F.aggregate(F.col(found)["passages"], F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
    out = out.withColumn(found, F.col(found).withField("n_hit", hit))
    n_hit, n_words = F.col(found)["n_hit"], F.col(found)["n_words"]
    return out.withColumn(found, F.col(found).withField(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rules.min_hit_share_pct * n_words)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()) -> DataFrame:
    """The documents that are not contaminated, with the columns they came with."""
    found = free_name(docs, "found")
    return with_overlap(docs, benchmark, found, rules=rules).where(~F.col(found)["contaminated"]).drop(found)


def document_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every document, and whether they contaminate it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_overlap(docs, read_table(spark, folder, "benchmark"), "found").select("doc_id", "found.*")
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), "contaminated", "passages")

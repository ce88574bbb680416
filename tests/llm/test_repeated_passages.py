"""Repeated passages against a search of every window, on texts made up for the test."""

import random

import numpy as np
import pytest

from questline.llm import repeated_passages
from questline.llm.repeated_passages import PassageRules, previous_smaller, repeated_windows, without_repeats

random.seed(11)


def letters(n, alphabet="abcdefghij é"):
    return "".join(random.choice(alphabet) for _ in range(n))


SHARED = [letters(n) for n in (30, 45, 70, 400)]
TEXTS = ([None, "", "short", "a" * 300, "ab" * 40, "ab" * 40, "-" * 29 + "x", letters(3000)]
         + [letters(random.randrange(60)) + random.choice(SHARED) + letters(random.randrange(60)) for _ in range(60)]
         + [SHARED[3]] * 5 + [SHARED[3][:200] + "!" + SHARED[3][201:], letters(50) + "z" * 90 + letters(50)])


def left_by_brute_force(texts, length, keep_first):
    """The bytes of each text outside windows that are found before or, unless the first copy stays, anywhere else."""
    data = [(t or "").encode() for t in texts]
    places = {}
    for row, text in enumerate(data):
        for k in range(len(text) - length + 1):
            places.setdefault(text[k:k + length], []).append((row, k))
    gone = [np.zeros(len(text), bool) for text in data]
    for found in places.values():
        for row, k in (found[1:] if keep_first else found if len(found) > 1 else []):
            gone[row][k:k + length] = True
    return [bytes(b for b, g in zip(text, cut) if not g) for text, cut in zip(data, gone)]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("bytes_per_anchor", [2_000_000, 300])
def test_what_is_left_equals_brute_force(spark, monkeypatch, keep_first, bytes_per_anchor):
    monkeypatch.setattr(repeated_passages, "CHUNK", 1000)
    rules = PassageRules(length=40, anchor=12, keep_first=keep_first, bytes_in_order=2000,
                         bytes_per_anchor=bytes_per_anchor)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    found = {r.id: r for r in without_repeats(docs, rules=rules).collect()}
    assert [bytes(found[k].kept) for k in range(len(TEXTS))] == left_by_brute_force(TEXTS, 40, keep_first)
    for row in found.values():
        assert row.n_bytes == len(row.kept) + sum(s.end - s.start for s in row.spans)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_an_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "x" * 250, 5, 6)], "doc_id long, text string, row long, kept long")
    assert without_repeats(rows).select("n_bytes", "kept").collect()[0] == (250, b"")
    assert without_repeats(rows.limit(0)).collect() == []


def test_previous_smaller_values():
    values = np.array([random.randrange(50) for _ in range(500)])
    expected = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(len(values))]
    assert previous_smaller(values).tolist() == expected

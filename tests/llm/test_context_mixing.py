"""Scores, unigram scores and fitted weights against plain counts, on texts made up for the test."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from questline.llm.context_mixing import (
    END, GUESSES, LEAN, ORDERS, SPELL, SPELLED, WORDS, Alphabet, Decisions, MixingRules, Scorer, Words, code_tree, guesses,
    score_texts, symbols_of, train)
from questline.llm.shingles import text_slices

random = Random(9)
NEXT = {f"w{k}": [f"w{random.randrange(300)}" for _ in range(4)] for k in range(300)}


def chain(n):
    """Words that each depend on the one before."""
    words = [random.choice(list(NEXT))]
    while len(words) < n:
        words.append(random.choice(NEXT[words[-1]]))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    return [None, "", " \n", "Été W1 w1", "x" * 3000] + [chain(random.randrange(20, 400)) for _ in range(200)]


@pytest.fixture(scope="module")
def trained(spark, texts):
    return train(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_unigram_scores_equal_a_plain_count(spark, texts, trained):
    few = spark.createDataFrame([(k, t, 5, 6) for k, t in enumerate(texts + ["never seen w1", texts[7]])],
                                "doc_id long, text string, row long, m long")
    model, words = trained
    counts = Counter(w for t in texts for w in [*(t or "").encode().lower().split(), b""])
    found = score_texts(few, model, words).orderBy("doc_id").collect()
    assert len(found) == len(texts) + 2 and found[7].score == pytest.approx(found[-1].score)
    for row, text in zip(found, texts + ["never seen w1", texts[7]]):
        own = [*(text or "").encode().lower().split(), b""]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
        assert (row.row, row.m, row.n_tokens, row.n_known) == (5, 6, len(own), sum(w in counts for w in own))
        assert row.train_tokens == counts.total() and row.score < 0
        assert row.base_score == pytest.approx(base)


def test_weights_equal_a_fit_on_every_single_decision(texts, trained, spark):
    model, _ = trained
    column = spark.createDataFrame([(t,) for t in texts], "text string").toArrow()["text"].combine_chunks()
    found = [(at, cells) for data, offsets in text_slices(column)
             for _, at, cells in Decisions(data, offsets, Alphabet(model.words), model.tree, model.slot_bits).pieces()]
    counts = np.bincount(np.concatenate([c for _, cells in found for c in cells]),
                         minlength=len(ORDERS) << model.slot_bits + 1).astype(np.float32)
    odds = guesses(counts, own=1)
    x = np.concatenate([np.stack([model.tree[4][at], *(odds[c] for c in cells)], axis=1) for at, cells in found])
    gate = np.count_nonzero(x[:, 1:], axis=1)
    for g in range(GUESSES):
        rows, w = x[gate == g].astype(float), model.weights[g]
        miss = 1 / (1 + np.exp(rows @ w))
        slope = rows.T @ miss - LEAN * (w - 1 / GUESSES)
        step = np.linalg.solve(rows.T @ (rows * (miss * (1 - miss))[:, None]) + LEAN * np.eye(GUESSES), slope)
        assert np.abs(step).max() < 0.01  # the fit on rounded guesses is that close to the exact one


def test_contexts_and_refinement_help_on_held_out_texts(spark, trained):
    model, words = trained
    docs = spark.createDataFrame([(chain(300),) for _ in range(30)], "text string")

    def bits(weights=model.weights, rules=MixingRules()):
        one = type(model)(model.words, model.tree, model.slot_bits, model.odds, weights, rules)
        return score_texts(docs, one, words).agg(F.avg("bits_per_byte")).first()[0]

    alone = np.zeros((GUESSES, GUESSES))
    alone[:, 0] = 1
    assert bits() < 0.7 * bits(alone, MixingRules(rate=0.0))


def test_a_long_text_scores_the_same_alone_and_beside_others(trained):
    scorer = Scorer(trained[0])
    long, short = chain(5000).encode(), chain(10).encode()

    def scores(*parts):
        return scorer.log10_probabilities(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))

    assert scores(short, long, b"", short)[1] == pytest.approx(scores(long)[0], rel=1e-6)
    assert scores(short, long, b"", short)[3] == pytest.approx(scores(short)[0], rel=1e-6)


def test_an_empty_table_trains_a_model_that_scores(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model, words = train(none)
    assert score_texts(none, model, words).collect() == []
    assert score_texts(spark.createDataFrame([(1, "a b")], none.schema), model, words).first().n_known == 0


def test_symbols_equal_those_of_a_word_by_word_reading():
    words = [b"w1", "été".encode(), b"a"]
    parts = [b"", b"W1 zz  a", " é été".encode(), b"a", b"a ", b"\n", b"w1", b""]
    symbols, place = symbols_of(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]), Alphabet(words))
    expected = []
    for part in parts:
        own = [[WORDS + words.index(w)] if w in words else [SPELL, *w, SPELLED] for w in part.lower().split()]
        expected.append([*sum(own, []), END])
    assert symbols.tolist() == sum(expected, [])
    assert place.tolist() == [k for own in expected for k in range(len(own))]


def test_common_symbols_have_short_paths():
    lengths, *_ = code_tree(np.array([100, 1, 1, 50, 10]))
    assert lengths.tolist()[0] == 1 and sum(2.0 ** -lengths) == 1


def test_decisions_met_often_are_worked_out_once_and_counted_in_full(trained):
    model, _ = trained
    parts = [b"", b"W1 zz  a\x00", b"a" * 200, b"w1 w2 w1 w2 w1", b"w1 w2 w1 w2 w1"] * 3
    found = Decisions(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]),
                      Alphabet(model.words), model.tree, model.slot_bits)
    every = Counter(row for _, at, cells in found.pieces() for row in zip(at.tolist(), *(c.tolist() for c in cells)))
    grouped, worked_out = Counter(), 0
    for times, at, cells in found.counted(*range(len(ORDERS))):
        worked_out += len(at)
        for n, *row in zip(times.tolist(), at.tolist(), *(c.tolist() for c in cells)):
            grouped[tuple(row)] += n
    assert grouped == every and worked_out < len(found) / 2


def test_words_are_those_of_a_plain_split():
    parts = [b"", b"Ab  cd\n", "É".encode() + b"x" * 70 + b" " + b"x" * 71, b"a\x00", b"a", b"\t", b"ab"]
    words = Words(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    expected = [part.lower().split() for part in parts]
    assert words.tokens().to_pylist() == sum(([*own, b""] for own in expected), [])
    codes = dict(zip(sum(expected, []), words.codes.tolist()))
    assert len(set(codes.values())) == len(codes) and words.codes[0] == words.codes[-1]

"""Resampling weights and draws against a plain count, on texts made up for the test."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from questline.llm.target_resampling import ResamplingRules, draw_documents, resampled

random.seed(3)
WORDS = [f"w{k}" for k in range(60)] + ["é", "Ünï", "中文"]


def runs(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_weights_scores_and_ranks_equal_a_plain_count(spark):
    rules = ResamplingRules(buckets=50, draw_pct=30)
    texts = [None, "", "--", "One"] + [", ".join(random.choices(WORDS, k=random.randrange(10, 60))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, texts[8])]
    target = [" ".join(random.choices(WORDS[:12], k=40)) for _ in range(5)] + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), rules=rules).collect()

    def counts(texts):
        return Counter(crc32(r.encode()) % 50 for t in texts for r in runs(t)[1])

    s, t = counts(t for _, t in rows), counts(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
            for b in range(50)}
    expected = []
    for doc_id, text in rows:
        n_words, found = runs(text)
        weight = sum(gain[crc32(r.encode()) % 50] for r in found)
        noise = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))
        expected.append((doc_id, n_words, len(found), weight, score))
    enough = sorted((-e[4], e[0] is None, e[0]) for e in expected if e[1] >= 20)
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, expected))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(enough) * 30 // 100 + 1))
    assert [(-r.score, r.id is None, r.id) for r in drawn] == enough[:len(drawn)]


def test_drawn_documents_keep_their_columns_and_an_empty_table_draws_none(spark):
    docs = spark.createDataFrame([(k, "a b c d " * 6, k) for k in range(20)], "doc_id long, text string, place long")
    target = docs.select("text")
    assert draw_documents(docs, target, rules=ResamplingRules(draw_pct=10)).columns == docs.columns
    assert draw_documents(docs, target, rules=ResamplingRules(draw_pct=10)).count() == 2
    assert draw_documents(docs.limit(0), target).count() == 0

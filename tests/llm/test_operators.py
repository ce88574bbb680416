"""The corpus operators on small rows made up for the tests, odd ones included."""

import random
import re

import numpy as np

from questline.llm.benchmark_overlap import drop_contaminated, normal_words, with_overlap
from questline.llm.dom import read_html
from questline.llm.main_text import Trees, block_text, describe, kept_elements
from questline.llm.near_duplicates import near_duplicate_groups, shingle_set
from questline.llm.page_language import HIDDEN
from questline.llm.repetition import RepetitionRules, measure
from questline.llm.secrets import KINDS, find_secrets
from questline.llm.site_lines import BoilerplateRules, without_boilerplate

random.seed(5)
WORDS = [f"w{k}" for k in range(400)]


def prose(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def changed(text, count, mark):
    """The text with ``count`` of its words replaced by words that no other text has."""
    words = text.split()
    for k, at in enumerate(random.sample(range(len(words)), count)):
        words[at] = f"changed{mark}x{k}"
    return " ".join(words)


def groups_by_brute_force(texts):
    sets = [shingle_set(t or "") for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = list(range(len(texts))), None
    while group != before:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return dict(enumerate(group))


def test_near_duplicates_match_brute_force(spark):
    texts = [None, "", "one two", "ONE  two", "\n"] + [prose(120) for _ in range(6)]
    texts += [changed(texts[6], k % 7, k) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: r.component_id for r in near_duplicate_groups(docs).collect()} == groups_by_brute_force(texts)


def test_families_that_share_passages_stay_apart_and_lose_no_link(spark):
    shared, texts = prose(100), []
    for family in range(2):
        base = shared + " " + prose(30)
        texts += [changed(base, k % 6, f"{family}y{k}") for k in range(40)]
    # Linked only to a text that is itself too far from the middle of its family.
    texts += [changed(texts[5], 2, "z"), changed(texts[45], 2, "zz")]
    random.shuffle(texts)
    expected = groups_by_brute_force(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: r.component_id for r in near_duplicate_groups(docs).collect()} == expected
    assert 2 < len(set(expected.values())) < len(texts)


def test_benchmark_words_match_brute_force(spark):
    items = [(1, prose(30)), (2, "short item here"), (3, None), (4, "")]
    first = items[0][1].split()
    texts = [None, "", prose(80), prose(40) + " " + " ".join(first[3:18]).upper() + "; " + prose(20),
             "A Short, item--here!", " ".join(first[:12])]
    windows = []
    for _, text in items:
        words = normal_words(text or "")
        windows += [words[k:k + 13] for k in range(max(1, len(words) - 12))] if words else []
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in with_overlap(docs, bench, "found").collect():
        words = normal_words(row.text or "")
        hit = {k + j for w in windows for k in range(len(words)) if words[k:k + len(w)] == w for j in range(len(w))}
        assert (row.found.n_words, row.found.n_hit) == (len(words), len(hit))
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {0, 1, 2, 5}


def test_secrets_and_linked_parts(spark):
    # All credentials here are made up for the test.
    bare = "aB3" * 12
    texts = [None, "", "PASSWORD = 'abcdef1' token=abc", f"user: alice {bare}", f"only {bare}", "user: alice"]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    found = {(r.id, KINDS[r.kind].name, texts[r.id][r.start:r.end]) for r in find_secrets(docs).collect()}
    assert found == {(2, "assign", "PASSWORD = 'abcdef1"), (3, "account", "user: alice"), (3, "bare", bare)}


def test_boilerplate_goes_and_the_rest_stays(spark):
    rows = [("h", f"menu\n{prose(20)}") for _ in range(10)] + [("h", None), ("h", ""), (None, "menu\nalone")]
    kept = without_boilerplate(spark.createDataFrame(rows, "source string, text string")).collect()
    assert len(kept) == len(rows)
    assert sum("menu" in (r.text or "") for r in kept) == 1


def test_boilerplate_goes_from_short_pages_and_near_copies_keep_their_prose(spark):
    common, copied = ["menu", "a notice to all readers", "footer"], [prose(12) for _ in range(8)]
    long = [[prose(12) for _ in range(6)] for _ in range(12)]
    short = [[f"news {k}"] for k in range(5)]
    copies = [copied[:k] + [f"changed {k}"] + copied[k + 1:] for k in range(8)]
    rows = [("h", "\n".join(common + own)) for own in long + short + copies]
    kept = without_boilerplate(spark.createDataFrame(rows, "source string, text string")).collect()
    assert sorted(r.text for r in kept) == sorted("\n".join(own) for own in long + short + copies)


def test_a_host_of_short_pages_loses_its_menu_and_near_copies_keep_their_prose(spark):
    menu = ["Home | News | Shop | Contact", "All rights reserved by the publisher"]
    own = [prose(9) for _ in range(100)]
    base = [prose(10) for _ in range(12)]
    copies = ["\n".join(base[:k] + [changed(base[k], 1, k)] + base[k + 1:]) for k in range(12)]
    rows = [("short", "\n".join([menu[0], line, menu[1]])) for line in own] + [("copied", text) for text in copies]
    rows += [("copied", prose(30)) for _ in range(3)]
    kept = without_boilerplate(spark.createDataFrame(rows, "source string, text string")).collect()
    assert sorted(r.text for r in kept if r.source == "short") == sorted(own)
    assert sorted(r.text for r in kept if r.source == "copied") == sorted(t for s, t in rows if s == "copied")


def test_line_frequencies_match_a_plain_count(spark):
    lines = [prose(6) for _ in range(30)]
    texts = ["\n".join(random.sample(lines, 2) + [prose(25) for _ in range(3)]) for _ in range(150)]
    found = {line: sum(line in t.split("\n") for t in texts) for line in lines}
    rules = BoilerplateRules(ratio=0.07)
    expected = ["\n".join(x for x in t.split("\n") if found.get(x, 0) <= 0.07 * len(texts)) for t in texts]
    docs = spark.createDataFrame([("h", t, 1, 2) for t in texts * 2], "source string, text string, lines int, id int")
    kept = without_boilerplate(docs, rules=rules)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(expected * 2) and expected != texts
    assert without_boilerplate(docs.limit(0)).collect() == []


def test_repetition_measures():
    rules = RepetitionRules()
    assert measure("", rules)["base_failed"] and not measure("a b c " * 40, rules)["kept"]
    clean = " ".join(WORDS[:80]) + "\né é"
    got = measure(clean, rules)
    assert got["kept"] and got["word_chars"] == len(re.sub(r"\s", "", clean)) and got["n_repeat_words"] == 0


def test_main_text_cuts_whole_subtrees():
    page = ('<nav><p>menu</p></nav><main><h1>T &amp; U</h1><p>one<br>two <b>th</b>ree<div class="comments"><p>me too</p>'
            "</div></main><footer>end</footer><p cut")
    elements = read_html(page)
    kept = kept_elements(elements, Trees([], []).content_odds(describe(elements)))
    assert block_text(elements, kept) == "T & U\none two three"
    assert all(kept[e.parent] for e, k in zip(elements[1:], np.array(kept)[1:]) if k)


def test_a_head_without_end_tag_hides_no_text():
    head = ("<html><head><meta charset=utf-8><title>name</title><style>p {}</style>"
            "<noscript><img src=x></noscript>")
    for rest in ("<body><p>one<p>two", "<p>one<p>two", "one<p>two", "</head><body><p>one</p><p>two</p></body>"):
        elements = read_html(head + rest)
        assert block_text(elements, np.ones(len(elements), bool)) == "one\ntwo"
        assert HIDDEN.sub(" ", head + rest).split() == ["one", "two"]

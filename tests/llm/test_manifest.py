"""The manifest against a tree built whole in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from questline.llm.manifest import folded, manifest, record_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_proofs(leaves):
    """The root, and for each leaf the digests beside its path from the leaf up."""
    proofs, at, row = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(row) > 1:
        for k, place in enumerate(at):
            proofs[k] += row[place ^ 1:(place ^ 1) + 1]
        at, row = [k // 2 for k in at], [h(*row[k:k + 2]) for k in range(0, len(row), 2)]
    return row[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_roots_and_proofs_equal_a_whole_tree(spark, levels):
    rows = [(k, None if k % 9 == 0 else "dé" if k % 2 else "en", f"text {k}" if k % 5 else None) for k in range(37)]
    rows += [(100, "one", "alone"), (None, "en", "no id"), (4, "en", "text 4")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit(1))
    leaf = record_digest(F.col("doc_id"), F.col("text"))
    forged = F.when(F.col("doc_id") == 7, F.sha2(F.lit("forged").cast("binary"), 256)).otherwise(leaf)
    found = manifest(docs, F.col("doc_id"), F.col("lang"), leaf, forged, levels).collect()

    def spelled(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for doc_id, lang, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(lang, []).append((doc_id, h(spelled(doc_id), spelled(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: root_and_proofs([leaf for _, leaf in groups[lang]]) for lang in order}
    root, outer = root_and_proofs([trees[lang][0] for lang in order])
    expected = sorted((str(doc_id), leaf, trees[lang][0], root, "".join(own + outer[k]))
                      for k, lang in enumerate(order) for (doc_id, leaf), own in zip(groups[lang], trees[lang][1]))
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof.translate(str.maketrans("", "", "<>=")))
                  for r in found) == expected
    assert {r.id for r in found if r.folded_root != root} == {"7"}
    assert all(folded(r.leaf, r.proof) == root for r in found)


def test_an_empty_table_has_no_leaves(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    assert manifest(docs, F.col("doc_id"), F.col("lang"), record_digest(F.col("doc_id"))).collect() == []

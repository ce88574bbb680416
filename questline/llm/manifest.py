"""A manifest of a dataset as a Merkle tree: one digest vouches for all rows, a short proof for each.

The rows of each group, in the order of their ids, are the leaves of a binary
tree of digests, and the roots of the groups are the leaves of a last one. A
tree is built from superblocks: aligned runs of leaves that one task reduces to
a single node, whose nodes form superblocks again until one node is left. On the
way back every superblock is cogrouped with the path from its own node to the
root. There the leaves are reduced once more, each takes the digests beside its
path as its proof, and the proof is folded to the root it leads to.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.order import numbered
from questline.llm.tables import read_table, stored

# Steps of a proof: a digest to the left of the path, one to its right, or none on this level.
LEFT, RIGHT, ALONE = "<", ">", "="
LEVELS = 12  # a superblock has two to this power of nodes


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduced(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes and each level above them, so many levels or, with None, up to a single node."""
    rows = [nodes]
    while len(rows[-1]) > 1 if levels is None else len(rows) <= levels:
        last = rows[-1]
        rows.append([digest("".join(last[k:k + 2])) for k in range(0, len(last), 2)])
    return rows


def steps_from(rows: list[list[str]], at: int) -> str:
    """The proof of node ``at`` within its superblock."""
    out = []
    for row in rows[:-1]:
        beside = at ^ 1
        out.append(ALONE if beside >= len(row) else (LEFT if beside < at else RIGHT) + row[beside])
        at >>= 1
    return "".join(out)


def folded(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    at = 0
    while at < len(proof):
        side, beside = proof[at], proof[at + 1:at + 65]
        if side == ALONE:
            leaf, at = digest(leaf), at + 1
        else:
            leaf, at = digest(beside + leaf if side == LEFT else leaf + beside), at + 65
    return leaf


def _levels_of(size: int, levels: int) -> int | None:
    """Levels to reduce in a superblock of a tree with ``size`` nodes: a tree that fits in one goes to its root."""
    return None if size <= 1 << levels else levels


def _superblocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``(tree, at, size, node)``: each superblock of the nodes as one node of the next round."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        top = reduced(rows.sort_values("at")["node"].tolist(), _levels_of(size, levels))[-1][0]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size >> levels)], "node": [top]})

    return (nodes.select("tree", "at", "size", "node").groupBy("tree", F.shiftright("at", levels).alias("block"))
            .applyInPandas(reduce, "tree string, at long, size long, node string"))


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the nodes of their superblocks, and so on until every tree is down to its root."""
    size, rounds = nodes.agg(F.max("size")).first()[0] or 0, [nodes]
    while size > 1:
        rounds.append(stored(_superblocks(rounds[-1], levels), "superblocks"))
        size = -(-size >> levels)
    return rounds


def _with_proofs(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """``(tree, at, id, node, proof, subroot, folded)`` of all nodes.

    ``outer`` has ``(tree, at, proof, subroot)`` of the superblocks' own nodes. A
    node is folded from ``claimed``, the digest that its row has when it is checked.
    """

    def finish(inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("at")
        rows = reduced(inner["node"].tolist(), _levels_of(int(inner["size"].iloc[0]), levels))
        rest = above["proof"].iloc[0]
        proofs = [steps_from(rows, k) + rest for k in range(len(inner))]
        return pd.DataFrame({"tree": inner["tree"], "at": inner["at"], "id": inner["id"], "node": inner["node"],
                             "proof": proofs, "subroot": above["subroot"].iloc[0],
                             "folded": [folded(*pair) for pair in zip(inner["claimed"], proofs)]})

    blocks = nodes.select("tree", "at", "size", "id", "node", "claimed", F.shiftright("at", levels).alias("block"))
    return (blocks.groupBy("tree", "block")
            .cogroup(outer.select("tree", F.col("at").alias("block"), "proof", "subroot").groupBy("tree", "block"))
            .applyInPandas(finish, "tree string, at long, id string, node string, proof string, subroot string, "
                                   "folded string"))


def _proven(rounds: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """The first round's nodes with their proofs, led down from ``outer``, those of the trees' roots."""
    for nodes in reversed(rounds[1:-1]):
        own = nodes.withColumns({"id": F.lit(None).cast("string"), "claimed": F.col("node")})
        outer = stored(_with_proofs(own, outer, levels), "outer-proofs")
    return _with_proofs(rounds[0], outer, levels)


def record_digest(*fields: Column) -> Column:
    """The digest of a row: each field with its length in bytes before it, a null as a dash."""
    def spelled(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, fields)).cast("binary"), 256)


def manifest(rows: DataFrame, id_col: Column, group: Column, leaf: Column, claimed: Column | None = None,
             levels: int = LEVELS) -> DataFrame:
    """``(id, leaf, subroot, root, proof, folded_root)`` for every row.

    ``leaf`` is the digest of the row as the manifest records it and ``claimed``
    that of the row as presented, by default the same; ``folded_root`` differs
    from ``root`` where the two do. Groups follow each other by their bytes, a
    null group first. Within a group rows go by id, a null id first, rows of one
    id by their digest; repeated rows are leaves of their own. An empty table
    gives no rows. Only digests are moved, never the rows themselves.
    """
    claimed = leaf if claimed is None else claimed
    leaves = rows.select(F.coalesce(F.concat(F.lit("1"), group.cast("string")), F.lit("0")).alias("tree"),
                         id_col.alias("number"), id_col.cast("string").alias("id"),
                         leaf.alias("node"), claimed.alias("claimed"))
    leaves = stored(numbered(leaves, [F.col("number"), F.col("node"), F.col("claimed")], "at", within="tree",
                             size="size").drop("number"), "leaves")
    rounds = _rounds(leaves, levels)
    subroots = rounds[-1].select("tree", "node")
    one_tree = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node",
                                        F.col("node").alias("claimed")), [F.col("id")], "at", within="tree", size="size")
    top = _rounds(stored(one_tree, "subroots"), levels)
    root = top[-1].select("tree", F.lit(0).cast("long").alias("at"), F.lit("").alias("proof"),
                          F.col("node").alias("subroot"))
    of_groups = stored(_proven(top, root, levels), "group-proofs")
    outer = of_groups.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("at"), "proof",
                             F.col("node").alias("subroot"))
    whole = top[-1].select("node").first()  # the one root of all groups
    return _proven(rounds, outer, levels).select(
        "id", F.col("node").alias("leaf"), "subroot", F.lit(whole and whole[0]).cast("string").alias("root"), "proof",
        F.col("folded").alias("folded_root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document, and a check that finds rows whose length was changed in about a seventh of them."""
    docs = read_table(spark, folder, "documents")
    one_in_seven = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.when(one_in_seven, leaf(F.col("n_chars") + 1)).otherwise(leaf(F.col("n_chars")))
    found = manifest(docs, F.col("doc_id"), F.col("lang"), leaf(F.col("n_chars")), changed)
    return found.select(F.col("id").cast("long").alias("doc_id"), "leaf", "subroot", "root",
                        F.sha2(F.translate("proof", LEFT + RIGHT + ALONE, "").cast("binary"), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

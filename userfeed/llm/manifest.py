"""A Merkle manifest of a dataset: a digest per document, per source and for the whole, with a proof for each document.

A tree joins runs of ``FANOUT`` neighbouring digests into their parent's until one is left. It is computed by
time-forward processing: nodes carry labels that put children before parents, a digest is a message to the parent's
label, and a priority queue delivers the messages in the order of labels. A second sweep goes through the labels in
reverse and hands every node the proof of its parent, to which it adds its own siblings.

The queue is external: trees are cut into blocks of 4,096 neighbouring nodes, three levels each. Within a block a
heap holds the messages. Between blocks they are rows that Spark sorts by label, one for each finished block, so a
source of any size takes a few rounds, each with a small fraction of the rows before. Texts are hashed where they are
read and never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userfeed.llm.lineage import saved
from userfeed.operators.ordering import number_rows
from userfeed.sources.tables import read_table

FANOUT = 16
#: Levels of a tree that one task computes at a time, for FANOUT ** BLOCK_LEVELS neighbouring nodes.
BLOCK_LEVELS = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: A level of a proof: the digests left and right of the node in its run, each side as one text.
PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def hash_of(text: str) -> str:
    """Lower-case hexadecimal SHA-256."""
    return sha256(text.encode()).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: of every value its length in bytes, a colon and the value, or ``-`` for a null."""
    framed = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
              for v in values]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def sweep_forward(digests: list[str], whole: int, height: int = BLOCK_LEVELS) -> list[list[str]]:
    """The levels of a block's tree, its own digests first.

    ``whole`` is the number of nodes that the block's tree has on the lowest level, all blocks together: a tree is
    done once a single node is left, and a block after ``height`` levels.
    """
    levels, sizes = [digests], [whole]
    while len(sizes) <= height and sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FANOUT))
        levels.append([])
    queue = [(1, at // FANOUT, at, digest) for at, digest in enumerate(digests)] if len(sizes) > 1 else []
    while queue:
        level, node, _, first = heapq.heappop(queue)
        children = [first]
        while queue and queue[0][:2] == (level, node):
            children.append(heapq.heappop(queue)[3])
        levels[level].append(hash_of("".join(children)))
        if level + 1 < len(levels):
            heapq.heappush(queue, (level + 1, node // FANOUT, node, levels[level][-1]))
    return levels


def sweep_back(levels: list[list[str]], proof: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each of a block's lowest nodes, from its own siblings up to ``proof``, that of the block's top."""
    proofs = [proof]
    for nodes in reversed(levels[:-1]):
        below = []
        for at in range(len(nodes)):
            start = at - at % FANOUT
            siblings = ("".join(nodes[start:at]), "".join(nodes[at + 1:start + FANOUT]))
            below.append([siblings, *proofs[at // FANOUT]])
        proofs = below
    return proofs


def fold(digest: str, proof: list[tuple[str, str]]) -> str:
    """The root that a leaf's digest and its proof lead to."""
    for left, right in proof:
        digest = hash_of(left + digest + right)
    return digest


def _blocks(nodes: DataFrame, height: int, *more: str) -> DataFrame:
    """Rows (tree, whole, height, block, nodes) with the neighbouring nodes of ``height`` levels each, in order."""
    node = F.struct("at", "digest", *more)
    return nodes.groupBy("tree", "whole", F.floor(F.col("at") / FANOUT ** height).alias("block")).agg(
        F.array_sort(F.collect_list(node)).alias("nodes")).withColumn("height", F.lit(height))


@F.pandas_udf(T.StringType())
def _top(nodes: pd.Series, whole: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([sweep_forward([n["digest"] for n in some], *size)[-1][0] for some, *size in zip(nodes, whole, height)])


@F.pandas_udf(T.ArrayType(PROOF))
def _proofs(nodes: pd.Series, whole: pd.Series, height: pd.Series, proof: pd.Series) -> pd.Series:
    return pd.Series([
        [[{"left": left, "right": right} for left, right in found] for found in sweep_back(
            sweep_forward([n["digest"] for n in some], *size), [(p["left"], p["right"]) for p in above])]
        for some, *size, above in zip(nodes, whole, height, proof)])


def tree_rounds(nodes: DataFrame, height: int) -> list[DataFrame]:
    """All rounds of the trees over ``nodes`` (tree, whole, at, digest), each written once; the last holds the roots."""
    rounds = [nodes]
    most = nodes.agg(F.max("whole")).first()[0] or 0
    while most > 1:
        most = -(-most // FANOUT ** height)
        tops = _blocks(rounds[-1], height).select("tree", F.ceil(F.col("whole") / FANOUT ** height).alias("whole"),
                                                  F.col("block").alias("at"), _top("nodes", "whole", "height").alias("digest"))
        rounds.append(saved(tops))
    return rounds


def _node_proofs(nodes: DataFrame, proofs: DataFrame, height: int) -> DataFrame:
    """(tree, at, proof) of every node, from the ``proofs`` (tree, block, proof) of their blocks."""
    found = _blocks(nodes, height).join(proofs, ["tree", "block"]).select(
        "tree", "block", F.posexplode(_proofs("nodes", "whole", "height", "proof")).alias("i", "proof"))
    return saved(found.select("tree", (F.col("block") * FANOUT ** height + F.col("i")).alias("at"), "proof"))


def proofs_below(rounds: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """(tree, block, proof): the proof of every block of the lowest nodes, from ``proofs`` (tree, proof) of the roots."""
    above = proofs.select("tree", F.lit(0).cast("long").alias("block"), "proof")
    for nodes in reversed(rounds[1:-1]):
        above = _node_proofs(nodes, above, height).withColumnRenamed("at", "block")
    return above


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, found: dict[str, Column] | None = None,
                   id_col: str = "doc_id", source_col: str = "source", height: int = BLOCK_LEVELS) -> DataFrame:
    """``id_col``, leaf, subroot, root, proof_sha256, folded_root and verified for every row of ``docs``.

    A leaf is the digest of the row's ``columns``. Sources are ordered with null first, their rows by ``id_col``.
    ``found`` gives columns as they are found later: each proof is folded from the digest of the row as found, and
    verified says whether that leads to the root. Rows that share an id or have none are leaves of their own, in the
    order of their digests. Other columns take no part. No rows give no rows.
    """
    found = found or {}
    leaves = docs.select(
        docs[id_col].alias("id"), docs[source_col].alias("source"), row_digest([docs[c] for c in columns]).alias("leaf"),
        row_digest([found.get(c, docs[c]) for c in columns]).alias("found"))
    placed = number_rows(leaves, [F.col("source").asc_nulls_first(), F.col("id").asc_nulls_first(), "leaf"], "place")
    sources = placed.groupBy(F.col("source").alias("name")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("whole"))
    trees = number_rows(sources, ["first"], "tree")
    lowest = placed.join(trees, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "found", "tree", "whole", (F.col("place") - F.col("first")).alias("at"), F.col("leaf").alias("digest"))

    rounds = tree_rounds(lowest.select("tree", "whole", "at", "digest"), height)
    subroots = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("whole"),
                                 (F.col("tree") - 1).alias("at"), "digest")
    upper = tree_rounds(subroots, height)
    top = upper[-1].first()
    above = proofs_below(upper, upper[-1].select("tree", F.array().cast(PROOF).alias("proof")), height)
    down = proofs_below(rounds, _node_proofs(subroots, above, height).select((F.col("at") + 1).alias("tree"), "proof"), height)

    def checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for block in pdf.itertuples():
                levels = sweep_forward([n["digest"] for n in block.nodes], block.whole, height)
                proofs = sweep_back(levels, [(p["left"], p["right"]) for p in block.proof])
                yield pd.DataFrame({
                    "id": pd.Series([n["id"] for n in block.nodes], dtype=object), "leaf": levels[0], "subroot": block.subroot,
                    "proof_sha256": [hash_of("".join(left + right for left, right in p)) for p in proofs],
                    "folded_root": [fold(n["found"], p) for n, p in zip(block.nodes, proofs)]})

    own = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    blocks = _blocks(lowest, height, "found", "id").join(down, ["tree", "block"]).join(own, "tree")
    results = blocks.select("nodes", "whole", "proof", "subroot").mapInPandas(
        checked, f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(top["digest"] if top else None).cast("string")
    return results.select(F.col("id").alias(id_col), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                          (F.col("folded_root") == root).alias("verified"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which a fifth lost the capitals of their text."""
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    return build_manifest(docs, found={"text": F.when(changed, small).otherwise(F.col("text"))})

"""N-gram Jaccard join: documents whose sets of word n-grams overlap, found with MinHash bands.

Every text becomes the set of its n-grams. Texts with equal sets form one class, which takes part once. A class has
one MinHash label per band, and classes that share a label are candidates. The length of the bands follows from the
number of hashes, so that a pair at the threshold meets with the target recall. Candidates that hang together form a
group; within groups, all pairs are then verified exactly, in blocks, so that a large group is shared by many tasks
and only counts and spanning links leave them, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.llm.components import connected_components
from userfeed.llm.lineage import cut_lineage
from userfeed.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
TREES = 20
DEEPEST = 8
RECALL = 0.999
BLOCK_ROWS = 3000
BLOCK_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def matched_prefix(threshold: float = THRESHOLD, trees: int = TREES, deepest: int = DEEPEST, recall: float = RECALL) -> int:
    """The longest prefix with which ``trees`` tries find a pair at ``threshold`` with probability ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct ``words``-grams of each whole text.

    Words are split at white space. A text with fewer words has one n-gram of them all; one without words has none.
    """
    found: list[np.ndarray] = []
    block: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        block.append(text.encode())
        size += len(block[-1]) + 1
        if size < BLOCK_BYTES and i < len(texts) - 1:
            continue
        data = np.frombuffer(b"\n" + b"\n".join(block) + b"\n", np.uint8)
        space = _SPACE[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        if len(starts):
            ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
            place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
            coded = np.where(space, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 255])
            word = _mix(np.add.reduceat(coded, starts) + (ends - starts).astype(np.uint64))
        begins = np.cumsum([1, *(len(b) + 1 for b in block)])
        at = np.searchsorted(starts, begins)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            n = min(words, b - a)
            grams = np.zeros(b - a - n + 1 if b > a else 0, np.uint64)
            for k in range(n):
                grams = _mix(grams * np.uint64(0x94D049BB133111EB) + word[a + k:a + k + len(grams)])
            found.append(np.unique(grams))
        block, size = [], 0
    return found


def _labels(sets: list[np.ndarray], trees: int, depth: int) -> np.ndarray:
    """One 64-bit label per set and tree: a hash of the tree's first ``depth`` MinHash values."""
    rng = np.random.default_rng(7)
    salts = rng.integers(1, 1 << 63, (trees, depth), dtype=np.uint64) | np.uint64(1)
    labels = np.zeros((len(sets), trees), np.uint64)
    for first in range(0, len(sets), 64):
        some = sets[first:first + 64]
        joined = np.concatenate(some)
        starts = np.cumsum([0, *(len(s) for s in some[:-1])])
        for tree in range(trees):
            for level in range(depth):
                least = np.minimum.reduceat(_mix(joined * salts[tree, level]), starts)
                labels[first:first + 64, tree] = _mix(labels[first:first + 64, tree] * np.uint64(31) + least)
    return labels.view(np.int64)


def _verify(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one block, or between the halves 0 and 1 of a pair of blocks; ``half`` is -1 within one.

    Returns per class: node, links (documents linked to it), and root, the smallest class it hangs together with here.
    """
    rows: list[pd.DataFrame] = []
    for _, group in pdf.groupby("root", sort=False):
        group = group.sort_values("node")
        if len(group) < 2:
            continue
        nodes, copies, half = (group[c].to_numpy() for c in ("node", "copies", "half"))
        sets = [np.frombuffer(s, np.uint64) for s in group["grams"]]
        sizes = np.array([len(s) for s in sets], np.float32)
        member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
        shared = times[column] > 1
        member = member[shared]
        column = np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(column.max(initial=-1)) + 1, 2048):
            a, b = np.searchsorted(column, [low, low + 2048])
            there = np.zeros((len(sets), 2048), np.float32)
            there[member[a:b], column[a:b] - low] = 1
            some = np.unique(member[a:b])
            common[np.ix_(some, some)] += there[some] @ there[some].T
        linked = common >= np.float32(threshold) * (sizes[:, None] + sizes - common) - np.float32(1e-3)
        np.fill_diagonal(linked, False)
        if half[0] >= 0:
            linked &= half[:, None] != half
        root = np.arange(len(sets))
        while True:
            least = np.minimum(root, np.where(linked, root, len(sets)).min(1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        rows.append(pd.DataFrame({"node": nodes, "links": linked @ copies, "root": nodes[root]}))
    return pd.concat(rows) if rows else pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS, recall: float = RECALL,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    ``n_links`` counts the other documents whose n-gram sets have a Jaccard similarity of at least ``threshold``, and
    ``class_id`` is the smallest id among all documents reachable over such links. Texts that are null or have no word
    have no links. Ids must be whole numbers; rows that repeat an id count as documents.
    """
    depth = matched_prefix(threshold, recall=recall)
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))

    @F.pandas_udf("high long, low long, labels array<long>")
    def sign(column: pd.Series) -> pd.DataFrame:
        sets = shingle_sets([t if isinstance(t, str) else "" for t in column], words)
        full = [i for i, s in enumerate(sets) if len(s)]
        labels: list = [None] * len(sets)
        for i, row in zip(full, _labels([sets[i] for i in full], TREES, depth) if full else []):
            labels[i] = row
        sums = np.array([[s.sum(), _mix(s * np.uint64(3)).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"high": sums[:, 0], "low": sums[:, 1], "labels": labels})

    signed = cut_lineage(texts.select("doc_id", sign.asNondeterministic()("text").alias("s")).select("doc_id", "s.*"))
    classes = signed.where("labels is not null").groupBy("high", "low").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("labels").alias("labels"))
    classes = cut_lineage(classes)

    # Trie nodes with several classes; each class is linked to the node's smallest one.
    entries = classes.select("node", F.posexplode("labels").alias("tree", "label"))
    shared = entries.groupBy("tree", "label").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = entries.join(shared, ["tree", "label"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = cut_lineage(connected_components(candidates))

    counted = groups.groupBy("root").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    members = groups.join(counted, "root").join(classes.select("node", "copies"), "node").select(
        "root", "node", "copies", blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A class meets every block of its group once: its own, and each other one as half of a pair of blocks.
    placed = members.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", "node", "copies", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("half"), "blocks")

    @F.pandas_udf("binary")
    def grams(column: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in shingle_sets([t if isinstance(t, str) else "" for t in column], words)])

    # Only grouped documents keep their text; their n-grams travel to the blocks.
    wanted = texts.join(groups.select(F.col("node").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    sets = wanted.select(F.col("doc_id").alias("node"), grams.asNondeterministic()("text").alias("grams"))
    units = max(1, -(-groups.count() // BLOCK_ROWS)) * 4
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(units))).otherwise(F.xxhash64("root", "i", "j"))
    verified = cut_lineage(placed.join(sets, "node").withColumn("unit", unit).groupBy("unit").applyInPandas(
        lambda pdf: _verify(pdf, threshold), "node long, links long, root long"))

    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    final = connected_components(verified.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = classes.drop("labels").join(links, "node", "left").join(final, "node", "left").select(
        "high", "low", F.coalesce("root", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # Texts without words share a hash, so they are kept out of the join by a null key.
    keyed = signed.select("doc_id", F.when(F.col("labels").isNotNull(), F.col("high")).alias("high"), "low")
    return keyed.join(known, ["high", "low"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: five-word n-grams, a similarity of 0.8 or more."""
    return similar_documents(read_table(spark, folder, "documents"))

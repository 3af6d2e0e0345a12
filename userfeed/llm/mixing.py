"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. The ratio of target to size says how often every document of the source
is repeated: its whole part for certain, its fraction as the probability of one more copy. The cube method draws
those copies so that both the number of words and the number of documents hit their expected totals: it moves the
probabilities of three documents at a time along the null space of the two constraints until one of them reaches 0
or 1. At most two documents per block stay undecided; blocks are drawn in parallel, their leftovers meet in the next
round, and the last few are landed on the choice whose words come nearest to the expected total.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.llm.lineage import cut_lineage
from userfeed.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 10_000
EDGE = 1e-9


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources by code point, null last, take ``weights`` in turn and split ``share`` times all words by them. No source
    gives more than ``most`` times its size; what it cannot give is split again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left = share * sum(sizes.values())
    targets: dict[str | None, float] = {}
    open_ = [s for s in order if sizes[s]]
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        for s in full or open_:
            targets[s] = most * sizes[s] if full else left * weight[s] / total
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return {s: targets.get(s, 0.0) for s in order}


def fly(chance: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Flight phase: chances moved to 0 or 1, all but two at most, keeping their sum and their sum weighted by size."""
    chance = chance.copy()
    active: list[int] = []
    draws = rng.random(len(chance))
    for i in range(len(chance)):
        if EDGE < chance[i] < 1 - EDGE:
            active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (float(sizes[j]) for j in active)
        move = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        ahead = min((1 - chance[j] if u > 0 else chance[j]) / abs(u) for j, u in zip(active, move) if u)
        back = min((chance[j] if u > 0 else 1 - chance[j]) / abs(u) for j, u in zip(active, move) if u)
        step = ahead if draws[i] * (ahead + back) < back else -back
        for j, u in zip(active, move):
            chance[j] += step * u
        for j in active:
            if chance[j] <= EDGE or chance[j] >= 1 - EDGE:
                chance[j] = round(chance[j])
        active = [j for j in active if 0 < chance[j] < 1]
    return chance


def land(chance: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Landing phase: the undecided documents take the outcome whose words come nearest to the expected total."""
    chance = chance.copy()
    left = np.flatnonzero((chance > EDGE) & (chance < 1 - EDGE))
    expected, many = chance[left] @ sizes[left], chance[left].sum()
    chance[left] = min(product((0.0, 1.0), repeat=len(left)),
                       key=lambda out: (abs(np.dot(out, sizes[left]) - expected), abs(sum(out) - many), out))
    return np.round(chance)


def _draw(pdf: pd.DataFrame) -> pd.DataFrame:
    """One block's flight, in an order and with draws that follow from its ids alone."""
    pdf = pdf.sort_values(["turn", "doc_id", "size"], ignore_index=True)
    rng = np.random.default_rng(abs(int(pdf["turn"][0])))
    return pdf.assign(chance=fly(pdf["chance"].to_numpy(), pdf["size"].to_numpy(float), rng))


def _draw_and_land(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _draw(pdf)
    return pdf.assign(chance=land(pdf["chance"].to_numpy(), pdf["size"].to_numpy(float)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """How often each document goes into the mix.

    Returns doc_id, source, size (words in the text), source_size, target (words to take from the source), copies and
    taken (``copies * size``). Null texts have size 0; a null source is a source; repeated rows are drawn one by one;
    reruns agree. Columns named in ``keep`` are returned too. The sources themselves, one row each, are the only thing gathered on the driver.
    """
    sized = cut_lineage(docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"), *keep))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in sources}
    targets = source_targets(sizes, weights, share, most)
    ratio = {s: targets[s] / sizes[s] if sizes[s] else 0.0 for s in sizes}
    table = docs.sparkSession.createDataFrame(
        [(r["source"], r["size"], float(targets[r["source"]]), int(ratio[r["source"]]), ratio[r["source"]] % 1.0) for r in sources],
        "s string, source_size long, target double, whole int, chance double")
    drawn = sized.join(table, sized["source"].eqNullSafe(table["s"])).drop("s").withColumn(
        "turn", F.xxhash64(F.lit("mix"), "doc_id"))

    most_rows = max((r["n"] for r in sources), default=0)
    decided: list[DataFrame] = []
    while True:
        blocks = -(-most_rows // BLOCK_ROWS)
        last = blocks <= 1
        drawn = drawn.groupBy("source", F.pmod(F.shiftright("turn", 20), F.lit(max(blocks, 1)))).applyInPandas(
            _draw_and_land if last else _draw, drawn.schema)
        if last:
            decided.append(drawn)
            break
        drawn = cut_lineage(drawn)
        decided.append(drawn.where("chance in (0, 1)"))
        drawn = drawn.where("chance not in (0, 1)")
        most_rows = 2 * blocks
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return out.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"), *keep)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents at one and a half times their words."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")

"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

A bounded sample of vectors serves as pivots, and every vector belongs to the cell of its nearest pivot. A cell is
summed up by its number of vectors and its radius. Queries first search their own cell. The k-th score found there is
a floor, and by the Cauchy-Schwarz inequality no vector of a cell with pivot p and radius r scores above
``q . p + |q| r``; a query travels only to the cells that can still beat its floor. Cells and their visitors are cut
into blocks, so a task's size doesn't depend on how many vectors are alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userfeed.sources.tables import read_table

BLOCK_ROWS = 16_384
EXACT = 2.0 ** 53


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Rows of vectors, shorter ones filled up with zeros."""
    width = max([width, *map(len, vectors)])
    if all(len(v) == width for v in vectors):
        return np.array(vectors.tolist(), float).reshape(len(vectors), width)
    return np.array([np.pad(np.asarray(v, float), (0, width - len(v))) for v in vectors]).reshape(-1, width)


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products as exact integers."""
    if abs(q).max(initial=0) * abs(x).max(initial=0) * max(q.shape[1], 1) < EXACT:
        return (q @ x.T).astype(np.int64)
    return q.astype(np.int64) @ x.astype(np.int64).T


def _same_width(*arrays: np.ndarray) -> list[np.ndarray]:
    width = max(a.shape[1] for a in arrays)
    return [np.pad(a, ((0, 0), (0, width - a.shape[1]))) for a in arrays]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` and ``queries`` hold vec_id and v, an array of whole numbers as doubles, without nulls. A query never
    finds the vector of its own id. Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    Missing last components count as zero. Without vectors or queries there are no rows.
    """
    spark = vectors.sparkSession
    # A bounded sample: one vector from each of many slots of a hash of the vector, so copies count once.
    slots = vectors.groupBy(F.pmod(F.xxhash64("v"), F.lit(pivots)).alias("slot")).agg(F.min("v").alias("v")).collect()
    centres = _matrix(pd.Series([r["v"] for r in sorted(slots, key=lambda r: r["slot"])], dtype=object))
    if not len(centres):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centre_norms = (centres ** 2).sum(1)

    @F.pandas_udf("cell int, distance double")
    def nearest(v: pd.Series) -> pd.DataFrame:
        x, c = _same_width(_matrix(v), centres)
        squared = (x ** 2).sum(1)[:, None] + centre_norms - 2 * (x @ c.T)
        cell = squared.argmin(1) if len(x) else np.zeros(0, int)
        return pd.DataFrame({"cell": cell, "distance": np.sqrt(np.maximum(squared[np.arange(len(x)), cell], 0))})

    def placed(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "v", nearest.asNondeterministic()("v").alias("at")).select("vec_id", "v", "at.*")

    homes, askers = placed(vectors), placed(queries)
    # One row per pivot.
    cells = {r["cell"]: r for r in homes.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    n_blocks = F.create_map(*(F.lit(x) for c, r in cells.items() for x in (c, -(-r["n"] // BLOCK_ROWS))))

    def search(visits: DataFrame) -> DataFrame:
        """Best ``k`` of each visitor among the blocks of the cells it visits; ``visits``: query_id, q, floor, cell."""
        crowds = {r["cell"]: -(-r["count"] // BLOCK_ROWS) for r in visits.groupBy("cell").count().collect()}
        if not crowds:
            return spark.createDataFrame([], "query_id long, vec_id long, score long")
        n_crowds = F.create_map(*(F.lit(x) for pair in crowds.items() for x in pair))
        spread = lambda n: F.explode(F.sequence(F.lit(0), F.coalesce(n, F.lit(1)) - 1))
        left = homes.where(F.col("cell").isin(*crowds)).select(
            "cell", F.pmod(F.xxhash64("vec_id"), n_blocks[F.col("cell")]).cast("int").alias("block"),
            spread(n_crowds[F.col("cell")]).alias("crowd"), "vec_id", "v")
        right = visits.select(
            "cell", spread(n_blocks[F.col("cell")]).alias("block"),
            F.pmod(F.xxhash64("query_id"), n_crowds[F.col("cell")]).cast("int").alias("crowd"), "query_id", "q", "floor")

        def solve(x: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(x) and len(q):
                x = x.sort_values("vec_id")
                ids = x["vec_id"].to_numpy()
                data = _matrix(x["v"])
                for at in range(0, len(q), 256):
                    some = q[at:at + 256]
                    for query, floor, row in zip(some["query_id"], some["floor"], _scores(*_same_width(_matrix(some["q"]), data))):
                        able = np.flatnonzero((ids != query) & (row >= floor))
                        if len(able) > k:
                            limit = np.partition(row[able], len(able) - k)[len(able) - k]
                            above = able[row[able] > limit]
                            able = np.concatenate([above, able[row[able] == limit][:k - len(above)]])
                        found += zip([query] * len(able), ids[able].tolist(), row[able].tolist())
            return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

        keys = ["cell", "block", "crowd"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            solve, "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lowest = float(np.iinfo(np.int64).min)
    at_home = search(askers.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.lit(lowest).alias("floor"), "cell"))
    at_home = at_home.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank")
    floors = at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("worst"))

    @F.pandas_udf("array<int>")
    def reachable(q: pd.Series, home: pd.Series, floor: pd.Series) -> pd.Series:
        x, c = _same_width(_matrix(q), centres)
        order = sorted(cells)
        radius = np.array([cells[i]["radius"] for i in order])
        bound = x @ c[order].T + np.sqrt((x ** 2).sum(1))[:, None] * radius
        open_ = (bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= floor.to_numpy()[:, None]) & (np.array(order) != home.to_numpy()[:, None])
        return pd.Series([np.array(order)[o].astype(np.int32) for o in open_], dtype=object)

    asked = askers.withColumnRenamed("vec_id", "query_id").withColumnRenamed("v", "q").join(floors, "query_id", "left")
    floor = F.when(F.col("n") >= k, F.col("worst").cast("double")).otherwise(lowest)
    away = search(asked.select("query_id", "q", floor.alias("floor"), "cell").select(
        "query_id", "q", "floor", F.explode(reachable("q", "cell", "floor")).alias("cell")))
    return at_home.unionByName(away).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and v, each component as ``floor(scale * x)``; vectors that are or hold null or aren't finite are left out."""
    x = F.transform("embedding", lambda e: e.cast("double"))
    usable = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(x, lambda e: F.floor(e * scale).cast("double")).alias("v"))


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantized(read_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))

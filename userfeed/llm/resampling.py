"""Importance resampling towards a target distribution, over hashed features.

A text's features are its runs of consecutive words. Each feature falls into one of ``buckets`` by its CRC-32. Buckets
that the target texts fill more than the corpus does give a gain, the others a loss; a text's weight is the mean over
its features. Adding Gumbel noise to the weights and taking the largest sums draws texts without replacement, with
chances in proportion to their importance.

CRCs are computed for the distinct features of a batch: those of equal length form a matrix of bytes, and one pass
over its columns updates the CRCs of all its rows at once. The results go back to the features' places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.llm.lineage import saved
from userfeed.operators.ordering import number_rows
from userfeed.sources.tables import read_table

#: Texts of a batch are taken together up to so many bytes.
BLOCK_BYTES = 4 << 20
#: Longer features are rare and have no others of their length beside them.
LONGEST_COLUMN = 64
#: Lower-case ASCII letters for capitals; every other ASCII character that is no digit ends a word.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())))


def _crc_table() -> np.ndarray:
    """CRC-32 of each single byte's remainder, from the reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def crc_of_all(features: list[bytes]) -> np.ndarray:
    """Unsigned CRC-32 of every feature."""
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(features), np.uint8)
    out = np.zeros(len(features), np.uint32)
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        if size > LONGEST_COLUMN:
            out[places] = [crc32(features[i]) for i in places]
            continue
        matrix = data[starts[places][:, None] + np.arange(size)]
        crc = np.full(len(places), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _TABLE[(crc ^ column) & 0xFF] ^ crc >> 8
        out[places] = ~crc
    return out


def words_of(text: str | None) -> list[bytes]:
    """Words of the whole text, ASCII capitals lower-cased; none for a null."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by a space."""
    return [b" ".join(words[i:i + n]) if n > 1 else words[i] for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def hashed_features(docs: DataFrame, keep: list[str], text_col: str = "text", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """``keep``, n_words and the features' buckets, as packed unsigned 32-bit integers, of every whole text.

    Written once, so that counting and weighing read buckets and not texts again.
    """
    rows = docs.select(*keep, docs[text_col].alias("_text"))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in rows.drop("_text").dtypes), "n_words long", "buckets binary"])

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            block = pdf["_text"].str.len().fillna(0).cumsum() // BLOCK_BYTES
            for _, some in pdf.groupby(block):
                words = [words_of(t if isinstance(t, str) else None) for t in some["_text"]]
                found = [w if longest == 1 else runs(w, longest) for w in words]
                distinct = list(set().union(*found))
                bucket = dict(zip(distinct, (crc_of_all(distinct) % np.uint32(buckets)).tolist()))
                yield some.drop(columns="_text").assign(
                    n_words=[len(w) for w in words],
                    buckets=[np.fromiter(map(bucket.__getitem__, f), np.uint32, len(f)).tobytes() for f in found])

    return saved(rows.mapInPandas(hashed, schema))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; every task sends one sum per bucket."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for pdf in batches:
            for packed in pdf["buckets"]:
                total += np.bincount(np.frombuffer(packed, np.uint32), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    sums = features.select("buckets").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
                      least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_features, weight, score and rank of every row of ``docs``; rank is null where it was not drawn.

    Of the rows with at least ``least_words`` words, ``percent`` of a hundred are drawn, by their score. Weights and
    scores are in thousandths. A null text has no words, and a row without features weighs 0. Rows that share an id
    share their noise too, but each is drawn for itself. An empty target gives weights that favour rare features.
    """
    features = hashed_features(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), ["id"], "text", longest, buckets)
    wanted = hashed_features(target.select(target[text_col].alias("text")), [], "text", longest, buckets)
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        found = [np.frombuffer(p, np.uint32) for p in packed]
        return pd.Series([int(gain[f].sum()) // len(f) if len(f) else 0 for f in found], dtype="int64")

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / 4294967296)))
    weighed = features.select("id", "n_words", (F.octet_length("buckets") / 4).cast("long").alias("n_features"),
                              weight("buckets").alias("weight")).withColumn("score", F.col("weight") + F.coalesce(noise, F.lit(0)))
    long_enough = F.col("n_words") >= least_words
    ranked = number_rows(weighed, [long_enough.desc(), F.col("score").desc(), "id"], "rank")
    size = ranked.where(long_enough).count() * percent // 100
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("rank") <= size, F.col("rank")).alias("rank"))


def document_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""Toxicity by compression distance: text that a dictionary of toxic text compresses better is likely toxic.

Two zstandard dictionaries are made from labelled texts, one of the words that mark toxic texts and one of the
words of ordinary ones. Every text is compared in windows of one word each: the window's gain is how many bytes
shorter it gets with the toxic dictionary. Longer windows hide a short insult behind the chance differences of the
words around it. What a gain says depends on the word's length, so training counts both and keeps, for every pair,
how much more often it occurs in toxic text. A small logistic calibration turns a text's evidence into a score from
0 to 1, with 0.5 as the threshold between the classes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.sources.tables import read_table

WORD = re.compile(r"\w+")
TOXIC_BYTES, ORDINARY_BYTES = 4096, 2048
MOST_WORDS = 500_000
#: zstandard looks for no match in a block's last bytes, so a window ends in filler.
FILLER = b"\n" * 12
#: Lengths (in bytes) and gains are told apart up to these.
LONGEST, LEAST_GAIN, MOST_GAIN = 15, -4, 14
#: Log ratio from which a window counts as evidence.
EVIDENCE = 1.2
GAINS = MOST_GAIN - LEAST_GAIN + 1
CELLS = (LONGEST + 1) * GAINS


@dataclass(frozen=True)
class Model:
    """Contents of both dictionaries, the log ratio of each (length, gain) cell, an intercept and feature weights."""

    toxic: bytes
    ordinary: bytes
    ratios: tuple[float, ...]
    weights: tuple[float, ...]


def _dictionary(words: Iterable[str], most: int) -> bytes:
    """Dictionary content with the first of ``words`` last, where references to it are shortest."""
    content = b" "
    for word in words:
        if len(content) + len(word.encode()) + 1 > most:
            break
        content = b" " + word.encode() + content
    return content + b" " * 32


def class_dictionaries(toxic: Sequence[str], ordinary: Sequence[str], share: float = 0.01, ratio: float = 8.0) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic and ordinary text.

    A word marks toxic text if at least ``share`` of the toxic texts, and three, hold it, ``ratio`` times as large a
    share as of the ordinary ones. The ordinary dictionary takes the words that most ordinary texts hold.
    """
    seen = [Counter(w for t in texts for w in set(WORD.findall(t.lower()))) for texts in (toxic, ordinary)]
    sizes = max(len(toxic), 1), max(len(ordinary), 1)
    marks = [w for w, n in seen[0].items()
             if n >= max(3, share * sizes[0]) and n / sizes[0] > ratio * (seen[1][w] + 0.5) / sizes[1]]
    order = lambda counts: lambda w: (-counts[w], w)
    usual = sorted((w for w in seen[1] if w not in set(marks)), key=order(seen[1]))
    return _dictionary(sorted(marks, key=order(seen[0])), TOXIC_BYTES), _dictionary(usual, ORDINARY_BYTES)


class Gains:
    """Compression gains of words, each measured once."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_GREEDY, min_match=5, write_content_size=0, write_checksum=0, write_dict_id=0)
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (toxic, ordinary))
        self.known: dict[str, int] = {}

    def cell(self, word: str) -> int:
        """The word's cell in the table of lengths and gains."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= MOST_WORDS:
                self.known.clear()
            data = word.encode()
            window = b" " + data + b" " + FILLER
            gain = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
            gain = min(max(gain, LEAST_GAIN), MOST_GAIN)
            found = self.known[word] = min(len(data), LONGEST) * GAINS + gain - LEAST_GAIN
        return found

    def cells(self, text: str) -> np.ndarray:
        """How many of the text's words fall in each cell."""
        return np.bincount([self.cell(w) for w in WORD.findall(text.lower())], minlength=CELLS)


def features(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Sum of the evidence (as a logarithm), its share of all words (as a root), and the strongest, per text."""
    telling = ratios >= EVIDENCE
    return np.column_stack([
        np.log1p(counts[:, telling] @ ratios[telling]),
        (counts[:, telling].sum(1) / np.maximum(counts.sum(1), 1)) ** 0.5,
        np.where(counts > 0, ratios, 0.0).max(1, initial=0.0)])


@lru_cache(maxsize=1)
def _gains(toxic: bytes, ordinary: bytes) -> Gains:
    return Gains(toxic, ordinary)


def score_texts(model: Model, texts: Sequence[str | None]) -> np.ndarray:
    """Score from 0 to 1 of every whole text; null and empty texts score as texts without evidence."""
    gains = _gains(model.toxic, model.ordinary)
    counts = np.array([gains.cells(t if isinstance(t, str) else "") for t in texts]).reshape(-1, CELLS)
    x = features(counts, np.array(model.ratios))
    return 1 / (1 + np.exp(-(model.weights[0] + x @ np.array(model.weights[1:]))))


def _log_ratios(counts: np.ndarray, toxic: np.ndarray, prior: float = 10.0) -> np.ndarray:
    """How much likelier each cell is in toxic text, as a logarithm; no text counts a cell more than three times."""
    seen = np.array([np.minimum(counts[toxic == c], 3).sum(0) for c in (0, 1)], float)
    sizes = np.maximum(seen.sum(1), 1)
    ordinary, toxic_ = (seen + prior * (sizes / sizes.sum())[:, None]) / sizes[:, None]
    return np.log(toxic_ / ordinary)


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[1e-1] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ beta)
        beta += np.clip(step, -2, 2)
    return tuple(beta.tolist())


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> Model:
    """Fit dictionaries and calibration on about ``per_class`` labelled texts of each class.

    ``labels`` holds doc_id and toxic (0, 1 or null for unknown). The bounded sample is chosen by a hash of the id,
    so reruns agree; the calibration weighs each class by all its labels. Without both classes every text scores the
    share of toxic labels, or 0 without labels.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    labelled = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    limit = F.when(F.col("toxic") == 1, min(1.0, per_class / labelled.get(1, 1))).otherwise(min(1.0, per_class / labelled.get(0, 1)))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("toxicity sample"), "doc_id"), F.lit(1 << 30)) < limit * (1 << 30))
    # At most about 2 * per_class ids, so they can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"]))
    texts = {c: [r["text"] for r in rows if r["toxic"] == c] for c in (0, 1)}
    if not texts[0] or not texts[1]:
        share = labelled.get(1, 0) / max(sum(labelled.values()), 1)
        share = min(max(share, 1e-6), 1 - 1e-6)
        return Model(b" " * 32, b" " * 32, (0.0,) * CELLS, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    toxic, ordinary = class_dictionaries(texts[1], texts[0])
    gains = Gains(toxic, ordinary)
    counts = np.array([gains.cells(r["text"]) for r in rows])
    y = np.array([r["toxic"] for r in rows])
    ratios = _log_ratios(counts, y)
    weight = np.where(y == 1, labelled[1] / len(texts[1]), labelled[0] / len(texts[0]))
    return Model(toxic, ordinary, tuple(ratios.tolist()), _calibrate(features(counts, ratios), y, weight / weight.mean()))


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with score and predicted (1 from a score of 0.5) in place of columns of these names; all rows stay."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model, list(texts)))

    return docs.withColumn("score", score.asNondeterministic()(docs[text_col])).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")

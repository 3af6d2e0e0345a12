"""Language identification with error-correcting output codes.

Every language has a codeword, and one linear classifier per code bit predicts that bit from the text's character
n-grams. Decoding sums each codeword's loss over the predicted margins, weighted by how reliable its bit was in
training, and takes the codeword with the least. If two codewords come close, the text is ambiguous.

N-grams of two and three bytes of the whole lower-cased text, with everything but letters as a space, are hashed
into a fixed number of features. Training uses a bounded sample of labelled texts; see :func:`train`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.sources.tables import read_table

FEATURES = 1 << 12
UNKNOWN = "und"
BLOCK_BYTES = 1 << 20
#: Bytes that are not letters become spaces; bytes of non-ASCII characters stay.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class Model:
    """Codewords (one row per language, entries -1 and 1) and the bit classifiers."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray
    reliability: np.ndarray


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """``n`` codewords of -1 and 1 with distinct, non-constant columns.

    Up to seven languages get every split into two sides. More get random splits, 15 columns for each doubling of
    their number, from the best of several draws by smallest distance.
    """
    if n < 2:
        return np.ones((n, 0))
    if n <= 7:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    best, width = None, 15 * int(np.ceil(np.log2(n)))
    for _ in range(50):
        drawn = rng.choice([-1.0, 1.0], (n, width))
        nearest = (width - drawn @ drawn.T + 2 * width * np.eye(n)).min()
        if (np.abs(drawn.sum(0)) < n).all() and (best is None or nearest > best[0]):
            best = (nearest, drawn)
    return best[1]


def ngram_features(texts: Sequence[str]) -> np.ndarray:
    """Square roots of the hashed n-gram counts of each whole text, scaled to length one."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        block.append(text.lower().encode())
        size += len(block[-1]) + 2
        if size >= BLOCK_BYTES or len(block) == 256 or i == len(texts) - 1:
            joined = np.frombuffer(b" " + b"  ".join(block) + b" ", np.uint8)
            row = np.repeat(np.arange(len(block), dtype=np.uint32), [len(b) + 2 for b in block])
            at = _LETTERS[joined]
            pair = at[:-1] * np.uint32(2654435761) + at[1:] * np.uint32(40503)
            triple = pair[:-1] * np.uint32(2246822519) + at[2:] * np.uint32(3266489917)
            counts = np.zeros(len(block) * FEATURES, np.int64)
            for gram in (pair, triple):
                slot = row[: len(gram)] * np.uint32(FEATURES) + (gram >> np.uint32(20))
                counts += np.bincount(slot, minlength=len(counts))
            out[first:i + 1] = np.sqrt(counts.reshape(len(block), FEATURES))
            first, block, size = i + 1, [], 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def train(docs: DataFrame, per_language: int = 400, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> Model:
    """Fit the bit classifiers on about ``per_language`` labelled texts of each language.

    Only this bounded sample reaches the driver, as feature vectors of whole texts. It is chosen by a hash of the
    id, so reruns agree. Rows with a null text or language are left out. Without labelled rows the model knows no
    language and predicts ``und``.
    """
    known = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].alias("lang")).where(
        "text is not null and lang is not null")
    share = known.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share"))
    drawn = known.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64(F.lit("language sample"), "id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 256):
                some = pdf[at:at + 256]
                yield pd.DataFrame({"id": some["id"].astype(str), "lang": some["lang"],
                                    "x": [v.tobytes() for v in ngram_features(list(some["text"])).astype(np.float16)]})

    rows = drawn.select("id", "lang", "text").mapInPandas(features, "id string, lang string, x binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["id"], bytes(r["x"])))
    languages = tuple(sorted({r["lang"] for r in rows}))
    codes = codewords(len(languages))
    x = np.array([np.frombuffer(r["x"], np.float16) for r in rows], np.float32).reshape(len(rows), FEATURES)
    y = codes[[languages.index(r["lang"]) for r in rows]] if rows else np.zeros((0, 0))
    return Model(languages, codes, *_fit(x, y))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge regression of every bit at once, in the dual; reliability is the share of bits predicted right."""
    if not y.size:
        return np.zeros((FEATURES, y.shape[1]), np.float32), np.zeros(y.shape[1]), np.ones(y.shape[1])
    centre, middle = x.mean(0), y.mean(0)
    z = x - centre
    weights = z.T @ np.linalg.solve(z @ z.T + ridge * len(x) / 100 * np.eye(len(x)), y - middle)
    intercept = middle - centre @ weights
    return weights.astype(np.float32), intercept, ((x @ weights + intercept > 0) == (y > 0)).mean(0)


def predict(model: Model, texts: Sequence[str | None], least_gap: float = 0.1) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score from 0 to 1, and whether the runner-up comes within ``least_gap``, for each whole text.

    The score is the share of the winner in a soft minimum of the codeword losses. Texts that are null or have no
    letter get ``und`` with score 0 and are ambiguous.
    """
    whole = [t if isinstance(t, str) else "" for t in texts]
    lettered = np.array([any(map(str.isalpha, t)) for t in whole], bool)
    if not model.languages:
        return [UNKNOWN] * len(whole), np.zeros(len(whole)), np.ones(len(whole), bool)
    margins = ngram_features(whole) @ model.weights + model.intercept
    loss = np.maximum(0, 1 - margins[:, None, :] * model.codes[None]) * model.reliability
    loss = loss.sum(2) / max(model.reliability.sum(), 1e-9)
    share = np.exp(-8 * (loss - loss.min(1, keepdims=True)))
    share /= share.sum(1, keepdims=True)
    ordered = np.sort(share, axis=1)
    ambiguous = ordered[:, -1] - ordered[:, -2] < least_gap if len(model.languages) > 1 else np.zeros(len(whole), bool)
    best = share.argmax(1)
    return ([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
            np.where(lettered, ordered[:, -1], 0.0), ambiguous | ~lettered)


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and ambiguous in place of columns of these names; all rows stay."""
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def label(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame(dict(zip(("lang_pred", "score", "ambiguous"), predict(model, list(texts[at:at + 1000])))))
                 for at in range(0, max(len(texts), 1), 1000)]
        return pd.concat(parts, ignore_index=True)

    return docs.drop("lang_pred", "score", "ambiguous").withColumn(
        "_language", label.asNondeterministic()(docs[text_col])).select("*", "_language.*").drop("_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned without the quarter of rows that is held out."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")

"""Removal of passages that earlier documents hold, with a logarithmic family of sparse suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller id. Not every
suffix is indexed: among the short grams of each such string the one with the smallest hash is its anchor, which is
the same wherever the string occurs, and neighbouring strings mostly share theirs. So

1. anchors that only one document has are dropped, and with them most of the text;
2. each remaining anchor brings the passage of strings around it; a passage that an earlier document holds letter by
   letter is settled by an ordinary aggregate, however many documents hold it;
3. an anchor with very many different passages, such as one in a common line, has them cut into their strings, dealt
   by string, so that no task holds them all;
4. the distinct passages, dealt by anchor and in document order, form batches. A batch gets a suffix array of its
   strings, is merge-scanned against the arrays of earlier batches, and joins them; arrays of about equal size merge,
   so there are never more than a logarithmic number of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.llm.lineage import cut_lineage, release_shuffles, saved, saved_meanwhile
from userfeed.sources.tables import read_table

LENGTH = 50
GRAM = 16
PART_PASSAGES = 60_000
#: An anchor with more distinct passages than this is shared by many tasks.
ANCHOR_PASSAGES = 5_000
BLOCK_BYTES = 1 << 19
#: Passages are sorted and scanned by so many bytes at a time.
BATCH_BYTES = 2 << 20
_ODD = np.uint64(0xBF58476D1CE4E5B9)


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first string start and last string start of each run of strings with one anchor, over a text."""
    found = []
    for low in range(0, max(len(data) - length + 1, 0), BLOCK_BYTES):
        part = np.frombuffer(data[low:low + BLOCK_BYTES + length - 1], np.uint8)
        h = (part.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        shift = 1
        while shift < GRAM:
            h = h[:-shift] * _ODD + (h[shift:] ^ (h[shift:] >> np.uint64(29)))
            shift *= 2
        h ^= h >> np.uint64(31)
        window, least, reach = length - GRAM + 1, h, 1
        while reach * 2 <= window:
            least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
        n = len(h) - window + 1
        least = np.minimum(least[:n], least[window - reach:window - reach + n])
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        found.append((least[starts], starts + low, np.r_[starts[1:], n] - 1 + low))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(x) for x in zip(*found))


class SuffixFamily:
    """Sorted strings of earlier batches, each with the smallest document that holds it, in arrays of growing size."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def scan_and_add(self, text: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """For each string of each passage, whether a smaller document holds it; then the batch joins the family.

        ``text`` holds the bytes of passages of the given ``sizes``, in ascending order of ``docs``.
        """
        if not len(sizes):
            return np.zeros(0, bool)
        counts = sizes - self.length + 1
        # Each passage skips the starts of its last strings, which would reach into the next.
        at = np.arange(counts.sum()) + np.repeat(np.arange(len(sizes)) * (self.length - 1), counts)
        strings = np.lib.stride_tricks.sliding_window_view(text, self.length)[at].view(f"S{self.length}").ravel()
        owner = np.repeat(docs, counts)
        order = np.argsort(strings, kind="stable")
        ordered = strings[order]
        fresh = np.r_[True, ordered[1:] != ordered[:-1]]
        unique, first = ordered[fresh], owner[order][fresh]
        smallest = first.copy()
        for known, holders in self.levels:
            place = np.minimum(np.searchsorted(known, unique), len(known) - 1)
            smallest = np.where(known[place] == unique, np.minimum(smallest, holders[place]), smallest)
        repeated = np.empty(len(strings), bool)
        repeated[order] = smallest[np.cumsum(fresh) - 1] < owner[order]
        self._add(unique, first)
        return repeated

    def _add(self, strings: np.ndarray, docs: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) <= 2 * len(strings):
            older, holders = self.levels.pop()
            # Two sorted runs: a stable sort merges them, the older entry of equal strings first.
            both = np.concatenate([older, strings])
            order = np.argsort(both, kind="stable")
            merged = both[order]
            fresh = np.r_[True, merged[1:] != merged[:-1]]
            strings, docs = merged[fresh], np.concatenate([holders, docs])[order][fresh]
        self.levels.append((strings, docs))


def _spans(repeated: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the bytes that repeated strings cover in passages of ``counts`` strings each.

    The third array tells where the spans of each passage begin among these, and where the last ones end.
    """
    at = np.flatnonzero(repeated)
    passage = np.repeat(np.arange(len(counts)), counts)[at]
    at -= (np.cumsum(counts) - counts)[passage]
    opens, closes = np.ones(len(at), bool), np.ones(len(at), bool)
    opens[1:] = closes[:-1] = (passage[1:] != passage[:-1]) | (np.diff(at) > length)
    return at[opens], at[closes] + length, np.searchsorted(passage[opens], np.arange(len(counts) + 1))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of lists of whole numbers, cut from ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow column of binaries without nulls, and the size of each."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], np.diff(bounds)


def _cover(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Union of spans as maximal runs."""
    runs: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [tuple(r) for r in runs]


def _anchors_of(texts: DataFrame, length: int) -> DataFrame:
    """doc_id and the distinct anchors of its text."""
    @F.pandas_udf("array<long>")
    def keys(column: pd.Series) -> pd.Series:
        return pd.Series([np.unique(anchors(t.encode(), length)[0]).view(np.int64) for t in column], dtype=object)

    return texts.select("doc_id", keys.asNondeterministic()("text").alias("keys"))


def _shared_anchors(held: DataFrame) -> DataFrame:
    """doc_id and those of its anchors that another document has too."""
    # Dealt by key once, for counting and for filtering.
    each = held.select("doc_id", F.explode("keys").alias("key")).repartition("key")
    shared = each.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return each.join(shared.select("key").hint("shuffle_hash"), "key", "left_semi").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _passages(texts: DataFrame, told: DataFrame, length: int) -> DataFrame:
    """The distinct passages around the given anchors of each document, and where they start in it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, keys, passages, places, sizes = [], [], [], [], []
            for doc_id, data, wanted in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["keys"]):
                key, low, high = anchors(data, length)
                key = key.view(np.int64)
                on = np.isin(key, wanted.values.to_numpy())
                key, low = key[on].tolist(), low[on].tolist()
                found = [data[a:b] for a, b in zip(low, (high[on] + length).tolist())]
                if len(set(key)) == len(key):
                    places += low
                    sizes += [1] * len(low)
                else:
                    again: dict[tuple[int, bytes], list[int]] = {}
                    for name, a in zip(zip(key, found), low):
                        again.setdefault(name, []).append(a)
                    key, found = zip(*again)
                    for starts in again.values():
                        places += starts
                        sizes.append(len(starts))
                owners += [doc_id] * len(key)
                keys += key
                passages += found
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners, pa.int64()), pa.array(keys, pa.int64()), pa.array(passages, pa.binary()),
                 _lists(places, np.cumsum([0, *sizes]))], ["doc_id", "key", "passage", "places"])

    return texts.join(told, "doc_id").select("doc_id", "text", "keys").mapInArrow(
        cut, "doc_id long, key long, passage binary, places array<long>")


def _spread_crowded(found: DataFrame, length: int) -> DataFrame:
    """``found``, with the passages of crowded anchors cut into their strings, each a passage with its own hash as key."""
    crowded = lambda rows: cut_lineage(rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > ANCHOR_PASSAGES).select("key"))
    # Frequent anchors mostly have few distinct passages; only those that have many are cut.
    frequent = crowded(found.select("key"))
    keys = crowded(found.join(F.broadcast(frequent), "key", "left_semi").select("key", F.xxhash64("passage").alias("name")).distinct())
    if keys.isEmpty():
        return found
    strings = found.join(F.broadcast(keys), "key", "left_semi").select(
        "doc_id", "passage", "places", F.explode(F.sequence(F.lit(0), F.octet_length("passage") - length)).alias("at")).select(
        "doc_id", F.substring("passage", F.col("at") + 1, F.lit(length)).alias("passage"),
        F.transform("places", lambda place: place + F.col("at")).alias("places"))
    return found.join(F.broadcast(keys), "key", "left_anti").unionByName(strings.withColumn("key", F.xxhash64("passage")))


def _passage_spans(found: DataFrame, length: int) -> DataFrame:
    """doc_id with starts and ends of what smaller documents hold of its passages."""
    found = _spread_crowded(found, length)
    name = F.xxhash64("passage").alias("name")
    parts = max(1, -(-found.count() // PART_PASSAGES))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixFamily(length)

        def scanned(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            text, sizes = _bytes_of(rows["passage"])
            starts, ends, bounds = _spans(family.scan_and_add(text, sizes, rows["doc_id"].to_numpy()), sizes - length + 1, length)
            return pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["name"], _lists(starts, bounds), _lists(ends, bounds)], ["doc_id", "name", "starts", "ends"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(part.nbytes for part in waiting) >= BATCH_BYTES:
                yield scanned(waiting)
                waiting = []
        if waiting:
            yield scanned(waiting)

    # Written between its two shuffles, so that the files of the first can go before the second.
    with saved_meanwhile(found.groupBy("key", "passage").agg(F.min("doc_id").alias("doc_id"))) as distinct:
        release_shuffles(found.sparkSession)
        scanned = saved(distinct.select("key", "doc_id", name, "passage").repartition(parts, "key").sortWithinPartitions("doc_id").mapInArrow(
            scan, "doc_id long, name long, starts array<long>, ends array<long>"))
    release_shuffles(found.sparkSession)
    # The first document with a passage takes the scan's spans; for every later one all of it is repeated.
    spread = lambda column, whole: F.flatten(F.transform("places", lambda at: F.transform(
        F.coalesce(column, F.array(whole)), lambda x: x + at)))
    return saved(found.select("doc_id", name, F.octet_length("passage").cast("long").alias("size"), "places").join(
        scanned, ["doc_id", "name"], "left").select(
        "doc_id", spread(F.col("starts"), F.lit(0).cast("long")).alias("starts"), spread(F.col("ends"), F.col("size")).alias("ends")
    ).where(F.size("starts") > 0).groupBy("doc_id").agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends")))


def repeated_spans(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id with starts and ends (byte offsets, may overlap) of the passages that earlier documents hold.

    Documents without such passages have no row. Null texts count as empty. Ids must be whole numbers and unique.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).where(F.octet_length("text") >= length)
    # A copy of a whole earlier text goes as a whole and has nothing to add to the index.
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("long").alias("size"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = cut_lineage(digests.join(first, "digest").where("doc_id > first").select("doc_id", "size"))
    # All anchors take about half the texts' size on disk, and the passages more. Each table goes once the next is written.
    with ExitStack() as until_spans:
        with ExitStack() as until_passages:
            with saved_meanwhile(_anchors_of(texts, length)) as held:
                told = until_passages.enter_context(saved_meanwhile(_shared_anchors(held).join(copies, "doc_id", "left_anti")))
            release_shuffles(spark)
            found = until_spans.enter_context(saved_meanwhile(_passages(texts, told, length)))
        release_shuffles(spark)
        spans = _passage_spans(found, length)
    release_shuffles(spark)
    return spans.unionByName(copies.select("doc_id", F.array(F.lit(0).cast("long")).alias("starts"), F.array("size").alias("ends")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans of every document.

    What is left of a text may not be valid UTF-8 where a cut falls inside a character, so ``kept`` is binary.
    """
    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, s, e in zip(texts, starts, ends):
            data = text.encode() if isinstance(text, str) else b""
            runs = _cover(list(s), list(e)) if s is not None else []
            bounds = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            rows.append((kept, len(data), len(data) - len(kept), len(runs)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).join(
        repeated_spans(docs, length, id_col, text_col), "doc_id", "left").select(
        "doc_id", remove.asNondeterministic()("text", "starts", "ends").alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of 50 bytes or more that earlier documents hold."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

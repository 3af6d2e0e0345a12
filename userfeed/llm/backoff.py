"""A word n-gram language model with Katz backoff, trained and applied on whole corpora.

A word that followed its context in training keeps its share of the counts, discounted by Good-Turing. What the
discounts save goes to all other words, in proportion to their probability after the context without its first word;
the backoff weight makes the sum over all words exactly one. Below pairs stand single words with one added to every
count, where one more count covers all unknown words. Each text is read after an end mark and ends with one.

Words are numbered from the most frequent one, so a short list of counts tells every word's own probability. Longer
n-grams are dealt into parts by their last word but one. All that an n-gram's probability depends on then lies in one
part: its count, those of its context's other followers, and the same for the n-gram without its first word. A word
too frequent for one part is spread over several by the word before it, and each of these holds all its pairs.

The model is a table of words and of packed parts that hold the counts of the longest n-grams. Texts are packed into
slices of some megabytes. To score them, their tokens are dealt like the n-grams, and the parts' sums are added up per
text. No task or driver ever holds the model.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.llm.lineage import release_shuffles, saved, saved_meanwhile
from userfeed.session import shared_folder
from userfeed.sources.tables import read_table

ORDER = 3
#: Counts above this are taken as they are; smaller ones are discounted.
MOST_DISCOUNTED = 5
SLICE_BYTES = 4 << 20
#: Training tokens in a part of the model, on average.
PART_TOKENS = 1 << 20
#: Tokens that are looked up together.
TOKENS_AT_ONCE = 1 << 18
END = b"\n"  # no word holds white space
#: Numbers for a word that training did not hold, for no word before the start of a text, and for the most frequent word.
UNKNOWN, NOTHING, FIRST = 0, 1, 2
_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
# monotonically_increasing_id holds the partition above these bits and the row's place in it below.
_PLACE_BITS = 33
_PARTS = "order int, part long, size long, packed binary"


@dataclass(frozen=True)
class Numbering:
    """What the numbers of words tell: how often each occurs, and which part of the model has its followers.

    Words up to number ``upto[i]`` (exclusive) occur ``counts[i]`` times, unless they come before ``upto[i - 1]``.
    """

    upto: np.ndarray
    counts: np.ndarray
    part_tokens: int = PART_TOKENS

    @property
    def tokens(self) -> int:
        return int((np.diff(self.upto, prepend=0) * self.counts).sum())

    @property
    def words(self) -> int:
        return int(self.upto[-1]) - FIRST

    @property
    def everything(self) -> int:
        """All counts with one added to each, and one for unknown words."""
        return self.tokens + self.words + 1

    @property
    def parts(self) -> int:
        return self.tokens // self.part_tokens + 1

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often words occur in training; 0 for unknown ones."""
        return self.counts[np.searchsorted(self.upto, words, side="right")]

    def spread(self, words: np.ndarray) -> np.ndarray:
        """Over how many parts the followers of words are spread."""
        return self.count(words) // self.part_tokens + 1

    def part(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The part for contexts that end with the words ``before`` and ``last``."""
        which = np.zeros(len(last), np.uint64)
        often = np.flatnonzero(last < self.upto[np.count_nonzero(self.counts >= self.part_tokens)])
        which[often] = _mixed(before[often].astype(np.uint64)) % self.spread(last[often]).astype(np.uint64)
        return self.share_of(last, which)

    def share_of(self, words: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The part that has share number ``which`` of the words' followers."""
        return (_mixed(words.astype(np.uint64) + (which.astype(np.uint64) << np.uint64(32))) % np.uint64(self.parts)).astype(np.int64)

    def single(self, words: np.ndarray) -> np.ndarray:
        """Probabilities of single words."""
        return (self.count(words) + 1) / self.everything


@dataclass(frozen=True)
class Slices:
    """Packed texts, the words (gram, id) of those to learn from by hash and number, and what the numbers tell."""

    rows: DataFrame
    words: DataFrame
    numbering: Numbering


@dataclass(frozen=True)
class Model:
    """The table of n-grams, what their words' numbers tell, and the discounts by the n-grams' length.

    A row of order 1 is a word, with its hash and number. Rows of the highest order are packed parts: the numbers of the
    words and the count of each n-gram. Packed rows of order 0 have the pairs of words that are spread over parts.
    """

    grams: DataFrame
    order: int
    numbering: Numbering
    discounts: dict[int, list[float]]

    @property
    def tokens(self) -> int:
        return self.numbering.tokens

    @property
    def words(self) -> int:
        return self.numbering.words


def text_slices(docs: DataFrame, keep: list[str], training: Column, text_col: str = "text",
                slice_bytes: int = SLICE_BYTES, like: Slices | None = None) -> Slices:
    """Texts packed by the megabyte, written once: the numbers of their distinct words, all tokens as places among
    these, and where each text ends. ``keep`` holds the columns to return with each text's score.

    ``training`` says which texts a model may learn from; null counts as no. To score texts by the model of other
    slices, pass those as ``like``: words then have the numbers that they have there.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), docs[text_col].alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    schema = f"slice long, kept array<{rows.schema['kept'].dataType.simpleString()}>, training array<boolean>, words binary, tokens binary, ends binary"

    def packed(kept: list, training: list, texts: list[list[bytes]]) -> pd.DataFrame:
        tokens = [END, *(token for text in texts for token in text)]
        place = {word: i for i, word in enumerate(dict.fromkeys(tokens))}
        hashes = pd.util.hash_array(np.array(list(place), dtype=object), categorize=False)
        return pd.DataFrame({
            "slice": [uuid.uuid4().int >> 65], "kept": [kept], "training": [training], "words": [hashes.tobytes()],
            "tokens": [pack(np.fromiter(map(place.__getitem__, tokens), np.uint32, len(tokens)))],
            "ends": [np.cumsum([len(t) for t in texts], dtype=np.int64).tobytes()]})

    def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, training, texts, size = [], [], [], 0
        for pdf in batches:
            for row, learn, text in zip(pdf["kept"].to_dict("records") if isinstance(pdf["kept"], pd.DataFrame) else pdf["kept"],
                                        pdf["training"], pdf["text"]):
                data = text.encode() if isinstance(text, str) else b""
                kept.append(row)
                training.append(bool(learn))
                texts.append([*data.translate(_LOWER).split(), END])
                size += len(data)
                if size >= slice_bytes:
                    yield packed(kept, training, texts)
                    kept, training, texts, size = [], [], [], 0
        if texts:
            yield packed(kept, training, texts)

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                hashes = np.frombuffer(row.words, np.int64)
                yield pd.DataFrame({"gram": hashes, "slice": row.slice, "place": np.arange(len(hashes))})

    def numbered(answers: pd.DataFrame) -> pd.DataFrame:
        ids = np.empty(len(answers), np.uint32)
        ids[answers["place"].to_numpy()] = answers["id"].to_numpy()
        return pd.DataFrame({"slice": answers["slice"].iloc[:1], "words": [ids.tobytes()]})

    # Each slice's words are looked up once, and the slices with bare hashes go when those with numbers are written.
    with ExitStack() as until_written:
        bare = until_written.enter_context(saved_meanwhile(rows.mapInPandas(sliced, schema)))
        if like:
            words, numbering = like.words, like.numbering
        else:
            words, numbering = _number_words(until_written.enter_context(saved_meanwhile(
                _count_words(bare).sort(F.desc("n"), "gram").withColumn("place", F.monotonically_increasing_id()))))
            release_shuffles(docs.sparkSession)
        answers = bare.select("slice", "words").mapInPandas(asked, "gram long, slice long, place int").join(words, "gram", "left").select(
            "slice", "place", F.coalesce("id", F.lit(UNKNOWN)).alias("id"))
        numbers = until_written.enter_context(saved_meanwhile(answers.groupBy("slice").applyInPandas(numbered, "slice long, words binary")))
        release_shuffles(docs.sparkSession)
        slices = saved(bare.drop("words").join(numbers, "slice"))
    release_shuffles(docs.sparkSession)
    return Slices(slices, words, numbering)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of numbers below 2^32, compressed with equal bytes of all numbers side by side."""
    planes = np.stack(columns).astype("<u4").view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int, columns: int = 1) -> np.ndarray:
    """The ``columns`` of ``size`` numbers each that :func:`pack` was given."""
    planes = np.frombuffer(pa.decompress(data, 4 * size * columns, "zstd", asbytes=True), np.uint8).reshape(columns, 4, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4").reshape(columns, size)


def pack_sorted(rows: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted n-grams and their counts. Of all words but the last, the steps from one n-gram to the next are packed."""
    return pack(*np.diff(rows[:-1].astype(np.uint32), prepend=np.uint32(0)), rows[-1], counts)


def unpack_sorted(data: bytes, size: int, columns: int) -> np.ndarray:
    rows = unpack(data, size, columns)
    return np.concatenate([np.cumsum(rows[:-2], axis=1, dtype=np.uint32), rows[-2:]])


def _tokens(row) -> tuple[np.ndarray, np.ndarray]:
    """A slice's tokens, after the mark before its first text, and where its texts end."""
    ends = np.frombuffer(row.ends, np.int64)
    return unpack(row.tokens, int(ends[-1]) + 1)[0], ends


def _counted(rows: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``rows``, sorted by the first row, then the next, and the sums of their counts, or how many there are."""
    if not rows.shape[1]:
        return rows, np.empty(0, np.int64)
    # Rows of small numbers fit one 64-bit key, which sorts fastest; the others are numbered anew until they do.
    small, bits = list(rows), [int(row.max()).bit_length() for row in rows]
    for i in range(len(rows)):
        if sum(bits) > 64:
            distinct, small[i] = np.unique(rows[i], return_inverse=True)
            bits[i] = len(distinct).bit_length()
    if sum(bits) <= 64:
        key = np.zeros(rows.shape[1], np.uint64)
        for row, width in zip(small, bits):
            key = key << np.uint64(width) | row.astype(np.uint64)
        order = np.argsort(key)
        key = key[order]
        new = key[1:] != key[:-1]
    else:
        order = np.lexsort(rows[::-1])
        new = (rows[:, order[1:]] != rows[:, order[:-1]]).any(axis=0)
    first = np.flatnonzero(np.append(True, new))
    return rows[:, order[first]], np.diff(first, append=len(order)) if counts is None else np.add.reduceat(counts[order], first)


def _count_words(slices: DataFrame) -> DataFrame:
    """(gram, n): how often each word occurs in the training texts, by its hash."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                tokens, ends = _tokens(row)
                hashes = np.frombuffer(row.words, np.int64)
                n = np.bincount(tokens[1:][np.repeat(np.array(row.training, bool), np.diff(ends, prepend=0))], minlength=len(hashes))
                yield pd.DataFrame({"gram": hashes[n > 0], "n": n[n > 0]})

    return slices.select("training", "words", "tokens", "ends").mapInPandas(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def dealt(slices: DataFrame, numbering: Numbering, order: int, learn: bool) -> DataFrame:
    """The slices' tokens with the words before them, packed by slice and part of the model.

    To ``learn``, these are the distinct n-grams of training texts with their counts. Otherwise they are all tokens,
    each with the step from the last token's text to its own, and the slice's first row has what single words tell of its texts.
    """
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                tokens, ends = _tokens(row)
                ids = np.append(np.frombuffer(row.words, np.uint32), np.uint32(NOTHING))
                sizes, nothing = np.diff(ends, prepend=0), np.uint32(len(ids) - 1)
                text = np.repeat(np.arange(len(ends)), sizes)
                place = np.arange(len(text)) - np.repeat(ends - sizes, sizes)
                # The words before each token, from the nearest, and the token itself.
                rows = np.stack([*(np.where(place >= n - 1, np.append(np.full(n - 1, nothing), tokens)[:len(text)], nothing)
                                   for n in range(1, max(order, 3))), tokens[1:]])
                singles = None
                if learn:
                    rows, last = _counted(rows[:, np.array(row.training, bool)[text]])
                else:
                    known, p = numbering.count(ids) > 0, np.log10(numbering.single(ids))
                    singles = np.stack([np.add.reduceat(v[tokens[1:]], ends - sizes) for v in (known.astype(float), p)]).tobytes()
                    last = text
                part = numbering.part(ids[rows[0]], ids[rows[1]])
                by_part = np.argsort(part.astype(np.uint16) if numbering.parts < 1 << 16 else part, kind="stable")
                part, last = part[by_part], last[by_part]
                rows = ids[rows[[*range(max(order, 2) - 1), -1]][:, by_part]]
                starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
                stops = np.append(starts[1:], len(part))
                yield pd.DataFrame({
                    "slice": row.slice, "part": part[starts], "size": stops - starts,
                    "packed": [pack(*rows[:, i:j], last[i:j] if learn else np.diff(last[i:j], prepend=0)) for i, j in zip(starts, stops)],
                    "singles": [singles if i == 0 else None for i in starts]})

    return slices.select("slice", "training", "words", "tokens", "ends").mapInPandas(
        deal, "slice long, part long, size long, packed binary, singles binary")


def discounts(how_many: dict[int, int]) -> list[float]:
    """Katz's share of each count from 1 to ``MOST_DISCOUNTED`` that stays, given how many n-grams have each count.

    Good-Turing takes (r + 1) n[r + 1] / n[r] for a count of r. The n[r] come from a straight line through their
    logarithms, falling at least as 1 / r^1.1, so gaps and groups of copies give no share outside 0 to 1.
    """
    r = np.array([k for k in range(1, MOST_DISCOUNTED + 2) if how_many.get(k)], float)
    slope = np.polyfit(np.log(r), np.log([how_many[int(k)] for k in r]), 1)[0] if len(r) > 1 else -2.0
    power = min(slope, -1.1) + 1
    last = (MOST_DISCOUNTED + 1) ** power
    return [float(((1 + 1 / k) ** power - last) / (1 - last)) for k in range(1, MOST_DISCOUNTED + 1)]


@dataclass(frozen=True)
class Level:
    """The n-grams of one length in a part: how often each occurs, and what they and their contexts are worth.

    An n-gram is its context's number above 32 bits and its last word below. Contexts are numbered by their places in
    ``known``, which has the shorter context's number and the word before it; single words keep their own numbers. The
    logarithms end with a 0 for what is not there.
    """

    known: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    share: np.ndarray
    total: np.ndarray
    backoff: np.ndarray


def _joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)


def _place(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where a sorted table has the wanted values; its length for those it lacks."""
    order = np.argsort(wanted)  # neighbours are found much faster one after the other
    at = np.empty(len(wanted), np.int64)
    at[order] = np.searchsorted(table, wanted[order])
    return np.where(np.append(table, table[:1] if len(table) else np.uint64(0))[at] == wanted, at, len(table))


def levels(longest: np.ndarray, pairs: np.ndarray, numbering: Numbering, kept: dict[int, list[float]], order: int) -> Iterator[Level]:
    """The n-grams of a part from pairs up to ``order`` words, from its longest ones and the pairs it shares with others."""
    rows, n = longest[:-1], longest[-1].astype(np.int64)
    context, p, known = rows[0], None, np.empty(0, np.uint64)
    for length in range(2, order + 1):
        if length == 2:
            own = numbering.spread(rows[0]) == 1
            keys = _joined(context, rows[-1])
            grams, at = np.unique(np.append(keys[own], _joined(pairs[0], pairs[1])), return_inverse=True)
            counts = np.bincount(at, np.append(n[own], pairs[2]), len(grams)).astype(np.int64)
            below = numbering.single(grams & np.uint64(2**32 - 1))
        else:
            there = rows[length - 2] != NOTHING
            rows, n, context, p = rows[:, there], n[there], context[there], p[there]
            known, context = np.unique(_joined(context, rows[length - 2]), return_inverse=True)
            keys = _joined(context, rows[-1])
            grams, first, at = np.unique(keys, return_index=True, return_inverse=True)
            counts, below = np.bincount(at, n, len(grams)).astype(np.int64), p[first]
        share = counts * np.append(1.0, [*kept[length], 1.0])[np.minimum(counts, MOST_DISCOUNTED + 1)]
        contexts, first, of = np.unique(grams >> np.uint64(32), return_index=True, return_inverse=True)
        if len(grams):
            total = np.add.reduceat(counts, first) + (np.minimum.reduceat(counts, first) > MOST_DISCOUNTED)
            rest = 1 - np.add.reduceat(share, first) / total
            backoff = np.log10(rest / np.maximum(1 - np.add.reduceat(below, first), 1 / numbering.everything))
        else:
            total = backoff = np.empty(0)
        p = (share / total[of])[np.searchsorted(grams, keys)]
        yield Level(known, grams, counts, contexts, *(np.append(x, 0.0) for x in (np.log10(share), np.log10(total), backoff)))


def _opened(rows: pd.DataFrame, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """A part's longest n-grams and its copies of pairs, each with their counts last."""
    def joined(rows: pd.DataFrame, columns: int) -> np.ndarray:
        return np.concatenate([np.empty((columns, 0), np.uint32), *(unpack_sorted(p, s, columns) for p, s in zip(rows["packed"], rows["size"]))], axis=1)

    return joined(rows[rows["order"] > 0], columns), joined(rows[rows["order"] == 0], 3)


def _number_words(counts: DataFrame) -> tuple[DataFrame, Numbering]:
    """(gram, id) of the words from the most frequent one, and what the numbers tell. ``counts`` has their order in ``place``."""
    in_range = F.shiftright("place", _PLACE_BITS)
    sizes = {r[0]: r[1] for r in counts.groupBy(in_range).count().collect()}
    starts = np.cumsum([FIRST, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))]).tolist()
    same = np.array([(0, FIRST), *sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True), (0, 0)], np.int64)
    id = F.get(F.lit(starts), in_range.cast("int")) + F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return saved(counts.select("gram", id.cast("long").alias("id"))), Numbering(np.cumsum(same[:, 1]), same[:, 0])


def train(slices: Slices, order: int = ORDER, part_tokens: int = PART_TOKENS) -> Model:
    """The model of the slices' training texts, from n-grams of up to ``order`` words.

    A context whose followers are all too frequent for a discount counts one occurrence more, which goes to the rest.
    """
    spark, columns = slices.rows.sparkSession, max(order, 2) + 1
    numbering = replace(slices.numbering, part_tokens=part_tokens)
    path = f"{shared_folder(spark).rstrip('/')}/model-{uuid.uuid4().hex}"

    def merged(blocks: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([unpack(b.packed, b.size, columns) for b in blocks[["packed", "size"]].itertuples(index=False)], axis=1)
        rows, n = _counted(rows[:-1], rows[-1].astype(np.int64))
        return pd.DataFrame({"part": blocks["part"].iloc[:1], "size": rows.shape[1], "packed": [pack_sorted(rows, n)]})

    dealt(slices.rows, numbering, order, learn=True).select("part", "size", "packed").groupBy("part").applyInPandas(
        merged, "part long, size long, packed binary").write.parquet(f"{path}/order={max(order, 2)}")
    release_shuffles(spark)
    model = spark.read.schema(_PARTS).parquet(path)
    parts = model.where(F.col("order") == max(order, 2)).select("size", "packed")

    def spread_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf[["packed", "size"]].itertuples(index=False):
                rows = unpack_sorted(row.packed, row.size, columns)
                rows = rows[:, numbering.spread(rows[0]) > 1]
                pairs, n = _counted(rows[[0, -2]], rows[-1].astype(np.int64))
                yield pd.DataFrame({"word": pairs[0].astype(np.int64), "follower": pairs[1].astype(np.int64), "n": n})

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each part's copy of the pairs."""
        for pdf in batches:
            word = pdf["word"].to_numpy()
            times = numbering.spread(word)
            at = np.repeat(np.arange(len(word)), times)
            part = numbering.share_of(word[at], np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times))
            for p in np.unique(part):
                own = pdf.iloc[np.unique(at[part == p])]
                yield pd.DataFrame({"part": [p], "size": len(own), "packed": [pack_sorted(own[["word", "follower"]].to_numpy().T, own["n"])]})

    pairs = parts.mapInPandas(spread_pairs, "word long, follower long, n long").groupBy("word", "follower").agg(F.sum("n").alias("n"))
    pairs.mapInPandas(shared, "part long, size long, packed binary").write.parquet(f"{path}/order=0")
    model = spark.read.schema(_PARTS).parquet(path)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many n-grams have each small count. Of a shared pair's copies one counts, where its word's first share is."""
        for pdf in batches:
            for row in pdf.itertuples():
                rows = unpack_sorted(row.packed, row.size, columns if row.order else 3)
                for n in range(2, order + 1 if row.order else 3):
                    if n > 2:
                        own = rows[n - 2] != NOTHING
                    elif row.order:
                        own = numbering.spread(rows[0]) == 1
                    else:
                        own = numbering.share_of(rows[0], np.zeros(row.size, np.int64)) == row.part
                    counts = _counted(rows[[*range(n - 1), -2]][:, own], rows[-1, own].astype(np.int64))[1]
                    r, grams = np.unique(counts[counts <= MOST_DISCOUNTED + 1], return_counts=True)
                    yield pd.DataFrame({"n": n, "r": r, "grams": grams})

    how_many = model.mapInPandas(sizes, "n int, r long, grams long").groupBy("n", "r").agg(F.sum("grams")).collect()
    release_shuffles(spark)
    grams = slices.words.withColumn("order", F.lit(1)).unionByName(model, allowMissingColumns=True)
    return Model(grams, order, numbering, {
        n: discounts({r: grams for m, r, grams in how_many if m == n}) for n in range(2, order + 1)})


def score(slices: Slices, model: Model) -> DataFrame:
    """The kept columns, n_tokens, n_known, base_score and score of every text of ``slices``.

    Scores are log10 probabilities of the whole text with its end mark: base_score of its single words, score by the
    whole model. A text without words has the end mark alone.
    """
    order, numbering, kept = model.order, model.numbering, model.discounts
    columns = max(order, 2) + 1

    def evaluated(blocks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        part = [*levels(*_opened(rows, columns), numbering, kept, order)] if len(blocks) else []
        texts, sums = [], []
        for _, some in blocks.groupby(blocks["size"].cumsum() // TOKENS_AT_ONCE, sort=False):
            tokens = [unpack(data, size, columns) for data, size in zip(some["packed"], some["size"])]
            *back, word, _ = np.concatenate(tokens, axis=1)
            p, context = np.log10(numbering.single(word)), back[0]
            for n, level in enumerate(part, 2):
                if n > 2:
                    context = _place(level.known, _joined(context, back[n - 2]))
                at, of = _place(level.grams, _joined(context, word)), context if n > 2 else _place(level.contexts, context.astype(np.uint64))
                p = np.where(at < len(level.grams), level.share[at] - level.total[of], p + level.backoff[of])
            for own, end in zip(tokens, some["size"].cumsum()):
                first = np.flatnonzero(np.append(1, own[-1][1:]))
                texts.append(pack(np.cumsum(own[-1])[first]))
                sums.append(np.add.reduceat(p[end - own.shape[1]:end], first).tobytes())
        return blocks[["slice", "part", "singles"]].assign(texts=texts, sums=sums)

    def added(mine: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        row = next(mine.itertuples())
        ends = np.frombuffer(row.ends, np.int64)
        known, base = np.frombuffer(parts["singles"].dropna().iloc[0]).reshape(2, -1)
        total = np.zeros(len(ends))
        for part in parts.sort_values("part").itertuples():
            sums = np.frombuffer(part.sums)
            total[unpack(part.texts, len(sums))[0]] += sums
        return pd.DataFrame({"kept": list(row.kept), "n_tokens": np.diff(ends, prepend=0), "n_known": known.astype(np.int64), "base_score": base, "score": total})

    tokens = dealt(slices.rows, numbering, order, learn=False)
    parts = tokens.groupBy("part").cogroup(model.grams.where("order <> 1").select("order", "part", "size", "packed").groupBy("part")).applyInPandas(
        evaluated, "slice long, part long, singles binary, texts binary, sums binary")
    kept_type = slices.rows.schema["kept"].dataType.elementType
    return slices.rows.select("slice", "kept", "ends").groupBy("slice").cogroup(parts.groupBy("slice")).applyInPandas(
        added, f"kept {kept_type.simpleString()}, n_tokens long, n_known long, base_score double, score double").select(
        "kept.*", "n_tokens", "n_known", "base_score", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model that learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
    slices = text_slices(docs, ["doc_id", "held_out"], ~F.col("held_out"))
    model = train(slices)
    return score(slices, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))

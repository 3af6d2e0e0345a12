"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces.

The pieces, their types and scores come from a SentencePiece model file. White space becomes the marker ``▁``,
a marker is put before the text, and the segmentation with the highest sum of log scores wins; a tie goes to the
longer last piece. A character that no piece covers is written as one piece per UTF-8 byte.

No piece holds a marker after another character, so a text's segmentation is that of its words, each with the
markers before it. Words are segmented once and remembered.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from userfeed.sources.tables import read_table

MARKER = "▁"
MOST_WORDS = 200_000
SLICE_ROWS = 500
#: Words of at most so many bytes are segmented together.
SHORT_BYTES = 64
#: Log score of an uncovered character, below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Added to a piece's rank when log scores are derived from ranks, so that the first ranks do not stand out.
RANK_OFFSET = 10
NORMAL, BYTE = 1, 6
_WORD = re.compile(f"{MARKER}*[^{MARKER}]*")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their log scores; ``byte_ids[b]`` is the id of byte b's piece."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    normal: tuple[bool, ...]
    byte_ids: tuple[int, ...]


def load_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file.

    A unigram model's scores are log probabilities and are used as they are. A merge-based model only ranks its
    pieces; by Zipf's law the piece of rank r then gets the log score ``-log(r + RANK_OFFSET)``.
    """
    from sentencepiece import sentencepiece_model_pb2 as protocol

    model = protocol.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    unigram = model.trainer_spec.model_type == protocol.TrainerSpec.UNIGRAM
    scores = [p.score if unigram else -math.log(i + RANK_OFFSET) for i, p in enumerate(model.pieces)]
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte pieces to fall back on")
    return Vocabulary(tuple(p.piece for p in model.pieces), tuple(float(np.float32(s)) for s in scores),
                      tuple(p.type == NORMAL for p in model.pieces), tuple(byte_ids))


class DoubleArrayTrie:
    """Pieces by their UTF-8 bytes: from state s, byte b leads to ``base[s] + b + 1`` if ``check`` there is s.

    ``base[s]`` itself, the slot of the end mark, is the state of a complete piece, whose id ``value`` gives.
    """

    def __init__(self, entries: dict[bytes, int]):
        size = 1 << 16
        base, check, value = [0] * size, [-1] * size, [-1] * size
        check[0] = 0
        free = 1
        keys = sorted(entries)
        todo = [(0, 0, len(keys), 0)]  # state, its range of keys, bytes consumed
        while todo:
            state, low, high, depth = todo.pop()
            branches: list[tuple[int, int, int]] = []
            for i in range(low, high):
                code = keys[i][depth] + 1 if len(keys[i]) > depth else 0
                if not branches or branches[-1][0] != code:
                    branches.append((code, i, i + 1))
                else:
                    branches[-1] = (code, branches[-1][1], i + 1)
            while check[free] >= 0:
                free += 1
            at = max(1, free - branches[0][0])
            while True:
                if at + 257 > len(check):
                    for array, empty in ((base, 0), (check, -1), (value, -1)):
                        array.extend([empty] * len(array))
                if all(check[at + code] < 0 for code, _, _ in branches):
                    break
                at += 1
            base[state] = at
            for code, i, j in branches:
                check[at + code] = state
                if code:
                    todo.append((at + code, i, j, depth + 1))
                else:
                    value[at] = entries[keys[i]]
        self.base, self.check, self.value = base, check, value


class PieceEncoder:
    """Texts to piece ids and back, with the given vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.trie = DoubleArrayTrie({p.encode(): i for i, (p, n) in enumerate(zip(vocabulary.pieces, vocabulary.normal)) if n})
        normal = [s for s, n in zip(vocabulary.scores, vocabulary.normal) if n]
        self.unknown = min(normal, default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}
        self.arrays = [np.array(a) for a in (self.trie.base, self.trie.check, self.trie.value, vocabulary.scores)]
        self.spaced = [p.replace(MARKER, " ") for p in vocabulary.pieces]
        self.byte_of = {i: b for b, i in enumerate(vocabulary.byte_ids)}

    def segment_together(self, words: list[str]) -> list[list[int]]:
        """What :meth:`segment` gives for each word, advancing all words by a byte at a time."""
        base, check, value, scores = self.arrays
        encoded = [w.encode() for w in words]
        sizes = np.array([len(e) for e in encoded])
        size = int(sizes.max())
        text = np.frombuffer(b"".join([e.ljust(size, b"\0") for e in encoded]), np.uint8).reshape(-1, size).T.astype(np.int64)
        best = np.full((size + 4, len(words)), -np.inf)
        best[0] = 0.0
        came = np.zeros((size + 4, len(words)), np.int32)
        pieces = np.zeros((size + 4, len(words)), np.int32)

        def relax(end, lanes, score, start, piece) -> None:
            better = score > best[end, lanes]
            lanes, end = lanes[better], end if np.isscalar(end) else end[better]
            best[end, lanes], came[end, lanes], pieces[end, lanes] = score[better], start, piece if np.isscalar(piece) else piece[better]

        for start in range(size):
            lanes = np.flatnonzero((best[start] > -np.inf) & (sizes > start))
            so_far, lead = best[start, lanes], text[start, lanes]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            covered = np.zeros(len(lanes), bool)
            live, state = np.arange(len(lanes)), np.zeros(len(lanes), np.int64)
            for end in range(start + 1, size + 1):
                to = base[state] + text[end - 1, lanes[live]] + 1
                on = (check[to] == state) & (sizes[lanes[live]] >= end)
                live, state = live[on], to[on]
                if not len(live):
                    break
                leaf = base[state]
                whole = check[leaf] == state
                hit, piece = live[whole], value[leaf[whole]]
                relax(end, lanes[hit], so_far[hit] + scores[piece], start, piece)
                covered[hit] |= end - start == width[hit]
            bare = ~covered
            relax(start + width[bare], lanes[bare], so_far[bare] + self.unknown, start, -1)
        found = []
        for i, (data, came_i, pieces_i) in enumerate(zip(encoded, came.T.tolist(), pieces.T.tolist())):
            found.append(self._trace(data, came_i, pieces_i))
        return found

    def _trace(self, data: bytes, came: list[int], pieces: list[int]) -> list[int]:
        """Ids along the best path, uncovered characters as bytes."""
        ids: list[int] = []
        end = len(data)
        while end:
            start, piece = came[end], pieces[end]
            ids += [piece] if piece >= 0 else [self.vocabulary.byte_ids[b] for b in reversed(data[start:end])]
            end = start
        ids.reverse()
        return ids

    def segment(self, word: str) -> list[int]:
        """The best segmentation of ``word``, markers included, by Viterbi over its bytes."""
        data = word.encode()
        size = len(data)
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.vocabulary.scores
        best: list[float | None] = [None] * (size + 1)
        best[0] = 0.0
        came, pieces = [0] * (size + 1), [0] * (size + 1)
        start = 0
        while start < size:
            so_far = best[start]
            lead = data[start]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            covered = False
            state = 0
            for end in range(start, size):
                to = base[state] + data[end] + 1
                if check[to] != state:
                    break
                state = to
                leaf = base[state]
                if check[leaf] == state:
                    piece = value[leaf]
                    score = so_far + scores[piece]
                    if best[end + 1] is None or score > best[end + 1]:
                        best[end + 1], came[end + 1], pieces[end + 1] = score, start, piece
                    covered = covered or end + 1 - start == width
            if not covered:
                end = start + width
                score = so_far + self.unknown
                if best[end] is None or score > best[end]:
                    best[end], came[end], pieces[end] = score, start, -1
            start += width
        return self._trace(data, came, pieces)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Piece ids of each whole text; an empty text has none."""
        known = self.known
        if len(known) > MOST_WORDS:
            known.clear()
        cut = [_WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        new = sorted({w for words in cut for w in words}.difference(known), key=len)
        short = [w for w in new if len(w.encode()) <= SHORT_BYTES]
        for at in range(0, len(short), 4096):
            some = short[at:at + 4096]
            known.update((w, np.array(ids, np.int32).tobytes()) for w, ids in zip(some, self.segment_together(some)))
        for w in new:
            if w not in known:
                known[w] = np.array(self.segment(w), np.int32).tobytes()
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in cut]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of piece ids: byte pieces joined to characters, markers to spaces, the first one dropped."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.spaced[i] for i in ids])[1:]
        data = b"".join([bytes([self.byte_of[i]]) if i in self.byte_of else self.spaced[i].encode() for i in ids])
        return data.decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: Vocabulary) -> PieceEncoder:
    """The worker's encoder; a Python worker keeps it, and the words it knows, from task to task."""
    return PieceEncoder(vocabulary)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ids, n_pieces, and round_trip, whether decoding the ids gives the text back.

    Null and empty texts have no ids and decode to the empty text. A text that itself holds the marker decodes to
    spaces there, so its ``round_trip`` is false. Columns of these names are replaced; all rows stay.
    """
    kept = docs.drop("ids", "n_pieces", "round_trip")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                some = batch.slice(at, SLICE_ROWS)
                texts = [t or "" for t in some.column(text_col).to_pylist()]
                found = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                same = [encoder.decode(i.tolist()) == t for i, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays([*some.columns, ids, pa.array(np.diff(ends).astype(np.int64)), pa.array(same)],
                                                 names=[*some.schema.names, "ids", "n_pieces", "round_trip"])

    added = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("n_pieces", "long").add("round_trip", "boolean")
    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *added.fields]))


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every whole document, checked by decoding them again."""
    vocabulary = load_vocabulary(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")

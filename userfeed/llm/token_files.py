"""Token-id files: flat unsigned integers plus 64-bit document offsets, for memory-mapped training readers.

A folder written by :func:`write_token_files` holds

- ``ids/<part>.bin``: the ids of the part's documents, back to back, little-endian, 2 bytes each if the
  vocabulary fits and 4 otherwise; every document ends with the end id;
- ``ids/<part>.offsets``: where each document starts in its part, counted in ids, as little-endian 64-bit
  integers, with the part's length last;
- ``index/``: a Parquet table with one row per document (part, position in it, document id, start, length).

Parts follow the order of document ids. A part's base, the number of ids in all earlier parts, is the prefix sum
of the part lengths. A task names its files afresh, and only tasks that Spark committed are in the index, so a
retried task or a lost executor leaves unreferenced files but never wrong ones.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.session import checkpoint_root
from userfeed.sources.tables import read_table

MOST_WORDS = 600_000
WORDS_A_CALL = 64
#: White space beside a space: there a pre-token may hold more than one space.
_ODD_SPACE = re.compile(r"\s | \s")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, running it once per distinct word.

    Byte-level pre-tokenization always starts a new token at a single space between two other characters, so the
    ids of a text are those of its pieces cut there. Texts that hold the string of an added token, which has an id of
    its own, are encoded whole. Pieces are remembered, up to ``MOST_WORDS`` of them, after
    which the memory starts afresh.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = id_dtype(max(vocabulary.values()))
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        self.end = np.array([end_id], self.dtype).tobytes()
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> tuple[str, list[str]]:
        """The first piece, and the others without the space that each begins with."""
        if any(token in text for token in self.added):
            return text, []
        if _ODD_SPACE.search(text) or text.startswith(" ") or text.endswith(" "):
            first, *rest = _WORD_START.split(text)
            return first, [piece[1:] for piece in rest]
        first, *rest = text.split(" ")
        return first, rest

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), WORDS_A_CALL):
            some = words[i:i + WORDS_A_CALL]
            ids = np.array(self.tokenizer.encode(" " + " ".join(some), add_special_tokens=False).ids, self.dtype)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) == len(some):
                data, width = ids.tobytes(), ids.itemsize
                cuts = [*(starts * width).tolist(), len(data)]
                self.known.update((w, data[a:b]) for w, a, b in zip(some, cuts, cuts[1:]))
            else:  # a piece with spaces of its own
                self.known.update((w, self._ids(" " + w)) for w in some)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as bytes."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        cut = [self._pieces(t) for t in texts]
        self._learn(list({w for _, rest in cut for w in rest}.difference(self.known)))
        known = self.known
        return [b"".join([self._ids(first), *[known[w] for w in rest], self.end]) for first, rest in cut]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The worker's encoder; a Python worker keeps it, and the words it knows, from task to task."""
    return WordEncoder(tokenizer_file, end_id)


def id_dtype(largest: int) -> np.dtype:
    """2 bytes an id where the vocabulary allows, else 4."""
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path`` and the path in it; a path without a scheme is local."""
    local = re.sub(r"^file:/+", "/", path)
    if "://" in local:
        return pafs.FileSystem.from_uri(local)
    return pafs.LocalFileSystem(), local


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the folder described above, in ascending order of ``id_col``.

    ``path`` and ``tokenizer_file`` must be reachable from every executor. Null and empty texts become the end id
    alone; repeated rows are written once each; other columns are ignored; an empty table gives an empty index.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"part string, part_no int, position long, doc_id {id_type}, start long, n_tokens long"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(path)
        part_no = TaskContext.get().partitionId()
        part = f"part-{part_no:06d}-{uuid.uuid4().hex}"
        encoder = word_encoder(tokenizer_file, end_id)
        out, offsets, position = None, [np.zeros(1, "<i8")], 0
        for pdf in batches:
            if not len(pdf):
                continue
            if out is None:
                store.create_dir(f"{root}/ids", recursive=True)
                out = store.open_output_stream(f"{root}/ids/{part}.bin")
            counts = []
            for at in range(0, len(pdf), 500):
                for ids in encoder.encode([t if isinstance(t, str) else "" for t in pdf["text"][at:at + 500]]):
                    out.write(ids)
                    counts.append(len(ids) // encoder.dtype.itemsize)
            ends = offsets[-1][-1] + np.cumsum(counts, dtype="<i8")
            yield pd.DataFrame({"part": part, "part_no": part_no, "position": np.arange(position, position + len(pdf)),
                                "doc_id": pdf["doc_id"], "start": ends - counts, "n_tokens": counts})
            offsets.append(ends)
            position += len(pdf)
        if out is not None:
            out.close()
            with store.open_output_stream(f"{root}/ids/{part}.offsets") as index:
                index.write(np.concatenate(offsets).tobytes())

    (docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(write, schema).write.parquet(f"{path}/index"))


class TokenPart:
    """One part's documents, memory-mapped where the file system is local and read by range elsewhere."""

    def __init__(self, path: str, part: str, dtype: np.dtype):
        store, root = open_store(path)
        name, self.dtype = f"{root}/ids/{part}", dtype
        if isinstance(store, pafs.LocalFileSystem):
            self.ids, self.file = np.memmap(f"{name}.bin", dtype, "r"), None
        else:
            self.ids, self.file = None, store.open_input_file(f"{name}.bin")
        with store.open_input_stream(f"{name}.offsets") as f:
            self.offsets = np.frombuffer(f.read(), "<i8")

    def __getitem__(self, position: int) -> np.ndarray:
        """The ids of the part's document at ``position``, its end id included."""
        start, end = self.offsets[position:position + 2].tolist()
        if self.file is None:
            return self.ids[start:end]
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.dtype)


def read_token_files(spark: SparkSession, path: str, dtype: np.dtype) -> DataFrame:
    """One row per document of a token folder, read back from its files.

    Columns: doc_id, start (ids of all documents before it), n_tokens, and ids_crc32, the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{path}/index")
    id_type = index.schema["doc_id"].dataType.simpleString()
    # One row per part: a few bytes for each file that a task wrote.
    lengths = index.groupBy("part_no", "part").agg(F.sum("n_tokens").alias("n")).orderBy("part_no").collect()
    ends = np.cumsum([0, *(r["n"] for r in lengths)]).tolist()
    bases = dict(zip((r["part"] for r in lengths), ends))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for part, some in pdf.groupby("part", sort=False):
                file = TokenPart(path, part, dtype)
                for doc_id, position in zip(some["doc_id"], some["position"]):
                    ids = file[position]
                    rows.append((doc_id, bases[part] + int(file.offsets[position]), len(ids), zlib.crc32(ids.astype("<u4"))))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.select("part", "position", "doc_id").mapInPandas(
        read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, written to the shared checkpoint folder and read back."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    path = f"{checkpoint_root(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file)
    from tokenizers import Tokenizer

    return read_token_files(spark, path, id_dtype(max(Tokenizer.from_file(tokenizer_file).get_vocab().values())))

"""What the removal of repeated passages finds in a batch, and what it leaves on disk."""

import os

import numpy as np
import pyarrow as pa

from userfeed.llm import repeats
from userfeed.session import shared_folder


def size(folder):
    return sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder.removeprefix("file:")) for name in names)


def test_anchors_of_one_document_leave_no_files(spark):
    letters = np.random.default_rng(5).integers(97, 123, (100, 10_000)).astype(np.uint8)
    docs = spark.createDataFrame([(i, bytes(row).decode()) for i, row in enumerate(letters)], "doc_id long, text string")
    folder = shared_folder(spark)
    before = size(folder)
    assert repeats.remove_repeats(docs).where("n_removed > 0").isEmpty()
    assert size(folder) - before < letters.size / 5


def test_shared_passages_leave_no_files(spark):
    letters = np.random.default_rng(6).integers(97, 123, (50, 10_000)).astype(np.uint8)
    # Each text comes twice with another first letter, so all but that is a passage of an earlier document.
    docs = spark.createDataFrame([(i, f"{i % 2}{bytes(letters[i // 2]).decode()}") for i in range(100)], "doc_id long, text string")
    folder = shared_folder(spark)
    before = size(folder)
    assert repeats.remove_repeats(docs).where("n_removed = 10000").count() == 50
    # Only the spans stay, no copy of the passages.
    assert size(folder) - before < letters.size


def test_spans_of_many_passages_at_once():
    rng = np.random.default_rng(7)
    # Made-up passages over two letters, so that many of their strings are equal; some batches are empty.
    family, earlier = repeats.SuffixFamily(5), {}
    for batch in (40, 0, 1, 60):
        docs = np.sort(rng.integers(0, 30, batch)) + 30 * len(family.levels)
        passages = [bytes(rng.integers(97, 99, size).astype(np.uint8)) for size in rng.integers(5, 20, batch)]
        for doc, passage in zip(docs.tolist(), passages):
            for at in range(len(passage) - 4):
                earlier[passage[at:at + 5]] = min(doc, earlier.get(passage[at:at + 5], doc))
        text, sizes = repeats._bytes_of(pa.array([b"sliced off", *passages], pa.binary())[1:])
        starts, ends, bounds = repeats._spans(family.scan_and_add(text, sizes, docs), sizes - 4, 5)
        assert len(bounds) == batch + 1
        for i, (doc, passage) in enumerate(zip(docs.tolist(), passages)):
            covered = {at + k for at in range(len(passage) - 4) if earlier[passage[at:at + 5]] < doc for k in range(5)}
            spans = list(zip(starts[bounds[i]:bounds[i + 1]].tolist(), ends[bounds[i]:bounds[i + 1]].tolist()))
            assert {x for a, b in spans for x in range(a, b)} == covered

"""The manifest, the importance sample and the language model against plain Python versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from userfeed.llm import backoff, manifest, resampling
from userfeed.session import shared_folder

TEXTS = [None, "", " ", "\n\n  x  \n", "a", "word " * 3000, "Ünïcode 漢字 😀 Tail", "A b", "A b", "12345 !!", "x" * 5000, "a\x7fb_c\x0bd"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and drawn texts in sources of 1 to 300 rows, with extra columns whose names clash with results."""
    rng = random.Random(7)
    words = ["the", "of", "River", "stone", "été", "漢字", "x1", "END", "a", "b"]
    rows = [(i, t, "en" if i % 2 else None, "odd", i, "old", 1.0) for i, t in enumerate(TEXTS)]
    for source, size in [(None, 300), ("b", 1), ("a", 16), ("c", 17), ("é", 257)]:
        for _ in range(size):
            text = " ".join(rng.choices(words, [30, 20, 9, 8, 7, 6, 5, 4, 3, 2], k=rng.randrange(40)))
            rows.append((len(rows), text, "en", source, len(text), "old", 1.0))
    rng.shuffle(rows)
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string, score double").repartition(5)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(r, text):
    values = [r.doc_id, r.source, r.lang, r.n_chars, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root, and each node's siblings level by level."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for i in groups[own]:
                    siblings[i] += [([nodes[j] for j in run if j < own], [nodes[j] for j in run if j > own])]
        groups = [[i for j in run for i in groups[j]] for run in runs]
        nodes = [digest(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("height", [1, 3])
def test_manifest_equals_a_plain_tree(docs, height):
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: tuple(r)[1:] for r in manifest.build_manifest(docs, found={"text": changed}, height=height).collect()}
    trees = defaultdict(list)
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        trees[r.source].append(r)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([leaf(r, r.text) for r in trees[s]]) for s in order}
    root, above = plain_tree([built[s][0] for s in order])
    want = {}
    for s, upper in zip(order, above):
        for r, lower in zip(trees[s], built[s][1]):
            text = r.text.lower() if r.text and r.doc_id % 5 == 0 else r.text
            found = leaf(r, text)
            for left, right in lower + upper:
                found = digest(*left, found, *right)
            proof = digest(*(d for left, right in lower + upper for d in left + right))
            want[r.doc_id] = (leaf(r, r.text), built[s][0], root, proof, found, found == root)
    assert got == want
    assert {v[-1] for v in got.values()} == {True, False}


def test_manifest_of_one_row_repeated_ids_and_no_rows(docs):
    one = manifest.build_manifest(docs.where("doc_id = 4")).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest("")
    twice = manifest.build_manifest(docs.where("doc_id < 9").withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(twice) == 9 and all(r.verified and r.doc_id is None for r in twice)
    assert manifest.build_manifest(docs.limit(0)).count() == 0


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_gains(corpus, target, buckets):
    s, t = Counter(), Counter()
    for into, texts in ((s, corpus), (t, target)):
        for features in texts:
            into.update(crc32(f.encode()) % buckets for f in features)
    return lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_sample_equals_a_plain_version(spark, docs, longest):
    target = spark.createDataFrame([("The river of stone",), (None,), ("",), ("été 漢字 river " * 9,)], "text string")

    def features(text):
        words = plain_words(text)
        return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = docs.collect()
    gain = plain_gains([features(r.text) for r in rows], [features(r.text) for r in target.collect()], 50)
    want, able = {}, []
    for r in rows:
        found = features(r.text)
        weight = sum(gain(crc32(f.encode()) % 50) for f in found) // len(found) if found else 0
        h = int(sha256(f"2024:{r.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[r.doc_id] = [len(found), weight, score, None]
        if len(plain_words(r.text)) >= 20:
            able.append((-score, r.doc_id))
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * 10 // 100], 1):
        want[i][3] = rank
    got = resampling.importance_sample(docs, target, longest=longest, buckets=50).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == want
    assert resampling.importance_sample(docs.limit(0), target.limit(0)).count() == 0


def test_crcs_of_equal_lengths_at_once():
    features = [b"", b"a", b"abc", b"x" * 100, "é漢".encode(), *[bytes([65 + i % 26]) * (i % 70) for i in range(300)]]
    assert resampling.crc_of_all(features).tolist() == [crc32(f) for f in features]


class PlainModel:
    """Katz backoff by its definition, with whole n-grams as keys."""

    def __init__(self, texts, order):
        self.counts = Counter()
        for text in texts:
            tokens = ["\n", *text]
            for end in range(1, len(tokens)):
                for n in range(1, min(order, end + 1) + 1):
                    self.counts[tuple(tokens[end - n + 1:end + 1])] += 1
        self.tokens = sum(c for g, c in self.counts.items() if len(g) == 1)
        self.words = {g[0] for g in self.counts if len(g) == 1}
        self.after = defaultdict(dict)
        for g, c in self.counts.items():
            self.after[g[:-1]][g[-1]] = c
        self.kept = {n: backoff.discounts(Counter(c for g, c in self.counts.items() if len(g) == n)) for n in range(2, order + 1)}

    def p(self, context, word):
        if not context:
            return (self.counts[(word,)] + 1) / (self.tokens + len(self.words) + 1)
        after = self.after.get(context)
        if not after:
            return self.p(context[1:], word)
        total = sum(after.values()) + (min(after.values()) > 5)
        share = lambda c: (self.kept[len(context) + 1][c - 1] if c <= 5 else 1) * c / total
        if word in after:
            return share(after[word])
        return (1 - sum(map(share, after.values()))) / (1 - sum(self.p(context[1:], w) for w in after)) * self.p(context[1:], word)


def test_backoff_scores_equal_the_definition(docs):
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    rows = docs.collect()
    plain = PlainModel([split(r.text) for r in rows if r.doc_id % 3], 3)
    slices = backoff.text_slices(docs, ["doc_id"], F.col("doc_id") % 3 != 0, slice_bytes=2000)
    model = backoff.train(slices, 3)
    assert (model.tokens, model.words) == (plain.tokens, len(plain.words))
    got = {r.doc_id: tuple(r)[1:] for r in backoff.score(slices, model).collect()}
    for r in rows:
        tokens = ["\n", *split(r.text)]
        pairs = [(tuple(tokens[max(0, i - 2):i]), tokens[i]) for i in range(1, len(tokens))]
        known = sum(w in plain.words for _, w in pairs)
        assert got[r.doc_id][:2] == (len(pairs), known)
        assert got[r.doc_id][2:] == pytest.approx((sum(math.log10(plain.p((), w)) for _, w in pairs),
                                                   sum(math.log10(plain.p(c, w)) for c, w in pairs)))
    vocabulary = [*plain.words, "never seen"]
    for context in [(), ("\n",), ("the", "of"), ("of", "never seen"), ("漢字",)]:
        assert sum(plain.p(context, w) for w in vocabulary) == pytest.approx(1)


def test_backoff_without_rows_or_training(docs):
    slices = backoff.text_slices(docs, ["doc_id"], F.lit(None).cast("boolean"))
    untrained = backoff.score(slices, backoff.train(slices)).collect()
    assert len(untrained) == docs.count() and all(r.n_known == 0 and r.score == r.base_score == 0 for r in untrained)
    nothing = backoff.text_slices(docs.limit(0), ["doc_id"], F.lit(True))
    assert backoff.score(nothing, backoff.train(nothing)).count() == 0


def test_backoff_training_leaves_only_the_model(spark, docs):
    slices = backoff.text_slices(docs, ["doc_id"], F.lit(True))
    folder = Path(shared_folder(spark).removeprefix("file:"))
    before = {*folder.iterdir()}
    model = backoff.train(slices)
    assert [path.name.split("-")[0] for path in {*folder.iterdir()} - before] == ["model"]
    assert model.grams.where("order = 1").count() == model.words


def test_backoff_with_frequent_words_spread_over_parts(docs):
    slices = backoff.text_slices(docs, ["doc_id"], F.col("doc_id") % 3 != 0, slice_bytes=2000)
    whole, spread = backoff.train(slices), backoff.train(slices, part_tokens=40)
    assert spread.numbering.parts > 10 and spread.numbering.spread(np.array([backoff.FIRST]))[0] > 1
    assert spread.discounts == whole.discounts and whole.grams.where("order = 0").isEmpty()
    want = {r.doc_id: r.score for r in backoff.score(slices, whole).collect()}
    assert {r.doc_id: r.score for r in backoff.score(slices, spread).collect()} == pytest.approx(want)
    # Other texts are scored by the words of the slices that the model learned from.
    others = backoff.text_slices(docs.where("doc_id % 3 = 0"), ["doc_id"], F.lit(False), like=slices)
    assert {r.doc_id: r.score for r in backoff.score(others, spread).collect()} == pytest.approx({i: p for i, p in want.items() if i % 3 == 0})


def test_backoff_packs_the_model_in_few_bytes(spark):
    # Made-up texts of random words, nearly all of whose triples are new.
    words = np.random.default_rng(1).zipf(1.3, 400_000) % 50_000
    docs = spark.createDataFrame([(i, " ".join(map(str, part))) for i, part in enumerate(np.split(words, 400))], "doc_id long, text string")
    model = backoff.train(backoff.text_slices(docs, ["doc_id"], F.lit(True)))
    size = sum(Path(f.removeprefix("file:")).stat().st_size for f in model.grams.where("order = 3").inputFiles() if "/model-" in f)
    assert size < 6 * model.tokens

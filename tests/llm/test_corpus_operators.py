"""Repeats, near copies, fingerprints, mixing and vector search against brute force, on small rows made up for the tests."""

import hashlib

import numpy as np
import pytest

from userfeed.llm import fingerprints, mixing, neighbors, repeats, similar
from userfeed.llm.components import connected_components


@pytest.fixture(scope="module")
def texts():
    """Random words with exact copies, near copies, a shared passage, short and empty texts and nulls."""
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(2, 8)))
    passage = " ".join(word() for _ in range(30))
    found = [None, "", " ", "a", "a", "two words", "é" * 60, "é" * 61]
    for i in range(60):
        words = [word() for _ in range(rng.integers(3, 120))]
        found.append(" ".join(words) + (passage if i % 3 == 0 else ""))
        if i % 5 == 0:
            found.append(found[-1])
            words[len(words) // 2] = word()
            found.append(" ".join(words))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(3 * i - 20, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key int")


def test_repeats_match_their_definition(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "PART_PASSAGES", 50)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        for j, s in enumerate(strings):
            if s in seen:
                gone[j:j + 50] = True
        seen.update(strings)
        row = found[3 * i - 20]
        assert bytes(row["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (row["n_bytes"], row["n_removed"]) == (len(data), gone.sum())
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_a_common_line_is_shared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_PASSAGES", 20)
    rng = np.random.default_rng(8)
    word = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    texts = [word(60) + line + word(60) for line in ("a line that many documents share..", "and one that is longer than a string of fifty bytes is")
             for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scanned, deal = [], repeats._spread_crowded

    def dealt(*args):
        # Counted here, since the passages are deleted once their spans are known.
        passages = deal(*args)
        scanned.append(passages.select("key", "passage").distinct().groupBy("key").count().collect())
        return passages

    monkeypatch.setattr(repeats, "_spread_crowded", dealt)
    found = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(docs).collect()}
    assert max(r["count"] for r in scanned[0]) <= 20
    seen = set()
    for i, text in enumerate(texts):
        strings = [text[j:j + 50] for j in range(len(text) - 49)]
        assert found[i] == len({k for j, s in enumerate(strings) if s in seen for k in range(j, j + 50)})
        seen.update(strings)


@pytest.mark.parametrize("block", [3000, 3])
def test_near_copies_match_all_pairs(docs, texts, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_ROWS", block)
    found = {r["doc_id"]: r for r in similar.similar_documents(docs).collect()}

    def grams(text):
        words = (text or "").split()
        return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    for i, links in enumerate(linked):
        assert found[3 * i - 20]["n_links"] == len(links)
        group, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - group
            group |= new
            todo += new
        assert found[3 * i - 20]["class_id"] == 3 * min(group) - 20
    assert similar.similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 102), (102, 101)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_edited_texts_and_fingerprints(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(fingerprints.document_fingerprints(spark, scratch).collect())
    whole = [t or "" for t in texts]
    prints = {}
    for i, row in enumerate(rows):
        text, half = whole[i], len(whole[i]) // 2
        edited = text[:len(text) - half] + whole[(i + 1) % len(whole)][:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
    value = [int(r["fingerprint"], 16) for r in rows]
    for r, v in zip(rows, value):
        if r["doc_id"] % 50 == 0:
            assert r["n_near"] == sum((v ^ w).bit_count() <= 20 for w in value) - 1


@pytest.mark.parametrize("ids", [[1, 1, None, 1, None, 7, 7, 9], [None, None], [4], []])
def test_rows_with_null_and_repeated_ids_keep_their_successor(spark, ids):
    rows = [(i, f"text {n % 3}") for n, i in enumerate(ids)]
    found = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string"), range_rows=2).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert sorted(map(str, ((r.doc_id, r.text, r.next_id, r.next_text) for r in found))) == sorted(
        map(str, (a + b for a, b in zip(order, order[1:] + order[:1]))))
    assert sorted(r.row for r in found) == sorted(r.next_row for r in found)
    assert len({r.row for r in found}) == len(ids)


@pytest.mark.parametrize("radius", [3, 6, 20])
def test_near_fingerprints_are_all_found(spark, radius):
    rng = np.random.default_rng(4)
    base = [int.from_bytes(rng.bytes(16), "big") for _ in range(5)]
    value = [b ^ sum(1 << int(i) for i in rng.choice(128, n, replace=False)) for b in base for n in range(24) for _ in range(3)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = spark.createDataFrame([(i, signed(v >> 64), signed(v & (1 << 64) - 1)) for i, v in enumerate(value)],
                                   "doc_id long, high long, low long")
    found = dict(map(tuple, fingerprints.near_counts(prints, prints, radius).collect()))
    assert found == {i: sum((v ^ w).bit_count() <= radius for w in value) - 1 for i, v in enumerate(value)}


def test_near_copies_have_near_fingerprints(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(100):
        words = [f"w{n}" for n in rng.integers(0, 5000, 150)]
        rows.append((2 * i, " ".join(words)))
        for at in (40, 80, 120):  # three of 150 words changed: a similarity of 0.81
            words[at] = "changed"
        rows.append((2 * i + 1, " ".join(words)))
    prints = fingerprints.simhash(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    near = fingerprints.near_counts(prints, prints).where("n_near = 1").count()
    assert near >= 190


def test_targets_share_and_stop():
    targets = mixing.source_targets({"a": 10, "b": 100, "c": 100, None: 0})
    assert targets["a"] == 20 and targets[None] == 0
    assert sum(targets.values()) == pytest.approx(315) and all(t <= 200 for t in targets.values())


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(n)), [None, "x", "y", "z"][i % 4]) for i, n in enumerate(rng.integers(0, 200, 1200))]
    docs = spark.createDataFrame([*rows, (5000, None, "x")], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).toPandas()
    assert len(mix) == len(rows) + 1 and (mix.taken <= 2 * mix["size"]).all()
    for _, group in mix.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) < 200
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(mix.doc_id, mix.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [16384, 20])
def test_nearest_vectors_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(300)] + [(1000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(80)]
    odd = [(2001, None), (2002, [1.0, None, 0.0, 0.0]), (2003, [float("nan")] * 4), (2004, [float("inf")] * 4)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = neighbors.quantized(data)
    found = {}
    for r in sorted(neighbors.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()):
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    x = {i: np.floor(np.float32(v).astype(float) * 256) for i, v in rows}
    for q in (i for i in x if i % 50 == 0):
        assert found[q] == sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5]
    assert neighbors.top_k(vectors.limit(0), vectors).count() == 0

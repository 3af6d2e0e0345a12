"""Delivery jobs over the stored payloads checked against a plain-Python statement of the JSON rules."""

import pyarrow.parquet as pq
import pytest

import json_rules as ref


def deliveries(root):
    t = pq.read_table(f"{root}/payloads.parquet", columns=["payload_id", "body"]).to_pylist()
    return {r["payload_id"]: r["body"] for r in t}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, data_dir):
    root = f"{data_dir}/{request.param}"
    bodies = deliveries(root)
    parsed = {pid: ref.status(b) for pid, b in bodies.items()}
    return root, bodies, parsed


def elements(parsed):
    for pid, (st, _, doc) in parsed.items():
        if st == "ok":
            for pos, el in enumerate(doc["users"]):
                yield pid, pos, el


def test_ids_follow_current_deliveries(spark, stored):
    import pyarrow.parquet as pq2

    from userfeed.plans.loading import new_record_ids

    root, _, parsed = stored
    meta = pq2.read_table(f"{root}/payloads.parquet",
                          columns=["payload_id", "source_id", "load_date", "fetched_at"]).to_pylist()
    best = {}
    for r in meta:
        k = (r["source_id"], r["load_date"])
        if k not in best or (r["fetched_at"], r["payload_id"]) > best[k]:
            best[k] = (r["fetched_at"], r["payload_id"])
    current = {pid: day for (_, day), (_, pid) in best.items()}
    keys = sorted((current[pid], pid, pos) for pid, pos, el in elements(parsed)
                  if pid in current and isinstance(el, dict) and not ref.missing_paths(el))
    start = max(r["id"] for r in pq2.read_table(f"{root}/user_history.parquet", columns=["id"]).to_pylist())
    want = {(pid, pos): start + i + 1 for i, (_, pid, pos) in enumerate(keys)}
    got = {(r.payload_id, r.pos): r.id for r in new_record_ids(spark, root).collect()}
    assert got == want


def test_feed_day_status(spark, stored):
    import pyarrow.parquet as pq2

    from userfeed.plans.loading import feed_day_status

    root, _, parsed = stored
    meta = pq2.read_table(f"{root}/payloads.parquet",
                          columns=["payload_id", "source_id", "load_date", "fetched_at"]).to_pylist()
    groups = {}
    for r in meta:
        groups.setdefault((r["source_id"], r["load_date"]), []).append(r)
    want = {}
    for key, rows in groups.items():
        ids = {r["payload_id"] for r in rows}
        cur = max(rows, key=lambda r: (r["fetched_at"], r["payload_id"]))
        st, _, doc = parsed[cur["payload_id"]]
        acc = rej = 0
        if st == "ok":
            for el in doc["users"]:
                if isinstance(el, dict) and not ref.missing_paths(el):
                    acc += 1
                else:
                    rej += 1
        want[key] = (len(ids), len(rows) - len(ids), cur["payload_id"], st, acc, rej,
                     cur["fetched_at"].date() > key[1])
    got = {(r.source_id, r.load_date): (r.deliveries, r.repeats, r.current_payload_id, r.status, r.accepted,
                                        r.rejected, r.late) for r in feed_day_status(spark, root).collect()}
    assert got == want

"""Gaps in the feeds' paged user lists, against a plain reading of the same deliveries."""

import json
from decimal import Decimal

import pytest

from userfeed.operators.coverage import missing_ranges
from userfeed.operators.ordering import max_before


def plain_gaps(rows):
    feeds, seen = {}, set()
    for number, feed, fetched, body in rows:
        try:
            doc = json.loads(body, parse_float=Decimal)
        except (TypeError, ValueError):
            continue
        users = doc.get("users") if isinstance(doc, dict) else None
        numbers = [doc.get(k) for k in ("skip", "total")] if isinstance(users, list) else [None]
        if number in seen or any(isinstance(n, bool) or not isinstance(n, (int, Decimal)) or n != int(n) or not 0 <= n <= 10**15 for n in numbers):
            continue
        seen.add(number)
        feeds.setdefault(feed, []).append((fetched, number, int(numbers[0]), len(users), int(numbers[1])))
    gaps = []
    for feed, pages in feeds.items():
        at, total = 0, max(pages)[4]
        for start, n in sorted((p[2], p[3]) for p in pages if p[3]) + [(total, 0)]:
            if min(start, total) > at:
                gaps.append((feed, at, min(start, total) - 1))
            at = max(at, start + n)
    return sorted(gaps)


def page(skip, n, total, users=None):
    return json.dumps({"users": [{"id": i} for i in range(n)] if users is None else users, "skip": skip, "total": total})


BODIES = {  # made-up pages of some feeds
    1: [page(0, 3, 10), page(2, 4, 12), page(8, 1, 11)], 2: [page(0, 5, 5)], 3: [page(0, 0, 4)], 4: [page("0", 2, 9), None, "[]"],
    5: [page(30.0, 2, 9), page(1, 1, 9)], 6: [page(1.5, 2, 9), page(0, 1, True)], 7: [page(3, 2, 0)], 8: [page(2, 9, 5), page(0, 1, 5)]}


def test_small_lists(spark):
    rows = [(feed * 10 + i, feed, i, body) for feed, bodies in BODIES.items() for i, body in enumerate(bodies)]
    got = missing_ranges(spark.createDataFrame(rows + rows[:3], "payload_id long, source_id long, fetched_at long, body string"))
    assert sorted(map(tuple, got.collect())) == plain_gaps(rows)
    assert (1, 6, 7) in plain_gaps(rows) and (3, 0, 3) in plain_gaps(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_lists(spark, data_dir, folder):
    payloads = spark.read.parquet(f"{data_dir}/{folder}/payloads.parquet")
    rows = payloads.select("payload_id", "source_id", "fetched_at", "body").collect()
    assert sorted(map(tuple, missing_ranges(payloads).collect())) == plain_gaps(rows)


def test_largest_value_before_each_row(spark):
    values = [5, 1, 7, 7, 2, 9, 3]
    rows = max_before(spark.createDataFrame(enumerate(values), "i long, v long").repartition(3), "v", ["i"], "most").collect()
    assert {r.i: r.most for r in rows} == {i: max(values[:i], default=None) for i in range(len(values))}

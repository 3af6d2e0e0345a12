"""Streaming jobs against their batch definitions, restarts, and daily reruns."""

import datetime as dt
import json
import os

import pytest
from userfeed.plans.loading import append_users, current_records, load_date_rows, stamp_load_date
from userfeed.schema import PAYLOADS_SCHEMA, USERS_SCHEMA
from userfeed.sinks.storage import Warehouse

# Made-up profile records for the tests.
FULL = {"id": 1, "age": 30, "height": 1.7, "weight": 60, "hair": {"color": "Red"},
        "address": {"city": "Austin", "coordinates": {"lat": 1}}, "bank": {}, "company": {"address": {"coordinates": {}}},
        "crypto": {}, "gender": "female", "userAgent": "Mozilla (Linux)", "password": "pw"}


def body(n, extra=()):
    users = [{**FULL, "id": i} for i in range(n)] + list(extra)
    return json.dumps({"users": users})


ROWS = [
    (1, 1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 8), 200, "json", body(2)),
    (2, 2, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 9), 502, "html", "<html>bad gateway</html>"),
    (3, 1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 10), 200, "json", body(3, ["x"])),
    (1, 1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 8), 200, "json", body(2)),
    (4, 3, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 8), 200, "json", '{"users": []}'),
    (5, 1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 4, 8), 200, "json", body(1)),
    (6, 2, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 9), 200, "json", body(1, [{"id": 9}])),
    (3, 1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 10), 200, "json", body(3, ["x"])),
]


def write_inbox(spark, folder, rows, start):
    for i, r in enumerate(rows):
        spark.createDataFrame([r], PAYLOADS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part={start + i:03d}")


def test_append_keeps_every_row_and_dates_it(spark, scratch):
    hist = spark.createDataFrame([(4, 0, dt.date(2026, 1, 1))], "id long, users_id int, date_insertion date")
    hist = spark.createDataFrame([], USERS_SCHEMA).unionByName(hist, allowMissingColumns=True)
    payloads = spark.createDataFrame(ROWS, PAYLOADS_SCHEMA)
    wh = Warehouse(scratch)
    append_users(spark, wh, payloads, hist, cost=4)
    twice = append_users(spark, wh, payloads, hist, cost=4).orderBy("id").collect()
    assert [(r.id, r.users_id, r.date_insertion.day) for r in twice] == [
        (4, 0, 1), (5, 0, 1), (6, 0, 2), (7, 0, 1), (8, 0, 2)]
    assert {(r.pos, r.date_text) for r in stamp_load_date(current_records(payloads)).collect()} >= {(0, "2026-01-02")}


def test_empty_run_date_clears_its_rows(spark, scratch):
    wh = Warehouse(scratch)
    hist = spark.createDataFrame([], USERS_SCHEMA).unionByName(
        spark.createDataFrame([(5, 1, dt.date(2026, 1, 3)), (6, 2, dt.date(2026, 1, 4))],
                              "id long, users_id int, date_insertion date"), allowMissingColumns=True)
    p = spark.createDataFrame(ROWS, PAYLOADS_SCHEMA)
    loaded = load_date_rows(spark, wh, p, hist, dt.date(2026, 1, 3), cost=4)
    assert loaded.count() == 0
    assert sorted(r.id for r in wh.read(spark, "users").collect()) == [6]

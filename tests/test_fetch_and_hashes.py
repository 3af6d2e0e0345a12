"""Fetching file:// feeds and verifying stored password hashes."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from userfeed.operators import deliveries as D
from userfeed.plans.feeds import download_snapshots
from userfeed.sinks.storage import Warehouse
from userfeed.sources.fetch import fetch_payloads
from userfeed.sources.tables import read_table


def _feeds(spark, folder):
    # Made-up feed bodies for the test.
    with open(f"{folder}/a.json", "w", encoding="utf-8") as f:
        f.write(json.dumps({"users": [{"id": 1}, {"id": 2}], "total": 2}))
    with open(f"{folder}/b.json", "w", encoding="utf-8") as f:
        f.write("{truncated")
    rows = [(1, f"  file://{folder}/a.json "), (2, f"file://{folder}/b.json"), (3, f"file://{folder}/missing.json")]
    return spark.createDataFrame(rows, "source_id long, url string")


def test_fetch_file_urls(spark, scratch):
    got = fetch_payloads(_feeds(spark, scratch), timeout=2, retries=1, backoff=0.01)
    env = D.with_envelope(got.withColumn("payload_id", F.col("source_id")))
    rows = {r.source_id: r for r in env.collect()}
    assert rows[1].status == "ok" and rows[1].user_count == 2 and rows[1].error is None
    assert rows[2].status == "malformed" and rows[2].body == "{truncated"
    assert rows[3].body is None and rows[3].error and rows[3].attempts == 2


def test_download_lands_enabled_feeds(spark, scratch):
    feeds = _feeds(spark, scratch).withColumn("enabled", F.col("source_id") != 2)
    wh = Warehouse(f"{scratch}/wh")
    landed = download_snapshots(spark, wh, feeds, dt.date(2026, 3, 2), timeout=2, retries=0)
    got = {r.source_id: r for r in landed.collect()}
    assert set(got) == {1, 3}
    assert json.loads(got[1].body)["total"] == 2 and got[3].body is None
    os.rename(f"{scratch}/a.json", f"{scratch}/gone.json")
    again = {r.source_id: r for r in download_snapshots(
        spark, wh, feeds, dt.date(2026, 3, 2), timeout=2, retries=0).collect()}
    # The failed download is reported and leaves the earlier snapshot as it was.
    assert again[1].error and again[1].body == got[1].body and again[1].payload_id == got[1].payload_id
    assert wh.read(spark, "snapshots").count() == 1

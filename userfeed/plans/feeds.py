"""Jobs over the feed registry: fetching responses and landing them as snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userfeed.operators import deliveries as D
from userfeed.operators.coverage import missing_ranges
from userfeed.operators.keys import max_id
from userfeed.plans.daily import SNAPSHOT_COLUMNS
from userfeed.plans.loading import DEFAULT_RUN_DATE, as_date
from userfeed.sinks.storage import Warehouse
from userfeed.sources.fetch import fetch_payloads
from userfeed.sources.tables import read_table


def fetched_feeds(spark: SparkSession, root: str, timeout: float = 5.0, retries: int = 2) -> DataFrame:
    """Status, body and record count of one GET of every feed URL."""
    feeds = read_table(spark, root, "feed_sources")
    got = fetch_payloads(feeds.select("source_id", "url"), timeout=timeout, retries=retries)
    env = D.with_envelope(got.withColumn("payload_id", F.col("source_id")))
    return env.select("source_id", "url", "http_status", "content_type", "error", "attempts",
                      "fetched_at", "status", F.col("user_count").alias("record_count"), "body")


def download_snapshots(spark: SparkSession, wh: Warehouse, feeds: DataFrame, run_date,
                       timeout: float = 5.0, retries: int = 2) -> DataFrame:
    """Fetch every enabled feed once for ``run_date`` and land the good responses as its snapshots.

    Each response gets a new payload_id after the largest landed one and
    replaces the feed's earlier snapshot of the date. A failed download leaves
    that snapshot alone and is recorded in ``fetches/`` only. Returns one row
    per enabled feed: its landed snapshot, if any, and how this fetch went.
    """
    run_date = as_date(run_date)
    enabled = feeds.where(F.col("enabled")).select("source_id", "url")
    # Responses are written once as the date's raw fetches, so every feed is
    # fetched exactly once and later steps read the stored responses.
    fetches = f"{wh.path('fetches')}/fetch_date={run_date.isoformat()}"
    fetch_payloads(enabled, timeout=timeout, retries=retries).write.mode("overwrite").parquet(fetches)
    got = spark.read.parquet(fetches)
    start = max_id(wh.read(spark, "snapshots"), "payload_id")
    # One row per enabled feed (a registry-sized table), numbered in source order.
    numbered = got.withColumn(
        "payload_id", (F.lit(start) + F.row_number().over(Window.orderBy("source_id"))).cast("long")
    ).withColumn("load_date", F.lit(run_date))
    fresh = numbered.where(F.col("error").isNull() & F.col("body").isNotNull()).select(*SNAPSHOT_COLUMNS)
    wh.add("snapshots", fresh)
    now = wh.read(spark, "snapshots").where(F.col("load_date") == F.lit(run_date)).select(*SNAPSHOT_COLUMNS)
    return got.select("source_id", "http_status", "error", "attempts").join(now, "source_id", "left")


def snapshots_downloaded(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Today's snapshots of every enabled feed of the stored registry, in a fresh warehouse."""
    wh = Warehouse.in_session(spark)
    return download_snapshots(spark, wh, read_table(spark, root, "feed_sources"), run_date)


def list_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The parts of each feed's user list that no stored delivery brought."""
    return missing_ranges(read_table(spark, root, "payloads"))

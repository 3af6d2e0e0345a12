"""JSON documents stored as files (an inbox of fetched bodies)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_files(spark: SparkSession, path: str, load_date: dt.date | None = None) -> DataFrame:
    """Each file under ``path`` as one delivery row: (payload_id, source, load_date, body).

    Files are read whole (a JSON document cannot be split), so the rows feed
    the same envelope parsing as stored payloads. ``payload_id`` is a 64-bit
    hash of the file path; ``load_date`` is the given date or the file's
    modification day.
    """
    raw = spark.read.text(path, wholetext=True)
    source = F.col("_metadata.file_path")
    day = F.lit(load_date) if load_date is not None else F.to_date(F.col("_metadata.file_modification_time"))
    return raw.select(
        F.xxhash64(source).alias("payload_id"),
        source.alias("source"),
        day.alias("load_date"),
        F.col("value").alias("body"),
    )


def read_json_envelope(spark: SparkSession, path: str, load_date: dt.date | None = None) -> DataFrame:
    """Each JSON file under ``path`` with its envelope status and record count."""
    from userfeed.operators.deliveries import with_envelope

    return with_envelope(read_json_files(spark, path, load_date)).select(
        "source", "payload_id", "load_date", "status", F.col("user_count").alias("records")
    )

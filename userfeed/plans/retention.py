"""Deleting what is stored about people whom no feed delivers any more.

People are found in two places: the rows of the users table and the records inside the raw snapshots. Quarantined
records, exports and archived summaries are other stores and stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userfeed.functions.json_text import without_elements
from userfeed.functions.json_values import as_int
from userfeed.operators.deliveries import ENVELOPE_KEY, with_envelope
from userfeed.operators.records import field_value
from userfeed.plans.daily import SNAPSHOT_COLUMNS, land_snapshot
from userfeed.plans.loading import as_date, history
from userfeed.sinks.storage import Warehouse
from userfeed.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 6, 30)
KEEP_DAYS = 90


def snapshot_people(snapshots: DataFrame) -> DataFrame:
    """(payload_id, load_date, status, people): the users_id of each element of a snapshot's users array.

    It is NULL for elements without an id, which belong to nobody.
    """
    ids = F.transform("users", lambda element: as_int(field_value(element, "id")))
    return with_envelope(snapshots).select("payload_id", "load_date", "status", ids.alias("people"))


def inactive_people(users: DataFrame, people: DataFrame, as_of: dt.date, keep_days: int = KEEP_DAYS) -> DataFrame:
    """(users_id, last_seen, table_rows, snapshot_records) of everybody last seen more than ``keep_days`` before ``as_of``.

    ``people`` comes from :func:`snapshot_people`. Somebody known to only one
    of the two stores has 0 for the other.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    seen = users.select("users_id", F.col("date_insertion").alias("day"), one.alias("r"), none.alias("s")).unionByName(
        people.select(F.explode("people").alias("users_id"), F.col("load_date").alias("day"), none.alias("r"), one.alias("s")))
    return seen.where("users_id IS NOT NULL").groupBy("users_id").agg(
        F.max("day").alias("last_seen"), F.sum("r").alias("table_rows"), F.sum("s").alias("snapshot_records"),
    ).where(F.date_diff(F.lit(as_of), "last_seen") > keep_days)


@F.pandas_udf(T.StringType())
def _without_people(bodies: pd.Series, positions: pd.Series) -> pd.Series:
    return pd.Series([without_elements(body, ENVELOPE_KEY, list(gone)) if isinstance(body, str) else None
                      for body, gone in zip(bodies, positions)], dtype=object)


def without_records(snapshots: DataFrame, people: DataFrame, expired: DataFrame, as_of: dt.date, keep_days: int = KEEP_DAYS) -> DataFrame:
    """``snapshots`` without the records of ``expired`` people; all else in a body stays byte for byte.

    A body that is not ok can't be searched, so it becomes NULL once it is
    older than ``keep_days``.
    """
    gone = people.select("payload_id", F.posexplode("people").alias("pos", "users_id")).join(
        expired.select("users_id"), "users_id", "left_semi").groupBy("payload_id").agg(F.collect_list("pos").alias("_gone"))
    marks = people.select("payload_id", "status", "load_date").join(gone, "payload_id", "left").select(
        "payload_id", "_gone", ((F.col("status") != "ok") & (F.date_diff(F.lit(as_of), "load_date") > keep_days)).alias("_old"))
    edited = snapshots.join(marks, "payload_id").withColumn(
        "_new", _without_people(F.when(F.col("_gone").isNotNull(), F.col("body")), F.col("_gone")))
    body = F.when(F.col("_gone").isNotNull(), F.col("_new")).when(~F.col("_old"), F.col("body"))
    return edited.select(*[body.alias("body") if c == "body" else F.col(c) for c in snapshots.columns])


def expire_inactive_people(spark: SparkSession, wh: Warehouse, kept: Warehouse, as_of=DEFAULT_AS_OF,
                           keep_days: int = KEEP_DAYS) -> DataFrame:
    """Write the users table and the snapshots of ``wh`` to the new warehouse ``kept``, without inactive people.

    Returns who was left out, as :func:`inactive_people` does. ``wh`` stays as
    it is, so a stopped run loses nothing; once ``kept`` has taken its place,
    dropping ``wh`` completes the deletion.
    """
    as_of = as_date(as_of)
    users = wh.read(spark, "users")
    snapshots = wh.read(spark, "snapshots").select(*SNAPSHOT_COLUMNS)
    # Written once, for every reader to see the same people, and into ``wh``, to go with it.
    folder = wh.path(f"expiry/{uuid.uuid4().hex}")
    snapshot_people(snapshots).write.parquet(f"{folder}/people")
    people = spark.read.parquet(f"{folder}/people")
    inactive_people(users, people, as_of, keep_days).write.parquet(f"{folder}/expired")
    expired = spark.read.parquet(f"{folder}/expired")
    kept.replace("snapshots", without_records(snapshots, people, expired, as_of, keep_days))
    kept.add_users(users.join(expired.select("users_id"), "users_id", "left_anti").select(*users.columns), "kept-people")
    return expired


def people_expired(spark: SparkSession, root: str) -> DataFrame:
    """Everybody whom the stored tables last saw more than 90 days ago, removed from copies in fresh warehouses."""
    wh = Warehouse.in_session(spark)
    wh.history = history(spark, root)
    land_snapshot(spark, wh, read_table(spark, root, "payloads"))
    return expire_inactive_people(spark, wh, Warehouse.in_session(spark))

"""Loading profile records into the users table.

A load takes the accepted records of the current deliveries, projects the
52 typed columns, gives them dense ids continuing the table's, hashes the
passwords as the last step (no table or export ever holds the clear text;
shuffle files do until then, so the recommended session encrypts them) and
replaces the load dates' partitions of the users table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.functions.passwords import hash_passwords
from userfeed.operators import deliveries as D
from userfeed.operators.keys import assign_ids, max_id
from userfeed.operators.records import project_users
from userfeed.schema import USERS_COLUMNS
from userfeed.sinks.storage import Warehouse
from userfeed.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2026, 3, 2)
RECORD_KEYS = ["payload_id", "source_id", "load_date"]


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def current_records(payloads: DataFrame, run_date=None) -> DataFrame:
    """Unnested elements of the current deliveries (of ``run_date`` only, when given)."""
    if run_date is not None:
        payloads = payloads.where(F.col("load_date") == F.lit(as_date(run_date)))
    return D.unnest_records(D.with_envelope(D.current_deliveries(payloads)), keep=RECORD_KEYS)


def all_delivery_records(payloads: DataFrame) -> DataFrame:
    """Unnested elements of every distinct delivery, re-fetches included."""
    return D.unnest_records(D.with_envelope(D.distinct_deliveries(payloads)), keep=RECORD_KEYS)


def typed_rows(accepted: DataFrame, start: int, date_col: str = "load_date", cost: int = 10,
               run_date=None) -> DataFrame:
    """users-table rows of accepted records: ids from ``start`` + 1, hashed passwords."""
    typed = project_users(accepted, keys=["payload_id", "pos", date_col])
    ided = assign_ids(typed, start, date=date_col)
    date = F.lit(as_date(run_date)) if run_date is not None else F.col(date_col)
    dated = ided.withColumn("date_insertion", date).select(*USERS_COLUMNS)
    return hash_passwords(dated, "users_password", cost, keys=["id"])


def stamp_load_date(accepted: DataFrame) -> DataFrame:
    """(payload_id, pos, date_insertion, date_text): each record's run date and its yyyy-MM-dd text."""
    return accepted.select(
        "payload_id",
        "pos",
        F.col("load_date").alias("date_insertion"),
        F.date_format("load_date", "yyyy-MM-dd").alias("date_text"),
    )


def hashed_passwords(accepted: DataFrame, cost: int = 10) -> DataFrame:
    """(payload_id, pos, users_password) with a fresh bcrypt hash per record."""
    clear = project_users(accepted, fields=[("password", "text")])
    return hash_passwords(clear, "users_password", cost, keys=["payload_id", "pos"])


def users_table(spark: SparkSession, wh: Warehouse, history: DataFrame) -> DataFrame:
    """The users table: ``history`` where it is stored, plus the rows the warehouse has loaded."""
    wh.history = history
    return wh.read(spark, "users").select(*USERS_COLUMNS)


def load_date_rows(spark: SparkSession, wh: Warehouse, payloads: DataFrame, history: DataFrame,
                   run_date, cost: int = 10, env: DataFrame | None = None) -> DataFrame:
    """Replace ``run_date``'s users rows with its accepted current records; returns them.

    Ids continue after the largest id dated otherwise, so a rerun of the
    date gives the same ids. Rejected deliveries and records go to the
    quarantine. ``env`` may pass the date's already parsed current
    deliveries (``with_envelope``) to avoid parsing them again.
    """
    run_date = as_date(run_date)
    table = users_table(spark, wh, history)
    start = max_id(table.where(F.col("date_insertion") != F.lit(run_date)))
    own = env is None
    if own:
        day = payloads.where(F.col("load_date") == F.lit(run_date))
        # The date's parsed deliveries feed both the quarantine and the load.
        env = D.with_envelope(D.current_deliveries(day)).persist(StorageLevel.MEMORY_AND_DISK)
    records = D.unnest_records(env, keep=RECORD_KEYS)
    write_quarantine(wh, records, env, run_date)
    rows = typed_rows(D.accepted_records(records), start, run_date=run_date, cost=cost)
    wh.replace_users(rows, run_date.isoformat())
    if own:
        env.unpersist()
    return wh.read(spark, "users").where(F.col("date_insertion") == F.lit(run_date)).select(*USERS_COLUMNS)


def write_quarantine(wh: Warehouse, records: DataFrame, enveloped: DataFrame, run_date=None) -> None:
    """Store rejected deliveries and records, with raw content, under the load date.

    With ``run_date`` the deliveries are that date's, and its earlier
    quarantine goes even when nothing is rejected now.
    """
    rejected = D.quarantine(enveloped, records).join(enveloped.select("payload_id", "load_date"), "payload_id")
    wh.replace("quarantine", rejected, *([] if run_date is None else [as_date(run_date)]))


def append_users(spark: SparkSession, wh: Warehouse, payloads: DataFrame, history: DataFrame,
                   cost: int = 10) -> DataFrame:
    """Append every accepted current record, dated by its load_date, with ids after the table's largest.

    Never updates or deduplicates: a user already in the table is appended
    again. Returns the table after the append.
    """
    table = users_table(spark, wh, history)
    start = max_id(table)
    rows = typed_rows(D.accepted_records(current_records(payloads)), start, cost=cost)
    wh.add_users(rows, f"append-{uuid.uuid4().hex}")
    return wh.read(spark, "users").select(*USERS_COLUMNS)


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_history")


# Jobs over the stored tables ------------------------------------------------


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")


def load_dates(spark: SparkSession, root: str) -> DataFrame:
    """Run date of every accepted current record."""
    return stamp_load_date(D.accepted_records(current_records(_payloads(spark, root))))


def new_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids continuing the users table for every accepted current record."""
    start = max_id(history(spark, root))
    accepted = D.accepted_records(current_records(_payloads(spark, root)))
    return assign_ids(accepted.select("payload_id", "pos", "load_date"), start).select(
        "payload_id", "pos", "load_date", "id"
    )


def password_hashes(spark: SparkSession, root: str) -> DataFrame:
    """A fresh bcrypt hash of every accepted record's password, over all deliveries."""
    return hashed_passwords(D.accepted_records(all_delivery_records(_payloads(spark, root))))


def users_after_append(spark: SparkSession, root: str) -> DataFrame:
    """The users table after appending every accepted current record, as (id, users_id, date_insertion)."""
    wh = Warehouse.in_session(spark)
    return append_users(spark, wh, _payloads(spark, root), history(spark, root)).select(
        "id", "users_id", "date_insertion"
    )


def feed_day_status(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and load date: deliveries, repeats, the current one, its status and record counts."""
    p = _payloads(spark, root)
    stats = p.groupBy("source_id", "load_date").agg(
        F.countDistinct("payload_id").alias("deliveries"),
        F.count(F.lit(1)).alias("_rows"),
    )
    choice = D.current_choice(p)
    counted = D.distinct_results(D.with_record_counts(D.with_envelope(D.current_rows(p))).select(
        "payload_id", "status", "accepted", "rejected"
    ))
    return (
        stats.join(choice, ["source_id", "load_date"])
        .join(counted, "payload_id")
        .select(
            "source_id",
            "load_date",
            "deliveries",
            (F.col("_rows") - F.col("deliveries")).alias("repeats"),
            F.col("payload_id").alias("current_payload_id"),
            "status",
            "accepted",
            "rejected",
            (F.to_date("fetched_at") > F.col("load_date")).alias("late"),
        )
    )

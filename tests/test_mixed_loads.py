"""Report counts follow the users table whatever mix of ingests, daily loads and replays changed it."""

import datetime as dt
from test_streaming_and_daily import body

from userfeed.operators.reports import profile_count_cube
from userfeed.schema import USERS_SCHEMA
from userfeed.sinks.storage import Warehouse


def delivery(number, feed, day, fetched_day, records, hour=8):
    return (number, feed, dt.date(2026, 1, day), dt.datetime(2026, 1, fetched_day, hour), 200, "json", body(records) if records else "[]")


def stored(spark, *days):
    rows = [(i, i, dt.date(2026, 1, day)) for i, day in enumerate(days, 1)]
    return spark.createDataFrame([], USERS_SCHEMA).unionByName(
        spark.createDataFrame(rows, "id long, users_id int, date_insertion date"), allowMissingColumns=True)


def by_day(wh, spark):
    return {r[0].day: r[1] for r in wh.read(spark, "users").groupBy("date_insertion").count().collect()}


def counts_match(wh, spark):
    table, counts = profile_count_cube(wh.read(spark, "users")), wh.user_counts(spark)
    return sorted(map(str, table.collect())) == sorted(map(str, counts.collect()))


DELIVERIES = [
    delivery(1, 1, 1, 1, 2), delivery(2, 1, 1, 1, 3, hour=9), delivery(3, 2, 1, 1, 1),  # day 1: feed 1's later fetch counts
    delivery(4, 1, 2, 3, 4),  # only fetched after day 2 has ended
    delivery(5, 1, 1, 4, 5),  # late for day 1
    delivery(6, 1, 4, 4, 0),  # nothing to load: day 4 is emptied
    delivery(7, 1, 5, 5, 1),
]
EXPECTED = {1: 3 + 1 + 5, 2: 1 + 4, 5: 1, 9: 1}


def test_a_load_stopped_before_its_marker_changes_nothing(spark, scratch):
    wh = Warehouse(scratch, stored(spark, 1, 2))
    wh.add_users(stored(spark, 1), "first")
    stored(spark, 1, 1, 1).write.partitionBy("date_insertion").parquet(f"{wh.users}/load=stopped")
    assert by_day(wh, spark) == {1: 2, 2: 1} and counts_match(wh, spark)
    wh.add_users(stored(spark, 1), "first")  # replayed
    wh.replace_users(stored(spark, 2), "2026-01-01")
    assert by_day(wh, spark) == {2: 2} and counts_match(wh, spark)

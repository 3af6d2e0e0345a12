"""Dated profile versions of users who are loaded again and again."""

import datetime as dt

from pyspark.sql import functions as F

from userfeed.operators.versions import profile_versions
from userfeed.schema import USERS_SCHEMA


def loads(spark, rows):
    """Made-up users rows: (id, users_id, day, city, height, password)."""
    df = spark.createDataFrame(rows, "id long, users_id int, day int, city string, height double, password string")
    given = {"id": df.id, "users_id": df.users_id, "date_insertion": F.date_add(F.lit("2026-01-01").cast("date"), df.day),
             "users_address_city": df.city, "users_height": df.height, "users_password": df.password}
    return df.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USERS_SCHEMA])


def test_versions_follow_changes_and_returns(spark):
    nan = float("nan")
    table = loads(spark, [
        (5, 1, 0, "Rome", nan, "a"), (2, 1, 1, "Rome", nan, "b"), (3, 1, 1, "rome", 0.0, "b"), (9, 1, 2, "rome", -0.0, "b"),
        (4, 1, 3, "Rome", nan, None), (1, 2, 5, None, None, "x"), (7, 2, 5, None, None, "y")])
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    both = ["users_height", "users_address_city"]
    assert sorted(tuple(r) for r in profile_versions(table).collect()) == [
        (1, 1, 5, day(0), day(1), 2, []), (1, 2, 3, day(1), day(3), 2, both), (1, 3, 4, day(3), None, 1, both),
        (2, 1, 1, day(5), None, 2, [])]
    assert profile_versions(table.limit(0)).count() == 0


def test_one_user_with_very_many_loads_is_spread_over_tasks(spark):
    # The profile changes at every thousandth load; the user's rows fill several ranges.
    rows = [(i, 1, i // 100, f"city {i // 1000}", 1.0, "p") for i in range(20_000)] + [(20_000, 2, 0, "Rome", 1.0, "p")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.users_id, r.version): (r.first_id, r.loads) for r in profile_versions(loads(spark, rows).repartition(7)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {**{(1, v + 1): (v * 1000, 1000) for v in range(20)}, (2, 1): (20_000, 1)}

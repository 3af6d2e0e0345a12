"""People whom no feed delivers any more leave the users table and the raw snapshots."""

import datetime as dt
import json

from pyspark.sql import functions as F
from userfeed.plans.loading import history
from userfeed.plans.retention import expire_inactive_people
from userfeed.schema import USERS_SCHEMA
from userfeed.sinks.storage import Warehouse
from userfeed.sources.tables import read_table

AS_OF = dt.date(2026, 6, 30)
OLD, LAST_KEPT = dt.date(2026, 3, 31), dt.date(2026, 4, 1)


def test_only_inactive_people_go(spark, scratch):
    wh, kept = Warehouse(f"{scratch}/a"), Warehouse(f"{scratch}/b")
    loads = spark.createDataFrame([(1, 1, OLD), (2, 1, OLD), (3, 2, OLD), (4, 3, LAST_KEPT), (5, 9, OLD)], "id long, users_id int, day date")
    given = {"id": loads.id, "users_id": loads.users_id, "date_insertion": loads.day}
    wh.history = loads.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USERS_SCHEMA])
    # Made-up bodies: ids as text and fractions, elements without an id, spaces, and bodies that hold no users array.
    rows = [(1, OLD, '{"users":[ {"id":"1","x":1.50}, {"id":3.7},7,{"x":[{"id":1}]}, {"id":4} ],"total":1.0}'), (2, LAST_KEPT, '{"users":[{"id":9}]}'),
            (3, OLD, '{"users":{"id":1}}'), (4, LAST_KEPT, "{"), (5, OLD, None), (6, OLD, '{"users":[{"id":4}]}')]
    snaps = spark.createDataFrame([(k, k, day, body) for k, day, body in rows], "source_id long, payload_id long, load_date date, body string")
    wh.replace("snapshots", snaps.withColumn("fetched_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")))

    assert {tuple(r) for r in expire_inactive_people(spark, wh, kept, AS_OF).collect()} == {(1, OLD, 2, 1), (2, OLD, 1, 0), (4, OLD, 0, 2)}
    assert {r.id for r in kept.read(spark, "users").collect()} == {4, 5}
    assert {r.payload_id: r.body for r in kept.read(spark, "snapshots").collect()} == {
        1: '{"users":[ {"id":3.7},7,{"x":[{"id":1}]}],"total":1.0}', 2: rows[1][2], 3: None, 4: "{", 5: None, 6: '{"users":[]}'}
    assert expire_inactive_people(spark, kept, Warehouse(f"{scratch}/c"), AS_OF).isEmpty()

"""Row numbers and running sums over a whole table's order."""

import random

from pyspark.sql import functions as F

from userfeed.operators.ordering import number_rows, sums_before


def test_numbers_and_sums_follow_the_order_over_many_ranges(spark):
    rng = random.Random(4)
    keys = [None, *rng.sample(range(100_000), 5_000)]
    rows = [(k, rng.randrange(9)) for k in keys]
    df = spark.createDataFrame(rows, "k long, n long").repartition(13)
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    order = [F.col("k").desc_nulls_last()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = {r.k: r.i for r in number_rows(df, order, "i").collect()}
        sums = {r.k: r.s for r in sums_before(df, "n", order, "s").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered == {k: i for i, (k, _) in enumerate(ordered, 1)}
    before, want = 0, {}
    for k, n in ordered:
        want[k] = before
        before += n
    assert sums == want


def test_equal_and_no_rows(spark):
    df = spark.createDataFrame([(1,)] * 5, "k long")
    assert sorted(r.i for r in number_rows(df, ["k"], "i").collect()) == [1, 2, 3, 4, 5]
    assert number_rows(df.limit(0), ["k"], "i").count() == 0
    assert sums_before(df.limit(0), "k", ["k"], "s").count() == 0

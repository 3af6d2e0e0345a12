"""Streams over a stored table of several part files, and audits of stored text that ends in a line feed."""

from userfeed.operators.audits import BCRYPT_HASH_PATTERN


def test_a_hash_with_a_line_feed_is_malformed(spark):
    # Made-up hashes.
    good = "$2a$10$" + "a" * 53
    found = spark.createDataFrame([(good,), (good + "\n",)], "h string").selectExpr(f"h rlike r'{BCRYPT_HASH_PATTERN}' as ok")
    assert [r["ok"] for r in found.collect()] == [True, False]

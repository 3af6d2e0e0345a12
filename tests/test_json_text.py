"""Cutting and editing JSON texts: deep and large bodies keep their records, redaction changes nothing else."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from userfeed.functions import json_text as J
from userfeed.operators import deliveries as D

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5) | st.sampled_from(['"', "\\", 'a"}', "[,:"]),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["password", "a", 'q"', "users"]), inner, max_size=3),
    max_leaves=12)


@settings(max_examples=200, deadline=None)
@given(st.lists(VALUES, max_size=4), VALUES, st.booleans(), st.sampled_from([None, 1]))
def test_only_the_records_own_member_goes(users, other, escaped, indent):
    text = json.dumps({"x": other, "users": users, "y": other}, ensure_ascii=escaped, indent=indent)
    new, removed = J.without_member(text, "users", "password")
    expected = [{k: v for k, v in u.items() if k != "password"} if isinstance(u, dict) else u for u in users]
    assert json.loads(new) == {"x": other, "users": expected, "y": other}
    assert removed == sum(isinstance(u, dict) and "password" in u for u in users)


@settings(max_examples=100, deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=5), st.sets(st.integers(0, 4)))
def test_elements_go_by_position(users, gone):
    new = J.without_elements(json.dumps({"users": users, "total": 3}), "users", sorted(gone))
    assert json.loads(new) == {"users": [u for i, u in enumerate(users) if i not in gone], "total": 3}


def test_escaped_key_is_found():
    assert J.without_member('{"users":[{"pass\\u0077ord" : 1, "a":2}]}', "users", "password") == ('{"users":[{ "a":2}]}', 1)


def nested(levels):
    return '{"k":[0,' * levels + '"end"' + "]}" * levels


@pytest.fixture(scope="module")
def refused(spark):
    """Bodies that the parser refuses as a whole, among others."""
    bodies = [
        '{"users":[{"id":1},{"id":2,"x":' + nested(1500) + ',"y":"last"}],"total":2}',
        '{"users":[{"id":3}],"more":' + nested(1500) + "}",
        '{"users":[{"id":4,"x":' + nested(1500) + '},{"id":5 6}]}',
        '{"more":' + nested(1500) + "}",
        '{"users":[{"id":7}]}',
        '{"users":[{"id":8}',
        nested(1500)]
    return D.with_envelope(spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string"))


def test_a_body_in_pieces_equals_its_text(spark):
    """Every record of a body that holds one value too long for the parser and thousands of short ones."""
    rows = spark.range(1).select(F.col("id").alias("payload_id"), F.concat(
        F.lit('{"users":['), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3000)), lambda i: F.concat(
            F.lit('{"id":'), i.cast("string"), F.lit(',"name":"'), F.repeat(F.lit("n"), 5000), F.lit('"}'))), ","),
        F.lit('],"deep":' + nested(600) + "}")).alias("body"))
    got = D.unnest_records(D.with_envelope(rows), keep=["payload_id"])
    ids = got.select(F.try_variant_get("element", "$.id", "int").alias("id"))
    assert ids.agg(F.count("id"), F.sum("id")).first() == (3000, 3000 * 3001 // 2)

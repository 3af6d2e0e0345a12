"""Lenient JSON value coercion and envelope validation."""

import pytest
from pyspark.sql import functions as F

from userfeed.functions.json_values import as_double, as_int, as_text, json_kind
from userfeed.operators import deliveries as D

# (JSON value, as text, as int, as double)
COERCION = [
    ("null", "null", 0, 0.0),
    ("29", "29", 29, 29.0),
    ('"29"', "29", 29, 29.0),
    ("29.9", "29.9", 29, 29.9),
    ('"29.9"', "29.9", 29, 29.9),
    ("170.0", "170.0", 170, 170.0),
    ("1.50", "1.5", 1, 1.5),
    ("0.0001", "1.0E-4", 0, 0.0001),
    ('"abc"', "abc", 0, 0.0),
    ("true", "true", 1, 1.0),
    ("false", "false", 0, 0.0),
    ("{}", "", 0, 0.0),
    ('{"a": 1}', "", 0, 0.0),
    ("[1, 2]", "", 0, 0.0),
    ('" 42 "', " 42 ", 42, 42.0),
    ('"99999999999"', "99999999999", 0, 99999999999.0),
    ("-7.9", "-7.9", -7, -7.9),
    ("123456789012345678901234567890", "123456789012345678901234567890", None, None),
    ('"007"', "007", 7, 7.0),
]


def test_coercion_table(spark):
    docs = spark.createDataFrame([(c[0],) for c in COERCION], "j string").select(
        "j", F.parse_json("j").alias("v"))
    got = {r.j: (r.t, r.i, r.d) for r in docs.select(
        "j", as_text(F.col("v")).alias("t"), as_int(F.col("v")).alias("i"),
        as_double(F.col("v")).alias("d")).collect()}
    for j, text, i, d in COERCION:
        assert got[j][0] == text, j
        if i is not None:
            assert got[j][1] == i, j
            assert got[j][2] == pytest.approx(d), j


def test_absent_value_is_null(spark):
    df = spark.createDataFrame([('{"a": 1}',)], "j string").select(
        F.try_variant_get(F.parse_json("j"), "$.b", "variant").alias("v"))
    r = df.select(as_text(F.col("v")), as_int(F.col("v")), as_double(F.col("v")), json_kind(F.col("v"))).first()
    assert tuple(r) == (None, None, None, None)


ENVELOPES = [
    ('{"users":[{"id":1}]}', True, "object", "ok", 1),
    ("{}", True, "object", "missing", None),
    ('{"Users":[1]}', True, "object", "missing", None),
    ('{"users":{}}', True, "object", "not_array", None),
    ('{"users":null}', True, "object", "not_array", None),
    ('{"users":"[]"}', True, "object", "not_array", None),
    ('{"users":[]}', True, "object", "empty", None),
    ("{bad", False, None, "malformed", None),
    ("", False, None, "malformed", None),
    (None, False, None, "malformed", None),
    ('{"users":[1]} trailing', False, None, "malformed", None),
    ('{"users":[1]}}', False, None, "malformed", None),
    ('1] x [', False, None, "malformed", None),
    ('{"a":1,"a":2}', False, None, "malformed", None),
    ('  {"users":[1, "x"]}\n', True, "object", "ok", 2),
    ("[1, 2]", True, "array", "missing", None),
    ('"text"', True, "string", "missing", None),
    ("12", True, "number", "missing", None),
    ("null", True, "null", "missing", None),
    ("true", True, "boolean", "missing", None),
]


def test_envelope_types_and_status(spark):
    rows = [(i, e[0]) for i, e in enumerate(ENVELOPES)]
    deliveries = spark.createDataFrame(rows, "payload_id long, body string")
    types = {r.payload_id: (r.is_json, r.top_type) for r in D.read_envelope(deliveries).collect()}
    status = {r.payload_id: (r.status, r.user_count) for r in D.validate_envelope(deliveries).collect()}
    for i, (body, is_json, top, st, n) in enumerate(ENVELOPES):
        assert types[i] == (is_json, top), body
        assert status[i] == (st, n), body


RECORD = {
    "id": 1, "age": 29, "height": 170.5, "weight": 63.25, "hair": {"color": "Brown"},
    "address": {"coordinates": {"lat": 1.0}}, "bank": {}, "company": {"address": {"coordinates": {}}},
    "crypto": {"coin": "x"}, "email": "a@example.com",
}


def _records(spark, elements):
    import json

    body = json.dumps({"users": elements})
    env = D.with_envelope(spark.createDataFrame([(1, body)], "payload_id long, body string"))
    return D.unnest_records(env, keep=["payload_id"])


def test_required_paths(spark):
    variants = [
        dict(RECORD),
        {k: v for k, v in RECORD.items() if k != "email"},
        {**RECORD, "email": None},
        {k: v for k, v in RECORD.items() if k != "age"},
        {**RECORD, "age": None},
        {k: v for k, v in RECORD.items() if k != "hair"},
        {**RECORD, "hair": None},
        {**RECORD, "address": None},
        {**RECORD, "extra": [1, 2]},
        "not an object",
        7,
        {k: v for k, v in RECORD.items() if k not in ("age", "crypto")},
    ]
    rej = {r.pos: (r.reason, r.missing) for r in D.rejected_records(_records(spark, variants)).collect()}
    assert rej == {
        3: ("incomplete", ["age"]),
        5: ("incomplete", ["hair"]),
        7: ("incomplete", ["address.coordinates"]),
        9: ("not_object", []),
        10: ("not_object", []),
        11: ("incomplete", ["age", "crypto"]),
    }
    ids = {r.pos: (r.element_type, r.id_text) for r in D.element_id_text(_records(spark, variants)).collect()}
    assert ids[0] == ("object", "1") and ids[9] == ("string", None) and ids[10] == ("number", None)


TEXT_NUMBERS = ["inf", "nan", "NaN", "Infinity", "-Infinity", "1_000", "1.5f", "2d", "0x10", " +7 ", "-", "+",
                "1e3", "2147483648", "-2147483648", "9.99e9", "\t12\n", "1.", ".5", "1e", "", "007", "-0"]


def test_text_to_number_follows_java_parsing(spark):
    import json

    import json_rules as ref

    df = spark.createDataFrame([(json.dumps(t),) for t in TEXT_NUMBERS], "j string").select(
        "j", F.parse_json("j").alias("v"))
    got = {r.j: (r.i, r.d) for r in df.select("j", as_int(F.col("v")).alias("i"),
                                              as_double(F.col("v")).alias("d")).collect()}
    for t in TEXT_NUMBERS:
        want = (ref.as_int(t), ref.as_double(t))
        have = got[json.dumps(t)]
        assert have[0] == want[0], (t, have, want)
        assert have[1] == pytest.approx(want[1], nan_ok=True), (t, have, want)

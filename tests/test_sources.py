"""JSON inbox files, text lines and strict validation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from userfeed.operators import deliveries as D
from userfeed.sources.json_files import read_json_files
from userfeed.sources.lines import scan_lines


def test_json_files_parse_like_payloads(spark, scratch):
    docs = {"a.json": '{"users": [{"id": 1}, {"id": 2}]}', "b.json": "{bad", "c.json": '\n{"users": []}\n'}
    for name, text in docs.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    files = read_json_files(spark, scratch, dt.date(2026, 1, 1))
    got = {r.source.rsplit("/", 1)[-1]: (r.status, r.user_count)
           for r in D.with_envelope(files).select("source", "status", "user_count").collect()}
    assert got == {"a.json": ("ok", 2), "b.json": ("malformed", None), "c.json": ("empty", None)}
    assert files.select(F.countDistinct("payload_id")).first()[0] == 3


def test_strict_validation_raises(spark):
    df = spark.createDataFrame([(1, '{"users": [1]}'), (2, "{}")], "payload_id long, body string")
    with pytest.raises(ValueError, match="missing"):
        D.validate_envelope(df, strict=True)
    assert D.validate_envelope(df.where("payload_id = 1"), strict=True).count() == 1


def test_lines_keep_blanks_bom_and_mixed_endings(spark):
    files = spark.createDataFrame(
        [("a", "﻿registers\r\n10\r\n\r\n"), ("b", "x\ry\nz"), ("c", ""), ("d", "\n")],
        "file_name string, content string")
    got = {(r.file_name, r.line_no): r.line for r in scan_lines(files).collect()}
    assert got == {("a", 1): "﻿registers", ("a", 2): "10", ("a", 3): "", ("b", 1): "x",
                   ("b", 2): "y", ("b", 3): "z", ("d", 1): ""}

"""Sinks read back exactly: CSV export, snapshots, summary files."""

import datetime as dt
import glob
import json
from userfeed.sinks.summary_files import read_summary, write_summary

# Made-up records whose values stress CSV quoting.
ODD_VALUES = ["a,b", 'say "hi"', "line\nbreak", "cr\rhere", " padded ", "null", "007", "Zoë", "", "\\"]


def _payloads(spark, bodies):
    rows = [(i + 1, 1, dt.date(2026, 1, 1 + i % 2), dt.datetime(2026, 1, 1, 10, i), 200, "application/json", b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, source_id long, load_date date, "
                                       "fetched_at timestamp_ntz, http_status int, content_type string, body string")


def test_summary_file_round_trip(spark, scratch):
    lines = spark.createDataFrame([(1, "registers"), (2, "3"), (3, ""), (4, "a, b")], "line_no int, line string")
    target = write_summary(lines, scratch, dt.date(2026, 7, 1))
    assert target.endswith("summary_2026-07-01.csv")
    with open(target, encoding="utf-8") as written:
        assert written.read() == "registers\n3\n\na, b\n"
    back = read_summary(spark, target, "summary_2026-07-01.csv").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in back] == [(1, "registers"), (2, "3"), (3, ""), (4, "a, b")]
    write_summary(lines.where("line_no < 3"), scratch, dt.date(2026, 7, 1))
    assert read_summary(spark, target, "x").count() == 2

"""Jobs over stored summary files and the summary table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.operators.summary import archived_summary_sections, summaries_by_date, summary_trend
from userfeed.plans.users_table import AGE_BAND_SQL_CASE, OS_SQL_CASE
from userfeed.schema import SUMMARY_SCHEMA
from userfeed.sinks.storage import Warehouse, append_partitions
from userfeed.sinks.summary_files import write_summaries
from userfeed.sources.lines import scan_lines
from userfeed.sources.tables import read_table


def rebuild_summaries(wh: Warehouse, users: DataFrame) -> str:
    """Write the summary table and the summary files of every load date anew from ``users``.

    They stand in a folder of their own, ``table`` and ``files``, ready to take
    the place of the archived ones, which stay as they are. Returns the folder.
    """
    folder = wh.path(f"rebuilt_summaries/{uuid.uuid4().hex}")
    append_partitions(summaries_by_date(users), f"{folder}/table", "date_insert")
    table = users.sparkSession.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/table")
    write_summaries(table.select("date_insert", "id", F.col("registers").alias("line")), f"{folder}/files")
    return folder


def summaries_rebuilt(spark: SparkSession, root: str) -> DataFrame:
    """The summary of every load date, rebuilt from the stored users table in a fresh warehouse."""
    folder = rebuild_summaries(Warehouse.in_session(spark), read_table(spark, root, "user_history"))
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/table").select("id", "registers", "date_insert")


def summary_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every stored summary file."""
    return scan_lines(read_table(spark, root, "summary_files"))


def archive_sections(spark: SparkSession, root: str) -> DataFrame:
    """The summary table's lines classified into sections."""
    return archived_summary_sections(read_table(spark, root, "summary_archive"))


def report_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every count of the archived summaries, with its change since the date before."""
    return summary_trend(read_table(spark, root, "summary_archive"))


# DuckDB SQL stating what the jobs above return; the tests compare each job with it.

SUMMARY_FILE_LINES_SQL = """WITH parts AS (
  SELECT file_name, string_split_regex(content, '\\r\\n|\\r|\\n') AS lines FROM summary_files)
SELECT file_name, CAST(i AS INTEGER) AS line_no, lines[i] AS line
FROM parts, range(1, len(lines) + 1) r(i)
WHERE NOT (i = len(lines) AND lines[i] = '')"""

ARCHIVE_SECTIONS_SQL = """WITH k AS (
  SELECT id, date_insert, registers,
    CASE WHEN registers IS NULL THEN 'missing'
         WHEN registers IN ('registers', 'users_gender,Total', 'AgeRange,users_gender,Total',
                            'city,male,female,other', 'SO,Total') THEN 'header'
         WHEN registers = '' THEN 'blank' ELSE 'row' END AS kind
  FROM summary_archive)
SELECT id, date_insert,
  last_value(CASE WHEN kind = 'header' THEN registers END IGNORE NULLS)
    OVER (PARTITION BY date_insert ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section,
  kind
FROM k"""

REPORT_COUNT_CHANGES_SQL = f"""WITH kinds AS ({ARCHIVE_SECTIONS_SQL}),
last AS (
  SELECT k.*, a.registers AS line FROM kinds k JOIN summary_archive a USING (id)
  WHERE kind = 'row' AND k.id > (
    SELECT max(id) FROM summary_archive s WHERE s.date_insert = k.date_insert AND s.registers = 'registers')),
counts AS (
  SELECT date_insert, id, section, '' AS label, 'registers' AS measure, line AS total FROM last
  WHERE section = 'registers' AND regexp_full_match(line, '[0-9]{{1,18}}')
  UNION ALL
  SELECT date_insert, id, section, regexp_extract(line, '^(.*),[0-9]+$', 1, 's'), 'Total', regexp_extract(line, '[0-9]+$')
  FROM last WHERE section LIKE '%,Total' AND regexp_full_match(line, '.*,[0-9]{{1,18}}', 's')
  UNION ALL
  SELECT date_insert, id, section, regexp_extract(line, '^(.*),[0-9]+,[0-9]+,[0-9]+$', 1, 's'), m,
    string_split(line, ',')[i]
  FROM last, (VALUES ('male', -3), ('female', -2), ('other', -1)) v(m, i)
  WHERE section = 'city,male,female,other' AND regexp_full_match(line, '.*,[0-9]{{1,18}},[0-9]{{1,18}},[0-9]{{1,18}}', 's')),
once AS (
  SELECT date_insert, section, label, measure, arg_max(CAST(total AS BIGINT), id) AS total
  FROM counts GROUP BY ALL)
SELECT *, total - lag(total) OVER (PARTITION BY section, label, measure ORDER BY date_insert) AS change FROM once"""


SUMMARIES_REBUILT_SQL = f"""WITH u AS (
  SELECT date_insertion AS d, {AGE_BAND_SQL_CASE} AS age, {OS_SQL_CASE} AS so, users_gender AS g,
    users_address_city AS city FROM user_history),
days AS (SELECT DISTINCT d AS day FROM u WHERE d IS NOT NULL),
h AS (SELECT * FROM days JOIN u ON d <= day),
domain(x) AS (VALUES ('male'), ('female'), ('other')),
headers(sec, header) AS (VALUES (1, 'registers'), (2, 'users_gender,Total'), (3, 'AgeRange,users_gender,Total'),
  (4, 'city,male,female,other'), (5, 'SO,Total')),
lines AS (
  SELECT day, 1 AS sec, 1 AS part, 0 AS num, NULL AS s1, NULL AS s2, CAST(count(*) AS VARCHAR) AS line FROM h GROUP BY day
  UNION ALL SELECT day, 2, 1, 0, x, NULL, x || ',' || count(*) FILTER (WHERE g = x) FROM h, domain GROUP BY day, x
  UNION ALL SELECT day, 3, 1, 0, age, g, age || ',' || coalesce(g, 'null') || ',' || count(*) FROM h GROUP BY day, age, g
  UNION ALL SELECT day, 4, 1, 0, city, NULL, coalesce(city, 'null') || ',' || count(*) FILTER (WHERE g = 'male') || ',' ||
    count(*) FILTER (WHERE g = 'female') || ',' || count(*) FILTER (WHERE g = 'other') FROM h GROUP BY day, city
  UNION ALL SELECT day, 5, 1, -count(*), so, NULL, so || ',' || count(*) FROM h GROUP BY day, so
  UNION ALL SELECT day, sec, 0, 0, NULL, NULL, header FROM days, headers
  UNION ALL SELECT day, sec, 2, 0, NULL, NULL, '' FROM days, headers)
SELECT row_number() OVER (ORDER BY day, sec, part, num, s1 NULLS FIRST, s2 NULLS FIRST) AS id, line AS registers,
  day AS date_insert
FROM lines"""

"""Jobs that check and mend the accumulated users table: loads compared with deliveries, repeated rows, daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userfeed.functions.json_values import as_int
from userfeed.functions.labels import age_band, classify_user_agent
from userfeed.operators.deliveries import accepted_records
from userfeed.operators.records import field_value
from userfeed.plans.loading import current_records, history
from userfeed.plans.users_table import AGE_BAND_SQL_CASE, OS_SQL_CASE
from userfeed.schema import GENDER_DOMAIN, USERS_COLUMNS
from userfeed.sinks.storage import Warehouse, replace_partitions
from userfeed.sources.tables import read_table


def reconcile_loads(payloads: DataFrame, users: DataFrame) -> DataFrame:
    """(load_date, users_id, delivered, stored): users whose accepted records and stored rows of a date differ in number.

    Both sides are counted before they meet, so a date or user with very many
    rows reaches the shuffle as one row per task.
    """
    accepted = accepted_records(current_records(payloads))
    delivered = accepted.select("load_date", as_int(field_value(F.col("element"), "id")).alias("users_id"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = delivered.select("load_date", "users_id", one.alias("d"), none.alias("s")).unionByName(
        users.select(F.col("date_insertion").alias("load_date"), "users_id", none.alias("d"), one.alias("s")))
    counts = both.groupBy("load_date", "users_id").agg(F.sum("d").alias("delivered"), F.sum("s").alias("stored"))
    return counts.where(F.col("delivered") != F.col("stored"))


def without_repeated_loads(users: DataFrame) -> DataFrame:
    """The users table with one row per set of copies, and ``removed``, how many copies went for it.

    Copies are equal in every column but the id and the freshly salted
    password; the smallest id stays. Grouping compares numbers by value, so
    the kept row brings its own numbers along with its password.
    """
    numbers = [name for name, kind in users.select(*USERS_COLUMNS).dtypes if kind == "double"]
    own = ["users_password", *numbers]
    keys = [c for c in USERS_COLUMNS if c not in ("id", "users_password")]
    grouped = users.groupBy(*[F.col(c).alias(f"_{c}" if c in numbers else c) for c in keys]).agg(
        F.min_by(F.struct(*own), "id").alias("_own"), F.min("id").alias("id"),
        (F.count(F.lit(1)) - 1).alias("removed"))
    return grouped.select(*[F.col(f"_own.{c}") if c in own else F.col(c) for c in USERS_COLUMNS], "removed")


def reports_by_day(users: DataFrame) -> DataFrame:
    """(date_insertion, report, category, users_gender, day_total, all_total): the five reports of each load date.

    One scan gives a count cube per date; every report sums from it, and a
    group's all-history count is the sum over its dates.
    """
    cube = users.groupBy(
        "date_insertion", age_band(F.col("users_age")).alias("age"), F.col("users_gender").alias("gender"),
        F.col("users_address_city").alias("city"), classify_user_agent(F.col("users_userAgent")).alias("so"),
    ).agg(F.count(F.lit(1)).alias("n"))
    nothing = F.lit(None).cast("string")

    def cell(report, category, gender, n=F.col("n")):
        return F.struct(F.lit(report).alias("report"), category.alias("category"), gender.alias("users_gender"),
                        n.alias("n"))

    cells = [cell("report_total", nothing, nothing), cell("report_age_gender", F.col("age"), F.col("gender")),
             cell("report_os", F.col("so"), nothing)]
    for g in GENDER_DOMAIN:
        n = F.when(F.col("gender") == g, F.col("n")).otherwise(0)
        cells += [cell("report_gender", nothing, F.lit(g), n), cell("report_city_gender", F.col("city"), F.lit(g), n)]
    group = ["report", "category", "users_gender"]
    days = cube.select("date_insertion", F.inline(F.array(*cells))).groupBy("date_insertion", *group).agg(
        F.sum("n").alias("day_total"))
    return days.withColumn("all_total", F.sum("day_total").over(Window.partitionBy(*group)))


# Jobs over the stored tables ------------------------------------------------


def load_differences(spark: SparkSession, root: str) -> DataFrame:
    """Users and dates that the stored users table holds too seldom or too often."""
    return reconcile_loads(read_table(spark, root, "payloads"), history(spark, root))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """The stored users table written without repeated rows, in a fresh warehouse."""
    table = Warehouse.in_session(spark).path("repaired_users")
    replace_partitions(without_repeated_loads(history(spark, root)), table, "date_insertion")
    return spark.read.parquet(table).select("id", "users_id", "date_insertion", "removed")


def daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """The five reports of every load date beside their all-history counts."""
    return reports_by_day(history(spark, root))


# DuckDB SQL stating what the jobs above return; the tests compare each job with it.

REPEATS_REMOVED_SQL = f"""SELECT min(id) AS id, users_id, date_insertion, count(*) - 1 AS removed
FROM user_history
GROUP BY {", ".join(f'"{c}"' for c in USERS_COLUMNS if c not in ("id", "users_password"))}"""

DAILY_REPORTS_SQL = f"""WITH u AS (
  SELECT date_insertion AS d, {AGE_BAND_SQL_CASE} AS age, {OS_SQL_CASE} AS so, users_gender AS g,
    users_address_city AS city FROM user_history),
domain(x) AS (VALUES ('male'), ('female'), ('other')),
days AS (
  SELECT d, 'report_total' AS report, NULL AS category, NULL AS gender, count(*) AS n FROM u GROUP BY d
  UNION ALL SELECT d, 'report_gender', NULL, x, count(*) FILTER (WHERE g = x) FROM u, domain GROUP BY d, x
  UNION ALL SELECT d, 'report_age_gender', age, g, count(*) FROM u GROUP BY d, age, g
  UNION ALL SELECT d, 'report_city_gender', city, x, count(*) FILTER (WHERE g = x) FROM u, domain GROUP BY d, city, x
  UNION ALL SELECT d, 'report_os', so, NULL, count(*) FROM u GROUP BY d, so)
SELECT d AS date_insertion, report, category, gender AS users_gender, n AS day_total,
  CAST(sum(n) OVER (PARTITION BY report, category, gender) AS BIGINT) AS all_total FROM days"""

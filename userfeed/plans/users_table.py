"""Jobs over the accumulated users table (``user_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.functions.labels import age_band, classify_user_agent
from userfeed.operators import audits, reports, summary
from userfeed.sources.tables import read_table, scan_table, table_path

USERS = "user_history"


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USERS)


def scan_users(spark: SparkSession, root: str) -> DataFrame:
    """Every stored users row, unchanged."""
    return scan_table(spark, table_path(root, USERS))


def users_in_domain(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose gender is exactly male, female or other."""
    return reports.filter_domain(users(spark, root)).select("id", "users_gender")


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each row's age band."""
    return users(spark, root).select("id", "users_age", age_band(F.col("users_age")).alias("AgeRange"))


def operating_systems(spark: SparkSession, root: str) -> DataFrame:
    """Each row's operating-system label."""
    return users(spark, root).select("id", classify_user_agent(F.col("users_userAgent")).alias("SO"))


def missing_city_genders(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_categories(users(spark, root))


def city_gender_zero_filled(spark: SparkSession, root: str) -> DataFrame:
    return reports.zero_fill(users(spark, root))


def total_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_total(users(spark, root))


def gender_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_gender(users(spark, root))


def age_gender_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_age_gender(users(spark, root))


def city_gender_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_city_gender(users(spark, root))


def os_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_os(users(spark, root))


def ordered_city_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_report(reports.report_city_gender(users(spark, root)))


def count_cube(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_count_cube(users(spark, root))


def consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_consistency_check(users(spark, root))


def summary_lines(spark: SparkSession, root: str) -> DataFrame:
    return summary.render_summary(users(spark, root))


def quoted_summary_lines(spark: SparkSession, root: str) -> DataFrame:
    return summary.render_summary(users(spark, root), quote=True)


def loads_per_day(spark: SparkSession, root: str) -> DataFrame:
    return audits.daily_load_counts(users(spark, root))


def rerun_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_load_audit(users(spark, root))


def password_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.stored_password_audit(users(spark, root))


def distinct_users_by_city(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_distinct_users_by_city(users(spark, root))


def distinct_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_distinct_users_per_day(users(spark, root))


# DuckDB SQL over the stored tables, stating what the jobs above
# return; the test suite compares each job with its statement.

AGE_BAND_SQL_CASE = """CASE
  WHEN users_age BETWEEN 0 AND 10 THEN '00-10' WHEN users_age BETWEEN 11 AND 20 THEN '11-20'
  WHEN users_age BETWEEN 21 AND 30 THEN '21-30' WHEN users_age BETWEEN 31 AND 40 THEN '31-40'
  WHEN users_age BETWEEN 41 AND 50 THEN '41-50' WHEN users_age BETWEEN 51 AND 60 THEN '51-60'
  WHEN users_age BETWEEN 61 AND 70 THEN '61-70' WHEN users_age BETWEEN 71 AND 80 THEN '71-80'
  WHEN users_age BETWEEN 81 AND 90 THEN '81-90' ELSE '91+' END"""

OS_SQL_CASE = """CASE
  WHEN contains(translate(users_userAgent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'windows nt') THEN 'Windows NT'
  WHEN contains(translate(users_userAgent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'windows') THEN 'Windows'
  WHEN contains(translate(users_userAgent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'macintosh') THEN 'Macintosh'
  WHEN contains(translate(users_userAgent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'linux') THEN 'Linux'
  WHEN contains(translate(users_userAgent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'android') THEN 'Android'
  WHEN contains(translate(users_userAgent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'iphone') THEN 'iPhone'
  WHEN contains(translate(users_userAgent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'ipad') THEN 'iPad'
  ELSE 'Other' END"""

SCAN_USERS_SQL = "SELECT * FROM user_history"

USERS_IN_DOMAIN_SQL = (
    "SELECT id, users_gender FROM user_history WHERE users_gender IN ('male', 'female', 'other')"
)

AGE_BANDS_SQL = f"SELECT id, users_age, {AGE_BAND_SQL_CASE} AS AgeRange FROM user_history"

OPERATING_SYSTEMS_SQL = f"SELECT id, {OS_SQL_CASE} AS SO FROM user_history"

_CITY_COUNTS = """SELECT users_address_city AS city,
  count(*) FILTER (WHERE users_gender = 'male') AS male,
  count(*) FILTER (WHERE users_gender = 'female') AS female,
  count(*) FILTER (WHERE users_gender = 'other') AS other
FROM user_history GROUP BY users_address_city"""

CITY_GENDER_ZERO_FILLED_SQL = f"""WITH c AS ({_CITY_COUNTS})
SELECT city, 'male' AS users_gender, male AS Total FROM c
UNION ALL SELECT city, 'female', female FROM c
UNION ALL SELECT city, 'other', other FROM c"""

MISSING_CITY_GENDERS_SQL = f"""SELECT city, users_gender FROM ({CITY_GENDER_ZERO_FILLED_SQL}) WHERE Total = 0"""

TOTAL_REPORT_SQL = "SELECT count(*) AS registers FROM user_history"

GENDER_REPORT_SQL = """SELECT d.g AS users_gender, count(u.users_gender) AS Total
FROM (VALUES ('male'), ('female'), ('other')) d(g)
LEFT JOIN user_history u ON u.users_gender = d.g GROUP BY d.g"""

AGE_GENDER_REPORT_SQL = f"""SELECT {AGE_BAND_SQL_CASE} AS AgeRange, users_gender, count(*) AS Total
FROM user_history GROUP BY ALL"""

CITY_GENDER_REPORT_SQL = _CITY_COUNTS

OS_REPORT_SQL = f"SELECT {OS_SQL_CASE} AS SO, count(*) AS Total FROM user_history GROUP BY ALL"

ORDERED_CITY_REPORT_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY city NULLS FIRST) AS INTEGER) AS position,
  city, male, female, other FROM ({_CITY_COUNTS})"""

COUNT_CUBE_SQL = f"""SELECT {AGE_BAND_SQL_CASE} AS AgeRange, users_gender, users_address_city AS city,
  {OS_SQL_CASE} AS SO, count(*) AS Total FROM user_history GROUP BY ALL"""

LOADS_PER_DAY_SQL = """SELECT date_insertion, count(*) AS rows, count(DISTINCT users_id) AS users,
  count(*) - count(DISTINCT users_id) AS repeats FROM user_history GROUP BY date_insertion"""

RERUN_DUPLICATES_SQL = """SELECT users_id, date_insertion, count(*) AS copies, min(id) AS first_id,
  max(id) AS last_id FROM user_history GROUP BY users_id, date_insertion HAVING count(*) > 1"""

PASSWORD_AUDIT_SQL = """SELECT id, users_id,
  CASE WHEN users_password IS NULL THEN 'missing' ELSE 'not_hashed' END AS problem
FROM user_history
WHERE users_password IS NULL
   OR NOT regexp_full_match(users_password, '\\$2[aby]\\$[0-9]{2}\\$[./A-Za-z0-9]{53}')"""

CONSISTENCY_CHECK_SQL = f"""WITH t AS (SELECT count(*) AS n FROM user_history),
g AS ({GENDER_REPORT_SQL}),
c AS ({_CITY_COUNTS}),
sides AS (
  SELECT 'age_total' AS name, (SELECT coalesce(sum(Total), 0) FROM ({AGE_GENDER_REPORT_SQL})) AS l,
    (SELECT n FROM t) AS r
  UNION ALL SELECT 'os_total', (SELECT coalesce(sum(Total), 0) FROM ({OS_REPORT_SQL})), (SELECT n FROM t)
  UNION ALL SELECT 'city_male', (SELECT coalesce(sum(male), 0) FROM c), (SELECT Total FROM g WHERE users_gender = 'male')
  UNION ALL SELECT 'city_female', (SELECT coalesce(sum(female), 0) FROM c), (SELECT Total FROM g WHERE users_gender = 'female')
  UNION ALL SELECT 'city_other', (SELECT coalesce(sum(other), 0) FROM c), (SELECT Total FROM g WHERE users_gender = 'other')
  UNION ALL SELECT 'gender_within_total', (SELECT coalesce(sum(Total), 0) FROM g), (SELECT n FROM t))
SELECT name AS "check", CAST(l AS BIGINT) AS "left", CAST(r AS BIGINT) AS "right",
  CASE WHEN name = 'gender_within_total' THEN l <= r ELSE l = r END AS holds
FROM sides"""


def gender_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored gender value, and whether the gender report counts them."""
    return audits.gender_value_audit(users(spark, root))


def city_variants(spark: SparkSession, root: str) -> DataFrame:
    """City spellings that the city report keeps apart though they differ only in case or spaces."""
    return audits.city_spelling_variants(users(spark, root))


GENDER_VALUES_SQL = """SELECT users_gender, count(*) AS rows,
  coalesce(users_gender IN ('male', 'female', 'other'), false) AS in_domain
FROM user_history GROUP BY users_gender"""

CITY_VARIANTS_SQL = """WITH s AS (
  SELECT users_address_city AS spelling, count(*) AS rows FROM user_history
  WHERE users_address_city IS NOT NULL GROUP BY 1)
SELECT translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
  count(*) AS spellings, sum(rows)::BIGINT AS rows, list_sort(list(spelling)) AS variants
FROM s GROUP BY 1 HAVING count(*) > 1"""

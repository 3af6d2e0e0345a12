"""Jobs that follow people through the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userfeed.operators.anonymity import current_people, release_groups
from userfeed.operators.versions import PROFILE_COLUMNS, profile_versions
from userfeed.plans.loading import history


def stored_profile_versions(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every stored user's profile."""
    return profile_versions(history(spark, root))


def anonymous_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Stored people's current traits, published as groups of at least five."""
    return release_groups(current_people(history(spark, root)))


# DuckDB SQL stating what the jobs above return; the tests compare the two.

STORED_PROFILE_VERSIONS_SQL = f"""WITH compared AS (
  SELECT users_id, id, date_insertion, row_number() OVER w AS n, list_filter([
    {", ".join(f'CASE WHEN "{c}" IS DISTINCT FROM lag("{c}") OVER w THEN {c!r} END' for c in PROFILE_COLUMNS)}
  ], lambda x: x IS NOT NULL) AS changed
  FROM user_history WINDOW w AS (PARTITION BY users_id ORDER BY date_insertion, id)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE n = 1 OR len(changed) > 0) OVER (PARTITION BY users_id ORDER BY n) AS version
  FROM compared),
versions AS (
  SELECT users_id, version, arg_min(id, n) AS first_id, arg_min(date_insertion, n) AS valid_from, count(*) AS loads,
    CASE WHEN version = 1 THEN [] ELSE arg_min(changed, n) END AS changed
  FROM numbered GROUP BY users_id, version)
SELECT users_id, CAST(version AS INTEGER) AS version, first_id, valid_from,
  lead(valid_from) OVER (PARTITION BY users_id ORDER BY version) AS valid_to, loads, changed
FROM versions"""


ANONYMOUS_PROFILES_SQL = """WITH people AS (
  SELECT users_gender, users_address_state AS state, users_address_city AS city,
    CASE WHEN users_age BETWEEN 0 AND 10 THEN '00-10' WHEN users_age BETWEEN 11 AND 90
      THEN concat((users_age - 1) // 10 * 10 + 1, '-', (users_age - 1) // 10 * 10 + 10) ELSE '91+' END AS AgeRange
  FROM user_history QUALIFY row_number() OVER (PARTITION BY users_id ORDER BY date_insertion DESC, id DESC) = 1),
r0 AS (SELECT *, count(*) OVER (PARTITION BY AgeRange, users_gender, state, city) AS n FROM people),
r1 AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY AgeRange, users_gender, state) AS n FROM r0 WHERE n < 5),
r2 AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY AgeRange, users_gender) AS n FROM r1 WHERE n < 5),
r3 AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY AgeRange) AS n FROM r2 WHERE n < 5),
r4 AS (SELECT * EXCLUDE n, count(*) OVER () AS n FROM r3 WHERE n < 5)
SELECT DISTINCT 0 AS dropped, AgeRange, users_gender, state, city, n AS people FROM r0 WHERE n >= 5
UNION ALL SELECT DISTINCT 1, AgeRange, users_gender, state, NULL, n FROM r1 WHERE n >= 5
UNION ALL SELECT DISTINCT 2, AgeRange, users_gender, NULL, NULL, n FROM r2 WHERE n >= 5
UNION ALL SELECT DISTINCT 3, AgeRange, NULL, NULL, NULL, n FROM r3 WHERE n >= 5
UNION ALL SELECT DISTINCT 4, NULL, NULL, NULL, NULL, n FROM r4 WHERE n >= 5"""

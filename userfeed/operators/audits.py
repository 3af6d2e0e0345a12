"""Audits of the users table: per-day loads, rerun duplicates, stored passwords, distinct users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A well-formed bcrypt hash: $2a$, $2b$ or $2y$, a two-digit cost, $, then 53
# characters of the bcrypt base-64 alphabet and the end, without a line feed.
BCRYPT_HASH_PATTERN = r"^\$2[aby]\$[0-9]{2}\$[./A-Za-z0-9]{53}\z"


def daily_load_counts(users: DataFrame) -> DataFrame:
    """Per date_insertion: rows, distinct users_id and repeats (rows minus users)."""
    return (
        users.groupBy("date_insertion")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("users_id").alias("users"))
        .select("date_insertion", "rows", "users", (F.col("rows") - F.col("users")).alias("repeats"))
    )


def duplicate_load_audit(users: DataFrame) -> DataFrame:
    """(users_id, date_insertion) pairs held by more than one row, with copies and id range."""
    return (
        users.groupBy("users_id", "date_insertion")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("copies") > 1)
    )


def stored_password_audit(users: DataFrame, column: str = "users_password") -> DataFrame:
    """Rows whose stored password is NULL (missing) or not a bcrypt hash (not_hashed).

    Only the verdict leaves the scan; the stored text is never output.
    """
    pw = F.col(column)
    problem = F.when(pw.isNull(), F.lit("missing")).when(
        ~pw.rlike(BCRYPT_HASH_PATTERN), F.lit("not_hashed")
    )
    return users.select("id", "users_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


SMALL_GROUP = 100


def approx_distinct_users(users: DataFrame, group: str, alias: str, rsd: float = 0.01,
                          small_group: int = SMALL_GROUP) -> DataFrame:
    """Distinct users_id per ``group`` (NULL is a group), estimated with HyperLogLog++.

    Each task keeps one small sketch per group and only sketches are
    shuffled, so the cost does not grow with repeated loads of a user. A
    sketch's error is a few tenths of a percent, but for a group of a
    handful of users one register collision is already several percent, so
    groups estimated below ``small_group`` are counted exactly; that pass
    reads only the rows of those small groups.
    """
    g = F.col(group)
    est = users.groupBy(g.alias(alias)).agg(F.approx_count_distinct("users_id", rsd).alias("users"))
    small = est.where(F.col("users") < small_group).select(F.col(alias).alias("_g"))
    in_small = users.join(small, g.eqNullSafe(small["_g"]), "left_semi")
    exact = in_small.groupBy(g.alias(alias)).agg(F.countDistinct("users_id").alias("users"))
    return est.where(F.col("users") >= small_group).unionByName(exact)


def approx_distinct_users_by_city(users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per home city."""
    return approx_distinct_users(users, "users_address_city", "city", rsd)


def approx_distinct_users_per_day(users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per load date."""
    return approx_distinct_users(users, "date_insertion", "date_insertion", rsd)


def gender_value_audit(users: DataFrame, domain=("male", "female", "other")) -> DataFrame:
    """Rows per stored gender value and whether the gender report counts it.

    Explains a gender report summing to less than the total: ``Male``,
    padded values, the text ``null`` and NULL are kept as stored but fall
    outside the domain.
    """
    g = F.col("users_gender")
    return users.groupBy(g.alias("users_gender")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "in_domain", F.coalesce(F.col("users_gender").isin(list(domain)), F.lit(False))
    )


def city_spelling_variants(users: DataFrame) -> DataFrame:
    """Home-city spellings that differ only in ASCII case or surrounding spaces.

    The city report groups names exactly, so these spellings are separate
    rows there; this lists each folded name with its spellings and rows.
    """
    from userfeed.functions.labels import ascii_lower

    city = F.col("users_address_city")
    per_spelling = users.where(city.isNotNull()).groupBy(city.alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows"))
    folded = per_spelling.withColumn("folded", ascii_lower(F.trim(F.col("spelling"))))
    return (
        folded.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows"),
             F.array_sort(F.collect_list("spelling")).alias("variants"))
        .where(F.col("spellings") > 1)
    )

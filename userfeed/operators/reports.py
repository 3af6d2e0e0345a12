"""The five summary reports and the aggregates they are built from.

Every report is a single aggregate over the users table that reads at most
four columns, so Parquet column pruning keeps the scan narrow and partial
(map-side) aggregation keeps the shuffle to one row per group and task. A
report may also be computed from ``profile_count_cube`` (pass
``weight="Total"``), which lets one scan feed all five.

Reports count rows, not people: repeated loads of a user all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userfeed.functions.labels import age_band, classify_user_agent
from userfeed.operators.ordering import number_rows
from userfeed.schema import GENDER_DOMAIN

GENDER = "users_gender"
AGE = "users_age"
CITY = "users_address_city"
AGENT = "users_userAgent"


def _count(cond: Column | None, weight: str | None) -> Column:
    """Row count (or sum of ``weight``) of rows meeting ``cond``; 0 when none."""
    if weight is None:
        return F.count(F.lit(1)) if cond is None else F.count_if(cond)
    w = F.col(weight)
    total = F.sum(w) if cond is None else F.sum(F.when(cond, w).otherwise(F.lit(0)))
    return F.coalesce(total, F.lit(0)).cast("long")


def filter_domain(users: DataFrame, column: str = GENDER, domain=GENDER_DOMAIN) -> DataFrame:
    """Rows whose ``column`` equals one of ``domain`` exactly (case-sensitive, untrimmed)."""
    return users.where(F.col(column).isin(list(domain)))


def with_labels(users: DataFrame) -> DataFrame:
    """Add ``AgeRange`` and ``SO`` label columns derived from age and user agent."""
    return users.withColumn("AgeRange", age_band(F.col(AGE))).withColumn(
        "SO", classify_user_agent(F.col(AGENT))
    )


def profile_count_cube(users: DataFrame, *by: str) -> DataFrame:
    """Row counts per (AgeRange, users_gender, city, SO), and per column in ``by``; every report sums from it."""
    return (
        users.select(
            *by,
            age_band(F.col(AGE)).alias("AgeRange"),
            F.col(GENDER).alias("users_gender"),
            F.col(CITY).alias("city"),
            classify_user_agent(F.col(AGENT)).alias("SO"),
        )
        .groupBy(*by, "AgeRange", "users_gender", "city", "SO")
        .agg(F.count(F.lit(1)).alias("Total"))
    )


def report_total(df: DataFrame, weight: str | None = None) -> DataFrame:
    """One row: ``registers``, the number of rows (0 for an empty table)."""
    return df.agg(_count(None, weight).alias("registers"))


def _gender_counts(df: DataFrame, gender: str, weight: str | None) -> list[Column]:
    return [_count(F.col(gender) == g, weight).alias(g) for g in GENDER_DOMAIN]


def report_gender(df: DataFrame, weight: str | None = None, gender: str = GENDER) -> DataFrame:
    """Exactly one row per domain gender with its row count, zeros included."""
    counts = df.agg(*_gender_counts(df, gender, weight))
    pairs = ", ".join(f"'{g}', `{g}`" for g in GENDER_DOMAIN)
    return counts.select(
        F.expr(f"stack({len(GENDER_DOMAIN)}, {pairs}) as (users_gender, Total)")
    )


def report_age_gender(
    df: DataFrame, weight: str | None = None, age_range: str | None = None
) -> DataFrame:
    """Row counts per (AgeRange, users_gender) pair that occurs; genders as stored."""
    band = F.col(age_range) if age_range else age_band(F.col(AGE))
    return (
        df.select(band.alias("AgeRange"), F.col(GENDER).alias("users_gender"), *(
            [F.col(weight)] if weight else []))
        .groupBy("AgeRange", "users_gender")
        .agg(_count(None, weight).alias("Total"))
    )


def report_city_gender(
    df: DataFrame, weight: str | None = None, city: str = CITY, gender: str = GENDER
) -> DataFrame:
    """Crosstab of city by the domain genders; NULL is a city, other genders count nowhere."""
    return (
        df.groupBy(F.col(city).alias("city"))
        .agg(*_gender_counts(df, gender, weight))
    )


def report_os(df: DataFrame, weight: str | None = None, so: str | None = None) -> DataFrame:
    """Row counts per operating-system label of the user agent."""
    label = F.col(so) if so else classify_user_agent(F.col(AGENT))
    return (
        df.select(label.alias("SO"), *([F.col(weight)] if weight else []))
        .groupBy("SO")
        .agg(_count(None, weight).alias("Total"))
    )


def _city_domain_counts(users: DataFrame, city: str, gender: str) -> DataFrame:
    counts = users.groupBy(F.col(city).alias("city")).agg(
        *_gender_counts(users, gender, None)
    )
    entries = ", ".join(f"named_struct('g', '{g}', 'n', `{g}`)" for g in GENDER_DOMAIN)
    return counts.select("city", F.expr(f"array({entries})").alias("cells"))


def zero_fill(users: DataFrame, city: str = CITY, gender: str = GENDER) -> DataFrame:
    """Per city, one row per domain gender with its count, an explicit 0 where none.

    The counts are conditional sums, so the zero rows come from the same
    aggregate instead of a union with a domain-by-city product.
    """
    return (
        _city_domain_counts(users, city, gender)
        .select("city", F.explode("cells").alias("c"))
        .select("city", F.col("c.g").alias("users_gender"), F.col("c.n").alias("Total"))
    )


def missing_categories(users: DataFrame, city: str = CITY, gender: str = GENDER) -> DataFrame:
    """Per city, the domain genders none of its rows has (an anti join of domain and counts)."""
    return (
        _city_domain_counts(users, city, gender)
        .select("city", F.explode(F.filter("cells", lambda c: c["n"] == 0)).alias("c"))
        .select("city", F.col("c.g").alias("users_gender"))
    )


def order_report(city_report: DataFrame) -> DataFrame:
    """City crosstab with ``position`` 1..n: city ascending by code point, NULL first."""
    numbered = number_rows(city_report, [F.col("city").asc_nulls_first()], "position")
    return numbered.select(F.col("position").cast("int").alias("position"), "city", "male", "female", "other")


def report_consistency_check(users: DataFrame) -> DataFrame:
    """The laws tying the five reports together, each report computed on its own.

    Each side is a one-row aggregate of a separately computed report; the
    sides are unioned in long form and folded into one row, so no join is
    needed.
    """
    def metric(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("value")).select(
            F.lit(name).alias("metric"), "value"
        )

    total = metric("total", report_total(users), "registers")
    parts = [
        total,
        metric("age", report_age_gender(users), "Total"),
        metric("os", report_os(users), "Total"),
        metric("gender", report_gender(users), "Total"),
    ]
    genders = report_gender(users)
    city = report_city_gender(users)
    for g in GENDER_DOMAIN:
        parts.append(metric("city_" + g, city, g))
        parts.append(metric("gender_" + g, genders.where(F.col("users_gender") == g), "Total"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    names = ["total", "age", "os", "gender"] + [
        f"{k}_{g}" for g in GENDER_DOMAIN for k in ("city", "gender")
    ]
    wide = long.agg(
        *[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names]
    )
    checks = [
        ("age_total", "age", "total", "="),
        ("os_total", "os", "total", "="),
        *[(f"city_{g}", f"city_{g}", f"gender_{g}", "=") for g in GENDER_DOMAIN],
        ("gender_within_total", "gender", "total", "<="),
    ]
    structs = []
    for name, left, right, op in checks:
        l, r = F.col(left), F.col(right)
        holds = (l == r) if op == "=" else (l <= r)
        structs.append(
            F.struct(
                F.lit(name).alias("check"), l.alias("left"), r.alias("right"), holds.alias("holds")
            )
        )
    return wide.select(F.explode(F.array(*structs)).alias("c")).select("c.*")

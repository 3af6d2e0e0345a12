"""Groups of people with equal traits, large enough that nobody can be singled out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userfeed.functions.labels import age_band

#: Traits in the order in which they are given up, the last first.
TRAITS = ["AgeRange", "users_gender", "state", "city"]


def current_people(users: DataFrame) -> DataFrame:
    """users_id and the traits of each person's latest load."""
    traits = F.struct(age_band(F.col("users_age")).alias("AgeRange"), "users_gender",
                      F.col("users_address_state").alias("state"), F.col("users_address_city").alias("city"))
    return users.groupBy("users_id").agg(F.max_by(traits, F.struct("date_insertion", "id")).alias("t")).select("users_id", "t.*")


def release_groups(people: DataFrame, k: int = 5) -> DataFrame:
    """(dropped, the traits, people): groups of at least ``k`` people, each person in one group at most.

    People in too small a group are grouped again without its last trait,
    whose column is then NULL. ``dropped`` counts the traits left out. Who is
    still among fewer than ``k`` without any trait is withheld.
    """
    groups = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("people"))
    released = []
    for dropped in range(len(TRAITS) + 1):
        kept = TRAITS[:len(TRAITS) - dropped]
        if dropped:
            groups = groups.where(F.col("people") < k).groupBy(*kept).agg(F.sum("people").alias("people"))
        released.append(groups.where(F.col("people") >= k).select(
            F.lit(dropped).alias("dropped"), *[F.col(t) if t in kept else F.lit(None).cast("string").alias(t) for t in TRAITS], "people"))
    return reduce(DataFrame.unionByName, released)

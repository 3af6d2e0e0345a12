"""Profile versions: the repeated loads of a user folded into dated spans of an unchanged profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userfeed.operators.ordering import with_following
from userfeed.schema import USERS_COLUMNS

# A password gets a new salt at every load, so it says nothing about the profile.
PROFILE_COLUMNS = [c for c in USERS_COLUMNS if c not in ("id", "users_id", "users_password", "date_insertion")]


def profile_versions(users: DataFrame) -> DataFrame:
    """(users_id, version, first_id, valid_from, valid_to, loads, changed): one row per version of a user's profile.

    A user's loads are taken by date_insertion and id. A version is a run of
    loads with equal profiles: NULL equals NULL, numbers compare by value,
    text exactly. Going back to an earlier profile starts a new version.
    ``valid_to`` is NULL for the current one. ``changed`` names the columns
    that differ from the version before.

    Every load is compared with the one before it where the sorted table is
    cut into ranges, so a user with very many loads is spread over tasks.
    """
    loads = users.select("users_id", "date_insertion", "id", *PROFILE_COLUMNS)
    latest_first = [F.col(c).desc() for c in ("users_id", "date_insertion", "id")]
    compared = with_following(loads, latest_first, ["users_id", *PROFILE_COLUMNS], "before", "from_end")
    same_user = F.coalesce(F.col("before.users_id") == F.col("users_id"), F.lit(False))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in PROFILE_COLUMNS]))
    starts = compared.select(
        "users_id", F.col("id").alias("first_id"), F.col("date_insertion").alias("valid_from"), "from_end",
        same_user.alias("same_user"), F.when(same_user, differing).otherwise(F.array().cast("array<string>")).alias("changed"),
    ).where(~F.col("same_user") | (F.size("changed") > 0))
    ordered = with_following(starts, ["users_id", F.col("from_end").desc()], ["users_id", "valid_from", "from_end"], "next", "number")
    firsts = ordered.where(~F.col("same_user")).select("users_id", F.col("number").alias("first"))
    return ordered.join(firsts, "users_id").select(
        "users_id",
        (F.col("number") - F.col("first") + 1).cast("int").alias("version"),
        "first_id",
        "valid_from",
        F.when(F.col("next.users_id") == F.col("users_id"), F.col("next.valid_from")).alias("valid_to"),
        (F.col("from_end") - F.coalesce("next.from_end", F.lit(0))).alias("loads"),
        "changed",
    )

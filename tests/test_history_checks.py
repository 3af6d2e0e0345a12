"""The users table compared with its deliveries and mended."""

from userfeed.operators.deliveries import accepted_records
from userfeed.plans.history_checks import load_differences, without_repeated_loads
from userfeed.plans.loading import history
from userfeed.sources.tables import read_table


def test_a_second_repair_removes_nothing(spark, data_dir):
    users = history(spark, f"{data_dir}/odd")
    once = without_repeated_loads(users.unionByName(users.withColumn("id", users.id + 1_000_000)))
    again = without_repeated_loads(once.drop("removed"))
    assert once.agg({"removed": "sum"}).first()[0] >= users.count()
    assert again.where("removed > 0").count() == 0

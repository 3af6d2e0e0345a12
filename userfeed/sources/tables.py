"""Parquet table readers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from userfeed.schema import USERS_COLUMNS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` if present, else ``<root>/<name>``."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root or os.path.exists(single):
        return single
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """The users table at ``location``, every load date, exactly as stored, in table column order."""
    return spark.read.parquet(location).select(*USERS_COLUMNS)

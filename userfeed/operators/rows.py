"""Row-level helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, *fields: Column) -> DataFrame:
    """Add ``fields`` computed exactly once per row.

    The columns come out of a one-row generator, so the optimizer cannot
    inline their expressions into pushed-down filters, later projections or
    lambda bodies, where an expensive expression (a JSON parse, a whole
    flattened record) would be evaluated again for every reference.
    """
    return df.select("*", F.inline(F.array(F.struct(*fields))))

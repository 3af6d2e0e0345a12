"""Row numbers, running sums and neighbours over a whole table's order, without gathering the table in one task.

The rows are sorted into ranges, one per task, and written once. A range's rows are then numbered or summed where
they are, and every range adds the total of the ranges before it. Only those totals and the ranges' first rows, one
per range, meet in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userfeed.session import shared_folder

# monotonically_increasing_id holds the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def _in_ranges(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` sorted and written, with ``_range`` and ``_place``, the place within the range from 0."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    placed = df.sort(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    return placed.withColumn("_range", F.shiftright("_place", PLACE_BITS)).withColumn(
        "_place", F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))


def _with_start(ranged: DataFrame, total: Column) -> DataFrame:
    """Add ``_start``, the sum of ``total`` over all earlier ranges."""
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(total.alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    return ranged.join(F.broadcast(starts), "_range")


def number_rows(df: DataFrame, order: list[Column | str], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... over all rows in ``order``; rows equal in it are numbered in any order."""
    ranged = _with_start(_in_ranges(df, order), F.count(F.lit(1)))
    return ranged.select(*df.columns, (F.col("_start") + F.col("_place") + 1).cast("long").alias(out))


def sums_before(df: DataFrame, value: str, order: list[Column | str], out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over all rows that come earlier in ``order``; 0 for the first."""
    ranged = _with_start(_in_ranges(df, order), F.sum(value))
    earlier = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.select(
        *df.columns, (F.col("_start") + F.coalesce(F.sum(value).over(earlier), F.lit(0))).cast("long").alias(out))


def max_before(df: DataFrame, value: Column, order: list[Column | str], out: str) -> DataFrame:
    """Add ``out``, the largest ``value`` of all rows that come earlier in ``order``; NULL for the first."""
    ranged = _in_ranges(df, order)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.max(value).alias("_most")).select("_range", F.max("_most").over(earlier).alias("_before"))
    own = F.max(value).over(Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1))
    return ranged.join(F.broadcast(starts), "_range").select(*df.columns, F.greatest("_before", own).alias(out))


def with_following(df: DataFrame, order: list[Column | str], columns: list[str], following: str, number: str) -> DataFrame:
    """Add ``following``, a struct of ``columns`` of the next row in ``order``, and ``number`` = 1, 2, ... in it.

    The last row has none. A group of rows that are next to each other may lie in several ranges.
    """
    ranged, row = _in_ranges(df, order), F.struct(*columns)
    firsts = ranged.where("_place = 0").select(F.col("_range").alias("_at"), row.alias("_first")).select(
        F.lag("_at").over(Window.orderBy("_at")).alias("_range"), "_first")
    later = F.lead(row).over(Window.partitionBy("_range").orderBy("_place"))
    numbered = _with_start(ranged.withColumn("_later", later), F.count(F.lit(1))).join(F.broadcast(firsts), "_range", "left")
    return numbered.select(*df.columns, F.coalesce("_later", "_first").alias(following),
                           (F.col("_start") + F.col("_place") + 1).cast("long").alias(number))

"""Which parts of a feed's paged user list were ever delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userfeed.functions.json_values import json_kind
from userfeed.operators.deliveries import distinct_results, with_envelope
from userfeed.operators.ordering import max_before

#: Positions beyond this are taken for mistakes.
LAST_POSITION = 10**15


def _position(doc: Column, key: str) -> Column:
    """A JSON number with a whole value from 0 to ``LAST_POSITION``; NULL for anything else, numeric text included."""
    v = F.try_variant_get(doc, f"$.{key}", "variant")
    number = F.when(json_kind(v) == "number", F.try_variant_get(v, "$", "decimal(38,20)"))
    return F.when(number.between(0, LAST_POSITION) & (number == F.floor(number)), number.cast("long"))


def missing_ranges(payloads: DataFrame) -> DataFrame:
    """(source_id, first_pos, last_pos): the runs of list positions that no delivery of the feed covered.

    A delivery covers as many positions from its ``skip`` on as it has
    elements. The list is as long as the latest delivery's ``total`` says.
    Deliveries without both numbers don't count.
    """
    read = with_envelope(payloads).where(F.col("status").isin("ok", "empty")).select(
        "payload_id", "source_id", "fetched_at", _position(F.col("doc"), "skip").alias("start"),
        _position(F.col("doc"), "total").alias("total"), F.coalesce("user_count", F.lit(0)).alias("n"))
    pages = distinct_results(read.where("start IS NOT NULL AND total IS NOT NULL"))
    totals = pages.groupBy("source_id").agg(F.max_by("total", F.struct("fetched_at", "payload_id")).alias("total"))
    covered = pages.where("n > 0").groupBy("source_id", "start").agg(F.max(F.col("start") + F.col("n")).alias("end"))
    clipped = covered.join(totals, "source_id").where("start < total").select("source_id", "start", F.least("end", "total").alias("end"))
    # The list's end closes a gap as a page would. Feeds come in order, so the farthest end before a page is its own
    # feed's, unless it is the feed's first.
    pages = clipped.unionByName(totals.select("source_id", F.col("total").alias("start"), F.col("total").alias("end")))
    reached = max_before(pages, F.struct("source_id", "end"), ["source_id", "start"], "before")
    first = F.when(F.col("before.source_id") == F.col("source_id"), F.col("before.end")).otherwise(F.lit(0))
    return reached.select("source_id", first.alias("first_pos"), (F.col("start") - 1).alias("last_pos")).where("first_pos <= last_pos")

"""Deliveries: deduplicated payloads, the current delivery per feed and day,
envelope validation, unnesting of the users array and required-path checks.

Copies of a payload share its ``payload_id`` and are identical, so the table
is deduplicated once on ``payload_id``. The resulting hash partitioning on
``payload_id`` is what every later per-delivery step (unnest, flatten,
first-record header) groups on, so those steps add no further shuffle. The
current delivery of a (source_id, load_date) is chosen on the narrow columns
only (map-side partial max), and joined back by ``payload_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userfeed.functions.json_text import cut_documents
from userfeed.functions.json_values import as_text, is_object, json_kind
from userfeed.operators.rows import compute_once
from userfeed.schema import REQUIRED_PATHS

ENVELOPE_KEY = "users"


def delivery_partitions(df: DataFrame) -> int:
    """Partitions for delivery-level work: the configured shuffle width, at least one per core.

    Parsing and flattening are CPU-bound, so the delivery shuffle keeps an
    explicit width instead of letting adaptive execution merge it by bytes.
    """
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def distinct_deliveries(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id`` (repeated rows are exact copies), hash-partitioned by it."""
    n = delivery_partitions(payloads)
    return payloads.repartition(n, "payload_id").dropDuplicates(["payload_id"])


def current_choice(payloads: DataFrame) -> DataFrame:
    """Per (source_id, load_date): the delivery with the latest fetched_at, ties to the larger payload_id."""
    best = F.max(F.struct("fetched_at", "payload_id"))
    return (
        payloads.groupBy("source_id", "load_date")
        .agg(best.alias("w"))
        .select(
            "source_id",
            "load_date",
            F.col("w.payload_id").alias("payload_id"),
            F.col("w.fetched_at").alias("fetched_at"),
        )
    )


def distinct_results(results: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate per-delivery results computed before any shuffle.

    Copies of a payload are identical, so a result computed from each copy is
    identical too. Computing small results (status, counts, quarantine
    rows) on every row where it is read and deduplicating only those keeps
    the bodies out of the shuffle entirely.
    """
    return results.dropDuplicates(keys or ["payload_id"])


def current_rows(payloads: DataFrame) -> DataFrame:
    """Payload rows of current deliveries, copies included (no shuffle of bodies).

    The current-delivery keys hold one row per feed and day, so the semi join
    broadcasts a small side and filters the bodies where they are read.
    """
    winners = current_choice(payloads).select("payload_id")
    return payloads.join(winners, "payload_id", "left_semi")


def current_deliveries(payloads: DataFrame) -> DataFrame:
    """Distinct deliveries that are the current one of their feed and day."""
    winners = current_choice(payloads).select("payload_id")
    return distinct_deliveries(payloads).join(winners, "payload_id", "left_semi")


def parse_document(body: Column) -> Column:
    """The body as a variant when it holds exactly one JSON document, else NULL.

    Spark's JSON parser rejects duplicate keys but stops after the first
    value. Wrapping the body as an object member forces the text after the
    value to start with '}' or ',', and wrapping it as an array and requiring
    one element rules both out, so together they accept only a single
    document with surrounding white space.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}")))
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(single, F.try_variant_get(wrapped, "$.k", "variant"))


def with_document(deliveries: DataFrame, body: str = "body", key: str = ENVELOPE_KEY) -> DataFrame:
    """Add ``doc``, the parsed body (NULL when it is not one valid JSON document), and ``_pieces``.

    A body that the parser refuses as a whole, as it does beyond some depth
    or size, is cut and parsed in pieces. ``doc`` is then its frame with the
    array ``key`` emptied, and ``_pieces`` holds the pieces (path, depth, v)
    of each of the array's elements; otherwise ``_pieces`` is NULL.
    """
    parsed = compute_once(deliveries, parse_document(F.col(body)).alias("_whole"))
    cut = parsed.withColumn("_cut", cut_documents(key)(F.when(F.col("_whole").isNull(), F.col(body))))
    read = compute_once(
        cut,
        parse_document(F.col("_cut.frame")).alias("_frame"),
        F.transform("_cut.records", lambda record: F.transform(record, lambda p: F.struct(
            p["path"].alias("path"), p["depth"].alias("depth"), parse_document(p["text"]).alias("v")))).alias("_pieces"),
        F.forall("_cut.rest", lambda text: parse_document(text).isNotNull()).alias("_valid"))
    valid = F.col("_valid") & F.coalesce(F.forall("_pieces", lambda r: F.forall(r, lambda p: p["v"].isNotNull())), F.lit(True))
    return compute_once(
        read,
        F.when(F.col("_whole").isNotNull(), F.col("_whole")).when(valid, F.col("_frame")).alias("doc"),
    ).drop("_whole", "_cut", "_frame", "_valid")


def _status(doc: Column, member: Column, arr: Column) -> Column:
    return (
        F.when(doc.isNull(), F.lit("malformed"))
        .when(member.isNull(), F.lit("missing"))
        .when(arr.isNull(), F.lit("not_array"))
        .when(F.size(arr) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def envelope_info(doc: Column, key: str = ENVELOPE_KEY) -> Column:
    """struct(status, user_count, users) of a parsed envelope.

    status: malformed (no document), missing (not an object or no key),
    not_array (the key holds something else, JSON null included), empty or ok.
    """
    member = F.try_variant_get(doc, f"$.{key}", "variant")
    arr = F.try_variant_get(doc, f"$.{key}", "array<variant>")
    status = _status(doc, member, arr)
    return F.struct(
        status.alias("status"),
        F.when(status == "ok", F.size(arr)).alias("user_count"),
        F.when(status == "ok", arr).alias("users"),
    )


def with_envelope(deliveries: DataFrame, body: str = "body", key: str = ENVELOPE_KEY) -> DataFrame:
    """Add ``doc``, ``status``, ``user_count`` and ``users`` (array of variants, NULL unless ok).

    ``_deeper`` holds what lies too deep for an element's own variant, as
    pieces (path, depth, v) per element; it is NULL for nearly all deliveries.
    """
    parsed = with_document(deliveries, body, key)
    members = compute_once(
        parsed,
        F.try_variant_get(F.col("doc"), f"$.{key}", "variant").isNull().alias("_no_member"),
        F.when(F.col("doc").isNotNull(), F.coalesce(
            F.transform("_pieces", lambda record: record[0]["v"]),
            F.try_variant_get(F.col("doc"), f"$.{key}", "array<variant>"))).alias("_arr"),
        F.transform("_pieces", lambda record: F.slice(record, 2, F.size(record))).alias("_deeper"),
    ).drop("_pieces")
    status = _status(F.col("doc"), F.when(~F.col("_no_member"), F.lit(1)), F.col("_arr"))
    return (
        members.withColumn("status", status)
        .withColumn("user_count", F.when(F.col("status") == "ok", F.size("_arr")))
        .withColumn("users", F.when(F.col("status") == "ok", F.col("_arr")))
        .drop("_no_member", "_arr")
    )


def read_envelope(deliveries: DataFrame, body: str = "body") -> DataFrame:
    """(payload_id, is_json, top_type) of every delivery."""
    doc = F.col("doc")
    return with_document(deliveries, body).select(
        "payload_id", doc.isNotNull().alias("is_json"), json_kind(doc).alias("top_type")
    )


def validate_envelope(deliveries: DataFrame, body: str = "body", strict: bool = False) -> DataFrame:
    """(payload_id, status, user_count) of every delivery.

    With ``strict`` a delivery that is not ok raises instead (one aggregate
    action before the result is returned).
    """
    out = with_envelope(deliveries, body).select("payload_id", "status", "user_count")
    if strict:
        bad = out.where(F.col("status") != "ok").select("payload_id", "status").limit(5).collect()
        if bad:
            raise ValueError(f"deliveries without a valid users array: {[tuple(r) for r in bad]}")
    return out


def missing_paths(element: Column, required=REQUIRED_PATHS) -> Column:
    """Required paths absent from an object element (a JSON null counts as present)."""
    checks = [
        F.when(F.try_variant_get(element, f"$.{p}", "variant").isNull(), F.lit(p)) for p in required
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def unnest_records(enveloped: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of the users array of ok deliveries, in array order.

    Adds ``pos`` (0-based), ``element`` (variant), ``element_type``,
    ``is_object``, ``missing`` (required paths lacking), ``accepted`` and
    ``deeper``, the pieces of the element that lie too deep for its variant.
    """
    keep = keep if keep is not None else [c for c in enveloped.columns
                                          if c not in ("users", "doc", "body", "_deeper")]
    # users is NULL unless the status is ok, and exploding NULL yields no row.
    exploded = enveloped.select(*keep, "_deeper", F.posexplode("users").alias("pos", "element")).select(
        *keep, "pos", "element", F.get("_deeper", F.col("pos")).alias("deeper"))
    return (
        exploded.withColumn("pos", F.col("pos").cast("int"))
        .withColumn("is_object", is_object(F.col("element")))
        .withColumn("element_type", F.when(F.col("is_object"), F.lit("object"))
                    .otherwise(json_kind(F.col("element"))))
        .withColumn(
            "missing",
            F.when(F.col("is_object"), missing_paths(F.col("element"))).otherwise(
                F.array().cast("array<string>")
            ),
        )
        .withColumn("accepted", F.col("is_object") & (F.size("missing") == 0))
    )


def element_id_text(records: DataFrame) -> DataFrame:
    """(payload_id, pos, element_type, id_text) of unnested records."""
    return records.select(
        "payload_id",
        "pos",
        "element_type",
        F.when(F.col("is_object"), as_text(F.try_variant_get(F.col("element"), "$.id", "variant"))).alias("id_text"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """(payload_id, pos, reason, missing) of rejected elements: not_object or incomplete.

    A ``_raw`` column of the records, when present, is kept as ``raw``.
    """
    extra = [F.col("_raw").alias("raw")] if "_raw" in records.columns else []
    return records.where(~F.col("accepted")).select(
        "payload_id",
        "pos",
        F.when(F.col("is_object"), F.lit("incomplete")).otherwise(F.lit("not_object")).alias("reason"),
        "missing",
        *extra,
    )


def reject_incomplete(records: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split unnested records into (accepted, rejected).

    ``rejected`` is (payload_id, pos, reason, missing). With ``strict`` any
    rejected record raises instead, naming its missing paths.
    """
    rejected = rejected_records(records)
    if strict:
        bad = rejected.limit(5).collect()
        if bad:
            raise ValueError(f"incomplete records: {[tuple(r) for r in bad]}")
    return accepted_records(records), rejected


def accepted_records(records: DataFrame) -> DataFrame:
    """Records with every required path."""
    return records.where(F.col("accepted"))


def quarantine(enveloped: DataFrame, records: DataFrame) -> DataFrame:
    """Rejected deliveries and records with their reason and raw content.

    A delivery that is not ok gives one row with pos NULL and its status; a
    rejected element gives ``not_object`` or ``incomplete:`` followed by its
    missing paths. ``raw`` holds the body or the element's JSON text.
    """
    bad = enveloped.where(F.col("status") != "ok").select(
        "payload_id",
        F.lit(None).cast("int").alias("pos"),
        F.col("status").alias("reason"),
        F.col("body").alias("raw"),
    )
    rej = records.where(~F.col("accepted")).select(
        "payload_id",
        "pos",
        F.when(
            F.col("is_object"),
            F.concat(F.lit("incomplete:"), F.array_join("missing", ",")),
        ).otherwise(F.lit("not_object")).alias("reason"),
        F.to_json(F.col("element")).alias("raw"),
    )
    return bad.unionByName(rej)


def element_accepted(element: Column, required=REQUIRED_PATHS) -> Column:
    """True for an object element holding every required path."""
    present = [F.try_variant_get(element, f"$.{p}", "variant").isNotNull() for p in required]
    cond = is_object(element)
    for c in present:
        cond = cond & c
    return cond


def with_record_counts(enveloped: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``rejected`` element counts per delivery (0 unless ok).

    Counted inside the row over the users array, so no explode or shuffle.
    """
    ok = F.col("status") == "ok"
    acc = F.size(F.filter(F.col("users"), lambda x: element_accepted(x)))
    return enveloped.withColumn("accepted", F.when(ok, acc).otherwise(0).cast("long")).withColumn(
        "rejected", F.when(ok, F.col("user_count") - acc).otherwise(0).cast("long")
    )

"""SimHash fingerprints of texts and the search for near ones, in DataFrame functions alone.

Terms are pairs of neighbouring words. Each term's hash votes on every bit of the fingerprint, for 1 or for 0, with
the term's length as its weight: long words are rarer and say more. Counters, two to a number, add up the votes for 1
of all bits in 64 sums, so a text's votes are an ordinary partial aggregate.

Near fingerprints are found with block tables: a fingerprint is cut into eight blocks with a table each. Two within
``radius`` bits of each other are, in at least one block, within that block's share of the radius. A fingerprint is
stored once per table, and the search looks up every block value within the share.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userfeed.llm.lineage import cut_lineage
from userfeed.sources.tables import read_table

BITS = 128
MOST_WEIGHT = 15
#: The lowest bits of the two counters in a number. A text of two billion bytes has fewer votes than one can count.
LANES = 0x0000000100000001
RANGE_ROWS = 4096
MOST_RANGES = 10_000
#: Texts whose sets of five-word sequences have a Jaccard similarity of 0.8 or more mostly differ in fewer bits.
RADIUS = 20
BLOCK_BITS = 16


def terms(text: Column) -> Column:
    """Hash and weight of each pair of neighbouring words, the last word alone."""
    words = F.split(text, r"\s+")
    following = F.slice(words, 2, F.size(words))
    return F.zip_with(words, following, lambda word, after: F.struct(
        F.xxhash64(word, after).alias("hash"),
        F.least(F.length(word) + F.coalesce(F.length(after), F.lit(0)) + 1, F.lit(MOST_WEIGHT)).cast("long").alias("weight")))


def simhash(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys``, which must identify a row, with ``high`` and ``low``, the halves of its text's 128-bit fingerprint.

    A null text counts as empty. Equal texts have equal fingerprints.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    votes = texts.select(*keys, F.explode(terms(text)).alias("term")).select(
        *keys, F.col("term.weight").alias("weight"), F.col("term.hash").alias("h0"), F.xxhash64("term.hash").alias("h1"))
    sums = [F.sum(F.shiftrightunsigned(f"h{half}", shift).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"s{half}_{shift}")
            for half in (0, 1) for shift in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *sums)
    votes_for = lambda h, bit: F.shiftrightunsigned(f"s{h}_{bit % 32}", bit // 32 * 32).bitwiseAND(F.lit(0xFFFFFFFF))

    def half(h: int) -> Column:
        set_bits = [F.when(2 * votes_for(h, bit) > F.col("weight"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
                    for bit in range(64)]
        return reduce(Column.bitwiseOR, set_bits)

    return counted.select(*keys, half(0).alias("high"), half(1).alias("low"))


def distance(a: str, b: str) -> Column:
    """Number of bits in which the fingerprints in the structs ``a`` and ``b`` differ."""
    return sum(F.bit_count(F.col(f"{a}.{h}").bitwiseXOR(F.col(f"{b}.{h}"))) for h in ("high", "low"))


def block_shares(radius: int) -> list[int]:
    """For each block, how many bits may differ there, so that no pair within ``radius`` exceeds all of them.

    A block with a share of -1 needs no table.
    """
    blocks = BITS // BLOCK_BITS
    each, more = divmod(radius + 1 - blocks, blocks)
    return [each + (i < more) for i in range(blocks)]


def near_counts(prints: DataFrame, queries: DataFrame, radius: int = RADIUS, id_col: str = "doc_id") -> DataFrame:
    """For each row of ``queries``, how many other rows of ``prints`` lie within ``radius`` bits.

    Both hold ``id_col``, high and low. Equal fingerprints are searched once and counted by their rows.
    """
    shares = block_shares(radius)
    size = 1 << BLOCK_BITS
    places = [(table, half, shift) for table, (half, shift) in enumerate(
        (half, shift) for half in ("high", "low") for shift in range(0, 64, BLOCK_BITS)) if shares[table] >= 0]
    block = lambda number, shift: F.shiftrightunsigned(number, shift).bitwiseAND(F.lit(size - 1))
    stored = F.array(*(block(F.col(half), shift) + table * size for table, half, shift in places))

    def looked_up(table: int, half: str, shift: int) -> Column:
        changes = F.lit([change for change in range(size) if change.bit_count() <= shares[table]])
        return F.transform(changes, lambda change: block(F.col(half), shift).bitwiseXOR(change) + table * size)

    copies = prints.groupBy("high", "low").agg(F.count("*").alias("copies"))
    asked = queries.select("high", "low").distinct()
    tables = copies.select(F.explode(stored).alias("key"), F.col("high").alias("p_high"), F.col("low").alias("p_low"), F.col("copies"))
    lookups = asked.select(F.explode(F.flatten(F.array(*(looked_up(*place) for place in places)))).alias("key"), "high", "low")
    # A pair may meet in several tables; it counts in the first.
    first = F.coalesce(*(F.when(F.bit_count(block(F.col(half).bitwiseXOR(F.col(f"p_{half}")), shift)) <= shares[table], table)
                         for table, half, shift in places))
    apart = sum(F.bit_count(F.col(half).bitwiseXOR(F.col(f"p_{half}"))) for half in ("high", "low"))
    # Spark takes the size of the lookups from before they multiply, so it must not choose to broadcast them.
    found = lookups.hint("merge").join(tables, "key").where((apart <= radius) & (first == F.shiftright("key", BLOCK_BITS)))
    counts = found.groupBy("high", "low").agg((F.sum("copies") - 1).alias("n_near"))
    return queries.join(counts, ["high", "low"]).select(id_col, "n_near")


def with_next(docs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """doc_id and text, with next_id and next_text of the document that follows by id; after the last comes the first.

    Rows stay partitioned by their ``range``. ``row`` and ``next_row`` tell rows apart whose ids are null or repeated: equal ids follow each other by text, and
    null ids come last.

    Ids are cut into ranges of about ``range_rows`` documents, larger ones beyond ``MOST_RANGES`` ranges, at ids that
    occur. The first document of a range also goes to the range before it, so each range finds its successors alone
    and every text is shuffled once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = max(1, min(texts.count() // range_rows, MOST_RANGES))
    cuts = texts.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 100 * ranges)).first()
    starts = sorted({start for start in [cuts[0], *(cuts[1] or [])] if start is not None}) or [0]
    # Starts in groups: a row's range is the last start up to its id, sought first among the groups, then in one.
    group = math.isqrt(len(starts)) + 1
    groups = [starts[i:i + group] for i in range(0, len(starts), group)]
    last_up_to = lambda bounds: F.greatest(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))) - 1, F.lit(0))
    in_group = last_up_to(F.lit([g[0] for g in groups]))
    own_group = F.get(F.array(*map(F.lit, groups)), in_group)
    last = len(starts) - 1
    at = F.when(F.col("doc_id").isNull(), last).otherwise(in_group * group + last_up_to(own_group))
    is_start = F.coalesce(F.array_contains(own_group, F.col("doc_id")), F.lit(False))
    own = F.struct(at.alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(F.when(at == 0, last).otherwise(at - 1).alias("range"), F.lit(1).alias("guest"))
    dealt = texts.select("*", F.inline(F.when(is_start, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("range").orderBy("guest", F.col("doc_id").asc_nulls_last(), "text")
    row = lambda range_, place: F.shiftleft(range_.cast("long"), 33) + place
    found = dealt.select("doc_id", "text", "guest", "range", F.row_number().over(order).alias("place"), F.coalesce(
        F.lead(F.struct("doc_id", "text", "guest")).over(order),
        # Without any id, the only range has no guest: after its last row comes its first.
        F.first(F.struct("doc_id", "text", F.lit(1).alias("guest"))).over(order)).alias("next")).where("guest = 0")
    first_of_next = row((F.col("range") + 1) % len(starts), F.lit(1))
    return found.select(
        "range", "doc_id", "text", row(F.col("range"), F.col("place")).alias("row"), F.col("next.doc_id").alias("next_id"),
        F.col("next.text").alias("next_text"),
        F.when(F.col("next.guest") == 0, row(F.col("range"), F.col("place") + 1)).otherwise(first_of_next).alias("next_row"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of its text with the second half replaced by the next document's start, and
    their likeness; for every fiftieth document also the number of others with a near fingerprint.

    Rows with null or repeated ids give a row each; see :func:`with_next` for their order.
    """
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = with_next(read_table(spark, folder, "documents")).select(
        "range", "row", "next_row", "doc_id", size.cast("long").alias("n_chars"), "text",
        F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    # Grouping by the range too, by which the texts were dealt, lets Spark count the votes without a shuffle.
    keys = ["range", "row", "next_row", "doc_id", "n_chars", "edited_sha256", "kind"]
    both = edited.withColumn("edited_sha256", F.unhex(F.sha2(F.col("edited").cast("binary"), 256))).select(
        *keys[:-1], F.stack(F.lit(2), F.lit("own"), F.col("text"), F.lit("edited"), F.col("edited")).alias("kind", "text"))
    prints = cut_lineage(simhash(both, keys))
    own = prints.where("kind = 'own'").select(*keys[1:-1], F.struct("high", "low").alias("own"))
    changed = prints.where("kind = 'edited'").select("row", F.struct("high", "low").alias("edited"))
    following = own.select(F.col("row").alias("next_row"), F.col("own").alias("next"))
    plain = own.select("row", "doc_id", "own.*")
    near = near_counts(plain, plain.where("doc_id % 50 = 0"), id_col="row")
    text = lambda c: F.lower(F.concat(F.lpad(F.hex(f"{c}.high"), 16, "0"), F.lpad(F.hex(f"{c}.low"), 16, "0")))
    return own.join(changed, "row").join(following, "next_row").join(near, "row", "left").select(
        "doc_id", "n_chars", F.lower(F.hex("edited_sha256")).alias("edited_sha256"), text("own").alias("fingerprint"), text("edited").alias("edited_fingerprint"),
        (1 - distance("own", "edited") / BITS).alias("near_edited"), (1 - distance("own", "next") / BITS).alias("near_next"), "n_near")

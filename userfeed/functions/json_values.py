"""Lenient conversion of JSON values (Spark variants) to text, int and double.

A feed value is read the way a tree-model JSON library reads it: a string as
itself, an integer literal in decimal, any other number as a Java double
prints, booleans and null as their literals, and containers as the empty
string. Numeric reads are lenient: numeric text is parsed, anything else is
zero.

Spark's JSON-to-variant parser stores integer literals that fit 64 bits as
integers and other numbers as decimals or doubles, so a decimal with scale 0
and at most 18 digits comes from a literal such as ``170.0`` and prints as a
double. Longer scale-0 decimals are integer literals too wide for a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647


def is_object(v: Column) -> Column:
    """True for a JSON object; an empty-struct cast reads no members, so this is O(1)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def json_kind(v: Column) -> Column:
    """JSON type name: object, array, string, number, boolean or null; NULL when absent."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_object(v), F.lit("object"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _is_wide_integer(t: Column) -> Column:
    # DECIMAL(p,0) with p >= 19: an integer literal beyond the 64-bit range.
    # Precision has two digits there, so a same-length text comparison works.
    return (F.length(t) == 13) & t.startswith("DECIMAL(") & t.endswith(",0)") & (t >= "DECIMAL(19,0)")


def _is_integer(t: Column) -> Column:
    return (t == "BIGINT") | _is_wide_integer(t)


def _is_container(t: Column) -> Column:
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def java_double_text(d: Column) -> Column:
    """Text of a double as Java prints it (``1.5``, ``170.0``, ``1.0E-4``)."""
    return d.cast("string")


def as_text(v: Column) -> Column:
    """Text of a JSON value; NULL when the key is absent."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when((t == "STRING") | (t == "BOOLEAN") | _is_integer(t), F.try_variant_get(v, "$", "string"))
        .when(_is_container(t), F.lit(""))
        .otherwise(java_double_text(F.try_variant_get(v, "$", "double")))
    )


def _java_trim(s: Column) -> Column:
    # Java's String.trim drops every character up to U+0020 at both ends.
    return F.regexp_replace(s, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def _double_to_int(d: Column) -> Column:
    # Java (int) of a double: truncate toward zero, saturate, NaN is 0.
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(0))
        .when(d >= INT_MAX, F.lit(INT_MAX))
        .when(d <= INT_MIN, F.lit(INT_MIN))
        .otherwise(d.cast("int"))
    )


def _wrap_to_int(n: Column) -> Column:
    # Java's narrowing of an integer to 32 bits keeps the low 32 bits.
    dec = n.cast("decimal(38,0)")
    return (F.pmod(dec + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)).cast("int")


# Decimal text Java's Double.parseDouble accepts: NaN, Infinity, or digits with
# optional point and exponent, each optionally signed and ending in f, F, d or D.
JAVA_NUMBER_PATTERN = r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$"


def _java_parse_double(trimmed: Column) -> Column:
    """Double of already trimmed text as Java parses it; NULL where Java would throw."""
    core = F.regexp_replace(trimmed, r"[fFdD]$", "")
    return F.when(trimmed.rlike(JAVA_NUMBER_PATTERN), core.try_cast("double"))


def text_to_int(s: Column) -> Column:
    """Lenient int of text: digits parse exactly (0 on overflow), other numeric text truncates, else 0."""
    trimmed = _java_trim(s)
    unsigned = F.regexp_replace(trimmed, r"^\+", "")
    all_digits = trimmed.rlike(r"^[+-]?[0-9]*$")
    return (
        F.when(all_digits, F.coalesce(unsigned.try_cast("int"), F.lit(0)))
        .otherwise(_double_to_int(_java_parse_double(unsigned)))
    )


def text_to_double(s: Column) -> Column:
    """Lenient double of text: numeric text parses, anything else is 0.0."""
    return F.coalesce(_java_parse_double(_java_trim(s)), F.lit(0.0))


def as_int(v: Column) -> Column:
    """Lenient int of a JSON value; NULL when the key is absent."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(F.is_variant_null(v) | _is_container(t), F.lit(0))
        .when(_is_integer(t), _wrap_to_int(F.try_variant_get(v, "$", "decimal(38,0)")))
        .when(t == "STRING", text_to_int(F.try_variant_get(v, "$", "string")))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), 1).otherwise(0))
        .otherwise(_double_to_int(F.try_variant_get(v, "$", "double")))
    )


def as_double(v: Column) -> Column:
    """Lenient double of a JSON value; NULL when the key is absent."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.is_variant_null(v) | _is_container(t), F.lit(0.0))
        .when(t == "STRING", text_to_double(F.try_variant_get(v, "$", "string")))
        .otherwise(F.coalesce(F.try_variant_get(v, "$", "double"), F.lit(0.0)))
    )

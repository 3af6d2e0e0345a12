"""Fixed schemas, domains and rules of the profile ETL."""

from __future__ import annotations

from pyspark.sql import types as T

# The 52 known leaves of a profile record, in users-table column order, as
# (JSON path, kind). kind "int" and "double" use the lenient numeric
# coercion; every other leaf is read as text.
USER_FIELDS: list[tuple[str, str]] = [
    ("id", "int"),
    ("firstName", "text"),
    ("lastName", "text"),
    ("maidenName", "text"),
    ("age", "int"),
    ("gender", "text"),
    ("email", "text"),
    ("phone", "text"),
    ("username", "text"),
    ("password", "text"),
    ("birthDate", "text"),
    ("image", "text"),
    ("bloodGroup", "text"),
    ("height", "double"),
    ("weight", "double"),
    ("eyeColor", "text"),
    ("hair.color", "text"),
    ("hair.type", "text"),
    ("ip", "text"),
    ("address.address", "text"),
    ("address.city", "text"),
    ("address.state", "text"),
    ("address.stateCode", "text"),
    ("address.postalCode", "text"),
    ("address.coordinates.lat", "text"),
    ("address.coordinates.lng", "text"),
    ("address.country", "text"),
    ("macAddress", "text"),
    ("university", "text"),
    ("bank.cardExpire", "text"),
    ("bank.cardNumber", "text"),
    ("bank.cardType", "text"),
    ("bank.currency", "text"),
    ("bank.iban", "text"),
    ("company.department", "text"),
    ("company.name", "text"),
    ("company.title", "text"),
    ("company.address.address", "text"),
    ("company.address.city", "text"),
    ("company.address.state", "text"),
    ("company.address.stateCode", "text"),
    ("company.address.postalCode", "text"),
    ("company.address.coordinates.lat", "text"),
    ("company.address.coordinates.lng", "text"),
    ("company.address.country", "text"),
    ("ein", "text"),
    ("ssn", "text"),
    ("userAgent", "text"),
    ("crypto.coin", "text"),
    ("crypto.wallet", "text"),
    ("crypto.network", "text"),
    ("role", "text"),
]

# Paths a record must hold (a JSON null counts as present), in report order.
REQUIRED_PATHS: list[str] = [
    "id",
    "age",
    "height",
    "weight",
    "hair",
    "address.coordinates",
    "bank",
    "company.address.coordinates",
    "crypto",
]

# Genders counted by the gender and city reports, in report row order.
GENDER_DOMAIN: list[str] = ["male", "female", "other"]

# Age bands as (label, lowest age, highest age), both ends inclusive; any
# other age, negative or NULL included, falls in OVERFLOW_BAND.
AGE_BANDS: list[tuple[str, int, int]] = [
    ("00-10", 0, 10),
    ("11-20", 11, 20),
    ("21-30", 21, 30),
    ("31-40", 31, 40),
    ("41-50", 41, 50),
    ("51-60", 51, 60),
    ("61-70", 61, 70),
    ("71-80", 71, 80),
    ("81-90", 81, 90),
]
OVERFLOW_BAND = "91+"

# Operating-system rules as (substring, label); the first substring found in
# the user agent wins, comparing ASCII letters without case.
OS_RULES: list[tuple[str, str]] = [
    ("Windows NT", "Windows NT"),
    ("Windows", "Windows"),
    ("Macintosh", "Macintosh"),
    ("Linux", "Linux"),
    ("Android", "Android"),
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
]
OTHER_OS = "Other"

# Header lines of the five summary sections, in section order.
SUMMARY_HEADERS: list[str] = [
    "registers",
    "users_gender,Total",
    "AgeRange,users_gender,Total",
    "city,male,female,other",
    "SO,Total",
]


def column_name(path: str) -> str:
    """users-table column of a JSON path: ``users_`` plus the path, '.' as '_'."""
    return "users_" + path.replace(".", "_")


_SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "text": T.StringType()}

USER_VALUE_FIELDS: list[T.StructField] = [
    T.StructField(column_name(p), _SPARK_TYPES[k], True) for p, k in USER_FIELDS
]

USERS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + USER_VALUE_FIELDS
    + [T.StructField("date_insertion", T.DateType(), True)]
)
USERS_COLUMNS: list[str] = [f.name for f in USERS_SCHEMA.fields]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("registers", T.StringType(), True),
        T.StructField("date_insert", T.DateType(), True),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("source_id", T.LongType(), True),
        T.StructField("load_date", T.DateType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

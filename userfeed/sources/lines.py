"""Text files as ordered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A line ends at CRLF, a lone CR or a LF.
LINE_BREAK = r"\r\n|\r|\n"


def line_array(text: Column) -> Column:
    """Lines of ``text`` without terminators; a final terminator starts no extra line."""
    parts = F.split(text, LINE_BREAK, -1)
    n = F.size(parts)
    ends_open = F.element_at(parts, -1) != F.lit("")
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        F.slice(parts, 1, F.when(ends_open, n).otherwise(n - 1))
    )


def split_lines(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """One row per line of column ``text``: ``keys``, ``line_no`` (from 1) and ``line``."""
    return df.select(*keys, F.posexplode(line_array(F.col(text))).alias("pos", "line")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def scan_lines(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """Lines of every file of a (name, content) table, blank lines included."""
    return split_lines(files, content, [name]).withColumnRenamed(name, "file_name")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, content) of every file under ``path``, each read whole."""
    return spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("content"),
    )

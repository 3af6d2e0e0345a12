"""Summary text files: one dated file of report lines, read back line by line."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.sources.lines import line_array


def summary_file_name(run_date: dt.date) -> str:
    """``summary_<yyyy-MM-dd>.csv``."""
    return f"summary_{run_date.isoformat()}.csv"


def write_summary(lines: DataFrame, folder: str, run_date: dt.date) -> str:
    """Write ``(line_no, line)`` as the single text file of ``run_date``, replacing an earlier one.

    The summary is report-sized, so it is written by one task in line order;
    every line ends with a line feed. The finished file takes its name in one
    rename, so a stopped job leaves an earlier summary whole. Returns its path.
    """
    target = f"{folder.rstrip('/')}/{summary_file_name(run_date)}"
    staging = f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(staging)
    _take_names(lines.sparkSession, staging, {"": target})
    return target


def write_summaries(lines: DataFrame, folder: str) -> None:
    """Write ``(date_insert, id, line)`` as one text file per date, lines in ``id`` order.

    All files are written in one job, a date's by one task; only their
    renaming goes date by date.
    """
    staging = f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    dated = lines.repartition("date_insert").sortWithinPartitions("date_insert", "id")
    dated.select("date_insert", "line").write.partitionBy("date_insert").text(staging)
    dates = [r[0] for r in lines.select("date_insert").distinct().collect()]
    _take_names(lines.sparkSession, staging, {
        f"date_insert={day.isoformat()}/": f"{folder.rstrip('/')}/{summary_file_name(day)}" for day in dates})


def _take_names(spark: SparkSession, staging: str, targets: dict[str, str]) -> None:
    """Move the single file in each folder of ``staging`` to its target, then remove ``staging``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs_package = jvm.org.apache.hadoop.fs
    source = fs_package.Path(staging)
    fs = source.getFileSystem(conf)
    options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    options[0] = fs_package.Options.Rename.OVERWRITE
    context = fs_package.FileContext.getFileContext(fs.makeQualified(source).toUri(), conf)
    for part_folder, target in targets.items():
        part = fs.globStatus(fs_package.Path(f"{staging}/{part_folder}part-*"))[0].getPath()
        context.rename(part, fs.makeQualified(fs_package.Path(target)), options)
    fs.delete(source, True)


def read_summary(spark: SparkSession, target: str, file_name: str) -> DataFrame:
    """(file_name, line_no, line) of a written summary, each line without its terminator."""
    whole = spark.read.text(target, wholetext=True)
    return whole.select(F.posexplode(line_array(F.col("value"))).alias("i", "line")).select(
        F.lit(file_name).alias("file_name"), (F.col("i") + 1).cast("int").alias("line_no"), "line"
    )

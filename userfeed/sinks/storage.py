"""Partitioned Parquet tables with per-date replacement, on any Hadoop file system."""

from __future__ import annotations

import datetime as dt
import functools
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.schema import SUMMARY_SCHEMA, USERS_COLUMNS, USERS_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's FileSystem API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ever finished; a job stopped half-way leaves no ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def balanced(df: DataFrame, *partitions: str) -> DataFrame:
    """Group rows by ``partitions`` for writing, a few files per value.

    The rebalance hint lets adaptive execution size the write tasks: small
    values share a task and a hot value is split over several, so a partition
    holding a third of the rows is not written by one task.
    """
    return df.hint("rebalance", *partitions)


def replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` partitioned by ``partitions``, replacing only the partitions it holds."""
    (
        balanced(df, *partitions).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def append_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Append ``df`` to the table at ``path``, partitioned by ``partition``."""
    balanced(df, partition).write.mode("append").partitionBy(partition).parquet(path)


SNAPSHOTS_SCHEMA = "source_id long, payload_id long, fetched_at timestamp_ntz, body string, load_date date"
QUARANTINE_SCHEMA = "payload_id long, pos int, reason string, raw string, load_date date"
SKIPPED_SCHEMA = "payload_id long, source_id long, status string, load_date date"
COUNTS_SCHEMA = "date_insertion date, AgeRange string, users_gender string, city string, SO string, Total long"
CHANGES_SCHEMA = "number long, table string, load string, held array<date>, replaced array<date>, last_id long"

#: The tables that loads change, with their schema and the date they are partitioned by.
TABLES = {
    "users": (USERS_SCHEMA, "date_insertion"),
    "snapshots": (SNAPSHOTS_SCHEMA, "load_date"),
    "quarantine": (QUARANTINE_SCHEMA, "load_date"),
    "export_skipped": (SKIPPED_SCHEMA, "load_date"),
    "exports": (None, "load_date"),
    "summary": (SUMMARY_SCHEMA, "date_insert"),
}


class Warehouse:
    """Folder layout of one deployment's outputs.

    snapshots/       raw payloads, by load and load_date
    quarantine/      rejected deliveries and records, by load and load_date
    exports/         flat CSV, by load and load_date
    export_skipped/  deliveries that the CSV leaves out, by load and load_date
    users/           rows loaded into the users table, by load and date_insertion
    user_counts/     report counts of each users load
    summary/         the summary table, by load and date_insert
    changes/         a small marker for each change that is part of the tables
    summaries/       summary_<date>.csv text files

    A load writes its rows beside all earlier ones and becomes part of its
    table by a marker written last, which also names the dates whose earlier
    rows it replaces. A job that stops before its marker changes nothing that
    readers see. A :meth:`draft` gathers the markers of several loads, so that
    a whole run appears at once. Changes are published by one writer at a time.

    The users table is ``history``, read where it is stored, plus the loaded
    rows; no load copies it. A date that a daily load has replaced hides the
    history's rows of that date.
    """

    def __init__(self, root: str, history: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.history = history
        self._draft: str | None = None

    @classmethod
    def in_session(cls, spark: SparkSession, name: str = "userfeed") -> "Warehouse":
        """A fresh warehouse in the cluster's shared checkpoint folder.

        Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir), which
        must name a folder every executor can reach.
        """
        from userfeed.session import checkpoint_root

        base = checkpoint_root(spark)
        if not base:
            raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
        return cls(f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def exports(self) -> str:
        return self.path("exports")

    @property
    def users(self) -> str:
        return self.path("users")

    @property
    def summaries(self) -> str:
        return self.path("summaries")

    # Changes ----------------------------------------------------------------

    def draft(self) -> "Warehouse":
        """This warehouse with changes of its own, which nobody else sees until :meth:`publish`."""
        draft = Warehouse(self.root, self.history)
        draft._draft = f"run-{uuid.uuid4().hex}"
        return draft

    def publish(self, spark: SparkSession) -> None:
        """Make all changes of this draft part of the tables, by one marker."""
        own = spark.read.schema(CHANGES_SCHEMA).parquet(self.path(f"drafts/{self._draft}"))
        own.select(*_names(CHANGES_SCHEMA)).coalesce(1).write.mode("overwrite").parquet(f"{self.path('changes')}/change={self._draft}")

    def changes(self, spark: SparkSession, table: str | None = None) -> DataFrame:
        """Loads of ``table`` (or of all) in their order: the dates each ``held`` and ``replaced``, and its ``last_id``."""
        folders = [self.path("changes"), *([self.path(f"drafts/{self._draft}")] if self._draft else [])]
        found = [spark.read.schema(CHANGES_SCHEMA).parquet(f).select(*_names(CHANGES_SCHEMA)) for f in folders if path_exists(spark, f)]
        every = functools.reduce(DataFrame.unionByName, found) if found else _rows(spark, CHANGES_SCHEMA)
        return every.where(F.col("table") == table) if table else every

    def has_load(self, spark: SparkSession, table: str, load: str) -> bool:
        return not self.changes(spark, table).where(F.col("load") == load).isEmpty()

    def load_folder(self, table: str, load: str) -> str:
        return f"{self.path(table)}/load={load}"

    def record(self, spark: SparkSession, table: str, load: str, held: list, replaced: list, last_id: int | None = None) -> None:
        """Make the rows in ``load``'s folder part of ``table``, in place of all earlier rows of the dates ``replaced``."""
        number = (self.changes(spark).agg(F.max("number")).first()[0] or 0) + 1
        folder = self.path(f"drafts/{self._draft}" if self._draft else "changes")
        marker = {"number": number, "table": table, "load": load, "held": held, "replaced": replaced, "last_id": last_id}
        _rows(spark, CHANGES_SCHEMA, marker).coalesce(1).write.mode("overwrite").parquet(f"{folder}/change={table}-{load}")

    def _write(self, table: str, rows: DataFrame, load: str) -> tuple[DataFrame, list]:
        """Write ``rows`` to the load's folder; returns them as written, and their dates (a calendar-sized list)."""
        schema, date = TABLES[table]
        (
            balanced(rows.drop("load"), date).write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(date)
            .parquet(self.load_folder(table, load))
        )
        written = rows.sparkSession.read.schema(schema).parquet(self.load_folder(table, load))
        return written, [r[0] for r in written.select(date).distinct().collect()]

    def add(self, table: str, rows: DataFrame, load: str | None = None) -> None:
        """Add ``rows`` to ``table``. With a name in ``load``, a load that the table has is not added again."""
        spark = rows.sparkSession
        if load and self.has_load(spark, table, load):
            return
        load = load or uuid.uuid4().hex
        self.record(spark, table, load, self._write(table, rows, load)[1], [])

    def replace(self, table: str, rows: DataFrame, *dates: dt.date) -> None:
        """Make ``rows`` the only ones of ``dates`` in ``table``; without dates, of those that the rows hold."""
        load = uuid.uuid4().hex
        held = self._write(table, rows, load)[1]
        self.record(rows.sparkSession, table, load, held, list(dates) or held)

    def replace_users(self, rows: DataFrame, *dates: str, load: str | None = None) -> None:
        """Make ``rows`` the users table's only rows of ``dates``, whatever was loaded or stored for them before.

        With a name in ``load``, a load that the table has is not made again.
        """
        self._load_users(rows, load or f"daily-{uuid.uuid4().hex}", [dt.date.fromisoformat(d) for d in dates])

    def add_users(self, rows: DataFrame, load: str) -> None:
        """Add ``rows`` to the users table under the name ``load``; a load that the table has is not added again."""
        self._load_users(rows, load, [])

    def _load_users(self, rows: DataFrame, load: str, replaced: list[dt.date]) -> None:
        """Write a load of the users table together with its report counts."""
        from userfeed.operators.reports import profile_count_cube

        spark = rows.sparkSession
        if self.has_load(spark, "users", load):
            return
        written, held = self._write("users", rows, load)
        profile_count_cube(written, "date_insertion").write.mode("overwrite").parquet(self.load_folder("user_counts", load))
        self.record(spark, "users", load, held, replaced, written.agg(F.max("id")).first()[0])

    # Reading ----------------------------------------------------------------

    def _live(self, spark: SparkSession, table: str) -> tuple[list[tuple], list[dt.date]]:
        """The (load, date, number) folders that are part of ``table``, and the dates that some load has replaced.

        Both come from the markers, one small row per load.
        """
        loads = self.changes(spark, table).orderBy("number").collect()
        since = {day: change.number for change in loads for day in change.replaced}
        return [(c.load, day, c.number) for c in loads for day in c.held if c.number >= since.get(day, 0)], list(since)

    def _in_table(self, spark: SparkSession, table: str, loaded: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Rows of ``stored`` (history) and ``loaded`` (with their ``load``) whose date no later load has replaced."""
        date = TABLES[table][1]
        folders, replaced = self._live(spark, table)
        listed = F.from_json(F.lit(json.dumps(folders, default=str)), "array<array<string>>")
        live = spark.range(1).select(F.explode(listed).alias("f")).select(
            F.col("f")[0].alias("_load"), F.col("f")[1].cast("date").alias("_date"), F.col("f")[2].cast("long").alias("number"))
        # The filter keeps other loads' files unread; the join tells the dates of a load apart.
        rows = loaded.where(F.col("load").isin(sorted({f[0] for f in folders}))).join(
            F.broadcast(live), (F.col("load") == F.col("_load")) & F.col(date).eqNullSafe(F.col("_date"))).drop("_load", "_date")
        if stored is None:
            return rows
        kept = stored.where(~F.coalesce(F.col(date).isin(replaced), F.lit(False)))
        return kept.unionByName(rows.select(*kept.columns))

    def _loads(self, spark: SparkSession, folder: str, schema) -> DataFrame:
        """All rows in the load folders of ``folder``, published or not, with their ``load``."""
        none = _rows(spark, schema).withColumn("load", F.lit(None).cast("string"))
        path = self.path(folder)
        return spark.read.schema(none.schema).parquet(path) if path_exists(spark, path) else none

    def loaded_users(self, spark: SparkSession) -> DataFrame:
        """Rows of the users table that were loaded here, with the name of their ``load``."""
        return self._in_table(spark, "users", self._loads(spark, "users", USERS_SCHEMA)).drop("number")

    def user_counts(self, spark: SparkSession) -> DataFrame:
        """Rows of the users table per (AgeRange, users_gender, city, SO), summed from the counts of its loads.

        The history is counted once. Counts are kept per load and date, so a
        replaced date takes exactly its own counts with it, and the sums
        follow the table whatever changed it.
        """
        from userfeed.operators.reports import profile_count_cube

        base = self.path("history_counts")
        if self.history is not None and not is_complete(spark, base):
            profile_count_cube(self.history, "date_insertion").write.mode("overwrite").parquet(base)
        stored = None if self.history is None else spark.read.parquet(base)
        return self._in_table(spark, "users", self._loads(spark, "user_counts", COUNTS_SCHEMA), stored).groupBy(
            "AgeRange", "users_gender", "city", "SO").agg(F.sum("Total").cast("long").alias("Total"))

    def stored_snapshots(self, spark: SparkSession) -> DataFrame:
        """Every snapshot row on disk with its ``load``, replaced and unpublished ones included."""
        return self._loads(spark, "snapshots", SNAPSHOTS_SCHEMA)

    def current_snapshots(self, spark: SparkSession, stored: DataFrame) -> DataFrame:
        """Of ``stored`` snapshot rows, the newest one of each feed and load date.

        It is chosen by the narrow columns; bodies are only filtered.
        """
        rows = self._in_table(spark, "snapshots", stored)
        newest = rows.groupBy("source_id", "load_date").agg(F.max(F.struct("fetched_at", "payload_id", "number")).alias("w"))
        return rows.join(newest.select("load_date", "w.payload_id", "w.number"), ["load_date", "payload_id", "number"], "left_semi").drop(
            "number", "load")

    def compact_snapshots(self, spark: SparkSession) -> None:
        """Write the current snapshots as one load, so that readers skip the many small loads of a stream."""
        self.replace("snapshots", self.read(spark, "snapshots"))

    def date_folders(self, spark: SparkSession, table: str) -> dict[dt.date, str]:
        """For each date of ``table``, the folder of its last load; for files that are handed on as they are."""
        return {day: f"{self.load_folder(table, load)}/{TABLES[table][1]}={day}" for load, day, _ in self._live(spark, table)[0]}

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Table ``name`` with its fixed schema, so an empty table reads as zero rows."""
        if name == "rebuilt_users":
            return spark.read.schema(USERS_SCHEMA).parquet(self.path(name))
        if name == "users":
            stored = None if self.history is None else self.history.select(*USERS_COLUMNS)
            return self._in_table(spark, name, self._loads(spark, name, USERS_SCHEMA), stored).select(*USERS_COLUMNS)
        if name == "snapshots":
            return self.current_snapshots(spark, self.stored_snapshots(spark))
        return self._in_table(spark, name, self._loads(spark, name, TABLES[name][0])).drop("load", "number")


def _rows(spark: SparkSession, schema, row: dict | None = None) -> DataFrame:
    """A table of one row or none, made without starting Python workers."""
    text = F.lit(json.dumps(row or {}, default=str))
    return spark.range(1 if row else 0).select(F.from_json(text, schema).alias("row")).select("row.*")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]

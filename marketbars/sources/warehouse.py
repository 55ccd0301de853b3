"""The warehouse: raw, rejects, staged, summary and ledger tables in one folder.

* ``raw`` - keyed bars as loads appended them, partitioned by ``load_date``;
  at-least-once, duplicates allowed.
* ``rejects`` - unparseable lines, partitioned by ``load_date``.
* ``staged`` - one row per record key, partitioned by ``month`` of ``date``
  so a merge rewrites only the months it touches.
* ``summary`` - the daily summary, partitioned by ``month``.
* ``ledger`` - one row per loaded day and load, appended last.  With ``ledger_file`` it
  is that CSV file instead.
* ``file_ledger`` - one row per file that was loaded after the rest of its day.
* ``compacting`` - raw rows of the days that are being compacted, empty otherwise.

One writer at a time is assumed; the ledger is written after everything else,
so a crashed load is simply repeated and staging hides the repeated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from marketbars.functions.keys import record_key
from marketbars.functions.parsing import folder_day, load_stamp
from marketbars.operators.bars import REJECT_OUTPUT
from marketbars.operators.daily import with_month
from marketbars.schema import (LEDGER_SCHEMA, RAW_COLUMNS, RAW_LINE_SCHEMA, STAGED_COLUMNS,
                               SUMMARY_COLUMNS)
from marketbars.session import sortable_splits
from marketbars.sources.control_files import append_ledger_csv, read_ledger_csv
from marketbars.sources.partitions import CODEC, rebalanced, replace_partitions


def _raw_schema() -> StructType:
    fields = {f.name: f for f in RAW_LINE_SCHEMA.fields}
    fields["date"] = StructField("date", DateType())
    out = [StructField("key", StringType())] + [fields[c] for c in RAW_COLUMNS[1:-1]]
    return StructType(out + [StructField("load_date", DateType())])


def _summary_schema() -> StructType:
    types = {"isin": StringType(), "date": DateType(), "traded_volume": LongType()}
    return StructType([StructField(c, types.get(c, DoubleType())) for c in SUMMARY_COLUMNS]
                      + [StructField("month", DateType())])


RAW_SCHEMA = _raw_schema()
REJECTS_SCHEMA = StructType([*RAW_LINE_SCHEMA.fields, StructField("source_file", StringType()), StructField("reason", StringType()),
                             StructField("line", StringType()), StructField("load_date", DateType())])
FILE_LEDGER_SCHEMA = StructType([StructField("path", StringType()), StructField("loaded_at", TimestampType())])
STAGED_SCHEMA = StructType([f for f in RAW_SCHEMA.fields if f.name in STAGED_COLUMNS])
SUMMARY_SCHEMA = _summary_schema()


def _compact(keyed: DataFrame) -> DataFrame:
    """Raw rows gathered by load day, with bars of a security together.

    They get their record keys after the exchange, as hashes are most of a row's bytes.
    They are sorted before it too, as a security's texts compress well side by side.
    """
    columns = [c for c in RAW_COLUMNS if c != "key"]
    order = ["load_date", "isin", "date", "time"]
    # Spark would drop a sort that another one follows, unless something is observed in between.
    ordered = keyed.select(*columns).sortWithinPartitions(*order).observe("ordered_bars", F.count(F.lit(1)).alias("n"))
    return (rebalanced(ordered, "load_date")
            .sortWithinPartitions(*order)
            .select(record_key().alias("key"), *columns))


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    ledger_file: str | None = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(table)).select(*schema.fieldNames())
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    # raw and rejects -----------------------------------------------------

    def raw(self) -> DataFrame:
        return self._read("raw", RAW_SCHEMA)

    def append_raw(self, keyed: DataFrame) -> int:
        """Appends keyed rows (no duplicate check); returns the rows written,
        counted while writing."""
        seen = Observation("raw_append")
        with sortable_splits(self.spark):
            # Observed last: where Spark finds an exchange empty, it drops what came before.
            (_compact(keyed).observe(seen, F.count(F.lit(1)).alias("n"))
             .write.mode("append").option("compression", CODEC).partitionBy("load_date").parquet(self.path("raw")))
        return int(seen.get["n"])

    def append_rejects(self, rejects: DataFrame) -> None:
        """Appends rejected lines, with their original text where it is known."""
        line = F.col("line") if "line" in rejects.columns else F.lit(None).cast("string").alias("line")
        (rebalanced(rejects.select(*REJECT_OUTPUT, line, F.col("load_date")), "load_date")
         .write.mode("append").partitionBy("load_date").parquet(self.path("rejects")))

    def delete_day(self, day) -> None:
        """Deletes the raw rows and rejects loaded from one day's folder."""
        replace_partitions(self.raw().limit(0), self.path("raw"), "load_date", [day])
        rejects = self._read("rejects", REJECTS_SCHEMA)
        replace_partitions(rejects.limit(0), self.path("rejects"), "load_date", [day])
        replace_partitions(self._read("compacting", RAW_SCHEMA).limit(0), self.path("compacting"), "load_date", [day])

    def compact_days(self, days: list) -> None:
        """Rewrites days of the raw table in few files, with one copy of each row.

        Their rows go to a second table first, which is emptied at the end.  A run that was
        cut short leaves them there, and the next one puts them back.
        """
        aside = lambda: self._read("compacting", RAW_SCHEMA)
        left = [r.load_date for r in aside().select("load_date").distinct().collect()]
        days = list({*days, *left})
        if not days:
            return
        # Rows that agree in everything but the key have the same key.
        (_compact(self.raw().drop("key").where(F.col("load_date").isin(days)).distinct())
         .write.mode("append").option("compression", CODEC).partitionBy("load_date").parquet(self.path("compacting")))
        replace_partitions(aside().distinct() if left else aside(), self.path("raw"), "load_date", [])
        (aside().limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("load_date").parquet(self.path("compacting")))

    def raw_rows_by_day(self) -> DataFrame:
        return self.raw().groupBy("load_date").agg(F.count(F.lit(1)).alias("raw_rows"))

    # staged -------------------------------------------------------------

    def staged(self) -> DataFrame:
        return self._read("staged", STAGED_SCHEMA)

    def staged_by_month(self) -> DataFrame:
        """Staged rows with the stored ``month``, so that filters on it prune partitions."""
        return self._read("staged", StructType([*STAGED_SCHEMA.fields, StructField("month", DateType())]))

    def replace_staged(self, staged: DataFrame) -> int:
        """Replaces the whole staged table; returns how many written rows have a
        NULL ISIN, counted while writing (the staging test needs no extra pass)."""
        seen = Observation("staged_rebuild")
        with sortable_splits(self.spark):
            (staged.select(*STAGED_COLUMNS).withColumn("month", F.trunc("date", "month"))
             .observe(seen, F.count_if(F.col("isin").isNull()).alias("null_isin"))
             .write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC)
             .partitionBy("month").parquet(self.path("staged")))
        return int(seen.get["null_isin"])

    def overwrite_staged_months(self, rows: DataFrame, months: list) -> None:
        """Replaces the month partitions ``months`` with ``rows``, which get their record keys here.

        Stored rows lie together by month already, so they are written where they are read.
        """
        keyed = rows.select(*[record_key().alias(c) if c == "key" else c for c in STAGED_COLUMNS])
        with sortable_splits(self.spark):
            replace_partitions(keyed.withColumn("month", F.trunc("date", "month")), self.path("staged"), "month", months, gather=False)

    # summary ------------------------------------------------------------

    def summary(self) -> DataFrame:
        return self._read("summary", SUMMARY_SCHEMA)

    def replace_summary(self, summary: DataFrame) -> None:
        """Replaces the whole summary, partitioned by month of date."""
        (rebalanced(with_month(summary.select(*SUMMARY_COLUMNS)), "month")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("month").parquet(self.path("summary")))

    def overwrite_summary_months(self, rows: DataFrame, months: list) -> None:
        """Replaces the month partitions ``months`` with ``rows`` (with ``month``)."""
        replace_partitions(rows.select(*SUMMARY_COLUMNS, "month"), self.path("summary"), "month", months)

    # ledger -------------------------------------------------------------

    def ledger(self) -> DataFrame:
        if self.ledger_file is not None:
            return read_ledger_csv(self.spark, self.ledger_file)
        return self._read("ledger", LEDGER_SCHEMA)

    def append_ledger(self, rows: DataFrame) -> None:
        if self.ledger_file is not None:
            append_ledger_csv(rows, self.ledger_file)
            return
        (rows.select(F.col("load_date").cast("date"),
                     F.col("last_modified_date").cast("timestamp"))
         .write.mode("append").parquet(self.path("ledger")))

    def mark_loaded(self, day) -> None:
        """Records a loaded day with the current time in whole seconds."""
        self.append_ledger(self.spark.range(1).select(
            F.lit(str(day)).cast("date").alias("load_date"),
            load_stamp().alias("last_modified_date")))

    def loaded_days(self) -> set:
        """Every day the ledger holds (a short list: one entry per calendar day)."""
        return {r.load_date for r in self.ledger().select("load_date").distinct().collect()}

    def file_ledger(self) -> DataFrame:
        return self._read("file_ledger", FILE_LEDGER_SCHEMA)

    def mark_files_loaded(self, files: DataFrame) -> None:
        """Records files (``path``) that were loaded after the rest of their day."""
        files.select("path", load_stamp().alias("loaded_at")).write.mode("append").parquet(self.path("file_ledger"))

    def forget_day(self, day) -> None:
        """Deletes a day from both ledgers, as if it had never been loaded."""
        if self.ledger_file is not None:
            raise ValueError("a ledger kept in a CSV file is only ever appended to")
        gone = F.lit(str(day)).cast("date")
        files = self.file_ledger().where(~folder_day("path").eqNullSafe(gone)).checkpoint()
        files.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path("file_ledger"))
        days = self.ledger().where(F.col("load_date") != gone).checkpoint()
        days.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path("ledger"))

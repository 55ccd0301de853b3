"""The four input tables as landed Parquet: bar lines, drop listing, ledger, requests.

``minute_bars`` holds one row per delivered CSV line with the object path in
``source_file``; ``file_drops`` lists every object of the drop folders;
``load_ledger`` records loaded days; ``backfill_requests`` asks for months.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.schema import BAR_COLUMNS

TABLE_NAMES = ("minute_bars", "file_drops", "load_ledger", "backfill_requests")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass
class MarketTables:
    """Lazy readers for the input tables under one folder."""

    spark: SparkSession
    tables_dir: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.tables_dir, name))

    def lines(self, name: str) -> DataFrame:
        """Delivered bar lines of a feed, columns in CSV order plus ``source_file``."""
        return self.read(name).select(*BAR_COLUMNS, "source_file")

    @property
    def minute_bars(self) -> DataFrame:
        return self.lines("minute_bars")

    @property
    def file_drops(self) -> DataFrame:
        return self.read("file_drops").select("path", "size_bytes", "modified_at")

    @property
    def load_ledger(self) -> DataFrame:
        return self.read("load_ledger").select(
            F.col("load_date").cast("date").alias("load_date"),
            F.col("last_modified_date").cast("timestamp").alias("last_modified_date"))

    @property
    def backfill_requests(self) -> DataFrame:
        return self.read("backfill_requests").select("request_file", "submitted_at",
                                                     "load_date")

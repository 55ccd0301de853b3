"""The load ledger and backfill requests as the files operators edit by hand.

* Ledger: a headered CSV file (``load_date,last_modified_date``), one row per
  recorded load, appended after each loaded day.
* Requests: JSON files ``{"load_date": ["YYYY-MM", ...]}``, one per request;
  the request name is the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from marketbars.schema import LEDGER_SCHEMA

_LEDGER_TEXT = StructType([StructField("load_date", StringType()),
                           StructField("last_modified_date", StringType())])
_REQUEST_SCHEMA = StructType([StructField("load_date", ArrayType(StringType()))])


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Loaded days from a ledger CSV; an absent ledger reads as empty."""
    try:
        text = spark.read.schema(_LEDGER_TEXT).option("header", True).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return text.select(F.to_date("load_date").alias("load_date"),
                       F.to_timestamp("last_modified_date").alias("last_modified_date"))


def append_ledger_csv(rows: DataFrame, path: str) -> None:
    """Appends ledger rows (load_date, last_modified_date) as CSV with a header."""
    (rows.select(F.date_format("load_date", "yyyy-MM-dd").alias("load_date"),
                 F.date_format("last_modified_date", "yyyy-MM-dd HH:mm:ss")
                 .alias("last_modified_date"))
     .coalesce(1).write.mode("append").option("header", True).csv(path))


def read_requests_json(spark: SparkSession, path: str) -> DataFrame:
    """Backfill requests from JSON files under ``path``: request_file, load_date.

    Each file holds one object, possibly spread over several lines.
    """
    return (spark.read.schema(_REQUEST_SCHEMA).option("multiLine", True).json(path)
            .select(F.col("_metadata.file_name").alias("request_file"),
                    F.col("_metadata.file_modification_time").alias("submitted_at"),
                    "load_date"))

"""The drop: dated folders of delivered files, as a listing plus bar lines.

Two forms share one interface.  ``FolderDrop`` is the real thing: CSV files
under ``<root>/<YYYY-MM-DD>/`` read with one fixed schema, and a listing from
the file system.  ``LandedDrop`` serves lines already landed as a table with a
``source_file`` column, with a listing table beside it.  Both return the same
columns, so every load job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.parsing import folder_day, is_csv_path
from marketbars.operators.csv_text import bar_lines
from marketbars.schema import BAR_COLUMNS
from marketbars.sources.partitions import path_exists


def relative_path(uri: Column) -> Column:
    """``YYYY-MM-DD/<name>`` from a full file URI."""
    return F.substring_index(uri, "/", -2)


def text_lines(text: DataFrame) -> DataFrame:
    """Bar lines of CSV files read as text, with their ``source_file``, ``line`` and ``misfit``."""
    return bar_lines(text.select(F.col("value").alias("line"),
                                 relative_path(F.col("_metadata.file_path")).alias("source_file")))


def day_prefixes(days) -> list[str]:
    """Whole-day folder prefixes: ``2022-03-2/`` never matches ``2022-03-23``."""
    return [f"{d}/" for d in days]


class Drop:
    """Delivered files: a listing (path, size_bytes, modified_at) and their lines."""

    spark: SparkSession

    def listing(self) -> DataFrame:
        raise NotImplementedError

    def lines(self, days=None) -> DataFrame:
        """Bar lines of every CSV file, or of the folders of ``days`` only."""
        raise NotImplementedError

    def csv_files(self, days=None) -> DataFrame:
        listing = self.listing().where(is_csv_path("path"))
        if days is not None:
            listing = listing.where(folder_day("path").isin([F.lit(str(d)).cast("date")
                                                              for d in days]))
        return listing

    def lines_of_files(self, files: DataFrame, days=None) -> DataFrame:
        """Lines of the listed files only (a semi join on the object path)."""
        return self.lines(days).join(files.select(F.col("path").alias("source_file")),
                                     "source_file", "left_semi")


class LandedDrop(Drop):
    """Lines already landed as a table; ``source_file`` names each line's object.

    The range of the days asked for is a filter that reaches the table scan.
    """

    def __init__(self, lines: DataFrame, listing: DataFrame):
        self._lines = lines.select(*BAR_COLUMNS, "source_file")
        self._listing = listing.select("path", "size_bytes", "modified_at")
        self.spark = lines.sparkSession

    def listing(self) -> DataFrame:
        return self._listing

    def lines(self, days=None) -> DataFrame:
        lines = self._lines.where(is_csv_path("source_file"))
        if days is not None:
            prefixes = day_prefixes(days)
            folder = F.substring_index("source_file", "/", 1)
            lines = lines.where(F.concat(folder, F.lit("/")).isin(prefixes))
            if prefixes:
                lines = lines.where(F.col("source_file").between(min(prefixes), max(prefixes) + "\U0010ffff"))
        return lines



class FolderDrop(Drop):
    """CSV files under ``root/<YYYY-MM-DD>/`` (RFC 4180 quoting, header line).

    Only objects named ``*.csv`` are read; ``.csv.partial`` uploads and notes
    are skipped, and a header-only file yields no lines.  Lines that do not fit the
    schema keep their text and say why.  Only empty fields
    become NULL, so the ticker ``NA`` stays text.  Lines are never split across
    files, so large files are split into parallel tasks by the reader.
    """

    def __init__(self, spark: SparkSession, root: str, skip_bad_files: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.skip_bad_files = skip_bad_files

    def listing(self) -> DataFrame:
        """Every object of the drop; file contents are never read for this."""
        return (self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .load(self.root)
                .select(relative_path(F.col("path")).alias("path"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at")))

    def reader(self):
        reader = (self.spark.read
                  .option("pathGlobFilter", "*.csv")
                  .option("ignoreMissingFiles", True))
        if self.skip_bad_files:
            reader = reader.option("ignoreCorruptFiles", True)
        return reader

    def read_paths(self, paths: list[str]) -> DataFrame:
        return text_lines(self.reader().text(paths))

    def folder_paths(self, days=None) -> list[str]:
        if days is None:
            return [f"{self.root}/*"]
        return [f"{self.root}/{d}" for d in days]

    def lines(self, days=None) -> DataFrame:
        return self._lines_under(self.folder_paths(days))

    def lines_of_year(self, year: int) -> DataFrame:
        """Lines of every day folder of one year; none if it has no folders."""
        return self._lines_under([f"{self.root}/{year}-*"])

    def _lines_under(self, patterns: list[str]) -> DataFrame:
        found = [p for p in patterns if path_exists(self.spark, p)]
        if found:
            return self.read_paths(found)
        return bar_lines(self.spark.createDataFrame([], "line string, source_file string"))

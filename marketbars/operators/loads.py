"""Load bookkeeping: the drop listing, the ledger of loaded days and backfill requests.

These tables are small next to the bars (one row per object, day or request),
but they grow with the drop, so everything here is joins and aggregations;
AQE turns the joins into broadcasts once it has measured the sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.parsing import folder_day, is_csv_path, month_start, valid_month_text
from marketbars.operators.bars import line_parses


def file_inventory(listing: DataFrame) -> DataFrame:
    """Per folder day: objects, CSV files, bytes, first and last arrival."""
    return (listing.groupBy(folder_day("path").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.count_if(is_csv_path("path")).alias("n_csv"),
                 F.sum("size_bytes").alias("total_bytes"),
                 F.min("modified_at").alias("first_modified"),
                 F.max("modified_at").alias("last_modified")))


def csv_files(listing: DataFrame) -> DataFrame:
    """CSV objects of the drop with their folder day."""
    return (listing.where(is_csv_path("path"))
            .select("path", folder_day("path").alias("load_date"), "size_bytes", "modified_at"))


def csv_counts_by_day(listing: DataFrame) -> DataFrame:
    return csv_files(listing).groupBy("load_date").agg(F.count(F.lit(1)).alias("n_files"))


def empty_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """CSV objects no delivered line names, such as header-only files."""
    named = lines.select(F.col("source_file").alias("path")).distinct()
    return csv_files(listing).join(named, "path", "left_anti")


def ledger_first_entries(ledger: DataFrame) -> DataFrame:
    """One row per loaded day: first stamp, entries and distinct stamps."""
    return (ledger.groupBy("load_date")
            .agg(F.min("last_modified_date").alias("first_loaded_at"),
                 F.count(F.lit(1)).alias("n_entries"),
                 F.count_distinct("last_modified_date").alias("n_stamps")))


def ledger_entry(ledger: DataFrame, day) -> DataFrame:
    """The first ledger record of one day (earliest stamp), or no row."""
    return (ledger.where(F.col("load_date") == F.lit(str(day)).cast("date"))
            .groupBy("load_date")
            .agg(F.min("last_modified_date").alias("last_modified_date")))


def loaded_days(ledger: DataFrame) -> DataFrame:
    """Each loaded day with the earliest time it was recorded."""
    return ledger.groupBy("load_date").agg(F.min("last_modified_date").alias("loaded_at"))


def loaded_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """CSV objects a ledger-driven load picked up: the folder day is in the
    ledger and the object existed when the day was first recorded."""
    return (csv_files(listing).join(loaded_days(ledger), "load_date")
            .where(F.col("modified_at") <= F.col("loaded_at"))
            .select("path", "load_date", "modified_at"))


def files_after_load(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """CSV objects written after their day was loaded."""
    return (csv_files(listing).join(loaded_days(ledger), "load_date")
            .where(F.col("modified_at") > F.col("loaded_at")))


def late_files(listing: DataFrame, ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """CSV objects written after their day was loaded, with their line counts."""
    late = files_after_load(listing, ledger)
    per_file = lines.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return (late.join(per_file, "path", "left")
            .select("path", "load_date", "modified_at", "loaded_at",
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows")))


def request_month_check(requests: DataFrame) -> DataFrame:
    """Every month entry of every request with its position, validity and month."""
    return (requests.select("request_file", F.posexplode("load_date").alias("pos", "entry"))
            .select("request_file", (F.col("pos") + 1).cast("int").alias("position"), "entry",
                    valid_month_text("entry").alias("valid"),
                    month_start("entry").alias("month")))


def calendar_days(requests: DataFrame) -> DataFrame:
    """Every calendar day of each request's valid months (a repeated month once)."""
    months = (request_month_check(requests).where("valid")
              .select("request_file", F.col("entry").alias("month"),
                      F.col("month").alias("_start"))
              .distinct())
    return months.select("request_file", "month",
                         F.explode(F.sequence("_start", F.last_day("_start"))).alias("load_date"))


def pending_days(days: DataFrame, ledger: DataFrame) -> DataFrame:
    """Days the ledger does not hold yet; a day recorded several times is loaded."""
    return days.join(ledger.select("load_date").distinct(), "load_date", "left_anti").select(
        *days.columns)


def days_with_data(pending: DataFrame, listing: DataFrame) -> DataFrame:
    """Pending days with their CSV file count and whether there is any."""
    return (pending.join(csv_counts_by_day(listing), "load_date", "left")
            .select("request_file", "load_date",
                    (F.coalesce("n_files", F.lit(0)) > 0).alias("has_data"),
                    F.coalesce("n_files", F.lit(0)).alias("n_files")))


def backfill_plan(requests: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Dry run per request: validity and how its days split into loaded, no data, to load."""
    valid = requests.select(
        "request_file",
        F.coalesce(F.forall("load_date", lambda e: valid_month_text(e)), F.lit(True))
        .alias("valid"))
    loaded = ledger.select("load_date").distinct().withColumn("_loaded", F.lit(True))
    days = (calendar_days(requests)
            .join(loaded, "load_date", "left")
            .join(csv_counts_by_day(listing), "load_date", "left")
            .groupBy("request_file")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.count_if(F.col("_loaded").isNotNull()).alias("n_already_loaded"),
                 F.count_if(F.col("_loaded").isNull() & F.col("n_files").isNull())
                 .alias("n_no_data"),
                 F.count_if(F.col("_loaded").isNull() & F.col("n_files").isNotNull())
                 .alias("n_to_load")))
    return (valid.join(days, "request_file", "left")
            .select("request_file", "valid",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_days", "n_already_loaded", "n_no_data", "n_to_load")]))


def unloaded_days(listing: DataFrame, ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Folder days with CSV files that the ledger lacks, and what loading them adds."""
    files = csv_files(listing).join(ledger.select("load_date").distinct(), "load_date",
                                    "left_anti")
    ok = line_parses()
    per_file = lines.groupBy(F.col("source_file").alias("path")).agg(
        F.count_if(ok).alias("_rows"), F.count_if(~ok).alias("_rejected"))
    return (files.join(per_file, "path", "left")
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"),
                 F.coalesce(F.sum("_rejected"), F.lit(0)).alias("n_rejected")))

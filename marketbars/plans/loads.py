"""Queries over the drop listing, the load ledger and the backfill requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import loads
from marketbars.plans.sql_parts import PARSED_CTE, REJECTED_CTE
from marketbars.sources.tables import MarketTables

# Folder day of an object path and its CSV-ness, in SQL.
_FOLDER_DAY = "TRY_CAST(regexp_extract(path, '^([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)"
_CSV_FILES = f"""csv_files AS (
  SELECT path, {_FOLDER_DAY} AS load_date, size_bytes, modified_at
  FROM file_drops WHERE path LIKE '%.csv'
)"""
_LOADED = """loaded AS (
  SELECT load_date, min(last_modified_date) AS loaded_at FROM load_ledger GROUP BY load_date
)"""
_CHECK = """checked AS (
  SELECT request_file, CAST(e.pos AS INTEGER) AS position, e.entry,
         coalesce(regexp_full_match(e.entry, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS valid
  FROM backfill_requests,
       LATERAL (SELECT unnest(load_date) AS entry,
                       unnest(range(1, len(load_date) + 1)) AS pos) AS e
)"""
_DAYS = _CHECK + """,
months AS (SELECT DISTINCT request_file, entry AS month FROM checked WHERE valid),
days AS (
  SELECT request_file, month, CAST(d AS DATE) AS load_date
  FROM months, LATERAL (SELECT unnest(generate_series(CAST(month || '-01' AS DATE),
                                                      last_day(CAST(month || '-01' AS DATE)),
                                                      INTERVAL 1 DAY)) AS d) AS g
)"""


def _tables(spark: SparkSession, tables_dir: str) -> MarketTables:
    return MarketTables(spark, tables_dir)


FILE_INVENTORY_SQL = f"""
SELECT {_FOLDER_DAY} AS load_date, count(*) AS n_objects,
       count(*) FILTER (WHERE path LIKE '%.csv') AS n_csv, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM file_drops GROUP BY 1"""


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drop by folder day: objects, CSV files, bytes and arrival times."""
    return loads.file_inventory(_tables(spark, tables_dir).file_drops)


EMPTY_FILES_SQL = "WITH " + _CSV_FILES + """
SELECT path, load_date, size_bytes, modified_at FROM csv_files
WHERE path NOT IN (SELECT source_file FROM minute_bars)"""


def empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV objects that contribute no bar lines."""
    t = _tables(spark, tables_dir)
    return loads.empty_files(t.file_drops, t.minute_bars)


LEDGER_FIRST_ENTRIES_SQL = """
SELECT load_date, min(last_modified_date) AS first_loaded_at, count(*) AS n_entries,
       count(DISTINCT last_modified_date) AS n_stamps
FROM load_ledger GROUP BY load_date"""


def ledger_first_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ledger record per loaded day."""
    return loads.ledger_first_entries(_tables(spark, tables_dir).load_ledger)


REQUEST_MONTH_CHECK_SQL = "WITH " + _CHECK + """
SELECT request_file, position, entry, valid,
       CASE WHEN valid THEN CAST(entry || '-01' AS DATE) END AS month
FROM checked"""


def request_month_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month entry of every backfill request, validated."""
    return loads.request_month_check(_tables(spark, tables_dir).backfill_requests)


CALENDAR_DAYS_SQL = "WITH " + _DAYS + " SELECT * FROM days"


def calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day of each request's valid months."""
    return loads.calendar_days(_tables(spark, tables_dir).backfill_requests)


PENDING_DAYS_SQL = "WITH " + _DAYS + """
SELECT * FROM days WHERE load_date NOT IN (SELECT load_date FROM load_ledger)"""


def pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested days the ledger does not hold yet."""
    t = _tables(spark, tables_dir)
    return loads.pending_days(loads.calendar_days(t.backfill_requests), t.load_ledger)


DAYS_WITH_DATA_SQL = "WITH " + _DAYS + ", " + _CSV_FILES + """,
per_day AS (SELECT load_date, count(*) AS n FROM csv_files GROUP BY load_date)
SELECT d.request_file, d.load_date, coalesce(p.n, 0) > 0 AS has_data, coalesce(p.n, 0) AS n_files
FROM days d LEFT JOIN per_day p USING (load_date)
WHERE d.load_date NOT IN (SELECT load_date FROM load_ledger)"""


def days_with_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending requested days split by whether their folder holds CSV files."""
    t = _tables(spark, tables_dir)
    pending = loads.pending_days(loads.calendar_days(t.backfill_requests), t.load_ledger)
    return loads.days_with_data(pending, t.file_drops)


BACKFILL_PLAN_SQL = "WITH " + _DAYS + ", " + _CSV_FILES + """,
per_day AS (SELECT load_date, count(*) AS n FROM csv_files GROUP BY load_date),
marked AS (
  SELECT d.request_file, d.load_date IN (SELECT load_date FROM load_ledger) AS is_loaded,
         coalesce(p.n, 0) AS n
  FROM days d LEFT JOIN per_day p USING (load_date)
),
counts AS (
  SELECT request_file, count(*) AS n_days, count(*) FILTER (WHERE is_loaded) AS n_already_loaded,
         count(*) FILTER (WHERE NOT is_loaded AND n = 0) AS n_no_data,
         count(*) FILTER (WHERE NOT is_loaded AND n > 0) AS n_to_load
  FROM marked GROUP BY request_file
),
validity AS (
  SELECT r.request_file, coalesce(bool_and(c.valid), true) AS valid
  FROM backfill_requests r LEFT JOIN checked c USING (request_file) GROUP BY r.request_file
)
SELECT v.request_file, v.valid, coalesce(n_days, 0) AS n_days,
       coalesce(n_already_loaded, 0) AS n_already_loaded, coalesce(n_no_data, 0) AS n_no_data,
       coalesce(n_to_load, 0) AS n_to_load
FROM validity v LEFT JOIN counts c USING (request_file)"""


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of every backfill request."""
    t = _tables(spark, tables_dir)
    return loads.backfill_plan(t.backfill_requests, t.load_ledger, t.file_drops)


UNLOADED_DAYS_SQL = "WITH " + _CSV_FILES + ", " + PARSED_CTE + ", " + REJECTED_CTE + """,
files AS (SELECT * FROM csv_files WHERE load_date NOT IN (SELECT load_date FROM load_ledger)),
ok AS (SELECT source_file, count(*) AS n FROM parsed GROUP BY source_file),
bad AS (SELECT source_file, count(*) AS n FROM rejected GROUP BY source_file)
SELECT f.load_date, count(*) AS n_files, CAST(coalesce(sum(ok.n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(bad.n), 0) AS BIGINT) AS n_rejected
FROM files f LEFT JOIN ok ON ok.source_file = f.path LEFT JOIN bad ON bad.source_file = f.path
GROUP BY f.load_date"""


def unloaded_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder days with CSV files missing from the ledger."""
    t = _tables(spark, tables_dir)
    return loads.unloaded_days(t.file_drops, t.load_ledger, t.minute_bars)


LATE_FILES_SQL = "WITH " + _CSV_FILES + ", " + _LOADED + """,
per_file AS (SELECT source_file AS path, count(*) AS n FROM minute_bars GROUP BY source_file)
SELECT f.path, f.load_date, f.modified_at, l.loaded_at, coalesce(p.n, 0) AS n_rows
FROM csv_files f JOIN loaded l USING (load_date) LEFT JOIN per_file p USING (path)
WHERE f.modified_at > l.loaded_at"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files written after their day was loaded."""
    t = _tables(spark, tables_dir)
    return loads.late_files(t.file_drops, t.load_ledger, t.minute_bars)

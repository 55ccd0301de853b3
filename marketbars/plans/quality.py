"""Quality queries over delivered lines, staged bars and the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import approx, bars, quality
from marketbars.operators.daily import daily_summary
from marketbars.plans.models import lines_of, parsed_of, staged_of, summary_of
from marketbars.plans.sql_parts import (KEYED_CTE, PARSED_CTE, REJECTED_CTE, STAGED_CTE,
                                        SUMMARY_CTE)


def keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.keyed_bars(parsed_of(spark, tables_dir), keep_source_file=True)


LATE_BARS_SQL = "WITH" + PARSED_CTE + """
SELECT load_date, date, count(*) AS n_rows, CAST(load_date - date AS INTEGER) AS days_late
FROM parsed WHERE date IS NOT NULL AND date <> load_date GROUP BY load_date, date"""


def late_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered in another day's folder."""
    return quality.late_bars(parsed_of(spark, tables_dir))


_VERSION_COLUMNS = ("isin, mnemonic, securitydesc, securitytype, currency, securityid, date, time, "
                    "startprice, maxprice, minprice, endprice, tradedvolume, numberoftrades")

DUPLICATE_SUMMARY_SQL = "WITH" + KEYED_CTE + f""",
versions AS (
  SELECT load_date, key, count(*) AS n FROM keyed GROUP BY load_date, key, {_VERSION_COLUMNS}
),
per_key AS (SELECT load_date, key, sum(n) AS n, count(*) AS v FROM versions GROUP BY load_date, key)
SELECT load_date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_keys,
       CAST(sum(n) - sum(v) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE v >= 2) AS n_conflicting_keys
FROM per_key GROUP BY load_date"""


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: repeated lines and conflicting versions of record keys."""
    return quality.duplicate_summary(keyed_lines(spark, tables_dir))


KEY_CONFLICTS_SQL = "WITH" + KEYED_CTE + f""",
versions AS (SELECT key, count(*) AS n FROM keyed GROUP BY key, {_VERSION_COLUMNS}),
per_key AS (SELECT key, sum(n) AS n_rows, count(*) AS n_versions FROM versions GROUP BY key
            HAVING count(*) >= 2)
SELECT p.key, CAST(p.n_rows AS BIGINT) AS n_rows, p.n_versions,
       count(DISTINCT k.source_file) AS n_files, count(DISTINCT k.load_date) AS n_load_days
FROM per_key p JOIN keyed k ON p.key = k.key
GROUP BY p.key, p.n_rows, p.n_versions"""


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys delivered with different values."""
    return quality.key_conflicts(keyed_lines(spark, tables_dir))


CASE_COLLISIONS_SQL = "WITH" + KEYED_CTE + """
SELECT key, list_sort(list_distinct(list(isin))) AS isins, count(*) AS n_rows
FROM keyed GROUP BY key HAVING count(DISTINCT isin) >= 2"""


def case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys shared by ISIN texts differing only in case."""
    return quality.case_collisions(keyed_lines(spark, tables_dir))


SECURITY_VERSIONS_SQL = "WITH" + PARSED_CTE + """
SELECT isin, mnemonic, securitydesc, securitytype, currency, securityid,
       min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars
FROM parsed WHERE isin IS NOT NULL
GROUP BY isin, mnemonic, securitydesc, securitytype, currency, securityid"""


def security_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct descriptive versions of each security and when they were seen."""
    return quality.security_versions(parsed_of(spark, tables_dir))


VOLUME_RECONCILIATION_SQL = "WITH" + SUMMARY_CTE + """,
sv AS (SELECT date, sum(tradedvolume) AS staged_volume FROM staged GROUP BY date),
dv AS (SELECT date, sum(traded_volume) AS summary_volume FROM summary GROUP BY date)
SELECT sv.date, CAST(staged_volume AS BIGINT) AS staged_volume,
       CAST(summary_volume AS BIGINT) AS summary_volume,
       staged_volume IS NOT DISTINCT FROM summary_volume AS matches
FROM sv LEFT JOIN dv ON sv.date IS NOT DISTINCT FROM dv.date"""


def volume_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading date, staged volume against summary volume."""
    staged = staged_of(spark, tables_dir)
    return quality.volume_reconciliation(staged, daily_summary(staged))


FILE_ROW_COUNTS_SQL = "WITH" + PARSED_CTE + ", " + REJECTED_CTE + """,
per_file AS (SELECT source_file, count(*) AS n_rows, count(DISTINCT isin) AS n_securities
             FROM minute_bars GROUP BY source_file),
rej AS (SELECT source_file, count(*) AS n_rejected FROM rejected GROUP BY source_file),
times AS (SELECT source_file, min(time) AS first_time, max(time) AS last_time
          FROM parsed GROUP BY source_file)
SELECT f.source_file, TRY_CAST(substr(f.source_file, 1, 10) AS DATE) AS load_date, f.n_rows,
       coalesce(r.n_rejected, 0) AS n_rejected, f.n_securities, t.first_time, t.last_time
FROM per_file f LEFT JOIN rej r USING (source_file) LEFT JOIN times t USING (source_file)"""


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, rejects, securities and minute range."""
    return quality.file_row_counts(lines_of(spark, tables_dir))


NULL_KEY_GROUPS_SQL = "WITH" + STAGED_CTE + """
SELECT isin, date, count(*) AS n_bars, sum(tradedvolume) AS raw_volume
FROM staged WHERE isin IS NULL OR date IS NULL GROUP BY isin, date"""


def null_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary groups with NULL ISIN or date and the bars feeding them."""
    return quality.null_key_groups(staged_of(spark, tables_dir))


NULL_CHANGE_DAYS_SQL = "WITH" + SUMMARY_CTE + """,
nexts AS (
  SELECT isin, date, closing_price, pct_change_closing_price,
         lead(date) OVER (PARTITION BY isin ORDER BY date ASC NULLS FIRST) AS next_date,
         lead(pct_change_closing_price) OVER (PARTITION BY isin ORDER BY date ASC NULLS FIRST)
           AS next_pct_change
  FROM summary
)
SELECT isin, date, closing_price, next_date, next_pct_change FROM nexts
WHERE isin IS NOT NULL AND date IS NOT NULL AND pct_change_closing_price IS NULL"""


def null_change_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a NULL change and the change of the security's next row."""
    return quality.null_change_days(summary_of(spark, tables_dir))


DAILY_ACTIVITY_SQL = "WITH" + STAGED_CTE + """,
per_date AS (SELECT date, count(DISTINCT isin) AS n_securities, count(*) AS n_bars,
                    sum(tradedvolume) AS traded_volume
             FROM staged WHERE date IS NOT NULL GROUP BY date)
SELECT date, n_securities, n_bars, CAST(traded_volume AS BIGINT) AS traded_volume,
       n_bars / sum(n_bars) OVER () AS share_of_bars
FROM per_date"""


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading date: securities, bars, volume and share of all bars."""
    return quality.daily_activity(staged_of(spark, tables_dir))


def approx_distinct_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ISINs per trading date."""
    return approx.approx_distinct_securities(parsed_of(spark, tables_dir))

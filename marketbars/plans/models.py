"""Queries over the bar models: parsed and rejected lines, record keys, the
staged bars and the daily summary with its parts.

Each reads the delivered lines from ``<tables_dir>/minute_bars.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import bars, daily, staging
from marketbars.plans.sql_parts import (PARSED_CTE, REJECTED_CTE, STAGED_CTE, SUMMARY_CTE,
                                        month_filter)
from marketbars.schema import STAGED_COLUMNS
from marketbars.sources.tables import MarketTables

DEFAULT_MONTH = "2022-03"


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MarketTables(spark, tables_dir).minute_bars


def parsed_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.parse_bars(lines_of(spark, tables_dir))


def staged_of(spark: SparkSession, tables_dir: str, columns=STAGED_COLUMNS) -> DataFrame:
    return staging.stage_bars(bars.keyed_bars(parsed_of(spark, tables_dir)), columns=columns)


def summary_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_summary(staged_of(spark, tables_dir, daily.INPUT_COLUMNS))


PARSE_BARS_SQL = "WITH" + PARSED_CTE + " SELECT * FROM parsed"


def parse_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bar lines with their load day."""
    return parsed_of(spark, tables_dir)


REJECTED_ROWS_SQL = "WITH" + REJECTED_CTE + " SELECT * FROM rejected"


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose date or minute text cannot be parsed, with the reason."""
    return bars.rejected_rows(lines_of(spark, tables_dir))


RECORD_KEY_SQL = "WITH" + PARSED_CTE + """
SELECT isin, date, time, source_file,
       lower(coalesce(isin, '') || '_' || coalesce(strftime(date, '%Y-%m-%d'), 'nat') || '_'
             || coalesce(time, 'none')) AS key_text,
       sha1(lower(coalesce(isin, '') || '_' || coalesce(strftime(date, '%Y-%m-%d'), 'nat') || '_'
                  || coalesce(time, 'none'))) AS key
FROM parsed"""


def record_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed bar's key text and SHA-1 record key."""
    return bars.with_key_text(parsed_of(spark, tables_dir))


STAGE_BARS_SQL = "WITH" + STAGED_CTE + " SELECT * FROM staged"


def stage_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged row per record key."""
    return staged_of(spark, tables_dir)


NOT_NULL_CHECK_SQL = "WITH" + STAGED_CTE + """
SELECT key, date, time, startprice, tradedvolume FROM staged WHERE isin IS NULL"""


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged bars with NULL ISIN; an empty result means the staging test passes."""
    return staging.null_isin_rows(staged_of(spark, tables_dir))


DAILY_OPEN_CLOSE_SQL = "WITH" + SUMMARY_CTE + """
SELECT isin, date, first_time, last_time, opening_price, closing_price FROM daily"""


def daily_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing start price per security and day."""
    return daily.daily_open_close(staged_of(spark, tables_dir, daily.INPUT_COLUMNS))


DAILY_RANGE_VOLUME_SQL = "WITH" + SUMMARY_CTE + """
SELECT isin, date, min_price, max_price, traded_volume, n_bars FROM daily"""


def daily_range_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, high, volume and bar count per security and day."""
    return daily.daily_range_volume(staged_of(spark, tables_dir, daily.INPUT_COLUMNS))


DAILY_CHANGE_SQL = "WITH" + SUMMARY_CTE + """
SELECT isin, date, closing_price, prev_closing_price, pct_change_closing_price FROM changed"""


def daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous close and percent change per security and day."""
    return daily.daily_change(staged_of(spark, tables_dir, daily.INPUT_COLUMNS))


DAILY_SUMMARY_SQL = "WITH" + SUMMARY_CTE + " SELECT * FROM summary"


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary: open, close, low, high, change and volume per security and day."""
    return summary_of(spark, tables_dir)


MONTH_SLICE_SQL = "WITH" + SUMMARY_CTE + f"""
SELECT * FROM summary WHERE {month_filter('date', DEFAULT_MONTH)}"""


def month_rows(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Summary rows of one month, computed from the lines that can affect them.

    The key fixes a line's date, so dropping lines dated after the month
    before deduplication is exact and spares staging the later months.
    """
    parsed = daily.up_to_month(parsed_of(spark, tables_dir), month)
    staged = staging.stage_bars(bars.keyed_bars(parsed), columns=daily.INPUT_COLUMNS)
    return daily.month_slice(daily.daily_summary(staged), month)


def month_slice(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Summary rows dated in ``month``, changes still computed against earlier months."""
    return month_rows(spark, tables_dir, month)


__all__ = ["parse_bars", "rejected_rows", "record_key", "stage_bars", "not_null_check",
           "daily_open_close", "daily_range_volume", "daily_change", "daily_summary",
           "month_slice"]

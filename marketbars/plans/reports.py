"""Dashboard queries for one month of the daily summary (default March 2022)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import approx, reports
from marketbars.plans.models import DEFAULT_MONTH, month_rows, summary_of
from marketbars.plans.sql_parts import SUMMARY_CTE, month_filter

_MONTH_ROWS = f"month_rows AS (SELECT * FROM summary WHERE {month_filter('date', DEFAULT_MONTH)})"

SECURITIES_TRADED_SQL = "WITH" + SUMMARY_CTE + ", " + _MONTH_ROWS + f"""
SELECT DATE '{DEFAULT_MONTH}-01' AS month, count(DISTINCT isin) AS securities FROM month_rows"""


def securities_traded(spark: SparkSession, tables_dir: str,
                      month: str = DEFAULT_MONTH) -> DataFrame:
    """Card: distinct securities with a summary row in the month."""
    return reports.securities_traded(month_rows(spark, tables_dir, month), month)


VOLUME_VS_CLOSE_SQL = "WITH" + SUMMARY_CTE + ", " + _MONTH_ROWS + """
SELECT isin, avg(traded_volume) AS avg_volume, avg(closing_price) AS avg_close, count(*) AS n_days
FROM month_rows WHERE isin IS NOT NULL GROUP BY isin"""


def volume_vs_close(spark: SparkSession, tables_dir: str,
                    month: str = DEFAULT_MONTH) -> DataFrame:
    """Chart: mean daily volume against mean close per security."""
    return reports.volume_vs_close(month_rows(spark, tables_dir, month))


LOW_VS_HIGH_SQL = "WITH" + SUMMARY_CTE + ", " + _MONTH_ROWS + """
SELECT isin, avg(min_price) AS avg_min, avg(max_price) AS avg_max, count(*) AS n_days
FROM month_rows WHERE isin IS NOT NULL GROUP BY isin"""


def low_vs_high(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Chart: mean daily minimum against mean daily maximum per security."""
    return reports.low_vs_high(month_rows(spark, tables_dir, month))


CHANGE_TREND_SQL = "WITH" + SUMMARY_CTE + ", " + _MONTH_ROWS + """
SELECT date, avg(pct_change_closing_price) AS avg_pct_change, count(*) AS n_securities
FROM month_rows GROUP BY date"""


def change_trend(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Chart: mean percent change across securities per day."""
    return reports.change_trend(month_rows(spark, tables_dir, month))


MONTH_DASHBOARD_CARDS_SQL = "WITH" + SUMMARY_CTE + ", " + _MONTH_ROWS + f""",
per_isin AS (
  SELECT isin, avg(traded_volume) AS v, avg(closing_price) AS c,
         avg(min_price) AS lo, avg(max_price) AS hi
  FROM month_rows WHERE isin IS NOT NULL GROUP BY isin
),
vc AS (SELECT covar_samp(v, c) / nullif(stddev_samp(v) * stddev_samp(c), 0) AS r
       FROM per_isin WHERE v IS NOT NULL AND c IS NOT NULL),
lh AS (SELECT covar_samp(lo, hi) / nullif(stddev_samp(lo) * stddev_samp(hi), 0) AS r
       FROM per_isin WHERE lo IS NOT NULL AND hi IS NOT NULL)
SELECT DATE '{DEFAULT_MONTH}-01' AS month, (SELECT count(*) FROM per_isin) AS securities,
       (SELECT r FROM vc) AS corr_volume_close, (SELECT r FROM lh) AS corr_low_high"""


def month_dashboard_cards(spark: SparkSession, tables_dir: str,
                          month: str = DEFAULT_MONTH) -> DataFrame:
    """Cards: securities traded and the two correlations of per-security averages."""
    return reports.dashboard_cards(month_rows(spark, tables_dir, month), month)


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10/50/90th percentiles of the daily change per date."""
    return approx.approx_change_quantiles(summary_of(spark, tables_dir))

"""Dashboard reports over one month of the daily summary.

The summary is computed over every month first, so a month's first change
still compares with the previous month's close; the reports then filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.daily import month_bounds


def month_of_summary(summary: DataFrame, month: str) -> DataFrame:
    """Rows of a written, month-partitioned summary for one month.

    The filter is on the partition column, so only that month's files are
    read; the changes in them were computed over every month when written.
    """
    start, _ = month_bounds(month)
    return summary.where(F.col("month") == start).drop("month")


def safe_corr(x: str, y: str) -> Column:
    """Sample Pearson correlation over rows where both sides are non-NULL;
    NULL with fewer than two such rows or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def securities_traded(month_rows: DataFrame, month: str) -> DataFrame:
    """Distinct non-NULL ISIN texts with a summary row in the month."""
    start, _ = month_bounds(month)
    return month_rows.agg(F.count_distinct("isin").alias("securities")).select(
        start.alias("month"), "securities")


def volume_vs_close(month_rows: DataFrame) -> DataFrame:
    """Per security: mean daily traded volume, mean close and rows in the month."""
    return (month_rows.where(F.col("isin").isNotNull())
            .groupBy("isin")
            .agg(F.avg("traded_volume").alias("avg_volume"),
                 F.avg("closing_price").alias("avg_close"),
                 F.count(F.lit(1)).alias("n_days")))


def low_vs_high(month_rows: DataFrame) -> DataFrame:
    """Per security: mean daily minimum, mean daily maximum and rows in the month."""
    return (month_rows.where(F.col("isin").isNotNull())
            .groupBy("isin")
            .agg(F.avg("min_price").alias("avg_min"),
                 F.avg("max_price").alias("avg_max"),
                 F.count(F.lit(1)).alias("n_days")))


def change_trend(month_rows: DataFrame) -> DataFrame:
    """Per date: unweighted mean percent change across securities, and rows that day."""
    return (month_rows.groupBy("date")
            .agg(F.avg("pct_change_closing_price").alias("avg_pct_change"),
                 F.count(F.lit(1)).alias("n_securities")))


def dashboard_cards(month_rows: DataFrame, month: str) -> DataFrame:
    """Securities traded and the correlations of per-security averages, in one row.

    The per-security means are one aggregation by isin; the correlations are a
    global aggregate over those per-security rows (partial sums per task).
    """
    start, _ = month_bounds(month)
    per_isin = (month_rows.where(F.col("isin").isNotNull())
                .groupBy("isin")
                .agg(F.avg("traded_volume").alias("v"), F.avg("closing_price").alias("c"),
                     F.avg("min_price").alias("lo"), F.avg("max_price").alias("hi")))
    return per_isin.agg(F.count(F.lit(1)).alias("securities"),
                        safe_corr("v", "c").alias("corr_volume_close"),
                        safe_corr("lo", "hi").alias("corr_low_high")).select(
        start.alias("month"), "securities", "corr_volume_close", "corr_low_high")

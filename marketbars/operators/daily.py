"""The daily summary per security: open, close, low, high, volume, change.

All four prices come from ``startprice``: the open is the start price of the
day's first bar, the close that of its last bar, low and high the least and
greatest start price.  The percent change compares the close with the
security's previous summary row, over all dates, so filtering a month must
happen after it.

Plan: one hash aggregation by (isin, date) computes open, close, low, high and
volume together (partial aggregation runs before the shuffle), then one lag
over the daily rows partitioned by isin.  The lag's partitions hold one row
per security and trading day, so their size is bounded by the day span no
matter how many bars a security has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.change import pct_change
from marketbars.schema import SUMMARY_COLUMNS

# What the summary needs of a staged bar.
INPUT_COLUMNS = ["isin", "date", "time", "startprice", "tradedvolume"]
MEASURES = ["opening_price", "closing_price", "min_price", "max_price",
            "pct_change_closing_price", "traded_volume"]


def day_measures(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (isin, date) with every measure but the change, and its first and last minute."""
    # HH:mm:ss as the integer HHmmss, NULL as -1: a fixed-width ordering key,
    # so min_by/max_by keep to hash aggregation and a NULL time opens the day.
    rank = F.coalesce(F.regexp_replace("time", ":", "").try_cast("int"), F.lit(-1))
    return (staged
            .select(*by, "isin", "date", "time", "startprice", "tradedvolume",
                    rank.alias("_rank"))
            .groupBy(*by, "isin", "date")
            .agg(F.when(F.max(F.col("time").isNull().cast("int")) == 1, F.lit(None))
                  .otherwise(F.min("time")).cast("string").alias("first_time"),
                 F.max("time").alias("last_time"),
                 F.min_by("startprice", "_rank").alias("opening_price"),
                 F.max_by("startprice", "_rank").alias("closing_price"),
                 F.min("startprice").alias("min_price"),
                 F.max("startprice").alias("max_price"),
                 F.sum("tradedvolume").alias("traded_volume"),
                 F.count(F.lit(1)).alias("n_bars")))


def daily_open_close(staged: DataFrame) -> DataFrame:
    """Opening and closing start price per (isin, date), with the first and last minute."""
    return day_measures(staged).select("isin", "date", "first_time", "last_time",
                                          "opening_price", "closing_price")


def daily_range_volume(staged: DataFrame) -> DataFrame:
    """Least and greatest start price, total volume and bar count per (isin, date)."""
    return day_measures(staged).select("isin", "date", "min_price", "max_price",
                                          "traded_volume", "n_bars")


def _previous_close(by: tuple[str, ...] = ()) -> Column:
    w = Window.partitionBy(*by, "isin").orderBy(F.col("date").asc_nulls_first())
    return F.lag("closing_price").over(w)


def daily_change(staged: DataFrame) -> DataFrame:
    """Previous close and percent change per (isin, date), over all daily rows."""
    return (day_measures(staged)
            .select("isin", "date", "closing_price")
            .withColumn("prev_closing_price", _previous_close())
            .withColumn("pct_change_closing_price",
                        pct_change("prev_closing_price", "closing_price")))


def daily_summary(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (isin, date): the eight summary columns.

    Groups with a NULL isin or date keep their row with all six measures
    NULL, but their close still feeds the next row's change.  Columns ``by`` tell
    several sets of bars apart, each summarised on its own.
    """
    return summary_of_days(day_measures(staged, by), by)


def summary_of_days(days: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The summary from the measures of all days of the securities in it."""
    blank = F.col("isin").isNull() | F.col("date").isNull()
    daily = (days
             .withColumn("prev_closing_price", _previous_close(by))
             .withColumn("pct_change_closing_price",
                         pct_change("prev_closing_price", "closing_price")))
    return daily.select(*by, "isin", "date",
                        *[F.when(~blank, F.col(m)).alias(m) for m in MEASURES])


def with_month(summary: DataFrame) -> DataFrame:
    """Adds ``month``, the first day of the month of ``date`` (the partition column)."""
    return summary.withColumn("month", F.trunc("date", "month"))


def month_bounds(month: str) -> tuple[Column, Column]:
    start = F.to_date(F.lit(f"{month}-01"))
    return start, F.last_day(start)


def month_slice(summary: DataFrame, month: str) -> DataFrame:
    """Summary rows dated in ``month`` (YYYY-MM); changes keep their earlier context."""
    start, end = month_bounds(month)
    return summary.where(F.col("date").between(start, end)).select(*SUMMARY_COLUMNS)


def up_to_month(bars: DataFrame, month: str) -> DataFrame:
    """Bars (parsed or staged) that can influence a month's summary rows: every
    row dated up to the month's end, plus undated rows (they feed the first
    change).  Later rows are never a previous close, so dropping them is exact."""
    _, end = month_bounds(month)
    return bars.where((F.col("date") <= end) | F.col("date").isNull())

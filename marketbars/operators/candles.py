"""Candles of any length, and gaps between a security's trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What a candle needs of a staged bar.
INPUT_COLUMNS = ["isin", "date", "time", "startprice", "maxprice", "minprice", "endprice", "tradedvolume"]


def resample(staged: DataFrame, minutes: int = 30) -> DataFrame:
    """One candle per security, date and span of ``minutes`` counted from midnight.

    ``open`` is the start price of the earliest bar, ``close`` the end price of
    the latest.  Spans without bars have no candle; bars without an ISIN, date or
    time belong to none.
    """
    if minutes < 1:
        raise ValueError("a candle lasts at least one minute")
    minute = F.substring("time", 1, 2).cast("int") * 60 + F.substring("time", 4, 2).cast("int")
    start = F.col("start")
    return (staged.where("isin IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL")
            .withColumn("minute", minute)
            .withColumn("start", F.col("minute") - F.col("minute") % minutes)
            .groupBy("isin", "date", "start")
            .agg(F.min_by("startprice", "minute").alias("open"), F.max("maxprice").alias("high"),
                 F.min("minprice").alias("low"), F.max_by("endprice", "minute").alias("close"),
                 F.sum("tradedvolume").alias("volume"), F.count("*").alias("n_bars"))
            .select("isin", "date",
                    F.format_string("%02d:%02d:00", F.floor(start / 60), start % 60).alias("candle_start"),
                    "open", "high", "low", "close", "volume", "n_bars"))


def gaps(summary: DataFrame) -> DataFrame:
    """Runs of trading days without a summary row between two rows of a security.

    A trading day is a date on which any security has a row, so weekends and
    holidays are no gaps.  The days are numbered once, which takes one row per
    date; only rows after a gap are expanded into the days they miss.
    """
    dated = summary.where("isin IS NOT NULL AND date IS NOT NULL")
    days = (dated.select("date").distinct()
            .withColumn("place", F.row_number().over(Window.orderBy("date"))))
    before = Window.partitionBy("isin").orderBy("date")
    rows = (dated.join(days, "date")
            .select("isin", F.lag("date").over(before).alias("last_date"), F.col("date").alias("next_date"),
                    F.trunc("date", "month").alias("month"),
                    (F.col("place") - F.lag("place").over(before) - 1).cast("bigint").alias("n_missing"),
                    F.lag("closing_price").over(before).alias("prev_closing_price"),
                    "closing_price", "pct_change_closing_price", "place")
            .where("n_missing > 0"))
    missed = (rows.select("isin", "next_date", F.explode(F.sequence(
                  F.col("place") - F.col("n_missing"), F.col("place") - 1)).alias("place"))
              .join(days.withColumn("place", F.col("place").cast("bigint")), "place")
              .groupBy("isin", "next_date").agg(F.sort_array(F.collect_list("date")).alias("missing_dates")))
    return rows.join(missed, ["isin", "next_date"]).select(
        "isin", "last_date", "next_date", "month", "n_missing", "missing_dates",
        "prev_closing_price", "closing_price", "pct_change_closing_price")

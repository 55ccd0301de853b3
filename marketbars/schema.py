"""Column lists and schemas of the bar data and the tables built from it."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The 14 columns of a delivered CSV line, in file order, with the CSV header
# names the exchange uses.
CSV_HEADER = ["ISIN", "Mnemonic", "SecurityDesc", "SecurityType", "Currency", "SecurityID",
              "Date", "Time", "StartPrice", "MaxPrice", "MinPrice", "EndPrice",
              "TradedVolume", "NumberOfTrades"]
BAR_COLUMNS = [name.lower() for name in CSV_HEADER]
DESCRIPTIVE_COLUMNS = ["isin", "mnemonic", "securitydesc", "securitytype", "currency",
                       "securityid"]
PRICE_COLUMNS = ["startprice", "maxprice", "minprice", "endprice"]

# A delivered line before parsing: date and time are still text.
RAW_LINE_SCHEMA = StructType([
    StructField("isin", StringType()),
    StructField("mnemonic", StringType()),
    StructField("securitydesc", StringType()),
    StructField("securitytype", StringType()),
    StructField("currency", StringType()),
    StructField("securityid", LongType()),
    StructField("date", StringType()),
    StructField("time", StringType()),
    StructField("startprice", DoubleType()),
    StructField("maxprice", DoubleType()),
    StructField("minprice", DoubleType()),
    StructField("endprice", DoubleType()),
    StructField("tradedvolume", LongType()),
    StructField("numberoftrades", LongType()),
])

# Parsed bar columns, in output order (load_date and source_file follow).
PARSED_COLUMNS = BAR_COLUMNS
# The raw table: record key, the 14 parsed columns, the load day.
RAW_COLUMNS = ["key"] + BAR_COLUMNS + ["load_date"]
# The staged table: record key and the bar columns without the trade count.
STAGED_COLUMNS = ["key"] + BAR_COLUMNS[:-1]
SUMMARY_COLUMNS = ["isin", "date", "opening_price", "closing_price", "min_price",
                   "max_price", "pct_change_closing_price", "traded_volume"]

FILE_DROPS_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampType()),
])

LEDGER_SCHEMA = StructType([
    StructField("load_date", DateType()),
    StructField("last_modified_date", TimestampType()),
])

REQUEST_SCHEMA = StructType([
    StructField("request_file", StringType()),
    StructField("submitted_at", TimestampType()),
    StructField("load_date", ArrayType(StringType())),
])

"""Profile of the raw drop: shape, column types and NULLs, frequencies,
distinct values, preview, and the whole profile as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import profile
from marketbars.operators.bars import keyed_bars, parse_bars
from marketbars.plans.models import lines_of
from marketbars.schema import BAR_COLUMNS

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 14 AS n_columns FROM minute_bars"


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and CSV columns of the drop."""
    return profile.table_shape(lines_of(spark, tables_dir))


_TYPES = {"securityid": "bigint", "startprice": "double", "maxprice": "double",
          "minprice": "double", "endprice": "double", "tradedvolume": "bigint",
          "numberoftrades": "bigint"}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM minute_bars"
    for i, c in enumerate(BAR_COLUMNS))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and NULL count of each CSV column."""
    return profile.column_profile(lines_of(spark, tables_dir))


VALUE_COUNTS_SQL = """
WITH pairs AS (
  SELECT 'mnemonic' AS column_name, mnemonic AS value FROM minute_bars
  UNION ALL SELECT 'securitytype', securitytype FROM minute_bars
  UNION ALL SELECT 'currency', currency FROM minute_bars
), counts AS (
  SELECT column_name, value, count(*) AS n_rows FROM pairs WHERE value IS NOT NULL
  GROUP BY column_name, value
)
SELECT column_name, value, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value ASC) AS INTEGER)
         AS rank
FROM counts"""


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked frequencies of ticker, security type and currency values."""
    return profile.value_counts(lines_of(spark, tables_dir))


DISTINCT_SECURITIES_SQL = """
SELECT count(DISTINCT isin) AS n_isin, count(DISTINCT lower(trim(isin))) AS n_isin_folded
FROM minute_bars"""


def distinct_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ISIN texts, exact and folded."""
    return profile.distinct_securities(lines_of(spark, tables_dir))


DISTINCT_TIMES_SQL = "SELECT time, count(*) AS n_rows FROM minute_bars GROUP BY time"


def distinct_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct minute texts as written, with frequencies."""
    return profile.distinct_times(lines_of(spark, tables_dir))


PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY isin NULLS FIRST, date NULLS FIRST, time NULLS FIRST,
                               startprice NULLS FIRST, maxprice NULLS FIRST, minprice NULLS FIRST,
                               endprice NULLS FIRST, tradedvolume NULLS FIRST) AS INTEGER) AS n,
       isin, date, time, startprice, maxprice, minprice, endprice, tradedvolume
FROM minute_bars
ORDER BY n LIMIT 5"""


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five lines in a fixed order, price columns only."""
    return profile.preview(lines_of(spark, tables_dir))


def profile_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's profile of the drop as one long report.

    One row per finding: ``section`` (shape, column, frequency, distinct,
    time, preview, key), ``item`` and ``value`` texts, plus a number where
    one applies.  Shape, NULL counts and distinct ISINs come from a single
    aggregation pass; frequencies, minute texts and the preview are one
    distributed aggregation or top-k each.  The record keys of all lines that
    can be parsed are counted, with the smallest as an example.
    """
    lines = lines_of(spark, tables_dir)
    types = {f.name: f.dataType.simpleString() for f in lines.schema.fields}
    overview = lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("isin").alias("n_isin"),
        F.count_distinct(F.lower(F.trim("isin"))).alias("n_isin_folded"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in BAR_COLUMNS])
    facts = [("shape", F.lit("n_rows"), F.lit(None), F.col("n_rows")),
             ("shape", F.lit("n_columns"), F.lit(None), F.lit(len(BAR_COLUMNS))),
             ("distinct", F.lit("n_isin"), F.lit(None), F.col("n_isin")),
             ("distinct", F.lit("n_isin_folded"), F.lit(None), F.col("n_isin_folded"))]
    facts += [("column", F.lit(c), F.lit(types[c]), F.col(f"null_{c}")) for c in BAR_COLUMNS]
    overview_rows = overview.select(F.explode(F.array(*[
        F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"),
                 value.cast("string").alias("value"), number.cast("double").alias("number"))
        for section, item, value, number in facts])).alias("r")).select("r.*")

    def rows(df, section, item, value, number):
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         value.cast("string").alias("value"),
                         number.cast("double").alias("number"))

    freqs = profile.value_counts(lines)
    times = profile.distinct_times(lines)
    head = profile.preview(lines)
    keys = keyed_bars(parse_bars(lines)).agg(F.min("key").alias("key"), F.count_distinct("key").alias("n"))
    parts = [
        overview_rows,
        rows(freqs, "frequency", F.concat_ws(":", "column_name", "rank"), F.col("value"),
             F.col("n_rows")),
        rows(times, "time", F.coalesce("time", F.lit("NULL")), F.col("time"), F.col("n_rows")),
        rows(head, "preview", F.col("n"),
             F.to_json(F.struct(*[c for c in head.columns if c != "n"])), F.col("n")),
        rows(keys, "key", F.lit("record_key"), F.col("key"), F.col("n")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

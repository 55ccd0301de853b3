"""Profiling of the raw drop: shape, column types and NULLs, frequencies,
distinct values and a preview.  Each is one distributed aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.ranking import row_number_within
from marketbars.schema import BAR_COLUMNS

FREQUENCY_COLUMNS = ("mnemonic", "securitytype", "currency")
PREVIEW_ORDER = ("isin", "date", "time", "startprice", "maxprice", "minprice", "endprice",
                 "tradedvolume")


def table_shape(lines: DataFrame) -> DataFrame:
    """Number of delivered lines and of CSV columns."""
    return lines.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(BAR_COLUMNS)).cast("int").alias("n_columns"))


def column_profile(lines: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and NULL count of each CSV column.

    One pass counts every column's NULLs; the 14 counts are then unpivoted.
    """
    types = {f.name: f.dataType.simpleString() for f in lines.schema.fields}
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in BAR_COLUMNS])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(types[c]).alias("data_type"), F.col(c).alias("n_null"))
        for i, c in enumerate(BAR_COLUMNS)])).alias("p"))
    return stacked.select("p.position", "p.column_name", "p.data_type", "p.n_null")


def value_counts(lines: DataFrame, columns=FREQUENCY_COLUMNS) -> DataFrame:
    """Frequency of each non-NULL value of ticker, type and currency, ranked
    most frequent first (ties by value), ranks numbered without gaps."""
    pairs = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return row_number_within(counts, ["column_name"],
                             [F.col("n_rows").desc(), F.col("value").asc()], "rank")


def distinct_securities(lines: DataFrame) -> DataFrame:
    """Distinct ISIN texts, exactly and after lower-casing and trimming."""
    return lines.agg(F.count_distinct("isin").alias("n_isin"),
                     F.count_distinct(F.lower(F.trim("isin"))).alias("n_isin_folded"))


def distinct_times(lines: DataFrame) -> DataFrame:
    """Each distinct minute text as written (NULL included) with its line count."""
    return lines.groupBy("time").agg(F.count(F.lit(1)).alias("n_rows"))


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines in a fixed order, price columns only.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``n`` and only those meet in the final step.
    """
    top = (lines.select(*PREVIEW_ORDER)
           .orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER])
           .limit(n))
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER])
    return top.select(F.row_number().over(w).alias("n"), *PREVIEW_ORDER)

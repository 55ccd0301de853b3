"""Word and shingle expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.session import checkpoint_root, scratch_dir
from marketbars.sources.tables import table_path

ASCII_SPACE = " \t\n\u000b\f\r"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def materialise(df: DataFrame) -> DataFrame:
    """Cuts the lineage with a copy in the shared checkpoint folder, so that a
    lost executor costs no recomputation of earlier steps."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialise``, for results that a loop joins again and again.

    A checkpoint keeps the estimated size of its plan, which grows with the power
    of the rounds; a written table has the size of its files.
    """
    path = scratch_dir(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL and blank texts have none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return (F.when(bare == "", F.array().cast("array<string>"))
            .otherwise(F.split(bare, r"[\x20\x09-\x0D]+")))


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so that case and punctuation don't matter."""
    bare = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    return (F.when(bare == "", F.array().cast("array<string>"))
            .otherwise(F.split(bare, r"[^\p{L}\p{N}]+")))


def with_shingles(df: DataFrame, width: int, hashes: str = "hashes", name: str = "shingles") -> DataFrame:
    """Adds a hash for each run of ``width`` elements of the array ``hashes``.

    Shorter arrays give none.  Runs are built from two shorter runs each, which
    takes a few passes over the array instead of ``width`` look-ups per element.
    """
    df, have = df.withColumn(name, F.col(hashes)), 1
    while have < width:
        step = min(have, width - have)
        runs = F.col(name)
        df = df.withColumn(name, F.transform(runs, lambda x, i: F.xxhash64(x, F.get(runs, i + step))))
        have += step
    return df.withColumn(name, F.slice(name, 1, F.greatest(F.size(name) - width + 1, F.lit(0))))

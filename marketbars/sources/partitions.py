"""Replacing whole partitions of a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketbars.session import scratch_dir

# Record keys are hex digits, which only a codec with entropy coding halves.
CODEC = "zstd"


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path with or without wildcards."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Gathers the rows of a partition into few tasks, and so into few files;
    Spark splits partitions that are too large for one."""
    return df.hint("rebalance", F.col(column))


def stored(df: DataFrame) -> DataFrame:
    """The rows as a compressed table of their own, which takes a fraction of a checkpoint's disk."""
    path = scratch_dir(df.sparkSession, "stored")
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, root: str, column: str, values: list, gather: bool = True) -> set:
    """Writes ``df`` partitioned by ``column`` and replaces the partitions of all
    ``values``: those without rows now are left empty, others stay as they are.
    Returns the values that have rows, as texts.  Without ``gather``, each task writes the rows it holds."""
    seen = Observation("partitions")
    # Observed last: where Spark finds an exchange empty, it drops what came before.
    ((rebalanced(df, column) if gather else df)
     .observe(seen, F.collect_set(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias("written"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC).partitionBy(column).parquet(root))
    written = set(seen.get["written"] or [])
    nothing = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for value in values:
        if ("" if value is None else str(value)) in written:
            continue
        folder = f"{root}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        if path_exists(df.sparkSession, folder):
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return written

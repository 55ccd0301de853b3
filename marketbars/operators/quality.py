"""Quality checks on delivered and staged bars.

Each check is a chain of aggregations whose partial step runs before the
shuffle, so repeated copies of one key, file or day collapse locally and a hot
key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.keys import key_parts
from marketbars.functions.parsing import folder_day, parse_time
from marketbars.operators.bars import line_parses
from marketbars.schema import BAR_COLUMNS, DESCRIPTIVE_COLUMNS


def late_bars(parsed: DataFrame) -> DataFrame:
    """Bars delivered in a folder of another day than their own date."""
    return (parsed.where(F.col("date").isNotNull() & (F.col("date") != F.col("load_date")))
            .groupBy("load_date", "date")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("days_late", F.datediff("load_date", "date").cast("int")))


def duplicate_summary(keyed: DataFrame) -> DataFrame:
    """Per load day: lines, keys, repeated lines and keys with conflicting versions.

    One chain: distinct versions per day with their line counts (exact repeats collapse
    before the shuffle), then per key, then per day.  Keys are told apart by what they
    are made of, as hashes would make up much of the bytes that are shuffled.
    """
    versions = keyed.groupBy("load_date", *BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    security, *minute = key_parts()
    per_key = (versions.groupBy("load_date", security.alias("_security"), *minute)
               .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")))
    return (per_key.groupBy("load_date")
            .agg(F.sum("_rows").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_keys"),
                 (F.sum("_rows") - F.sum("_versions")).alias("n_repeats"),
                 F.count_if(F.col("_versions") >= 2).alias("n_conflicting_keys")))


def key_conflicts(keyed: DataFrame) -> DataFrame:
    """Keys delivered with at least two different versions, across all files and days.

    A key with one line cannot conflict, and most keys have one line: a
    narrow count by key picks the keys with several lines first, and only
    their lines go through the wide grouping.  There exact repeats within a
    file collapse first (partial aggregation before the shuffle), then each
    key counts its versions (NULLs equal), files and load days.
    """
    repeated = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_lines"))
                .where(F.col("_lines") >= 2).select("key"))
    candidates = keyed.join(repeated, "key", "left_semi")
    per_file = candidates.groupBy("key", "source_file", *BAR_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_file.groupBy("key")
            .agg(F.sum("_n").alias("n_rows"),
                 F.count_distinct(F.struct(*BAR_COLUMNS)).alias("n_versions"),
                 F.count_distinct("source_file").alias("n_files"),
                 F.count_distinct(folder_day("source_file")).alias("n_load_days"))
            .where(F.col("n_versions") >= 2))


def case_collisions(keyed: DataFrame) -> DataFrame:
    """Keys shared by ISIN texts that differ only in letter case."""
    return (keyed.groupBy("key")
            .agg(F.array_sort(F.collect_set("isin")).alias("isins"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.size("isins") >= 2))


def security_versions(parsed: DataFrame) -> DataFrame:
    """Each distinct descriptive version of a security and the days it was seen."""
    return (parsed.where(F.col("isin").isNotNull())
            .groupBy(*DESCRIPTIVE_COLUMNS)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_bars")))


def volume_reconciliation(staged: DataFrame, summary: DataFrame) -> DataFrame:
    """Per trading date, staged volume against summary volume."""
    staged_v = staged.groupBy("date").agg(F.sum("tradedvolume").alias("staged_volume"))
    summary_v = (summary.groupBy("date").agg(F.sum("traded_volume").alias("summary_volume"))
                 .withColumnRenamed("date", "_date"))
    return (staged_v.join(summary_v, staged_v["date"].eqNullSafe(summary_v["_date"]), "left")
            .select("date", "staged_volume", "summary_volume",
                    F.col("staged_volume").eqNullSafe(F.col("summary_volume")).alias("matches")))


def file_row_counts(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, rejects, securities and parsed minute range.

    Two plain aggregation levels (per file and security, then per file), so a
    file holding a third of all lines is pre-aggregated before any shuffle.
    """
    ok = line_parses()
    parsed_time = F.when(ok, parse_time("time"))
    per_security = (lines.groupBy("source_file", "isin")
                     .agg(F.count(F.lit(1)).alias("_rows"),
                          F.count_if(~ok).alias("_rejected"),
                          F.min(parsed_time).alias("_first"),
                          F.max(parsed_time).alias("_last")))
    return (per_security.groupBy("source_file")
            .agg(F.sum("_rows").alias("n_rows"),
                 F.sum("_rejected").alias("n_rejected"),
                 F.count("isin").alias("n_securities"),
                 F.min("_first").alias("first_time"),
                 F.max("_last").alias("last_time"))
            .select("source_file", folder_day("source_file").alias("load_date"), "n_rows",
                    "n_rejected", "n_securities", "first_time", "last_time"))


def null_key_groups(staged: DataFrame) -> DataFrame:
    """Summary groups with a NULL isin or date, and the staged bars feeding them."""
    return (staged.where(F.col("isin").isNull() | F.col("date").isNull())
            .groupBy("isin", "date")
            .agg(F.count(F.lit(1)).alias("n_bars"), F.sum("tradedvolume").alias("raw_volume")))


def null_change_days(summary: DataFrame) -> DataFrame:
    """Rows whose change is NULL (NULL or zero close), with the next row's change.

    The lead runs over each security's daily rows, bounded by the day span.
    """
    w = Window.partitionBy("isin").orderBy(F.col("date").asc_nulls_first())
    return (summary
            .select("isin", "date", "closing_price", "pct_change_closing_price",
                    F.lead("date").over(w).alias("next_date"),
                    F.lead("pct_change_closing_price").over(w).alias("next_pct_change"))
            .where(F.col("isin").isNotNull() & F.col("date").isNotNull()
                   & F.col("pct_change_closing_price").isNull())
            .select("isin", "date", "closing_price", "next_date", "next_pct_change"))


def daily_activity(staged: DataFrame) -> DataFrame:
    """Per trading date: securities, staged bars, volume and share of all bars.

    Two plain aggregation levels (per date and security, then per date)
    count distinct securities without expanding rows.  The share's denominator is a window over the per-date rows (one per
    trading day), never over the bars themselves.
    """
    per_security = (staged.where(F.col("date").isNotNull())
                    .groupBy("date", "isin")
                    .agg(F.count(F.lit(1)).alias("_bars"),
                         F.sum("tradedvolume").alias("_volume")))
    per_date = (per_security.groupBy("date")
                .agg(F.count("isin").alias("n_securities"),
                     F.sum("_bars").alias("n_bars"),
                     F.sum("_volume").alias("traded_volume")))
    total = F.sum("n_bars").over(Window.partitionBy())
    return per_date.withColumn("share_of_bars", F.col("n_bars") / total)

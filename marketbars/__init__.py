"""Spark analytics for one-minute exchange price bars.

The package turns dated CSV drops of minute bars into a keyed raw table, a
deduplicated staged table and a month-partitioned daily summary per security,
and carries the quality checks, profiles, load bookkeeping and dashboard
reports that sit around them.  Every transform is a DataFrame function, so
Spark plans, partitions and scales the work.

Layout:

* ``functions`` - column expressions: parsing, record keys, percent change.
* ``operators`` - DataFrame -> DataFrame transforms (staging, summary, reports,
  profiling, quality checks, calendar logic).
* ``sources`` - readers and writers: the input tables, the CSV drop, the
  Parquet lake, the warehouse tables and the load ledger.
* ``plans`` - runnable jobs (load a day, backfill, refresh the models, merges)
  and one function per published query taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming ingestion of arriving drop files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

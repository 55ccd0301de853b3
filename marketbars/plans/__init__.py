"""Runnable jobs and queries over a folder holding the input tables.

Every query function takes ``(spark, tables_dir)`` plus optional parameters and
returns a DataFrame.  Queries with a fixed answer carry a reference SQL text
(DuckDB dialect, over views named like the input tables) beside them; the
tests compare both formulations.
"""

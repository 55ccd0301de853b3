"""Jobs that correct what past loads did: late files and days loaded by mistake.

Both change the raw table, rebuild the staged table and write only those months of the
summary that differ.  They return the summary's changes.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.parsing import folder_day
from marketbars.operators import changes, daily, staging
from marketbars.operators.loads import files_after_load
from marketbars.plans import jobs, merges
from marketbars.sources.drop import Drop
from marketbars.sources.warehouse import Warehouse


def _update_summary(wh: Warehouse) -> DataFrame:
    """Brings the summary up to date with the staged table and returns what changed."""
    found = changes.summary_changes(wh.summary(), daily.daily_summary(wh.staged())).checkpoint()
    merges.merge_summary(wh, found)
    return found


def load_late_files(wh: Warehouse, drop: Drop) -> Optional[DataFrame]:
    """Loads the CSV files that arrived after their day was loaded, each exactly once.

    The ledger of days says when a day was loaded, and the ledger of files which later
    files have been loaded since.  That is written last, so a run that is cut short is
    simply repeated, and staging hides the repeated rows.

    Returns the changes of the summary, or None if no file is left to load or a staged
    ISIN is NULL; the summary then stays as it was and the files stay late.
    """
    late = files_after_load(drop.listing(), wh.ledger()).select("path").join(
        wh.file_ledger().select("path"), "path", "left_anti").checkpoint()
    if late.isEmpty():
        return None
    days = [r.day for r in late.select(folder_day("path").alias("day")).distinct().collect()]
    jobs.append_day(wh, drop.lines_of_files(late, days))
    if wh.replace_staged(staging.stage_bars(wh.raw(), in_order=True)):
        return None
    found = _update_summary(wh)
    wh.mark_files_loaded(late)
    return found


def withdraw_day(wh: Warehouse, day) -> Optional[DataFrame]:
    """Takes everything that was loaded from one day's folder out again.

    That covers the day's raw rows and rejects whatever date they bear, and its entries
    in both ledgers, so that the day can be loaded anew.  The ledger is written last: a
    run that is cut short is repeated with the same result.

    Returns the changes of the summary, or None if the day is not loaded or a staged
    ISIN would be NULL without it; nothing is withdrawn then.
    """
    if day not in wh.loaded_days():
        return None
    rest = wh.raw().where(~F.col("load_date").eqNullSafe(F.lit(str(day)).cast("date")))
    if not staging.would_pass(rest):
        return None
    wh.delete_day(day)
    wh.replace_staged(staging.stage_bars(wh.raw(), in_order=True))
    found = _update_summary(wh)
    wh.forget_day(day)
    return found

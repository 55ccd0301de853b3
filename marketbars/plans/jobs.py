"""Load jobs over a warehouse and a drop.

* ``refresh_models`` rebuilds staging from the raw table, tests it and, if
  the test passes, rebuilds the month-partitioned summary.
* ``load_day`` loads one folder day unless the ledger holds it.
* ``backfill`` validates a request, expands it to calendar days and loads
  each pending day in order.

Only short lists reach the driver: the days of a request, the folder days of
the drop and one status per day.  All bar data moves inside Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Optional

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from marketbars.functions.parsing import folder_day
from marketbars.operators import bars, changes, daily, staging
from marketbars.operators.loads import calendar_days, request_month_check
from marketbars.plans import merges
from marketbars.sources.drop import Drop
from marketbars.sources.warehouse import Warehouse

ALREADY_LOADED = "already_loaded"
NO_DATA = "no_data"
LOADED = "loaded"
CHECK_FAILED = "check_failed"
NOT_ATTEMPTED = "not_attempted"

DAY_STATUS_SCHEMA = StructType([
    StructField("load_date", DateType()),
    StructField("status", StringType()),
    StructField("n_files", LongType()),
    StructField("n_rows", LongType()),
])
BACKFILL_SCHEMA = StructType([
    StructField("load_date", DateType()),
    StructField("month", StringType()),
    StructField("status", StringType()),
    StructField("n_files", LongType()),
    StructField("n_rows", LongType()),
])


QUEUE_SCHEMA = StructType([
    StructField("request_file", StringType()),
    StructField("position", IntegerType()),
    StructField("status", StringType()),
    StructField("n_loaded", LongType()),
    StructField("n_rows", LongType()),
])


class SummaryMismatch(RuntimeError):
    """A merged summary differs from a full rebuild."""


class InvalidRequest(ValueError):
    """A backfill request holds a month entry that is not YYYY-MM."""


@dataclass
class DayLoad:
    load_date: object
    status: str
    n_files: int = 0
    n_rows: int = 0


def refresh_models(wh: Warehouse) -> bool:
    """Rebuild staged bars in full, test them, rebuild the summary in full.

    Returns False, leaving the previous summary in place, when a staged ISIN
    is NULL.  The whole summary is replaced because a late day changes each
    security's next row, which may sit in any later month.
    """
    null_isin = wh.replace_staged(staging.stage_bars(wh.raw(), in_order=True))
    if null_isin:
        return False
    wh.replace_summary(daily.daily_summary(wh.staged()))
    return True


def audit_summary(wh: Warehouse, standing: DataFrame) -> DataFrame:
    """Per month, how ``standing`` differs from a summary rebuilt from the raw table.

    Nothing is written.  There are no rows if the rebuilt staged bars fail their test.
    """
    staged = staging.stage_bars(wh.raw(), columns=daily.INPUT_COLUMNS, in_order=True)
    found = changes.compare_by_month(standing, daily.daily_summary(staged))
    return found if staging.would_pass(wh.raw()) else found.limit(0)


def append_day(wh: Warehouse, lines: DataFrame) -> int:
    """Appends a day's parsed, keyed lines to raw and its rejects to the rejects table."""
    seen = Observation("day_lines")
    counted = lines.observe(seen, F.count_if(~bars.fits(lines)).alias("rejects"))
    n_rows = wh.append_raw(bars.keyed_bars(bars.parse_bars(counted)))
    # Where no line fits, Spark may drop the empty plan together with what it observed.
    if n_rows == 0 or seen.get["rejects"]:
        wh.append_rejects(bars.rejected_rows(lines).withColumn("load_date", folder_day("source_file")))
    return n_rows


@dataclass
class LoadContext:
    """What a run already knows: loaded days and CSV files per folder day.

    A backfill or replay looks both up once for all its days instead of once
    per day; the run keeps ``loaded`` current as it records days.
    ``models_current`` is true only after a refresh in this run passed and
    nothing was appended since without a refresh: then the staged table and
    the summary reflect every raw row, and the next day may be merged.
    """
    loaded: set
    csv_counts: dict
    models_current: bool = False

    @staticmethod
    def of(wh: Warehouse, drop: Drop, days) -> "LoadContext":
        days = list(days)
        counts = (drop.csv_files(days).groupBy(folder_day("path").alias("d"))
                  .agg(F.count(F.lit(1)).alias("n")).collect()) if days else []
        return LoadContext(wh.loaded_days(), {r.d: r.n for r in counts})


def load_day(wh: Warehouse, drop: Drop, day,
             after_append: Optional[Callable[[object], None]] = None,
             context: Optional[LoadContext] = None, incremental: bool = False,
             check_merge: bool = False) -> DayLoad:
    """Load one folder day unless the ledger holds it, refresh, then record it.

    The ledger row is written last and only after a passing refresh; a crash
    before it makes the next run append the day again, and staging hides the
    repeated rows.  ``after_append`` is called between the append and the
    refresh (for instrumentation).

    With ``incremental`` the refresh merges the day into the staged table and
    the summary (rewriting only touched months) whenever ``context`` knows the
    models are current; otherwise, and always for the first refresh of a run,
    it rebuilds them in full.  Both give the same tables.  ``check_merge`` compares a
    merged summary with a full rebuild, at its cost, and raises ``SummaryMismatch``
    before the day is recorded if they differ.
    """
    if context is None:
        context = LoadContext.of(wh, drop, [day])
    if day in context.loaded:
        return DayLoad(day, ALREADY_LOADED)
    n_files = context.csv_counts.get(day, 0)
    if n_files == 0:
        return DayLoad(day, NO_DATA)
    merge = incremental and context.models_current
    context.models_current = False
    n_rows = append_day(wh, drop.lines([day]))
    if after_append is not None:
        after_append(day)
    if merge:
        new = wh.raw().where(F.col("load_date") == F.lit(str(day)).cast("date"))
        _, _, ok = merges.upsert_day(wh, new)
        if ok and check_merge:
            wrong = audit_summary(wh, wh.summary()).where("n_missing + n_extra + n_different > 0").orderBy("month").collect()
            if wrong:
                raise SummaryMismatch(f"months that differ from a full rebuild: {[str(r.month) for r in wrong]}")
    else:
        ok = refresh_models(wh)
    context.models_current = ok
    if not ok:
        return DayLoad(day, CHECK_FAILED, n_files, n_rows)
    wh.mark_loaded(day)
    context.loaded.add(day)
    return DayLoad(day, LOADED, n_files, n_rows)


def request_days(requests: DataFrame, request_file: str) -> list:
    """Validated (load_date, month) pairs of one request, in date order.

    Raises ``InvalidRequest`` before anything is loaded when any entry is
    NULL or not exactly YYYY-MM with month 01-12.
    """
    request = requests.where(F.col("request_file") == request_file)
    if request.isEmpty():
        raise InvalidRequest(f"no request named {request_file!r}")
    bad = request_month_check(request).where(~F.col("valid"))
    if not bad.isEmpty():
        entries = [r.entry for r in bad.select("entry").limit(20).collect()]
        raise InvalidRequest(f"{request_file}: invalid month entries {entries}")
    days = calendar_days(request).select("load_date", "month").distinct().orderBy("load_date")
    return [(r.load_date, r.month) for r in days.collect()]


def backfill(wh: Warehouse, drop: Drop, days: list,
             after_append: Optional[Callable[[object], None]] = None,
             incremental: bool = False) -> list:
    """Load each (day, month) in order; after the first failed check the run
    stops and later days not already loaded are reported ``not_attempted``."""
    out = []
    failed = False
    context = LoadContext.of(wh, drop, [d for d, _ in days])
    for day, month in days:
        if failed:
            status = ALREADY_LOADED if day in context.loaded else NOT_ATTEMPTED
            out.append((day, month, status, 0, 0))
            continue
        result = load_day(wh, drop, day, after_append, context, incremental)
        failed = result.status == CHECK_FAILED
        out.append((day, month, result.status, result.n_files, result.n_rows))
    return out


def run_queue(wh: Warehouse, drop: Drop, requests: DataFrame) -> list:
    """Works through ``requests`` (request_file, submitted_at, load_date) in the order they were made.

    They share one warehouse.  A request that is refused for an entry or fails a check
    does not stop the others.  Returns, for each, its name, place, status (``invalid``,
    ``check_failed`` or ``done``), loaded days and appended rows.
    """
    order = requests.select("request_file").orderBy(F.col("submitted_at").asc_nulls_last(), "request_file")
    out = []
    for place, (name,) in enumerate(order.collect(), 1):  # one row per request
        try:
            days = backfill(wh, drop, request_days(requests, name))
        except InvalidRequest:
            out.append((name, place, "invalid", 0, 0))
            continue
        statuses = [status for _, _, status, _, _ in days]
        out.append((name, place, CHECK_FAILED if CHECK_FAILED in statuses else "done", statuses.count(LOADED),
                    sum(n_rows for *_, n_rows in days)))
    return out


def folder_days(drop: Drop) -> list:
    """Folder days that hold at least one CSV object, in date order."""
    days = (drop.csv_files().select(folder_day("path").alias("d"))
            .where(F.col("d").isNotNull()).distinct().orderBy("d"))
    return [r.d for r in days.collect()]


def replay(wh: Warehouse, drop: Drop) -> list:
    """Load every folder day in date order, one day at a time.

    A failed check does not end the replay: the day's rows stay in raw, and a later day
    passes once its lines have displaced every staged row without ISIN.
    """
    days = folder_days(drop)
    context = LoadContext.of(wh, drop, days)
    return [load_day(wh, drop, day, context=context) for day in days]

"""Queries that run the load jobs against a warehouse seeded from the tables.

The seed state is what past ledger-driven loads left behind: the raw table
holds every line of every CSV file whose folder day is in the ledger and that
existed when the day was first recorded; the ledger is the given one.  Each
call builds its warehouse in a new folder under the session's checkpoint
folder, so runs never share state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import bars, staging
from marketbars.operators.loads import loaded_files
from marketbars.operators.changes import changes_by_date, volume_by_date
from marketbars.operators.daily import INPUT_COLUMNS, daily_summary
from marketbars.plans import corrections, jobs, merges
from marketbars.schema import RAW_COLUMNS, SUMMARY_COLUMNS
from marketbars.plans.sql_parts import LOADED_KEYED_CTE, STAGED_BODY, summary_ctes
from marketbars.session import scratch_dir
from marketbars.sources.drop import LandedDrop
from marketbars.sources.tables import MarketTables
from marketbars.sources.warehouse import SUMMARY_SCHEMA, Warehouse

DEFAULT_DAY = "2022-03-23"
DEFAULT_REQUEST = "history_2022_03.json"


def _day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def drop_of(tables: MarketTables) -> LandedDrop:
    return LandedDrop(tables.minute_bars, tables.file_drops)


def previously_loaded_lines(tables: MarketTables) -> DataFrame:
    """Lines of the files a ledger-driven load picked up."""
    files = loaded_files(tables.file_drops, tables.load_ledger)
    return drop_of(tables).lines_of_files(files)


def seeded_warehouse(spark: SparkSession, tables_dir: str, purpose: str,
                     with_raw: bool = True, with_ledger: bool = True) -> Warehouse:
    tables = MarketTables(spark, tables_dir)
    wh = Warehouse(spark, scratch_dir(spark, purpose))
    if with_raw:
        jobs.append_day(wh, previously_loaded_lines(tables))
    if with_ledger:
        wh.append_ledger(tables.load_ledger)
    return wh


RAW_KEYED_BARS_SQL = "WITH" + LOADED_KEYED_CTE + """
SELECT key, isin, mnemonic, securitydesc, securitytype, currency, securityid, date, time,
       startprice, maxprice, minprice, endprice, tradedvolume, numberoftrades, load_date
FROM raw"""


def raw_keyed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table as past loads appended it: keyed lines, duplicates kept."""
    wh = seeded_warehouse(spark, tables_dir, "raw", with_ledger=False)
    return wh.raw().select(*RAW_COLUMNS)


def _summary_or_empty(wh: Warehouse, ok: bool) -> DataFrame:
    if ok:
        return wh.summary()
    return wh.spark.createDataFrame([], SUMMARY_SCHEMA)


REFRESH_MODELS_SQL = "WITH" + LOADED_KEYED_CTE + "," + summary_ctes("raw", "r") + """
SELECT *, date_trunc('month', date)::DATE AS month FROM summary_r
WHERE NOT EXISTS (SELECT 1 FROM staged_r WHERE isin IS NULL)"""

SUMMARY_MONTH_PARTITIONS_SQL = "WITH" + LOADED_KEYED_CTE + "," + summary_ctes("raw", "r") + """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS n_rows,
       count(DISTINCT isin) AS n_securities, min(date) AS first_date, max(date) AS last_date
FROM summary_r
WHERE NOT EXISTS (SELECT 1 FROM staged_r WHERE isin IS NULL)
GROUP BY 1"""


def refresh_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the raw table, test it and rebuild the month-partitioned summary;
    no rows when the staging test fails."""
    wh = seeded_warehouse(spark, tables_dir, "refresh", with_ledger=False)
    return _summary_or_empty(wh, jobs.refresh_models(wh))


def summary_month_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of the written summary's month partitions."""
    wh = seeded_warehouse(spark, tables_dir, "partitions", with_ledger=False)
    summary = _summary_or_empty(wh, jobs.refresh_models(wh))
    return (summary.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("isin").alias("n_securities"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


LOAD_DAY_SQL = "WITH" + LOADED_KEYED_CTE + f""",
new_rows AS (SELECT * FROM keyed WHERE source_file LIKE '{DEFAULT_DAY}/%' AND source_file LIKE '%.csv'),
merged AS (SELECT * FROM raw UNION ALL SELECT * FROM new_rows),""" + STAGED_BODY.format(
    source="merged") + f""",
facts AS (
  SELECT EXISTS (SELECT 1 FROM load_ledger WHERE load_date = DATE '{DEFAULT_DAY}') AS in_ledger,
         (SELECT count(*) FROM file_drops
          WHERE path LIKE '{DEFAULT_DAY}/%' AND path LIKE '%.csv') AS n_files,
         (SELECT count(*) FROM new_rows) AS n_rows,
         EXISTS (SELECT 1 FROM staged WHERE isin IS NULL) AS failing
)
SELECT DATE '{DEFAULT_DAY}' AS load_date,
       CASE WHEN in_ledger THEN 'already_loaded' WHEN n_files = 0 THEN 'no_data'
            WHEN failing THEN 'check_failed' ELSE 'loaded' END AS status,
       CASE WHEN in_ledger THEN 0 ELSE n_files END AS n_files,
       CASE WHEN in_ledger OR n_files = 0 THEN 0 ELSE n_rows END AS n_rows
FROM facts"""


def load_day(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Load one day unless the ledger holds it; one status row."""
    tables = MarketTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir, "load-day")
    r = jobs.load_day(wh, drop_of(tables), _day(day))
    return spark.createDataFrame([(r.load_date, r.status, r.n_files, r.n_rows)],
                                 jobs.DAY_STATUS_SCHEMA)


def incremental_load_day(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, check_merge: bool = False) -> DataFrame:
    """Load one day by merging it into standing models; the whole summary after the run.

    ``check_merge`` compares the merged summary with a full rebuild.
    """
    drop = drop_of(MarketTables(spark, tables_dir))
    wh = seeded_warehouse(spark, tables_dir, "incremental-load")
    context = jobs.LoadContext.of(wh, drop, [_day(day)])
    context.models_current = jobs.refresh_models(wh)
    jobs.load_day(wh, drop, _day(day), context=context, incremental=True, check_merge=check_merge)
    return wh.summary()


# Every prefix of the pending days with data is staged on its own: the first
# prefix whose staged rows hold a NULL ISIN marks the failing day.
BACKFILL_MONTHS_SQL = "WITH" + LOADED_KEYED_CTE + f""",
months AS (
  SELECT DISTINCT unnest(load_date) AS month FROM backfill_requests
  WHERE request_file = '{DEFAULT_REQUEST}'
),
days AS (
  SELECT month, CAST(d AS DATE) AS load_date
  FROM months, LATERAL (SELECT unnest(generate_series(CAST(month || '-01' AS DATE),
                                                      last_day(CAST(month || '-01' AS DATE)),
                                                      INTERVAL 1 DAY)) AS d) AS g
),
per_day AS (
  SELECT d.month, d.load_date,
         d.load_date IN (SELECT load_date FROM load_ledger) AS in_ledger,
         (SELECT count(*) FROM file_drops f
          WHERE f.path LIKE strftime(d.load_date, '%Y-%m-%d') || '/%' AND f.path LIKE '%.csv') AS n_files,
         (SELECT count(*) FROM keyed k
          WHERE k.source_file LIKE strftime(d.load_date, '%Y-%m-%d') || '/%'
            AND k.source_file LIKE '%.csv') AS n_rows
  FROM days d
),
to_load AS (SELECT load_date FROM per_day WHERE NOT in_ledger AND n_files > 0),
prefix_rows AS (
  SELECT t.load_date AS upto, r.* FROM to_load t, raw r
  UNION ALL
  SELECT t.load_date AS upto, k.* FROM to_load t JOIN keyed k
    ON k.load_date IN (SELECT load_date FROM to_load) AND k.load_date <= t.load_date
   AND k.source_file LIKE '%.csv'
),
ranked AS (
  SELECT upto, isin, row_number() OVER (
           PARTITION BY upto, key
           ORDER BY tradedvolume DESC NULLS LAST, startprice ASC NULLS LAST, maxprice ASC NULLS LAST,
                    minprice ASC NULLS LAST, endprice ASC NULLS LAST, isin ASC NULLS LAST,
                    mnemonic ASC NULLS LAST, securitydesc ASC NULLS LAST,
                    securitytype ASC NULLS LAST, currency ASC NULLS LAST,
                    securityid ASC NULLS LAST) AS rn
  FROM prefix_rows
),
first_failure AS (SELECT min(upto) AS day FROM ranked WHERE rn = 1 AND isin IS NULL)
SELECT p.load_date, p.month,
       CASE WHEN p.in_ledger THEN 'already_loaded'
            WHEN f.day IS NOT NULL AND p.load_date > f.day THEN 'not_attempted'
            WHEN p.n_files = 0 THEN 'no_data'
            WHEN p.load_date = f.day THEN 'check_failed'
            ELSE 'loaded' END AS status,
       CASE WHEN p.in_ledger OR (f.day IS NOT NULL AND p.load_date > f.day) THEN 0
            ELSE p.n_files END AS n_files,
       CASE WHEN p.in_ledger OR p.n_files = 0 OR (f.day IS NOT NULL AND p.load_date > f.day)
            THEN 0 ELSE p.n_rows END AS n_rows
FROM per_day p, first_failure f"""


def backfill_months(spark: SparkSession, tables_dir: str,
                    request_file: str = DEFAULT_REQUEST) -> DataFrame:
    """Backfill one request day by day; one status row per requested day."""
    tables = MarketTables(spark, tables_dir)
    days = jobs.request_days(tables.backfill_requests, request_file)
    wh = seeded_warehouse(spark, tables_dir, "backfill")
    rows = jobs.backfill(wh, drop_of(tables), days)
    return spark.createDataFrame(rows, jobs.BACKFILL_SCHEMA)


def replay_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every folder day in order from an empty state; the final summary."""
    tables = MarketTables(spark, tables_dir)
    wh = Warehouse(spark, scratch_dir(spark, "replay"))
    jobs.replay(wh, drop_of(tables))
    return wh.summary()


class _Interrupted(RuntimeError):
    pass


def resume_interrupted_backfill(spark: SparkSession, tables_dir: str,
                                request_file: str = DEFAULT_REQUEST,
                                interrupt_day=DEFAULT_DAY) -> DataFrame:
    """A backfill stops after appending ``interrupt_day`` (before its refresh and
    ledger row) and is run again: per day, the second run's status and the raw
    rows the day holds after both runs."""
    tables = MarketTables(spark, tables_dir)
    days = jobs.request_days(tables.backfill_requests, request_file)
    wh = seeded_warehouse(spark, tables_dir, "resume")
    stop_at = _day(interrupt_day)

    def stop(day):
        if day == stop_at:
            raise _Interrupted(str(day))

    try:
        jobs.backfill(wh, drop_of(tables), days, after_append=stop)
    except _Interrupted:
        pass
    second = jobs.backfill(wh, drop_of(tables), days)
    status = spark.createDataFrame([(d, s) for d, _, s, _, _ in second],
                                   "load_date date, status string")
    return (status.join(wh.raw_rows_by_day(), "load_date", "left")
            .select("load_date", "status",
                    F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows")))


def _new_day_rows(tables: MarketTables, day) -> DataFrame:
    """Keyed rows of every CSV file in the day's folder."""
    drop = drop_of(tables)
    return bars.keyed_bars(bars.parse_bars(drop.lines([_day(day)])))


_WITH_NEW_DAY = "WITH" + LOADED_KEYED_CTE + f""",
new_rows AS (SELECT * FROM keyed WHERE source_file LIKE '{DEFAULT_DAY}/%' AND source_file LIKE '%.csv'),
merged AS (SELECT * FROM raw UNION ALL SELECT * FROM new_rows),""" + summary_ctes("raw", "o") \
    + "," + summary_ctes("merged", "n")

UPSERT_STAGED_AFTER_LOAD_SQL = _WITH_NEW_DAY + """
SELECT n.*, CASE WHEN n.key IN (SELECT key FROM staged_o) THEN 'replace' ELSE 'insert' END AS action
FROM (SELECT * FROM staged_n EXCEPT SELECT * FROM staged_o) AS n"""

UPSERT_SUMMARY_AFTER_LOAD_SQL = _WITH_NEW_DAY + """
SELECT n.*, date_trunc('month', n.date)::DATE AS month,
       CASE WHEN EXISTS (SELECT 1 FROM summary_o o WHERE o.isin IS NOT DISTINCT FROM n.isin
                                                   AND o.date IS NOT DISTINCT FROM n.date)
            THEN 'update' ELSE 'insert' END AS action
FROM (SELECT * FROM summary_n WHERE NOT EXISTS (SELECT 1 FROM staged_n WHERE isin IS NULL)
      EXCEPT
      SELECT * FROM summary_o WHERE NOT EXISTS (SELECT 1 FROM staged_o WHERE isin IS NULL)) AS n"""


def upsert_staged_after_load(spark: SparkSession, tables_dir: str,
                             day=DEFAULT_DAY) -> DataFrame:
    """Merge a day's keyed rows into the staged table by key; the keys it
    inserts or replaces."""
    tables = MarketTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir, "upsert-staged", with_ledger=False)
    wh.replace_staged(staging.stage_bars(wh.raw(), in_order=True))
    changes = merges.staged_changes(wh, _new_day_rows(tables, day)).checkpoint()
    merges.merge_staged(wh, changes)
    return changes


def upsert_summary_after_load(spark: SparkSession, tables_dir: str,
                              day=DEFAULT_DAY) -> DataFrame:
    """Merge a day into the month-partitioned summary; the rows it inserts or updates."""
    tables = MarketTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir, "upsert-summary", with_ledger=False)
    current = jobs.refresh_models(wh)
    _, changes, _ = merges.upsert_day(wh, _new_day_rows(tables, day), current)
    return changes.select(*SUMMARY_COLUMNS, "month", "action")


# Two summaries, and every (isin, date) whose row differs between them.
_CHANGED = """,
old_summary AS (SELECT * FROM summary_o WHERE NOT EXISTS (SELECT 1 FROM staged_o WHERE isin IS NULL)),
new_summary AS (SELECT * FROM summary_n WHERE NOT EXISTS (SELECT 1 FROM staged_n WHERE isin IS NULL)),
changed AS (
  SELECT CASE WHEN n.had THEN n.isin ELSE o.isin END AS isin, CASE WHEN n.had THEN n.date ELSE o.date END AS date,
         n.opening_price, n.closing_price, n.min_price, n.max_price, n.pct_change_closing_price, n.traded_volume,
         CASE WHEN o.had IS NULL THEN 'insert' WHEN n.had IS NULL THEN 'delete' ELSE 'update' END AS action
  FROM (SELECT *, true AS had FROM old_summary) o
  FULL JOIN (SELECT *, true AS had FROM new_summary) n
    ON coalesce(o.isin, '?') = coalesce(n.isin, '?') AND coalesce(o.date, DATE '1000-01-01') = coalesce(n.date, DATE '1000-01-01')
  WHERE (o.had, o.opening_price, o.closing_price, o.min_price, o.max_price, o.pct_change_closing_price, o.traded_volume)
        IS DISTINCT FROM
        (n.had, n.opening_price, n.closing_price, n.min_price, n.max_price, n.pct_change_closing_price, n.traded_volume)
)"""

CATCH_UP_LATE_FILES_SQL = "WITH" + LOADED_KEYED_CTE + """,
merged AS (
  SELECT * FROM raw UNION ALL
  SELECT k.* FROM keyed k WHERE k.source_file IN (
    SELECT f.path FROM csv_files f JOIN loaded l USING (load_date) WHERE f.modified_at > l.loaded_at)
),""" + summary_ctes("raw", "o") + "," + summary_ctes("merged", "n") + _CHANGED + """
SELECT c.date, count(*) AS n_changed,
       (SELECT sum(traded_volume) FROM old_summary o WHERE o.date IS NOT DISTINCT FROM c.date)::BIGINT AS volume_before,
       (SELECT sum(traded_volume) FROM new_summary n WHERE n.date IS NOT DISTINCT FROM c.date)::BIGINT AS volume_after
FROM changed c WHERE NOT EXISTS (SELECT 1 FROM staged_n WHERE isin IS NULL) GROUP BY c.date"""


def catch_up_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the files that came after their day was loaded; per date, how the summary changes."""
    wh = seeded_warehouse(spark, tables_dir, "late-files")
    jobs.refresh_models(wh)
    before = volume_by_date(wh.summary()).checkpoint()
    changes = corrections.load_late_files(wh, drop_of(MarketTables(spark, tables_dir)))
    if changes is None:
        return spark.createDataFrame([], "date date, n_changed long, volume_before long, volume_after long")
    return changes_by_date(changes, before, volume_by_date(wh.summary()))


DEFAULT_WITHDRAWN_DAY = "2022-03-18"

WITHDRAW_LOAD_DAY_SQL = "WITH" + LOADED_KEYED_CTE + f""",
rest AS (SELECT * FROM raw WHERE load_date <> DATE '{DEFAULT_WITHDRAWN_DAY}'),""" + summary_ctes("raw", "o") + "," + summary_ctes(
    "rest", "n") + _CHANGED + f"""
SELECT isin, date, opening_price, closing_price, min_price, max_price, pct_change_closing_price, traded_volume,
       date_trunc('month', date)::DATE AS month, action
FROM changed WHERE NOT EXISTS (SELECT 1 FROM staged_n WHERE isin IS NULL)
               AND EXISTS (SELECT 1 FROM load_ledger WHERE load_date = DATE '{DEFAULT_WITHDRAWN_DAY}')"""


def withdraw_load_day(spark: SparkSession, tables_dir: str, day=DEFAULT_WITHDRAWN_DAY) -> DataFrame:
    """Take a wrongly loaded day back out; every summary row that this changes."""
    wh = seeded_warehouse(spark, tables_dir, "withdraw")
    jobs.refresh_models(wh)
    changes = corrections.withdraw_day(wh, _day(day))
    if changes is None:
        changes = wh.summary().limit(0).withColumn("action", F.lit(None).cast("string"))
    return changes.select(*SUMMARY_COLUMNS, "month", "action")


AUDIT_SUMMARY_SQL = "WITH" + LOADED_KEYED_CTE + """,
punctual AS (SELECT * FROM raw WHERE date = load_date),""" + summary_ctes("punctual", "o") + "," + summary_ctes("raw", "n") + """,
pairs AS (
  SELECT date_trunc('month', coalesce(o.date, n.date))::DATE AS month, o.had AS standing, n.had AS rebuilt,
         (o.opening_price, o.closing_price, o.min_price, o.max_price, o.pct_change_closing_price, o.traded_volume)
         IS DISTINCT FROM
         (n.opening_price, n.closing_price, n.min_price, n.max_price, n.pct_change_closing_price, n.traded_volume) AS differs
  FROM (SELECT *, true AS had FROM summary_o) o
  FULL JOIN (SELECT *, true AS had FROM summary_n) n
    ON coalesce(o.isin, '?') = coalesce(n.isin, '?') AND coalesce(o.date, DATE '1000-01-01') = coalesce(n.date, DATE '1000-01-01')
  WHERE NOT EXISTS (SELECT 1 FROM staged_n WHERE isin IS NULL)
)
SELECT month, count(standing) AS n_standing, count(rebuilt) AS n_rebuilt, count(*) FILTER (standing IS NULL) AS n_missing,
       count(*) FILTER (rebuilt IS NULL) AS n_extra, count(*) FILTER (standing AND rebuilt AND differs) AS n_different
FROM pairs GROUP BY month"""


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a summary that missed every late correction differs from a full rebuild, month by month."""
    wh = seeded_warehouse(spark, tables_dir, "audit", with_ledger=False)
    punctual = wh.raw().where(F.col("date") == F.col("load_date"))
    return jobs.audit_summary(wh, daily_summary(staging.stage_bars(punctual, columns=INPUT_COLUMNS, in_order=True)))

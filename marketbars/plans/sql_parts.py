"""Shared building blocks of the reference SQL texts (DuckDB dialect).

They restate the semantics independently of the DataFrame code: parsing by
regular expression and ``strptime``, staging by ``row_number``, the summary by
ranks and joins, and rounding through a decimal.
"""

import re


# Parsed bar lines: valid or NULL date and time texts only.
PARSED_CTE = """
parsed AS (
  SELECT isin, mnemonic, securitydesc, securitytype, currency, securityid,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN time IS NOT NULL
              THEN lpad(split_part(time, ':', 1), 2, '0') || ':' || split_part(time, ':', 2) || ':00'
         END AS time,
         startprice, maxprice, minprice, endprice, tradedvolume, numberoftrades,
         TRY_CAST(substr(source_file, 1, 10) AS DATE) AS load_date, source_file
  FROM minute_bars
  WHERE (date IS NULL OR (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_strptime(date, '%Y-%m-%d') IS NOT NULL))
    AND (time IS NULL OR regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]'))
)"""

REJECTED_CTE = """
checked AS (
  SELECT *,
         date IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND try_strptime(date, '%Y-%m-%d') IS NOT NULL) AS date_bad,
         time IS NOT NULL AND NOT regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') AS time_bad
  FROM minute_bars
),
rejected AS (
  SELECT isin, mnemonic, securitydesc, securitytype, currency, securityid, date, time,
         startprice, maxprice, minprice, endprice, tradedvolume, numberoftrades, source_file,
         CASE WHEN date_bad AND time_bad THEN 'date_time' WHEN date_bad THEN 'date' ELSE 'time' END AS reason
  FROM checked WHERE date_bad OR time_bad
)"""

KEYED_CTE = PARSED_CTE + """,
keyed AS (
  SELECT sha1(lower(coalesce(isin, '') || '_' || coalesce(strftime(date, '%Y-%m-%d'), 'nat')
                    || '_' || coalesce(time, 'none'))) AS key, *
  FROM parsed
)"""

STAGED_BODY = """
staged AS (
  SELECT key, isin, mnemonic, securitydesc, securitytype, currency, securityid, date, time,
         startprice, maxprice, minprice, endprice, tradedvolume
  FROM (SELECT *, row_number() OVER (
          PARTITION BY key
          ORDER BY tradedvolume DESC NULLS LAST, startprice ASC NULLS LAST, maxprice ASC NULLS LAST,
                   minprice ASC NULLS LAST, endprice ASC NULLS LAST, isin ASC NULLS LAST,
                   mnemonic ASC NULLS LAST, securitydesc ASC NULLS LAST,
                   securitytype ASC NULLS LAST, currency ASC NULLS LAST,
                   securityid ASC NULLS LAST) AS rn
        FROM {source}) AS ranked
  WHERE rn = 1
)"""

STAGED_CTE = KEYED_CTE + "," + STAGED_BODY.format(source="keyed")

# Day groups by ranks and joins (NULL-safe), then the lag and the change.
DAILY_BODY = """
groups AS (
  SELECT isin, date, min(startprice) AS min_price, max(startprice) AS max_price,
         sum(tradedvolume) AS traded_volume, count(*) AS n_bars,
         CASE WHEN bool_or(time IS NULL) THEN NULL ELSE min(time) END AS first_time,
         max(time) AS last_time
  FROM staged GROUP BY isin, date
),
opens AS (
  SELECT isin, date, startprice AS opening_price FROM (
    SELECT isin, date, startprice,
           row_number() OVER (PARTITION BY isin, date ORDER BY time ASC NULLS FIRST) AS rn
    FROM staged) AS o WHERE rn = 1
),
closes AS (
  SELECT isin, date, startprice AS closing_price FROM (
    SELECT isin, date, startprice,
           row_number() OVER (PARTITION BY isin, date ORDER BY time DESC NULLS LAST) AS rn
    FROM staged) AS c WHERE rn = 1
),
daily AS (
  SELECT g.*, o.opening_price, c.closing_price
  FROM groups g
  JOIN opens o ON g.isin IS NOT DISTINCT FROM o.isin AND g.date IS NOT DISTINCT FROM o.date
  JOIN closes c ON g.isin IS NOT DISTINCT FROM c.isin AND g.date IS NOT DISTINCT FROM c.date
),
changes AS (
  SELECT *,
         lag(closing_price) OVER (PARTITION BY isin ORDER BY date ASC NULLS FIRST) AS prev_closing_price
  FROM daily
),
changed AS (
  SELECT *,
         CASE WHEN closing_price IS NOT NULL AND closing_price <> 0 THEN
           CAST(round(CAST(100.0 * (1.0 - coalesce(prev_closing_price, closing_price) / closing_price)
                           AS DECIMAL(38, 10)), 2) AS DOUBLE) + 0.0
         END AS pct_change_closing_price
  FROM changes
),
summary AS (
  SELECT isin, date,
         CASE WHEN isin IS NOT NULL AND date IS NOT NULL THEN opening_price END AS opening_price,
         CASE WHEN isin IS NOT NULL AND date IS NOT NULL THEN closing_price END AS closing_price,
         CASE WHEN isin IS NOT NULL AND date IS NOT NULL THEN min_price END AS min_price,
         CASE WHEN isin IS NOT NULL AND date IS NOT NULL THEN max_price END AS max_price,
         CASE WHEN isin IS NOT NULL AND date IS NOT NULL THEN pct_change_closing_price END
           AS pct_change_closing_price,
         CASE WHEN isin IS NOT NULL AND date IS NOT NULL THEN traded_volume END AS traded_volume
  FROM changed
)"""

SUMMARY_CTE = STAGED_CTE + "," + DAILY_BODY


def month_filter(column: str, month: str) -> str:
    """SQL predicate: ``column`` falls in the YYYY-MM month."""
    return (f"{column} >= DATE '{month}-01' "
            f"AND {column} <= last_day(DATE '{month}-01')")


_CTE_NAMES = ("staged", "groups", "opens", "closes", "daily", "changes", "changed", "summary")


def summary_ctes(source: str, suffix: str) -> str:
    """Staging and summary CTEs over ``source`` (rows with key and the bar
    columns), every CTE name suffixed so two summaries fit in one query."""
    text = STAGED_BODY.format(source=source) + "," + DAILY_BODY
    for name in _CTE_NAMES:
        text = re.sub(rf"\b{name}\b", f"{name}_{suffix}", text)
    return text


LOADED_KEYED_CTE = KEYED_CTE + """,
csv_files AS (
  SELECT path, TRY_CAST(regexp_extract(path, '^([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS load_date,
         modified_at
  FROM file_drops WHERE path LIKE '%.csv'
),
loaded AS (SELECT load_date, min(last_modified_date) AS loaded_at FROM load_ledger GROUP BY load_date),
raw AS (
  SELECT k.* FROM keyed k
  WHERE k.source_file IN (SELECT f.path FROM csv_files f JOIN loaded l USING (load_date)
                          WHERE f.modified_at <= l.loaded_at)
)"""

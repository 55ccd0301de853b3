"""Parsing of the texts the drop delivers: trading day, minute, folder day, month.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trading day is written YYYY-MM-DD: four digits, dash, two, dash, two.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A minute is H:MM or HH:MM, hour 0-23, minute 00-59, nothing around it.
TIME_TEXT_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
# A requested month is YYYY-MM with month 01-12.
MONTH_TEXT_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A folder day leads every object path: YYYY-MM-DD/...
FOLDER_DAY_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_of(text: Column) -> Column:
    """Date of a text already known to be dddd-dd-dd; NULL for an impossible day.

    Spark's own string-to-date cast is a hand-written parser, far cheaper per
    row than a pattern-based formatter; the regular expression in front of it
    makes it exactly as strict as ``yyyy-MM-dd``.
    """
    return text.try_cast("date")


def valid_date_text(c) -> Column:
    """True when the text is YYYY-MM-DD naming a real calendar day; NULL stays NULL."""
    c = _col(c)
    return c.rlike(DATE_TEXT_PATTERN) & _day_of(c).isNotNull()


def valid_time_text(c) -> Column:
    """True when the text is H:MM or HH:MM within a day; NULL stays NULL."""
    return _col(c).rlike(TIME_TEXT_PATTERN)


def parse_date(c) -> Column:
    """The trading day as a date; NULL for NULL or invalid text."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), _day_of(c))


def parse_time(c) -> Column:
    """The minute as HH:mm:ss text (9:05 gives 09:05:00); NULL for NULL or invalid text.

    HH:mm:ss text sorts in time order, so plain string ordering works downstream.
    """
    c = _col(c)
    return F.when(valid_time_text(c),
                  F.concat(F.lpad(F.substring_index(c, ":", 1), 2, "0"), F.lit(":"),
                           F.substring_index(c, ":", -1), F.lit(":00")))


def folder_day(path) -> Column:
    """The load day named by the leading YYYY-MM-DD/ folder of an object path."""
    path = _col(path)
    return F.when(path.rlike(FOLDER_DAY_PATTERN), _day_of(F.substring(path, 1, 10)))


def is_csv_path(path) -> Column:
    """True for object names ending in .csv (not .csv.partial, not .txt)."""
    return _col(path).endswith(".csv")


def valid_month_text(c) -> Column:
    """True when the text is exactly YYYY-MM with month 01-12 (no trimming); NULL is False."""
    c = _col(c)
    return F.coalesce(c.rlike(MONTH_TEXT_PATTERN), F.lit(False))


def month_start(c) -> Column:
    """First day of a valid YYYY-MM text, else NULL."""
    c = _col(c)
    return F.when(valid_month_text(c), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))


def load_stamp() -> Column:
    """Current time in whole seconds, as recorded in the load ledger."""
    return F.date_trunc("second", F.current_timestamp())

"""Typing and keying of delivered bar lines.

A line parses when its date text and minute text are each NULL or valid; one
read from CSV text must also split and hold numbers where they belong.
Other lines are rejects, listed with the reason, so that parsed rows plus
rejects always give back every delivered line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.keys import key_text, record_key
from marketbars.functions.parsing import (folder_day, parse_date, parse_time, valid_date_text,
                                          valid_time_text)
from marketbars.schema import BAR_COLUMNS, RAW_COLUMNS

PARSED_OUTPUT = BAR_COLUMNS + ["load_date", "source_file"]
REJECT_OUTPUT = BAR_COLUMNS + ["source_file", "reason"]


def date_text_ok() -> Column:
    """The line's date text is NULL or a valid day."""
    return F.col("date").isNull() | valid_date_text("date")


def time_text_ok() -> Column:
    """The line's minute text is NULL or a valid minute."""
    return F.col("time").isNull() | valid_time_text("time")


def line_parses() -> Column:
    """The line belongs to the parsed bars rather than the rejects."""
    return date_text_ok() & time_text_ok()


def fits(lines: DataFrame) -> Column:
    """Whether a line of ``lines`` belongs to the parsed bars.  Lines read from CSV
    text say so in ``misfit``, which covers their number columns as well."""
    return F.col("misfit").isNull() if "misfit" in lines.columns else line_parses()


def parse_bars(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose date and time parse: date as a date, time as HH:mm:ss text.

    Every other value passes unchanged (no trimming or case changes, ``NA``
    stays text) and ``load_date`` is the folder day of ``source_file``.  The
    columns ``keep`` come first.
    """
    return (lines
            .where(fits(lines))
            .select(*keep,
                    *[parse_date("date").alias(c) if c == "date"
                      else parse_time("time").alias(c) if c == "time"
                      else F.col(c) for c in BAR_COLUMNS],
                    folder_day("source_file").alias("load_date"),
                    F.col("source_file")))


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Lines whose date or time text is present but invalid, with reason
    ``date``, ``time`` or ``date_time``; texts are kept as delivered.

    Lines read from CSV text also come with their ``line`` (and ``line_id``, if
    they have one), and the reason is their ``misfit``.
    """
    if "misfit" in lines.columns:
        kept = [c for c in ("line_id", "line") if c in lines.columns]
        return (lines.where("misfit IS NOT NULL")
                .select(*BAR_COLUMNS, "source_file", F.col("misfit").alias("reason"), *kept))
    date_bad = ~date_text_ok()
    time_bad = ~time_text_ok()
    reason = (F.when(date_bad & time_bad, F.lit("date_time"))
              .when(date_bad, F.lit("date"))
              .otherwise(F.lit("time")))
    return (lines.where(date_bad | time_bad)
            .select(*BAR_COLUMNS, "source_file", reason.alias("reason")))


def combine(batches: list[DataFrame]) -> DataFrame:
    """All batches of lines as one DataFrame (UNION ALL by column name)."""
    if not batches:
        raise ValueError("no batches to combine")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch)
    return out


def with_key_text(parsed: DataFrame) -> DataFrame:
    """isin, date, time, source_file, the key text and the record key."""
    return parsed.select("isin", "date", "time", "source_file",
                         key_text().alias("key_text"), record_key().alias("key"))


def keyed_bars(parsed: DataFrame, keep_source_file: bool = False) -> DataFrame:
    """Parsed bars with the record key in front: the raw table's rows."""
    extra = ["source_file"] if keep_source_file else []
    return parsed.select(record_key().alias("key"), *RAW_COLUMNS[1:], *extra)

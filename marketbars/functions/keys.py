"""The record key: SHA-1 of the lower-cased ISIN, trading day and minute.

The key text renders a missing ISIN as empty text, a missing day as ``nat`` and
a missing minute as ``none``, joined by underscores, then lower-cases the whole
text; so ISINs differing only in letter case share a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Renderings of missing parts inside the key text.
NULL_ISIN_TEXT = ""
NULL_DATE_TEXT = "nat"
NULL_TIME_TEXT = "none"


def key_text(isin="isin", date="date", time="time") -> Column:
    """The text that is hashed: ``isin_YYYY-MM-DD_HH:mm:ss``, lower-cased.

    ``concat_ws`` would drop NULL parts, so every part is filled first.
    """
    isin, date, time = (F.col(c) if isinstance(c, str) else c for c in (isin, date, time))
    return F.lower(F.concat_ws(
        "_",
        F.coalesce(isin, F.lit(NULL_ISIN_TEXT)),
        F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit(NULL_DATE_TEXT)),
        F.coalesce(time, F.lit(NULL_TIME_TEXT))))


def key_parts(isin="isin", date="date", time="time") -> list[Column]:
    """Columns that agree in two bars exactly if the bars share a record key.

    Unlike the hashes, neighbours in their order resemble each other, so sorted
    bars compress well.
    """
    isin, date, time = (F.col(c) if isinstance(c, str) else c for c in (isin, date, time))
    return [F.lower(F.coalesce(isin, F.lit(NULL_ISIN_TEXT))), date, time]


def record_key(isin="isin", date="date", time="time") -> Column:
    """SHA-1 of the UTF-8 key text as 40 lower-case hex digits (a string casts
    to its UTF-8 bytes)."""
    return F.sha1(key_text(isin, date, time).cast("binary"))

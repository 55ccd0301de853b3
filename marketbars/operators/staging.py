"""The staging model: one row per record key, and the not-null test on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.keys import key_parts, record_key
from marketbars.schema import STAGED_COLUMNS

# Survivor order among rows sharing a key: the largest traded volume, then the
# smallest prices and descriptive texts; NULL loses in every position.
SURVIVOR_DESCENDING = ("tradedvolume",)
SURVIVOR_ASCENDING = ("startprice", "maxprice", "minprice", "endprice", "isin", "mnemonic",
                      "securitydesc", "securitytype", "currency", "securityid")


def survivor_order(columns=STAGED_COLUMNS) -> list:
    """The order of preference among rows of a key, as far as it decides ``columns``."""
    ranks = ([(c, F.col(c).desc_nulls_last()) for c in SURVIVOR_DESCENDING]
             + [(c, F.col(c).asc_nulls_last()) for c in SURVIVOR_ASCENDING])
    last = max((i for i, (c, _) in enumerate(ranks) if c in columns), default=0)
    return [rank for _, rank in ranks[:last + 1]]


def stage_bars(keyed: DataFrame, by: tuple[str, ...] = (), columns=STAGED_COLUMNS, in_order: bool = False) -> DataFrame:
    """Keep one row per ``key`` and drop the trade count.

    Rows sharing a key differ at most in ISIN letter case, prices, volume and
    descriptive texts; the survivor order makes the pick deterministic, and
    rows still tied are equal in every output column.  ``row_number() = 1``
    plans as a window group limit on both sides of the one shuffle by key, so
    repeated copies of a key (resent files, exact repeats) collapse before
    they are shuffled.

    Rows are matched by what their key is made of, and survivors get their key last:
    hashes would make up most of the bytes that are sorted and shuffled.

    Columns ``by`` tell several sets of bars apart, each staged on its own.  With
    fewer ``columns``, the same rows survive and what those do not need is not moved.

    Bars ``in_order``, as the raw table keeps them, are not sorted before the shuffle.
    They are dealt out by security and day instead of by minute, so that neighbours stay
    together and compress to half the bytes; copies among them take hardly any.
    """
    security, *minute = key_parts()
    w = Window.partitionBy(*by, "_security", *minute).orderBy(*survivor_order(columns))
    bars = keyed.withColumn("_security", security)
    if in_order:
        needed = [c for c in (*by, "isin", "date", "time", *STAGED_COLUMNS) if c != "key"]
        bars = bars.select("_security", *dict.fromkeys(needed)).repartition(*by, "_security", "date")
    return (bars
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*by, *[record_key().alias(c) if c == "key" else c for c in columns]))


def null_isin_rows(staged: DataFrame) -> DataFrame:
    """Staged rows with NULL ISIN; any row means the staging test fails."""
    return (staged.where(F.col("isin").isNull())
            .select("key", "date", "time", "startprice", "tradedvolume"))


def would_pass(keyed: DataFrame) -> bool:
    """True when no ISIN is NULL once ``keyed`` is staged.

    Only bars with an empty ISIN share keys with those that have none, so no others are staged.
    """
    return check_not_null(stage_bars(keyed.where("isin IS NULL OR isin = ''")))


def check_not_null(staged: DataFrame) -> bool:
    """True when no staged ISIN is NULL.  Stops at the first offending row."""
    return null_isin_rows(staged).isEmpty()

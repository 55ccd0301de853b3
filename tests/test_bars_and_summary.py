"""Parsing, keys, staging and the daily summary on small hand-built lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.operators import bars, daily, staging
from marketbars.operators.reports import dashboard_cards, change_trend, volume_vs_close
from pyspark.sql.types import StringType, StructField, StructType

from marketbars.schema import BAR_COLUMNS, RAW_LINE_SCHEMA

LINE_SCHEMA = StructType(RAW_LINE_SCHEMA.fields + [StructField("source_file", StringType())])


def line(isin, date, time, start, volume=10, mnemonic="AAA", desc="ALPHA AG", stype="Share",
         currency="EUR", secid=1, maxp=None, minp=None, endp=None, trades=1, file=None):
    maxp = start if maxp is None else maxp
    minp = start if minp is None else minp
    endp = start if endp is None else endp
    folder = date if date and len(date) == 10 and date[4] == "-" else "2022-03-01"
    return (isin, mnemonic, desc, stype, currency, secid, date, time, start, maxp, minp, endp,
            volume, trades, file or f"{folder}/bars_{folder}.csv")


# Invented securities and prices for the tests.
GOLDEN = [
    line("XS0000000001", "2022-02-28", "08:00", 10.0, 100, maxp=10.6, minp=9.9, endp=10.5,
         trades=2),
    line("XS0000000001", "2022-02-28", "08:01", 12.0, 50, maxp=12.5, minp=11.5, endp=11.8),
    line("XS0000000001", "2022-02-28", "08:01", 12.0, 50, maxp=12.5, minp=11.5, endp=11.8),
    line("XS0000000001", "2022-02-28", "16:29", 8.0, 25, maxp=8.4, minp=7.5, endp=8.2),
    line("XS0000000001", "2022-03-01", "16:29", 10.0, 40, maxp=10.2, minp=9.7, endp=9.8),
    line("XS0000000001", "2022-03-01", "08:00", 9.0, 60, maxp=9.1, minp=8.9, endp=9.1, trades=3),
    line("XS0000000001", "2022-03-04", "09:00", 7.5, 10, maxp=7.6, minp=7.4, endp=7.4),
    line("XS0000000002", "2022-03-01", "08:00", 20.0, 5, mnemonic=None, desc="BETA, FUND",
         stype="ETF", currency="USD", secid=2),
    line("XS0000000002", "2022-03-01", "08:00", 21.0, 7, mnemonic=None, desc="BETA, FUND",
         stype="ETF", currency="USD", secid=2),
    line("XS0000000002", "2022-03-04", "10:00", 28.0, 3, mnemonic=None, desc="BETA, FUND",
         stype="ETF", currency="USD", secid=2, minp=27.0, endp=27.5),
    line("XS0000000003", "2022-03-01", "12:00", 2.0, 1, mnemonic="CCC", desc="GAMMA NOTE",
         stype="ETP", secid=3),
]

GOLDEN_SUMMARY = [
    ("XS0000000001", dt.date(2022, 2, 28), 10.0, 8.0, 8.0, 12.0, 0.0, 175),
    ("XS0000000001", dt.date(2022, 3, 1), 9.0, 10.0, 9.0, 10.0, 20.0, 100),
    ("XS0000000001", dt.date(2022, 3, 4), 7.5, 7.5, 7.5, 7.5, -33.33, 10),
    ("XS0000000002", dt.date(2022, 3, 1), 21.0, 21.0, 21.0, 21.0, 0.0, 7),
    ("XS0000000002", dt.date(2022, 3, 4), 28.0, 28.0, 28.0, 28.0, 25.0, 3),
    ("XS0000000003", dt.date(2022, 3, 1), 2.0, 2.0, 2.0, 2.0, 0.0, 1),
]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def staged_of(spark, rows):
    return staging.stage_bars(bars.keyed_bars(bars.parse_bars(lines_df(spark, rows))))


def summary_of(spark, rows):
    return daily.daily_summary(staged_of(spark, rows))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def test_golden_summary(spark):
    staged = staged_of(spark, GOLDEN)
    assert staged.count() == 9
    assert sorted_rows(daily.daily_summary(staged)) == sorted(GOLDEN_SUMMARY,
                                                              key=lambda r: (r[0], r[1]))


def test_row_order_and_repeated_files_change_nothing(spark):
    doubled = GOLDEN + [r[:-1] + ("2022-03-05/resend.csv",) for r in reversed(GOLDEN)]
    assert sorted_rows(summary_of(spark, doubled)) == sorted_rows(summary_of(spark, GOLDEN))


def test_golden_march_reports(spark):
    march = daily.month_slice(summary_of(spark, GOLDEN), "2022-03")
    trend = {r.date: r.avg_pct_change for r in change_trend(march).collect()}
    assert trend[dt.date(2022, 3, 1)] == pytest.approx(20 / 3)
    assert trend[dt.date(2022, 3, 4)] == pytest.approx(-4.165)
    avgs = {r.isin: (r.avg_volume, r.avg_close) for r in volume_vs_close(march).collect()}
    assert avgs == {"XS0000000001": (55.0, 8.75), "XS0000000002": (5.0, 24.5),
                    "XS0000000003": (1.0, 2.0)}
    card = dashboard_cards(march, "2022-03").collect()[0]
    assert card.securities == 3


@pytest.mark.parametrize("isin,date,time,expected", [
    ("XS0000000001", "2022-02-28", "08:00", "75db79c5d5e1146cf786d97263e26697fd016860"),
    (None, "2022-02-28", "08:00", "6fbbde64d5ee086bb15f17d1f0133b253463273a"),
    ("XS0000000001", None, None, "6dbfcf644c6fa9326da37b1098663c2a73e6f5a1"),
])
def test_key_vectors(spark, isin, date, time, expected):
    parsed = bars.parse_bars(lines_df(spark, [line(isin, date, time, 1.0)]))
    assert bars.keyed_bars(parsed).collect()[0].key == expected


def test_parsing_rules(spark):
    rows = [line("A", "2022-03-01", "8:00", 1.0), line("A", "2022-03-01", "23:59", 1.0),
            line("A", "2022-02-30", "08:00", 1.0), line("A", "03/01/2022", "08:00", 1.0),
            line("A", "2022-03-01", "25:00", 1.0), line("A", "2022-03-01", "08:60", 1.0),
            line("A", "2022-03-01", "9h30", 1.0), line("A", "2022-03-01", "08:00:00", 1.0),
            line("A", "2022-3-1", "8:0", 1.0), line("A", None, None, 1.0),
            line("A", "2022-03-01", " 8:00", 1.0), line("A", "2022-03-01", "08:00\n", 1.0)]
    df = lines_df(spark, rows)
    parsed = bars.parse_bars(df).collect()
    assert sorted((r.date, r.time) for r in parsed if r.date) == [
        (dt.date(2022, 3, 1), "08:00:00"), (dt.date(2022, 3, 1), "23:59:00")]
    assert any(r.date is None and r.time is None for r in parsed)
    reasons = sorted((r.date, r.time, r.reason) for r in bars.rejected_rows(df).collect())
    assert reasons == sorted([
        ("2022-02-30", "08:00", "date"), ("03/01/2022", "08:00", "date"),
        ("2022-03-01", "25:00", "time"), ("2022-03-01", "08:60", "time"),
        ("2022-03-01", "9h30", "time"), ("2022-03-01", "08:00:00", "time"),
        ("2022-3-1", "8:0", "date_time"), ("2022-03-01", " 8:00", "time"),
        ("2022-03-01", "08:00\n", "time")])
    assert len(parsed) + len(reasons) == len(rows)


def test_na_ticker_and_texts_pass_unchanged(spark):
    rows = [line("xs0000000009 ", "2022-03-01", "9:05", 1.0, mnemonic="NA", currency="EUR ")]
    r = bars.parse_bars(lines_df(spark, rows)).collect()[0]
    assert (r.isin, r.mnemonic, r.currency, r.time) == ("xs0000000009 ", "NA", "EUR ", "09:05:00")
    assert r.load_date == dt.date(2022, 3, 1)


def test_case_collision_shares_a_key(spark):
    rows = [line("XS0000000001", "2022-03-01", "08:00", 1.0, 5),
            line("xs0000000001", "2022-03-01", "08:00", 2.0, 9)]
    staged = staged_of(spark, rows).collect()
    assert len(staged) == 1 and staged[0].isin == "xs0000000001"


def test_survivor_order_prefers_volume_then_low_prices_nulls_last(spark):
    rows = [line("A", "2022-03-01", "08:00", 5.0, None),
            line("A", "2022-03-01", "08:00", 3.0, 7),
            line("A", "2022-03-01", "08:00", 2.0, 7),
            line("A", "2022-03-01", "08:00", None, 7)]
    (only,) = staged_of(spark, rows).collect()
    assert (only.startprice, only.tradedvolume) == (2.0, 7)


def test_null_time_opens_and_null_keys_blank(spark):
    rows = [line("A", "2022-03-01", None, 4.0), line("A", "2022-03-01", "08:00", 5.0),
            line("A", "2022-03-02", None, 6.0),
            line(None, "2022-03-01", "08:00", 1.0), line("B", None, "08:00", 3.0),
            line("B", "2022-03-01", "08:00", 6.0)]
    got = {(r.isin, r.date): r for r in summary_of(spark, rows).collect()}
    a1 = got[("A", dt.date(2022, 3, 1))]
    assert (a1.opening_price, a1.closing_price) == (4.0, 5.0)
    a2 = got[("A", dt.date(2022, 3, 2))]
    assert (a2.opening_price, a2.closing_price, a2.pct_change_closing_price) == (6.0, 6.0, 16.67)
    for key in [(None, dt.date(2022, 3, 1)), ("B", None)]:
        r = got[key]
        assert all(getattr(r, m) is None for m in daily.MEASURES)
    # The undated close of B (3.0) is the previous close of its first dated row.
    assert got[("B", dt.date(2022, 3, 1))].pct_change_closing_price == 50.0


def test_null_and_zero_close(spark):
    rows = [line("A", "2022-03-01", "08:00", 5.0), line("A", "2022-03-01", "09:00", None),
            line("A", "2022-03-02", "08:00", 4.0),
            line("B", "2022-03-01", "08:00", 0.0), line("B", "2022-03-02", "08:00", 2.0)]
    got = {(r.isin, r.date): r for r in summary_of(spark, rows).collect()}
    assert got[("A", dt.date(2022, 3, 1))].closing_price is None
    assert got[("A", dt.date(2022, 3, 1))].pct_change_closing_price is None
    assert got[("A", dt.date(2022, 3, 2))].pct_change_closing_price == 0.0
    assert got[("B", dt.date(2022, 3, 1))].pct_change_closing_price is None
    assert got[("B", dt.date(2022, 3, 2))].pct_change_closing_price == 100.0


def test_low_open_close_high_law(spark):
    rows = [line(f"S{i % 7}", f"2022-03-{1 + i % 9:02d}", f"{8 + i % 9}:{i % 60:02d}",
                 float(1 + (i * 37) % 101), i) for i in range(400)]
    bad = summary_of(spark, rows).where(
        (F.col("min_price") > F.col("opening_price")) | (F.col("min_price") > F.col("closing_price"))
        | (F.col("max_price") < F.col("opening_price")) | (F.col("max_price") < F.col("closing_price")))
    assert bad.count() == 0


def test_not_null_check(spark):
    assert staging.check_not_null(staged_of(spark, GOLDEN))
    rows = GOLDEN + [line(None, "2022-03-01", "08:00", 1.0)]
    assert not staging.check_not_null(staged_of(spark, rows))


def test_correlation_null_for_constant_or_single_point(spark):
    one = daily.month_slice(summary_of(spark, [line("A", "2022-03-01", "08:00", 1.0)]), "2022-03")
    card = dashboard_cards(one, "2022-03").collect()[0]
    assert card.corr_volume_close is None and card.corr_low_high is None
    const = daily.month_slice(summary_of(spark, [line("A", "2022-03-01", "08:00", 1.0, 5),
                                                 line("B", "2022-03-01", "08:00", 2.0, 5)]),
                              "2022-03")
    assert dashboard_cards(const, "2022-03").collect()[0].corr_volume_close is None


def test_columns(spark):
    assert bars.parse_bars(lines_df(spark, GOLDEN)).columns == BAR_COLUMNS + ["load_date",
                                                                             "source_file"]
    assert summary_of(spark, GOLDEN).columns == ["isin", "date", "opening_price",
                                                "closing_price", "min_price", "max_price",
                                                "pct_change_closing_price", "traded_volume"]

"""Laws of the load jobs on small drops built by the tests."""

import datetime as dt

import pytest
from marketbars.plans import jobs
from marketbars.session import scratch_dir
from marketbars.sources.drop import LandedDrop
from marketbars.sources.warehouse import Warehouse
from tests.test_bars_and_summary import LINE_SCHEMA, line

D1, D2, D3 = dt.date(2022, 3, 1), dt.date(2022, 3, 2), dt.date(2022, 3, 4)


def make_drop(spark, rows, extra_objects=()):
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    files = sorted({r[-1] for r in rows} | set(extra_objects))
    listing = spark.createDataFrame(
        [(p, 100, dt.datetime(2022, 3, 10)) for p in files],
        "path string, size_bytes long, modified_at timestamp")
    return LandedDrop(lines, listing)


def rows_for_days():
    # Invented bars over three days; the 2022-03-04 file also corrects 2022-03-01.
    return [line("A", "2022-03-01", "08:00", 10.0, 5, file="2022-03-01/a.csv"),
            line("A", "2022-03-01", "16:00", 11.0, 5, file="2022-03-01/a.csv"),
            line("B", "2022-03-01", "08:00", 3.0, 1, file="2022-03-01/b.csv"),
            line("A", "2022-03-02", "08:00", 12.0, 5, file="2022-03-02/a.csv"),
            line("A", "2022-03-02", "9:xx", 12.0, 5, file="2022-03-02/a.csv"),
            line("A", "2022-03-04", "08:00", 13.0, 5, file="2022-03-04/a.csv"),
            line("A", "2022-03-01", "16:00", 11.5, 9, file="2022-03-04/corrections.csv")]


def warehouse(spark, name):
    return Warehouse(spark, scratch_dir(spark, name))


def summary_rows(df):
    return sorted(tuple(r) for r in df.select("isin", "date", "opening_price", "closing_price",
                                              "pct_change_closing_price", "traded_volume")
                  .collect())


def test_load_day_statuses_and_rerun(spark):
    drop = make_drop(spark, rows_for_days(), ["2022-03-03/notes.txt"])
    wh = warehouse(spark, "t-load")
    first = jobs.load_day(wh, drop, D1)
    assert (first.status, first.n_files, first.n_rows) == ("loaded", 2, 3)
    assert jobs.load_day(wh, drop, D1).status == "already_loaded"
    assert jobs.load_day(wh, drop, dt.date(2022, 3, 3)).status == "no_data"
    second = jobs.load_day(wh, drop, D2)
    assert (second.status, second.n_rows) == ("loaded", 1)
    assert wh.ledger().count() == 2
    assert spark.read.parquet(wh.path("rejects")).count() == 1


def test_check_failure_keeps_summary_and_ledger(spark):
    rows = rows_for_days() + [line(None, "2022-03-02", "08:00", 1.0, file="2022-03-02/n.csv")]
    drop = make_drop(spark, rows)
    wh = warehouse(spark, "t-fail")
    jobs.load_day(wh, drop, D1)
    before = summary_rows(wh.summary())
    result = jobs.load_day(wh, drop, D2)
    assert result.status == "check_failed"
    assert summary_rows(wh.summary()) == before
    assert [r.load_date for r in wh.ledger().collect()] == [D1]
    days = [(D2, "2022-03"), (D3, "2022-03")]
    out = jobs.backfill(wh, drop, days)
    assert [r[2] for r in out] == ["check_failed", "not_attempted"]


def test_backfill_second_run_and_ledger(spark):
    drop = make_drop(spark, rows_for_days())
    wh = warehouse(spark, "t-backfill")
    days = [(dt.date(2022, 3, d), "2022-03") for d in range(1, 6)]
    first = jobs.backfill(wh, drop, days)
    assert [r[2] for r in first] == ["loaded", "loaded", "no_data", "loaded", "no_data"]
    assert wh.ledger().count() == 3
    second = jobs.backfill(wh, drop, days)
    assert {r[2] for r in second} == {"already_loaded", "no_data"}
    assert wh.ledger().count() == 3


def test_loading_in_any_order_equals_one_backfill(spark):
    drop = make_drop(spark, rows_for_days())
    forward, backward = warehouse(spark, "t-fwd"), warehouse(spark, "t-bwd")
    jobs.backfill(forward, drop, [(d, "2022-03") for d in (D1, D2, D3)])
    jobs.backfill(backward, drop, [(d, "2022-03") for d in (D3, D2, D1)])
    assert summary_rows(forward.summary()) == summary_rows(backward.summary())


def test_interrupted_backfill_is_repaired_by_rerun(spark):
    drop = make_drop(spark, rows_for_days())
    days = [(d, "2022-03") for d in (D1, D2, D3)]
    clean = warehouse(spark, "t-clean")
    jobs.backfill(clean, drop, days)
    wh = warehouse(spark, "t-crash")

    class Stop(RuntimeError):
        pass

    def crash(day):
        if day == D2:
            raise Stop()

    with pytest.raises(Stop):
        jobs.backfill(wh, drop, days, after_append=crash)
    assert [r.load_date for r in wh.ledger().collect()] == [D1]
    second = jobs.backfill(wh, drop, days)
    assert [r[2] for r in second] == ["already_loaded", "loaded", "loaded"]
    raw = {r.load_date: r.raw_rows for r in wh.raw_rows_by_day().collect()}
    assert raw[D2] == 2 * second[1][4]
    assert summary_rows(wh.summary()) == summary_rows(clean.summary())


def test_request_validation(spark):
    requests = spark.createDataFrame(
        [("ok.json", None, ["2024-02", "2024-02"]), ("bad.json", None, ["2022-03", "2022-3"]),
         ("null.json", None, ["2022-03", None]), ("empty.json", None, [])],
        "request_file string, submitted_at timestamp, load_date array<string>")
    days = jobs.request_days(requests, "ok.json")
    assert len(days) == 29 and days[0] == (dt.date(2024, 2, 1), "2024-02")
    for name in ("bad.json", "null.json"):
        with pytest.raises(jobs.InvalidRequest):
            jobs.request_days(requests, name)
    assert jobs.request_days(requests, "empty.json") == []


def test_incremental_refresh_equals_full(spark):
    rows = rows_for_days() + [line(None, "2022-03-02", "08:00", 1.0, file="2022-03-02/n.csv"),
                              line(None, "2022-03-02", "08:00", 2.0, 9,
                                   file="2022-03-04/fix.csv")]
    drop = make_drop(spark, rows)
    days = [(d, "2022-03") for d in (D1, D2, D3)]
    full, fast = warehouse(spark, "t-full"), warehouse(spark, "t-incremental")
    full_status = jobs.backfill(full, drop, days)
    fast_status = jobs.backfill(fast, drop, days, incremental=True)
    assert full_status == fast_status
    assert sorted(map(tuple, full.staged().collect())) == sorted(map(tuple, fast.staged().collect()))
    assert summary_rows(full.summary()) == summary_rows(fast.summary())
    clean = [(d, "2022-03") for d in (D1, D3)]
    full2, fast2 = warehouse(spark, "t-full2"), warehouse(spark, "t-incremental2")
    clean_drop = make_drop(spark, rows_for_days())
    jobs.backfill(full2, clean_drop, clean)
    jobs.backfill(fast2, clean_drop, clean, incremental=True)
    assert summary_rows(full2.summary()) == summary_rows(fast2.summary())


def test_merge_deletes_groups_that_lost_their_last_bar(spark):
    # The correction spells the ISIN in lower case and wins its key.
    rows = [line("XA", "2022-03-01", "08:00", 10.0, 5, file="2022-03-01/a.csv"),
            line("XB", "2022-03-01", "08:00", 10.0, 5, file="2022-03-01/a.csv"),
            line("xa", "2022-03-01", "08:00", 11.0, 5, file="2022-03-02/corrections.csv")]
    days = [(D1, "2022-03"), (D2, "2022-03")]
    full, merged = warehouse(spark, "t-case-full"), warehouse(spark, "t-case-merged")
    jobs.backfill(full, make_drop(spark, rows), days)
    jobs.backfill(merged, make_drop(spark, rows), days, incremental=True)
    assert summary_rows(merged.summary()) == summary_rows(full.summary())


def test_replay_goes_on_after_a_failed_check(spark):
    # Made up: the bar without ISIN loses its key to a later one that has an empty text.
    rows = rows_for_days() + [line(None, "2022-03-02", "08:00", 1.0, 1, file="2022-03-02/n.csv"),
                              line("", "2022-03-02", "08:00", 1.0, 9, file="2022-03-04/fix.csv")]
    wh, full = warehouse(spark, "t-replay"), warehouse(spark, "t-replay-full")
    out = jobs.replay(wh, make_drop(spark, rows))
    assert [(r.load_date, r.status) for r in out] == [(D1, "loaded"), (D2, "check_failed"), (D3, "loaded")]
    jobs.append_day(full, make_drop(spark, rows).lines())
    assert jobs.refresh_models(full) and summary_rows(wh.summary()) == summary_rows(full.summary())

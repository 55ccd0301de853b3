"""Late files, withdrawn days, audits and request queues on small drops made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.plans import corrections, jobs
from marketbars.session import scratch_dir
from marketbars.sources.control_files import append_ledger_csv, read_ledger_csv
from marketbars.sources.drop import LandedDrop
from marketbars.sources.warehouse import Warehouse
from tests.test_bars_and_summary import line
from tests.test_load_jobs import D1, D2, D3, make_drop, rows_for_days, summary_rows, warehouse

LATE = [line("A", "2022-03-01", "16:00", 11.7, 99, file="2022-03-01/late.csv"),
        line("C", "2022-03-01", "9:xx", 1.0, 1, file="2022-03-01/late.csv")]


def drop_with_late_file(spark, rows):
    """The files of ``LATE`` are written long after every load of the test."""
    drop = make_drop(spark, rows + LATE, ["2022-03-02/header_only.csv"])
    late = F.col("path").isin("2022-03-01/late.csv", "2022-03-02/header_only.csv")
    listing = drop.listing().withColumn("modified_at", F.when(late, F.lit(dt.datetime(2100, 1, 1))).otherwise(F.col("modified_at")))
    return LandedDrop(drop.lines(), listing)


def test_late_files_are_loaded_exactly_once(spark):
    wh, full = warehouse(spark, "t-late"), warehouse(spark, "t-late-full")
    jobs.backfill(wh, make_drop(spark, rows_for_days()), [(D1, "2022-03"), (D2, "2022-03")])
    drop = drop_with_late_file(spark, rows_for_days())
    changes = {(r.isin, r.date): r.action for r in corrections.load_late_files(wh, drop).collect()}
    assert changes == {("A", D1): "update", ("A", D2): "update"}
    assert {r.path for r in wh.file_ledger().collect()} == {"2022-03-01/late.csv", "2022-03-02/header_only.csv"}
    assert spark.read.parquet(wh.path("rejects")).where("isin = 'C'").count() == 1
    before = wh.raw().count()
    assert corrections.load_late_files(wh, drop) is None and wh.raw().count() == before
    jobs.append_day(full, drop.lines([D1, D2]))
    jobs.refresh_models(full)
    assert summary_rows(wh.summary()) == summary_rows(full.summary())


def test_late_files_that_fail_the_check_stay_late(spark):
    wh = warehouse(spark, "t-late-fail")
    jobs.backfill(wh, make_drop(spark, rows_for_days()), [(D1, "2022-03")])
    before = summary_rows(wh.summary())
    LATE.append(line(None, "2022-03-01", "10:00", 1.0, 1, file="2022-03-01/late.csv"))
    try:
        assert corrections.load_late_files(wh, drop_with_late_file(spark, rows_for_days())) is None
    finally:
        LATE.pop()
    assert summary_rows(wh.summary()) == before and wh.file_ledger().count() == 0


def test_withdrawing_a_day_and_appending_it_again(spark):
    drop, wh = make_drop(spark, rows_for_days()), warehouse(spark, "t-withdraw")
    jobs.backfill(wh, drop, [(d, "2022-03") for d in (D1, D2, D3)])
    before, raw = summary_rows(wh.summary()), sorted(map(str, wh.raw().collect()))
    found = {(r.isin, r.date): r for r in corrections.withdraw_day(wh, D3).collect()}
    # The day's file also corrected the first day, which changes the second one's comparison.
    assert {k: r.action for k, r in found.items()} == {("A", D1): "update", ("A", D2): "update", ("A", D3): "delete"}
    assert found["A", D3].closing_price is None and found["A", D3].month == dt.date(2022, 3, 1)
    assert wh.loaded_days() == {D1, D2} and wh.raw().where("load_date = '2022-03-04'").count() == 0
    assert corrections.withdraw_day(wh, D3) is None
    assert jobs.load_day(wh, drop, D3).status == "loaded"
    assert summary_rows(wh.summary()) == before and sorted(map(str, wh.raw().collect())) == raw


def test_nothing_is_withdrawn_if_the_check_would_fail(spark):
    # Made up: a bar without ISIN is hidden only by a later one with an empty text.
    rows = rows_for_days() + [line(None, "2022-03-02", "08:00", 1.0, 1, file="2022-03-02/n.csv"),
                              line("", "2022-03-02", "08:00", 1.0, 9, file="2022-03-04/fix.csv")]
    wh = warehouse(spark, "t-withdraw-fail")
    jobs.replay(wh, make_drop(spark, rows))
    wh.mark_loaded(D2)
    n, before = wh.raw().count(), summary_rows(wh.summary())
    assert corrections.withdraw_day(wh, D3) is None
    assert wh.raw().count() == n and summary_rows(wh.summary()) == before and D3 in wh.loaded_days()


def test_audit_finds_a_damaged_merge(spark):
    drop, wh = make_drop(spark, rows_for_days()), warehouse(spark, "t-audit")
    jobs.backfill(wh, drop, [(D1, "2022-03"), (D2, "2022-03")])
    assert [tuple(r)[1:] for r in jobs.audit_summary(wh, wh.summary()).collect()] == [(3, 3, 0, 0, 0)]
    context = jobs.LoadContext.of(wh, drop, [D3])
    context.models_current = True
    damaged = wh.summary().where("isin <> 'B'").withColumn("max_price", F.lit(99.0)).checkpoint()
    assert [tuple(r)[1:] for r in jobs.audit_summary(wh, damaged).collect()] == [(2, 3, 1, 0, 2)]
    wh.replace_summary(damaged)
    with pytest.raises(jobs.SummaryMismatch, match="2022-03-01"):
        jobs.load_day(wh, drop, D3, context=context, incremental=True, check_merge=True)
    assert D3 not in wh.loaded_days()


def test_queue_uses_and_extends_the_ledger_file(spark):
    ledger = scratch_dir(spark, "ledger") + "/datasets.csv"
    append_ledger_csv(spark.createDataFrame([(D1, dt.datetime(2022, 3, 10))], "load_date date, last_modified_date timestamp"), ledger)
    wh = Warehouse(spark, scratch_dir(spark, "t-queue"), ledger_file=ledger)
    at = dt.datetime(2022, 5, 1)
    requests = spark.createDataFrame(
        [("last.json", None, ["2022-03"]), ("b.json", at, ["2022-03"]), ("a.json", at, ["2022-3"]), ("none.json", at, None)],
        "request_file string, submitted_at timestamp, load_date array<string>")
    out = jobs.run_queue(wh, make_drop(spark, rows_for_days()), requests)
    assert out == [("a.json", 1, "invalid", 0, 0), ("b.json", 2, "done", 2, 3), ("none.json", 3, "done", 0, 0), ("last.json", 4, "done", 0, 0)]
    assert sorted(r.load_date for r in read_ledger_csv(spark, ledger).collect()) == [D1, D2, D3]

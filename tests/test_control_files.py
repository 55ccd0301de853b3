"""Ledger CSV and JSON backfill requests."""

import datetime as dt
import json

from marketbars.operators.loads import calendar_days, request_month_check
from marketbars.sources.control_files import (append_ledger_csv, read_ledger_csv,
                                              read_requests_json)


def test_ledger_csv_round_trip(spark, tmp_path):
    path = str(tmp_path / "ledger")
    assert read_ledger_csv(spark, path).count() == 0
    rows = spark.createDataFrame([(dt.date(2022, 3, 1), dt.datetime(2022, 3, 2, 6, 5, 4))],
                                 "load_date date, last_modified_date timestamp")
    append_ledger_csv(rows, path)
    append_ledger_csv(rows, path)
    got = read_ledger_csv(spark, path).collect()
    assert [(r.load_date, r.last_modified_date) for r in got] == [
        (dt.date(2022, 3, 1), dt.datetime(2022, 3, 2, 6, 5, 4))] * 2


def test_requests_json(spark, tmp_path):
    folder = tmp_path / "requests"
    folder.mkdir()
    (folder / "history_2022_03.json").write_text(json.dumps({"load_date": ["2022-03"]}, indent=2))
    (folder / "mixed.json").write_text(json.dumps({"load_date": ["2022-02", "2022-3", None]}))
    requests = read_requests_json(spark, str(folder))
    days = calendar_days(requests).groupBy("request_file").count().collect()
    assert {r.request_file: r["count"] for r in days} == {"history_2022_03.json": 31,
                                                          "mixed.json": 28}
    checks = {(r.request_file, r.position): r.valid
              for r in request_month_check(requests).collect()}
    assert checks[("mixed.json", 2)] is False and checks[("mixed.json", 3)] is False


def test_ledger_entry_and_combine(spark):
    from marketbars.operators.bars import combine
    from marketbars.operators.loads import ledger_entry
    ledger = spark.createDataFrame(
        [(dt.date(2022, 3, 1), dt.datetime(2022, 3, 2, 7)), (dt.date(2022, 3, 1),
                                                             dt.datetime(2022, 3, 2, 6)),
         (dt.date(2022, 3, 2), dt.datetime(2022, 3, 3, 6))],
        "load_date date, last_modified_date timestamp")
    (first,) = ledger_entry(ledger, "2022-03-01").collect()
    assert first.last_modified_date == dt.datetime(2022, 3, 2, 6)
    assert ledger_entry(ledger, "2022-03-05").count() == 0
    assert combine([ledger, ledger.select("last_modified_date", "load_date")]).count() == 6

"""Jobs over all bars move and keep no more of them than their results need."""

import pytest
from pyspark.sql import functions as F

from marketbars.operators import bars, daily, quality, staging
from marketbars.plans import corrections, jobs
from marketbars.sources.warehouse import _compact
from tests.test_bars_and_summary import LINE_SCHEMA, line
from tests.test_load_jobs import D1, D2, make_drop, rows_for_days, warehouse


@pytest.fixture
def narrow_checkpoints(spark, monkeypatch):
    """Checkpoints are not compressed, so bars with all their texts must not go there."""
    kind = type(spark.range(1))
    checkpoint = kind.checkpoint

    def checked(df, *args, **kwargs):
        assert "securitydesc" not in df.columns
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", checked)


def test_withdrawal_keeps_no_uncompressed_bars(spark, narrow_checkpoints):
    wh, drop = warehouse(spark, "t-narrow"), make_drop(spark, rows_for_days())
    jobs.backfill(wh, drop, [(D1, "2022-03"), (D2, "2022-03")])
    found = corrections.withdraw_day(wh, D2)
    assert [(r.isin, r.date, r.action) for r in found.collect()] == [("A", D2, "delete")]


def test_summary_moves_neither_texts_nor_hashes(spark):
    # Invented bars that differ in letter case, prices and texts under one key.
    rows = [line("A", "2022-03-01", "08:00", 10.0, 5), line("a", "2022-03-01", "08:00", 9.0, 5),
            line("A", "2022-03-01", "09:00", 11.0, None), line(None, "2022-03-01", "08:00", 1.0), line("", "2022-03-01", "08:00", 1.0)]
    keyed = bars.keyed_bars(bars.parse_bars(spark.createDataFrame(rows, LINE_SCHEMA)))
    few = staging.stage_bars(keyed, columns=daily.INPUT_COLUMNS)
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    assert "sha1" not in plan
    assert "securitydesc" not in plan.split("LogicalRDD")[0]
    all_columns = staging.stage_bars(keyed)
    assert sorted(map(str, few.collect())) == sorted(map(str, all_columns.select(*few.columns).collect()))
    assert all_columns.select("key").distinct().count() == 3
    assert not staging.would_pass(keyed.where(F.col("isin").isNull())) and staging.would_pass(keyed.where("isin = 'A'"))


def test_duplicate_summary_moves_no_hashes(spark):
    # Invented bars: a repeat, a key in two letter cases and a bar without an ISIN.
    rows = [line("A", "2022-03-01", "08:00", 10.0), line("A", "2022-03-01", "08:00", 10.0), line("a", "2022-03-01", "08:00", 10.0),
            line(None, "2022-03-01", "08:00", 1.0), line("", "2022-03-01", "08:00", 1.0), line("B", None, None, 1.0)]
    found = quality.duplicate_summary(bars.keyed_bars(bars.parse_bars(spark.createDataFrame(rows, LINE_SCHEMA))))
    assert "sha1" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r)[1:] for r in found.collect()] == [(6, 3, 1, 2)]


def test_rebuild_moves_neighbouring_bars_together(spark):
    # Invented bars: two letter cases of one key, a repeat, and bars without ISIN or date.
    rows = [line("A", "2022-03-01", "08:00", 10.0, 5), line("a", "2022-03-01", "08:00", 9.0, 6), line("A", "2022-03-01", "09:00", 11.0),
            line("A", "2022-03-01", "09:00", 11.0), line(None, "2022-03-01", "08:00", 1.0), line("B", None, "08:00", 1.0)]
    keyed = bars.keyed_bars(bars.parse_bars(spark.createDataFrame(rows, LINE_SCHEMA)))
    staged = staging.stage_bars(keyed, in_order=True)
    plan = staged._jdf.queryExecution().executedPlan().toString()
    exchanges = [part for part in plan.splitlines() if "Exchange" in part]
    assert len(exchanges) == 1 and "time" not in exchanges[0]
    assert sorted(map(str, staged.collect())) == sorted(map(str, staging.stage_bars(keyed).collect()))
    assert staged.count() == 4


def test_raw_rows_are_ordered_before_they_are_moved(spark):
    lines = spark.createDataFrame(rows_for_days(), LINE_SCHEMA)
    plan = _compact(bars.keyed_bars(bars.parse_bars(lines)))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan.split("Exchange")[0] and "Sort [" in plan.split("Exchange")[1]

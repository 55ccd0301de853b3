"""Physical plans keep the shape the design relies on."""

import datetime as dt

from pyspark.sql import functions as F

from marketbars.plans import jobs, models
from marketbars.session import scratch_dir
from marketbars.sources.warehouse import Warehouse
from tests.helpers import tables_dir
from tests.test_load_jobs import make_drop, rows_for_days


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_has_no_join_and_no_python(spark):
    text = plan_text(models.daily_summary(spark, tables_dir("sf0.001")))
    assert "Join" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "WindowGroupLimit" in text
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_staging_limits_before_the_shuffle(spark):
    text = plan_text(models.stage_bars(spark, tables_dir("sf0.001")))
    assert "Partial" in text and "WindowGroupLimit" in text


def test_month_reads_prune_summary_partitions(spark):
    wh = Warehouse(spark, scratch_dir(spark, "plan"))
    drop = make_drop(spark, rows_for_days())
    jobs.backfill(wh, drop, [(dt.date(2022, 3, 1), "2022-03"), (dt.date(2022, 3, 2), "2022-03")])
    df = wh.summary().where(F.col("month") == F.lit("2022-03-01").cast("date"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in text


def test_scan_reads_only_needed_columns(spark):
    from marketbars.plans import profiling
    text = plan_text(profiling.distinct_times(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<time:string>" in text


def test_reports_read_one_month_of_the_written_summary(spark):
    from marketbars.operators import daily, reports
    wh = Warehouse(spark, scratch_dir(spark, "plan-report"))
    drop = make_drop(spark, rows_for_days())
    jobs.backfill(wh, drop, [(dt.date(2022, 3, d), "2022-03") for d in (1, 2, 4)])
    month = reports.month_of_summary(wh.summary(), "2022-03")
    assert "PartitionFilters: [isnotnull(month" in month._jdf.queryExecution().executedPlan() \
        .toString()
    from_tables = daily.month_slice(wh.summary().drop("month"), "2022-03")
    assert sorted(map(tuple, reports.change_trend(month).collect())) == sorted(
        map(tuple, reports.change_trend(from_tables).collect()))

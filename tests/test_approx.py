"""Approximate queries stay within their stated error against exact answers."""

import math

import pytest

from marketbars.plans import models, quality, reports
from marketbars.plans.sql_parts import PARSED_CTE
from tests.helpers import run_duckdb, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimate_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    sql = "WITH" + PARSED_CTE + """
        SELECT date, count(DISTINCT isin) FROM parsed WHERE date IS NOT NULL GROUP BY date"""
    _, exact = run_duckdb(sql, folder)
    exact = dict(exact)
    est = {r.date: r.est_isin for r in quality.approx_distinct_securities(spark, folder).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_quantiles_within_rank_error(spark, scale):
    folder = tables_dir(scale)
    values = {}
    for r in models.daily_summary(spark, folder).collect():
        if r.date is not None and r.pct_change_closing_price is not None:
            values.setdefault(r.date, []).append(r.pct_change_closing_price)
    got = {r.date: r for r in reports.approx_change_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[day].n_values == n
        for q, v in ((0.1, got[day].p10), (0.5, got[day].p50), (0.9, got[day].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (day, q, v, target)


def test_profile_report_sections(spark):
    from marketbars.plans import profiling
    folder = tables_dir("sf0.001")
    rows = profiling.profile_drop(spark, folder).collect()
    sections = {r.section for r in rows}
    assert sections == {"shape", "column", "frequency", "distinct", "time", "preview", "key"}
    shape = {r.item: r.number for r in rows if r.section == "shape"}
    assert shape["n_rows"] == profiling.table_shape(spark, folder).collect()[0].n_rows
    assert shape["n_columns"] == 14
    assert len([r for r in rows if r.section == "column"]) == 14
    assert len([r for r in rows if r.section == "preview"]) == 5
    (key,) = [r.value for r in rows if r.section == "key"]
    assert len(key) == 40

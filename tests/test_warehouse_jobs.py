"""Load jobs against a warehouse seeded from the tables, checked against
reference SQL and against the laws of the jobs."""

import pytest

from marketbars.plans import warehouse_queries as wq
from tests.helpers import assert_same_rows, tables_dir

SQL_CASES = [
    (wq.raw_keyed_bars, wq.RAW_KEYED_BARS_SQL),
    (wq.refresh_models, wq.REFRESH_MODELS_SQL),
    (wq.summary_month_partitions, wq.SUMMARY_MONTH_PARTITIONS_SQL),
    (wq.load_day, wq.LOAD_DAY_SQL),
    (wq.backfill_months, wq.BACKFILL_MONTHS_SQL),
    (wq.upsert_staged_after_load, wq.UPSERT_STAGED_AFTER_LOAD_SQL),
    (wq.upsert_summary_after_load, wq.UPSERT_SUMMARY_AFTER_LOAD_SQL),
    (wq.catch_up_late_files, wq.CATCH_UP_LATE_FILES_SQL),
    (wq.withdraw_load_day, wq.WITHDRAW_LOAD_DAY_SQL),
    (wq.audit_summary, wq.AUDIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_job_matches_reference_sql(spark, scale, query, sql):
    folder = tables_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)

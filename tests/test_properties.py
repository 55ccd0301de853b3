"""Property tests: random small drops give the same staging and summary as the
reference SQL, and the summary's laws hold."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketbars.plans import models
from tests.helpers import assert_same_rows

ISINS = ["XS0000000001", "xs0000000001", "XS0000000002", "XS0000000002 ", None, ""]
DATES = ["2022-02-28", "2022-03-01", "2022-03-02", "2022-03-31", "2022-04-01", None,
         "2022-02-30", "2022-3-1"]
TIMES = ["8:00", "08:00", "08:01", "9:30", "16:29", "23:59", None, "24:00", "9h30"]
PRICES = [None, 0.0, 1.0, 1.5, 2.0, 7.25, 10.0]
VOLUMES = [None, 0, 1, 5, 5, 100]
FILES = ["2022-03-01/a.csv", "2022-03-02/b.csv", "2022-03-02/corrections_a.csv"]

line = st.tuples(st.sampled_from(ISINS), st.sampled_from(["AAA", "NA", None]),
                 st.sampled_from(["ALPHA", "ALPHA, AG"]), st.sampled_from(["Share", "ETF"]),
                 st.sampled_from(["EUR", "EUR "]), st.sampled_from([1, 2, None]),
                 st.sampled_from(DATES), st.sampled_from(TIMES), st.sampled_from(PRICES),
                 st.sampled_from(PRICES), st.sampled_from(PRICES), st.sampled_from(PRICES),
                 st.sampled_from(VOLUMES), st.sampled_from([1, None]), st.sampled_from(FILES))
COLUMNS = ["isin", "mnemonic", "securitydesc", "securitytype", "currency", "securityid", "date",
           "time", "startprice", "maxprice", "minprice", "endprice", "tradedvolume",
           "numberoftrades", "source_file"]
TYPES = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.string()] + [pa.float64()] * 4 + [
    pa.int64(), pa.int64(), pa.string()]


def write_lines(rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrays = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(TYPES)]
    pq.write_table(pa.Table.from_arrays(arrays, names=COLUMNS),
                   os.path.join(folder, "minute_bars.parquet"))
    return folder


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(line, min_size=1, max_size=40))
def test_summary_and_staging_match_reference_sql(spark, rows):
    # Repeat some lines as a resent file would.
    rows = rows + [r[:-1] + ("2022-03-03/resend.csv",) for r in rows[: len(rows) // 3]]
    folder = write_lines(rows)
    assert_same_rows(models.stage_bars(spark, folder), models.STAGE_BARS_SQL, folder)
    summary = models.daily_summary(spark, folder)
    assert_same_rows(summary, models.DAILY_SUMMARY_SQL, folder)
    bad = summary.where((F.col("min_price") > F.col("opening_price"))
                        | (F.col("max_price") < F.col("closing_price")))
    assert bad.count() == 0
    staged_total = models.stage_bars(spark, folder).where(
        F.col("isin").isNotNull() & F.col("date").isNotNull()).agg(F.sum("tradedvolume"))
    assert staged_total.collect()[0][0] == summary.agg(F.sum("traded_volume")).collect()[0][0]

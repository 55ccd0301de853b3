"""Approximate aggregates for wide scans: sketches instead of exact distinct
counts and sorts.  Both merge partial sketches across tasks, so a heavy date
never has to be gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.1, 0.5, 0.9)


def approx_distinct_securities(parsed: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL ISIN texts per trading date."""
    return (parsed.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.approx_count_distinct("isin", DISTINCT_RSD).alias("est_isin")))


def approx_change_quantiles(summary: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the daily change per date."""
    q = F.percentile_approx("pct_change_closing_price", list(QUANTILES), QUANTILE_ACCURACY)
    return (summary.where(F.col("date").isNotNull()
                          & F.col("pct_change_closing_price").isNotNull())
            .groupBy("date")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_values"))
            .select("date", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"), "n_values"))

"""The distinct-URL estimate against the exact count, group by group."""

import os

from pyspark.sql import functions as F

from jobsift.operators import monitoring
from jobsift.sources.tables import Tables
from tests.conftest import data_root


def test_estimates_within_five_percent_and_groups_exact(spark):
    records = Tables(spark, os.path.join(data_root(), "sf0.1")).offer_batches
    est = monitoring.approx_distinct_urls(records)
    url = F.when(F.col("url").isNotNull() & (F.col("url") != ""), F.col("url"))
    exact = records.groupBy("run_date", "source_name").agg(F.count_distinct(url).alias("n"))
    joined = est.join(exact, [est.run_date == exact.run_date,
                              est.source_name.eqNullSafe(exact.source_name)], "full_outer")
    rows = joined.collect()
    assert rows and all(r["approx_urls"] is not None and r["n"] is not None for r in rows)
    for r in rows:
        assert abs(r["approx_urls"] - r["n"]) <= 0.05 * r["n"]

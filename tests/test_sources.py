"""Table scans and SQL over registered views."""

import os

from jobsift.sources.tables import Tables, run_query, scan_pages
from tests.conftest import data_root


def test_run_query_renames_columns_by_position(spark):
    base = os.path.join(data_root(), "sf0.01")
    Tables(spark, base).positions.createOrReplaceTempView("positions")
    df = run_query(spark, "SELECT position_id, url FROM positions WHERE url IS NOT NULL",
                   ["id", "link"])
    assert df.columns == ["id", "link"]
    assert df.count() == Tables(spark, base).positions.count()


def test_scan_pages_uses_the_declared_schema(spark):
    path = os.path.join(data_root(), "sf0.01", "captured_pages.parquet")
    pages = scan_pages(spark, path)
    assert pages.columns == ["page_id", "url", "source_name", "kind", "fetched_at", "html"]
    assert pages.where("kind = 'listing'").count() > 0

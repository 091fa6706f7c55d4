"""Cards found by the HTML tree against a plain count of card openings in the raw pages."""

import os
import re

from pyspark.sql import functions as F

from jobsift.operators import extract
from jobsift.sources.tables import Tables
from tests.conftest import data_root

OPENERS = {
    "techjobs": re.compile(r'<div item="\[object Object\]"'),
    "stellenweb": re.compile(r'<div class="[^"]*\bres-urswt\b[^"]*"'),
    "findwork": re.compile(r'<div class="[^"]*\bjob_seen_beacon\b[^"]*"'),
}


def test_card_counts_match_raw_markup(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    extract.prepare_page_tasks(spark)
    pages = t.captured_pages
    cards = {(r["listing_page_id"]): r["n"] for r in extract.explode_listing_cards(pages)
             .groupBy("listing_page_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    listings = pages.where((F.col("kind") == "listing") & F.col("source_name").isin(*OPENERS))
    checked = 0
    for row in listings.select("page_id", "source_name", "html").toLocalIterator():
        expected = len(OPENERS[row["source_name"]].findall(row["html"]))
        assert cards.get(row["page_id"], 0) == expected, row["page_id"]
        checked += 1
    assert checked > 0


def test_embedded_documents_parse_where_python_json_does(spark):
    import json
    t = Tables(spark, os.path.join(data_root(), "odd"))
    docs = extract.with_document(t.captured_pages.select("page_id", "html"))
    for row in docs.select("page_id", "json", F.col("doc").isNotNull().alias("ok")).toLocalIterator():
        if row["json"] is None:
            assert not row["ok"]
            continue
        try:
            json.loads(row["json"])
            valid = True
        except ValueError:
            valid = False
        assert row["ok"] == valid, row["page_id"]

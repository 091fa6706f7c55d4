"""Running a cleaning or merging step twice gives what running it once gives."""

import os

from jobsift.operators import clean, dedup, scores
from jobsift.sources.tables import Tables
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def test_tagging_dedupe_and_score_import_are_idempotent(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    once = clean.tag_keywords(t.positions)
    assert_same_rows(spark_rows(clean.tag_keywords(once)), spark_rows(once))
    kept = dedup.drop_duplicates(t.positions)
    assert_same_rows(spark_rows(dedup.drop_duplicates(kept)), spark_rows(kept))
    rejected = scores.rejected_sheets(t.review_sheets, t.positions)
    merged = scores.merge_scores(t.assessed_scores, t.review_sheets, rejected)
    again = scores.merge_scores(merged, t.review_sheets, rejected)
    assert_same_rows(spark_rows(again), spark_rows(merged))

"""Upsert, quarantine and score import on small hand-made inputs (all values made up)."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators import scores

D0, D1 = dt.date(2024, 7, 20), dt.date(2024, 7, 21)
T1 = dt.datetime(2024, 7, 21, 9, 0)


def _stored(spark):
    rows = [(i, None, f"T{i}", "d", "{}", None, f"u/{c}", "src", None, None, D0, None, None,
             None, None, "Acme") for i, c in zip(range(1, 10), "abcdefghi")]
    return spark.createDataFrame(rows, schemas.POSITIONS)


def _rec(url, title, pos, at=T1):
    return (1, D1, "src", "l/1", pos, at, url, title, "desc", ["SQL"], None, None, None, None,
            None, None, "Beta")


def _sheet(spark, rows):
    cols = [None] * 15
    data = [(sid, D1, n, None if v is None else decimal.Decimal(v), pid, *cols)
            for sid, n, v, pid in rows]
    return spark.createDataFrame(data, schemas.REVIEW_SHEETS)


def test_score_import_overwrites_rounds_and_rejects_whole_sheets(spark):
    positions = _stored(spark)
    stored = spark.createDataFrame([(1, 5), (2, 4), (None, 1)], schemas.ASSESSED_SCORES)
    sheets = _sheet(spark, [
        (1, 2, None, 1), (1, 3, "2.5", 9), (1, 4, "-2.5", 3), (1, 5, "4.49", 4),
        (2, 2, "1", 2), (2, 3, "1", 2),          # repeats an id: rejected whole
        (3, 2, "3", 99),                          # unknown id: rejected whole
    ])
    rejected = scores.rejected_sheets(sheets, positions)
    assert sorted(tuple(r) for r in rejected.collect()) == \
        [(2, "repeated_position_id"), (3, "unknown_position_id")]
    got = sorted(tuple(r) for r in scores.merge_scores(stored, sheets, rejected).collect()
                 if r[0] is not None)
    assert got == [(1, None), (2, 4), (3, -3), (4, 4), (9, 3)]
    assert scores.merge_scores(stored, sheets, rejected).where(F.col("position_id").isNull()).count() == 1

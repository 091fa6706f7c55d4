"""Stored-state jobs: all-or-nothing refresh, idempotent ingest, rejections against a
row-by-row replay of the requests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jobsift import schemas, storage
from jobsift.operators import history
from jobsift.plans import refresh as plan
from jobsift.snapshots import Store
from jobsift.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.01"))


def test_refresh_fails_whole_on_ambiguous_company(spark, tables):
    store = Store(spark, storage.run_dir(spark, "atomic"))
    plan.refresh_layers(store, tables.positions, tables.translate_rules, tables.company_ratings,
                        tables.filter_rules)
    before = store.latest()
    norm = F.trim(F.lower("company_name"))
    matched = (tables.company_ratings.select(norm.alias("n"), "company_name")
               .join(tables.positions.select(norm.alias("n")), "n", "left_semi").first())
    assert matched is not None
    # a made-up second rating whose name differs only in case and padding
    clash = spark.createDataFrame([(999_999, f" {matched['company_name'].upper()} ", None, None,
                                    None, None)], schemas.COMPANY_RATINGS)
    companies = tables.company_ratings.unionByName(clash)
    with pytest.raises(Exception):
        plan.refresh_layers(store, tables.positions, tables.translate_rules, companies,
                            tables.filter_rules)
    assert store.latest() == before
    assert before.table("positions_silver").count() > 0


def _replay(sendouts, requests, scope):
    """Apply requests one at a time, as a person would by hand."""
    rows = [r.asDict() for r in sendouts]
    next_id = max(r["sendout_id"] for r in rows) + 1
    for req in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        p, day = req["position_id"], req["requested_at"].date()
        if p is None:
            continue
        just_closed = []
        for r in rows:
            if r["position_id"] == p and r["status_end_date"] is None and r["status"] is not None \
                    and r["status"] != "rejected":
                r["status_end_date"] = day
                just_closed.append(r)
        source = just_closed if scope == "just_closed" else \
            [r for r in rows if r["position_id"] == p and r["status_end_date"] is not None]
        for r in list(source):
            rows.append({"sendout_id": next_id, "position_id": p, "applied_date": r["applied_date"],
                         "status": "rejected", "status_start_date": r["status_end_date"],
                         "status_end_date": None, "hr_person": r["hr_person"],
                         "other_people": r["other_people"], "comments": req["comment"]})
            next_id += 1
    return rows


@pytest.mark.parametrize("scope", ["all_closed", "just_closed"])
def test_rejections_equal_a_replay(spark, scope):
    # made-up application history: a closed and an open status, a NULL status, a repeat request
    d = dt.date
    sendouts = spark.createDataFrame([
        (1000, 1, d(2024, 7, 1), "applied", d(2024, 7, 1), d(2024, 7, 5), "Ann", None, "c1"),
        (1001, 1, d(2024, 7, 1), "interview", d(2024, 7, 5), None, "Ann", "Bo", "c2"),
        (1002, 2, d(2024, 7, 2), None, d(2024, 7, 2), None, None, None, None),
        (1003, 3, d(2024, 7, 3), "rejected", d(2024, 7, 3), None, None, None, None),
        (1004, None, d(2024, 7, 3), "applied", d(2024, 7, 3), None, None, None, None),
    ], schemas.SENDOUTS)
    ts = dt.datetime
    requests = spark.createDataFrame([
        (1, 1, ts(2024, 7, 21, 9), "no"), (2, 1, ts(2024, 7, 22, 9), "again"),
        (3, 2, ts(2024, 7, 21, 9), None), (4, 9, ts(2024, 7, 21, 9), "unknown"),
        (5, None, ts(2024, 7, 21, 9), "none"),
    ], schemas.REJECTION_REQUESTS)
    got = history.transition_status(sendouts, requests, scope)
    want = _replay(sendouts.collect(), requests.collect(), scope)
    cols = [c for c in history.HISTORY_COLUMNS if c != "sendout_id"]
    assert_same_rows([tuple(r[c] for c in cols) for r in got.collect()],
                     [tuple(r[c] for c in cols) for r in want])
    ids = [r["sendout_id"] for r in got.collect()]
    assert len(set(ids)) == len(ids) and min(i for i in ids if i > 1004) > 1004
    if scope == "all_closed":
        assert got.where((F.col("position_id") == 1) & (F.col("status") == "rejected")).count() == 4

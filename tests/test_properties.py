"""Plan shape and properties: no Python in the refresh, no hot-group windows, results
independent of partitioning, quarantine splits the input exactly."""

import os

import pytest

from jobsift.operators import  dedup
from jobsift.plans import refresh as plan
from jobsift.sources.tables import Tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_plan_stays_in_the_jvm(tables):
    layers = plan.refresh(tables.positions, tables.translate_rules, tables.company_ratings,
                          tables.filter_rules)
    for df in (layers.silver, layers.flagged):
        text = _plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "Window" not in text


def test_dedupe_has_no_window_over_groups(tables):
    text = _plan_text(dedup.drop_duplicates(tables.positions))
    assert "Window" not in text

"""Commits of a store, and daily runs that continue from them. All offers are made up."""

import datetime as dt

import pytest

from jobsift import schemas, storage
from jobsift.plans import refresh
from jobsift.snapshots import CommitConflict, Store


@pytest.fixture
def store(spark):
    return Store(spark, storage.run_dir(spark, "store_test"))


def numbers(spark, n):
    return spark.range(n).toDF("x")


def test_tables_of_a_change_appear_together_or_not_at_all(spark, store):
    assert store.latest() is None
    with store.change() as change:
        change.write("a", numbers(spark, 1))
        change.write("b", numbers(spark, 2))
        assert store.latest() is None
    first = store.latest()
    with pytest.raises(ValueError), store.change() as change:
        change.write("a", numbers(spark, 5))
        raise ValueError("made up to stop the change half-way")
    assert store.latest() == first
    with store.change(after=1) as change:
        change.write("a", numbers(spark, 3))
    second = store.latest()
    assert store.versions() == [1, 2]
    assert (second.table("a").count(), second.table("b").count(), first.table("a").count()) == (3, 2, 1)


def test_a_change_of_stored_tables_does_not_overwrite_one_made_meanwhile(spark, store):
    with pytest.raises(CommitConflict), store.change(after=0) as slow:
        slow.write("a", numbers(spark, 1))
        with store.change(after=0) as fast:
            fast.write("a", numbers(spark, 2))
    assert store.latest().table("a").count() == 2
    assert not store._publish(1, {}, slow.folder)


def record(day, url, title, company="Acme", n=0):
    return (1, dt.date(2024, 7, day), "techjobs", "l", n, dt.datetime(2024, 7, day, 9), url, title, "text", ["SQL"],
            None, None, None, "middle", None, None, company)


def test_daily_runs_continue_from_the_stored_tables(spark, store):
    empty = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in schemas.TABLES}
    rules = spark.createDataFrame([(1, "sales", None, "exclude", "title")], schemas.FILTER_RULES)
    position = (7, None, "Old", None, "{}", None, "u/old", "techjobs", None, None, dt.date(2024, 6, 1), *[None] * 5)
    positions = spark.createDataFrame([position], schemas.POSITIONS)

    def run(*records):
        refresh.daily_run(store, positions, spark.createDataFrame(list(records), schemas.OFFER_BATCHES),
                          empty["translate_rules"], empty["company_ratings"], rules)
        return store.latest()

    first = run(record(1, "u/a", "A"), record(1, "u/b", "B"), record(1, "u/s", "Sales"), record(1, "", "no url"))
    second = run(record(2, "u/b", "B changed"), record(2, "u/c", "C"), record(2, "u/old", "Old changed"))
    got = {r.url: r for r in refresh.shortlist_changes(first, second).collect()}
    assert {url: (r.title, r.change) for url, r in got.items()} == {
        "u/a": ("A", "gone"), "u/b": ("B", "kept"), "u/c": ("C", "new"), "u/old": ("Old", "new")}
    assert got["u/old"].position_id == 7 and got["u/c"].position_id == 11
    assert first.table("positions").count() == 4 and second.table("positions").count() == 5

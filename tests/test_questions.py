"""SQL over stored tables and derived views. All rows are made up."""

import datetime as dt

import pytest

from jobsift import jobs, schemas
from jobsift.sources.tables import run_query

DAY = dt.date(2024, 7, 21)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Four shortlisted offers of two boards and one of an earlier day."""
    out = tmp_path_factory.mktemp("tables")
    offers = [(i, None, f"T{i}", None, "{}", None, f"u/{i}", source, None, None, day, None, None, None, None, "Acme")
              for i, source, day in [(1, "a", DAY), (2, "a", DAY), (3, None, DAY), (4, "a", DAY),
                                     (5, "b", dt.date(2024, 7, 1))]]
    rows = {"positions": offers, "assessed_scores": [(1, 3), (2, None), (None, 4), (5, 5)],
            "sendouts": [(1, 2, DAY, "applied", DAY, None, None, None, None), (2, 2, DAY, "call", DAY, None, *[None] * 3),
                         (3, 1, DAY, "applied", DAY, DAY, None, None, None)]}
    for name in ("positions", "translate_rules", "company_ratings", "filter_rules", "assessed_scores", "sendouts"):
        spark.createDataFrame(rows.get(name, []), schemas.TABLES[name]).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_shortlist_progress(spark, folder):
    got = {tuple(r) for r in jobs.query_stored_tables(spark, folder).collect()}
    assert got == {("a", 3, 1, 1), (None, 1, 0, 0)}


def test_any_statement_with_renamed_columns(spark, folder):
    statement = """WITH s AS (SELECT source_name, count(*) n FROM Silver GROUP BY 1)
                   SELECT * FROM s WHERE n > 1 ORDER BY n"""
    got = jobs.query_stored_tables(spark, folder, statement, ["board", "offers"])
    assert got.columns == ["board", "offers"] and [tuple(r) for r in got.collect()] == [("a", 3)]
    with pytest.raises(ValueError, match="1 names for 2 columns"):
        jobs.query_stored_tables(spark, folder, statement, ["board"])


def test_only_used_views_are_made_and_hidden_ones_come_back(spark):
    spark.range(3).createOrReplaceTempView("mine")
    got = run_query(spark, "SELECT count(*) FROM mine", views={"mine": lambda: spark.range(5), "other": lambda: 1 / 0})
    assert got.first()[0] == 5 and spark.table("mine").count() == 3
    spark.catalog.dropTempView("mine")


def test_edited_export_is_loaded_whatever_its_texts_hold(spark, folder):
    shortlist, path = jobs.export_shortlist(spark, folder, DAY)
    assert path.endswith("data24_07_21") and shortlist.count() == 4
    edited = shortlist.toPandas()
    edited["value"] = [{1: None, 2: 2.5, 3: 0, 4: 5}[i] for i in edited.position_id]
    edited["title"] = ['a, "b"\n\nc', "ü;\t'x'", ",,,\n", '"']
    file = f"{folder}/edited.csv"
    edited.to_csv(file, index=False)
    got = [tuple(r) for r in jobs.load_edited_export(spark, folder, file, DAY).collect()]
    assert sorted(got, key=str) == sorted([(1, None), (2, 3), (3, 0), (4, 5), (5, 5), (None, 4)], key=str)

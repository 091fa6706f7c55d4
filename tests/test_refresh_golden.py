"""The refresh on a small hand-made store, with every expected value worked out by hand."""

import datetime as dt

from jobsift import schemas
from jobsift.plans import refresh as plan

D0, D1 = dt.date(2024, 7, 20), dt.date(2024, 7, 21)


def _pos(pid, url, title, company, day, experience, key_words, description, tags=None):
    return (pid, None, title, description, key_words, tags, url, "src", None, None, day,
            None, experience, None, None, company)


def test_refresh_and_shortlist(spark):
    # made-up offers, rules and companies
    positions = spark.createDataFrame([
        _pos(1, "u/a", "Data Engineer", "Acme", D1, " Mid ", "{SQL,Spark}", "PostgreSQL and PySpark"),
        _pos(2, "u/b", "Data Engineer", "Acme", D1, "Mid", "{SQL}", "Python"),
        _pos(3, "u/c", "Analyst", "Beta", D0, "junior", "{}", None),
        _pos(4, "u/d", "Analyst", "Beta", D1, "junior", "{}", "headfirst migration"),
        _pos(5, "u/e", None, "Gamma", D1, None, None, "Higher education, WYKSZTAŁCENIE"),
        _pos(6, "u/f", None, "Gamma", D1, None, None, ""),
        _pos(7, "u/g", "Architect", " ACME ", D1, "Expert", "{Databricks}", "Databricks"),
        _pos(8, "u/h", "Developer", "Delta", D1, "Mid", "{Java}", "sql", tags="manual"),
        _pos(9, "u/i", "Data Engineer", "acme", D1, "Mid", "{Python}", "Azure Data Factory"),
    ], schemas.POSITIONS)
    translations = spark.createDataFrame(
        [(1, "Mid", "middle"), (2, "Expert", "lead"), (3, "lead", "senior")], schemas.TRANSLATE_RULES)
    companies = spark.createDataFrame(
        [(1000, "Acme", None, None, None, None), (1001, "Beta", None, None, None, None)],
        schemas.COMPANY_RATINGS)
    rules = spark.createDataFrame([
        (1, "SENIOR", None, "exclude", "experience"), (2, "j_va", None, "exclude", "key_words"),
        (3, "engineer", None, "include", "title"), (4, "gamma", None, "exclude", "company_name"),
    ], schemas.FILTER_RULES)
    layers = plan.refresh(positions, translations, companies, rules)

    tags = {r["position_id"]: r["k_words_desc"] for r in layers.bronze.collect()}
    assert tags == {1: "sql,spark", 2: "python", 3: "none", 4: "ADF,migration",
                    5: "education,education", 6: "none", 7: "databricks", 8: "manual", 9: "ADF"}
    silver = {r["position_id"]: r for r in layers.silver.collect()}
    assert sorted(silver) == [1, 3, 5, 6, 7, 8, 9]
    assert {i: silver[i]["experience"] for i in (1, 3, 7, 8, 9)} == \
        {1: "middle", 3: "junior", 7: "senior", 8: "middle", 9: "middle"}
    assert {i: r["company_id"] for i, r in silver.items()} == \
        {1: 1000, 3: 1001, 5: None, 6: None, 7: 1000, 8: None, 9: 1000}
    assert sorted(r[0] for r in layers.flagged.collect()) == [7, 8]
    gold = plan.gold_offers(layers.silver, layers.flagged)
    assert sorted(r["position_id"] for r in gold.collect()) == [1, 5, 6, 9]

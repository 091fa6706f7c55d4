"""Pay by skill and detail pages to fetch, on made-up captures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators import boards, extract, skills
from tests.test_boards import T0, _doc, _page

LATER = T0 + dt.timedelta(hours=1)


def captures(spark, *pages):
    extract.prepare_page_tasks(spark)
    return spark.createDataFrame([_page(i, *p) for i, p in enumerate(pages)], schemas.CAPTURED_PAGES)


def techjobs(*ranges, names=("SQL", " sql ", "", "Spark")):
    return _doc("__NEXT_DATA__", {"props": {"pageProps": {"offer": {
        "requiredSkills": [{"name": n} for n in names],
        "employmentTypes": [{"type": t, "fromPln": a, "toPln": b} for t, a, b in ranges]}}}})


def nobsjobs(currency, **types):
    return _doc("serverApp-state", {"x": {"b": {
        "title": "T", "requirements": {"musts": [{"value": "SQL"}]},
        "essentials": {"originalSalary": {"currency": currency, "types": types}}}}})


def test_pay_by_skill(spark):
    month, hour = ({"period": p, "range": [10, 20.5]} for p in ("Month", "Hour"))
    pages = captures(
        spark,
        ("t/1", "techjobs", "detail", techjobs(("b2b", 1, 3)), T0),  # an older capture, which doesn't count
        ("t/1", "techjobs", "detail", techjobs(("b2b", 100, 200), ("b2b", 300, 300), ("job", None, 9), (None, 1, 2)), LATER),
        ("t/2", "techjobs", "detail", techjobs(("b2b", 10, 20), names=("SQL",))),
        ("t/3", "techjobs", "detail", "<html>cut off"),
        ("n/1", "nobsjobs", "detail", nobsjobs("PLN", b2b=month, job=hour)),
        ("n/2", "nobsjobs", "detail", nobsjobs("EUR", b2b=month)))
    got = {(r.skill, r.contract): (r.offers, r.median_pay) for r in skills.pay_by_skill(boards.pay_ranges(pages)).collect()}
    assert got == {("sql", "b2b"): (3, (15.25 + 150) / 2), ("spark", "b2b"): (1, 225.0)}


def test_pay_by_skill_reads_the_lists_of_an_offer_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(url):
        reads.add(1)
        return {"key_words": ["SQL"], "ranges": [("b2b", 10.0, 20.0)]} if url != "t/3" else {}

    kind = "key_words array<string>, ranges array<struct<contract: string, low: double, high: double>>"
    offers = (spark.createDataFrame([("t/1",), ("t/2",), ("t/3",)], "url string")
              .select("url", F.udf(read, kind)("url").alias("offer")).select("url", "offer.*"))
    assert [tuple(r) for r in skills.pay_by_skill(offers).collect()] == [("sql", "b2b", 2, 15.0)]
    assert reads.value == 3


@pytest.mark.parametrize("stored, expected", [
    ([], {"https://t/o/1": "missing", "https://t/o/2": "unreadable", "https://s/o/1": "unreadable", "https://t/o/5": "missing"}),
    (["https://t/o/1", "https://t/o/2"], {"https://s/o/1": "unreadable", "https://t/o/5": "missing"})])
def test_detail_pages_to_fetch(spark, stored, expected):
    card = '<div item="[object Object]"><a href="/o/{}">A</a></div>'
    remote = '<span data-at="job-item-work-from-home">Remote</span>'
    tile = '<div class="res-urswt"><h2><a href="/o/{}">B</a></h2>{}</div>'
    pages = captures(
        spark,
        ("https://t/list", "techjobs", "listing", "".join(map(card.format, (1, 2, 3, 5))), LATER),
        ("https://t/list", "techjobs", "listing", card.format(1)),
        ("https://t/o/2", "techjobs", "detail", _doc("__NEXT_DATA__", '{"a": 1} x')),
        ("https://t/o/3", "techjobs", "detail", _doc("__NEXT_DATA__", "{}")),
        ("https://t/o/3", "techjobs", "detail", "<html>cut off", LATER),
        ("https://s/list", "stellenweb", "listing", tile.format(1, remote) + tile.format(2, "") + tile.format(3, remote)),
        ("https://s/o/1", "stellenweb", "detail", "<html>cut off"),
        ("https://s/o/3", "stellenweb", "detail", "<html></HTML>"))
    positions = spark.createDataFrame([(url,) for url in stored], "url string")
    got = {r.url: r for r in extract.detail_pages_to_fetch(pages, positions).collect()}
    assert {url: r.reason for url, r in got.items()} == expected
    assert got["https://t/o/5"].first_listed == LATER and got["https://s/o/1"].source_name == "stellenweb"
    if not stored:
        assert got["https://t/o/1"].first_listed == T0

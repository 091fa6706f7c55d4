"""Board adapters on small made-up captures, including cut-off and invalid pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators import boards, extract

T0 = dt.datetime(2024, 7, 1, 8, 0, 0)


def _page(pid, url, source, kind, html, at=T0):
    return (pid, url, source, kind, at, html)


def _doc(script_id, payload, tail="</script></main></body></html>"):
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return f'<html><body><main><script id="{script_id}" type="application/json">{body}{tail}'


@pytest.fixture(scope="module")
def pages(spark):
    extract.prepare_page_tasks(spark)
    offer = {"props": {"pageProps": {"offer": {
        "title": "Data Engineer", "companyName": "Acme",
        "workplaceType": {"value": "remote"},
        "employmentTypes": [{"type": "b2b", "fromPln": 100, "toPln": 200},
                            {"type": "permanent", "fromPln": None, "toPln": 150}],
        "body": "<p>SQL &amp; Spark</p><p>ETL</p>", "workingTime": {"label": "Full-time"},
        "experienceLevel": {"value": "mid"},
        "requiredSkills": [{"name": "SQL"}, {"name": "Power BI"}], "category": {"name": "Data"}}}}}
    state = {"z": {"b": {"title": "old"}}, "n": 5,
             "a": {"b": {"title": "new", "company": {"name": "Beta"},
                         "specs": {"dailyTasks": ["a", "b"]},
                         "requirements": {"description": "<p>c</p>", "musts": [{"value": "Python"}]},
                         "basics": {"category": "data", "seniority": ["Senior"]},
                         "essentials": {"originalSalary": {"types": {
                             "permanent": {"range": [1, 2]}, "b2b": {"range": [3, 4]}}}},
                         "location": {"places": [{"city": "Remote"}]}}},
             "k": {"b": [1]}}
    ld = ('<script type="application/ld+json">{"@graph": [{}, {}, '
          '{"jobLocationType": "TELECOMMUTE"}]}</script>')
    listing = {"props": {"pageProps": {"data": {"jobOffers": {"groupedOffers": [
        {"jobTitle": "ETL Dev", "companyName": "Gamma", "technologies": ["SQL"],
         "salaryDisplayText": "10 zł", "offers": [{"offerAbsoluteUri": "https://p.example/o/1"},
                                                   {"offerAbsoluteUri": "https://p.example/o/1?s=2"}]},
        {"jobTitle": None, "offers": []}]}}}}}
    detail = {"props": {"pageProps": {"dehydratedState": {"queries": [{"state": {"data": {
        "sections": [{}, {"model": {"paragraphs": ["p"]}}, {"model": {"bullets": ["x"]}}],
        "attributes": {"categories": [{"name": "Big Data"}],
                       "employment": {"positionLevels": [{"name": "Mid"}],
                                      "typesOfContracts": [{"name": "umowa o pracę"}],
                                      "workModes": [{"code": "home-office"}]}}}}}]}}}}
    rows = [
        _page(1, "https://t.example/list?page=1", "techjobs", "listing",
              '<div item="[object Object]"><a href="/offers/1">A</a></div>'
              '<div item="[object Object]"><a href="/offers/2">B</a></div>'),
        _page(2, "https://t.example/offers/1", "techjobs", "detail", _doc("__NEXT_DATA__", offer)),
        # an older capture of the same offer, and a cut-off capture of the second
        _page(3, "https://t.example/offers/1", "techjobs", "detail", "<html>stale",
              T0 - dt.timedelta(days=1)),
        _page(4, "https://t.example/offers/2", "techjobs", "detail",
              _doc("__NEXT_DATA__", '{"props": {"pageProps": {"offer": {"title": "cut', tail="")),
        _page(5, "https://n.example/list", "nobsjobs", "listing",
              '<div class="list-container ng-star-inserted"><a href="/job/1">x</a></div>'),
        _page(6, "https://n.example/job/1", "nobsjobs", "detail",
              "<html><main>" + ld + _doc("serverApp-state", state)[len("<html><body><main>"):]),
        _page(7, "https://p.example/list", "praca_hub", "listing", _doc("__NEXT_DATA__", listing)),
        _page(8, "https://p.example/o/1", "praca_hub", "detail", _doc("__NEXT_DATA__", detail)),
        _page(9, "https://f.example/list", "findwork", "listing",
              '<div class="job_seen_beacon"><h2><a href="/v?1">Junior Dev</a></h2>'
              '<span data-testid="company-name">Delta</span></div>'),
        _page(10, "https://f.example/v?1", "findwork", "detail",
              '<div id="jobDescriptionText">Work with Senior staff</div>'),
        _page(11, "https://s.example/list", "stellenweb", "listing",
              '<div class="res-urswt"><h2><a href="/s/1">Dev</a></h2><span class="res-btchsq">Eps</span>'
              '<span class="res-1qh7elo">Berlin</span><span data-at="job-item-work-from-home">Home-Office</span></div>'
              '<div class="res-urswt"><h2><a href="/s/2">Ops</a></h2><span class="res-btchsq">Zeta</span></div>'),
        _page(12, "https://s.example/s/1", "stellenweb", "detail",
              '<ul><li class="job-ad-display-ve6qfw at-listing__list-icons_contract-type">'
              '<span class="job-ad-display-1whr5zf">Feste Anstellung</span></li></ul>'
              '<div data-at="job-ad-content">Full text</div>'),
        _page(13, "https://s.example/s/2", "stellenweb", "detail",
              '<div data-at="job-ad-content">never read</div>'),
    ]
    return spark.createDataFrame(rows, schemas.CAPTURED_PAGES)


def _by_url(df):
    return {r["url"]: r.asDict() for r in df.collect()}


def test_techjobs(pages):
    got = _by_url(boards.offers_techjobs(pages))
    a = got["https://t.example/offers/1"]
    assert a["salary"] == "100 - 200 - 150"
    assert a["employment_type"] == "b2b,permanent"
    assert a["description"] == "SQL & SparkETL"
    assert a["key_words"] == ["SQL", "Power BI"]
    assert (a["title"], a["type_of_work"], a["experience"], a["category"]) == \
        ("Data Engineer", "Full-time", "mid", "Data")
    cut = got["https://t.example/offers/2"]
    assert cut["title"] == "" and cut["key_words"] == [] and cut["salary"] == ""


def test_nobsjobs(pages):
    got = _by_url(boards.offers_nobsjobs(pages))["https://n.example/job/1"]
    assert got["title"] == "new"
    assert got["employment_type"] == "{permanent,b2b}"
    assert got["salary"] == "{{1,2},{3,4}}"
    assert got["description"] == "['a', 'b']c"
    assert got["type_of_work"] == "TELECOMMUTE"
    assert got["experience"] == "{Senior}"
    assert got["operating_mode"] == "Remote"


def test_praca_hub(pages):
    got = boards.offers_praca_hub(pages).orderBy("card_pos").collect()
    assert [r["url"] for r in got] == ["https://p.example/o/1", None]
    first = got[0]
    assert first["description"] == "p\n['x']\n"
    assert first["category"] == "{\"Big Data\"}"
    assert first["employment_type"] == "{\"umowa o pracę\"}"
    assert first["operating_mode"] == "home-office"
    assert got[1]["title"] == "" and got[1]["description"] == ""


def test_findwork_seniority_is_case_sensitive_on_title(pages):
    got = _by_url(boards.offers_findwork(pages))["https://f.example/v?1"]
    assert got["experience"] == "senior"
    assert got["company_name"] == "Delta"


@pytest.mark.parametrize("board, adapter", [("stellenweb", boards.offers_stellenweb),
                                            ("findwork", boards.offers_findwork)])
def test_detail_page_stored_under_another_board_is_read(pages, board, adapter):
    moved = pages.withColumn("source_name", F.when(
        (F.col("kind") == "detail") & (F.col("source_name") == board), "other").otherwise(F.col("source_name")))
    assert _by_url(adapter(moved)) == _by_url(adapter(pages))


def test_stellenweb_reads_details_only_for_remote_cards(pages):
    got = _by_url(boards.offers_stellenweb(pages))
    assert got["https://s.example/s/1"]["operating_mode"] == "Berlin Home-Office"
    assert got["https://s.example/s/1"]["employment_type"] == "Feste Anstellung"
    assert got["https://s.example/s/1"]["description"] == "Full text"
    assert got["https://s.example/s/2"]["description"] == ""
    assert got["https://s.example/s/2"]["category"] == "https://s.example/list"


def test_latest_detail_capture_wins(pages):
    got = _by_url(extract.attach_detail_pages(extract.all_cards(pages), pages))
    assert got["https://t.example/offers/1"]["detail_page_id"] == 2


def test_extraction_health(pages):
    got = {r["source_name"]: r.asDict() for r in extract.extraction_health(pages).collect()}
    assert got["techjobs"]["cards"] == 2 and got["techjobs"]["invalid_json"] == 2
    assert got["praca_hub"]["cards"] == 2 and got["praca_hub"]["cards_without_detail"] == 1
    assert got["stellenweb"]["invalid_json"] == 0

"""Finding the data script in made-up pages: quoting, decoys, cut-off pages."""

import datetime as dt

from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators.extract import extract_embedded_json


def test_first_data_script_is_found_exactly(spark):
    t = dt.datetime(2024, 7, 1)
    pages = spark.createDataFrame([
        (1, "u", "s", "detail", t, "<script id='__NEXT_DATA__' type=x>{\"a\":1}</SCRIPT>"),
        (2, "u", "s", "detail", t, '<script data-id="__NEXT_DATA__">{}</script>'
                                   '<script id="__NEXT_DATA__x">{}</script>'
                                   '<script type="application/ld+json">{}</script>'),
        (3, "u", "s", "detail", t, '<script id=serverApp-state>{"k":{"b":1}}</script>'
                                   '<script id="__NEXT_DATA__">{}</script>'),
        (4, "u", "s", "detail", t, '<script id="__NEXT_DATA__">{"cut": '),
    ], schemas.CAPTURED_PAGES)
    got = {r["page_id"]: (r["script_id"], r["json"]) for r in extract_embedded_json(pages).collect()}
    assert got == {1: ("__NEXT_DATA__", '{"a":1}'), 2: (None, None),
                   3: ("serverApp-state", '{"k":{"b":1}}'), 4: (None, None)}


def test_scripts_in_comments_and_in_other_scripts_are_passed_over(spark):
    data = '<script id="__NEXT_DATA__">{}</script>'
    pages = [f"<!-- {data.format(1)} --><p>a < b</p>{data.format(2)}", f"<script>x = '{data[:-9].format(1)}'</script>{data.format(3)}",
             data.format('"<!--"') + "-->", f"<!-- open {data.format(1)}", "<" * 5000 + data.format(4)]
    got = extract_embedded_json(spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string"))
    assert [r.json for r in got.orderBy("page_id").collect()] == ["2", "3", '"<!--"', None, "4"]


def test_json_numbers_keep_their_text_and_only_whole_documents_count(spark):
    from jobsift.functions.json_text import with_json
    texts = ['{"a": [12000.50, 1e4, -0, 7], "b": "1, 2"}', '{"a": 1} x', '{"a": 1, "a": 2.0}', '{"a": 01}', "{1 : 2}", "", "5",
             '{"a": 1}, {"b": 2}', '"\\"3, 4"', "[1", None, '{"a": 1.}', '{"a": "x\x01"}', "null"]
    got = with_json(spark.createDataFrame(list(enumerate(texts)), "i int, j string"), "doc", F.col("j"))
    assert [r[0] for r in got.orderBy("i").select(F.col("doc").cast("string")).collect()] == [
        '{"a":["12000.50","1e4","-0","7"],"b":"1, 2"}', None, '{"a":"2.0"}', None, None, None, "5", None, '"3, 4', None, None,
        None, None, None]
    assert got.where("is_variant_null(doc)").count() == 1


def test_json_ld_block_is_found_with_any_quoting(spark):
    from jobsift.operators.extract import LD_JSON_SCRIPT
    df = spark.createDataFrame([("<script type='application/ld+json'>{\"a\":1}</script>",),
                                ('<script type=application/ld+json>[2]</script>',),
                                ('<script type="application/ld+jsonx">{}</script>',)], "html string")
    got = [r[0] for r in df.select(F.regexp_extract("html", LD_JSON_SCRIPT, 2)).collect()]
    assert got == ['{"a":1}', "[2]", ""]

"""Exclusion rules in any number, ambiguous companies, odd board names, run-together duplicates."""

import random
import re

import pytest

from jobsift.operators import companies, dedup, rules
from jobsift.operators.extract import extract_embedded_json


@pytest.mark.parametrize("n", [9_999, 10_001])
def test_any_number_of_exclusion_rules(spark, n):
    offers = spark.createDataFrame(
        [(1, None, "Cook", "A", None), (2, None, f"Job x{n - 1}y", "B", None), (3, "x1y", "x1y", "C", None)],
        "position_id bigint, key_words string, title string, company_name string, experience string")
    table = spark.range(n).selectExpr("cast(id as int) id_", "concat('X', id, 'Y') pkey", "'' pvalue",
                                      "'exclude' plogic", "'title' pcolumn")
    assert sorted(r[0] for r in rules.flag_by_rules(offers, table).collect()) == [2, 3]


def test_rules_hit_what_their_patterns_fit(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abAB\\é ") for _ in range(rng.randrange(n)))
    offers = [(i, *(rng.choice([None, text(30)]) for _ in range(4))) for i in range(200)]
    table = [(i, "".join(rng.choice([text(7), "%", "_"]) for _ in range(rng.randrange(4))) if i else None, None,
              rng.choice(["exclude", "exclude", "include"]), rng.choice(["title", "company", "key_words", "wrong"]))
             for i in range(60)]
    table = [t for t in table if t[1] is None or len(re.sub("[%_]", "", t[1])) > 1] + [(99, "é", None, "exclude", "experience")]
    got = sorted(r[0] for r in rules.flag_by_rules(
        spark.createDataFrame(offers, "position_id bigint, key_words string, title string, company_name string, experience string"),
        spark.createDataFrame(table, "id_ int, pkey string, pvalue string, plogic string, pcolumn string")).collect())

    def hit(offer, key, column):
        value = offer[1 + ["key_words", "title", "company", "experience"].index(column)]
        pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in key.lower())
        return value is not None and re.search(pattern, value.lower(), re.S)

    active = [(key, column) for _, key, _, logic, column in table if key is not None and logic == "exclude" and column != "wrong"]
    assert got == [o[0] for o in offers if any(hit(o, *rule) for rule in active)] and 10 < len(got) < 190


def test_ambiguous_company_fails_whatever_is_read(spark):
    rated = spark.createDataFrame([(1, "Acme"), (2, "ACME "), (3, "Solo")], "company_id bigint, company_name string")
    offers = spark.createDataFrame([(None, "acme"), (9, "solo"), (7, "new")], "company_id bigint, company_name string")
    with pytest.raises(ValueError, match="acme"):
        companies.resolve_company_ids(offers, rated).select("company_name").count()
    fine = companies.resolve_company_ids(offers.where("company_name <> 'acme'"), rated).collect()
    assert {r.company_name: r.company_id for r in fine} == {"solo": 3, "new": 7}


def test_embedded_script_id_is_matched_exactly(spark):
    pages = spark.createDataFrame([(1, "<script id='__next_data__'>1</script><SCRIPT ID=__NEXT_DATA__>2</SCRIPT>")],
                                  "page_id bigint, html string")
    assert extract_embedded_json(pages).first().json == "2"


def test_duplicate_candidates_match_run_together_names(spark):
    rows = [(1, "bc", "a"), (2, "bc", "a"), (3, "c", "ab"), (4, "x", "y"), (5, None, "abc"), (6, "abc", None)]
    offers = spark.createDataFrame(rows, "position_id bigint, title string, company_name string")
    assert sorted(r[0] for r in dedup.duplicate_candidates(offers).collect()) == [1, 2, 3]

"""Resolved translation rules against a plain sequential application, on made-up rule sets."""

import random

from jobsift.operators.clean import resolve_rule_chain

SCHEMA = "id_ int, pkey string, pvalue string"


def sequential(rules, value):
    for _, key, new in sorted(rules, key=lambda r: r[0]):
        if value is not None and key == value:
            value = new
    return value


def test_rules_equal_a_sequential_application(spark):
    rng = random.Random(3)
    rules, groups = [], []
    for group in range(60):  # sets of rules that don't touch each other, resolved at once
        values = [None, *(f"{group}{v}" for v in "abcde")]
        own = [(rng.choice(values), rng.choice(values)) for _ in range(rng.randrange(1, 14))]
        groups.append([(len(rules) + i + 1, *pair) for i, pair in enumerate(own)])
        rules += groups[-1]
    shuffled = rng.sample(rules, len(rules))
    got = {r.pkey: r.translated for r in resolve_rule_chain(spark.createDataFrame(shuffled, SCHEMA)).collect()}
    assert got == {key: sequential(own, key) for own in groups for _, key, _ in own if key is not None}


def test_a_long_chain_and_no_rules(spark):
    chain = spark.range(1, 100_001).selectExpr("cast(id as int) id_", "concat('v', id) pkey", "concat('v', id + 1) pvalue")
    got = resolve_rule_chain(chain)
    assert (got.count(), [r[0] for r in got.select("translated").distinct().collect()]) == (100_000, ["v100001"])
    assert resolve_rule_chain(chain.limit(0)).count() == 0

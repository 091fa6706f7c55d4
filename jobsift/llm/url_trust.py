"""Judges URLs by a rule list and, where it is silent, by the links between hosts.

Trust starts at hosts with allowed pages and follows links (personalised PageRank); distrust starts
at hosts with blocked pages and follows them backwards, to those who link there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.storage import cut_lineage

PRECISION = 1e-6  # total change of the scores in one round, of 1 in all
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``host/path`` fits subdomains and longer paths too."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _spread(seeds: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """PageRank ``(host, score)`` that restarts at ``seeds(host, seed)``; edges are ``(a, b, n)``.

    Ends when the scores have settled and no further host is reached.
    """
    out = edges.groupBy("a").agg(F.sum("n").alias("total"))
    edges = cut_lineage(edges.join(out, "a").select("a", "b", (F.col("n") / F.col("total")).alias("share")))
    total = seeds.agg(F.sum("seed").alias("all"))
    seeds = cut_lineage(seeds.crossJoin(F.broadcast(total)).where("seed > 0")  # one row: the sum
                        .select("host", (F.col("seed") / F.col("all")).alias("seed")))
    score = seeds.withColumnRenamed("seed", "score")
    if edges.isEmpty():
        return score
    none = F.lit(0.0)
    while True:
        moved = score.join(edges, score.host == edges.a).select(
            F.col("b").alias("host"), F.col("score") * F.col("share") * damping, none)
        both = cut_lineage(seeds.select("host", (F.col("seed") * (1 - damping)).alias("score"), none.alias("before"))
                           .union(moved).union(score.select("host", none, "score"))
                           .groupBy("host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")))
        change, reached = both.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.count_if(F.col("before") == 0)).first()
        score = both.select("host", "score")
        if not reached and (change or 0) < PRECISION:
            return score


def judge_urls(pages: DataFrame, rules: dict[str, str], damping: float = 0.85,
               tolerance: float = 1.0) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url, html)``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Pages without a rule are blocked if their
    host's distrust exceeds ``tolerance`` times its trust; hosts that neither reaches are allowed.
    Null urls have an empty host and path; null pages have no links. Equal rows get equal results.
    """
    host, path = host_of("url"), path_of("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"),
                          matching_rule(host, path, rules).alias("rule"))
    verdict = F.lit(None).cast("string")
    for rule, word in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(word)).otherwise(verdict)
    judged = judged.withColumn("verdict", verdict)
    links = F.regexp_extract_all(F.col("html"), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    target = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    edges = cut_lineage(pages.select(host.alias("a"), F.explode(links).alias("link"))
                        .select("a", host_of(target).alias("b")).where("a <> b and a <> '' and b <> ''")
                        .groupBy("a", "b").agg(F.count("*").alias("n")))
    shares = cut_lineage(judged.where("host <> ''").groupBy("host").agg(
        F.avg(F.coalesce(F.col("verdict") == "allow", F.lit(False)).cast("int")).alias("allowed"),
        F.avg(F.coalesce(F.col("verdict") == "block", F.lit(False)).cast("int")).alias("blocked")))
    trust = _spread(shares.select("host", F.col("allowed").alias("seed")), edges, damping)
    distrust = _spread(shares.select("host", F.col("blocked").alias("seed")),
                       edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"), damping)
    bad = (distrust.withColumnRenamed("score", "distrust").join(trust, "host", "left")
           .where(F.col("distrust") > tolerance * F.coalesce("score", F.lit(0.0)))
           .select("host", F.lit("block").alias("of_host")))
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "of_host", F.lit("allow")).alias("verdict"))

"""What the market asks for and pays: demand for skills over time, and pay by skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_skills(key_words: Column) -> Column:
    """Distinct skills of a list: lower case, without spaces around them, blank ones left out."""
    return F.array_distinct(F.filter(F.transform(key_words, lambda x: F.trim(F.lower(x))), lambda x: x != ""))


def skill_demand(records: DataFrame) -> DataFrame:
    """``(month, skill, offers, share)``: offers that name a skill, and their share of those that name any.

    An offer is a url; it counts once a month for each of its skills, however often it was delivered.
    Deliveries are first reduced to distinct (month, skill, url), which spreads over all tasks; the
    counts per skill are then partial sums, so a skill that most offers name fills no single task.
    """
    seen = (records.where("url <> ''").select(F.trunc("run_date", "month").alias("month"), "url",
                                             F.explode(clean_skills(F.col("key_words"))).alias("skill"))
            .distinct())
    demand = seen.groupBy("month", "skill").agg(F.count("*").alias("offers"))
    total = seen.select("month", "url").distinct().groupBy("month").agg(F.count("*").alias("total"))
    return demand.join(total, "month").select("month", "skill", "offers",
                                              (F.col("offers") / F.col("total")).alias("share"))


def pay_by_skill(offers: DataFrame) -> DataFrame:
    """``(skill, contract, offers, median_pay)`` from ``offers(url, key_words, ranges)``.

    The pay of a range is the mean of its bounds. A range without a contract or a bound is ignored;
    the median is exact and covers all ranges that offers naming the skill have under the contract.
    Offers without ranges or skills are left out after the lists are taken apart: a test of the lists
    themselves would be moved to the scan, where it reads the lists from each page many times over.
    """
    pay = (offers.select("url", clean_skills(F.col("key_words")).alias("skills"), F.inline_outer("ranges"))
           .where("contract is not null and low is not null and high is not null"))
    return (pay.select("url", "contract", ((F.col("low") + F.col("high")) / 2).alias("pay"),
                       F.explode_outer("skills").alias("skill"))
            .where("skill is not null").groupBy("skill", "contract")
            .agg(F.count_distinct("url").alias("offers"), F.median("pay").alias("median_pay")))

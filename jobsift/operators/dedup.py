"""Repeated postings: groups, duplicates and deduplication.

A posting group is the rows with equal, non-NULL title and company name. The kept row
of a group is the one with the smallest url (a dense rank of 1 by url).

Instead of a window partitioned by (title, company) - which would put a hot group,
such as one agency's generic title, into a single task - the smallest url is found by
an aggregation with a map-side partial step, and rows are matched back on
(title, company, url). That key spreads even a hot group over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_KEYS = ("title", "company_name")


def _keyed(df: DataFrame, keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_first_urls(df: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    """The smallest url of each posting group (``*keys, url``)."""
    return df.where(_keyed(df, keys)).groupBy(*keys).agg(F.min("url").alias("url"))


def drop_duplicates(df: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    """Keep rows outside any group and, in each group, the rows with the smallest url."""
    first = group_first_urls(df, keys)
    kept = df.where(_keyed(df, keys)).join(first, [*keys, "url"], "left_semi")
    return kept.unionByName(df.where(~_keyed(df, keys)))


def find_duplicates(df: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    """Ids of rows that repeat an earlier posting (dense rank by url of 2 or more)."""
    first = group_first_urls(df, keys)
    return (df.where(_keyed(df, keys)).join(first, [*keys, "url"], "left_anti")
            .select(F.col("position_id").alias("pos_id")))


def duplicate_keys(df: DataFrame, keys=("company_name", "title")) -> DataFrame:
    """Groups of more than one row, NULLs grouping together as in SQL (``*keys, n``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_candidates(df: DataFrame) -> DataFrame:
    """Rows whose ``company_name || title`` equals that of a repeated pair."""
    joined = F.concat(F.col("company_name"), F.col("title"))
    repeated = (duplicate_keys(df)
                .select(F.concat(F.col("company_name"), F.col("title")).alias("_ct"))
                .where(F.col("_ct").isNotNull()).distinct())
    return (df.withColumn("_ct", joined).where(F.col("_ct").isNotNull())
            .join(repeated, "_ct", "left_semi").select("position_id"))


def hidden_fresh_reposts(df: DataFrame) -> DataFrame:
    """Latest-date rows dropped by deduplication while their group's kept row is older.

    Each group's kept row is found by one aggregation (smallest url with its id and
    date), so the join back carries one row per group.
    """
    latest = df.select(F.max("date_registered")).scalar()
    kept = (df.where(_keyed(df, GROUP_KEYS)).groupBy(*GROUP_KEYS)
            .agg(F.min(F.struct("url", "position_id", "date_registered")).alias("k"))
            .select(*GROUP_KEYS, F.col("k.url").alias("kept_url"),
                    F.col("k.position_id").alias("kept_position_id"),
                    F.col("k.date_registered").alias("kept_date")))
    fresh = df.where(_keyed(df, GROUP_KEYS) & (F.col("date_registered") == latest))
    return (fresh.join(kept, list(GROUP_KEYS), "inner")
            .where((F.col("url") != F.col("kept_url"))
                   & (F.col("kept_date").isNull() | (F.col("kept_date") < F.col("date_registered"))))
            .select("position_id", "url", "date_registered", "kept_position_id", "kept_date"))

"""Company id resolution by normalised name and its conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import normalise_name


def company_keys(companies: DataFrame) -> DataFrame:
    """One row per normalised name: ``_cn, _n`` (how many companies) and ``_cid``."""
    return (companies.where(F.col("company_name").isNotNull())
            .groupBy(normalise_name(F.col("company_name")).alias("_cn"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("company_id").alias("_cid")))


def resolve_company_ids(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Set ``company_id`` from the rated company with the same normalised name.

    Unmatched rows keep their id. An offer that matches two companies fails the job before
    anything is returned, whatever the caller reads of the result. Spark broadcasts the
    rated companies if they are small, and splits hot company names if they aren't.
    """
    keys = company_keys(companies)
    names = df.select(normalise_name(F.col("company_name")).alias("_cn"))
    ambiguous = keys.where("_n > 1").join(names, "_cn", "left_semi").first()
    if ambiguous:
        raise ValueError(f"company name matches several rated companies: {ambiguous['_cn']}")
    joined = df.withColumn("_cn", normalise_name(F.col("company_name"))).join(keys, "_cn", "left")
    return joined.withColumn("company_id", F.coalesce("_cid", "company_id")).select(*df.columns)


def company_match_conflicts(companies: DataFrame, positions: DataFrame) -> DataFrame:
    """Normalised names shared by several rated companies, with the offers they would match."""
    conflicts = (companies.where(F.col("company_name").isNotNull())
                 .groupBy(normalise_name(F.col("company_name")).alias("name"))
                 .agg(F.array_sort(F.collect_list("company_id")).alias("company_ids"))
                 .where(F.size("company_ids") > 1))
    offers = (positions.where(F.col("company_name").isNotNull())
              .groupBy(normalise_name(F.col("company_name")).alias("name"))
              .agg(F.count(F.lit(1)).alias("offers")))
    return (conflicts.join(offers, "name", "left")
            .select("name", "company_ids", F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers")))

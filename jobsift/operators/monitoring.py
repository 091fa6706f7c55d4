"""Monitoring of extracted offer records: sightings, ignored changes, rejects, volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsift.functions.text import brace_text

OFFER_CONTENT = ["title", "description", "key_words", "category", "salary", "type_of_work", "experience",
                 "employment_type", "operating_mode", "company_name"]


def _has_url(df: DataFrame):
    return F.col("url").isNotNull() & (F.col("url") != "")


def offer_lifetimes(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per URL: first and last run, runs and records seen, boards, and whether it is stored."""
    life = (records.where(_has_url(records)).groupBy("url")
            .agg(F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                 F.count_distinct("run_date").alias("runs_seen"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_distinct("source_name").alias("sources")))
    known = stored.select("url").distinct().withColumn("stored", F.lit(True))
    return (life.join(known, "url", "left")
            .withColumn("stored", F.coalesce("stored", F.lit(False))))


def ignored_payload_changes(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Titles seen for stored URLs that differ from the stored title (first payload wins).

    Records are first reduced to one row per (url, title) with a partial aggregate, so
    the join with the stored table carries each distinct sighting once.
    """
    seen = (records.groupBy("url", F.col("title").alias("seen_title"))
            .agg(F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen")))
    s = stored.select("position_id", "url", F.col("title").alias("stored_title"))
    return (seen.join(s, "url", "inner")
            .where(~F.col("seen_title").eqNullSafe(F.col("stored_title")))
            .select("position_id", "url", "stored_title", "seen_title", "first_seen", "last_seen"))


def approx_distinct_urls(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URLs per (run, board) with HyperLogLog++ sketches.

    Each task builds a fixed-size sketch per group and only sketches are shuffled, so the
    cost does not grow with the number of distinct URLs.
    """
    url = F.when(_has_url(records), F.col("url"))
    return (records.groupBy("run_date", "source_name")
            .agg(F.approx_count_distinct(url, rsd).cast("double").alias("approx_urls")))


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Rejected records per (run, board, reason); a record counts once per reason."""
    return (rejects.select("run_date", "source_name", F.explode("reasons").alias("reason"))
            .groupBy("run_date", "source_name", "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def offer_versions(records: DataFrame) -> DataFrame:
    """``(url, version, valid_from, valid_to, <content>)``: each change of an offer's content.

    A version is a series of records with equal content; content that comes back is a new version.
    Failed extractions (an empty title) and records without a url don't count. Records are ordered
    by capture and then by listing, card and content, so deliveries in any order, also repeated,
    give the same versions.
    """
    seen = records.where("url <> '' and (title is null or title <> '')").select(
        "url", "captured_at", "listing_url", "card_pos",
        *[(brace_text(F.col(c)) if c == "key_words" else F.col(c)).alias(c) for c in OFFER_CONTENT])
    order = ["captured_at", "listing_url", "card_pos", *[F.asc_nulls_last(c) for c in OFFER_CONTENT]]
    by_url = Window.partitionBy("url").orderBy(*order)
    content = F.struct(*OFFER_CONTENT)
    return (seen.withColumn("before", F.lag(content).over(by_url)).where(~content.eqNullSafe(F.col("before")))
            .select("url", F.row_number().over(by_url).alias("version"), F.col("captured_at").alias("valid_from"),
                    F.lead("captured_at").over(by_url).alias("valid_to"), *OFFER_CONTENT))

"""The refresh job and the shortlist built on it.

``refresh`` is a lazy plan: tag the stored offers, build silver, resolve company ids
and flag excluded offers. ``refresh_layers`` runs it and commits the three tables
together; a failure (for example an ambiguous company name) leaves the last commit in
place. ``daily_run`` first merges new offer records into the offer table that the last
run stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators.clean import normalise_attributes, tag_keywords
from jobsift.operators.companies import resolve_company_ids
from jobsift.operators.dedup import drop_duplicates
from jobsift.operators.merge import quarantine, upsert_offers, write_rejects
from jobsift.operators.rules import drop_flagged, flag_by_rules, latest_snapshot
from jobsift.snapshots import Snapshot, Store


def build_silver(bronze: DataFrame, translations: DataFrame) -> DataFrame:
    """Every bronze row deduplication keeps, attributes trimmed and translated."""
    silver = normalise_attributes(drop_duplicates(bronze), translations)
    return silver.select(*schemas.POSITION_COLUMNS)


def flag_unattractive(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Ids of latest-date silver rows that an exclusion rule hits."""
    return flag_by_rules(latest_snapshot(silver), rules)


@dataclass
class Layers:
    bronze: DataFrame
    silver: DataFrame
    flagged: DataFrame
    path: str | None = None


def refresh(bronze: DataFrame, translations: DataFrame, companies: DataFrame,
            rules: DataFrame) -> Layers:
    """The lazy refresh plan: tag, silver, company ids, exclusions."""
    tagged = tag_keywords(bronze)
    silver = resolve_company_ids(build_silver(tagged, translations), companies)
    return Layers(tagged, silver, flag_unattractive(silver, rules))


def refresh_layers(store: Store, bronze: DataFrame, translations: DataFrame, companies: DataFrame,
                   rules: DataFrame, after: int | None = None) -> Layers:
    """Run the refresh and commit tagged bronze, silver and excluded ids to ``store`` together.

    ``after`` is the commit that ``bronze`` was made from, if any. Silver is stored sorted by
    ``date_registered`` within each file, so the Parquet min/max statistics let the latest-date
    filter of the shortlist skip row groups; partitioning by date would instead write one small
    file per date and task.
    """
    with store.change(after) as change:
        tagged = change.write("positions", tag_keywords(bronze))
        silver = change.write("positions_silver", resolve_company_ids(
            build_silver(tagged, translations), companies).sortWithinPartitions("date_registered"))
        flagged = change.write("unattractive_positions", flag_unattractive(silver, rules))
    return Layers(tagged, silver, flagged, change.folder)


def daily_run(store: Store, positions: DataFrame, records: DataFrame, translations: DataFrame,
              companies: DataFrame, rules: DataFrame) -> Layers:
    """Merge new offer records into the stored offers and refresh, as one commit.

    The offer table of the last commit is continued, so offers keep their ids and first
    payloads from run to run; an empty store starts from ``positions``. Records that can't be
    stored are written next to the tables with their reasons.
    """
    last = store.latest()
    stored = last.table("positions") if last else positions
    valid, rejects = quarantine(records)
    layers = refresh_layers(store, upsert_offers(stored, valid), translations, companies, rules,
                            after=last.version if last else 0)
    write_rejects(rejects, f"{layers.path}/rejects")
    return layers


def shortlist_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Every offer on the shortlist of either snapshot: ``new``, ``kept`` or ``gone``.

    An offer is told by its url; of the rows that share one, the smallest id counts.
    """
    def shortlist(snapshot: Snapshot, side: str) -> DataFrame:
        gold = gold_offers(snapshot.table("positions_silver"), snapshot.table("unattractive_positions"))
        return gold.groupBy("url").agg(F.min(F.struct("position_id", "title", "company_name")).alias(side))

    both = shortlist(before, "old").join(shortlist(after, "new"), "url", "full")
    offer = F.coalesce("new", "old")
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("kept")
    return both.select("url", offer.position_id.alias("position_id"), offer.title.alias("title"),
                       offer.company_name.alias("company_name"), change.alias("change"))


def gold_offers(silver: DataFrame, flagged: DataFrame) -> DataFrame:
    """Latest-date silver rows that no exclusion rule hits; all 16 columns."""
    return drop_flagged(latest_snapshot(silver), flagged).select(*schemas.POSITION_COLUMNS)


def attach_scores(gold: DataFrame, scores: DataFrame) -> DataFrame:
    """The shortlist with the stored score: ``value`` then the 16 gold columns."""
    s = scores.where(F.col("position_id").isNotNull()).select("position_id", "value")
    return gold.join(s, "position_id", "left").select("value", *schemas.POSITION_COLUMNS)


def export_review_csv(df: DataFrame, out_dir: str, as_of) -> str:
    """Write the scored shortlist as ``data<yy_MM_dd>`` CSV with a header, no index.

    Text is quoted so commas, quotes and newlines survive the person's editor and the
    read back; empty strings are written as ``""`` so they stay distinct from NULL.
    """
    spark = df.sparkSession
    name = spark.range(1).select(F.date_format(F.lit(as_of).cast("date"), "yy_MM_dd")).first()[0]
    path = f"{out_dir.rstrip('/')}/data{name}"
    (df.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("dateFormat", "yyyy-MM-dd")
     .csv(path))
    return path


def shortlist_with_company_rating(gold: DataFrame, companies: DataFrame) -> DataFrame:
    """Shortlisted offers with the rating of their resolved company."""
    ratings = companies.select("company_id", "score", "company_size", "comment")
    return (gold.join(ratings, "company_id", "left")
            .select("position_id", "title", "company_name", "url", "company_id",
                    "score", "company_size", "comment"))


def unscored_shortlist(gold: DataFrame, scores: DataFrame) -> DataFrame:
    """Shortlisted offers without a non-NULL stored score."""
    scored = scores.where(F.col("value").isNotNull() & F.col("position_id").isNotNull())
    return (gold.join(scored.select("position_id"), "position_id", "left_anti")
            .select("position_id", "title", "company_name", "url", "source_name"))

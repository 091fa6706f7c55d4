"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every job reads the whole tables under ``base_dir`` with declared schemas, runs the
operators of this library and returns a DataFrame. Jobs that change stored state
write their results into a fresh run folder under the session's shared folder
(``spark.checkpoint.dir``) and return a scan of what they wrote.
"""

from __future__ import annotations

import datetime as _dt
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas, storage
from jobsift.operators import (boards, clean, companies, dedup, extract, history, merge,
                               monitoring, quality, score_model, scores, skills)
from jobsift.sources import jdbc, review_csv
from jobsift.functions.text import brace_text
from jobsift.operators.rules import latest_snapshot
from jobsift.plans import refresh as plan
from jobsift.snapshots import Store
from jobsift.sources.tables import Tables, run_query
from jobsift.streaming import ingest


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# --- cleaning -------------------------------------------------------------------------

def tag_description_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag stored offers from their descriptions and write the tagged offer table."""
    tagged = clean.tag_keywords(_t(spark, base_dir).positions)
    out = storage.write_parquet(tagged, f"{storage.run_dir(spark, 'tag')}/positions")
    return out.select("position_id", "k_words_desc")


def normalise_offer_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trim the four offer attributes and rewrite them through the ordered translation rules."""
    t = _t(spark, base_dir)
    return clean.normalise_attributes(t.positions, t.translate_rules).select(
        "position_id", *schemas.ATTRIBUTE_COLUMNS)


def resolved_translation_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final translation of every distinct trimmed attribute value."""
    t = _t(spark, base_dir)
    return clean.resolved_translation_map(t.positions, t.translate_rules)


def classify_seniority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Infer junior, senior or middle from each stored offer's title and description."""
    return clean.classify_seniority(_t(spark, base_dir).positions)


# --- repeated postings ----------------------------------------------------------------

def dedupe_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the stored offers deduplication keeps (smallest url per title and company)."""
    return dedup.drop_duplicates(_t(spark, base_dir).positions).select("position_id")


def find_duplicate_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of stored offers that repeat an earlier posting of the same title and company."""
    return dedup.find_duplicates(_t(spark, base_dir).positions)


def duplicate_offer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company and title pairs posted more than once, with their counts."""
    return dedup.duplicate_keys(_t(spark, base_dir).positions)


def duplicate_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored offers whose company and title run together match a repeated pair."""
    return dedup.duplicate_candidates(_t(spark, base_dir).positions)


def hidden_fresh_reposts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-date offers hidden by an older kept posting of the same title and company."""
    return dedup.hidden_fresh_reposts(_t(spark, base_dir).positions)


# --- silver, companies, rules ---------------------------------------------------------

def build_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build silver from the stored offers and overwrite the silver table as a whole."""
    t = _t(spark, base_dir)
    silver = plan.build_silver(t.positions, t.translate_rules)
    return storage.write_parquet(silver, f"{storage.run_dir(spark, 'silver')}/positions_silver")


def latest_registered_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver offers registered on the most recent date of the whole table."""
    t = _t(spark, base_dir)
    return latest_snapshot(plan.build_silver(t.positions, t.translate_rules))


def flag_unattractive_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag latest-date silver offers and overwrite the excluded-id table as a whole."""
    t = _t(spark, base_dir)
    flagged = plan.flag_unattractive(plan.build_silver(t.positions, t.translate_rules),
                                     t.filter_rules)
    return storage.write_parquet(
        flagged, f"{storage.run_dir(spark, 'flag')}/unattractive_positions")


def resolve_company_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored offer's company id from the rated company with the same normalised name."""
    t = _t(spark, base_dir)
    return companies.resolve_company_ids(t.positions, t.company_ratings).select(
        "position_id", "company_id")


def company_match_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated company names that collide after normalisation, with the offers they match."""
    t = _t(spark, base_dir)
    return companies.company_match_conflicts(t.company_ratings, t.positions)


# --- refresh and shortlist ------------------------------------------------------------

def _refreshed(spark: SparkSession, base_dir: str) -> plan.Layers:
    t = _t(spark, base_dir)
    return plan.refresh_layers(Store.of(spark, base_dir), t.positions, t.translate_rules,
                               t.company_ratings, t.filter_rules)


def refresh_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag, rebuild silver, resolve companies and flag exclusions; commit all or nothing."""
    return _refreshed(spark, base_dir).silver


def gold_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh, then the shortlist: latest-date silver offers no exclusion rule hits."""
    layers = _refreshed(spark, base_dir)
    return plan.gold_offers(layers.silver, layers.flagged)


def daily_shortlist_export(spark: SparkSession, base_dir: str,
                           as_of: _dt.date | None = None) -> DataFrame:
    """Refresh, then export the shortlist with stored scores as ``data<yy_MM_dd>`` CSV."""
    return export_shortlist(spark, base_dir, as_of or _dt.date.today())[0]


def export_shortlist(spark: SparkSession, base_dir: str, as_of: _dt.date) -> tuple[DataFrame, str]:
    """The refreshed shortlist with stored scores, and the path of its CSV export."""
    layers = _refreshed(spark, base_dir)
    scored = plan.attach_scores(plan.gold_offers(layers.silver, layers.flagged),
                                _t(spark, base_dir).assessed_scores)
    scored = storage.write_parquet(scored, f"{layers.path}/shortlist")
    return scored, plan.export_review_csv(scored, f"{layers.path}/export", as_of)


def shortlist_with_company_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh, then each shortlisted offer with its company's rating."""
    layers = _refreshed(spark, base_dir)
    return plan.shortlist_with_company_rating(plan.gold_offers(layers.silver, layers.flagged),
                                              _t(spark, base_dir).company_ratings)


def unscored_shortlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh, then the shortlisted offers without a stored score."""
    layers = _refreshed(spark, base_dir)
    return plan.unscored_shortlist(plan.gold_offers(layers.silver, layers.flagged),
                                   _t(spark, base_dir).assessed_scores)


# --- ingest of extracted offer records -----------------------------------------------

def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir).offer_batches


def render_key_words_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each offer record's skill list rendered as the store's brace text."""
    return _records(spark, base_dir).select(
        "run_date", "listing_url", "card_pos", "captured_at", "url",
        brace_text(F.col("key_words")).alias("key_words_text"))


def quarantine_offer_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record that cannot be stored, with reasons, written per board."""
    _, rejects = merge.quarantine(_records(spark, base_dir))
    return merge.write_rejects(rejects, f"{storage.run_dir(spark, 'rejects')}/rejects")


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined offer records counted per run, board and reason."""
    _, rejects = merge.quarantine(_records(spark, base_dir))
    return monitoring.quarantine_summary(rejects)


def assign_position_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids for offer URLs not stored yet, above the stored ids, by first sighting."""
    valid, _ = merge.quarantine(_records(spark, base_dir))
    return merge.new_url_ids(merge.url_summary(merge.sightings(valid)), _t(spark, base_dir).positions) \
        .select("url", "position_id")


def ingest_offer_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate all records, quarantine the invalid ones and write the merged offer table."""
    t = _t(spark, base_dir)
    run = storage.run_dir(spark, "ingest")
    with merge.quarantined(t.offer_batches) as (valid, rejects):
        merge.write_rejects(rejects, f"{run}/rejects")
        return storage.write_parquet(merge.upsert_offers(t.positions, valid), f"{run}/positions")


def daily_upsert_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply only the latest run's records, dated with that run."""
    t = _t(spark, base_dir)
    records = t.offer_batches
    latest = records.select(F.max("run_date")).scalar()
    run = storage.run_dir(spark, "daily")
    with merge.quarantined(records.where(F.col("run_date") == latest)) as (valid, rejects):
        merge.write_rejects(rejects, f"{run}/rejects")
        merged = merge.upsert_offers(t.positions, valid, as_of=latest,
                                     order=("captured_at", "source_name", "listing_url", "card_pos"))
        return storage.write_parquet(merged, f"{run}/positions")


def offer_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last sighting, runs, records and boards of every offer URL."""
    t = _t(spark, base_dir)
    return monitoring.offer_lifetimes(t.offer_batches, t.positions)


def ignored_payload_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles seen for stored offers that the store ignores (first payload wins)."""
    t = _t(spark, base_dir)
    return monitoring.ignored_payload_changes(t.offer_batches, t.positions)


def skill_demand_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers that ask for each skill, per month, and their share."""
    return skills.skill_demand(_records(spark, base_dir))


def offer_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each offer's content, with the time it was valid."""
    return monitoring.offer_versions(_records(spark, base_dir))


def approx_distinct_urls_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct offer URLs per run and board."""
    return monitoring.approx_distinct_urls(_records(spark, base_dir))


# --- applications, scores, review files, integrity -------------------------------------

def application_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every application status row with the offer's title, company and salary."""
    t = _t(spark, base_dir)
    return history.application_history(t.sendouts, t.positions)


def active_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current application statuses, sorted for follow-up."""
    t = _t(spark, base_dir)
    return history.active_applications(t.sendouts, t.positions)


def _reject(spark: SparkSession, base_dir: str, scope: str) -> DataFrame:
    t = _t(spark, base_dir)
    updated = history.transition_status(t.sendouts, t.rejection_requests, scope)
    return storage.write_parquet(updated, f"{storage.run_dir(spark, 'sendouts')}/sendouts")


def reject_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply rejection requests; every request adds rejected rows for all closed rows."""
    return _reject(spark, base_dir, "all_closed")


def reject_applications_just_closed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply rejection requests; only rows a request closes itself get a rejected row."""
    return _reject(spark, base_dir, "just_closed")


def _merge_sheets(spark: SparkSession, base_dir: str, sheets: DataFrame) -> DataFrame:
    t = _t(spark, base_dir)
    run = storage.run_dir(spark, "scores")
    rejected = storage.write_parquet(scores.rejected_sheets(sheets, t.positions), f"{run}/rejected_sheets")
    return storage.write_parquet(scores.merge_scores(t.assessed_scores, sheets, rejected), f"{run}/assessed_scores")


def import_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge edited review sheets into the stored scores and report rejected sheets."""
    return _merge_sheets(spark, base_dir, _t(spark, base_dir).review_sheets)


def load_edited_export(spark: SparkSession, base_dir: str, path: str, as_of: _dt.date) -> DataFrame:
    """Merge the shortlist export of ``as_of``, edited by the person, into the stored scores."""
    return _merge_sheets(spark, base_dir, review_csv.read_edited_export(spark, path, as_of))


def review_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one review CSV per sheet, then read the files back positionally."""
    out = f"{storage.run_dir(spark, 'review_csv')}/sheets"
    review_csv.write_sheets(_t(spark, base_dir).review_sheets, out)
    return review_csv.read_review_csv(spark, out)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the store's not-null, length, key and reference rules."""
    t = _t(spark, base_dir)
    return quality.check_constraints(t.positions, t.company_ratings, t.translate_rules,
                                     t.filter_rules, t.assessed_scores, t.sendouts)


def bronze_jdbc_round_trip(spark: SparkSession, base_dir: str,
                           url: str | None = None, partitions: int = 8) -> DataFrame:
    """Copy the stored offer table to a JDBC table and read it back in key ranges.

    Without ``url`` an in-memory embedded Derby database is used, which lives inside the
    session's JVM and so only serves a local master.
    """
    import uuid
    url = url or f"jdbc:derby:memory:jobsift_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    return jdbc.jdbc_round_trip(_t(spark, base_dir).positions, url, "positions", "position_id",
                                partitions, props)


# --- questions in SQL -------------------------------------------------------------------

#: How much of the shortlist is dealt with: scored by the person, or applied for.
SHORTLIST_PROGRESS = """
SELECT g.source_name, count(*) AS shortlisted, count(s.position_id) AS scored, count(a.position_id) AS applied
FROM gold_offers g
LEFT JOIN (SELECT DISTINCT position_id FROM assessed_scores WHERE value IS NOT NULL) s
  ON s.position_id = g.position_id
LEFT JOIN (SELECT DISTINCT position_id FROM active_applications) a ON a.position_id = g.position_id
GROUP BY g.source_name"""


def query_stored_tables(spark: SparkSession, base_dir: str, statement: str = SHORTLIST_PROGRESS,
                        columns: list[str] | None = None) -> DataFrame:
    """Answer a SELECT statement over the stored tables and what is derived from them.

    It may use positions, translate_rules, company_ratings, filter_rules, assessed_scores, sendouts,
    silver, gold_offers, application_history and active_applications; the refresh runs only if the
    statement uses silver or gold_offers. ``columns`` renames the result's columns by position.
    """
    t = _t(spark, base_dir)
    layers = cache(lambda: _refreshed(spark, base_dir))
    views = {name: partial(getattr, t, name) for name in (
        "positions", "translate_rules", "company_ratings", "filter_rules", "assessed_scores", "sendouts")}
    return run_query(spark, statement, columns, views | {
        "silver": lambda: layers().silver,
        "gold_offers": lambda: plan.gold_offers(layers().silver, layers().flagged),
        "application_history": lambda: history.application_history(t.sendouts, t.positions),
        "active_applications": lambda: history.active_applications(t.sendouts, t.positions)})


# --- extraction from captured pages ---------------------------------------------------

def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    extract.prepare_page_tasks(spark)
    return _t(spark, base_dir).captured_pages


def extract_embedded_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw JSON of each captured page's data script."""
    return extract.extract_embedded_json(_pages(spark, base_dir))


def explode_listing_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per offer card of the card-based boards' listing pages."""
    return extract.explode_listing_cards(_pages(spark, base_dir)).select(
        "listing_page_id", "source_name", "card_pos", "url")


def explode_grouped_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per offer group of praca_hub listings, with its first URL."""
    return extract.explode_grouped_offers(_pages(spark, base_dir)).select(
        "listing_page_id", "group_pos", "url", "n_urls", "title", "company_name")


def attach_detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card or group with the latest detail capture of its URL."""
    pages = _pages(spark, base_dir)
    return extract.attach_detail_pages(extract.all_cards(pages), pages).select(
        "listing_page_id", "card_pos", "url", "detail_page_id")


def _json_details(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    return extract.with_document(
        pages.where((F.col("kind") == "detail") & (F.col("source_name") == source))
        .select("page_id", "url", "html")).where(F.col("doc").isNotNull())


def format_salary_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary ranges of each techjobs detail page as one text."""
    offer = extract.vget("doc", "$.props.pageProps.offer", "variant")
    held = offer.isNotNull() & ~F.is_variant_null(offer)
    return (_json_details(spark, base_dir, "techjobs").where(held)
            .select("page_id", "url", extract.salary_ranges(offer).alias("salary")))


def offer_body_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain description text of each techjobs offer body."""
    body = extract.vget("doc", "$.props.pageProps.offer.body")
    return _json_details(spark, base_dir, "techjobs").select(
        "page_id", "url", extract.or_empty(extract.html_to_text(body)).alias("description"))


def compose_praca_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description of each praca_hub detail page from its paragraph and bullet lists."""
    data = extract.vget("doc", "$.props.pageProps.dehydratedState.queries[0].state.data", "variant")
    return _json_details(spark, base_dir, "praca_hub").select(
        "page_id", "url", extract.praca_description(data).alias("description"))


def find_state_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed-state entry that carries the offer in each nobsjobs detail page."""
    return extract.find_state_entry(_pages(spark, base_dir))


def extraction_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board: empty listings, cards without detail pages, unreadable embedded JSON."""
    return extract.extraction_health(_pages(spark, base_dir))


def extract_techjobs_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer records of techjobs cards and their JSON detail pages."""
    return boards.offers_techjobs(_pages(spark, base_dir))


def extract_stellenweb_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer records of stellenweb cards; detail pages only for remote cards."""
    return boards.offers_stellenweb(_pages(spark, base_dir))


def extract_nobsjobs_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer records of nobsjobs links, keyed JSON state and JSON-LD."""
    return boards.offers_nobsjobs(_pages(spark, base_dir))


def extract_praca_hub_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer records of praca_hub listing groups and their JSON detail pages."""
    return boards.offers_praca_hub(_pages(spark, base_dir))


def extract_findwork_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer records of findwork cards and detail pages, seniority inferred."""
    return boards.offers_findwork(_pages(spark, base_dir))


def extract_all_board_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer records of all five boards in one table."""
    return boards.all_board_offers(_pages(spark, base_dir))


def _all_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pages(spark, base_dir).unionByName(_t(spark, base_dir).recaptured_pages)


def detail_pages_to_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail pages that new offers still need, for the next capture run."""
    return extract.detail_pages_to_fetch(_all_pages(spark, base_dir), _t(spark, base_dir).positions)


def pay_by_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers and median pay for each skill and kind of contract."""
    return skills.pay_by_skill(boards.pay_ranges(_all_pages(spark, base_dir)))


# --- streaming ingest -----------------------------------------------------------------

def stream_ingest_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the offer-record files into the stored offer table with checkpoints."""
    return ingest.stream_ingest_offers(spark, base_dir, _t(spark, base_dir).positions,
                                       storage.run_dir(spark, "stream_offers"),
                                       file_filter="offer_batches.parquet")


def stream_ingest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream captured pages, extract offers and merge them into the stored offer table."""
    _pages(spark, base_dir)
    return ingest.stream_ingest_pages(spark, base_dir, _t(spark, base_dir).positions,
                                      storage.run_dir(spark, "stream_pages"),
                                      file_filter="captured_pages.parquet")


# --- pages to stored offers, and the daily run ------------------------------------------

def _ingest_pages(spark: SparkSession, base_dir: str, run: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    records = storage.write_parquet(boards.offers_to_records(boards.all_board_offers(pages), pages), f"{run}/records")
    valid, rejects = merge.quarantine(records)
    merge.write_rejects(rejects, f"{run}/rejects")
    return storage.write_parquet(merge.upsert_offers(_t(spark, base_dir).positions, valid),
                                 f"{run}/positions")


def ingest_pages_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract offers from all captured pages and merge them into the stored offer table."""
    return _ingest_pages(spark, base_dir, storage.run_dir(spark, "pages_ingest"))


def end_to_end_daily_run(spark: SparkSession, base_dir: str,
                         as_of: _dt.date | None = None) -> DataFrame:
    """Pages to offers, merge, refresh, then the scored shortlist exported as CSV."""
    as_of = as_of or _dt.date.today()
    run = storage.run_dir(spark, "daily_run")
    bronze = _ingest_pages(spark, base_dir, run)
    t = _t(spark, base_dir)
    layers = plan.refresh_layers(Store.of(spark, base_dir), bronze, t.translate_rules,
                                 t.company_ratings, t.filter_rules)
    scored = plan.attach_scores(plan.gold_offers(layers.silver, layers.flagged), t.assessed_scores)
    scored = storage.write_parquet(scored, f"{layers.path}/shortlist")
    plan.export_review_csv(scored, f"{layers.path}/export", as_of)
    return scored


# --- score prediction -----------------------------------------------------------------

def predict_review_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn stored review scores and predict one for each unscored shortlisted offer."""
    t = _t(spark, base_dir)
    layers = _refreshed(spark, base_dir)
    features = score_model.offer_features(layers.silver, t.company_ratings)
    model = score_model.fit_scores(features, t.assessed_scores)
    unscored = plan.unscored_shortlist(plan.gold_offers(layers.silver, layers.flagged),
                                       t.assessed_scores).select("position_id")
    todo = features.join(unscored, "position_id", "left_semi")
    return score_model.predict_scores(model, todo).select(
        "position_id", "title", "company_name", "url", "predicted_score")

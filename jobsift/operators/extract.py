"""Extraction building blocks: page tables to card and field tables.

JSON work stays in the JVM: the embedded document is cut out with a regular
expression, parsed once with ``try_parse_json`` (NULL when invalid) and read with
variant paths. Only HTML structure needs Python: one ``mapInPandas`` pass parses each
page once and yields every field needed from it, and one ``pandas_udf`` turns HTML
fragments into text. Both run on Arrow batches inside the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions import html as H
from jobsift.functions.json_text import quote_numbers, with_json
from jobsift.functions.text import list_literal

# The boards whose listing pages hold HTML cards, and the selector of their cards.
CARD_BOARDS = ("techjobs", "stellenweb", "findwork", "nobsjobs")
JSON_DETAIL_BOARDS = ("techjobs", "nobsjobs", "praca_hub")

def _data_script(group: int) -> str:
    """Opening tag of a data script, whose id may be quoted with " or ' or bare; takes two groups."""
    return (rf'<(?i:script)\b[^>]*?\s(?i:id)\s*=\s*(["\']?)(__NEXT_DATA__|serverApp-state)\{group}'
            r'(?=[\s/>])[^>]*>')


# Up to the first data script, passing over comments and other scripts as a whole; then its body.
EMBEDDED_SCRIPT = (r'(?s)\A(?:[^<]++|<!--.*?(?:-->|\z)|(?!' + _data_script(1)
                   + r')(?:<(?i:script)\b[^>]*>.*?</(?i:script)>|<))*+' + _data_script(3) + r'(.*?)</(?i:script)>')
SCRIPT_ID, SCRIPT_BODY = 4, 5
# The first JSON-LD block: a script whose type is application/ld+json, any quoting.
LD_JSON_SCRIPT = (r'(?is)<script\b[^>]*?\stype\s*=\s*(["\']?)application/ld\+json\1'
                  r'(?=[\s/>])[^>]*>(.*?)</script>')

# Rows per Arrow batch for page-parsing tasks; pages run to a few hundred KB each.
PAGE_BATCH_ROWS = 256


def prepare_page_tasks(spark) -> None:
    """Ship this package to the Python workers and keep Arrow batches of whole pages
    small enough for one worker."""
    from jobsift.storage import ship_package
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(PAGE_BATCH_ROWS))


# --- embedded JSON --------------------------------------------------------------------

def extract_embedded_json(pages: DataFrame) -> DataFrame:
    """``page_id, script_id, json`` of the first data script with a closing tag."""
    sid = F.nullif(F.regexp_extract("html", EMBEDDED_SCRIPT, SCRIPT_ID), F.lit(""))
    return pages.select("page_id", sid.alias("script_id"),
                        F.when(sid.isNotNull(), F.regexp_extract("html", EMBEDDED_SCRIPT, SCRIPT_BODY))
                        .alias("json"))


def with_document(pages: DataFrame, col: str = "doc") -> DataFrame:
    """Add the parsed embedded document as a variant (NULL when missing or invalid)."""
    sid = F.nullif(F.regexp_extract("html", EMBEDDED_SCRIPT, SCRIPT_ID), F.lit(""))
    raw = F.when(sid.isNotNull(), F.regexp_extract("html", EMBEDDED_SCRIPT, SCRIPT_BODY))
    return with_json(pages.withColumn("json", raw), col, F.col("json"))


def vget(v: Column | str, path: str, typ: str = "string") -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, typ)


def pluck(v: Column, path: str, field: str, typ: str = "string") -> Column:
    """``[e.field for e in v<path>]`` as an array; NULL when the path is not a list."""
    return F.transform(vget(v, path, "array<variant>"), lambda e: vget(e, f"$.{field}", typ))


def or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def or_empty_list(c: Column) -> Column:
    return F.coalesce(c, F.array().cast("array<string>"))


# --- HTML text ------------------------------------------------------------------------

@F.pandas_udf(T.StringType())
def html_to_text(fragments: pd.Series) -> pd.Series:
    """Text of HTML fragments: text nodes joined, entities decoded, scripts left out."""
    return fragments.map(lambda s: None if s is None else H.fragment_text(s))


# --- listing cards ---------------------------------------------------------

CARD_SCHEMA = T.StructType([
    T.StructField("listing_page_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("listing_url", T.StringType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("work_from_home", T.StringType()),
])


def _href(a):
    return None if a is None else a.get("href")


def _cards(source: str, root: H.Node) -> list[tuple]:
    """(href, title, company, location, work_from_home) per card, in document order."""
    out = []
    if source == "techjobs":
        for card in H.find_all(root, H.attr_is("div", "item", "[object Object]")):
            out.append((_href(H.find_first(card, H.tag_is("a"))), None, None, None, None))
    elif source in ("stellenweb", "findwork"):
        cls = "res-urswt" if source == "stellenweb" else "job_seen_beacon"
        for card in H.find_all(root, H.has_class("div", cls)):
            h2 = H.find_first(card, H.tag_is("h2"))
            href = _href(H.find_first(h2, H.tag_is("a")))
            title = H.text(h2)
            if source == "stellenweb":
                company = H.text(H.find_first(card, H.has_class("span", "res-btchsq")))
                loc = H.text(H.find_first(card, H.has_class("span", "res-1qh7elo")))
                wfh_node = H.find_first(card, H.attr_is("span", "data-at", "job-item-work-from-home"))
                wfh = None if wfh_node is None else H.text(wfh_node)
            else:
                company = H.text(H.find_first(card, H.attr_is("span", "data-testid", "company-name")))
                loc, wfh = None, None
            out.append((href, title, company, loc, wfh))
    elif source == "nobsjobs":
        seen = set()
        for box in H.find_all(root, H.attr_is("div", "class", "list-container ng-star-inserted")):
            for a in H.find_all(box, H.tag_is("a")):
                if id(a) not in seen:
                    seen.add(id(a))
                    out.append((_href(a), None, None, None, None))
    return out


def _cards_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, source, url, doc in zip(pdf["page_id"], pdf["source_name"], pdf["url"],
                                             pdf["html"]):
            for pos, card in enumerate(_cards(source, H.parse(doc)), start=1):
                rows.append((page_id, source, url, pos, *card))
        yield pd.DataFrame(rows, columns=CARD_SCHEMA.fieldNames())


def listing_cards(pages: DataFrame) -> DataFrame:
    """One row per card of the card-based boards' listing pages, with card-level fields."""
    listings = (pages.where((F.col("kind") == "listing") & F.col("source_name").isin(*CARD_BOARDS))
                .select("page_id", "source_name", "url", "html"))
    return listings.mapInPandas(_cards_of_pages, CARD_SCHEMA)


def site_root(url: Column) -> Column:
    """Scheme and host of a URL (``https://host``)."""
    return F.nullif(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1), F.lit(""))


def explode_listing_cards(pages: DataFrame) -> DataFrame:
    """``listing_page_id, source_name, card_pos, url`` with the card's absolute link.

    The listing's own url travels with its cards, so no join is needed to resolve links.
    """
    return listing_cards(pages).withColumn(
        "url", F.concat(site_root(F.col("listing_url")), F.col("href")))


# --- praca_hub listing groups ---------------------------------------------------------

def explode_grouped_offers(pages: DataFrame) -> DataFrame:
    """One row per offer group of praca_hub listings, keeping the group's first URL."""
    listings = with_document(
        pages.where((F.col("kind") == "listing") & (F.col("source_name") == "praca_hub"))
        .select("page_id", "url", "html"))
    groups = vget("doc", "$.props.pageProps.data.jobOffers.groupedOffers", "array<variant>")
    g = F.col("g")
    return (listings.select(F.col("page_id").alias("listing_page_id"),
                            F.col("url").alias("listing_url"),
                            F.posexplode(groups).alias("pos", "g"))
            .select("listing_page_id", (F.col("pos") + 1).cast("int").alias("group_pos"),
                    vget(g, "$.offers[0].offerAbsoluteUri").alias("url"),
                    F.coalesce(F.size(vget(g, "$.offers", "array<variant>")), F.lit(0))
                    .cast("int").alias("n_urls"),
                    vget(g, "$.jobTitle").alias("title"),
                    vget(g, "$.companyName").alias("company_name"),
                    vget(g, "$.technologies", "array<string>").alias("technologies"),
                    vget(g, "$.salaryDisplayText").alias("salary"),
                    "listing_url"))


# --- detail pages -----------------------------------------------------------------

def latest_detail_pages(pages: DataFrame) -> DataFrame:
    """``url, detail_page_id``: the latest capture of each detail URL (larger id on ties)."""
    return (pages.where((F.col("kind") == "detail") & F.col("url").isNotNull())
            .groupBy("url")
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("l"))
            .select("url", F.col("l.page_id").alias("detail_page_id")))


def all_cards(pages: DataFrame) -> DataFrame:
    """Cards of the card boards and groups of praca_hub as ``listing_page_id, card_pos, url``."""
    cards = explode_listing_cards(pages).select("listing_page_id", "card_pos", "url")
    groups = explode_grouped_offers(pages).select(
        "listing_page_id", F.col("group_pos").alias("card_pos"), "url")
    return cards.unionByName(groups)


def attach_detail_pages(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Each card with the page id of the latest detail capture of its URL (or NULL)."""
    return cards.join(latest_detail_pages(pages), "url", "left")


# --- HTML detail fields ---------------------------------------------------------------

DETAIL_SCHEMA = T.StructType([
    T.StructField("detail_page_id", T.LongType()),
    T.StructField("d_description", T.StringType()),
    T.StructField("d_employment_type", T.StringType()),
    T.StructField("d_type_of_work", T.StringType()),
])

CONTRACT_ITEM = "job-ad-display-ve6qfw at-listing__list-icons_contract-type"


def _detail_fields(source: str, root: H.Node) -> tuple:
    if source == "stellenweb":
        item = H.find_last(root, H.attr_is("li", "class", CONTRACT_ITEM))
        employment = H.text(H.find_first(item, H.has_class("span", "job-ad-display-1whr5zf")))
        description = H.text(H.find_last(root, H.attr_is("div", "data-at", "job-ad-content")))
        return description, employment, ""
    description = H.text(H.find_first(root, H.attr_is("div", "id", "jobDescriptionText")))
    kind = H.text(H.find_first(
        root, H.attr_is("div", "data-testid", "jobsearch-OtherJobDetailsContainer")))
    return description, "", kind


def _details_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [(pid, *_detail_fields(src, H.parse(doc)))
                for pid, src, doc in zip(pdf["page_id"], pdf["source_name"], pdf["html"])]
        yield pd.DataFrame(rows, columns=DETAIL_SCHEMA.fieldNames())


def html_detail_fields(pages: DataFrame, board: str,
                       only: DataFrame | None = None) -> DataFrame:
    """Description, contract type and work time read from detail pages with ``board``'s
    selectors.

    ``only`` (a ``detail_page_id`` column) limits parsing to the pages the board's cards
    point at, whatever board captured them; without it the board's own detail pages
    are parsed.
    """
    details = pages.where(F.col("kind") == "detail")
    if only is None:
        details = details.where(F.col("source_name") == board)
    else:
        details = details.join(only.select(F.col("detail_page_id").alias("page_id"))
                               .where(F.col("page_id").isNotNull()).distinct(),
                               "page_id", "left_semi")
    details = details.select("page_id", F.lit(board).alias("source_name"), "html")
    return details.mapInPandas(_details_of_pages, DETAIL_SCHEMA)


# --- JSON detail fields -------------------------------------------

def salary_ranges(offer: Column) -> Column:
    """``from - to`` per employment type, ranges run together; '' when there are none."""
    pieces = F.transform(vget(offer, "$.employmentTypes", "array<variant>"),
                         lambda e: F.concat(or_empty(vget(e, "$.fromPln")), F.lit(" - "),
                                            or_empty(vget(e, "$.toPln"))))
    return or_empty(F.array_join(pieces, ""))


def with_state_entry(pages: DataFrame) -> DataFrame:
    """Add ``entry``: the last entry of the keyed state ``json`` whose ``b`` is an object with a title.

    It has ``key``, ``text`` and ``value``. The parsed state ``doc`` sorts its keys, so document order is
    that of an ordered map read from the text.
    """
    entries = F.map_entries(F.from_json(quote_numbers(F.col("json")), "map<string,string>"))
    found = F.filter("entries", lambda e: F.coalesce(F.map_contains_key(
        vget(F.try_element_at("state", e["key"]), "$.b", "map<string,variant>"), F.lit("title")), F.lit(False)))
    entry = F.try_element_at("found", F.lit(-1))
    return (pages.withColumn("state", vget("doc", "$", "map<string,variant>")).withColumn("entries", entries)
            .withColumn("found", found)
            .withColumn("entry", F.struct(entry["key"].alias("key"), entry["value"].alias("text"),
                                          F.try_element_at("state", entry["key"]).alias("value")))
            .drop("state", "entries", "found"))


def find_state_entry(pages: DataFrame) -> DataFrame:
    """``page_id, entry_key, title`` for nobsjobs detail pages with a valid JSON object state."""
    details = with_document(pages.where((F.col("kind") == "detail")
                                         & (F.col("source_name") == "nobsjobs"))
                            .select("page_id", "html"))
    valid = details.where(vget("doc", "$", "map<string,variant>").isNotNull())
    return with_state_entry(valid).select("page_id", F.col("entry.key").alias("entry_key"),
                                          vget("entry.value", "$.b.title").alias("title"))


def praca_description(data: Column) -> Column:
    """Paragraph, tasks and requirements of a praca_hub offer, one per line."""
    a = or_empty(vget(data, "$.sections[1].model.paragraphs[0]"))
    b = or_empty(list_literal(vget(data, "$.sections[2].model.bullets", "array<string>")))
    c = or_empty(list_literal(vget(data, "$.sections[3].subSections[0].model.bullets",
                                   "array<string>")))
    return F.concat_ws("\n", a, b, c)


# --- pages to fetch -----------------------------------------------------------------

def detail_pages_to_fetch(pages: DataFrame, positions: DataFrame) -> DataFrame:
    """``(source_name, url, first_listed, reason)``: detail pages that listed offers still need.

    Stored offers need none, as their new payload would be ignored, nor do stellenweb offers that
    aren't remote. ``reason`` is ``missing`` where no capture exists and ``unreadable`` where none can
    be used: boards that embed JSON need a valid document, the others a page that isn't cut off.
    """
    cards = explode_listing_cards(pages).where(
        (F.col("source_name") != "stellenweb") | F.col("work_from_home").isNotNull())
    groups = explode_grouped_offers(pages)
    listed = (cards.select("listing_page_id", "url").union(groups.select("listing_page_id", "url"))
              .where("url is not null"))
    listings = pages.where("kind = 'listing'").select(F.col("page_id").alias("listing_page_id"), "source_name", "fetched_at")
    wanted = (listed.join(listings, "listing_page_id").groupBy("source_name", "url")
              .agg(F.min("fetched_at").alias("first_listed")).join(positions.select("url"), "url", "left_anti"))
    details = pages.where("kind = 'detail'").select("url", "html").join(wanted.select("url"), "url", "left_semi")
    captured = (with_document(details).groupBy("url")
                .agg(F.max(F.col("doc").isNotNull()).alias("has_json"),
                     F.max(F.lower("html").contains("</html>")).alias("is_whole")))
    usable = F.when(F.col("source_name").isin(*JSON_DETAIL_BOARDS), F.col("has_json")).otherwise(F.col("is_whole"))
    return (wanted.join(captured, "url", "left").where(~F.coalesce(usable, F.lit(False)))
            .select("source_name", "url", "first_listed",
                    F.when(usable.isNull(), "missing").otherwise("unreadable").alias("reason")))


# --- extraction health -------------------------------------------------------------

def extraction_health(pages: DataFrame) -> DataFrame:
    """Per board: listing pages, empty listings, cards, cards without a detail capture,
    detail pages and detail pages whose embedded JSON is missing or invalid."""
    cards = all_cards(pages)
    listing = pages.where(F.col("kind") == "listing").select("page_id", "source_name")
    detail_urls = (pages.where((F.col("kind") == "detail") & F.col("url").isNotNull())
                   .select("url").distinct().withColumn("_has_detail", F.lit(True)))
    per_listing = (cards.join(detail_urls, "url", "left")
                   .groupBy("listing_page_id")
                   .agg(F.count(F.lit(1)).alias("_cards"),
                        F.count_if(F.col("_has_detail").isNull()).alias("_orphans")))
    listings = (listing.join(per_listing, listing.page_id == per_listing.listing_page_id, "left")
                .groupBy("source_name")
                .agg(F.count(F.lit(1)).alias("listing_pages"),
                     F.count_if(F.coalesce("_cards", F.lit(0)) == 0).alias("empty_listings"),
                     F.coalesce(F.sum("_cards"), F.lit(0)).alias("cards"),
                     F.coalesce(F.sum("_orphans"), F.lit(0)).alias("cards_without_detail")))
    details = (with_document(pages.where(F.col("kind") == "detail")
                             .select("page_id", "source_name", "html"))
               .groupBy("source_name")
               .agg(F.count(F.lit(1)).alias("detail_pages"),
                    F.count_if(F.col("source_name").isin(*JSON_DETAIL_BOARDS)
                               & F.col("doc").isNull()).alias("invalid_json")))
    boards = pages.select("source_name").distinct()
    return (boards.join(listings, "source_name", "left").join(details, "source_name", "left")
            .select("source_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["listing_pages", "empty_listings", "cards",
                                "cards_without_detail", "detail_pages", "invalid_json"]]))

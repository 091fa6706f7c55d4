"""Board adapters: captured pages of one job board to offer records.

Each adapter pairs the board's cards with their latest detail capture and maps the
board's fields onto the 12 offer fields. Every field fails on its own: a missing page,
invalid JSON, a missing path or a JSON null leaves ``''`` (an empty list for skills).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.json_text import with_json
from jobsift.functions.text import brace_text, list_literal
from jobsift.operators import extract as X
from jobsift.operators.clean import seniority

OFFER_COLUMNS = ["listing_page_id", "card_pos", "url", "source_name", "title", "company_name",
                 "description", "key_words", "category", "salary", "type_of_work", "experience",
                 "employment_type", "operating_mode"]


def _with_detail_doc(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Cards with their latest detail capture's html and parsed embedded document.

    The document is cut out and parsed after the join, so only detail pages that some
    card of this board points at are parsed.
    """
    details = (pages.where(F.col("kind") == "detail")
               .select(F.col("page_id").alias("detail_page_id"), "html"))
    return X.with_document(X.attach_detail_pages(cards, pages)
                           .join(details, "detail_page_id", "left"))


def _finish(df: DataFrame, source: str, **fields: Column) -> DataFrame:
    cols = {"source_name": F.lit(source)}
    cols.update(fields)
    out = df.select("listing_page_id", "card_pos", "url", *[c.alias(n) for n, c in cols.items()])
    for name in OFFER_COLUMNS:
        if name not in out.columns:
            out = out.withColumn(name, F.lit([]).cast("array<string>") if name == "key_words"
                                 else F.lit(""))
    return out.select(*OFFER_COLUMNS)


def _cards_of(pages: DataFrame, source: str) -> DataFrame:
    return X.explode_listing_cards(pages.where(F.col("source_name") == source)) \
        .where(F.col("source_name") == source)


def offers_techjobs(pages: DataFrame) -> DataFrame:
    """HTML cards; fields from the detail page's embedded JSON offer."""
    df = _with_detail_doc(_cards_of(pages, "techjobs"), pages)
    o = X.vget("doc", "$.props.pageProps.offer", "variant")
    e = X.or_empty
    return _finish(
        df, "techjobs",
        title=e(X.vget(o, "$.title")),
        company_name=e(X.vget(o, "$.companyName")),
        operating_mode=e(X.vget(o, "$.workplaceType.value")),
        employment_type=e(F.array_join(X.pluck(o, "$.employmentTypes", "type"), ",")),
        salary=X.salary_ranges(o),
        description=e(X.html_to_text(X.vget(o, "$.body"))),
        type_of_work=e(X.vget(o, "$.workingTime.label")),
        experience=e(X.vget(o, "$.experienceLevel.value")),
        key_words=X.or_empty_list(X.pluck(o, "$.requiredSkills", "name")),
        category=e(X.vget(o, "$.category.name")))


def offers_stellenweb(pages: DataFrame) -> DataFrame:
    """HTML cards; the detail page is read only for work-from-home cards."""
    wfh = F.col("work_from_home").isNotNull()
    df = X.attach_detail_pages(_cards_of(pages, "stellenweb"), pages)
    df = df.join(X.html_detail_fields(pages, "stellenweb", only=df.where(wfh)), "detail_page_id", "left")
    return _finish(
        df, "stellenweb",
        category=X.or_empty(F.col("listing_url")),
        title=X.or_empty(F.col("title")),
        company_name=X.or_empty(F.col("company_name")),
        operating_mode=F.when(wfh, F.concat(X.or_empty(F.col("location")), F.lit(" "),
                                            F.col("work_from_home"))).otherwise(""),
        employment_type=F.when(wfh, X.or_empty(F.col("d_employment_type"))).otherwise(""),
        description=F.when(wfh, X.or_empty(F.col("d_description"))).otherwise(""))


def offers_findwork(pages: DataFrame) -> DataFrame:
    """HTML cards and detail pages; seniority inferred from title and description."""
    df = X.attach_detail_pages(_cards_of(pages, "findwork"), pages)
    df = df.join(X.html_detail_fields(pages, "findwork", only=df), "detail_page_id", "left")
    title = X.or_empty(F.col("title"))
    description = X.or_empty(F.col("d_description"))
    return _finish(
        df, "findwork",
        title=title,
        company_name=X.or_empty(F.col("company_name")),
        description=description,
        type_of_work=X.or_empty(F.col("d_type_of_work")),
        experience=seniority(title, description))


def offers_praca_hub(pages: DataFrame) -> DataFrame:
    """JSON listing groups (first URL of each group); JSON detail page."""
    groups = X.explode_grouped_offers(pages).withColumnRenamed("group_pos", "card_pos")
    df = _with_detail_doc(groups, pages)
    d = X.vget("doc", "$.props.pageProps.dehydratedState.queries[0].state.data", "variant")
    e = X.or_empty
    return _finish(
        df, "praca_hub",
        title=e(F.col("title")),
        company_name=e(F.col("company_name")),
        key_words=X.or_empty_list(F.col("technologies")),
        salary=e(F.col("salary")),
        description=F.when(d.isNotNull(), X.praca_description(d)).otherwise(""),
        category=e(brace_text(X.pluck(d, "$.attributes.categories", "name"))),
        experience=e(brace_text(X.pluck(d, "$.attributes.employment.positionLevels", "name"))),
        employment_type=e(brace_text(
            X.pluck(d, "$.attributes.employment.typesOfContracts", "name"))),
        operating_mode=e(X.vget(d, "$.attributes.employment.workModes[0].code")))


def _nested_brace(ranges: Column) -> Column:
    """``{{1,2},{3,4}}`` from a list of lists of number texts."""
    return F.concat(F.lit("{"), F.array_join(F.transform(ranges, brace_text), ","), F.lit("}"))


def offers_nobsjobs(pages: DataFrame) -> DataFrame:
    """HTML links; the offer entry of the keyed JSON state, plus the JSON-LD block."""
    df = X.with_state_entry(_with_detail_doc(_cards_of(pages, "nobsjobs"), pages))
    df = with_json(df, "ld", F.regexp_extract("html", X.LD_JSON_SCRIPT, 2))
    df = df.withColumn("n", X.vget("entry.value", "$.b", "variant")).withColumn("types", F.from_json(
        F.get_json_object("entry.text", "$.b.essentials.originalSalary.types"), "map<string,string>"))
    n, types = F.col("n"), F.col("types")
    ranges = F.transform(F.map_values(types),
                         lambda v: F.from_json(F.get_json_object(v, "$.range"), "array<string>"))
    e = X.or_empty
    tasks = list_literal(X.vget(n, "$.specs.dailyTasks", "array<string>"))
    requirements = X.html_to_text(X.vget(n, "$.requirements.description"))
    return _finish(
        df, "nobsjobs",
        title=e(X.vget(n, "$.title")),
        company_name=e(X.vget(n, "$.company.name")),
        description=F.concat(e(tasks), e(requirements)),
        key_words=X.or_empty_list(X.pluck(n, "$.requirements.musts", "value")),
        category=e(X.vget(n, "$.basics.category")),
        salary=e(_nested_brace(ranges)),
        type_of_work=e(X.vget("ld", '$["@graph"][2].jobLocationType')),
        experience=e(F.coalesce(brace_text(X.vget(n, "$.basics.seniority", "array<string>")),
                                X.vget(n, "$.basics.seniority"))),
        employment_type=e(brace_text(F.map_keys(types))),
        operating_mode=e(X.vget(n, "$.location.places[0].city")))


def pay_ranges(pages: DataFrame) -> DataFrame:
    """``(url, key_words, ranges)`` of the boards that state pay, from each offer's latest detail page.

    A range has a ``contract`` and the bounds ``low`` and ``high``, in PLN a month, as far as stated.
    """
    def latest(source: str) -> DataFrame:
        details = pages.where((F.col("source_name") == source) & (F.col("kind") == "detail"))
        return X.with_document(details.join(
            X.latest_detail_pages(details).select(F.col("detail_page_id").alias("page_id")), "page_id", "left_semi"))

    def pay(contract: Column, low: Column, high: Column) -> Column:
        return F.struct(contract.alias("contract"), low.try_cast("double").alias("low"), high.try_cast("double").alias("high"))

    offer = X.vget("doc", "$.props.pageProps.offer", "variant")
    techjobs = latest("techjobs").select(
        "url", X.pluck(offer, "$.requiredSkills", "name").alias("key_words"),
        F.transform(X.vget(offer, "$.employmentTypes", "array<variant>"), lambda e: pay(
            X.vget(e, "$.type"), X.vget(e, "$.fromPln"), X.vget(e, "$.toPln"))).alias("ranges"))
    salary = X.vget("entry.value", "$.b.essentials.originalSalary", "variant")
    monthly = F.filter(F.map_entries(X.vget(salary, "$.types", "map<string,variant>")),
                       lambda t: X.vget(t["value"], "$.period") == "Month")
    nobsjobs = X.with_state_entry(latest("nobsjobs")).select(
        "url", X.pluck(F.col("entry.value"), "$.b.requirements.musts", "value").alias("key_words"),
        F.when(X.vget(salary, "$.currency") == "PLN", F.transform(monthly, lambda t: pay(
            t["key"], X.vget(t["value"], "$.range[0]"), X.vget(t["value"], "$.range[1]")))).alias("ranges"))
    return techjobs.unionByName(nobsjobs)


BOARDS = {
    "techjobs": offers_techjobs,
    "stellenweb": offers_stellenweb,
    "nobsjobs": offers_nobsjobs,
    "praca_hub": offers_praca_hub,
    "findwork": offers_findwork,
}


def all_board_offers(pages: DataFrame) -> DataFrame:
    """Offer records of every board in one table."""
    return reduce(DataFrame.unionByName, [fn(pages) for fn in BOARDS.values()])


def offers_to_records(offers: DataFrame, pages: DataFrame) -> DataFrame:
    """Offer records in the layout of extracted offer batches.

    A card's run is the day its listing page was captured; the listing page id serves as
    the batch id.
    """
    from jobsift import schemas
    listings = pages.where(F.col("kind") == "listing").select(
        F.col("page_id").alias("listing_page_id"), F.col("url").alias("listing_url"),
        F.col("fetched_at").alias("captured_at"))
    return (offers.join(listings, "listing_page_id", "inner")
            .withColumn("batch_id", F.col("listing_page_id"))
            .withColumn("run_date", F.to_date("captured_at"))
            .select(*[F.col(f.name).cast(f.dataType) for f in schemas.OFFER_BATCHES.fields]))

"""Declared schemas of every stored table, and the store's column limits.

Schemas are always declared, never inferred: a scan with a declared schema needs no
sampling pass and fails fast when a file drifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampType()
DEC = T.DecimalType(38, 18)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def extended(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A new schema: ``schema`` followed by ``fields`` (the original is left as it is)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in fields])


# The 16 columns shared by the stored offer table, silver and the shortlist.
POSITION_COLUMNS = [
    "position_id", "company_id", "title", "description", "key_words", "k_words_desc",
    "url", "source_name", "category", "salary", "date_registered", "type_of_work",
    "experience", "employment_type", "operating_mode", "company_name",
]

POSITIONS = _struct(
    ("position_id", L), ("company_id", L), ("title", S), ("description", S),
    ("key_words", S), ("k_words_desc", S), ("url", S), ("source_name", S),
    ("category", S), ("salary", S), ("date_registered", D), ("type_of_work", S),
    ("experience", S), ("employment_type", S), ("operating_mode", S), ("company_name", S),
)

# The 12 fields an extractor delivers for one offer (key_words as a list).
OFFER_FIELDS = [
    "url", "title", "description", "key_words", "source_name", "category", "salary",
    "type_of_work", "experience", "employment_type", "operating_mode", "company_name",
]

OFFER_BATCHES = _struct(
    ("batch_id", L), ("run_date", D), ("source_name", S), ("listing_url", S),
    ("card_pos", I), ("captured_at", TS), ("url", S), ("title", S), ("description", S),
    ("key_words", T.ArrayType(S)), ("category", S), ("salary", S), ("type_of_work", S),
    ("experience", S), ("employment_type", S), ("operating_mode", S), ("company_name", S),
)

CAPTURED_PAGES = _struct(
    ("page_id", L), ("url", S), ("source_name", S), ("kind", S), ("fetched_at", TS),
    ("html", S),
)

COMPANY_RATINGS = _struct(
    ("company_id", L), ("company_name", S), ("score", DEC), ("score_source", S),
    ("company_size", S), ("comment", S),
)

TRANSLATE_RULES = _struct(("id_", I), ("pkey", S), ("pvalue", S))

FILTER_RULES = _struct(
    ("id_", I), ("pkey", S), ("pvalue", S), ("plogic", S), ("pcolumn", S),
)

ASSESSED_SCORES = _struct(("position_id", L), ("value", I))

# The review export: the score, then the 16 offer columns; the date travels as text.
REVIEW_COLUMNS = ["value"] + POSITION_COLUMNS
REVIEW_CSV = _struct(
    ("value", DEC), ("position_id", L), ("company_id", L), ("title", S),
    ("description", S), ("key_words", S), ("k_words_desc", S), ("url", S),
    ("source_name", S), ("category", S), ("salary", S), ("date_registered", S),
    ("type_of_work", S), ("experience", S), ("employment_type", S),
    ("operating_mode", S), ("company_name", S),
)

REVIEW_SHEETS = _struct(
    ("sheet_id", L), ("sheet_date", D), ("row_no", I), *[(f.name, f.dataType) for f in REVIEW_CSV],
)

SENDOUTS = _struct(
    ("sendout_id", L), ("position_id", L), ("applied_date", D), ("status", S),
    ("status_start_date", D), ("status_end_date", D), ("hr_person", S),
    ("other_people", S), ("comments", S),
)

REJECTION_REQUESTS = _struct(
    ("request_id", L), ("position_id", L), ("requested_at", TS), ("comment", S),
)

TABLES: dict[str, T.StructType] = {
    "positions": POSITIONS,
    "offer_batches": OFFER_BATCHES,
    "captured_pages": CAPTURED_PAGES,
    "recaptured_pages": CAPTURED_PAGES,
    "company_ratings": COMPANY_RATINGS,
    "translate_rules": TRANSLATE_RULES,
    "filter_rules": FILTER_RULES,
    "assessed_scores": ASSESSED_SCORES,
    "review_sheets": REVIEW_SHEETS,
    "sendouts": SENDOUTS,
    "rejection_requests": REJECTION_REQUESTS,
}

# Column limits of the store, in characters.
OTHER_TEXT_LIMIT = 200
POSITION_LIMITS = {
    "url": 1000,
    "title": 500,
    "key_words": 2000,
    "k_words_desc": 300,
    "source_name": OTHER_TEXT_LIMIT,
    "category": OTHER_TEXT_LIMIT,
    "salary": OTHER_TEXT_LIMIT,
    "type_of_work": OTHER_TEXT_LIMIT,
    "experience": OTHER_TEXT_LIMIT,
    "employment_type": OTHER_TEXT_LIMIT,
    "operating_mode": OTHER_TEXT_LIMIT,
    "company_name": OTHER_TEXT_LIMIT,
}

# Limits an incoming offer record must meet, in offer_batches column order.
OFFER_LIMITS = [
    ("url", 1000), ("title", 500), ("key_words", 2000), ("source_name", 200),
    ("category", 200), ("salary", 200), ("type_of_work", 200), ("experience", 200),
    ("employment_type", 200), ("operating_mode", 200), ("company_name", 200),
]

COMPANY_LIMITS = {"company_name": 200, "score_source": 200, "company_size": 100, "comment": 300}
FILTER_RULE_LIMITS = {"pkey": 50, "pvalue": 50, "plogic": 10, "pcolumn": 50}
SENDOUT_LIMITS = {"status": 50, "hr_person": 500, "other_people": 500, "comments": 2000}

# The four offer attributes that are trimmed and translated.
ATTRIBUTE_COLUMNS = ["type_of_work", "experience", "employment_type", "operating_mode"]

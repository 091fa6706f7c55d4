"""Reading JSON without loss: numbers keep their text, and only whole documents count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.storage import setting

# A string, or a number that ends where a value can end.
_STRING_OR_NUMBER = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
                     r'|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+(?:[,\]}]|\z))')
_MARK = "\x01"  # no valid document holds this character
_END = "end of document"


def quote_numbers(json: Column) -> Column:
    """The document with every number turned into a string of its text; NULL if it can't be valid."""
    marked = F.regexp_replace(json, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    quoted = F.translate(F.replace(marked, F.lit(_MARK * 2), F.lit("")), _MARK, '"')
    return F.when(~json.contains(_MARK), quoted)


def with_json(df: DataFrame, column: str, json: Column) -> DataFrame:
    """Add ``json`` parsed as a variant whose numbers are strings of their JSON text.

    The variant is NULL unless the text is exactly one valid JSON value. A repeated key takes its
    last value.
    """
    # text after the document would be ignored, so it is parsed as the first of two list elements
    pair = F.try_parse_json(F.concat(F.lit("["), quote_numbers(json), F.lit(f', "{_END}"]')))
    with setting(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        df = df.withColumn(column, pair)
    whole = (F.try_variant_get(column, "$[1]", "string") == _END) & F.try_variant_get(column, "$[2]", "variant").isNull()
    return df.withColumn(column, F.when(whole, F.try_variant_get(column, "$[0]", "variant")))

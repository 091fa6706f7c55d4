"""Column expressions for text forms the store uses. All run JVM-side in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force a list element into double quotes in brace text.
_BRACE_SPECIAL = r'[ \t\n,{}"\\]'


def _brace_element(x: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.regexp_replace(x, r'(["\\])', r'\\$1'), F.lit('"'))
    needs_quotes = (x == F.lit("")) | (F.lower(x) == F.lit("null")) | x.rlike(_BRACE_SPECIAL)
    return (F.when(x.isNull(), F.lit("NULL"))
            .when(needs_quotes, quoted)
            .otherwise(x))


def brace_text(arr: Column) -> Column:
    """Render a list as the store's brace text: ``{a,"b c",NULL}``; NULL stays NULL.

    Elements that are empty, spell NULL in any case, or hold a space, tab, newline,
    comma, brace, double quote or backslash are double-quoted, with backslashes and
    quotes escaped by a backslash.
    """
    body = F.array_join(F.transform(arr, _brace_element), ",")
    return F.when(arr.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.lit("{"), body, F.lit("}")))


def list_literal(arr: Column) -> Column:
    """Render a list the way a Python list prints: ``['a', 'b']``; NULL gives NULL."""
    body = F.array_join(F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")
    return F.concat(F.lit("["), body, F.lit("]"))


def contains_pattern(pkey: Column) -> Column:
    """A LIKE pattern testing that a value contains ``pkey``, with ``%`` and ``_`` in it
    kept as wildcards and every other character, backslash included, taken literally."""
    return F.concat(F.lit("%"), F.replace(pkey, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and NBSP stay)."""
    return F.trim(c)


def normalise_name(c: Column) -> Column:
    """Company name key: full lower-casing, then leading/trailing U+0020 removed."""
    return F.trim(F.lower(c))


def cut(c: Column, n: int) -> Column:
    """The first ``n`` characters; shorter and NULL values unchanged."""
    return F.substring(c, 1, n)

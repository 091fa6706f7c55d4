"""Quality rules of a threshold table, compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``measure`` must lie between the bounds; a bound of None is open."""

    measure: str
    at_least: float | None
    at_most: float | None


#: Measures are counts, or ratios of two of them.
RULES = [
    Rule("n_words", 20, None),
    Rule("repeated_word_ratio", None, 0.3),
    Rule("chars_per_word", 2, 15),
    Rule("symbol_ratio", None, 0.05),
    Rule("stop_word_ratio", 0.04, None),
    Rule("repeated_line_ratio", None, 0.75),
]
#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux avec ce dans des du elle en est et la le les par pas pour que qui sur un une "
    "al como con de del el es las lo los más no para por se su y").split()
WINDOW = 8  # words: pairs are joined to fours, and those to eights
_SPACE = r"[\t-\r ]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window which occurs twice or more, each counted once."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        hits = _let(ordered, lambda s: F.array_sort(F.transform(F.filter(
            F.transform(s, lambda x, k: F.struct(
                x.i.alias("i"), (F.get(s, k - 1).h.eqNullSafe(x.h)
                                 | F.get(s, k + 1).h.eqNullSafe(x.h)).alias("hit"))),
            lambda x: x.hit), lambda x: x.i)))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(hits, start, lambda s, i: F.struct(
            (i + WINDOW).alias("end"), (s.total + i + WINDOW - F.greatest(i, s.end)).alias("total")),
            lambda s: s.total)

    def joined(parts: Column, step: int) -> Column:
        return F.transform(parts, lambda x, i: F.xxhash64(x, F.get(parts, i + step)))

    windows = _let(joined(words, 1), lambda pairs: _let(joined(pairs, 2), lambda fours: joined(fours, 4)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(
        _let(F.slice(windows, F.lit(1), F.size(words) - WINDOW + 1), lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def measures(text: Column) -> Column:
    """All counts of a text as one struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\t-\r ]"))
    return _let(words, lambda w: _let(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(w, lambda v: F.lower(v).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(w).cast("long").alias("n_repeat_words"))))


def apply_rules(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``documents`` with a struct ``quality``: all counts, and ``failed``, the measures out of bounds.

    A null or empty text has no words; ratios without a denominator are 0. Other columns pass
    through, and equal rows get equal results.
    """
    m = {name: F.col(f"quality.{name}") for name in (
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")}

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))

    value = m | {
        "chars_per_word": ratio("word_chars", "n_words"), "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeated_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeated_word_ratio": ratio("n_repeat_words", "n_words")}
    failed = F.array_compact(F.array(*[
        F.when((value[r.measure] < r.at_least if r.at_least is not None else F.lit(False))
               | (value[r.measure] > r.at_most if r.at_most is not None else F.lit(False)),
               F.lit(r.measure)) for r in rules]))
    return (documents.withColumn("quality", measures(documents["text"]))
            .withColumn("quality", F.col("quality").withField("failed", failed)))

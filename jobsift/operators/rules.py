"""Latest-date snapshot and exclusion rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsift import storage
from jobsift.functions.text import contains_pattern

# Rule column names and the offer column each one tests.
RULE_COLUMNS = {
    "key_words": "key_words",
    "title": "title",
    "company": "company_name",
    "experience": "experience",
}


def latest_snapshot(df: DataFrame, date_col: str = "date_registered") -> DataFrame:
    """Rows whose date equals the largest date of the whole table (one maximum).

    The maximum is a scalar subquery, so the filter becomes a partition filter when
    the table is stored partitioned by date.
    """
    return df.where(F.col(date_col) == df.select(F.max(date_col)).scalar())


def trigrams(text: Column) -> Column:
    """The distinct strings of three characters in ``text``; none in shorter ones."""
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def applying_rules(rules: DataFrame) -> DataFrame:
    """``(pcolumn, pattern, grams)`` of the exclusion rules that take effect.

    These have ``plogic`` exactly ``exclude`` and name a known column. ``grams`` are the trigrams
    that every value the pattern fits must have.
    """
    key = F.lower("pkey")
    literal = F.flatten(F.transform(F.split(key, "[%_]"), trigrams))
    return (rules.where((F.col("plogic") == "exclude") & F.col("pcolumn").isin(list(RULE_COLUMNS))
                        & F.col("pkey").isNotNull())
            .select("pcolumn", contains_pattern(key).alias("pattern"), F.array_distinct(literal).alias("grams")))


def flag_by_rules(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Ids of candidates that some applying rule hits (each id once).

    Each rule is looked up by that of its trigrams which the fewest rules have, an equi-join however
    many rules there are; only offers with that trigram are tested against the pattern. A rule
    without three literal characters in a row is tested against every candidate.
    """
    grams = applying_rules(rules).select("pcolumn", "pattern", F.explode_outer("grams").alias("gram"))
    shared = F.count("*").over(Window.partitionBy("pcolumn", "gram"))
    index = storage.write_parquet(
        grams.withColumn("n", shared).groupBy("pcolumn", "pattern").agg(F.min_by("gram", F.struct("n", "gram")).alias("gram")),
        f"{storage.run_dir(rules.sparkSession, 'exclusions')}/index")
    short = index.where("gram is null").select(F.col("pcolumn").alias("of"), "pattern")

    values = candidates.select("position_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("pcolumn"), F.lower(column).alias("value"))
        for name, column in RULE_COLUMNS.items()])).alias("v")).select("position_id", "v.*").where("value is not null")
    fits = F.like("value", F.col("pattern"))
    found = values.withColumn("gram", F.explode(trigrams(F.col("value")))).join(index, ["pcolumn", "gram"]).where(fits)
    tested = values.join(short, (F.col("pcolumn") == F.col("of")) & fits, "left_semi")
    return found.select("position_id").union(tested.select("position_id")).distinct()


def drop_flagged(df: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows whose position_id is not flagged (both keys are non-NULL by construction)."""
    return df.join(flagged, "position_id", "left_anti")

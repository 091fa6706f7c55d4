"""Tagging, trimming, rule-driven translation and seniority.

Each operator is one projection over its input: no shuffle, no Python, so the whole
chain fuses into a single whole-stage-codegen span over the scan. Translation rules are
resolved once, before the offers are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsift import schemas, storage
from jobsift.functions.text import trim_spaces

# Description tags, in output order: (substrings of the lower-cased description, tag).
DESCRIPTION_TAGS = [
    (("sql",), "sql"),
    (("databricks",), "databricks"),
    (("python",), "python"),
    (("azure data factory", "adf"), "ADF"),
    (("migration",), "migration"),
    (("spark",), "spark"),
    (("higher education",), "education"),
    (("abgeschlossenes studium",), "education"),
    (("wykształcenie",), "education"),
]


def description_tags(text: Column) -> Column:
    """Comma-joined tags found in ``text``; ``none`` when there is no hit or no text."""
    low = F.lower(text)
    hits = [F.when(reduce(lambda a, b: a | b, [low.contains(p) for p in pats]), F.lit(tag))
            for pats, tag in DESCRIPTION_TAGS]
    joined = F.concat_ws(",", *hits)
    return F.coalesce(F.when(joined != "", joined), F.lit("none"))


def tag_keywords(df: DataFrame, text_col: str = "description",
                 out_col: str = "k_words_desc") -> DataFrame:
    """Fill ``out_col`` from the description where it is NULL; tagged rows stay as they are."""
    return df.withColumn(out_col, F.coalesce(F.col(out_col), description_tags(F.col(text_col))))


def trim_columns(df: DataFrame, cols: list[str] = schemas.ATTRIBUTE_COLUMNS) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from ``cols``."""
    return df.withColumns({c: trim_spaces(F.col(c)) for c in cols})


def _next_rules(rules: DataFrame) -> DataFrame:
    """``(id_, value, next)``: each rule's value, and the first later rule that rewrites it."""
    keys = rules.select(F.col("pkey").alias("value"), "id_", F.lit(True).alias("is_key"))
    values = rules.select(F.col("pvalue").alias("value"), "id_", F.lit(False).alias("is_key"))
    # from the last rule back: what was seen latest has the smallest id above the current one
    back = Window.partitionBy("value").orderBy(F.desc("id_"), "is_key")
    later = F.last(F.when(F.col("is_key"), F.col("id_")), ignorenulls=True).over(back)
    return (keys.union(values.where("value is not null")).withColumn("next", later).where("not is_key")
            .select("id_", "value", "next")
            .union(rules.where("pvalue is null").select("id_", "pvalue", F.lit(None).cast("int"))))


def resolve_rule_chain(rules: DataFrame) -> DataFrame:
    """``(pkey, translated)``: the final value of every rule key after the ordered rules.

    Rules apply one at a time in ascending ``id_``, so a value is rewritten by the first rule for
    it and then only by later ones. Each rule points to the next one that rewrites its value; in
    every round each pointer skips to where the rule it points to points, so chains of any length
    end after as many rounds as their length has binary digits.
    """
    rules = rules.where("pkey is not null").select("id_", "pkey", "pvalue")
    folder, turn = storage.run_dir(rules.sparkSession, "translation"), 0
    state = storage.write_parquet(_next_rules(rules), f"{folder}/0")
    while not state.where("next is not null").isEmpty():
        turn += 1
        ahead = state.toDF("ahead", "ahead_value", "ahead_next")
        state = storage.write_parquet(
            state.join(ahead, F.col("next") == F.col("ahead"), "left")
            .select("id_", F.when(F.col("ahead").isNull(), F.col("value")).otherwise(F.col("ahead_value"))
                    .alias("value"), F.col("ahead_next").alias("next")), f"{folder}/{turn}")
    first = rules.groupBy("pkey").agg(F.min("id_").alias("id_"))
    return storage.write_parquet(first.join(state, "id_").select("pkey", F.col("value").alias("translated")),
                                 f"{folder}/resolved")


def translate_values(df: DataFrame, resolved: DataFrame,
                     cols: list[str] = schemas.ATTRIBUTE_COLUMNS) -> DataFrame:
    """Rewrite ``cols`` through a resolved rule map (``pkey, translated``).

    Exact, whole-value, case-sensitive matches; a NULL translation nulls the cell and a
    value without a rule stays. Spark ships a small map to the tasks of the same stage and
    shuffles for a large one.
    """
    out = df
    for i, c in enumerate(cols):
        k, t, h = f"_tk{i}", f"_tv{i}", f"_th{i}"
        side = resolved.select(F.col("pkey").alias(k), F.col("translated").alias(t),
                               F.lit(True).alias(h))
        out = (out.join(side, F.col(c) == F.col(k), "left")
               .withColumn(c, F.when(F.col(h), F.col(t)).otherwise(F.col(c)))
               .drop(k, t, h))
    return out


def normalise_attributes(df: DataFrame, rules: DataFrame,
                         cols: list[str] = schemas.ATTRIBUTE_COLUMNS) -> DataFrame:
    """Trim ``cols``, then translate them through the ordered rules."""
    return translate_values(trim_columns(df, cols), resolve_rule_chain(rules), cols)


def resolved_translation_map(df: DataFrame, rules: DataFrame,
                             cols: list[str] = schemas.ATTRIBUTE_COLUMNS) -> DataFrame:
    """Every distinct trimmed attribute value with its final translation."""
    values = reduce(DataFrame.unionByName,
                    [df.select(trim_spaces(F.col(c)).alias("original")) for c in cols])
    values = values.where(F.col("original").isNotNull()).distinct()
    resolved = resolve_rule_chain(rules)
    side = resolved.select(F.col("pkey").alias("original"), "translated",
                           F.lit(True).alias("_hit"))
    out = values.join(side, "original", "left").select(
        "original",
        F.when(F.col("_hit"), F.col("translated")).otherwise(F.col("original")).alias("translated"))
    return out.withColumn("changed", F.col("translated").isNull()
                          | (F.col("translated") != F.col("original")))


def seniority(title: Column, text: Column) -> Column:
    """``junior``, else ``senior``, else ``middle``: case-sensitive on the title,
    case-insensitive on the description; a NULL fails its test."""
    low = F.lower(text)

    def hit(word: str) -> Column:
        return F.coalesce(title.contains(word), F.lit(False)) | \
            F.coalesce(low.contains(word), F.lit(False))

    return F.when(hit("junior"), "junior").when(hit("senior"), "senior").otherwise("middle")


def classify_seniority(df: DataFrame, title_col: str = "title",
                       text_col: str = "description") -> DataFrame:
    return df.select("position_id", seniority(F.col(title_col), F.col(text_col)).alias("seniority"))

"""Declared integrity rules of the store, checked as set operations.

Each rule is one narrow scan, aggregation or anti join producing violation rows
``(table_name, check, column_name, row_key)``; the rules are unioned into one plan.
NULLs pass unique and reference checks, as in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import schemas


def _v(df: DataFrame, table: str, check: str, column: str, key) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                     F.lit(column).alias("column_name"), key.cast("string").alias("row_key"))


def cell_checks(df: DataFrame, table: str, not_null_cols: list[str],
                limits: dict[str, int], key_col: str | None) -> DataFrame:
    """NULL and over-length cells of one table, found in a single scan.

    Every row yields an array of its violations, which is filtered and exploded, so the
    table is read once however many columns are checked.
    """
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("check"),
                                                 F.lit(c).alias("column_name"),
                                                 F.lit(None).cast("string").alias("row_key")))
              for c in not_null_cols]
    checks += [F.when(F.length(F.col(c)) > n,
                      F.struct(F.lit("too_long").alias("check"), F.lit(c).alias("column_name"),
                               F.col(key_col).cast("string").alias("row_key")))
               for c, n in limits.items()]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.explode(found).alias("v"))
            .select(F.lit(table).alias("table_name"), "v.check", "v.column_name", "v.row_key"))


def duplicates(df: DataFrame, table: str, cols: list[str]) -> list[DataFrame]:
    """One row per repeated non-NULL value; all key columns of a table in one aggregation."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("row_key"))
                                for c in cols]))
    rep = (df.select(pairs.alias("p")).select("p.*").where(F.col("row_key").isNotNull())
           .groupBy("column_name", "row_key").count().where(F.col("count") > 1))
    return [rep.select(F.lit(table).alias("table_name"), F.lit("duplicate").alias("check"),
                       "column_name", "row_key")]


def missing_refs(df: DataFrame, table: str, col: str, target: DataFrame,
                 target_col: str) -> DataFrame:
    """One row per distinct non-NULL value without a target row."""
    t = target.select(F.col(target_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    missing = df.select(col).where(F.col(col).isNotNull()).distinct().join(t, col, "left_anti")
    return _v(missing, table, "missing_ref", col, F.col(col))


def check_constraints(positions: DataFrame, companies: DataFrame, translations: DataFrame,
                      filters: DataFrame, scores: DataFrame, sendouts: DataFrame) -> DataFrame:
    parts = (
        [cell_checks(positions, "positions", ["position_id", "url"], schemas.POSITION_LIMITS,
                     "position_id"),
         cell_checks(companies, "company_ratings", ["company_id", "company_name"],
                     schemas.COMPANY_LIMITS, "company_id"),
         cell_checks(translations, "translate_rules", ["id_"], {}, None),
         cell_checks(filters, "filter_rules", ["id_"], schemas.FILTER_RULE_LIMITS, "id_"),
         cell_checks(sendouts, "sendouts", ["sendout_id"], schemas.SENDOUT_LIMITS, "sendout_id")]
        + duplicates(positions, "positions", ["position_id", "url"])
        + duplicates(companies, "company_ratings", ["company_id", "company_name"])
        + duplicates(translations, "translate_rules", ["id_"])
        + duplicates(filters, "filter_rules", ["id_"])
        + duplicates(sendouts, "sendouts", ["sendout_id"])
        + duplicates(scores, "assessed_scores", ["position_id"])
        + [missing_refs(positions, "positions", "company_id", companies, "company_id"),
           missing_refs(scores, "assessed_scores", "position_id", positions, "position_id"),
           missing_refs(sendouts, "sendouts", "position_id", positions, "position_id")]
    )
    return reduce(DataFrame.unionByName, parts)

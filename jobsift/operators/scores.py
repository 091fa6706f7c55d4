"""Review scores: merging the person's edited sheets into the stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rejected_sheets(sheets: DataFrame, positions: DataFrame) -> DataFrame:
    """Sheets that repeat an offer id in two rows or carry an id that is not stored."""
    rows = sheets.where(F.col("position_id").isNotNull())
    repeated = (rows.groupBy("sheet_id", "position_id")
                .agg(F.count_distinct("row_no").alias("_n")).where(F.col("_n") > 1)
                .select("sheet_id", F.lit("repeated_position_id").alias("reason")))
    unknown = (rows.join(positions.select("position_id"), "position_id", "left_anti")
               .select("sheet_id", F.lit("unknown_position_id").alias("reason")))
    return repeated.unionByName(unknown).distinct()


def merge_scores(stored: DataFrame, sheets: DataFrame, rejected: DataFrame) -> DataFrame:
    """Apply accepted sheets in (sheet_date, sheet_id) order; the last one wins per id.

    Scores are rounded half away from zero; a blank stores NULL over an old score.
    Because sheets only overwrite, applying them one by one equals taking, per offer,
    the row of the latest accepted sheet - one aggregation instead of a loop.
    """
    accepted = (sheets.where(F.col("position_id").isNotNull())
                .join(rejected.select("sheet_id").distinct(), "sheet_id", "left_anti"))
    latest = (accepted.groupBy("position_id")
              .agg(F.max(F.struct("sheet_date", "sheet_id", "value")).alias("l"))
              .select("position_id",
                      F.round(F.col("l.value"), 0).cast("int").alias("value")))
    kept = stored.join(latest.select("position_id"), "position_id", "left_anti")
    return kept.select("position_id", "value").unionByName(latest)

"""Application status history: reports and rejection.

The history is a type-2 table: one row per status interval, a NULL end meaning
current. Rejections are applied set-wise: requests and status rows meet in one
equi-join on the position, so no request is handled in a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import cut, trim_spaces
from jobsift.operators.merge import assign_ids

HISTORY_COLUMNS = ["sendout_id", "position_id", "applied_date", "status", "status_start_date",
                   "status_end_date", "hr_person", "other_people", "comments"]


def application_history(sendouts: DataFrame, positions: DataFrame) -> DataFrame:
    """Every status row with the offer's title, company and salary; comments cut to 200."""
    offers = positions.select("position_id", "title", "company_name", "salary")
    return (sendouts.join(offers, "position_id", "left")
            .select("title", "status", "company_name", "salary", "status_start_date",
                    "status_end_date", cut(F.col("comments"), 200).alias("comments")))


def active_applications(sendouts: DataFrame, positions: DataFrame) -> DataFrame:
    """Open status rows for follow-up: status descending with NULL first, then start date."""
    offers = positions.select("position_id", trim_spaces(F.col("title")).alias("title"),
                              trim_spaces(F.col("company_name")).alias("company_name"), "salary")
    return (sendouts.where(F.col("status_end_date").isNull())
            .join(offers, "position_id", "left")
            .select("position_id", "title", "status", "company_name", "salary",
                    "status_start_date", "status_end_date",
                    cut(F.col("comments"), 200).alias("comments"))
            .orderBy(F.col("status").desc_nulls_first(), F.col("status_start_date").asc_nulls_last()))


def _requests(requests: DataFrame) -> DataFrame:
    return (requests.where(F.col("position_id").isNotNull())
            .select("position_id", "request_id", "requested_at",
                    F.to_date("requested_at").alias("request_date"), "comment"))


def _closable() -> F.Column:
    return (F.col("status_end_date").isNull() & F.col("status").isNotNull()
            & (F.col("status") != "rejected"))


def transition_status(sendouts: DataFrame, requests: DataFrame,
                      scope: str = "all_closed") -> DataFrame:
    """Apply rejection requests in (requested_at, request_id) order.

    The first request of a position closes its open, non-rejected rows on the request
    date; later requests find nothing left to close. With ``scope='all_closed'`` every
    request then adds an open ``rejected`` row for every closed row of the position,
    old ones included, starting at that row's end. With ``scope='just_closed'`` only the
    rows a request closes itself get one, so repeating a request changes nothing.
    Added rows get new ids above every existing one.
    """
    if scope not in ("all_closed", "just_closed"):
        raise ValueError(scope)
    req = _requests(requests)
    first = (req.groupBy("position_id")
             .agg(F.min(F.struct("requested_at", "request_id", "request_date", "comment")).alias("f"))
             .select("position_id", F.col("f.request_date").alias("_close_date"),
                     F.col("f.requested_at").alias("_first_at"),
                     F.col("f.request_id").alias("_first_id"), F.col("f.comment").alias("_first_comment")))
    updated = (sendouts.join(first, "position_id", "left")
               .withColumn("_closed_now", _closable() & F.col("_close_date").isNotNull())
               .withColumn("status_end_date",
                           F.when(F.col("_closed_now"), F.col("_close_date"))
                           .otherwise(F.col("status_end_date"))))
    base = updated.select(*HISTORY_COLUMNS)
    if scope == "all_closed":
        closed = updated.where(F.col("status_end_date").isNotNull())
        pairs = (closed.select("sendout_id", "position_id", "applied_date", "hr_person",
                               "other_people", F.col("status_end_date").alias("_start"))
                 .join(req, "position_id", "inner")
                 .select("sendout_id", "position_id", "applied_date", "hr_person", "other_people",
                         "_start", "requested_at", "request_id", "comment"))
    else:
        pairs = (updated.where("_closed_now")
                 .select("sendout_id", "position_id", "applied_date", "hr_person", "other_people",
                         F.col("_close_date").alias("_start"),
                         F.col("_first_at").alias("requested_at"),
                         F.col("_first_id").alias("request_id"),
                         F.col("_first_comment").alias("comment")))
    top = sendouts.select(F.coalesce(F.max("sendout_id"), F.lit(0))).scalar()
    added = assign_ids(pairs, ["requested_at", "request_id", "sendout_id"], top,
                       id_col="_new_id").select(
        F.col("_new_id").alias("sendout_id"), "position_id", "applied_date",
        F.lit("rejected").alias("status"), F.col("_start").alias("status_start_date"),
        F.lit(None).cast("date").alias("status_end_date"), "hr_person", "other_people",
        F.col("comment").alias("comments"))
    return base.unionByName(added)

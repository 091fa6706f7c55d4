"""What each text filter removes, in every order in which a set of filters can be applied.

A document is removed at the first filter that it fails. So only the set of filters it fails counts: Spark
reduces all documents to one count per part and set. A mask matrix (0 where a set has a filter, a penalty
elsewhere) is then combined with the filters' positions in every order by minimum of sums, which gives the
step that removes each set in each order. Counts scattered to these steps give all figures.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.storage import arrow_batches, run_dir, ship_package, write_parquet

WEIGHTS = ("n", "good", "toxic")
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
PARTS_AT_ONCE = 100  # each makes a row per order and step


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each order removes each failure set.

    The second array has a row per set, numbered by its bits; ``n_filters`` stands for never.
    """
    orders = np.array(list(permutations(range(n_filters))), dtype=np.int64).reshape(-1, n_filters)
    positions = np.argsort(orders, axis=1)
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    penalty = np.where(fails == 1, 0, n_filters)
    steps = (penalty[:, None, :] + positions[None]).min(axis=2, initial=n_filters)
    return orders, steps


def figures(counts: np.ndarray, orders: np.ndarray, steps: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays of shape (part, order, step), from counts of shape (part, failure set, weight)."""
    n_filters = orders.shape[1]
    scatter = (steps[:, :, None] == np.arange(n_filters)).astype(np.int64)
    removed, good, toxic = np.moveaxis(np.einsum("pmw,mos->posw", counts, scatter), 3, 0)
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    failing = (counts[:, :, 0] @ fails)[:, orders]
    unique = counts[:, 1 << np.arange(n_filters), 0][:, orders]
    total = np.zeros((len(counts), n_filters), dtype=np.int64)
    for f in range(n_filters):
        total[:, f] = removed[:, orders == f].sum(axis=1)
    return {"kept": counts[:, :, 0].sum(axis=1)[:, None, None] - removed.cumsum(axis=2), "removed": removed,
            "redundant": failing - removed, "unique_fails": unique, "good_lost": good, "toxic_lost": toxic,
            "shapley": total[:, orders]}


def repeats_smaller_id(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``repeats``: whether a row with a smaller ``doc_id`` has the same ``key``.

    Rows are matched on key and id together, so a key that a large part of the table shares is no hot spot.
    A null id is neither smaller nor larger than another; rows that repeat an id count as one.
    """
    first = rows.groupBy(key).agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    return (rows.join(first, [key, "doc_id"], "left")
            .withColumn("repeats", F.col("doc_id").isNotNull() & F.col("is_first").isNull()).drop("is_first"))


def audit(documents: DataFrame, labels: DataFrame, failures: dict[str, Column | None],
          part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with the counts of ``FIGURES``.

    ``failures`` maps a letter per filter to the condition under which a document fails it; None stands for
    "an earlier document has the same text". ``labels(doc_id, quality, toxic)`` tells good and toxic documents;
    of repeated labels any 1 counts. A null part is an empty string, a null condition is not failed, and a null
    text equals an empty one. Every row of ``documents`` counts, repeated ones too; no documents, no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    letters = list(failures)
    bits = [(F.coalesce(c, F.lit(False)).cast("int") * (1 << i)) for i, c in enumerate(failures.values())
            if c is not None]
    rows = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            sum(bits, F.lit(0)).alias("fails"),
                            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    same = sum(1 << i for i, c in enumerate(failures.values()) if c is None)
    if same:
        rows = repeats_smaller_id(write_parquet(rows, f"{run_dir(spark, 'filter_audit')}/rows"), "digest")
        rows = rows.withColumn("fails", F.col("fails") + F.col("repeats").cast("int") * same)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(name)
          for c, name in (("quality", "good"), ("toxic", "toxic"))])
    counts = (rows.select("doc_id", "part", "fails").join(marks, "doc_id", "left").groupBy("part", "fails")
              .agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in WEIGHTS[1:]])
              .groupBy("part").agg(F.collect_list(F.struct("fails", *WEIGHTS)).alias("counts")))
    orders, steps = removal_steps(len(letters))
    names = ["".join(letters[f] for f in order) for order in orders]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.zeros((len(batch), 1 << len(letters), len(WEIGHTS)), dtype=np.int64)
            for i, found in enumerate(batch.counts):
                for row in found:
                    table[i, row["fails"]] = [row[w] for w in WEIGHTS]
            found = figures(table, orders, steps)
            yield pd.DataFrame({
                "part": np.repeat(batch.part.to_numpy(), steps.shape[1] * len(letters)),
                "filter_order": np.tile(np.repeat(names, len(letters)), len(batch)),
                "step": np.tile(np.arange(1, len(letters) + 1), len(batch) * len(names)),
                **{name: found[name].ravel() for name in FIGURES}})

    with arrow_batches(spark, PARTS_AT_ONCE):
        return write_parquet(counts.mapInPandas(run, "part string, filter_order string, step int, " + ", ".join(
            f"{name} bigint" for name in FIGURES)), f"{run_dir(spark, 'filter_audit')}/figures")

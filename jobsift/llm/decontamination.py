"""Finds short test items inside long documents.

An item is contained in a document if the document has at least ``percent`` per cent of the item's
distinct word shingles. Items are partitioned by size. Within a partition, an item's MinHash
signature is made of its smallest shingle hashes, just so many that no contained item can miss all
of them. Documents with a signature hash are candidates, whatever their length; a count of all the
item's shingles then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm import hashing
from jobsift.llm.membership import members
from jobsift.storage import run_dir, ship_package, write_parquet


def signature_size(n: int, percent: int) -> int:
    """Hashes in the signature of an item of ``n`` shingles: enough for the largest of its partition.

    Partitions end at the powers of two. A contained item misses at most ``100 - percent`` per cent
    of its shingles, so one more than that can't all be missing.
    """
    largest = 1 << max(n - 1, 0).bit_length()
    return min(n, largest * (100 - percent) // 100 + 1)


def _item_sets(shingle_words: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, at = hashing.shingle_sets(hashing.encode(batch.text), shingle_words)
            sets = [values[i:j].view(np.int64) for i, j in zip(at[:-1], at[1:])]
            yield pd.DataFrame({"item": batch.item, "item_id": batch.item_id, "shingles": sets,
                                "signature": [s[: signature_size(len(s), percent)] for s in sets]})
    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
               percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, n_shingles, n_shared)`` for each item contained in a document.

    Reads ``documents(doc_id, text)`` and ``benchmark(item_id, text)``. ``n_shingles`` counts the
    item's shingles, ``n_shared`` those in the document. An item of fewer than ``shingle_words``
    words is one shingle as a whole and is only found in documents that consist of it; null and
    empty texts contain nothing and are contained nowhere. Rows with the same id, or without one,
    are reported once per item, with the largest ``n_shared``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "decontamination")
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    items = write_parquet(
        benchmark.select(F.xxhash64(F.col("item_id").cast("string"), "text").alias("item"),
                         "item_id", "text").dropDuplicates(["item"])
        .mapInPandas(_item_sets(shingle_words, percent),
                     f"item bigint, item_id {item_type}, shingles array<bigint>, signature array<bigint>")
        .where(F.size("shingles") > 0), f"{folder}/items")
    known = members(items.select(F.explode("shingles").alias("shingle")), "shingle")

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = hashing.encode(batch.text)
            for a, b in hashing.blocks(texts):
                values, at = hashing.shingle_sets(texts[a:b], shingle_words)
                hit = np.flatnonzero(known(values))
                owner = np.searchsorted(at, hit, side="right") - 1
                some, first = np.unique(owner, return_index=True)
                if len(some):
                    yield pd.DataFrame({"doc_id": batch.doc_id.iloc[a + some].array,
                                        "found": np.split(values[hit].view(np.int64), first[1:])})

    found = write_parquet(documents.select("doc_id", "text").mapInPandas(
        hits, f"doc_id {doc_type}, found array<bigint>"), f"{folder}/found")
    signatures = items.select("item", F.explode("signature").alias("shingle"))
    candidates = (found.select("doc_id", F.explode("found").alias("shingle"))
                  .join(signatures, "shingle").select(F.col("doc_id").alias("doc"), "item").distinct())
    return (candidates.join(found, F.col("doc").eqNullSafe(F.col("doc_id"))).join(items, "item")
            .select("doc_id", "item_id", F.size("shingles").cast("long").alias("n_shingles"),
                    F.size(F.array_intersect("found", "shingles")).cast("long").alias("n_shared"))
            .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
            .groupBy("doc_id", "item_id", "n_shingles").agg(F.max("n_shared").alias("n_shared")))

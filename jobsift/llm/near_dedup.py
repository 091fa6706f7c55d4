"""Groups of near-duplicate documents, found with an LSH forest and confirmed on full shingle sets.

Each distinct shingle set gets MinHash values for several trees. A tree is the list of all sets sorted by their
values in it, so sets that share a long prefix stand next to each other. Each set is compared with its nearest
neighbours in every tree: where few sets share a prefix that reaches down to short prefixes, in crowded regions
only the longest ones count. One bit of every MinHash value tells neighbours apart that share little else.

In a crowd a partner can stand further away than any neighbour that is looked at. So the groups which the forest
finds are joined exactly afterwards, on prefixes of their ordered shingles; sets of one group need no such search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm import hashing, ngram_join
from jobsift.storage import arrow_batches, run_dir, write_parquet

TREES, DEPTH = 16, 8
MIN_PREFIX = 3  # two sets at similarity 0.8 share this much in one of 16 trees but for 1 in 90,000
NEIGHBOURS = 4  # on each side, in each tree
MIN_EQUAL_BITS = 101  # of 128, one per MinHash value; at similarity 0.8, 1 pair in 20,000 has fewer
SETS_AT_ONCE = 1000  # in one Arrow batch
_FACTORS = hashing.mix(np.arange(1000, 1000 + TREES * DEPTH, dtype=np.uint64)) | np.uint64(1)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """MinHash values of the sets, with one bit of each."""
    for batch in batches:
        if len(batch):
            values = np.concatenate(batch.shingles.to_list()).view(np.uint64)
            at = np.cumsum([0, *map(len, batch.shingles)])[:-1]
            forest = np.empty((len(batch), TREES * DEPTH), dtype=">u4")
            for j, factor in enumerate(_FACTORS):
                forest[:, j] = np.minimum.reduceat(((values * factor) >> np.uint64(32)).astype(np.uint32), at)
            yield pd.DataFrame({"set_id": batch.set_id, "n": batch.n, "forest": [x.tobytes() for x in forest],
                                "bits": [x.tobytes() for x in np.packbits(forest & 1, axis=1)]})


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of near neighbours in one sorted stretch of the trees."""
    before = None
    for batch in batches:
        rows = batch if before is None else pd.concat([before, batch])
        old, before = 0 if before is None else len(before), rows.iloc[-NEIGHBOURS:]
        if not len(rows):
            before = None
            continue
        keys = np.frombuffer(b"".join(rows.prefix), dtype=">u4").reshape(len(rows), DEPTH)
        bits = np.frombuffer(b"".join(rows.bits), dtype=np.uint64).reshape(len(rows), -1)
        tree, n, ids = (rows[c].to_numpy() for c in ("tree", "n", "set_id"))
        same = np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1) * (tree[1:] == tree[:-1])
        shared = same.copy()  # of each row with the one ``step`` rows on
        for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
            if step > 1:
                shared = np.minimum(shared[:-1], same[step - 1:])
            i = np.flatnonzero(shared >= MIN_PREFIX)
            i = i[i + step >= old]
            unequal = np.bitwise_count(bits[i] ^ bits[i + step]).sum(axis=1)
            i = i[unequal <= TREES * DEPTH - MIN_EQUAL_BITS]
            yield pd.DataFrame({"x": ids[i], "y": ids[i + step], "n": n[i], "m": n[i + step]})


def _grouped_sets(documents: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their sets, and ``(set_id, component, first)`` for every set that is not empty."""
    spark = documents.sparkSession
    sets = ngram_join.collect_sets(documents, shingle_words, percent)
    width = 4 * DEPTH
    with arrow_batches(spark, SETS_AT_ONCE):
        sketches = write_parquet(sets.whole.mapInPandas(
            _sketches, "set_id binary, n bigint, forest binary, bits binary"), f"{sets.folder}/sketches")
    stretches = (sketches.select("set_id", "n", "bits", F.explode(F.array(*[
        F.struct(F.lit(t).alias("tree"), F.substring("forest", t * width + 1, width).alias("prefix"))
        for t in range(TREES)])).alias("at")).select("at.*", "set_id", "n", "bits"))
    near = (stretches.repartitionByRange("tree", "prefix", "set_id")
            .sortWithinPartitions("tree", "prefix", "set_id")
            .mapInPandas(_neighbours, "x binary, y binary, n bigint, m bigint")
            .where(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return sets.rows, ngram_join.connect(sets, near)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    Two documents are linked if their sets of distinct ``shingle_words``-word shingles share at
    least ``percent`` per cent of their union; ``component_id`` is the smallest ``doc_id``
    reachable over links. Documents without words (null and empty texts too) have an empty set
    and are linked with nothing. Rows with a null id take part, but name a group only if no
    other row does. Equal rows get equal results. Columns other than the two are ignored.
    """
    return ngram_join.name_groups(*_grouped_sets(documents, shingle_words, percent))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with exactly one row of each group of near-duplicates, that with the smallest id.

    Rows that repeat an id and a text count as copies, and so do copies without an id. Documents without
    words stay, each id once; those that have no id either all stay.
    """
    rows, named = _grouped_sets(documents, shingle_words, percent)
    empty = rows.where("n_shingles = 0 and doc_id is not null").groupBy("doc_id").agg(F.min(F.struct(F.lit(False).alias("no_id"), "doc_id", "text_key")).alias("first"))
    firsts = (named.groupBy("component").agg(F.min("first").alias("first")).select("first.*")
              .union(empty.select("first.*")))
    counts = rows.groupBy("doc_id", "text_key").agg((F.count("*") > 1).alias("repeated"))
    same = [F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")) for c in ("doc_id", "text_key")]
    firsts = write_parquet(firsts.alias("x").join(counts.alias("y"), same).select("x.doc_id", "x.text_key", "repeated"),
                           f"{run_dir(documents.sparkSession, 'near_dedup')}/firsts")
    keyed = documents.select(F.struct(*documents.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))

    def of(firsts: DataFrame) -> DataFrame:
        return keyed.alias("x").join(firsts.alias("y"), same, "left_semi")

    nameless = rows.where("n_shingles = 0 and doc_id is null").select("doc_id", "text_key").distinct()
    return (of(firsts.where("not repeated").select("doc_id", "text_key").union(nameless)).select("doc.*")
            .union(of(firsts.where("repeated")).groupBy("doc_id", "text_key").agg(F.first("doc").alias("doc"))
                   .select("doc.*")))
